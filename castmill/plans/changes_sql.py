"""DuckDB reference queries for the expected results of `castmill.plans.changes`."""

from __future__ import annotations

from castmill.plans.layers_sql import (
    UPDATES,
    WAREHOUSE,
    clean_rows_sql,
    nullify_empty_sql,
    rebuild_layers_sql,
)

UPSERT_DIM_CHARACTER = f"""WITH {WAREHOUSE}, {UPDATES}
SELECT pulled.* EXCLUDE (update_id, fetched_at),
    CASE WHEN known.id IS NULL THEN 'inserted'
        WHEN (known.character_name, known.status, known.type, known.gender)
            = (pulled.character_name, pulled.status, pulled.type, pulled.gender) THEN 'unchanged'
        ELSE 'updated' END AS "action",
    update_id
FROM newest_characters AS pulled LEFT JOIN dim_character AS known ON known.id = pulled.id
UNION ALL
SELECT *, 'unchanged', NULL FROM dim_character ANTI JOIN newest_characters USING (id)"""


def _merged_bridge_sql(entity: str) -> str:
    return f"""merged_{entity}_links AS (
    FROM bridge_{entity}_character WHERE {entity}_id NOT IN (SELECT id FROM {entity}_pulls)
    UNION ALL SELECT id, character_id FROM {entity}_pull_links WHERE newest)"""


def _link_changes_sql(entity: str) -> str:
    before = f"FROM bridge_{entity}_character"
    after = f"FROM merged_{entity}_links"
    return f"""WITH {WAREHOUSE}, {UPDATES}, {_merged_bridge_sql(entity)}
    SELECT *, 'added' AS change_type FROM ({after} EXCEPT {before})
    UNION ALL SELECT *, 'removed' FROM ({before} EXCEPT {after})
    UNION ALL SELECT *, 'kept' FROM ({before} INTERSECT {after})"""


def _merged_dimension_sql(entity: str, string_columns: str) -> str:
    return f"""pulled_{entity} AS (
        SELECT DISTINCT ON (int_id) int_id, clean
        FROM ({clean_rows_sql(entity, nullify_empty_sql(entity, string_columns))}) WHERE fault IS NULL
        ORDER BY int_id, fetched_at DESC, update_id DESC),
    merged_{entity} AS (
        SELECT int_id AS {entity}_id, unnest(clean) FROM pulled_{entity}
        UNION ALL FROM dim_{entity} WHERE id NOT IN (SELECT int_id FROM pulled_{entity}))"""


MERGE_EPISODE_LINKS = _link_changes_sql("episode")
MERGE_LOCATION_LINKS = _link_changes_sql("location")

MERGE_WAREHOUSE = f"""WITH {WAREHOUSE}, {UPDATES},
{_merged_bridge_sql("episode")}, {_merged_bridge_sql("location")},
{_merged_dimension_sql("character", "name status type gender")},
{_merged_dimension_sql("episode", "name air_date episode")},
{_merged_dimension_sql("location", "name type dimension")}
SELECT character_id, episode_id, location_id, character_name, episode_name, location_name,
    status AS character_status, merged_character.type AS character_type, gender, air_date, episode,
    merged_location.type AS location_type, dimension AS location_dimension
FROM merged_episode_links JOIN merged_location_links USING (character_id)
JOIN merged_character USING (character_id) JOIN merged_episode USING (episode_id)
JOIN merged_location USING (location_id)"""

RESIDENT_CHANGES = f"""WITH {WAREHOUSE}, {UPDATES},
steps AS (
    SELECT update_id, id AS location_id, fetched_at,
        lag(update_id) OVER (PARTITION BY id ORDER BY fetched_at, update_id) AS earlier_id
    FROM location_pulls),
newer AS (SELECT update_id, character_id FROM location_pull_links),
older AS (
    SELECT steps.update_id, character_id FROM steps JOIN newer ON newer.update_id = earlier_id
    UNION ALL
    SELECT update_id, character_id FROM steps JOIN bridge_location_character USING (location_id)
    WHERE earlier_id IS NULL),
moves AS (
    SELECT *, 'arrived' AS change_type FROM (FROM newer EXCEPT FROM older)
    UNION ALL SELECT *, 'left' FROM (FROM older EXCEPT FROM newer))
SELECT update_id, character_id, location_id, fetched_at, change_type
FROM moves JOIN steps USING (update_id)"""

_LATEST_PER_TIMESTAMP = """instants AS (
    SELECT DISTINCT ON (id, fetched_at) * FROM character_versions
    ORDER BY id, fetched_at, update_id DESC)"""

CHARACTER_HISTORY = f"""WITH {UPDATES}, {_LATEST_PER_TIMESTAMP},
starts AS (
    FROM instants QUALIFY (character_name, status, "type", gender) IS DISTINCT FROM
        lag((character_name, status, "type", gender)) OVER (PARTITION BY id ORDER BY fetched_at))
SELECT id, (row_number() OVER timeline)::INT AS version_no, character_name, status, "type", gender,
    fetched_at AS valid_from, lead(fetched_at) OVER timeline AS valid_to
FROM starts WINDOW timeline AS (PARTITION BY id ORDER BY fetched_at)"""

APPEARANCES_AS_OF = f"""WITH {UPDATES}, {_LATEST_PER_TIMESTAMP}
SELECT link.update_id, character_id, link.id AS episode_id, link.fetched_at, character_name, status,
    "type" AS character_type
FROM episode_pull_links AS link
ASOF LEFT JOIN instants ON instants.id = character_id AND instants.fetched_at <= link.fetched_at"""


def _dimension_diff_sql(entity: str, *columns: str) -> str:
    diff_exprs = (
        f"""if(earlier."{c}" IS DISTINCT FROM later."{c}", '{c}', NULL)"""
        for c in columns
    )
    return f"""
    SELECT '{entity}' AS entity, coalesce(earlier.id, later.id) AS id,
        CASE WHEN earlier.id IS NULL THEN 'added' WHEN later.id IS NULL THEN 'removed'
            ELSE 'changed' END AS change_type,
        if(change_type = 'changed', concat_ws(',', {", ".join(diff_exprs)}), NULL) AS changed_columns
    FROM dim_{entity} AS earlier FULL JOIN new_dim_{entity} AS later ON earlier.id = later.id
    WHERE changed_columns IS DISTINCT FROM ''"""


SNAPSHOT_DIFF = f"""WITH {WAREHOUSE}, {rebuild_layers_sql("landing_files")}
{_dimension_diff_sql("character", "character_name", "gender", "status", "type")}
UNION ALL {_dimension_diff_sql("episode", "air_date", "episode", "episode_name")}
UNION ALL {_dimension_diff_sql("location", "dimension", "location_name", "type")}"""
