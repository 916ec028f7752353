"""DuckDB SQL equivalents of the plans in `castmill.plans.refresh`."""

from __future__ import annotations

from castmill.plans.layers_sql import (
    FETCHES,
    LINKED_NAMES,
    WAREHOUSE,
    gate,
    rebuild_layers_sql,
    union_per_entity,
)

_GATES = union_per_entity(f"""
    SELECT '<entity>' AS entity, *, bronze_verdict = 'passed' AND silver_verdict = 'passed' AS sound
    FROM (SELECT (SELECT verdict FROM ({gate("new_bronze_<entity>")})) AS bronze_verdict,
        (SELECT verdict FROM ({gate("new_dim_<entity>")})) AS silver_verdict)""")

_BRONZE_OUTCOMES = union_per_entity("""
    SELECT 'bronze_<entity>' AS object_name, bronze_verdict AS status,
        (SELECT count(*) FROM new_bronze_<entity>) AS row_count
    FROM gates WHERE entity = '<entity>'""")

_DIMENSION_OUTCOMES = union_per_entity("""
    SELECT 'dim_<entity>', if(bronze_verdict = 'passed', silver_verdict, 'blocked'),
        (SELECT count(*) FROM new_dim_<entity>)
    FROM gates WHERE entity = '<entity>'""")

_BRIDGE_OUTCOMES = union_per_entity(
    """
    SELECT 'bridge_<entity>_character', if(bronze_verdict = 'passed', 'loaded', 'blocked'),
        (SELECT count(*) FROM new_bridge_<entity>_character)
    FROM gates WHERE entity = '<entity>'""",
    LINKED_NAMES,
)

_VIEW_OUTCOMES = union_per_entity(
    """
    SELECT '<entity>_view', if(bool_and(sound), 'published', 'blocked'),
        (SELECT count(*) FROM new_<entity>_view)
    FROM gates WHERE contains('<entity>', entity)""",
    ("character_episode", "character_location", "character_episode_location"),
)

_OUTCOMES = f"""
SELECT object_name, status, CASE WHEN status <> 'blocked' THEN row_count END AS row_count
FROM ({_BRONZE_OUTCOMES} UNION ALL {_DIMENSION_OUTCOMES} UNION ALL {_BRIDGE_OUTCOMES}
    UNION ALL {_VIEW_OUTCOMES})"""


def _refresh_ctes(pages_table: str) -> str:
    return f"WITH {FETCHES}, {rebuild_layers_sql(pages_table)}, gates AS ({_GATES})"


def _dimension_with_link_counts_sql(entity: str) -> str:
    return f"""{_refresh_ctes("fetched")}
    SELECT *,
        (SELECT count(*) FROM new_bridge_{entity}_character WHERE {entity}_id = id) AS link_count
    FROM new_dim_{entity} WHERE (SELECT sound FROM gates WHERE entity = '{entity}')"""


REFRESH_WAREHOUSE = _refresh_ctes("fetched") + _OUTCOMES

REFRESH_FROM_LANDING = _refresh_ctes("completed") + _OUTCOMES

REFRESH_ENTITY = f"""{_refresh_ctes("landing_files")} {_OUTCOMES}
WHERE object_name IN ('bronze_episode', 'dim_episode', 'bridge_episode_character')"""

REFRESH_CHARACTER = f"""{_refresh_ctes("fetched")}
SELECT * FROM new_dim_character WHERE (SELECT sound FROM gates WHERE entity = 'character')"""

REFRESH_EPISODE = _dimension_with_link_counts_sql("episode")

REFRESH_LOCATION = _dimension_with_link_counts_sql("location")

REFRESH_AFTER_STOP = f"""{_refresh_ctes("fetched")}
SELECT * FROM new_character_episode_location_view WHERE (SELECT bool_and(sound) FROM gates)"""

_RELOADS = union_per_entity(
    """
    SELECT '<entity>' AS table_name, bronze_verdict, if(sound, 'replaced', 'kept') AS "action",
        (SELECT count(*) FROM <entity>) AS rows_before,
        if(sound, (SELECT count(*) FROM new_<entity>), (SELECT count(*) FROM <entity>))
            AS rows_after
    FROM gates WHERE entity = split_part('<entity>', '_', 2)""",
    (
        "dim_character",
        "dim_episode",
        "dim_location",
        "bridge_episode_character",
        "bridge_location_character",
    ),
)

REFRESH_KEEP_LAST_GOOD = f"{_refresh_ctes('landing_files')}, {WAREHOUSE} {_RELOADS}"
