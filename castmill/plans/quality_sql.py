"""DuckDB SQL equivalents of the plans in `castmill.plans.quality`."""

from __future__ import annotations

from castmill.plans.layers_sql import (
    BRONZE_LIMITS,
    LINKED_NAMES,
    WAREHOUSE,
    ascii_lower,
    gate,
    link_id_sql,
    union_per_entity,
)

BRONZE_QUALITY_GATE = union_per_entity(
    f"SELECT 'bronze_<entity>' AS table_name, * FROM ({gate('bronze_<entity>')})"
)

GATE_NAMED_TABLES = f"WITH {WAREHOUSE} " + " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, * FROM ({gate(table, key)})"
    for table, key in {
        "character_updates": ("id",),
        "api_responses": ("url", "fetched_at"),
        "lineitem": ("l_orderkey", "l_linenumber"),
        "bridge_episode_character": ("episode_id", "character_id"),
        "character_episode_view": ("episode_id", "character_id"),
    }.items()
)

SILVER_QUALITY_GATE = f"WITH {WAREHOUSE} " + union_per_entity(f"""
    SELECT 'dim_<entity>' AS table_name, 'candidate' AS stage, *
    FROM ({gate("(SELECT int_id AS id FROM cleaned_<entity>)")})
    UNION ALL SELECT 'dim_<entity>', 'loaded', * FROM ({gate("dim_<entity>")})""")

CHECK_LINK_URLS = f"""
WITH lists AS (
    SELECT 'episode' AS entity, update_id, characters AS urls FROM episode_updates
    UNION SELECT 'location', update_id, residents FROM location_updates),
links AS (
    SELECT *, {link_id_sql("url")} AS character_id FROM (
        SELECT entity, update_id, generate_subscripts(urls, 1)::INT AS link_no, unnest(urls) AS url
        FROM lists))
SELECT entity, update_id, link_no, url,
    CASE WHEN url IS NULL THEN 'null_link' WHEN len(string_split(url, '/')) < 6 THEN 'too_short'
        WHEN character_id IS NULL THEN 'not_integer'
        WHEN link_no > min(link_no) OVER (PARTITION BY entity, update_id, character_id)
        THEN 'repeated' END AS problem
FROM links QUALIFY problem IS NOT NULL"""

CHECK_VARCHAR_LENGTH = " UNION ALL ".join(
    f"""
    SELECT '{entity}_updates' AS table_name, '{name}' AS column_name, {limit} AS length_limit,
        max(length({name}))::INT AS longest,
        count(*) FILTER (regexp_full_match(substr({name}, {limit + 1}), ' +')) AS cut_values,
        count(*) FILTER (regexp_matches(substr({name}, {limit + 1}), '[^ ]')) AS refused_values
    FROM {entity}_updates"""
    for entity, limits in BRONZE_LIMITS.items()
    for name, limit in limits.items()
)

CHECK_PRIMARY_KEY = f"WITH {WAREHOUSE} " + union_per_entity("""
    SELECT '<entity>' AS entity, int_id AS id, count(*) AS row_count,
        count(DISTINCT cleaned_<entity>.id) AS spellings,
        if(int_id IS NULL, 'null_key', 'duplicate_key') AS violation
    FROM cleaned_<entity> GROUP BY int_id HAVING int_id IS NULL OR count(*) > 1""")

CHECK_COMPOSITE_KEY = f"WITH {WAREHOUSE} " + union_per_entity(
    """
    SELECT '<entity>' AS entity, id AS parent_id, character_id, count(*) AS pair_count,
        if(id IS NULL OR character_id IS NULL, 'null_key', 'duplicate_key') AS violation
    FROM pieces_<entity> GROUP BY id, character_id HAVING violation = 'null_key' OR count(*) > 1""",
    LINKED_NAMES,
)

_STRICT_DIMENSIONS = union_per_entity("""
    SELECT 'dim_<entity>' AS table_name, count(*) AS candidate_rows,
        count(*) FILTER ((id IS NOT NULL AND int_id IS NULL) OR bad_date OR too_long) AS bad_values,
        count(*) FILTER (id IS NULL) AS null_keys,
        (SELECT count(int_id) FROM (
            SELECT int_id FROM cleaned_<entity> GROUP BY ALL HAVING count(*) > 1)) AS duplicate_keys
    FROM cleaned_<entity>""")

_STRICT_BRIDGES = union_per_entity(
    """
    SELECT 'bridge_<entity>_character', count(*), count(*) FILTER (character_id IS NULL),
        count(*) FILTER (id IS NULL),
        (SELECT count(*) FILTER (id IS NOT NULL AND character_id IS NOT NULL) FROM (
            SELECT id, character_id FROM pieces_<entity> GROUP BY ALL HAVING count(*) > 1))
    FROM pieces_<entity>""",
    LINKED_NAMES,
)

STRICT_LOAD_VERDICTS = f"""WITH {WAREHOUSE}
SELECT *, bad_values = 0 AND null_keys = 0 AND duplicate_keys = 0 AS accepted
FROM ({_STRICT_DIMENSIONS} UNION ALL {_STRICT_BRIDGES})"""

_REJECTS = union_per_entity(
    """
    SELECT '<entity>' AS entity, id::VARCHAR AS raw_id, name AS raw_name,
        coalesce(fault, 'conflicting_id') AS reason
    FROM cleaned_<entity> WHERE fault IS NOT NULL OR int_id NOT IN (SELECT id FROM dim_<entity>)"""
)

DIMENSION_REJECTS = f"WITH {WAREHOUSE} {_REJECTS}"

LAYER_RECONCILIATION = f"WITH {WAREHOUSE}, rejects AS ({_REJECTS}) " + union_per_entity(
    """
    SELECT '<entity>' AS entity, (SELECT count(*) FROM bronze_<entity>) AS bronze_rows,
        (SELECT count(*) FROM rejects WHERE rejects.entity = '<entity>') AS rejected_rows,
        (SELECT count(*) - count(DISTINCT int_id) FROM cleaned_<entity>
            WHERE fault IS NULL AND int_id IN (SELECT id FROM dim_<entity>)) AS merged_copies,
        (SELECT count(*) FROM dim_<entity>) AS silver_rows,
        (SELECT count(DISTINCT <entity>_id) FROM character_episode_location_view) AS gold_ids"""
)

ORPHAN_LINKS = f"WITH {WAREHOUSE} " + union_per_entity(
    """
    SELECT * FROM (
        SELECT '<entity>' AS entity, <entity>_id AS parent_id, character_id,
            <entity>_id NOT IN (SELECT id FROM dim_<entity>) AS parent_missing,
            character_id NOT IN (SELECT id FROM dim_character) AS character_missing
        FROM bridge_<entity>_character)
    WHERE parent_missing OR character_missing""",
    LINKED_NAMES,
)

MISSING_CHARACTER_REQUESTS = f"""WITH {WAREHOUSE}
SELECT character_id, 'https://catalog.example/api/character/' || character_id AS url,
    count(episode_id) AS episode_links, count(location_id) AS location_links
FROM (FROM bridge_episode_character UNION ALL BY NAME FROM bridge_location_character)
ANTI JOIN cleaned_character ON int_id = character_id
GROUP BY character_id"""

UNLINKED_DIMENSION_ROWS = f"WITH {WAREHOUSE} " + " UNION ALL ".join(
    f"""
    SELECT 'character_{parent}_view' AS view_name, '{entity}' AS entity, id, {entity}_name AS name
    FROM dim_{entity} WHERE id NOT IN (SELECT {entity}_id FROM {relation})"""
    for parent, relation in (
        ("episode", "character_episode_view"),
        ("location", "homes"),
    )
    for entity in ("character", parent)
)

LOCATION_VIEW_FIX_IMPACT = f"""WITH {WAREHOUSE},
sides AS (
    SELECT location_id, 'legacy' AS side FROM character_location_as_written
    UNION ALL SELECT location_id, 'corrected' FROM character_location_view
    UNION ALL SELECT location_id, 'shared'
    FROM (FROM character_location_as_written INTERSECT ALL FROM character_location_view))
SELECT location_id, count(*) FILTER (side = 'legacy') AS legacy_rows,
    count(*) FILTER (side = 'corrected') AS corrected_rows,
    count(*) FILTER (side = 'shared') AS shared_rows,
    NOT (legacy_rows = corrected_rows AND corrected_rows = shared_rows) AS differs
FROM sides GROUP BY location_id"""

DEFAULT_FILL_REPORT = " UNION ALL ".join(
    f"""
    SELECT 'bronze_{entity}' AS table_name, '{name}' AS column_name, count(*) AS total_rows,
        count(*) FILTER ("{name}" IS NULL
            OR ('{name}' = 'gender' AND lower("{name}") NOT IN ('male', 'm', 'female', 'f')))
            AS defaulted,
        count(*) FILTER (regexp_matches("{name}", '^ | $') AND regexp_matches("{name}", '[^ ]'))
            AS padded,
        count(*) FILTER (regexp_full_match("{name}", ' *')) AS blank
    FROM bronze_{entity}"""
    for entity, column_names in {
        "character": ("name", "status", "type", "gender"),
        "episode": ("name", "episode"),
        "location": ("type", "dimension"),
    }.items()
    for name in column_names
)

NAMESAKE_CHARACTERS = rf"""WITH {WAREHOUSE},
keyed AS (
    SELECT id AS character_id,
        trim(regexp_replace({ascii_lower("character_name")}, '[ \t\n\r\xa0]+', ' ', 'g'), ' ')
            AS name_key
    FROM dim_character)
SELECT *, count(*) OVER same AS group_size, min(character_id) OVER same AS first_id
FROM keyed WHERE name_key NOT IN ('', 'unknown')
WINDOW same AS (PARTITION BY name_key) QUALIFY group_size > 1"""
