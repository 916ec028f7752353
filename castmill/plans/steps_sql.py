"""DuckDB SQL equivalents of the plans in `castmill.plans.steps`."""

from __future__ import annotations

from castmill.plans.layers_sql import (
    FETCHES,
    WAREHOUSE,
    flatten_pages_sql,
    gate,
    loaded,
    parsed,
    rebuild_layers_sql,
    union_per_entity,
)
from castmill.plans.quality_sql import BRONZE_QUALITY_GATE

SOURCE_REST_JSON = f"WITH {FETCHES} SELECT * FROM fetched"

SINK_JSON_LANDING = f"""{SOURCE_REST_JSON}
UNION ALL SELECT url, endpoint, body FROM landing_files ANTI JOIN fetched USING (url)"""

SCAN_JSON_ENVELOPE = (
    f"SELECT url, endpoint, state, record_count FROM ({parsed('landing_files')})"
)

JSON_FIELD = f"""
SELECT response_id, status, document ->> '$.error' AS "error"
FROM ({parsed("api_responses")}) WHERE "error" IS NOT NULL"""

FLATTEN_CHARACTER = flatten_pages_sql("character", "landing_files", "url, record_no,")
FLATTEN_EPISODE = flatten_pages_sql("episode", "landing_files", "url, record_no,")
FLATTEN_LOCATION = flatten_pages_sql("location", "landing_files", "url, record_no,")

URL_IDS = """
SELECT update_id, url, string_split(url, '/')[6] AS piece
FROM (SELECT update_id, unnest(characters) AS url FROM episode_updates)"""

ID_LIST_ENCODE = """
SELECT update_id,
    if(list_count(quoted) = len(quoted), concat('[', array_to_string(quoted, ', '), ']'), NULL)
        AS char_ids,
    if(char_ids IS NULL, 'bad_links', NULL) AS reason
FROM (
    SELECT update_id, ['''' || string_split(url, '/')[6] || '''' FOR url IN residents] AS quoted
    FROM location_updates)"""

SINK_CSV_STAGING = (
    r"""SELECT nullif(COLUMNS(*)::VARCHAR, '') AS "\0" FROM bronze_episode"""
)

LOAD_CSV_BRONZE = loaded("episode", flatten_pages_sql("episode", "landing_files"))

TABLE_RECREATE = loaded("location", flatten_pages_sql("location", "landing_files"))

INSERT_SELECT = f"SELECT * FROM bronze_location UNION ALL {TABLE_RECREATE}"

SCAN_TABLE = f"WITH {WAREHOUSE} SELECT * FROM dim_location"

VIEW_PUBLISH = f"WITH {WAREHOUSE} SELECT * FROM character_location_view"

COUNT_ROWS = f"SELECT table_name, total_rows FROM ({BRONZE_QUALITY_GATE})"

KEY_DUPLICATE_FLAGS = """
SELECT id, (count(*) > 1)::INT AS indicator FROM bronze_character GROUP BY id"""

COUNT_DUPLICATE_KEYS = f"SELECT table_name, duplicate_keys FROM ({BRONZE_QUALITY_GATE})"

FILTER_NULL_KEY = "SELECT * FROM bronze_character WHERE id IS NULL"

COUNT_NULL_KEYS = f"SELECT table_name, null_keys FROM ({BRONZE_QUALITY_GATE})"

QUALITY_GATE = f"WITH {rebuild_layers_sql('landing_files')} " + union_per_entity(
    f"SELECT 'bronze_<entity>' AS table_name, * FROM ({gate('new_bronze_<entity>')})"
)

CAST_INTEGER = (
    f"WITH {WAREHOUSE} SELECT id, int_id AS integer_id FROM cleaned_character"
)

COALESCE_DEFAULT = (
    """SELECT id, "type", ifnull("type", 'unkown') AS filled FROM bronze_character"""
)

TRIM_TEXT = f"""WITH {WAREHOUSE}
SELECT id, name, clean.character_name AS trimmed FROM cleaned_character"""

UPPER_TEXT = """
SELECT upper(gender) AS spelling, count(*) AS row_count FROM bronze_character GROUP BY 1"""

PREDICATE_IN_LIST = """
SELECT id, gender, lower(gender) IN ('male', 'm') AS is_male,
    lower(gender) IN ('female', 'f') AS is_female
FROM bronze_character"""

NORMALIZE_CATEGORY = f"""WITH {WAREHOUSE}
SELECT id, gender, clean.gender AS category FROM cleaned_character"""

PARSE_LONG_DATE = f"""WITH {WAREHOUSE}
SELECT id, air_date, clean.air_date AS air_day FROM cleaned_episode"""

STRIP_LIST_SYNTAX = (
    "SELECT id, translate(char_ids, '[]''', '') AS stripped FROM bronze_episode"
)

SPLIT_TO_ARRAY = f"""
SELECT id, replace(stripped, ',', '|') AS pieces,
    if(stripped = '', 0, len(string_split(stripped, ',')))::INT AS piece_count
FROM ({STRIP_LIST_SYNTAX})"""

UNNEST_ARRAY = (
    f"WITH {WAREHOUSE} SELECT id AS episode_id, piece, character_id FROM pieces_episode"
)
