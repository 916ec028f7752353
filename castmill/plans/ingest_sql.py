"""DuckDB reference queries for the expected results of `castmill.plans.ingest`."""

from __future__ import annotations

from castmill.plans.layers_sql import (
    BRONZE_COLUMNS,
    FETCHES,
    REQUIRED_KEYS,
    VERDICT,
    flatten_pages_sql,
    loaded,
    parsed,
    records,
)

_CSV_FIELD = r'(?:"[^"]*")+|[^,\r\n]*'


def _staged_rows_sql(entity: str, lineage_columns: str = "") -> str:
    columns = BRONZE_COLUMNS[entity]
    select_exprs = (
        f"""nullif(fields[{n}], '') AS "{name}\"""" for n, name in enumerate(columns, 1)
    )
    raw_rows_sql = rf"""
    SELECT {lineage_columns} {", ".join(select_exprs)} FROM (
        SELECT file_name, [
            CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(',' || line, ',({_CSV_FIELD})', 1)] AS fields
        FROM (
            SELECT file_name, unnest(regexp_extract_all(body, '(?:"[^"]*"|[^"\r\n])+')[2:]) AS line
            FROM staging_files
            WHERE endpoint = '{entity}'
                AND regexp_extract(body, '^[^\r\n]*') = '{",".join(columns)}'))
    WHERE len(fields) = {len(columns)}"""
    return loaded(entity, raw_rows_sql)


FETCH_PAGES = f"WITH {FETCHES} SELECT url, endpoint, status, outcome, " + (
    "CASE WHEN outcome = 'landed' THEN record_count END AS record_count FROM fetches"
)

LANDING_AUDIT = f"""WITH {FETCHES}
SELECT url, endpoint, state, if(state = 'ready', 'convert', 'fetch') AS next_step FROM audit"""

INGEST_IF_MISSING = f"""WITH {FETCHES}
SELECT url, endpoint, state_before, "action", state AS state_after, record_count
FROM ({parsed("completed")})"""

EXPORT_ENTITY_FILES = f"WITH {FETCHES} " + " UNION ALL ".join(
    f"""SELECT '{entity}.json' AS "path", '{entity}' AS endpoint, count(*) AS document_count,
        coalesce(sum(record_count), 0)::BIGINT AS record_count
    FROM ({parsed("completed")}) WHERE state = 'ready' AND endpoint = '{entity}'
    UNION ALL
    SELECT '{entity}.csv', '{entity}', NULL, count(*) FROM ({flatten_pages_sql(entity, "completed")})"""
    for entity in REQUIRED_KEYS
)

CONVERT_CHARACTER_CSV = flatten_pages_sql("character", "landing_files")
CONVERT_EPISODE_CSV = flatten_pages_sql("episode", "landing_files")
CONVERT_LOCATION_CSV = flatten_pages_sql("location", "landing_files")

LOAD_BRONZE_CHARACTER = _staged_rows_sql("character")
LOAD_BRONZE_EPISODE = _staged_rows_sql("episode")
LOAD_BRONZE_LOCATION = _staged_rows_sql("location")

STAGING_FILE_GATE = f"""
WITH ids AS (
    SELECT file_name, id FROM ({_staged_rows_sql("character", "file_name,")})
    UNION ALL SELECT file_name, id::VARCHAR FROM ({_staged_rows_sql("episode", "file_name,")})
    UNION ALL SELECT file_name, id::VARCHAR FROM ({_staged_rows_sql("location", "file_name,")})),
counted AS (SELECT file_name, id, count(*) AS copies FROM ids GROUP BY ALL)
SELECT *, {VERDICT} AS verdict FROM (
    SELECT file_name, endpoint, coalesce(sum(copies), 0)::BIGINT AS total_rows,
        count(*) FILTER (copies > 1) AS duplicate_keys,
        coalesce(sum(copies) FILTER (id IS NULL), 0)::BIGINT AS null_keys
    FROM staging_files LEFT JOIN counted USING (file_name) GROUP BY file_name, endpoint)"""

CHECK_REQUIRED_FIELDS = f"""
WITH required AS (
    SELECT endpoint, unnest(keys) AS field
    FROM (VALUES {", ".join(map(str, REQUIRED_KEYS.items()))}) AS listed(endpoint, keys)),
findings AS (
    SELECT url, endpoint, 'results' AS field,
        CASE WHEN NOT json_exists(document, '$.results') THEN 'missing'
            WHEN results IS NULL THEN 'not_list' WHEN record_count = 0 THEN 'empty_list' END
            AS problem
    FROM ({parsed("landing_files")})
    WHERE document IS NOT NULL AND endpoint IN (SELECT endpoint FROM required)
    UNION ALL
    SELECT url, endpoint, field,
        CASE WHEN NOT json_exists(record, '$.' || field) THEN 'missing'
            WHEN field IN ('characters', 'residents')
                AND json_type(record, '$.' || field) <> 'ARRAY'
            THEN 'not_list' END
    FROM ({records("landing_files")}) JOIN required USING (endpoint))
SELECT endpoint, field, problem, count(*) AS violations, count(DISTINCT url) AS files
FROM findings WHERE problem IS NOT NULL GROUP BY ALL"""

LANDING_FIELD_INVENTORY = f"""
SELECT endpoint, entry.key AS field,
    CASE WHEN entry.type = 'VARCHAR' THEN 'string'
        WHEN entry.type IN ('NULL', 'BOOLEAN', 'ARRAY', 'OBJECT') THEN lower(entry.type)
        ELSE 'number' END AS json_type,
    count(*) AS records, count(DISTINCT url) AS files, min(landed_at) AS first_landed_at
FROM (FROM ({records("landing_files")}) WHERE json_type(record) = 'OBJECT'),
    LATERAL json_each(record) AS entry
GROUP BY ALL"""

PAGE_FETCH_HISTORY = """
WITH attempts AS (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at, response_id) AS turn
    FROM (SELECT DISTINCT response_id, url, fetched_at, status FROM api_responses))
SELECT url, count(*) AS attempts, count(*) FILTER (status = 200) AS successes,
    last(status ORDER BY turn) AS last_status,
    max(fetched_at) FILTER (status = 200) AS last_success_at,
    count(*) - coalesce(max(turn) FILTER (status = 200), 0) AS failures_since
FROM attempts GROUP BY url"""

_LANDED_IDS = " UNION ALL ".join(
    f"""SELECT url, endpoint, id::VARCHAR AS id
    FROM ({loaded(entity, flatten_pages_sql(entity, "landing_files", "url, endpoint,"))})"""
    for entity in REQUIRED_KEYS
)

PAGES_TO_REFETCH = f"""
SELECT url, endpoint, count(id) AS repeated_ids, count(*) - count(id) AS null_ids
FROM (FROM ({_LANDED_IDS}) QUALIFY id IS NULL OR count(*) OVER (PARTITION BY endpoint, id) > 1)
GROUP BY ALL"""

NEXT_PAGE_REQUESTS = f"""
WITH landed AS (
    SELECT *, document ->> '$.paging.next' AS successor FROM ({parsed("landing_files")}))
SELECT successor AS url, endpoint, min(landed.url) AS named_by FROM landed
WHERE successor <> '' AND successor NOT IN (SELECT url FROM landed WHERE state = 'ready')
GROUP BY successor, endpoint"""
