"""DuckDB SQL for the expected final tables of the plans in `castmill.plans.streams`."""

from __future__ import annotations

from castmill.plans.layers_sql import (
    UPDATES,
    VERDICT,
    WAREHOUSE,
    flatten_pages_sql,
    loaded,
    union_per_entity,
)

_SUCCESSFUL_RESPONSES = "(SELECT DISTINCT response_id, endpoint, body FROM api_responses WHERE status = 200)"

STREAM_RESPONSES_TO_BRONZE = loaded(
    "character",
    flatten_pages_sql("character", _SUCCESSFUL_RESPONSES, "response_id, record_no,"),
)

STREAM_CHARACTER_UPSERT = f"WITH {UPDATES} SELECT * FROM newest_characters"

STREAM_LOCATION_BRIDGE = f"""WITH {WAREHOUSE}, {UPDATES}
SELECT * FROM bridge_location_character WHERE location_id NOT IN (SELECT id FROM location_pulls)
UNION ALL SELECT id, character_id FROM location_pull_links WHERE newest"""

STREAM_CHARACTER_EPISODE = f"""WITH {UPDATES},
newest_episodes AS (
    SELECT DISTINCT ON (id) * FROM episode_versions ORDER BY id, fetched_at DESC, update_id DESC)
SELECT character_id, newest_episodes.id AS episode_id, character_name, episode_name, status,
    "type" AS character_type, gender, air_date, episode
FROM newest_episodes JOIN episode_pull_links USING (update_id)
JOIN newest_characters ON newest_characters.id = character_id"""

STREAM_DAILY_GATE = union_per_entity(f"""
    SELECT *, {VERDICT} AS verdict FROM (
        SELECT '<entity>' AS entity, pull_date, count(*) AS total_rows,
            count(*) FILTER (copy_no = 2) AS duplicate_keys,
            count(*) FILTER (id IS NULL) AS null_keys,
            count(*) FILTER (received_at - fetched_at > INTERVAL 1 HOUR) AS late_rows
        FROM (
            SELECT *, fetched_at::DATE AS pull_date,
                row_number() OVER (PARTITION BY fetched_at::DATE, id) AS copy_no
            FROM (SELECT DISTINCT update_id, id, fetched_at, received_at FROM <entity>_updates))
        GROUP BY pull_date)""")

STREAM_FETCH_HEALTH = """
SELECT endpoint, date_trunc('hour', fetched_at) AS hour_start, count(*) AS requests,
    count(*) FILTER (status = 200) AS successes, count(*) FILTER (status <> 200) AS http_errors,
    count(*) FILTER (status IS NULL) AS transport_errors, avg(elapsed_ms) AS mean_elapsed_ms,
    max(elapsed_ms) AS max_elapsed_ms
FROM (SELECT DISTINCT * EXCLUDE (body) FROM api_responses) GROUP BY ALL"""
