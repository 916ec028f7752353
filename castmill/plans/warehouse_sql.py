"""DuckDB SQL for the expected results of the plans in `castmill.plans.warehouse`."""

from __future__ import annotations

from castmill.plans.layers_sql import WAREHOUSE

_SELECT_ALL_FROM = f"WITH {WAREHOUSE} SELECT * FROM "

DIM_CHARACTER = DATABASE_ROUND_TRIP = _SELECT_ALL_FROM + "dim_character"
DIM_EPISODE = JDBC_TABLE_IO = _SELECT_ALL_FROM + "dim_episode"
DIM_LOCATION = _SELECT_ALL_FROM + "dim_location"
BRIDGE_EPISODE_CHARACTER = _SELECT_ALL_FROM + "bridge_episode_character"
BRIDGE_LOCATION_CHARACTER = _SELECT_ALL_FROM + "bridge_location_character"

CHARACTER_EPISODE_VIEW = CHARACTER_EPISODE = _SELECT_ALL_FROM + "character_episode_view"
CHARACTER_LOCATION_VIEW = CHARACTER_LOCATION = (
    _SELECT_ALL_FROM + "character_location_view"
)
CHARACTER_LOCATION_AS_WRITTEN = _SELECT_ALL_FROM + "character_location_as_written"
CHARACTER_EPISODE_LOCATION_VIEW = _SELECT_ALL_FROM + "character_episode_location_view"
CHARACTER_EPISODE_LOCATION = CHARACTER_EPISODE_LOCATION_VIEW

MATERIALIZE_GOLD_BY_YEAR = f"""WITH {WAREHOUSE}
SELECT year(air_date)::INT AS air_year, count(*) AS row_count,
    count(DISTINCT character_id) AS character_count, count(DISTINCT episode_id) AS episode_count,
    count(DISTINCT location_id) AS location_count
FROM character_episode_location_view GROUP BY ALL"""

EXPORT_EPISODE_DOCUMENTS = f"""WITH {WAREHOUSE}
SELECT episode_id, shows.episode_name, shows.air_date, count(character_id) AS cast_size,
    coalesce(string_agg(character_id, ',' ORDER BY character_id), '') AS cast_ids,
    coalesce(string_agg(character_name, '|' ORDER BY character_id), '') AS cast_names
FROM shows LEFT JOIN character_episode_view USING (episode_id) GROUP BY ALL"""
