"""DuckDB reference queries for the expected results of `castmill.plans.analytics`.

Estimates, models and iterative graph metrics have no reference query; tests check them against
their own bounds instead.
"""

from __future__ import annotations

from castmill.plans.layers_sql import WAREHOUSE, ascii_lower, link_id_sql

CHARACTER_APPEARANCE_SUMMARY = f"""WITH {WAREHOUSE}
SELECT people.character_id, people.character_name, count(episode_id) AS episode_count,
    min(air_date) AS first_air_date, max(air_date) AS last_air_date,
    first(episode_id ORDER BY air_date, episode_id) FILTER (air_date IS NOT NULL)
        AS debut_episode_id,
    (SELECT count(*) FROM homes WHERE homes.character_id = people.character_id) AS home_count
FROM people LEFT JOIN character_episode_view USING (character_id)
GROUP BY people.character_id, people.character_name"""

EPISODE_CAST_PROFILE = f"""WITH {WAREHOUSE}
SELECT episode_id, shows.episode_name, shows.air_date, count(character_id) AS cast_size,
    count(*) FILTER (gender = 'female') AS female, count(*) FILTER (gender = 'male') AS male,
    count(*) FILTER (gender = 'unkown') AS other_gender,
    count(*) FILTER ({ascii_lower("status")} = 'alive') AS alive,
    count(*) FILTER ({ascii_lower("status")} = 'dead') AS dead,
    female / nullif(cast_size, 0) AS female_share
FROM shows LEFT JOIN character_episode_view USING (episode_id)
GROUP BY episode_id, shows.episode_name, shows.air_date"""

LOCATION_POPULATION = f"""WITH {WAREHOUSE},
counted AS (
    SELECT location_id, places.location_name, places.location_dimension,
        count(character_id) AS residents,
        count(*) FILTER ({ascii_lower("status")} = 'alive') AS living_residents
    FROM places LEFT JOIN homes USING (location_id) GROUP BY ALL)
SELECT *,
    rank() OVER (PARTITION BY location_dimension ORDER BY residents DESC) AS rank_in_dimension,
    residents / nullif(sum(residents) OVER (PARTITION BY location_dimension), 0) AS dimension_share
FROM counted"""

SEASONAL_APPEARANCES = f"""WITH {WAREHOUSE}
SELECT regexp_extract(episode, '[0-9]+')::INT AS season, character_id, character_name
FROM character_episode_view WHERE regexp_full_match(episode, '[sS][0-9]{{1,4}}[eE][0-9]{{1,4}}')"""

TOP_CHARACTERS_PER_SEASON = f"""
SELECT season,
    (row_number() OVER (PARTITION BY season ORDER BY count(*) DESC, character_id))::INT AS rank_no,
    character_id, character_name, count(*) AS episode_count
FROM ({SEASONAL_APPEARANCES}) GROUP BY season, character_id, character_name QUALIFY rank_no <= 10"""

APPEARANCE_ROLLUP = f"""WITH {WAREHOUSE}
SELECT (3 - grouping(location_dimension) - grouping(location_type) - grouping(air_year))::INT
        AS detail_level,
    location_dimension, location_type, air_year, count(*) AS row_count,
    count(DISTINCT character_id) AS character_count, count(DISTINCT episode_id) AS episode_count
FROM (SELECT *, year(air_date)::INT AS air_year FROM character_episode_location_view)
GROUP BY ROLLUP (location_dimension, location_type, air_year) HAVING count(*) > 0"""

CHARACTER_COMEBACKS = f"""WITH {WAREHOUSE}
SELECT character_id, air_date AS return_date,
    lag(air_date) OVER (PARTITION BY character_id ORDER BY air_date) AS previous_date,
    (return_date - previous_date)::INT AS days_away, min(episode_id) AS return_episode_id
FROM character_episode_view WHERE air_date IS NOT NULL
GROUP BY character_id, air_date QUALIFY days_away > 365"""

DEBUT_COHORT_RETENTION = f"""WITH {WAREHOUSE},
active AS (
    SELECT DISTINCT character_id, year(air_date)::INT AS air_year
    FROM character_episode_view WHERE air_date IS NOT NULL),
debuts AS (
    SELECT character_id, min(air_year) AS debut_year,
        count(*) OVER (PARTITION BY debut_year) AS cohort_size
    FROM active GROUP BY character_id)
SELECT debut_year, air_year, cohort_size, count(*) AS active_characters,
    count(*) / cohort_size AS retention
FROM active JOIN debuts USING (character_id) GROUP BY debut_year, air_year, cohort_size"""

EPISODE_MAIN_RESIDENCE = f"""WITH {WAREHOUSE},
fullest AS (
    SELECT episode_id, location_id, location_name, count(*) AS resident_cast
    FROM character_episode_location_view GROUP BY episode_id, location_id, location_name
    QUALIFY row_number() OVER (PARTITION BY episode_id ORDER BY count(*) DESC, location_id) = 1),
housed AS (
    SELECT episode_id, count(DISTINCT character_id) AS housed_cast
    FROM character_episode_location_view GROUP BY episode_id)
SELECT *, resident_cast / housed_cast AS resident_share
FROM fullest JOIN housed USING (episode_id)"""

CO_APPEARANCE_PAIRS = f"""WITH {WAREHOUSE},
roles AS (
    SELECT character_id, episode_id, air_date, count(*) OVER (PARTITION BY character_id) AS episodes
    FROM character_episode_view)
SELECT a.character_id AS character_a, b.character_id AS character_b, count(*) AS shared_episodes,
    count(*) / (a.episodes + b.episodes - count(*)) AS jaccard, min(a.air_date) AS first_air_date
FROM roles AS a JOIN roles AS b ON a.episode_id = b.episode_id AND a.character_id < b.character_id
GROUP BY a.character_id, b.character_id, a.episodes, b.episodes HAVING count(*) >= 2"""

SIMILAR_EPISODES = f"""WITH {WAREHOUSE},
roles AS (
    SELECT *, count(*) OVER (PARTITION BY episode_id) AS members
    FROM bridge_episode_character QUALIFY members >= 5)
SELECT a.episode_id AS episode_a, b.episode_id AS episode_b, count(*) AS shared_characters,
    count(*) / (a.members + b.members - count(*)) AS jaccard
FROM roles AS a JOIN roles AS b ON a.character_id = b.character_id AND a.episode_id < b.episode_id
GROUP BY a.episode_id, b.episode_id, a.members, b.members HAVING jaccard >= 0.7"""

APPROX_LINK_QUANTILES = f"""WITH {WAREHOUSE},
counts AS (
    SELECT 'cast_size' AS measure, count(*) AS links
    FROM bridge_episode_character GROUP BY episode_id
    UNION ALL SELECT 'appearances', count(*) FROM bridge_episode_character GROUP BY character_id
    UNION ALL SELECT 'residents', count(*) FROM bridge_location_character GROUP BY location_id)
SELECT measure, pct, len(ordered) AS population, ordered[-1] AS largest,
    ordered[(pct * len(ordered) + 99) // 100] AS estimate
FROM (
    SELECT measure, list(links ORDER BY links) AS ordered, unnest([50, 90, 99]) AS pct
    FROM counts GROUP BY measure)"""

FREQUENT_CHARACTERS = f"""
SELECT {link_id_sql("url")} AS character_id, count(*) AS link_estimate
FROM (SELECT unnest(characters) AS url FROM episode_updates)
WHERE character_id IS NOT NULL GROUP BY character_id
QUALIFY 200 * count(*) >= sum(count(*)) OVER ()"""

CAREER_COUNTS = f"""WITH {WAREHOUSE}
SELECT people.character_id, count(episode_id) AS episode_count,
    count(DISTINCT year(air_date)) AS year_count,
    (SELECT count(*) FROM homes WHERE homes.character_id = people.character_id) AS home_count
FROM people LEFT JOIN character_episode_view USING (character_id) GROUP BY people.character_id"""
