"""Reports on character appearances and residences."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from castmill.functions.text import is_one_of, season_number
from castmill.model import EPISODE
from castmill.operators.frames import prepare_skew_join, union_all
from castmill.operators.ranking import rank_by_count
from castmill.operators.silver import Silver
from castmill.operators.tiles import tiled_join
from castmill.operators.views import CHARACTER_EPISODE_LOCATION


def has_status(status: str) -> Column:
    """Check whether a character's cleaned status equals ``status``, ignoring ASCII case."""
    return is_one_of(F.col("status"), [status])


def seasonal_appearances(silver: Silver) -> DataFrame:
    """Return appearances with their ``season``, excluding episodes whose code has no season."""
    episodes = silver.episodes.select(
        "episode_id", season_number(F.col("episode")).alias("season")
    )
    return silver.casts.join(episodes.dropna(subset="season"), "episode_id")


def character_summaries(silver: Silver) -> DataFrame:
    """Return each character's episode count, first and last air date, debut and residence count."""
    debut_sort_key = F.when(
        F.col("air_date").isNotNull(), F.struct("air_date", "episode_id")
    )
    appearance_stats = silver.appearances.groupBy("character_id").agg(
        F.count("*").alias("episode_count"),
        F.min("air_date").alias("first_air_date"),
        F.max("air_date").alias("last_air_date"),
        F.min(debut_sort_key)["episode_id"].alias("debut_episode_id"),
    )
    return (
        silver.characters.select("character_id", "character_name")
        .join(appearance_stats, "character_id", "left")
        .join(silver.home_counts, "character_id", "left")
        .fillna(0, ["episode_count", "home_count"])
    )


def cast_profiles(silver: Silver) -> DataFrame:
    """Return each episode's cast size, broken down by gender and status."""
    gender = F.col("gender")
    counts = silver.casts.groupBy("episode_id").agg(
        F.count("*").alias("cast_size"),
        F.count_if(gender == "female").alias("female"),
        F.count_if(gender == "male").alias("male"),
        F.count_if(~gender.isin("female", "male")).alias("other_gender"),
        F.count_if(has_status("alive")).alias("alive"),
        F.count_if(has_status("dead")).alias("dead"),
    )
    return (
        silver.episodes.select("episode_id", "episode_name", "air_date")
        .join(counts, "episode_id", "left")
        .fillna(0, counts.columns[1:])
        .withColumn("female_share", F.try_divide("female", "cast_size"))
    )


def populations(silver: Silver) -> DataFrame:
    """Count each location's residents, with its rank and share within ``location_dimension``."""
    counts = silver.residents.groupBy("location_id").agg(
        F.count("*").alias("residents"),
        F.count_if(has_status("alive")).alias("living_residents"),
    )
    locations = (
        silver.locations.select("location_id", "location_name", "location_dimension")
        .join(counts, "location_id", "left")
        .fillna(0, counts.columns[1:])
    )
    return rank_by_count(locations, "location_dimension", "residents").select(
        *locations.columns,
        F.col("rank").alias("rank_in_dimension"),
        F.try_divide("residents", "group_total").alias("dimension_share"),
    )


def season_leaders(silver: Silver, top: int = 10) -> DataFrame:
    """Return the ``top`` characters by episode count in each season, breaking ties by lowest id.

    Spark applies the row number limit before the shuffle, so large seasons don't cause skew.
    """
    rank_window = Window.partitionBy("season").orderBy(
        F.desc("episode_count"), "character_id"
    )
    counts = (
        seasonal_appearances(silver)
        .groupBy("season", "character_id", "character_name")
        .agg(F.count("*").alias("episode_count"))
    )
    return counts.select(
        "season", F.row_number().over(rank_window).alias("rank_no"), *counts.columns[1:]
    ).filter(F.col("rank_no") <= top)


def home_year_rollup(silver: Silver) -> DataFrame:
    """Roll up the character-episode-location view by location dimension, type and air year.

    Returns row, character and episode counts. ``detail_level`` is the number of columns a row is
    grouped by. The input to each distinct count is reduced to one row per id at the finest grain
    before the rollup expands it.
    """
    rollup_columns = ["location_dimension", "location_type", "air_year"]
    air_year = F.year("air_date").alias("air_year")
    episode_counts = silver.appearances.groupBy("character_id", air_year).agg(
        F.count("*").alias("episodes")
    )
    home_counts = silver.residences.groupBy("character_id", *rollup_columns[:2]).agg(
        F.count("*").alias("homes")
    )
    characters = episode_counts.join(home_counts, "character_id")
    episodes = tiled_join(
        silver.appearances.select("character_id", air_year, "episode_id"),
        home_counts.drop("homes"),
        "character_id",
    ).drop("character_id")

    detail_level = (len(rollup_columns) - F.bit_count(F.grouping_id())).alias(
        "detail_level"
    )
    subtotals = [
        characters.rollup(*rollup_columns).agg(
            detail_level,
            F.sum(F.col("episodes") * F.col("homes")).alias("row_count"),
            F.count_distinct("character_id").alias("character_count"),
        ),
        episodes.distinct()
        .rollup(*rollup_columns)
        .agg(detail_level, F.count_distinct("episode_id").alias("episode_count")),
    ]
    counts = (
        F.max(name).alias(name)
        for name in ("row_count", "character_count", "episode_count")
    )
    return union_all(subtotals).groupBy("detail_level", *rollup_columns).agg(*counts)


def comebacks(silver: Silver, days: int = 365) -> DataFrame:
    """Find character appearances that follow a gap of more than ``days`` days.

    Each window partition has one row per air date, which bounds its size even for the most
    frequent character.
    """
    previous_date = F.lag("return_date").over(
        Window.partitionBy("character_id").orderBy("return_date")
    )
    return (
        silver.appearances.dropna(subset="air_date")
        .groupBy("character_id", F.col("air_date").alias("return_date"))
        .agg(F.min("episode_id").alias("return_episode_id"))
        .select(
            "character_id",
            "return_date",
            previous_date.alias("previous_date"),
            F.datediff("return_date", previous_date).alias("days_away"),
            "return_episode_id",
        )
        .filter(F.col("days_away") > days)
    )


def cohort_retention(silver: Silver) -> DataFrame:
    """Compute yearly character retention for each debut-year cohort.

    The collected sets and window partitions are both bounded by the number of distinct air years.
    """
    active_years = silver.appearances.groupBy("character_id").agg(
        F.collect_set(F.year("air_date")).alias("years")
    )
    active_counts = (
        active_years.selectExpr(
            "array_min(years) AS debut_year", "explode(years) AS air_year"
        )
        .groupBy("debut_year", "air_year")
        .agg(F.count("*").alias("active_characters"))
    )
    cohort_size = F.max("active_characters").over(Window.partitionBy("debut_year"))
    return active_counts.select(
        "debut_year",
        "air_year",
        cohort_size.alias("cohort_size"),
        "active_characters",
        (F.col("active_characters") / cohort_size).alias("retention"),
    )


def main_residences(silver: Silver) -> DataFrame:
    """Return the most common residence of each episode's cast, breaking ties by lowest id."""
    resident_ids = prepare_skew_join(
        silver.residences.select("character_id").distinct()
    )
    resident_counts = (
        silver.table(EPISODE.bridge)
        .join(resident_ids, "character_id")
        .groupBy("episode_id")
        .agg(F.count("*").alias("housed_cast"))
    )
    # Break ties in a separate step so every aggregate uses numeric types, which avoids a sort.
    candidates = (
        silver.view(CHARACTER_EPISODE_LOCATION)
        .groupBy("episode_id", "location_id")
        .count()
        .groupBy("episode_id", "count")
        .agg(F.min("location_id").alias("location_id"))
    )
    top_locations = candidates.groupBy("episode_id").agg(
        F.max_by("location_id", "count").alias("location_id"),
        F.max("count").alias("resident_cast"),
    )
    return (
        top_locations.join(resident_counts, "episode_id")
        .join(silver.locations, "location_id")
        .select(
            "episode_id", "location_id", "location_name", "resident_cast", "housed_cast"
        )
        .withColumn("resident_share", F.col("resident_cast") / F.col("housed_cast"))
    )
