"""Lightweight profiling of data volume and skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from castmill.functions.ids import extract_link_id
from castmill.model import EPISODE, LOCATION, Entity
from castmill.operators.frames import (
    with_columns_once,
    aggregate_summaries,
    with_tags,
    union_all,
)
from castmill.operators.silver import Silver
from castmill.reports.cast import seasonal_appearances

# A HyperLogLog (HLL) sketch with 2^14 buckets uses 8 KB and has a standard error of 0.8%.
_SKETCH_BITS = 14

# Pre-aggregate sketches into this many groups so no single task merges every input partition.
_MERGE_GROUPS = 64


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's null count, maximum value length and approximate distinct count."""
    partial_aggregates = df.groupBy(
        F.pmod(F.spark_partition_id(), F.lit(_MERGE_GROUPS))
    ).agg(
        F.count("*").alias("_rows"),
        *(
            F.struct(
                F.count(name).alias("values"),
                F.max(F.length(F.col(name).cast("string"))).alias("longest"),
                _build_sketch(F.col(name)).alias("sketch"),
            ).alias(name)
            for name in df.columns
        ),
    )
    total_rows = F.zeroifnull(F.sum("_rows"))

    def build_summary(name: str) -> dict[str, Column]:
        partial_stats = F.col(name)
        return {
            "column_name": F.lit(name),
            "total_rows": total_rows,
            "null_values": total_rows - F.zeroifnull(F.sum(partial_stats["values"])),
            "longest": F.max(partial_stats["longest"]),
            "distinct_estimate": F.hll_sketch_estimate(
                F.hll_union_agg(partial_stats["sketch"])
            ),
        }

    return aggregate_summaries(partial_aggregates, map(build_summary, df.columns))


def season_cast_estimates(silver: Silver) -> DataFrame:
    """Count appearances by season and estimate per-season and cumulative distinct characters.

    The unpartitioned window stays small: it holds one sketch per season, and season numbers have
    at most four digits.
    """
    seasons = (
        seasonal_appearances(silver)
        .groupBy("season")
        .agg(
            F.count("*").alias("appearances"),
            _build_sketch(F.col("character_id")).alias("sketch"),
        )
    )
    cumulative_sketch = F.hll_union_agg("sketch").over(Window.orderBy("season"))
    return seasons.select(
        "season",
        "appearances",
        F.hll_sketch_estimate("sketch").alias("season_characters"),
        F.hll_sketch_estimate(cumulative_sketch).alias("characters_so_far"),
    )


def link_quantiles(silver: Silver, percents: Sequence[int] = (50, 90, 99)) -> DataFrame:
    """Compute quantiles of cast size, appearances per character and residents per location.

    Counts that sum to n have at most about sqrt(2n) distinct values, so their histogram is as
    compact as a sketch while giving exact quantiles.
    """
    measures = {
        "cast_size": (EPISODE.bridge, "episode_id"),
        "appearances": (EPISODE.bridge, "character_id"),
        "residents": (LOCATION.bridge, "location_id"),
    }
    counts = union_all(
        with_tags(
            silver.table(bridge).groupBy(key).agg(F.count("*").alias("links")),
            measure=name,
        )
        for name, (bridge, key) in measures.items()
    )
    measure_window = Window.partitionBy("measure")
    histogram = (
        counts.groupBy("measure", "links")
        .count()
        .select(
            "measure",
            "links",
            F.sum("count").over(measure_window).alias("population"),
            F.sum("count").over(measure_window.orderBy("links")).alias("up_to"),
        )
    )
    return (
        histogram.withColumn("pct", F.explode(F.lit(list(percents))))
        .filter("100 * up_to >= pct * population")
        .groupBy("measure", "pct", "population")
        .agg(F.max("links").alias("largest"), F.min("links").alias("estimate"))
    )


def find_frequent_characters(
    updates: DataFrame, entity: Entity, support_denominator: int = 200
) -> DataFrame:
    """Return exact link counts for characters with at least ``1 / support_denominator`` of links."""
    urls = updates.select(F.explode(entity.link_key).alias("url"))
    counts = (
        with_columns_once(urls, character_id=extract_link_id(F.col("url")))
        .dropna(subset="character_id")
        .groupBy("character_id")
        .agg(F.count("*").alias("link_estimate"))
    )
    total_links = counts.agg(F.sum("link_estimate")).scalar()
    return counts.filter(F.col("link_estimate") * support_denominator >= total_links)


def _build_sketch(column: Column) -> Column:
    """Build an HLL sketch, hashing values first because the sketch ignores empty strings."""
    return F.hll_sketch_agg(
        F.when(column.isNotNull(), F.xxhash64(column)), _SKETCH_BITS
    )
