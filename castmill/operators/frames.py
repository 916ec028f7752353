"""Utilities for transforming DataFrames and tuning their query plans."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from castmill.session import get_shuffle_partitions


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )


def with_tags(rows: DataFrame, **tags: object) -> DataFrame:
    """Prepend literal columns that identify the source of the rows in a union."""
    return rows.select(*(F.lit(value).alias(name) for name, value in tags.items()), "*")


def with_columns_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace expensive columns so that each is evaluated once per row.

    Catalyst inlines projected expressions during predicate pushdown, which would parse the same
    text several times. Wrapping them in a generator prevents this.
    """
    passthrough_cols = [name for name in rows.columns if name not in columns]
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select(*passthrough_cols, F.inline(F.array(values)))


def prepare_skew_join(lookup_df: DataFrame) -> DataFrame:
    """Prepare an aggregate for a join on its grouping keys with a potentially skewed table.

    Adaptive query execution splits skewed partitions only if both sides come directly from a
    shuffle. An aggregate is already partitioned by its keys, so it would not be shuffled again. A
    no-op coalesce discards the known partitioning without blocking predicate pushdown.
    """
    return lookup_df.coalesce(max(get_shuffle_partitions(lookup_df.sparkSession), 2))


def latest(rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Return the latest row per key according to ``order_by``, for batch or streaming input.

    Uses an aggregate instead of a window so that hot keys are reduced before the shuffle.
    """
    values = F.struct(*(name for name in rows.columns if name not in keys))
    latest_df = rows.groupBy(*keys).agg(
        F.max_by(values, F.struct(*order_by)).alias("winner")
    )
    return latest_df.select(*keys, "winner.*").select(*rows.columns)


def accepted(validated_df: DataFrame) -> DataFrame:
    """Return the rows that passed validation (``reason`` is null)."""
    return validated_df.filter(F.col("reason").isNull())


def filter_rejected(validated_df: DataFrame) -> DataFrame:
    """Return the rows that failed validation (``reason`` is set)."""
    return validated_df.filter(F.col("reason").isNotNull())


def aggregate_summaries(
    rows: DataFrame, summaries: Iterable[Mapping[str, Column]]
) -> DataFrame:
    """Compute one row per mapping of column names to aggregates, all in a single pass."""
    structs = (
        F.struct(*(value.alias(name) for name, value in summary.items()))
        for summary in summaries
    )
    return rows.agg(F.array(*structs).alias("summaries")).select(F.inline("summaries"))


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame of literal rows, such as a job report, without a Python worker."""
    parsed = F.from_json(F.lit(json.dumps(list(rows))), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(F.inline(parsed))


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame the optimizer knows is empty, so that it can eliminate joins with it."""
    return create_literal_df(spark, [], schema).filter("false")
