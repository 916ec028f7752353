"""Rank rows within groups without shuffling an entire group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from castmill.runtime import materialize

PRECEDING_ROWS = (Window.unboundedPreceding, -1)


def rank_by_count(df: DataFrame, group_col: str, count_col: str) -> DataFrame:
    """Add ``rank`` by descending count within each group, and ``group_total``, the sum of counts.

    The rank is 1 plus the number of rows in the group with a higher count. The window runs over
    each group's histogram. Counts that sum to n have at most about sqrt(2n) distinct values, so the
    window stays small even for large groups.
    """
    group_window = Window.partitionBy(group_col)
    higher_counts_window = group_window.orderBy(F.desc(count_col)).rowsBetween(
        *PRECEDING_ROWS
    )
    ranks = (
        df.groupBy(group_col, count_col)
        .agg(F.count("*").alias("tied"))
        .select(
            F.struct(group_col, count_col).alias("_standing"),
            (F.zeroifnull(F.sum("tied").over(higher_counts_window)) + 1).alias("rank"),
            F.sum(F.col("tied") * F.col(count_col))
            .over(group_window)
            .alias("group_total"),
        )
    )
    keyed_df = df.withColumn("_standing", F.struct(group_col, count_col))
    return keyed_df.join(ranks, "_standing").drop("_standing")


def assign_range_partitions(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Range-partition the rows into roughly equal partitions and add each row's partition ID.

    Range boundaries are sampled and can change on recomputation, so the result is materialized.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn(output_col, F.spark_partition_id())
    )


def add_row_numbers(
    df: DataFrame, group_col: str, order_by: Sequence[Column]
) -> DataFrame:
    """Add a 1-based ``position`` within each group. ``order_by`` must not produce ties.

    Rows are numbered within range partitions, then offset by their group's row count in earlier
    partitions.
    """
    partition_key = F.struct(F.col(group_col).alias("group"), "_range")
    partitioned_df = assign_range_partitions(
        df, [group_col, *order_by], "_range"
    ).withColumn("_part", partition_key)
    offset_window = (
        Window.partitionBy("_part.group")
        .orderBy("_part._range")
        .rowsBetween(*PRECEDING_ROWS)
    )
    offsets = (
        partitioned_df.groupBy("_part")
        .count()
        .select(
            "_part", F.zeroifnull(F.sum("count").over(offset_window)).alias("_offset")
        )
    )
    position = F.col("_offset") + F.row_number().over(
        Window.partitionBy("_part").orderBy(*order_by)
    )
    return partitioned_df.join(offsets, "_part").select(
        *df.columns, position.alias("position")
    )
