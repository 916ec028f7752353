"""Skew-resistant helpers for joins and row numbering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from castmill.operators.ranking import PRECEDING_ROWS
from castmill.runtime import materialize

# Broadcast threshold for lookup tables, in values of about eight bytes each.
BROADCAST_VALUES = 2_000_000


def materialize_lookup(
    rows: DataFrame, values_per_row: Column | None = None
) -> DataFrame:
    """Materialize a lookup table for a broadcast join if its measured size allows, else a shuffle.

    ``values_per_row`` gives the size of rows that contain arrays or text. The materialized copy has
    no partitioning of its own, so adaptive execution can split a skewed key on the other side.
    """
    row_size = F.lit(len(rows.columns)) if values_per_row is None else values_per_row
    observation = Observation()
    lookup_df = materialize(
        rows.observe(observation, F.zeroifnull(F.sum(row_size)).alias("values"))
    )
    return (
        F.broadcast(lookup_df)
        if observation.get["values"] <= BROADCAST_VALUES
        else lookup_df
    )


def apply_bloom_filter(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key``, a 64-bit hash, is in ``keys_df``, plus some false positives.

    The filter has at most a million 64-bit blocks regardless of the key count, so it can always be
    broadcast. With five million keys, the false positive rate is about 1 in 80.
    """
    block_index = F.shiftrightunsigned(key, 44)
    mask = F.expr(
        " | ".join(f"shiftleft(1L, int({key} >> {6 * i} & 63))" for i in range(3))
    )
    bloom_df = keys_df.groupBy(block_index.alias("_cell")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (block_index == F.col("_cell")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return rows.join(F.broadcast(bloom_df), might_contain, "semi")


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with an existing column."""
    existing_names = {column.lower() for column in rows.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def with_rank(
    rows: DataFrame, name: str, group: Column, bucket: Column, order: Sequence[Column]
) -> DataFrame:
    """Add a struct with each row's zero-based ``rank`` in its group and the group size, ``of``.

    Each group is ordered by ``bucket``, then by ``order``. Buckets are sorted independently, and
    their row numbers are offset by the sizes of the preceding buckets. Null is a regular group.
    """
    key_col = unique_column_name(rows, "lane")
    sizes_col = unique_column_name(rows, "sizes")
    bucketed_df = rows.withColumn(
        key_col, F.struct(group.alias("group"), bucket.alias("lane"))
    )
    group_window = Window.partitionBy(F.col(key_col).group)
    preceding_window = group_window.orderBy(F.col(key_col).lane).rowsBetween(
        *PRECEDING_ROWS
    )
    counts = F.struct(
        F.zeroifnull(F.sum("count").over(preceding_window)).alias("before"),
        F.sum("count").over(group_window).alias("total"),
    )
    offsets = (
        bucketed_df.groupBy(key_col).count().select(key_col, counts.alias(sizes_col))
    )
    rank = (
        F.col(sizes_col).before
        + F.row_number().over(Window.partitionBy(key_col).orderBy(*order))
        - 1
    )
    rank_struct = F.struct(rank.alias("rank"), F.col(sizes_col).total.alias("of"))
    return (
        bucketed_df.join(offsets, key_col)
        .withColumn(name, rank_struct)
        .drop(key_col, sizes_col)
    )
