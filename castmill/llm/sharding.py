"""Stratified sharding that preserves the corpus's source distribution in every shard.

Each source is shuffled by a seeded hash and spaced evenly over the interval from 0 to 1. Sorting by
these fractional ranks interleaves the sources proportionally, so shards are simply equal-sized
contiguous ranges, and any prefix of a shard also matches the source distribution.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castmill.llm.tables import unique_column_name, with_rank
from castmill.runtime import materialize

# Minimum buckets (lanes) per group and approximate maximum rows per bucket, for both sorts.
_LANES, _LANE_ROWS = 1024, 200_000


def assign_shards(documents: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Add or replace ``shard`` and ``slot``, the row's zero-based position within its shard.

    Shard row counts differ by at most one, and the result depends only on ``doc_id``, ``source``
    and the seed. Null is treated as a separate source. Rows with duplicate or null ids each get a
    slot, and duplicate texts get no special handling. All columns pass through two shuffles, so
    select only those you need.
    """
    row_count = documents.count()
    n_buckets = max(_LANES, row_count // _LANE_ROWS)
    rank_col = unique_column_name(documents, "peer")
    fraction_col = unique_column_name(documents, "fraction")
    source, doc_id = F.col("source"), F.col("doc_id")

    id_hash = F.xxhash64(F.lit(seed), doc_id)
    shuffled_df = with_rank(
        documents,
        rank_col,
        source,
        F.pmod(id_hash, F.lit(n_buckets)),
        [id_hash, doc_id],
    )
    # Give each source its own offset; otherwise all single-row sources would land in one shard.
    fractional_rank = (
        F.col(rank_col).rank + _hash_to_unit_interval(F.xxhash64(F.lit(seed), source))
    ) / F.col(rank_col).of
    ranked_df = materialize(
        shuffled_df.withColumn(fraction_col, fractional_rank).drop(rank_col)
    )

    bucket = F.floor(F.col(fraction_col) * n_buckets)
    interleaved_df = with_rank(
        ranked_df, rank_col, F.lit(0), bucket, [F.col(fraction_col), source]
    )
    shard_sql = f"{rank_col}.rank * {shards} div {rank_col}.of"
    shard_start_sql = f"(({shard_sql}) * {rank_col}.of + {shards - 1}) div {shards}"
    shard_columns = {
        "shard": F.expr(f"int({shard_sql})"),
        "slot": F.expr(f"{rank_col}.rank - {shard_start_sql}"),
    }
    return interleaved_df.withColumns(shard_columns).drop(rank_col, fraction_col)


def write_shards(documents: DataFrame, path: str, shards: int, seed: int = 0) -> None:
    """Write a new Parquet dataset partitioned by shard, with file names in ``slot`` order."""
    sharded_df = assign_shards(documents, shards, seed)
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def _hash_to_unit_interval(hash_value: Column) -> Column:
    """Map a hash to the open interval (0, 1)."""
    return (F.pmod(hash_value, F.lit(1 << 20)) + 0.5) / (1 << 20)
