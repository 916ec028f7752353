"""Hash-bucketed tables that support key lookups without a full table scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from castmill.sources.incremental import UpsertTable

# Default bucket count. Use more for large tables, and never change it for an existing table.
BUCKETS = 16


class BucketedTable:
    """An `UpsertTable` partitioned by the hash bucket of its first key column."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        num_buckets: int = BUCKETS,
    ):
        self.rows = UpsertTable(spark, path, f"{schema}, bucket int", key, ["bucket"])
        self.columns = self.rows.columns[:-1]
        self._id, self._buckets = key[0], num_buckets

    def upsert(
        self, df: DataFrame, removal: Column | None = None, label: str = ""
    ) -> None:
        """Upsert rows, replacing all existing rows with a matching key."""
        bucketed_df = df.withColumn("bucket", self._bucket(self._id)).hint(
            "rebalance", "bucket"
        )
        self.rows.upsert(bucketed_df, removal, label)

    def look_up(self, df: DataFrame, column: str) -> DataFrame:
        """Return rows whose first key column is in ``df[column]``, pruning all other buckets."""
        if self.rows.is_new():
            return self.rows.read().drop("bucket")
        keys_df = df.select(F.col(column).alias("_wanted"))
        [bucket_ids] = keys_df.agg(F.collect_set(self._bucket("_wanted"))).first()
        pruned_df = self.rows.read(F.col("bucket").isin(bucket_ids)).drop("bucket")
        join_condition = F.col(self._id).eqNullSafe(F.col("_wanted"))
        return pruned_df.join(keys_df.distinct(), join_condition, "left_semi")

    def _bucket(self, column: str) -> Column:
        return F.pmod(F.hash(column), F.lit(self._buckets))
