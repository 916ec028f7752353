"""Stream deduplication backed by files instead of the state store.

Both new rows and duplicates can arrive any number of days late, so no watermark could safely evict
state. However, duplicates share the same ``fetched_at``, and ids increase in arrival order. Keys
are therefore partitioned by day, and a batch reads only the files that could contain its ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from castmill.storage import exists


class DayLedger:
    """Processed keys, partitioned by ``fetched_at`` date. The first key column must be numeric.

    A batch must record its keys after all its other writes. A replayed batch then either sees the
    same rows as new again, or finds its writes already committed.
    """

    def __init__(self, spark: SparkSession, path: str, key_schema: str):
        self.spark = spark
        self.path = path
        self.schema = key_schema
        self.key = StructType.fromDDL(key_schema).names

    def unseen(self, df: DataFrame) -> DataFrame:
        """Deduplicate by key and drop rows whose key is already recorded.

        The distinct dates are few enough to collect to the driver.
        """
        id_col = F.col(self.key[0])
        day_col = F.expr("string(date(fetched_at))")
        deduped_df = df.dropDuplicates(self.key)
        if not exists(self.spark, self.path):
            return deduped_df
        days, min_id, max_id = df.agg(
            F.collect_set(day_col), F.min(id_col), F.max(id_col)
        ).first()
        partition_paths = (f"{self.path}/day={day}" for day in days)
        paths = [path for path in partition_paths if exists(self.spark, path)]
        seen_df = (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*paths)
        )
        return deduped_df.join(
            seen_df.filter(id_col.between(min_id, max_id)), self.key, "left_anti"
        )

    def note(self, df: DataFrame) -> None:
        """Record the keys in ``df`` as processed."""
        keys_df = df.select(*self.key, F.col("fetched_at").cast("date").alias("day"))
        keys_df.hint("rebalance", "day").write.parquet(self.path, "append", "day")
