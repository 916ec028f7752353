"""Parquet tables that support incremental writes without a full rewrite."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from castmill.operators.frames import create_empty_df, prepare_skew_join, union_all
from castmill.sources.versions import CHANGES, SNAPSHOT, Version, VersionedFolder
from castmill.storage import size_in_bytes

_REMOVED = "_removed"
_VERSION = "_version"

# Deltas up to this size add negligible read overhead, regardless of the snapshot size.
_NEGLIGIBLE_BYTES = 1 << 20


class UpsertTable:
    """A merge-on-read table in which an upsert replaces all rows with a matching key.

    Each upsert is stored as a delta, and reads keep the latest version of each key. Upserts are
    idempotent, so batches can be replayed safely. To keep reads cheap, deltas are compacted into a
    new snapshot once they exceed half the snapshot size or their count reaches ``compact_after``.

    Args:
        key: Merge key columns. Keys may be non-unique or null.
        initial: External data used as the base snapshot without being copied. Missing columns
            are filled with nulls.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        partition_by: Sequence[str] = (),
        initial: DataFrame | None = None,
        compact_after: int = 24,
    ):
        self.spark = spark
        self.folder = VersionedFolder(spark, path)
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names
        self.key = list(key)
        self.partition_by = list(partition_by)
        self.initial = initial
        self.compact_after = compact_after

    def is_new(self) -> bool:
        """Return whether the table has neither initial data nor a committed version."""
        return self.initial is None and self.folder.latest() is None

    def read(self, partition_filter: Column | str = "true") -> DataFrame:
        """Return the current rows. Later writes do not affect the returned DataFrame.

        ``partition_filter`` must only use partition columns that are determined by the key.
        """
        versions = self.folder.current()
        if versions and versions[0].kind == SNAPSHOT:
            base_df = self._scan(versions.pop(0))
        elif self.initial is None:
            base_df = create_empty_df(self.spark, self.schema)
        else:
            base_df = union_all(
                [self.initial, create_empty_df(self.spark, self.schema)]
            )
        base_df = base_df.filter(partition_filter).select(*self.columns)
        if not versions:
            return base_df

        changes_df = union_all(
            self._scan(version).withColumn(_VERSION, F.lit(version.number))
            for version in versions
        ).filter(partition_filter)
        latest_df = changes_df.groupBy(*self.key).agg(F.max(_VERSION).alias(_VERSION))
        latest_df = prepare_skew_join(latest_df)
        if len(versions) > 1:
            changes_df = _null_safe_join(
                changes_df, latest_df, [*self.key, _VERSION], "left_semi"
            )
        upserts_df = changes_df.filter(~F.col(_REMOVED)).select(*self.columns)
        return _null_safe_join(base_df, latest_df, self.key, "left_anti").unionByName(
            upserts_df
        )

    def replace(self, df: DataFrame, label: str = "") -> None:
        """Overwrite the table with a new snapshot."""
        self.folder.commit(self._write(df.select(*self.columns), SNAPSHOT, label))

    def upsert(
        self, df: DataFrame, removal: Column | None = None, label: str = ""
    ) -> None:
        """Upsert rows, replacing all existing rows with a matching key.

        Rows matching ``removal`` are tombstones: they delete their key without being inserted.
        Empty writes are not committed, so idle runs never trigger compaction.
        """
        is_deleted = F.lit(False) if removal is None else removal
        version = self._write(
            df.select(*self.columns, is_deleted.alias(_REMOVED)), CHANGES, label
        )
        if self._scan(version).isEmpty():
            return
        self.folder.commit(version)
        if self._is_overgrown():
            self.replace(self.read(), label)

    def _is_overgrown(self) -> bool:
        base, *deltas = (
            size_in_bytes(self.spark, v.path) for v in self.folder.current()
        )
        return len(deltas) >= self.compact_after or sum(deltas) > max(
            base / 2, _NEGLIGIBLE_BYTES
        )

    def _write(self, df: DataFrame, kind: str, label: str) -> Version:
        version = self.folder.begin(kind, label)
        df.write.parquet(version.path, "append", self.partition_by)
        return version

    def _scan(self, version: Version) -> DataFrame:
        return self.spark.read.schema(f"{self.schema}, {_REMOVED} boolean").parquet(
            version.path
        )


class AppendTable:
    """An append-only table that commits each streaming micro-batch exactly once."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.folder = VersionedFolder(spark, path)
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch unless its ``batch_id`` is already committed."""
        if version := self.folder.begin_once(batch_id):
            df.select(*self.columns).write.parquet(version.path, "append")
            self.folder.commit(version)

    def read(self) -> DataFrame:
        paths = [version.path for version in self.folder.current()]
        return self.spark.read.schema(self.schema).parquet(*paths)


def _null_safe_join(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Perform a semi or anti join using null-safe equality on the join keys."""
    right_df = keys_df.select(*(F.col(name).alias(f"_wanted_{name}") for name in on))
    return df.join(
        right_df, [F.col(name).eqNullSafe(F.col(f"_wanted_{name}")) for name in on], how
    )
