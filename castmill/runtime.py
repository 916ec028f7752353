"""Utilities for scratch storage, materializing DataFrames and running concurrent Spark jobs."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from castmill.session import is_local
from castmill.storage import resolve_hadoop_path, make_folder

Item = TypeVar("Item")
Result = TypeVar("Result")

# Subdirectory of the shared directory that holds all scratch files for this process.
_PROCESS_FOLDER = f"castmill-{uuid.uuid4().hex}"

_SCOPE: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may go without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="castmill-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared directory."""
    parent_dir = _SCOPE.get() or f"{get_shared_folder(spark)}/{_PROCESS_FOLDER}"
    return f"{parent_dir}/{prefix}-{uuid.uuid4().hex}"


def clear_scratch(spark: SparkSession) -> None:
    """Delete this process's scratch directories. Call only when no DataFrame depends on them."""
    _remove_process_scratch(spark, f"{get_shared_folder(spark)}/{_PROCESS_FOLDER}")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete all scratch directories created inside the context on exit.

    This prevents long-running jobs from accumulating scratch files across batches.
    """
    scope_dir = new_scratch_path(spark, "scope")
    token = _SCOPE.set(scope_dir)
    try:
        yield
    finally:
        _SCOPE.reset(token)
        _remove_process_scratch(spark, scope_dir)


def materialize(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, by default in the same session.

    This truncates lineage, and the result survives executor loss. It also gives Spark accurate
    size statistics, so a broadcast join is chosen only when it is safe.
    """
    path = new_scratch_path(rows.sparkSession, "rows")
    rows.write.parquet(path)
    return (reader or rows.sparkSession).read.schema(rows.schema).parquet(path)


def materialize_with_count(
    rows: DataFrame, weight: Column | str | None = None
) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and count its rows in the same pass.

    If ``weight`` is given, sum that numeric or boolean column instead of counting rows.
    """
    observation = Observation()
    weight = (
        F.col(weight)
        if isinstance(weight, str)
        else F.lit(1 if weight is None else weight)
    )
    total = F.zeroifnull(F.sum(weight.cast("bigint")))
    return (
        materialize(rows.observe(observation, total.alias("total"))),
        observation.get["total"],
    )


class ScratchTable:
    """A temporary table that accumulates rows across iterations and is read in a single scan."""

    def __init__(self, spark: SparkSession, schema: str):
        self._reader = spark.read.schema(schema)
        self._columns = StructType.fromDDL(schema).names
        self._path = new_scratch_path(spark, "table")
        make_folder(spark, self._path)

    def append(self, rows: DataFrame) -> None:
        """Append rows, matching columns by position."""
        rows.toDF(*self._columns).write.parquet(self._path, "append")

    def read(self) -> DataFrame:
        """Return all rows appended so far."""
        return self._reader.parquet(self._path)


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse across writes inside the context. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` with one thread per item, waiting for all calls before raising any error."""
    context = copy_context()

    def run_in_session(item: Item) -> Result:
        # Without an active session, a new thread compares plans using the default configuration
        # and misses the cache.
        spark._jvm.org.apache.spark.sql.SparkSession.setActiveSession(
            spark._jsparkSession
        )
        return context.copy().run(func, item)

    items = list(items)
    with ThreadPoolExecutor(max_workers=max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_in_session), x)
            for x in items
        ]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent jobs concurrently and return their results in input order."""
    return map_concurrently(spark, lambda job: job(), jobs)


def _remove_process_scratch(spark: SparkSession, scratch_dir: str) -> None:
    hadoop_path, fs = resolve_hadoop_path(spark, scratch_dir)
    fs.delete(hadoop_path, True)
