"""SparkSession helpers and the configuration that the library's jobs depend on."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

RUNTIME_SETTINGS = {
    # Allow duplicate keys in JSON objects, keeping the last value.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let AQE resize the partitions of cached plans, since each becomes an output file.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Reuse generated code for identical stages of successive plans, e.g. in a loop.
    "spark.sql.codegen.useIdInClassName": "false",
    # Keep Arrow batches small to bound Python worker memory when processing long strings.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

# Streaming state holds one update per id, which exceeds executor memory at cluster scale.
CLUSTER_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One refresh generates several times the 100 classes that Spark caches by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions.

    AQE coalesces partitions by input size unless the partition count is explicit. Set the count
    explicitly before a fan-out join.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the default runtime settings without overriding values that are already set."""
    settings = (
        RUNTIME_SETTINGS if is_local(spark) else RUNTIME_SETTINGS | CLUSTER_SETTINGS
    )
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Return a new session with the given overrides, so that other jobs are unaffected."""
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in {**spark.conf.getAll, **settings}.items():
        if inherited_conf.get(key) != value:
            session.conf.set(key, value)
    return session


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("castmill")
    if master:
        builder = builder.master(master)
    return configure_session(
        builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    )
