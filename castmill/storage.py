"""File system utilities for any storage that Spark can write to.

PySpark does not expose these operations, so they use the Hadoop FileSystem API.
"""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

_URLS_PER_TASK = 5_000


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``Path`` and ``FileSystem`` for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path, hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    hadoop_path, fs = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    hadoop_path, fs = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a directory's entries, or an empty list if it doesn't exist."""
    hadoop_path, fs = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    # Concatenate the paths in the JVM to avoid a Py4J call per entry.
    statuses = fs.listStatus(hadoop_path)
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    joined_paths = (
        getattr(spark._jvm, "scala.Predef").genericWrapArray(paths).mkString("\r\n")
    )
    return sorted(
        path.rpartition("/")[2] for path in joined_paths.split("\r\n") if path
    )


def list_input_urls(df: DataFrame) -> DataFrame:
    """Return `DataFrame.inputFiles` as a ``url`` column, avoiding a Py4J call per file."""
    spark = df.sparkSession
    urls = (
        getattr(spark._jvm, "scala.Predef")
        .genericWrapArray(df._jdf.inputFiles())
        .toVector()
    )
    encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    rdd = spark._jsc.sc().parallelize(
        urls, urls.length() // _URLS_PER_TASK + 1, encoder.clsTag()
    )
    return DataFrame(spark._jsparkSession.createDataset(rdd, encoder), spark).toDF(
        "url"
    )


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of all files under a directory."""
    hadoop_path, fs = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, path: str) -> None:
    hadoop_path, fs = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def make_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it doesn't already exist."""
    hadoop_path, fs = resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)
