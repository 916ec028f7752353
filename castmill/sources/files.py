"""Readers and writers for directories of CSV and JSON files."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from castmill.functions.csv_text import CSV_OPTIONS
from castmill.functions.text import empty_to_null
from castmill.model import ENTITIES
from castmill.operators.frames import union_all
from castmill.runtime import materialize
from castmill.session import with_settings
from castmill.sources.versions import VersionedFolder
from castmill.storage import list_input_urls

# Spark's default file open cost of 4 MB limits each task to 32 files.
_SMALL_FILES = {"spark.sql.files.openCostInBytes": "32k"}


@dataclass(frozen=True)
class FileFormat:
    name: str
    write_options: Mapping[str, object]
    read_options: Mapping[str, object]


CSV = FileFormat(
    "csv",
    write_options={
        **CSV_OPTIONS,
        "header": True,
        "emptyValue": "",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        # Keep files small, since multiline CSV cannot be split across tasks.
        "maxRecordsPerFile": 1_000_000,
    },
    read_options={
        **CSV_OPTIONS,
        "header": True,
        "multiLine": True,
        "enforceSchema": False,
    },
)

JSON_LINES = FileFormat(
    "json", write_options={"ignoreNullFields": False}, read_options={}
)


class FileSet:
    """A file-based dataset with a fixed format and schema that is always overwritten in full."""

    def __init__(
        self, spark: SparkSession, path: str, file_format: FileFormat, schema: str
    ):
        self.spark = spark
        self.folder = VersionedFolder(spark, path)
        self.format = file_format
        self.schema = schema

    def overwrite(self, df: DataFrame, label: str = "") -> None:
        """Overwrite the dataset atomically. Readers see the previous version until the commit."""
        version = self.folder.begin(label=label)
        df.write.save(
            version.path, self.format.name, "append", **self.format.write_options
        )
        self.folder.commit(version)

    def read(self) -> DataFrame:
        """Read the current version, failing on malformed records instead of returning nulls."""
        return self.spark.read.load(
            self.folder.latest_path(),
            self.format.name,
            self.schema,
            mode="FAILFAST",
            **self.format.read_options,
        )


def list_files(source_df: DataFrame) -> DataFrame:
    """Return the ``url``, ``file_name`` and ``endpoint`` of each input file, even if empty."""
    return _with_file_metadata(list_input_urls(source_df))


def read_whole_files(spark: SparkSession, path: str, suffix: str) -> DataFrame:
    """Read each matching file in a directory as a single row, ready for conversion or loading.

    The result has the `list_files` columns plus ``body``, which is null for empty files. The
    endpoint is parsed from the file name prefix (``episode-0042.csv``), falling back to the parent
    directory name (``episode/`` or ``endpoint=episode/``).

    The directory is listed once, and each file is read once and materialized to scratch storage.
    Downstream task counts therefore scale with data size rather than file count.
    """
    reader = with_settings(spark, _SMALL_FILES).read
    raw_df = reader.text(
        str(path), wholetext=True, pathGlobFilter=f"*{suffix}", recursiveFileLookup=True
    )
    text_df = _with_file_metadata(
        raw_df.selectExpr("_metadata.file_path AS url", "value AS body")
    )
    text_df = materialize(text_df, reader=spark)
    # Spark lists zero-byte files but returns no rows for them, so add them back with an anti join.
    non_empty_df = text_df.selectExpr("url AS file_path")
    paths_match = _url_path("url") == _url_path("file_path")
    files_df = materialize(list_files(raw_df), reader=spark)
    return union_all(
        [text_df, materialize(files_df.join(non_empty_df, paths_match, "left_anti"))]
    )


def _with_file_metadata(df: DataFrame) -> DataFrame:
    names = "|".join(entity.name for entity in ENTITIES)
    patterns = rf"/({names})(?![A-Za-z])[^/]*$", rf"/(?:endpoint=)?({names})/[^/]*$"
    endpoint = F.coalesce(
        *(empty_to_null(F.regexp_extract("url", regex, 1)) for regex in patterns)
    )
    return df.withColumns(
        {"file_name": F.substring_index("url", "/", -1), "endpoint": endpoint}
    )


def _url_path(column: str) -> Column:
    return F.try_parse_url(column, F.lit("PATH"))
