"""Test helpers for building small inputs and comparing results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from castmill.sources.inputs import SCHEMAS
from castmill.sources.versions import Version, VersionedFolder

Rows = DataFrame | Iterable[Sequence]


def link(character: object) -> str:
    return f"https://catalog.example/api/character/{character}"


def to_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)


def write_inputs(input_dir: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write every input table as Parquet; tables that are not provided are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            to_arrow_table(tables.get(name, []), schema), input_dir / f"{name}.parquet"
        )
    return str(input_dir)


def connect_duckdb(input_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input table in the directory."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{input_dir}/{name}.parquet").create_view(name)
    return connection


def to_multiset(rows: Rows) -> Counter:
    """Count the occurrences of each row, rounding floats to 12 significant digits."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(tuple(map(_normalize_value, row)) for row in rows)


def assert_rows_equal(actual: Rows, expected: Rows, context: str = "") -> None:
    actual_counts = to_multiset(actual)
    expected_counts = to_multiset(expected)
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not (
        extra or missing
    ), f"{context} surplus {extra[:5]}, lacking {missing[:5]}"


def run_duckdb_query(sql: str, input_dir: str | Path) -> list[tuple]:
    with connect_duckdb(input_dir) as connection:
        return connection.execute(sql).fetchall()


def assert_matches_sql(actual_df: DataFrame, sql: str, input_dir: str | Path) -> None:
    with connect_duckdb(input_dir) as connection:
        result = connection.execute(sql)
        assert actual_df.columns == [column[0] for column in result.description]
        assert_rows_equal(actual_df, result.fetchall(), f"in {input_dir}:")


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config values, restoring them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


def crash_before_commit(path_suffix: str) -> AbstractContextManager:
    """Return a context in which writes to matching paths crash after writing files, before commit."""
    original_commit = VersionedFolder.commit

    def commit_or_crash(self: VersionedFolder, version: Version) -> None:
        if self.path.endswith(path_suffix):
            raise SimulatedCrash(self.path)
        original_commit(self, version)

    return patch.object(VersionedFolder, "commit", commit_or_crash)


def _normalize_value(value: object) -> object:
    if isinstance(value, float):
        return float(f"{value:.12g}")
    return tuple(value) if isinstance(value, list) else value
