"""Data quality gate between layers: a table must be non-empty, with unique, non-null ids."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from castmill.functions.logic import any_of
from castmill.operators.frames import create_literal_df, with_tags

log = logging.getLogger(__name__)

PASSED = "passed"
EMPTY = "empty"


@dataclass(frozen=True)
class GateResult:
    """Quality gate metrics and verdict for one table."""

    table_name: str
    total_rows: int
    duplicate_keys: int
    null_keys: int
    verdict: str

    @property
    def passed(self) -> bool:
        return self.verdict == PASSED

    def enforce(self, allow_empty: bool = False) -> GateResult:
        """Raise `QualityGateError` unless the table passed, or is empty with ``allow_empty``."""
        if not self.passed and not (allow_empty and self.verdict == EMPTY):
            raise QualityGateError(self)
        return self


class QualityGateError(ValueError):
    """Raised when a table fails an enforced quality gate."""

    def __init__(self, result: GateResult):
        super().__init__(
            f"{result.table_name} failed its quality gate with the verdict {result.verdict}: "
            f"{result.total_rows} rows, {result.duplicate_keys} repeated ids, "
            f"{result.null_keys} null ids"
        )
        self.result = result


def find_null_keys(df: DataFrame) -> DataFrame:
    """Return the rows with a null id."""
    return df.filter(F.col("id").isNull())


def flag_duplicate_keys(df: DataFrame) -> DataFrame:
    """Return an ``indicator`` per id: 1 if duplicated, otherwise 0. Null ids form one group."""
    return df.groupBy("id").agg((F.count("*") > 1).cast("int").alias("indicator"))


def build_gate_report(
    df: DataFrame, by: Sequence[str] = (), key: Sequence[str] = ("id",)
) -> DataFrame:
    """Compute the gate metrics and verdict in one scan, for the whole table or per group.

    ``duplicate_keys`` counts duplicated keys, not extra rows, and treats nulls as equal.
    ``null_keys`` counts the rows with a null in any key column.
    """
    row_count = F.col("copies")
    key_cols = {
        f"_key{i}": F.col(_quote_identifier(name)) for i, name in enumerate(key)
    }
    grouped_by_key = df.groupBy(
        *by, *(column.alias(name) for name, column in key_cols.items())
    )
    key_counts = grouped_by_key.agg(F.count("*").alias("copies")).groupBy(*by)
    return key_counts.agg(
        F.zeroifnull(F.sum(row_count)).alias("total_rows"),
        F.count_if(row_count > 1).alias("duplicate_keys"),
        F.zeroifnull(F.sum(F.when(any_of(map(F.isnull, key_cols)), row_count))).alias(
            "null_keys"
        ),
    ).withColumn("verdict", verdict())


def verdict() -> Column:
    """Return the first failed check for a row of gate metrics, or ``passed`` if none failed."""
    return (
        F.when(F.col("total_rows") == 0, EMPTY)
        .when(F.col("duplicate_keys") > 0, "duplicate_keys")
        .when(F.col("null_keys") > 0, "null_keys")
        .otherwise(PASSED)
    )


def build_catalog_gate_report(
    spark: SparkSession, schema: str, table_name: str, key: Sequence[str] = ("id",)
) -> DataFrame:
    """Apply `build_gate_report` to a catalog table or view and prepend a ``table_name`` column."""
    df = spark.table(f"{_quote_identifier(schema)}.{_quote_identifier(table_name)}")
    return with_tags(build_gate_report(df, key=key), table_name=table_name)


def enforce_gate_report(report_df: DataFrame) -> DataFrame:
    """Evaluate and return a report with one row per ``table_name``, raising if any table failed."""
    rows = [row.asDict() for row in report_df.collect()]
    for row in rows:
        GateResult(**row).enforce()
    return create_literal_df(
        report_df.sparkSession, rows, ", ".join(map(" ".join, report_df.dtypes))
    )


def run_gate(df: DataFrame, table_name: str) -> GateResult:
    """Run the gate eagerly and log the result. Call `GateResult.enforce` to raise on failure."""
    [report] = build_gate_report(df).collect()
    result = GateResult(table_name, **report.asDict())
    log.log(logging.INFO if result.passed else logging.WARNING, "%s", result)
    return result


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"
