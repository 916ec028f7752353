"""Helpers for building small test corpora. All text and values are synthetic."""

from __future__ import annotations

import random
import re

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from castmill.llm.corpus import SCHEMAS

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "one",
    "Größe été 😀 \xa0 x\u0085y",
    "\ufeffa\x00b",
    "x" * 30_000,
]

# Names that the operators use for their own intermediate and output columns.
CONFLICTING_COLUMNS = (
    "id ids length start offset lane peer sizes fraction group key at words tokens hashes template "
    "count counts vector stratum pair host signature spans score kept toxic terms a.b"
).split()


def create_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table)


def corpus(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame with ids starting at 0 and a single language and source."""
    rows = [
        (n, text, "en", "web", text and len(text) or 0) for n, text in enumerate(texts)
    ]
    return create_df(spark, rows, SCHEMAS["documents"])


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def prose(rng: random.Random, num_words: int, alphabet: str = "aeiourstnlmd") -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def collect_by_id(df: DataFrame) -> dict:
    return {row[0]: row for row in df.collect()}


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("Python|Pandas|Arrow", plan))


def run_duckdb_query(query: str, documents_df: DataFrame) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.register("documents", documents_df.toArrow())
        return sorted(connection.sql(query).fetchall())
