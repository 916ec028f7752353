"""Every query takes empty tables, and made-up rows of nulls, copies and broken text."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from castmill.llm import queries
from castmill.llm.corpus import SCHEMAS
from castmill.runtime import map_concurrently
from tests.llm.support import create_df

QUERIES = [
    queries.packed_pieces,
    queries.page_texts,
    queries.document_languages,
    queries.duplicate_groups,
    queries.quality_verdicts,
    queries.personal_data,
    queries.toxicity_scores,
    queries.benchmark_leaks,
    queries.document_shards,
]

INVALID_UTF8 = b"caf\xe9 \xff a@b.example \xe2\x82"


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory) -> list[str]:
    odd = tmp_path_factory.mktemp("odd")
    empty = tmp_path_factory.mktemp("empty")
    for name, schema in SCHEMAS.items():
        none = create_df(spark, [], schema)
        values = (
            F.when(
                F.col("id") > 0,
                F.lit(INVALID_UTF8 if kind == "string" else 1).cast(kind),
            )
            for _, kind in none.dtypes
        )
        three = spark.range(3).select(*values).toDF(*none.columns)
        three.write.parquet(str(odd / f"{name}.parquet"))
        none.write.parquet(str(empty / f"{name}.parquet"))
    return [str(odd), str(empty)]


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_each_odd_row_gets_a_result_and_no_rows_give_none(spark, folders, query):
    def run(folder: str) -> tuple[list, int]:
        result = query(spark, folder)
        return result.dtypes, len(result.collect())

    (odd_types, odd), (empty_types, empty) = map_concurrently(spark, run, folders)
    assert (odd, empty, odd_types) == (3, 0, empty_types)
