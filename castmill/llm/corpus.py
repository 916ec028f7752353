"""Read corpus tables, each stored as a Parquet file or directory named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from castmill.session import configure_session

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a table from the corpus directory using its declared schema."""
    path = f"{str(corpus_dir).rstrip('/')}/{name}.parquet"
    return configure_session(spark).read.schema(SCHEMAS[name]).parquet(path)
