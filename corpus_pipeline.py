"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the directory of corpus tables.
All stages except the last preserve the input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from castmill.llm.cli import main
from castmill.llm.corpus import read_table
from castmill.llm.decontamination import drop_contaminated
from castmill.llm.near_duplicates import drop_near_duplicates
from castmill.llm.packing import assemble_sequences, pack_documents
from castmill.llm.pii import fit_span_model, redact_documents
from castmill.llm.pii_examples import generate_synthetic_texts
from castmill.llm.queries import with_checksum
from castmill.llm.tokens import get_vocabulary_path
from castmill.llm.toxicity import drop_toxic, fit_toxicity
from castmill.runtime import new_scratch_path, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labels in ``sf_dir``. Keep null texts."""
    train_df = read_table(spark, sf_dir, "documents")
    labels_df = read_table(spark, sf_dir, "labels")
    return drop_toxic(docs, fit_toxicity(train_df, labels_df))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts that share 80% of their five-word shingles, keeping the first per group.

    Null and empty texts are never treated as duplicates.
    """
    return drop_near_duplicates(docs, percent=80, width=5)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``. Keep null texts."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with a placeholder for its type. All rows are kept, and null texts stay null."""
    return redact_documents(docs, fit_span_model(generate_synthetic_texts(spark)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all texts into 1,024-token sequences, returning one row per chunk with its token ids.

    A null or empty text yields a chunk containing only the end-of-document token.
    """
    return with_checksum(pack_documents(docs, get_vocabulary_path()))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is written to the shared folder and read back. Its temporary files are
    deleted as soon as it finishes.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_scratch_path(spark, name)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the cleaned corpus as padded sequences of 1,024 tokens."""
    return assemble_sequences(run(spark, sf_dir))


if __name__ == "__main__":
    main([sequences])
