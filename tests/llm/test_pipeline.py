"""Integration tests for the pipeline. The corpus, toxic term and email address are synthetic."""

from __future__ import annotations

from array import array

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from castmill.llm.cli import main
from castmill.llm.corpus import SCHEMAS, read_table
from castmill.llm.tokens import get_vocabulary_path
from castmill.runtime import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    create_df,
    prose,
    with_conflicting_columns,
)

TOXIC = {0, *range(100, 140)}
COPIES = {2, 3}
LEAK = {4}
ALL_DOC_IDS = set(range(300))


@pytest.fixture
def folder(spark, rng, tmp_path) -> str:
    base_text = prose(rng, 200)
    benchmark_text = prose(rng, 30)
    texts = [f"{prose(rng, 40)} gribble", base_text, base_text, f"{base_text} and more"]
    texts += [
        f"{prose(rng, 40)} {benchmark_text}",
        "write to jo@mail.example soon",
        *EDGE_CASE_TEXTS,
    ]
    texts += [
        prose(rng, 40) + " gribble" * (doc_id in TOXIC)
        for doc_id in range(len(texts), 300)
    ]
    labels = [(doc_id, 1, int(doc_id in TOXIC)) for doc_id in range(20, 300)]
    tables = {
        "documents": corpus(spark, texts),
        "labels": create_df(spark, labels, SCHEMAS["labels"]),
        "benchmark": create_df(spark, [(0, benchmark_text)], SCHEMAS["benchmark"]),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def test_each_stage_drops_expected_documents_and_preserves_schema(spark, folder):
    docs_df = with_conflicting_columns(read_table(spark, folder, "documents"))
    expected_dtypes = docs_df.dtypes
    remaining_ids = ALL_DOC_IDS
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [TOXIC, COPIES, LEAK, set()]
    ):
        docs_df, remaining_ids = (
            materialize(stage(spark, docs_df, folder)),
            remaining_ids - dropped_ids,
        )
        assert docs_df.dtypes == expected_dtypes
        assert sorted(row.doc_id for row in docs_df.collect()) == sorted(remaining_ids)


def test_pipeline_packs_filtered_and_redacted_documents(spark, folder):
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert {piece.doc_id for piece in pieces} == ALL_DOC_IDS - TOXIC - COPIES - LEAK
    (token_ids,) = [
        array("I", piece.ids).tolist() for piece in pieces if piece.doc_id == 5
    ]
    assert (
        Tokenizer.from_file(get_vocabulary_path()).decode(token_ids[:-1])
        == "write to [EMAIL] soon"
    )


def test_cli_writes_padded_sequences_for_all_retained_documents(spark, folder):
    arguments = ["sequences", "--corpus", folder, "--output", f"{folder}/out"]
    main([corpus_pipeline.sequences], arguments, spark)
    rows = spark.read.parquet(f"{folder}/out").collect()
    assert {len(row.ids) for row in rows} == {4 * 1024}
    eos_count = sum(array("I", row.ids)[: sum(row.lengths)].count(0) for row in rows)
    assert eos_count == len(ALL_DOC_IDS - TOXIC - COPIES - LEAK)


def test_each_stage_handles_empty_input(spark, folder):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, materialize(corpus(spark, [])), folder).count() == 0
