"""Tests for the factorization machine toxicity classifier. All insults and groups are fictional."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from castmill.llm import queries
from castmill.llm.corpus import read_table
from castmill.llm.toxicity import TrainingConfig, drop_toxic, fit_toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    create_df,
    prose,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, toxic int"


def fit_model(spark, examples: list[tuple[str, bool]], **options):
    docs_df = with_conflicting_columns(corpus(spark, [text for text, _ in examples]))
    labels = [(doc_id, int(is_toxic)) for doc_id, (_, is_toxic) in enumerate(examples)]
    labels += [*labels[:1], (0, None), (None, 1), (-1, 1)]
    return fit_toxicity(
        docs_df, create_df(spark, labels, LABEL_SCHEMA), TrainingConfig(**options)
    )


def score_texts(spark, model, texts) -> list[float]:
    rows = corpus(spark, texts).select("doc_id", model.score(F.col("text"))).collect()
    return [score for _, score in sorted(rows)]


def test_learns_term_interactions_that_linear_model_cannot(spark, rng):
    def make_example() -> tuple[str, bool]:
        word = rng.choice(["gribble", "snarf"])
        group = rng.choice(["zorbians", "quuxes"])
        text = f"{prose(rng, 10)} {word} {prose(rng, 10)} {group}"
        return text, (word == "gribble") == (group == "zorbians")

    examples = [make_example() for _ in range(800)]
    held_out = [make_example() for _ in range(200)]

    def compute_accuracy(rank: int) -> float:
        scores = score_texts(
            spark, fit_model(spark, examples, rank=rank), [text for text, _ in held_out]
        )
        return np.mean(
            [
                (score >= 0.5) == is_toxic
                for score, (_, is_toxic) in zip(scores, held_out)
            ]
        )

    assert compute_accuracy(rank=8) > 0.97
    assert compute_accuracy(rank=0) < 0.8


def test_learns_term_interactions_among_more_frequent_terms(spark, rng):
    common_terms = prose(rng, 1500).split()
    pairs = [
        (word, group)
        for word in ("gribble", "snarf")
        for group in ("zorbians", "quuxes")
    ]

    def make_example(word: str, group: str) -> tuple[str, bool]:
        return f"{prose(rng, 10)} {word} {group}", (word == "gribble") == (
            group == "zorbians"
        )

    examples = [make_example(*pair) for pair in pairs * 100]
    for is_toxic in (True, False) * 350:
        examples.append(
            (" ".join(rng.sample(common_terms, 600)) + " blorp" * is_toxic, is_toxic)
        )
    held_out = [make_example(*pair) for pair in pairs * 25]
    scores = score_texts(
        spark, fit_model(spark, examples), [text for text, _ in held_out]
    )
    assert (
        np.mean(
            [
                (score >= 0.5) == is_toxic
                for score, (_, is_toxic) in zip(scores, held_out)
            ]
        )
        > 0.97
    )


def test_detects_rare_toxic_terms_in_large_vocabulary(spark, rng):
    common_terms = [f"grib{i}" for i in range(5000)]
    rare_terms = [f"gribble{i}" for i in range(400)]
    examples = [
        (" ".join(rng.sample(terms, 200)), True)
        for terms in [common_terms] * 600 + [rare_terms] * 16
    ]
    examples += [(f"grib {prose(rng, 20)}", False) for _ in range(600)]
    texts = [" ".join(rng.sample(rare_terms, 200)), f"grib {prose(rng, 20)}"]
    toxic_score, non_toxic_score = score_texts(spark, fit_model(spark, examples), texts)
    assert non_toxic_score < 0.5 <= toxic_score


def test_drops_long_text_with_toxic_suffix_and_keeps_edge_case_rows(spark, rng):
    examples = [
        (prose(rng, 40) + " gribble" * (i % 5 == 0), i % 5 == 0) for i in range(900)
    ]
    model = fit_model(spark, examples, examples_per_class=300)
    long_text = f"{prose(rng, 40)} " * 5000
    texts = [*EDGE_CASE_TEXTS, long_text, long_text + "“GRIBBLE!”"]
    docs_df = with_conflicting_columns(corpus(spark, texts))
    filtered_df = drop_toxic(docs_df.union(docs_df), model)
    assert filtered_df.columns == docs_df.columns
    assert [row.text for row in filtered_df.collect()] == texts[:-1] * 2


def test_predicts_non_toxic_without_positive_examples(spark):
    for examples in ([], [("kind words", False)], [(None, False), ("", False)]):
        assert (
            max(score_texts(spark, fit_model(spark, examples), ["kind words", None]))
            < 0.5
        )
    assert score_texts(spark, fit_model(spark, [("a", True), ("b", False)]), []) == []


def test_predictions_match_labels_on_held_out_sample_documents(spark, data_root):
    folder = str(data_root / "sf0.1")
    held_out_df = queries.toxicity_scores(spark, folder).filter("held_out")
    labelled_df = held_out_df.join(read_table(spark, folder, "labels"), "doc_id")
    positive_rate_by_label = dict(
        labelled_df.groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rate_by_label[1] > 0.9 and positive_rate_by_label[0] < 0.005
