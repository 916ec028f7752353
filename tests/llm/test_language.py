"""Tests for rank-order language profiles against a reference implementation and held-out texts."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from castmill.llm import language, queries
from castmill.llm.corpus import read_table
from castmill.llm.language import fit_profiles
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    create_df,
    prose,
    with_conflicting_columns,
)

ALPHABETS = {"aa": "aaeiorstn", "bb": "eéèuuçlmn", "cc": "абвгдеио"}
LABELLED_SCHEMA = "lang string, text string"


def reference_profile(text: str, size: int) -> list[str]:
    words = "".join(char if char.isalpha() else " " for char in text.lower()).split()
    ngram_counts = Counter(
        f" {word} "[start : start + n]
        for word in words
        for n in (1, 2, 3)
        for start in range(len(word) + 3 - n)
    )
    del ngram_counts[" "]
    return sorted(
        ngram_counts, key=lambda ngram: (-ngram_counts[ngram], len(ngram), ngram)
    )[:size]


def predict_languages(spark, profiles, texts, **options) -> list[tuple]:
    predictions_df = corpus(spark, texts).select(
        "doc_id", profiles.identify(F.col("text"), **options)
    )
    return [tuple(row[1]) for row in sorted(predictions_df.collect())]


@pytest.mark.parametrize("stretch", [7, 1 << 18])
def test_distances_match_reference_implementation(spark, rng, monkeypatch, stretch):
    monkeypatch.setattr(language, "_STRETCH", stretch)
    rows = [
        (lang, prose(rng, 60, letters)) for lang, letters in [*ALPHABETS.items()] * 5
    ]
    rows += [rows[0], ("aa", None), (None, "unlabelled"), ("dd", "123")]
    profiles = fit_profiles(
        with_conflicting_columns(create_df(spark, rows, LABELLED_SCHEMA)), size=100
    )
    expected_profiles = {
        lang: reference_profile(
            " ".join(text for label, text in rows if label == lang and text), 100
        )
        for lang in ALPHABETS
    }

    def get_expected_prediction(text):
        ngrams = reference_profile(text or "", 40)
        distance, lang = min(
            (
                sum(
                    abs(profile.index(g) - rank) if g in profile else 100
                    for rank, g in enumerate(ngrams)
                ),
                lang,
            )
            for lang, profile in expected_profiles.items()
        )
        return (
            (lang, pytest.approx(1 - distance / (100 * len(ngrams))))
            if ngrams
            else ("und", 0.0)
        )

    texts = [prose(rng, 30, letters).upper() for letters in ALPHABETS.values()]
    texts += [*EDGE_CASE_TEXTS, "12 + 3 ½"]
    predictions = predict_languages(spark, profiles, texts, text_size=40)
    assert predictions == [get_expected_prediction(text) for text in texts]
    assert [lang for lang, _ in predictions[:3]] == list(ALPHABETS)


def test_prediction_uses_full_text_and_breaks_ties_alphabetically(spark, rng):
    latin = prose(rng, 500, ALPHABETS["aa"])
    cyrillic = prose(rng, 500, ALPHABETS["cc"])
    rows = [("zz", latin), ("aa", latin), ("cc", cyrillic)]
    profiles = fit_profiles(create_df(spark, rows, LABELLED_SCHEMA))
    predictions = predict_languages(
        spark, profiles, [latin, latin * 10 + cyrillic * 200]
    )
    assert [lang for lang, _ in predictions] == ["aa", "cc"]


def test_language_is_undetermined_without_training_data(spark):
    assert predict_languages(spark, fit_profiles(corpus(spark, [])), ["words"]) == [
        ("und", 0.0)
    ]


def test_fit_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 2"):
        fit_profiles(
            create_df(spark, [(lang, "text") for lang in "abc"], LABELLED_SCHEMA),
            most_languages=2,
        )


def test_identifies_language_of_held_out_sample_documents(spark, usual_folder):
    predictions_df = queries.document_languages(spark, usual_folder).filter("held_out")
    rows = predictions_df.join(
        read_table(spark, usual_folder, "documents"), "doc_id"
    ).collect()
    assert sum(row.lang == row.lang_pred for row in rows) >= 0.97 * len(rows) > 250
    assert all(0 <= row.score <= 1 for row in rows)
