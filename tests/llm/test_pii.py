"""Tests for strict PII matching against a regex reference, and context-aware boosted detection.

All addresses, numbers and credentials in this file are synthetic.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from castmill.llm import queries
from castmill.llm.boosting import BoostedTrees
from castmill.llm.corpus import read_table
from castmill.llm.pii import fit_span_model, redact_documents
from castmill.llm.pii_examples import generate_synthetic_texts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    corpus,
    create_df,
    uses_python_udf,
    with_conflicting_columns,
)

PII_FRAGMENTS = [
    *"a@.-_+ ()😀0",
    "b.c",
    "1.2.3.4",
    "256",
    "007",
    "4111111111111111",
    "+1 (202) 555-0100",
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_span_model(generate_synthetic_texts(spark))


def reference_spans(text: str) -> list[str]:
    def extract_digits(value):
        return [int(char) for char in value if char.isdigit()]

    def is_valid_card(value):
        digits = extract_digits(value)[::-1]
        luhn_sum = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        f"{pii_type}:{match.start()}:{match.end()}"
        for pii_type, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def assert_strict_matches(digests_df, texts_by_id: dict):
    rows_by_id = collect_by_id(digests_df)
    assert rows_by_id.keys() == texts_by_id.keys()
    for doc_id, text in texts_by_id.items():
        row = rows_by_id[doc_id]
        expected = reference_spans(text or "")
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        ), text
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(expected)
        assert set(expected) <= set(row.spans.split(","))


def redact_texts(spark, model, texts) -> list[str]:
    return [
        row.text
        for row in sorted(redact_documents(corpus(spark, texts), model).collect())
    ]


def test_strict_spans_match_reference_on_fuzzed_input(spark, model, rng):
    texts = [
        "".join(rng.choices(PII_FRAGMENTS, k=rng.randint(1, 40))) for _ in range(1500)
    ]
    texts += [
        *EDGE_CASE_TEXTS[:-1],
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "0000000000000000000001.2.3.4",
    ]
    spans_df = corpus(spark, texts).select(
        "doc_id", model.spans(F.col("text")).alias("spans")
    )
    assert_strict_matches(
        queries.compute_span_digests(spans_df), dict(enumerate(texts))
    )


def test_scans_sample_corpus_without_python_udfs(spark, usual_folder):
    digests_df = queries.personal_data(spark, usual_folder)
    texts_by_id = dict(
        read_table(spark, usual_folder, "documents").select("doc_id", "text").collect()
    )
    assert_strict_matches(digests_df, texts_by_id)
    assert not uses_python_udf(digests_df)


def test_uses_context_to_classify_ambiguous_values(spark, model):
    pii_cases = {
        "Please call me on 2025550143 today": "Please call me on [PHONE] today",
        "😀 write jo [at] mail [dot] example!": "😀 write [EMAIL]!",
        "She was born on 1984-03-12.": "She was born on [BIRTH_DATE].",
        "SSN: 000-12-3456": "SSN: [NATIONAL_ID]",
        'token = "0123456789abcdef0123456789abcdef01234567"': 'token = "[SECRET]"',
        "then password=0a1b2c3d4e5f6a7b8c and": "then password=[SECRET] and",
        "to GB82 WEST 1234 5698 7654 32 please": "to [IBAN] please",
        "+1 (202) 555-0100 4111111111111111": "[PHONE] [CARD]",
        "\ufeffa@b.example\ufeff1.2.3.4@b.example": "\ufeff[EMAIL]\ufeff[EMAIL]",
    }
    non_pii_texts = [
        "Your order 2025550143 has shipped",
        "The bridge opened on 1984-03-12 at 10:30:45.",
        "commit 0123456789abcdef0123456789abcdef01234567",
        "Licensed under version 2.0, lot 4111111111111112, pi is 3.1415926535",
    ]
    assert redact_texts(spark, model, [*pii_cases, *non_pii_texts]) == [
        *pii_cases.values(),
        *non_pii_texts,
    ]


def test_model_has_high_precision_and_recall_on_held_out_texts(spark, model):
    predictions_df = generate_synthetic_texts(spark, 1500, seed=99).withColumn(
        "found", model.spans(F.col("text"))
    )
    expected, predicted = set(), set()
    for i, row in enumerate(predictions_df.collect()):
        expected |= {(i, *span) for span in row.spans}
        evaluated_spans = (
            span for span in row.found if not span.is_base or (i, *span[:3]) in expected
        )
        predicted |= {(i, *span[:3]) for span in evaluated_spans}
    assert len(expected & predicted) > 0.96 * max(len(expected), len(predicted))


def test_redacts_long_and_adversarial_texts_without_truncation(spark, model):
    adversarial_texts = [
        "1" * 300_000,
        "a" * 300_000,
        "1 " * 150_000,
        "a." * 150_000,
        "+1" + "(" * 300_000,
    ]
    texts = [f"{text}, a@b.example" for text in adversarial_texts] + [
        "é a@b.example" * 30_000
    ]
    expected = [f"{text}, [EMAIL]" for text in adversarial_texts] + [
        "é [EMAIL]" * 30_000
    ]
    assert redact_texts(spark, model, texts) == expected


def test_redaction_preserves_rows_and_schema(spark, model):
    docs_df = with_conflicting_columns(corpus(spark, [*EDGE_CASE_TEXTS, "a@b.example"]))
    redacted_df = redact_documents(docs_df.union(docs_df), model)
    assert redacted_df.dtypes == docs_df.dtypes
    expected = [
        (text, text and len(text)) for text in [None, *EDGE_CASE_TEXTS[2:], "[EMAIL]"]
    ]
    actual = [
        (row.text, row.n_chars) for row in redacted_df.collect() if row.text != ""
    ]
    assert actual == expected * 2
    assert redact_texts(spark, model, []) == []


def test_boosted_tree_margins_match_between_spark_and_numpy(spark):
    x = np.random.default_rng(0).integers(6, size=(300, 3))
    y = (x[:, 0] > 2) ^ (x[:, 1] > 1)
    trees = BoostedTrees.fit(x, y, count=20)
    features_df = create_df(
        spark, [(row,) for row in x.tolist()], "features array<int>"
    )
    margins = [
        row[0] for row in features_df.select(trees.margin(F.col("features"))).collect()
    ]
    assert margins == pytest.approx(trees.margins(x))
    assert np.array_equal(np.array(margins) > 0, y)


def test_fit_rejects_too_few_examples(spark):
    with pytest.raises(ValueError, match="too few"):
        fit_span_model(generate_synthetic_texts(spark, 0))
