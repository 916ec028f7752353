"""PII detection and redaction using gradient boosting over candidate spans.

Loose patterns generate overlapping candidates, boosted trees score them on format and context, and
a calibrated threshold per kind filters them. Well-formed strict matches are always kept. Inference
is a single Spark expression per row, with no shuffle and no Python on the executors.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castmill.functions.logic import let
from castmill.llm.boosting import BoostedTrees, calibrate, sigmoid
from castmill.llm.pii_candidates import (
    KINDS,
    find_base_spans,
    find_candidate_spans,
    may_have_spans,
)
from castmill.llm.spans import cut, prefix_scan


class SpanModel(NamedTuple):
    """Boosted trees with linear margin calibration and a probability threshold per PII kind."""

    trees: BoostedTrees
    slope: float
    intercept: float
    thresholds: dict[str, float]

    def spans(self, text: Column) -> Column:
        """Return the sorted PII spans in the full text, each with ``start``, ``end`` and ``kind``.

        Each span also has a ``probability`` and an ``is_base`` flag marking strict matches. Offsets
        are zero-based code point positions with exclusive ends. Selected candidates nested inside
        another span are dropped. Null and empty texts have no spans.
        """
        base_spans = F.transform(
            find_base_spans(text),
            lambda span: _with_probability(span, F.lit(1.0), True),
        )
        scored = F.transform(find_candidate_spans(text), lambda span: self._score(span))
        thresholds = F.map_from_arrays(
            F.lit(list(self.thresholds)), F.lit([*self.thresholds.values()])
        )
        selected = F.filter(
            scored, lambda span: span.probability >= thresholds[span.kind]
        )
        detected = let(_sort_spans(F.concat(base_spans, selected)), _drop_nested_spans)
        return F.when(may_have_spans(text), detected).otherwise(F.array())

    def redact(self, text: Column) -> Column:
        """Replace each span with a placeholder such as ``[EMAIL]``. Overlapping spans share one."""
        return let(self.spans(text), lambda spans: _replace(text, spans))

    def _score(self, candidate: Column) -> Column:
        margin = self.slope * self.trees.margin(candidate.features) + self.intercept
        return _with_probability(
            candidate.dropFields("features"), 1 / (1 + F.exp(-margin)), False
        )


def fit_span_model(
    labelled: DataFrame, max_candidates: int = 50_000, recall_weight: float = 2.0
) -> SpanModel:
    """Fit a model on ``text`` and its ground-truth ``spans`` of ``start``, ``end`` and ``kind``.

    Collects up to ``max_candidates`` candidates, sampled by hash. Candidates from 75% of the texts
    train the trees. The rest are held out to calibrate the trees and select the lowest-cost
    threshold per kind, where a false negative costs ``recall_weight`` times a false positive.
    """
    candidate = F.col("candidate")
    label = F.exists(
        "spans",
        lambda span: (span.start == candidate.start)
        & (span.end == candidate.end)
        & (span.kind == candidate.kind),
    )
    rows = (
        labelled.select("text", "spans")
        .withColumn("candidate", F.explode(find_candidate_spans(F.col("text"))))
        .select("candidate.*", F.xxhash64("text").alias("draw"), label.alias("is_true"))
        .orderBy("draw", "start", "kind")
        .take(max_candidates)
    )
    x, y = np.array([row.features for row in rows]), np.array(
        [bool(row.is_true) for row in rows]
    )
    is_holdout = np.array([row.draw % 4 == 0 for row in rows])
    if is_holdout.all() or not is_holdout.any():
        raise ValueError(
            "The labelled texts have too few candidate spans to learn from."
        )

    trees = BoostedTrees.fit(x[~is_holdout], y[~is_holdout])
    margins, y = trees.margins(x[is_holdout]), y[is_holdout]
    slope, intercept = calibrate(margins, y)
    probabilities = sigmoid(slope * margins + intercept)
    kinds = np.array([row.kind for row in rows])[is_holdout]
    thresholds = {
        kind: _select_threshold(
            probabilities[kinds == kind], y[kinds == kind], recall_weight
        )
        for kind in KINDS
    }
    return SpanModel(trees, slope, intercept, thresholds)


def redact_documents(documents: DataFrame, model: SpanModel) -> DataFrame:
    """Redact ``text`` in every row and recompute ``n_chars`` if that column exists.

    Null texts, texts without PII and all other columns are left unchanged.
    """
    redacted = documents.withColumn("text", model.redact(F.col("text")))
    if "n_chars" not in documents.columns:
        return redacted
    length = F.length("text").cast(documents.schema["n_chars"].dataType)
    return redacted.withColumn("n_chars", length)


def _select_threshold(
    probabilities: np.ndarray, y: np.ndarray, recall_weight: float
) -> float:
    """Return the lowest-cost threshold.

    Ties go to the threshold closest to the optimum under perfect calibration.
    """
    optimum = 1 / (1 + recall_weight)

    def compute_cost(threshold: float) -> tuple[float, float]:
        y_pred = probabilities >= threshold
        return recall_weight * (y & ~y_pred).sum() + (y_pred & ~y).sum(), abs(
            threshold - optimum
        )

    return min([optimum, *(step / 20 for step in range(2, 19))], key=compute_cost)


def _with_probability(span: Column, probability: Column, is_base: bool) -> Column:
    return span.withField("probability", probability).withField(
        "is_base", F.lit(is_base)
    )


def _sort_spans(spans: Column) -> Column:
    """Sort spans by start, breaking ties by longest span, strict match and highest probability."""

    def with_sort_key(span: Column) -> Column:
        return F.struct(
            span.start, -span.end, ~span.is_base, -span.probability, span.alias("span")
        )

    return F.sort_array(F.transform(spans, with_sort_key)).span


def _running_max_ends(spans: Column) -> Column:
    """Return the maximum end offset before each sorted span, followed by the overall maximum."""
    ends = F.array_prepend(spans.end, 0)
    return prefix_scan(ends, lambda current, previous: F.greatest(current, previous))


def _drop_nested_spans(spans: Column) -> Column:
    return let(
        _running_max_ends(spans),
        lambda max_ends: F.filter(
            spans, lambda span, i: span.is_base | (span.end > max_ends[i])
        ),
    )


def _replace(text: Column, spans: Column) -> Column:
    def build_gap(max_end: Column, span: Column) -> Column:
        end = F.greatest(max_end, F.coalesce(span.start, F.length(text)))
        placeholder = F.when(
            span.start >= max_end, F.format_string("[%s]", F.upper(span.kind))
        )
        return F.struct(
            max_end.alias("start"), end.alias("end"), placeholder.alias("mark")
        )

    def assemble_text(gaps: Column) -> Column:
        segments = F.zip_with(
            cut(text, gaps),
            gaps.mark,
            lambda gap, placeholder: F.concat_ws("", gap, placeholder),
        )
        return F.array_join(segments, "")

    redacted = let(
        F.zip_with(_running_max_ends(spans), spans, build_gap), assemble_text
    )
    return F.when(F.size(spans) > 0, redacted).otherwise(text)
