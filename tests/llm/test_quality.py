"""Tests for exact text statistics and robust estimation in the presence of clustered outliers."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from castmill.llm import queries, queries_sql
from castmill.llm.corpus import read_table
from castmill.llm.quality import score_quality
from castmill.llm.robust import chi_square_quantile, fit_estimates, squared_distance
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    create_df,
    prose,
    run_duckdb_query,
    with_conflicting_columns,
)

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def collect_base_rows(scored_df) -> list[tuple]:
    return sorted(map(tuple, scored_df.select(BASE_COLUMNS).collect()))


def test_edge_case_statistics_match_reference_sql(spark, rng):
    phrase = prose(rng, 8)
    texts = [
        *EDGE_CASE_TEXTS,
        "a\na\n\n\n \n \na\r\nb",
        "a " * 8,
        "a " * 9,
        "<#> *$%&|",
        phrase,
        phrase,
    ]
    texts += [f"{phrase} {prose(rng, gap)} {phrase}" for gap in (0, 37, 38)] + [
        prose(rng, 3000, "ab")
    ]
    docs_df = corpus(spark, texts)
    scored_df = score_quality(with_conflicting_columns(docs_df))
    assert collect_base_rows(scored_df) == run_duckdb_query(
        queries_sql.BASE_STATISTICS_SQL, docs_df
    )
    assert all(
        row.kept != row.base_failed and row.distance is None
        for row in scored_df.collect()
    )
    assert score_quality(corpus(spark, [])).count() == 0


def test_robust_estimate_detects_correlation_outliers(spark):
    np_rng = np.random.default_rng(0)
    inliers = np_rng.multivariate_normal([5, 5], [[1, 0.97], [0.97, 1]], 1700)
    outliers = np_rng.normal([6, 4], 0.1, (300, 2))
    rows = [
        (n, "all", point)
        for n, point in enumerate(np.vstack([inliers, outliers]).tolist())
    ]
    vectors_df = create_df(spark, rows, "n long, stratum string, vector array<double>")
    joined_df = vectors_df.join(fit_estimates(vectors_df, [1e-3, 1e-3]), "stratum")
    is_outlier = squared_distance(2) > chi_square_quantile(0.999, 2)
    outlier_ids = {row.n for row in joined_df.filter(is_outlier).collect()}
    assert outlier_ids >= set(range(1700, 2000)) and len(outlier_ids) < 310
    assert joined_df.first().centre == pytest.approx([5, 5], abs=0.15)


def test_scores_documents_relative_to_their_stratum(spark, rng, without_broadcasts):
    def generate_table_text() -> str:
        return prose(rng, 80).replace(" ", " | ")

    rows = [(1, prose(rng, 80), "en", "prose") for _ in range(400)]
    rows += [(2, generate_table_text(), "en", "tables") for _ in range(60)]
    rows += [(3, generate_table_text(), "en", "prose") for _ in range(20)]
    rows += [
        (4, generate_table_text(), "en", "tiny source"),
        (5, prose(rng, 80).upper(), None, None),
    ]
    rows += [(6, " ".join(sorted(prose(rng, 12).split() * 5)), "en", "prose")]
    rows += [(None, prose(rng, 80), None, None)] * 2
    docs_df = create_df(
        spark, rows, "doc_id long, text string, lang string, source string"
    )
    scored_rows = score_quality(docs_df).collect()
    assert len(scored_rows) == len(rows)
    assert {row.doc_id for row in scored_rows if row.kept} == {1, 2, None}
    assert {row.doc_id for row in scored_rows if not row.kept} == {3, 4, 5, 6}


def test_quality_filter_agrees_with_sample_corpus_labels(spark, usual_folder):
    scored_df = queries.quality_verdicts(spark, usual_folder)
    docs_df = read_table(spark, usual_folder, "documents")
    assert collect_base_rows(scored_df) == run_duckdb_query(
        queries_sql.BASE_STATISTICS_SQL, docs_df
    )
    labels_df = read_table(spark, usual_folder, "labels")
    labelled_df = scored_df.filter("NOT base_failed").join(labels_df, "doc_id")
    pass_rate_by_label = dict(
        labelled_df.groupBy("quality").agg(F.expr("avg(int(kept))")).collect()
    )
    assert pass_rate_by_label[1] > 0.98 and pass_rate_by_label[0] < 0.1
