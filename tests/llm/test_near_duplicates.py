"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

from __future__ import annotations

import pytest

from castmill.llm import queries, queries_sql
from castmill.llm.components import find_connected_components
from castmill.llm.corpus import read_table
from castmill.llm.minhash import Banding
from castmill.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    create_df,
    prose,
    run_duckdb_query,
    with_conflicting_columns,
)


def apply_random_edits(rng, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = prose(rng, 1)
    return " ".join(words)


def assert_matches_brute_force(docs_df, **options):
    actual = group_near_duplicates(
        with_conflicting_columns(docs_df), 85, **options
    ).collect()
    assert sorted(map(tuple, actual)) == run_duckdb_query(
        queries_sql.DUPLICATE_GROUPS_SQL, docs_df
    )
    return actual


def test_tensored_banding_meets_target_miss_rate_with_few_minhashes():
    banding = Banding.for_similarity(0.85)
    assert banding == (20, 4)
    assert banding.miss_rate(0.85) < 1e-5 and banding.miss_rate(0.3) > 0.98
    assert Banding.for_similarity(0.5).miss_rate(0.5) < 1e-5


def test_groups_match_brute_force_for_clusters_chains_and_edge_cases(
    spark, rng, without_broadcasts
):
    base_text = prose(rng, 131)
    chain = [prose(rng, 100)]
    for _ in range(60):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    texts = [
        apply_random_edits(rng, base_text, rng.randint(0, 4))
        + " more" * rng.randint(0, 3)
        for _ in range(250)
    ]
    texts += [
        *chain,
        *EDGE_CASE_TEXTS * 2,
        "A b",
        "a\tB",
        "b a",
        "É",
        "é",
        "a " * 5,
        "a " * 900,
    ]
    rng.shuffle(texts)
    rows = assert_matches_brute_force(corpus(spark, texts), tile_rows=16)
    assert 50 < sum(row.kept for row in rows) < 200


def test_similarity_threshold_is_inclusive(spark, rng):
    words_a = prose(rng, 104).split()
    words_b = prose(rng, 104).split()
    texts = map(" ".join, [words_a, words_a[:89], words_b, words_b[:88]])
    rows = assert_matches_brute_force(corpus(spark, list(texts)))
    assert sorted(row.component_id for row in rows) == [0, 0, 2, 3]


def test_compares_long_texts_without_truncation(spark, rng):
    prefix = prose(rng, 10_000)
    suffix = prose(rng, 10_000)
    texts = [
        f"{prefix} {suffix}",
        f"{prefix} {prose(rng, 10_000)}",
        apply_random_edits(rng, f"{prefix} {suffix}", 100),
    ]
    assert (
        sum(row.kept for row in assert_matches_brute_force(corpus(spark, texts))) == 2
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        ("a b", 2),
        ("a b", 1),
        ("a b", 1),
        ("a b", None),
        (None, 3),
        (None, 4),
        ("c", 5),
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, rows, "text string, doc_id long")
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row.doc_id or 0 for row in deduplicated_df.collect()) == [
        0,
        1,
        3,
        4,
        5,
    ]
    assert drop_near_duplicates(corpus(spark, [])).count() == 0


@pytest.mark.parametrize("links_per_task", [100, 10_000])
def test_connected_components_are_independent_of_block_size(spark, links_per_task):
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(1000, n) for n in range(1001, 1300)]
        + [(-1, -1)]
    )
    roots = dict(
        find_connected_components(
            create_df(spark, edges, "a long, b long"), links_per_task
        ).collect()
    )
    assert all(roots[a] == roots[b] for a, b in edges)
    assert len(set(roots.values())) == 3


def test_sample_corpus_groups_match_reference_sql(spark, usual_folder):
    expected = run_duckdb_query(
        queries_sql.DUPLICATE_GROUPS_SQL, read_table(spark, usual_folder, "documents")
    )
    assert (
        sorted(map(tuple, queries.duplicate_groups(spark, usual_folder).collect()))
        == expected
    )
