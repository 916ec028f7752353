"""Tests for sketch error bounds and model quality on held-out data."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from castmill.learning.casting import rank_cast_candidates, suggest_and_evaluate
from castmill.learning.segments import segment_characters
from castmill.learning.status import predict_status
from castmill.model import CHARACTER, ENTITIES
from castmill.operators.silver import Silver
from castmill.plans import analytics
from castmill.plans.analytics_sql import CAREER_COUNTS, SEASONAL_APPEARANCES
from castmill.plans.warehouse_sql import CHARACTER_EPISODE_VIEW, DIM_CHARACTER
from castmill.sources.inputs import Inputs
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    create_df,
    run_duckdb_query,
)

EDGE_SCHEMA = "character_id bigint, episode_id bigint"


@pytest.fixture(params=["usual_folder", "odd_folder"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def test_column_profiles_are_exact_except_for_distinct_counts(spark, folder):
    actual = {
        row[:2]: row[2:]
        for row in analytics.bronze_column_profile(spark, folder).collect()
    }
    expected = {}
    for table in (entity.bronze for entity in ENTITIES):
        for name, column in zip(
            table.columns, zip(*run_duckdb_query(f"FROM {table.name}", folder))
        ):
            values = [str(value) for value in column if value is not None]
            counts = len(column), len(column) - len(values)
            expected[table.name, name] = (
                *counts,
                max(map(len, values)),
                approx_count(len(set(values))),
            )
    assert actual == expected


def test_season_cast_size_estimates_are_within_five_percent(spark, folder):
    ids_by_season = defaultdict(list)
    for season, character_id, _ in run_duckdb_query(SEASONAL_APPEARANCES, folder):
        ids_by_season[season].append(character_id)
    expected, cumulative_ids = [], set()
    for season, character_ids in sorted(ids_by_season.items()):
        cumulative_ids.update(character_ids)
        expected.append(
            (
                season,
                len(character_ids),
                approx_count(len(set(character_ids))),
                approx_count(len(cumulative_ids)),
            )
        )
    assert sorted(analytics.approx_season_cast(spark, folder).collect()) == expected


def test_status_model_meets_auc_threshold_without_label_leakage(spark, usual_folder):
    silver = Inputs(spark, usual_folder).silver()
    prediction = predict_status(silver)
    rows = sorted(prediction.rows.collect())
    statuses = {
        row[0]: row[2].lower() for row in run_duckdb_query(DIM_CHARACTER, usual_folder)
    }
    assert [row.character_id for row in rows] == sorted(statuses)

    scores = defaultdict(list)
    for id, split, p_dead, predicted in rows:
        is_labelled = statuses[id] in ("alive", "dead")
        assert split == (
            ("train" if id % 5 else "test") if is_labelled else "unlabelled"
        )
        assert predicted == ("dead" if p_dead >= 0.5 else "alive")
        scores[split, statuses[id]].append(p_dead)
    pairwise_signs = np.sign(
        np.subtract.outer(scores["test", "dead"], scores["test", "alive"])
    )
    assert prediction.test_auc == pytest.approx(
        (pairwise_signs.mean() + 1) / 2, abs=0.001
    )
    assert prediction.test_auc >= 0.7

    def read_with_corrupted_test_labels(table):
        if table != CHARACTER.dimension:
            return silver.table(table)
        return silver.table(table).withColumn(
            "status", F.expr("if(id % 5 = 0, 'Dead', status)")
        )

    relabelled_rows = sorted(
        predict_status(Silver(read_with_corrupted_test_labels)).rows.collect()
    )
    assert [row.p_dead for row in relabelled_rows] == pytest.approx(
        [row.p_dead for row in rows], abs=1e-6
    )


def test_cast_suggestions_recover_held_out_pairs_without_leakage(spark, usual_folder):
    pairs = {row[:2] for row in run_duckdb_query(CHARACTER_EPISODE_VIEW, usual_folder)}
    held_out = {pair for pair in pairs if sum(pair) % 5 == 0}
    result = suggest_and_evaluate(create_df(spark, pairs, EDGE_SCHEMA))
    suggested = {(row.character_id, row.episode_id) for row in result.rows.collect()}

    assert not suggested & (pairs - held_out)
    episode_ids = {episode_id for _, episode_id in pairs - held_out}
    assert Counter(episode_id for _, episode_id in suggested) == dict.fromkeys(
        episode_ids, 10
    )
    assert result.recovered_share == len(suggested & held_out) / len(held_out) >= 0.3
    assert_rows_equal(
        suggest_and_evaluate(create_df(spark, pairs - held_out, EDGE_SCHEMA)).rows,
        result.rows,
    )


def test_plan_persists_model_metrics(spark, warehouse, usual_folder):
    analytics.predict_character_status(spark, usual_folder, warehouse)
    [metric] = spark.table(f"{warehouse.prefix}metrics.status_model").collect()
    assert (
        metric.measure == "area_under_roc"
        and metric.value >= 0.7
        and metric.test_rows > 0
    )
    assert spark.table("status_model").collect() == [metric]


def test_suggestions_match_exact_top_k_even_for_near_complete_cast(spark):
    rng = random.Random(5)
    casts = {
        episode_id: set(rng.sample(range(40), rng.randint(1, 9)))
        for episode_id in range(38)
    }
    casts |= {38: set(range(38)), 39: set(range(40))}
    pairs = [
        (character_id, episode_id)
        for episode_id, cast in casts.items()
        for character_id in cast
    ]
    total_counts = Counter(character_id for character_id, _ in pairs)
    arc_counts = Counter(
        (character_id, episode_id % 4) for character_id, episode_id in pairs
    )

    expected = []
    for episode_id, cast in casts.items():
        scores = {
            character_id: (
                arc_counts[character_id, episode_id % 4]
                + 5 * total_counts[character_id] / 40
            )
            / (10 + 5)
            for character_id in sorted(set(total_counts) - cast)
        }
        top_ids = sorted(scores, key=scores.get, reverse=True)[:10]
        expected += [
            (episode_id, rank, id, scores[id]) for rank, id in enumerate(top_ids, 1)
        ]

    arcs_df = create_df(
        spark,
        [(episode_id, len(cast), episode_id % 4) for episode_id, cast in casts.items()],
        "episode_id bigint, degree bigint, arc bigint",
    )
    assert_rows_equal(
        rank_cast_candidates(create_df(spark, pairs, EDGE_SCHEMA), arcs_df, top=10),
        expected,
    )


def test_segments_are_compact_and_deterministic(spark, folder):
    silver = Inputs(spark, folder).silver()
    segments_df = segment_characters(silver)
    segments_pdf = segments_df.toPandas()
    feature_cols = ["episode_count", "year_count", "home_count"]
    features = np.log1p(segments_pdf[feature_cols])
    squared_errors = (
        features - features.groupby(segments_pdf.segment).transform("mean")
    ) ** 2

    assert_matches_sql(segments_df.drop("segment"), CAREER_COUNTS, folder)
    assert set(segments_pdf.segment) <= set(range(5))
    assert segments_pdf.groupby(feature_cols).segment.nunique().max() == 1
    assert (
        squared_errors.sum().sum()
        <= 0.4 * ((features - features.mean()) ** 2).sum().sum()
    )
    repartitioned_silver = Silver(lambda table: silver.table(table).repartition(3))
    assert_rows_equal(segment_characters(repartitioned_silver), segments_df)
