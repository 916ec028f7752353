"""Test timeline and ranking operators against brute force, with and without hot key splitting."""

from __future__ import annotations

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from castmill.operators.ranking import add_row_numbers, rank_by_count
from castmill.operators.timeline import (
    HOT_KEY_ROWS,
    as_of_join,
    build_version_periods,
    with_previous_value,
)
from tests.odd_inputs import at
from tests.support import assert_rows_equal, create_df, settings

SCHEMA = "id bigint, time timestamp_ntz, number bigint, value string"

parametrize_skew_thresholds = pytest.mark.parametrize(
    "busy_rows", [0, 60, HOT_KEY_ROWS]
)


@pytest.fixture(autouse=True)
def many_ranges(spark):
    """Disable AQE coalescing, which would merge these small range partitions into one."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def pulls(seed: int, keys: int = 5) -> list[tuple]:
    """Generate skewed rows (about half on key 0) with duplicate timestamps and null values."""
    rng = random.Random(seed)
    ids = [0] * keys + list(range(keys))
    values = ["a", "a", "a", "b", None]
    return [
        (rng.choice(ids), at(rng.randrange(120)), seq, rng.choice(values))
        for seq in range(200)
    ]


@parametrize_skew_thresholds
def test_with_previous_value_returns_preceding_non_null_value(spark, busy_rows):
    rows = sorted(pulls(1))
    expected = []
    last_value_by_key = {}
    for row in rows:
        expected.append((*row, last_value_by_key.get(row[0])))
        last_value_by_key[row[0]] = row[3] or last_value_by_key.get(row[0])
    actual_df = with_previous_value(
        create_df(spark, rows, SCHEMA), "id", ["time", "number"], "value", busy_rows
    )
    assert_rows_equal(actual_df, expected)


@parametrize_skew_thresholds
def test_as_of_join_matches_version_valid_at_event_time(spark, busy_rows):
    versions = sorted(pulls(2))
    events = [(id, time, seq) for id, time, seq, _ in pulls(3, keys=7)]

    def get_value_as_of(id, time):
        history = [
            value for key, start, _, value in versions if key == id and start <= time
        ]
        return history[-1] if history else None

    actual_df = as_of_join(
        create_df(spark, events, "id bigint, time timestamp_ntz, event bigint"),
        create_df(spark, versions * 2, SCHEMA),
        *("id", "time", "number", busy_rows),
    )
    assert_rows_equal(
        actual_df,
        [(id, time, event, get_value_as_of(id, time)) for id, time, event in events],
    )


@parametrize_skew_thresholds
def test_version_periods_merge_consecutive_equal_values_without_gaps(spark, busy_rows):
    rows, expected = pulls(4), []
    for id, key_rows in groupby(sorted(rows), key=lambda row: row[0]):
        value_by_time = {time: value for _, time, _, value in key_rows}
        starts = [
            next(run)
            for _, run in groupby(value_by_time.items(), key=lambda item: item[1])
        ]
        ends = [time for time, _ in starts[1:]] + [None]
        for version, ((start, value), end) in enumerate(zip(starts, ends), 1):
            expected.append((id, version, value, start, end))
    actual_df = build_version_periods(
        create_df(spark, rows * 2, SCHEMA), "id", "time", "number", busy_rows
    )
    assert_rows_equal(actual_df, expected)


def test_rank_by_count_gives_ties_the_same_rank(spark):
    rows = [(value, id) for id, _, _, value in pulls(5)]

    def build_expected_row(group, count):
        counts = [other for name, other in rows if name == group]
        return group, count, 1 + sum(other > count for other in counts), sum(counts)

    actual_df = rank_by_count(
        create_df(spark, rows, "team string, size bigint"), "team", "size"
    )
    assert_rows_equal(actual_df, [build_expected_row(*row) for row in rows])


def test_row_numbers_are_consecutive_across_range_partitions(spark):
    rows = [(value, seq) for _, _, seq, value in pulls(6)]
    actual_df = add_row_numbers(
        create_df(spark, rows, "team string, n bigint"), "team", [F.desc("n")]
    )
    expected = [
        (team, n, sum(t == team and m >= n for t, m in rows)) for team, n in rows
    ]
    assert_rows_equal(actual_df, expected)
