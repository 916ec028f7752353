"""Test that streaming jobs produce the same table regardless of batching, order and restarts."""

from __future__ import annotations

import random
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from castmill.model import CHARACTER
from castmill.plans import streams, streams_sql
from castmill.runtime import get_shared_folder
from castmill.session import CLUSTER_SETTINGS
from castmill.sources.buckets import BUCKETS
from castmill.sources.inputs import SCHEMAS, Inputs
from castmill.streaming.bronze import BronzeStream
from castmill.streaming.ledger import DayLedger
from castmill.streaming.upserts import AppearanceStream, DimensionStream
from tests.odd_inputs import TABLES, at, character, episode
from tests.support import (
    to_arrow_table,
    assert_matches_sql,
    assert_rows_equal,
    settings,
    crash_before_commit,
)

JOBS = {
    streams.stream_responses_to_bronze: streams_sql.STREAM_RESPONSES_TO_BRONZE,
    streams.stream_character_upsert: streams_sql.STREAM_CHARACTER_UPSERT,
    streams.stream_location_bridge: streams_sql.STREAM_LOCATION_BRIDGE,
    streams.stream_character_episode: streams_sql.STREAM_CHARACTER_EPISODE,
    streams.stream_daily_gate: streams_sql.STREAM_DAILY_GATE,
    streams.stream_fetch_health: streams_sql.STREAM_FETCH_HEALTH,
}

STREAMING_TABLES = (
    "api_responses",
    "character_updates",
    "episode_updates",
    "location_updates",
)


def write_micro_batch(input_dir: Path, **tables: list) -> None:
    """Append one Parquet file to each of the given tables."""
    for name, rows in tables.items():
        table_dir = input_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        file = table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
        pq.write_table(to_arrow_table(rows, SCHEMAS[name]), file)


def build_micro_batches(num_batches: int) -> list[dict]:
    """Split the edge-case tables into shuffled batches. The last also redelivers the first."""
    shuffled = {
        name: random.Random(1).sample(TABLES[name], len(TABLES[name]))
        for name in STREAMING_TABLES
    }
    batches = [
        {name: rows[n::num_batches] for name, rows in shuffled.items()}
        for n in range(num_batches)
    ]
    return [
        *batches[:-1],
        {name: batches[-1][name] + batches[0][name] for name in STREAMING_TABLES},
    ]


@pytest.mark.parametrize("plan", JOBS, ids=lambda plan: plan.__name__)
def test_output_is_unaffected_by_order_batching_and_crashes(
    spark, plan, tmp_path, odd_folder
):
    input_dir = tmp_path / "inputs"
    state_dir = str(tmp_path / "state")
    first_batch, second_batch, third_batch = build_micro_batches(3)
    write_micro_batch(
        input_dir, bronze_location=TABLES["bronze_location"], **first_batch
    )
    plan(spark, input_dir, state_dir)
    write_micro_batch(input_dir, **second_batch)
    with crash_before_commit("state/table"), pytest.raises(StreamingQueryException):
        plan(spark, input_dir, state_dir)
    write_micro_batch(input_dir, **third_batch)
    assert_matches_sql(plan(spark, input_dir, state_dir), JOBS[plan], odd_folder)


def test_crash_after_append_creates_no_duplicates(spark, tmp_path, odd_folder):
    def run_bronze_stream(state_subdir: str) -> BronzeStream:
        job = BronzeStream(spark, tmp_path / state_subdir, CHARACTER)
        job.catch_up(Inputs(spark, odd_folder).stream("api_responses"))
        return job

    with crash_before_commit("stopped/rejects"), pytest.raises(StreamingQueryException):
        run_bronze_stream("stopped")
    resumed_job = run_bronze_stream("stopped")
    baseline_job = run_bronze_stream("undisturbed")
    assert_rows_equal(resumed_job.read(), baseline_job.read())
    assert_rows_equal(resumed_job.rejects.read(), baseline_job.rejects.read())
    reasons = {row.reason for row in resumed_job.rejects.read().collect()}
    assert reasons == {
        "invalid_json",
        "no_results",
        "not_an_object",
        "missing_key",
        "too_long",
    }


def test_updates_to_either_join_side_propagate_to_gold(spark, tmp_path):
    input_dir = tmp_path / "inputs"
    state_dir = str(tmp_path / "state")
    write_micro_batch(input_dir, character_updates=[], episode_updates=[])

    def apply_update(table: str, minute: int, record: dict):
        write_micro_batch(
            input_dir, **{table: [(minute, at(minute), at(99), *record.values())]}
        )
        gold_df = streams.stream_character_episode(spark, input_dir, state_dir)
        return gold_df.select("character_name", "episode_name")

    assert_rows_equal(apply_update("episode_updates", 1, episode(1, [1])), [])
    assert_rows_equal(
        apply_update("character_updates", 2, character("1")), [("Ana", "Pilot")]
    )
    assert_rows_equal(
        apply_update("character_updates", 3, character("1", "Bea")), [("Bea", "Pilot")]
    )
    assert_rows_equal(apply_update("episode_updates", 5, episode(1, [])), [])
    assert_rows_equal(apply_update("episode_updates", 4, episode(1, [1], "Late")), [])


@pytest.mark.parametrize("side", ["characters", "episodes", "links"])
def test_crash_between_gold_and_join_side_commits_loses_no_rows(
    spark, side, tmp_path, odd_folder
):
    plan = streams.stream_character_episode
    input_dir = tmp_path / "in"
    state_dir = str(tmp_path / "state")
    first_batch, second_batch = build_micro_batches(2)
    write_micro_batch(input_dir, **first_batch)
    with crash_before_commit(f"state/{side}"), pytest.raises(StreamingQueryException):
        plan(spark, input_dir, state_dir)
    write_micro_batch(input_dir, **second_batch)
    assert_matches_sql(plan(spark, input_dir, state_dir), JOBS[plan], odd_folder)


def test_crashes_between_daily_gate_writes_create_no_duplicates(
    spark, tmp_path, odd_folder
):
    plan = streams.stream_daily_gate
    input_dir = tmp_path / "in"
    state_dir = str(tmp_path / "state")
    first_batch, second_batch = build_micro_batches(2)
    write_micro_batch(input_dir, **first_batch)
    with crash_before_commit("state/pulls"), pytest.raises(StreamingQueryException):
        plan(spark, input_dir, state_dir)
    failing_key_store = patch.object(DayLedger, "note", side_effect=OSError)
    with failing_key_store, pytest.raises(StreamingQueryException):
        plan(spark, input_dir, state_dir)
    write_micro_batch(input_dir, **second_batch)
    assert_matches_sql(plan(spark, input_dir, state_dir), JOBS[plan], odd_folder)


def test_single_row_batch_prunes_buckets_and_cleans_up_temp_files(spark, tmp_path):
    input_dir = tmp_path / "inputs"
    state_dir = tmp_path / "state"
    write_micro_batch(
        input_dir,
        character_updates=[
            (n, at(1), at(1), *character(str(n)).values()) for n in range(200)
        ],
        episode_updates=[
            (n, at(1), at(1), *episode(n, [n]).values()) for n in range(200)
        ],
    )
    streams.stream_character_episode(spark, input_dir, str(state_dir))
    [target_bucket] = spark.sql(f"SELECT pmod(hash(7L), {BUCKETS})").first()
    files = state_dir.glob("*/*/bucket=*/*.parquet")
    other_bucket_files = [
        file for file in files if file.parent.name != f"bucket={target_bucket}"
    ]
    assert len(other_bucket_files) == 3 * (BUCKETS - 1)
    for file in other_bucket_files:
        file.write_text("made unreadable for the test")

    temp_paths_before = set(Path(get_shared_folder(spark)).glob("*/*"))
    write_micro_batch(
        input_dir,
        character_updates=[(999, at(2), at(2), *character("7", "Bea").values())],
    )
    gold_df = streams.stream_character_episode(spark, input_dir, str(state_dir))
    assert_rows_equal(
        gold_df.groupBy("character_name").count(), [("Ana", 199), ("Bea", 1)]
    )
    assert set(Path(get_shared_folder(spark)).glob("*/*")) == temp_paths_before


def test_no_op_updates_do_not_rewrite_gold_rows(spark, tmp_path):
    input_dir = tmp_path / "inputs"
    state_dir = str(tmp_path / "state")
    for minute in (1, 2):
        metadata = (minute, at(minute), at(minute))
        write_micro_batch(
            input_dir,
            character_updates=[(*metadata, *character("1").values())],
            episode_updates=[(*metadata, *episode(1, [1], air_date=None).values())],
        )
        assert (
            streams.stream_character_episode(spark, input_dir, state_dir).count() == 1
        )
    assert AppearanceStream(spark, state_dir).table.folder.latest().number == 1


def test_long_running_job_works_with_cluster_state_store(spark, tmp_path, odd_folder):
    job = DimensionStream(spark, tmp_path / "state", CHARACTER)
    write_micro_batch(tmp_path, character_updates=[])
    with settings(spark, CLUSTER_SETTINGS):
        queries = job.start(
            Inputs(spark, tmp_path).stream("character_updates"), every="1 second"
        )
    try:
        for batch in (TABLES["character_updates"][3:], TABLES["character_updates"][:3]):
            write_micro_batch(tmp_path, character_updates=batch)
            for query in queries:
                query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert_matches_sql(job.read(), streams_sql.STREAM_CHARACTER_UPSERT, odd_folder)
    reason_counts_df = job.rejects(CHARACTER).groupBy("reason").count()
    assert_rows_equal(
        reason_counts_df, [("null_id", 4), ("bad_id", 1), ("too_long", 1)]
    )
