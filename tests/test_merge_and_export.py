"""Tests for merging into and exporting from warehouse tables."""

from __future__ import annotations

import json
from pathlib import Path

import duckdb
import pytest

from castmill.jobs.export import (
    export_documents,
    publish_entity_files,
    write_all_years,
    overwrite_year_partition,
)
from castmill.jobs.load import load_silver_tables
from castmill.jobs.merge import merge_bridge, merge_dimension, merge_updates
from castmill.model import (
    CHARACTER,
    EPISODE,
    GOLD_BY_YEAR,
    LINKED_ENTITIES,
    SILVER_TABLES,
)
from castmill.operators.silver import Silver
from castmill.sources.inputs import SCHEMAS, Inputs
from castmill.sources.warehouse import Warehouse
from tests.odd_inputs import at, episode, page
from tests.support import (
    SimulatedCrash,
    assert_rows_equal,
    create_df,
    crash_before_commit,
)

UNDATED_TABLES = [table for table in SILVER_TABLES if table != EPISODE.dimension]


@pytest.fixture
def inputs(spark, odd_folder) -> Inputs:
    return Inputs(spark, odd_folder)


def test_dimension_merge_is_idempotent(warehouse, inputs):
    table = CHARACTER.dimension
    load_silver_tables(warehouse, inputs.bronze, [table])
    first_merge = merge_dimension(warehouse, CHARACTER, inputs.updates(CHARACTER))
    second_merge = merge_dimension(warehouse, CHARACTER, inputs.updates(CHARACTER))
    assert_rows_equal(warehouse.read(table), first_merge.select(*table.columns))
    assert_rows_equal(second_merge.select("action").distinct(), [("unchanged",)])
    reason_counts = (
        warehouse.quarantined(f"{table.name}_updates").groupBy("reason").count()
    )
    assert_rows_equal(reason_counts, [("null_id", 4), ("bad_id", 1), ("too_long", 1)])


@pytest.mark.parametrize("entity", LINKED_ENTITIES, ids=lambda entity: entity.name)
def test_bridge_merge_is_idempotent(warehouse, inputs, entity):
    table = entity.bridge
    load_silver_tables(warehouse, inputs.bronze, [table])
    first_merge = merge_bridge(warehouse, entity, inputs.updates(entity))
    second_merge = merge_bridge(warehouse, entity, inputs.updates(entity))
    assert_rows_equal(
        warehouse.read(table),
        first_merge.filter("change_type != 'removed'").select(*table.key),
    )
    assert_rows_equal(second_merge.select("change_type").distinct(), [("kept",)])
    rejected_updates = warehouse.quarantined(f"{table.name}_updates")
    assert_rows_equal(rejected_updates.select("reason"), [("null_id",), ("null_list",)])
    rejected_links = warehouse.quarantined(f"{table.name}_links")
    assert {"repeated", "not_integer"} <= {
        row.reason for row in rejected_links.collect()
    }


def create_episode_updates(spark, *updates: tuple[int, dict]):
    rows = [
        (minute, at(minute), at(99), *record.values()) for minute, record in updates
    ]
    return {EPISODE: create_df(spark, rows, SCHEMAS["episode_updates"])}


@pytest.mark.parametrize(
    "stop_at", [None, "dim_episode", "bridge_episode_character_pulls"]
)
def test_late_arriving_update_does_not_overwrite_newer_data(spark, warehouse, stop_at):
    for table in EPISODE.silver_tables:
        warehouse.recreate(table)
    newer_batch = create_episode_updates(
        spark, (5, episode(1, [], "Newer")), (6, episode(None))
    )
    if stop_at:
        with crash_before_commit(f"silver/{stop_at}"), pytest.raises(SimulatedCrash):
            merge_updates(warehouse, newer_batch)
    merge_updates(warehouse, newer_batch)

    late_updates = (
        (3, episode(1, [7], "Late")),
        (2, episode(2, [8])),
        (1, episode(None)),
    )
    late_batch = create_episode_updates(spark, *late_updates)
    merge_updates(Warehouse(spark, warehouse.root, warehouse.prefix), late_batch)
    names_df = warehouse.read(EPISODE.dimension).select("id", "episode_name")
    assert_rows_equal(names_df, [(1, "Newer"), (2, "Pilot")])
    assert_rows_equal(warehouse.read(EPISODE.bridge), [(2, 8)])
    assert_rows_equal(
        warehouse.quarantined("dim_episode_updates").select("update_id"), [(6,), (1,)]
    )


@pytest.mark.parametrize("year", [2011, None])
def test_partition_overwrite_leaves_other_years_unchanged(
    spark, warehouse, inputs, year
):
    silver = inputs.silver()
    all_rows = write_all_years(warehouse, silver).collect()
    path = warehouse.folder(GOLD_BY_YEAR.layer, GOLD_BY_YEAR.name).latest_path()
    partition_dir = f"/air_year={year or '__HIVE_DEFAULT_PARTITION__'}/"
    other_year_files = {
        file
        for file in spark.read.parquet(path).inputFiles()
        if partition_dir not in file
    }
    other_year_rows = [row for row in all_rows if row.air_year != year]
    assert 0 < len(other_year_rows) < len(all_rows)

    empty_silver = Silver(lambda table: silver.table(table).limit(0))
    for source, expected in [
        (silver, all_rows),
        (empty_silver, other_year_rows),
        (silver, all_rows),
    ]:
        assert_rows_equal(overwrite_year_partition(warehouse, source, year), expected)
        assert_rows_equal(spark.table(warehouse.catalog_name(GOLD_BY_YEAR)), expected)
        assert_rows_equal(spark.read.parquet(path), expected)
        assert other_year_files <= set(spark.read.parquet(path).inputFiles())


def test_partition_overwrite_preserves_files_from_previous_run(
    spark, warehouse, inputs, monkeypatch
):
    all_rows = write_all_years(warehouse, inputs.silver()).collect()
    monkeypatch.setattr("castmill.jobs.export._OWN_FOLDERS", set())
    restarted = Warehouse(spark, warehouse.root, f"{warehouse.prefix}later_")
    empty_silver = Silver(lambda table: inputs.silver().table(table).limit(0))
    other_year_rows = [row for row in all_rows if row.air_year != 2011]
    assert_rows_equal(
        overwrite_year_partition(restarted, empty_silver, 2011), other_year_rows
    )
    assert_rows_equal(spark.read.parquet(*restarted.obsolete_paths()), all_rows)


def test_external_readers_see_only_latest_published_data(spark, warehouse, tmp_path):
    def publish(*bodies: str):
        rows = [(str(i), "episode", body) for i, body in enumerate(bodies)]
        pages_df = create_df(spark, rows, "url string, endpoint string, body string")
        return publish_entity_files(warehouse, pages_df, tmp_path).filter(
            "endpoint = 'episode'"
        )

    publish(page(episode(1)), page(episode(2)))
    document = {"results": [episode(3, [1], "Two\nlines"), 7]}
    report = publish(json.dumps(document, indent=2), "{}", "{")
    assert_rows_equal(
        report, [("episode.json", "episode", 1, 2), ("episode.csv", "episode", None, 1)]
    )
    lines = "".join(
        part.read_text() for part in tmp_path.glob("episode.json/part-*")
    ).splitlines()
    assert list(map(json.loads, lines)) == [document]
    assert duckdb.read_csv(f"{tmp_path}/episode.csv/*.csv")["name"].fetchall() == [
        ("Two\nlines",)
    ]


def test_publish_refuses_to_overwrite_unmanaged_path(warehouse, inputs, tmp_path):
    (tmp_path / "location.csv").write_text("mine")
    with pytest.raises(FileExistsError, match="location.csv"):
        publish_entity_files(warehouse, inputs.landed(), tmp_path)
    assert [path.read_text() for path in tmp_path.iterdir()] == ["mine"]


def test_episode_documents_are_plain_json_lines(warehouse, inputs):
    files = export_documents(warehouse, inputs.silver()).inputFiles()
    texts = (
        Path(file.removeprefix("file://")).read_text(encoding="utf-8") for file in files
    )
    documents = [json.loads(line) for text in texts for line in text.splitlines()]
    assert len(documents) == inputs.silver().table(EPISODE.dimension).count()
    empty_cast_doc = {
        "episode_id": 7,
        "episode_name": "Alone",
        "air_date": "2012-02-29",
        "cast": [],
    }
    assert empty_cast_doc in documents
