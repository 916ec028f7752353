"""Test table storage, versioning and catalog registration."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from castmill.jobs.load import load_silver_tables
from castmill.model import LOCATION, Field, Table
from castmill.operators.views import CHARACTER_LOCATION
from castmill.runtime import run_concurrently, materialize, get_shared_folder
from castmill.sources.incremental import AppendTable, UpsertTable
from castmill.sources.inputs import Inputs
from castmill.sources.warehouse import Warehouse
from tests.support import assert_rows_equal, create_df

NOTES_TABLE = Table("bronze", "notes", (Field("id", "bigint"), Field("note", limit=3)))


def notes(spark, *rows):
    return create_df(spark, rows, NOTES_TABLE.schema)


def test_recreate_drops_old_rows_without_affecting_existing_readers(spark, warehouse):
    snapshot_df = warehouse.recreate(NOTES_TABLE, notes(spark, (1, "old")))
    warehouse.recreate(NOTES_TABLE)
    assert spark.table(warehouse.catalog_name(NOTES_TABLE)).isEmpty()
    assert_rows_equal(snapshot_df, [(1, "old")])


def test_insert_resolves_columns_by_position(spark, warehouse):
    warehouse.recreate(NOTES_TABLE, notes(spark, (1, "one")))
    warehouse.insert(NOTES_TABLE, notes(spark, (2, "two")).toDF("note", "id"))
    assert_rows_equal(warehouse.read(NOTES_TABLE), [(1, "one"), (2, "two")])


def test_failed_write_preserves_last_committed_version(spark, warehouse):
    warehouse.recreate(NOTES_TABLE, notes(spark, (1, "old")))
    with pytest.raises(PySparkException, match="EXCEED_LIMIT_LENGTH"):
        warehouse.recreate(NOTES_TABLE, notes(spark, (2, "new"), (3, "too long")))
    assert_rows_equal(warehouse.read(NOTES_TABLE), [(1, "old")])
    assert_rows_equal(spark.table(warehouse.catalog_name(NOTES_TABLE)), [(1, "old")])


def test_schema_change_updates_catalog(spark, warehouse):
    warehouse.recreate(NOTES_TABLE, notes(spark, (1, "old")))
    altered_table = replace(
        NOTES_TABLE, fields=(Field("id", "bigint"), Field("remark"))
    )
    warehouse.recreate(altered_table, notes(spark, (2, "much longer")))
    assert_rows_equal(
        spark.table(warehouse.catalog_name(NOTES_TABLE)).select("remark"),
        [("much longer",)],
    )


def test_attach_finds_published_version_from_root_directory(spark, warehouse):
    warehouse.recreate(NOTES_TABLE, notes(spark, (1, "old")))
    warehouse.draft(NOTES_TABLE, notes(spark, (2, "new")))
    reader = Warehouse(spark, warehouse.root, f"{warehouse.prefix}reader_")
    assert_rows_equal(spark.table(reader.attach(NOTES_TABLE)), [(1, "old")])
    warehouse.recreate(NOTES_TABLE, notes(spark, (3, "new")))
    assert_rows_equal(spark.table(reader.attach(NOTES_TABLE)), [(3, "new")])


def test_only_versions_older_than_current_are_obsolete(spark, warehouse):
    superseded, abandoned, current, _ = (
        warehouse.draft(NOTES_TABLE, None) for _ in range(4)
    )
    warehouse.publish(superseded)
    warehouse.publish(current)
    assert warehouse.obsolete_paths() == [
        superseded.version.path,
        abandoned.version.path,
    ]


def test_view_can_be_republished_and_returns_current_rows(spark, warehouse, odd_folder):
    load_silver_tables(
        warehouse, Inputs(spark, odd_folder).bronze, CHARACTER_LOCATION.tables
    )
    warehouse.publish_view(CHARACTER_LOCATION)
    assert warehouse.publish_view(CHARACTER_LOCATION).count() > 1
    warehouse.recreate(
        LOCATION.bridge, create_df(spark, [(3, 1)], LOCATION.bridge.schema)
    )
    view_df = spark.table(warehouse.catalog_name(CHARACTER_LOCATION))
    assert_rows_equal(
        view_df.select("location_name", "character_name"), [("Empty", "Ana")]
    )


@pytest.mark.parametrize("compact_after", [2, 24])
def test_upsert_replaces_all_rows_with_matching_keys(spark, tmp_path, compact_after):
    initial_df = notes(spark, (1, "a"), (1, "b"), (2, "a"), (3, "a"), (None, "a"))
    table = UpsertTable(
        spark, tmp_path, NOTES_TABLE.schema, ["id"], (), initial_df, compact_after
    )
    table.upsert(notes(spark, (1, "c"), (4, "a")))
    table.upsert(notes(spark, (2, None), (None, "b")), removal=F.isnull("note"))
    for _ in range(2):
        table.upsert(notes(spark, (4, "b"), (4, "c")))
    assert_rows_equal(
        table.read(), [(1, "c"), (3, "a"), (4, "b"), (4, "c"), (None, "b")]
    )
    assert len(table.folder.current()) <= compact_after


def test_large_upsert_triggers_immediate_compaction(spark, tmp_path):
    def create_hash_df(num_rows: int, num_bits: int):
        return spark.range(num_rows).selectExpr(
            "id", f"sha2(string(id), {num_bits}) AS note"
        )

    table = UpsertTable(spark, tmp_path, NOTES_TABLE.schema, ["id"])
    table.replace(create_hash_df(100_000, 224))
    table.upsert(create_hash_df(30_000, 224))
    assert len(table.folder.current()) == 2
    table.upsert(create_hash_df(30_000, 256))
    assert len(table.folder.current()) == 1
    assert_rows_equal(
        table.read().groupBy(F.length("note")).count(), [(56, 70_000), (64, 30_000)]
    )


def test_replayed_batch_is_appended_once(spark, tmp_path):
    table = AppendTable(spark, tmp_path, NOTES_TABLE.schema)
    for batch_id in (0, 1, 1):
        table.append(notes(spark, (batch_id, "a")), batch_id)
    assert_rows_equal(table.read(), [(0, "a"), (1, "a")])


def test_materialize_writes_to_configured_checkpoint_directory(spark):
    assert get_shared_folder(spark) == spark.conf.get("spark.checkpoint.dir")
    [file] = materialize(notes(spark, (1, "a"))).inputFiles()
    assert get_shared_folder(spark) in file


def test_concurrent_jobs_finish_when_one_fails(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
