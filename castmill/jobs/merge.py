"""Merge incremental updates fetched since the last load into the silver tables.

Each table has a companion table that tracks the last update applied to each id. Merges are
therefore idempotent and independent of batching and order: an older update never overwrites a
newer one.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castmill.jobs.load import validate_and_publish
from castmill.model import SILVER_TABLES, Entity, Table
from castmill.operators.frames import accepted, latest, filter_rejected
from castmill.operators.updates import (
    UPDATE_ORDER,
    find_invalid_links,
    extract_link_lists,
    explode_link_lists,
    validate_link_updates,
    prepare_updates_for_merge,
)
from castmill.runtime import run_concurrently, map_concurrently, materialize
from castmill.sources.warehouse import QUARANTINE, Warehouse


def merge_updates(
    warehouse: Warehouse, updates: Mapping[Entity, DataFrame]
) -> dict[Table, DataFrame]:
    """Merge each entity's updates into its dimension and bridge tables concurrently.

    Returns the result of `merge_dimension` or `merge_bridge` for each table.
    """

    def merge_table(table: Table) -> DataFrame:
        entity = SILVER_TABLES[table]
        merge_fn = merge_bridge if table.is_bridge else merge_dimension
        return merge_fn(warehouse, entity, updates[entity])

    tables = [table for entity in updates for table in entity.silver_tables]
    return dict(zip(tables, map_concurrently(warehouse.spark, merge_table, tables)))


def merge_dimension(
    warehouse: Warehouse, entity: Entity, updates: DataFrame
) -> DataFrame:
    """Upsert the latest valid update for each id into the dimension table. No rows are deleted.

    Returns the merged table with an ``action`` of ``inserted``, ``updated`` or ``unchanged``, and
    the ``update_id`` applied from this batch, if any.
    """
    table = entity.dimension
    existing_df = warehouse.read(table)
    prepared_df = materialize(prepare_updates_for_merge(updates, entity))
    latest_df = accepted(prepared_df).select(*table.columns, *UPDATE_ORDER)
    upserts_df = _drop_stale_updates(warehouse, table, latest_df)
    merged_df = existing_df.join(upserts_df, "id", "left_anti").unionByName(
        upserts_df.select(*table.columns)
    )
    copy_number = F.explode(F.sequence(F.lit(1), "copies"))
    rejected_df = (
        filter_rejected(prepared_df)
        .withColumn("copy", copy_number)
        .select("raw.*", "reason")
    )
    draft, _, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.draft(table, merged_df),
        lambda: _record_pulls(warehouse, table, upserts_df),
        lambda: _append_rejects(warehouse, f"{table.name}_updates", rejected_df),
    )
    published_df = validate_and_publish(warehouse, draft)

    values = F.struct(*table.attributes)
    action = (
        F.when(F.isnull("old_values"), "inserted")
        .when(F.col("old_values") != values, "updated")
        .otherwise("unchanged")
    )
    comparison_df = upserts_df.join(
        existing_df.select("id", values.alias("old_values")), "id", "left"
    )
    actions_df = comparison_df.select("id", action.alias("action"), "update_id")
    return published_df.join(actions_df, "id", "left").fillna({"action": "unchanged"})


def merge_bridge(warehouse: Warehouse, entity: Entity, updates: DataFrame) -> DataFrame:
    """Replace each updated record's links with those from its latest valid update.

    Returns every pair present before or after the merge, with a ``change_type`` of ``added``,
    ``removed`` or ``kept``.
    """
    table = entity.bridge
    parent_key = table.key[0]
    existing_df = warehouse.read(table)
    latest_df = latest(extract_link_lists(updates, entity), ["id"], UPDATE_ORDER)
    rejected_df = filter_rejected(validate_link_updates(updates, entity))
    invalid_links_df = find_invalid_links(updates, entity).withColumnRenamed(
        "problem", "reason"
    )
    upserts_df, _, _ = run_concurrently(
        warehouse.spark,
        lambda: materialize(_drop_stale_updates(warehouse, table, latest_df)),
        lambda: _append_rejects(warehouse, f"{table.name}_updates", rejected_df),
        lambda: _append_rejects(warehouse, f"{table.name}_links", invalid_links_df),
    )
    unchanged_df = existing_df.join(
        upserts_df.select(F.col("id").alias(parent_key)), parent_key, "left_anti"
    )
    draft, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.draft(
            table, unchanged_df.unionByName(explode_link_lists(upserts_df, entity))
        ),
        lambda: _record_pulls(warehouse, table, upserts_df),
    )
    published_df = validate_and_publish(warehouse, draft)

    change = (
        F.when(F.isnull("was"), "added")
        .when(F.isnull("stays"), "removed")
        .otherwise("kept")
    )
    return (
        existing_df.withColumn("was", F.lit(True))
        .join(published_df.withColumn("stays", F.lit(True)), list(table.key), "full")
        .select(*table.key, change.alias("change_type"))
    )


def _pulls(table: Table) -> Table:
    """Return the tracking table that stores the last update applied to each id of a silver table."""
    columns = [
        ("id", "bigint"),
        ("fetched_at", "timestamp_ntz"),
        ("update_id", "bigint"),
    ]
    return Table.of_types(table.layer, f"{table.name}_pulls", columns)


def _drop_stale_updates(
    warehouse: Warehouse, table: Table, latest_df: DataFrame
) -> DataFrame:
    """Drop updates that are older than the last one recorded for their id.

    An update is recorded before its rows are published, and one equal to the recorded version is
    kept, so a merge interrupted between the two steps is safe to retry.
    """
    if not warehouse.holds(_pulls(table)):
        return latest_df
    version = F.struct(*UPDATE_ORDER)
    recorded_df = warehouse.read(_pulls(table)).select("id", version.alias("noted"))
    current_df = latest_df.join(recorded_df, "id", "left").filter(
        F.isnull("noted") | (version >= F.col("noted"))
    )
    return current_df.drop("noted")


def _record_pulls(warehouse: Warehouse, table: Table, upserts_df: DataFrame) -> None:
    pulls_table = _pulls(table)
    pulls_df = upserts_df.select(*pulls_table.columns)
    if warehouse.holds(pulls_table):
        pulls_df = pulls_df.unionByName(
            warehouse.read(pulls_table).join(upserts_df, "id", "left_anti")
        )
    warehouse.recreate(pulls_table, pulls_df)


def _append_rejects(warehouse: Warehouse, name: str, rejected_df: DataFrame) -> None:
    """Append rejected rows to the quarantine table, skipping updates that are already in it."""
    if warehouse.folder(QUARANTINE, name).latest():
        existing_df = warehouse.quarantined(name)
        rejected_df = existing_df.unionByName(
            rejected_df.join(existing_df, "update_id", "left_anti")
        )
    warehouse.quarantine(name, rejected_df)
