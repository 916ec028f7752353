"""Merges, version histories and diffs built from updates fetched after the initial load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castmill.jobs.load import load_silver_tables
from castmill.jobs.merge import merge_bridge, merge_dimension, merge_updates
from castmill.model import (
    CHARACTER,
    CHARACTER_HISTORY,
    ENTITIES,
    EPISODE,
    LOCATION,
    SILVER_TABLES,
    Entity,
)
from castmill.operators.bronze import bronze_from_pages
from castmill.operators.dimensions import build_dimension
from castmill.operators.frames import with_tags, union_all
from castmill.operators.views import CHARACTER_EPISODE_LOCATION
from castmill.reports import changes
from castmill.sources.inputs import Inputs
from castmill.sources.warehouse import Warehouse


def upsert_dim_character(spark: SparkSession, folder: str) -> DataFrame:
    """Write the character dimension and upsert the latest update for each id.

    Returns one row per id in the merged table, with the ``action`` taken. Updates are ordered by
    fetch time rather than arrival time. Invalid updates are quarantined.
    """
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.scratch(spark)
    warehouse.recreate(CHARACTER.dimension, inputs.silver().table(CHARACTER.dimension))
    return merge_dimension(warehouse, CHARACTER, inputs.updates(CHARACTER))


def merge_episode_links(spark: SparkSession, folder: str) -> DataFrame:
    """Write the episode bridge table and replace each updated episode's cast with the latest.

    Returns one row per pair present before or after the merge, marked ``added``, ``removed`` or
    ``kept``. An empty list removes the whole cast, while a null list is ignored.
    """
    return _merge_links(spark, folder, EPISODE)


def merge_location_links(spark: SparkSession, folder: str) -> DataFrame:
    """Write the location bridge table and merge in each updated location's latest residents.

    Works like `merge_episode_links`. A character may be a resident of several locations.
    """
    return _merge_links(spark, folder, LOCATION)


def merge_warehouse(
    spark: SparkSession,
    folder: str,
    outage: tuple[str, str] = ("2025-06-12", "2025-06-22"),
) -> DataFrame:
    """Merge updates into all silver tables and return the character-episode-location view.

    Runs three batches: updates received before the ``outage``, those received after it, and a
    backfill of the outage itself. Late-arriving updates never overwrite newer ones, so the result
    is independent of batch order.
    """
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.scratch(spark)
    load_silver_tables(warehouse, inputs.bronze, SILVER_TABLES)
    warehouse.attach_all()
    after_start, after_end = (
        F.col("received_at") >= F.lit(day).cast("timestamp_ntz") for day in outage
    )
    for batch_filter in (~after_start, after_end, after_start & ~after_end):
        merge_updates(
            warehouse,
            {
                entity: inputs.updates(entity).filter(batch_filter)
                for entity in ENTITIES
            },
        )
    return spark.table(warehouse.catalog_name(CHARACTER_EPISODE_LOCATION))


def resident_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Build a change log of resident arrivals and departures from successive location updates.

    Returns one row per update and character added or removed since the previous update. A
    location's first update is compared with the bridge table.
    """
    inputs = Inputs(spark, folder)
    bridge_df = inputs.silver().table(LOCATION.bridge)
    return changes.compute_link_changes(bridge_df, inputs.updates(LOCATION), LOCATION)


def character_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write every version of every character with its validity interval (SCD Type 2).

    Preserves the values that a refresh overwrites. A version starts whenever a cleaned value
    changes and is valid until the next one starts.
    """
    history_df = changes.build_version_history(
        Inputs(spark, folder).updates(CHARACTER), CHARACTER
    )
    return Warehouse.scratch(spark).recreate(CHARACTER_HISTORY, history_df)


def appearances_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Join each episode update's cast to the character versions valid as of its fetch time.

    Returns one row per update and linked character. The point-in-time join never uses later
    versions, so a character that had not been fetched yet has null attributes.
    """
    inputs = Inputs(spark, folder)
    return changes.get_casts_as_of_fetch(
        inputs.updates(EPISODE), inputs.updates(CHARACTER)
    )


def snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Report the dimension rows that a reload from the landed pages would add, remove or change.

    Returns one row per entity and id that differs, listing the changed columns. Nothing is written
    and no quality gate is applied.
    """
    inputs = Inputs(spark, folder)

    def diff_dimension(entity: Entity) -> DataFrame:
        table = entity.dimension
        old_df = build_dimension(inputs.bronze(entity), table)
        new_df = build_dimension(bronze_from_pages(inputs.landed(), entity), table)
        return with_tags(
            changes.diff_dimension_snapshots(old_df, new_df, table), entity=entity.name
        )

    return union_all(map(diff_dimension, ENTITIES))


def _merge_links(spark: SparkSession, folder: str, entity: Entity) -> DataFrame:
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.scratch(spark)
    load_silver_tables(warehouse, inputs.bronze, [entity.bridge])
    return merge_bridge(warehouse, entity, inputs.updates(entity))
