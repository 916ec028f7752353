"""End-to-end refresh plans, from API ingestion to the gold layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castmill.jobs.load import load_silver_tables
from castmill.jobs.refresh import Refresh, outcomes_to_df, reload_with_fallback
from castmill.model import (
    CHARACTER,
    ENTITIES,
    EPISODE,
    LOCATION,
    SILVER_TABLES,
    Entity,
    Table,
)
from castmill.operators.frames import create_empty_df
from castmill.operators.silver import Silver
from castmill.operators.views import CHARACTER_EPISODE_LOCATION, GOLD_VIEWS
from castmill.reports.audits import count_rejects
from castmill.runtime import map_concurrently
from castmill.sources.inputs import Inputs
from castmill.sources.warehouse import Warehouse


def refresh_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Fetch all three entities and rebuild the eight tables and three views.

    Returns one row per table or view, with its ``status`` (the quality gate verdict, ``loaded``,
    ``published`` or ``blocked``) and ``row_count``. Failed pages and rejected records are
    quarantined and excluded from the load.
    """
    inputs = Inputs(spark, folder)
    refresh = Refresh(Warehouse.scratch(spark))
    return outcomes_to_df(
        spark, refresh.run(inputs.service(), inputs.requests(), refetch=True)
    )


def refresh_from_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily refresh: reuse landed pages, fetch missing ones and rebuild the warehouse.

    The report format matches `refresh_warehouse`. Unrequested files are ignored. Records are not
    deduplicated before the bronze gate, so an id that appears on two pages blocks its entity.
    """
    inputs = Inputs(spark, folder)
    refresh = Refresh(Warehouse.scratch(spark, landed_before=inputs.landed()))
    return outcomes_to_df(spark, refresh.run(inputs.service(), inputs.requests()))


def refresh_character(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh only characters and return their dimension, or no rows if a quality gate fails."""
    return _refresh_single_entity(spark, folder, CHARACTER)


def refresh_episode(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh only episodes and return their dimension with a link count per episode."""
    return _refresh_single_entity(spark, folder, EPISODE)


def refresh_location(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh only locations and return their dimension with a link count per location."""
    return _refresh_single_entity(spark, folder, LOCATION)


def refresh_entity(
    spark: SparkSession, folder: str, entity: Entity = EPISODE
) -> DataFrame:
    """Rebuild one entity from all its landed pages without fetching, and report table statuses."""
    refresh = Refresh(Warehouse.scratch(spark), [entity])
    return outcomes_to_df(spark, refresh.rebuild(Inputs(spark, folder).landed()))


def refresh_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate an interrupted refresh, resume it and return the character-episode-location view.

    The first run publishes the character dimension, leaves the episode dimension written but
    uncommitted, and starts no other silver table. The second run recovers its state solely from
    the warehouse directory.
    """
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.scratch(spark)
    interrupted_refresh = Refresh(warehouse)
    pages_df = interrupted_refresh.ingest(
        inputs.service(), inputs.requests(), refetch=True
    )

    def run_until_interrupted(entity: Entity) -> None:
        if interrupted_refresh.build_bronze(entity, pages_df).succeeded:
            if entity == CHARACTER:
                interrupted_refresh.build_silver(entity)
            elif entity == EPISODE:
                interrupted_refresh.draft(entity, entity.dimension)

    map_concurrently(spark, run_until_interrupted, ENTITIES)

    resumed_refresh = Refresh(
        Warehouse(spark, warehouse.root, warehouse.prefix), resume=True
    )
    outcomes = resumed_refresh.run(inputs.service(), inputs.requests(), refetch=True)
    view = CHARACTER_EPISODE_LOCATION
    if outcomes[view.name].succeeded:
        return spark.table(warehouse.catalog_name(view))
    return Silver(lambda table: create_empty_df(spark, table.schema)).view(view)


def refresh_keep_last_good(spark: SparkSession, folder: str) -> DataFrame:
    """Seed a warehouse from bronze, then reload from landing, leaving failed entities unchanged.

    Returns one row per silver table, marked ``replaced`` or ``kept``. After a bad extract,
    consumers still see the last successful load rather than an empty table.
    """
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.scratch(spark)
    load_silver_tables(warehouse, inputs.bronze, SILVER_TABLES)
    for view in GOLD_VIEWS:
        warehouse.publish_view(view)
    return reload_with_fallback(warehouse, inputs.landed())


def refresh_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the warehouse and count rejects by step and reason."""
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.scratch(spark)
    Refresh(warehouse).run(inputs.service(), inputs.requests())
    return count_rejects(warehouse.all_quarantined())


def _refresh_single_entity(
    spark: SparkSession, folder: str, entity: Entity
) -> DataFrame:
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.scratch(spark)
    outcomes = Refresh(warehouse, [entity]).run(
        inputs.service(), inputs.requests(), refetch=True
    )

    def read_or_empty(table: Table) -> DataFrame:
        if outcomes[table.name].succeeded:
            return warehouse.read(table)
        return create_empty_df(spark, table.schema)

    dimension_df = read_or_empty(entity.dimension)
    if entity.bridge is None:
        return dimension_df
    parent_id = F.col(entity.bridge.key[0]).alias("id")
    link_counts_df = (
        read_or_empty(entity.bridge)
        .groupBy(parent_id)
        .agg(F.count("*").alias("link_count"))
    )
    return dimension_df.join(link_counts_df, "id", "left").fillna({"link_count": 0})
