"""Plans that load bronze data into silver and gold and export it to downstream consumers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castmill.jobs.export import export_documents, write_all_years
from castmill.jobs.load import load_silver, load_silver_tables
from castmill.model import CHARACTER, EPISODE, LOCATION, Entity, Table
from castmill.operators import views
from castmill.sources.inputs import Inputs
from castmill.sources.jdbc import Database
from castmill.sources.warehouse import Warehouse


def dim_character(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the bronze characters and load them into the character dimension.

    Returns one row per integer id, with defaults filled in, text trimmed and gender normalized.
    Rows that are identical after cleaning are deduplicated. Invalid rows and conflicting rows for
    the same id are quarantined.
    """
    return _load_silver_table(spark, folder, CHARACTER, CHARACTER.dimension)


def dim_episode(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the bronze episodes, parse their air dates and load them into the episode dimension.

    Works like `dim_character`. Missing dates stay null; rows with unparseable dates are rejected.
    """
    return _load_silver_table(spark, folder, EPISODE, EPISODE.dimension)


def dim_location(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the bronze locations and load them into the location dimension.

    Works like `dim_character`, except that a missing name has no default and stays null.
    """
    return _load_silver_table(spark, folder, LOCATION, LOCATION.dimension)


def bridge_episode_character(spark: SparkSession, folder: str) -> DataFrame:
    """Explode each episode's character ids and load the episode-character bridge table.

    Returns one row per distinct pair. Non-integer elements are quarantined and the rest of the list
    is loaded. Ids are not checked against the dimensions, so links to unknown characters are kept.
    """
    return _load_silver_table(spark, folder, EPISODE, EPISODE.bridge)


def bridge_location_character(spark: SparkSession, folder: str) -> DataFrame:
    """Explode each location's character ids and load the location-character bridge table."""
    return _load_silver_table(spark, folder, LOCATION, LOCATION.bridge)


def character_episode_view(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the character-episode view and return its rows.

    Returns one row per link whose character and episode both exist in their dimensions.
    """
    return _publish(spark, folder, views.CHARACTER_EPISODE)


def character_location_view(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the character-location view and return its rows.

    Returns one row per link whose character and location both exist in their dimensions. The view
    omits the character id, so it can contain duplicate rows.
    """
    return _publish(spark, folder, views.CHARACTER_LOCATION)


def character_location_as_written(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the legacy location view, which joins characters on the location id.

    This join key returns the wrong residents. The view exists only to reproduce legacy output.
    """
    return _publish(spark, folder, views.LEGACY_CHARACTER_LOCATION)


def character_episode_location_view(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the view that pairs each character's episodes with each of its locations.

    Three episodes and two locations produce six rows. The location is the character's residence,
    not the episode's setting.
    """
    return _publish(spark, folder, views.CHARACTER_EPISODE_LOCATION)


def character_episode(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the character-episode view from bronze without writing any tables."""
    return Inputs(spark, folder).silver().view(views.CHARACTER_EPISODE)


def character_location(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the character-location view from bronze without writing any tables."""
    return Inputs(spark, folder).silver().view(views.CHARACTER_LOCATION)


def character_episode_location(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the character-episode-location view from bronze without writing any tables."""
    return Inputs(spark, folder).silver().view(views.CHARACTER_EPISODE_LOCATION)


def materialize_gold_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Write the character-episode-location view partitioned by air year and return yearly counts.

    This enables partition pruning and lets each year be overwritten independently. Rows without an
    air date go to the null partition.
    """
    gold_df = write_all_years(Warehouse.scratch(spark), Inputs(spark, folder).silver())
    distinct_counts = (
        F.count_distinct(f"{entity.name}_id").alias(f"{entity.name}_count")
        for entity in views.CHARACTER_EPISODE_LOCATION.entities
    )
    return gold_df.groupBy("air_year").agg(
        F.count("*").alias("row_count"), *distinct_counts
    )


def export_episode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Export each episode and its cast as a JSON document, then read back and summarize the export.

    Returns one row per episode, with cast ids and names ordered by character id.
    """
    documents = export_documents(
        Warehouse.scratch(spark), Inputs(spark, folder).silver()
    )
    cast = F.col("cast")
    return documents.select(
        "episode_id",
        "episode_name",
        "air_date",
        F.array_size(cast).cast("bigint").alias("cast_size"),
        F.array_join(cast["character_id"].cast("array<string>"), ",").alias("cast_ids"),
        F.array_join(cast["character_name"], "|").alias("cast_names"),
    )


def database_round_trip(
    spark: SparkSession, folder: str, database: Database | None = None
) -> DataFrame:
    """Write the character dimension to a relational database and read it back.

    If ``database`` is omitted, an embedded in-process database is used, which only works in local
    mode.
    """
    return _round_trip_table(spark, folder, CHARACTER.dimension, database)


def jdbc_table_io(
    spark: SparkSession, folder: str, database: Database | None = None
) -> DataFrame:
    """Write the episode dimension, including dates, to a relational database and read it back."""
    return _round_trip_table(spark, folder, EPISODE.dimension, database)


def _load_silver_table(
    spark: SparkSession, folder: str, entity: Entity, table: Table
) -> DataFrame:
    return load_silver(
        Warehouse.scratch(spark), table, Inputs(spark, folder).bronze(entity)
    )


def _publish(spark: SparkSession, folder: str, view: views.View) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    load_silver_tables(warehouse, Inputs(spark, folder).bronze, view.tables)
    return warehouse.publish_view(view)


def _round_trip_table(
    spark: SparkSession, folder: str, table: Table, database: Database | None
) -> DataFrame:
    database = database or Database.embedded(spark)
    database.write(table, Inputs(spark, folder).silver().table(table))
    return database.read(spark, table)
