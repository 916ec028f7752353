"""Streaming plans that process all available input and then stop.

Rerunning a plan with the same ``state`` directory reads only files added since the last run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from castmill.model import CHARACTER, ENTITIES, LOCATION
from castmill.runtime import new_scratch_path
from castmill.sources.inputs import Inputs
from castmill.streaming.bronze import BronzeStream
from castmill.streaming.monitors import DailyGate, FetchHealth
from castmill.streaming.upserts import AppearanceStream, BridgeStream, DimensionStream


def stream_responses_to_bronze(
    spark: SparkSession, folder: str, state: str | None = None
) -> DataFrame:
    """Deduplicate incoming character responses and flatten them into an append-only bronze table.

    Returns one row per response and record that fits the bronze schema, even after redelivery.
    """
    job = BronzeStream(spark, state or new_scratch_path(spark, "stream"), CHARACTER)
    return job.catch_up(Inputs(spark, folder).stream("api_responses"))


def stream_character_upsert(
    spark: SparkSession, folder: str, state: str | None = None
) -> DataFrame:
    """Upsert into a character dimension without letting late updates overwrite newer ones.

    Returns one row per id, with its source update. The table starts empty.
    """
    job = DimensionStream(spark, state or new_scratch_path(spark, "stream"), CHARACTER)
    return job.catch_up(Inputs(spark, folder).stream("character_updates"))


def stream_location_bridge(
    spark: SparkSession, folder: str, state: str | None = None
) -> DataFrame:
    """Apply location updates to the resident bridge table, deleting links to former residents.

    The table is seeded with the bridge built from bronze. Each updated location's links are
    replaced with those from its latest update.
    """
    inputs = Inputs(spark, folder)
    job = BridgeStream(spark, state or new_scratch_path(spark, "stream"), LOCATION)
    job.seed(inputs.silver().table(LOCATION.bridge))
    return job.catch_up(inputs.stream("location_updates"))


def stream_character_episode(
    spark: SparkSession, folder: str, state: str | None = None
) -> DataFrame:
    """Maintain a materialized character-episode join from both update streams.

    A link appears once its character has arrived, and a change to either side of the join
    propagates to all affected rows.
    """
    inputs = Inputs(spark, folder)
    job = AppearanceStream(spark, state or new_scratch_path(spark, "stream"))
    return job.catch_up(
        inputs.stream("character_updates"), inputs.stream("episode_updates")
    )


def stream_daily_gate(
    spark: SparkSession, folder: str, state: str | None = None
) -> DataFrame:
    """Run the quality gate on each day's updates, revising the result when late data arrives.

    Returns one row per entity and UTC day, including a count of rows received more than an hour
    after extraction.
    """
    inputs = Inputs(spark, folder)
    job = DailyGate(spark, state or new_scratch_path(spark, "stream"))
    return job.catch_up(
        *(inputs.stream(f"{entity.name}_updates") for entity in ENTITIES)
    )


def stream_fetch_health(
    spark: SparkSession, folder: str, state: str | None = None
) -> DataFrame:
    """Monitor API failures and response times per endpoint and hour.

    Each response is counted once, in the UTC hour of its request, regardless of when it is logged.
    """
    job = FetchHealth(spark, state or new_scratch_path(spark, "stream"))
    return job.catch_up(Inputs(spark, folder).stream("api_responses"))
