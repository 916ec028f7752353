"""Tests for physical plan properties that only matter at scale."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castmill.jobs.load import load_silver_tables
from castmill.learning import casting
from castmill.model import CHARACTER, ENTITIES, EPISODE, LOCATION, SILVER_TABLES
from castmill.operators.bronze import bronze_from_pages, parse_csv_files
from castmill.operators.gates import build_gate_report
from castmill.operators.silver import Silver, silver_rows
from castmill.operators.tiles import generate_pairs_within_key
from castmill.operators.timeline import as_of_join, build_version_periods
from castmill.operators.views import (
    CHARACTER_EPISODE,
    CHARACTER_EPISODE_LOCATION,
    GOLD_VIEWS,
    LEGACY_CHARACTER_LOCATION,
)
from castmill.reports.cast import character_summaries
from castmill.sources.inputs import Inputs
from tests.support import settings

# Disable broadcast joins and partition coalescing so small tables are planned like large ones.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

# Same as above, but with AQE partition coalescing enabled (the Spark default).
COALESCE_PARTITIONS_CONF = LARGE_SCALE_CONF | {
    "spark.sql.adaptive.coalescePartitions.enabled": "true"
}

AGGRESSIVE_SKEW_JOIN_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture
def inputs(spark, usual_folder) -> Inputs:
    return Inputs(spark, usual_folder)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, or the final executed plan if `df` has been collected."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().split("== Initial Plan ==")[0]


def get_max_partition_share(df: DataFrame) -> float:
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def build_skewed_silver(
    spark, num_episodes: int = 60_000, num_locations: int = 20
) -> Silver:
    """Build skewed silver data: character 0 has a third of all appearances and is in every location."""
    placeholder_expr = "'text' AS {}".format
    bronze = {
        CHARACTER.bronze: spark.range(60_000).selectExpr(
            "string(id) AS id", *map(placeholder_expr, CHARACTER.bronze.columns[1:])
        ),
        EPISODE.bronze: spark.range(num_episodes).selectExpr(
            "id",
            *map(placeholder_expr, ["name", "episode"]),
            "string(NULL) AS air_date",
            "string(array(0, id, id + 1)) AS char_ids",
        ),
        LOCATION.bronze: spark.range(num_locations).selectExpr(
            "id",
            *map(placeholder_expr, ["name", "type", "dimension"]),
            "string(array(0, id)) AS char_ids",
        ),
    }
    return Silver.from_bronze(bronze.get)


@pytest.mark.parametrize("table", SILVER_TABLES, ids=lambda table: table.name)
def test_silver_table_prunes_columns_and_shuffles_once(inputs, table):
    plan = get_physical_plan(silver_rows(inputs.bronze(SILVER_TABLES[table]), table))
    [scanned_columns] = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    expected = (
        ["id", "char_ids"]
        if table.is_bridge
        else [field.raw_name for field in table.fields]
    )
    assert re.findall(r"(\w+)#", scanned_columns) == expected
    assert plan.count("Exchange") == 1


@pytest.mark.parametrize("entity", ENTITIES, ids=lambda entity: entity.name)
def test_parsing_runs_once_in_jvm_without_shuffle(inputs, entity):
    json_plan = get_physical_plan(bronze_from_pages(inputs.landed(), entity))
    csv_plan = get_physical_plan(
        parse_csv_files(inputs.staged(), entity.bronze).where("reason IS NULL")
    )
    parse_counts = [
        json_plan.count(f"from_json(StructField({field},") for field in ("parts", "id")
    ]
    assert [*parse_counts, csv_plan.count("from_csv(")] == [1, 1, 1]
    assert f"EqualTo(endpoint,{entity.name})" in json_plan
    assert not re.search("Exchange|Python|Pandas|Arrow", json_plan + csv_plan)


def test_quality_gate_scans_id_column_once(inputs):
    plan = get_physical_plan(build_gate_report(inputs.bronze(EPISODE)))
    assert re.findall("ReadSchema: (.*)", plan) == ["struct<id:bigint>"]


def test_report_scans_dimension_once_across_multiple_joins(spark, inputs):
    with settings(spark, LARGE_SCALE_CONF):
        report = character_summaries(inputs.silver())
        report.collect()
    assert (
        len(re.findall(r"FileScan parquet \[[^]]*gender", get_physical_plan(report)))
        == 1
    )


@pytest.mark.parametrize(
    "view", [*GOLD_VIEWS, LEGACY_CHARACTER_LOCATION], ids=lambda view: view.name
)
def test_view_does_not_force_broadcast_or_cartesian_product(spark, inputs, view):
    with settings(spark, LARGE_SCALE_CONF):
        assert not re.search(
            "Broadcast|Cartesian", get_physical_plan(inputs.silver().view(view))
        )


def test_character_episode_view_uses_skew_join_for_hot_key(spark):
    with settings(spark, LARGE_SCALE_CONF | AGGRESSIVE_SKEW_JOIN_CONF):
        count_df = build_skewed_silver(spark).view(CHARACTER_EPISODE).groupBy().count()
        count_df.collect()
    assert re.search(r"Join\(skew=true\) \[character_id", get_physical_plan(count_df))


@pytest.mark.parametrize(
    "plan_settings", [LARGE_SCALE_CONF, COALESCE_PARTITIONS_CONF, {}]
)
@pytest.mark.parametrize(
    ("episodes", "homes"), [(60_000, 20), (2_000, 5_000), (2, 60_000)]
)
def test_character_episode_location_view_spreads_hot_key_across_partitions(
    spark, plan_settings, episodes, homes
):
    with settings(spark, plan_settings):
        view_df = build_skewed_silver(spark, episodes, homes).view(
            CHARACTER_EPISODE_LOCATION
        )
        assert get_max_partition_share(view_df) < 0.2


def test_tile_count_lookup_uses_skew_join_for_hot_key(spark):
    with settings(spark, LARGE_SCALE_CONF | AGGRESSIVE_SKEW_JOIN_CONF):
        count_df = (
            build_skewed_silver(spark)
            .view(CHARACTER_EPISODE_LOCATION)
            .groupBy()
            .count()
        )
        count_df.collect()
    assert re.search(
        r"Join\(skew=true\) \[character_id#\w+\], \[owner", get_physical_plan(count_df)
    )


def test_character_filter_is_pushed_down_to_every_bridge_scan(warehouse, inputs):
    load_silver_tables(warehouse, inputs.bronze, SILVER_TABLES)
    view_df = warehouse.publish_view(CHARACTER_EPISODE_LOCATION).where(
        "character_id = 77"
    )
    with settings(warehouse.spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        scans = re.findall(r"FileScan parquet \S*bridge_.*", get_physical_plan(view_df))
    assert scans and all("EqualTo(character_id,77)" in scan for scan in scans)


def test_large_cast_pairs_are_spread_across_partitions(spark):
    members = spark.range(8000).selectExpr("id % 2 AS episode_id", "id div 2 AS member")
    pairs = generate_pairs_within_key(members, "episode_id", "member", F.lit(4000))
    assert pairs.count() == 4000 * 3999
    assert get_max_partition_share(pairs) < 0.2


@pytest.mark.parametrize(
    "plan_settings", [COALESCE_PARTITIONS_CONF, {"spark.sql.shuffle.partitions": "32"}]
)
def test_popular_cast_candidates_are_spread_across_partitions(spark, plan_settings):
    appearances = spark.range(30_000).selectExpr(
        "id % 50 AS character_id", "id AS episode_id"
    )
    episode_arcs = appearances.selectExpr("episode_id", "1L AS degree", "0L AS arc")
    with settings(spark, plan_settings):
        with patch.object(casting, "union_all", wraps=casting.union_all) as union_spy:
            casting.rank_cast_candidates(appearances, episode_arcs, top=10)
        popular_candidates, _ = union_spy.call_args.args[0]
        assert get_max_partition_share(popular_candidates) < 0.2


def test_status_filter_is_pushed_down_to_response_body_scan(inputs):
    responses = inputs.service().answer(
        inputs.requests().select("url", "endpoint").distinct()
    )
    [scan] = re.findall(r"FileScan parquet \[[^]]*body.*", get_physical_plan(responses))
    assert "(status,200)" in scan


def test_version_history_spreads_hot_key_across_partitions(spark):
    updates = spark.range(30_000).selectExpr(
        "if(id % 2 = 0, 0, id) AS key",
        "timestampadd(SECOND, id, TIMESTAMP_NTZ '2025-01-01 00:00:00') AS time",
        "id",
        "id AS value",
    )
    with settings(spark, LARGE_SCALE_CONF):
        periods = build_version_periods(updates, "key", "time", "id", busy_rows=1_000)
        assert get_max_partition_share(periods.where("version_no > 0")) < 0.1


def test_as_of_join_spreads_events_with_same_key_and_time_across_partitions(spark):
    events = spark.range(30_000).selectExpr("id AS event", "0 AS key", "1 AS time")
    versions = spark.range(3).selectExpr(
        "0 AS key", "int(id) AS time", "id", "id AS value"
    )
    with settings(spark, LARGE_SCALE_CONF):
        joined_df = as_of_join(events, versions, "key", "time", "id", busy_rows=1_000)
        assert get_max_partition_share(joined_df.where("value = 1")) < 0.2
