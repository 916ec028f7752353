"""Tests for plans on typical, edge-case and empty inputs, using reference SQL where available."""

from __future__ import annotations

from importlib import import_module
from unittest.mock import patch

import pytest

from castmill.model import LOCATION, SILVER_TABLES
from castmill.operators.views import GOLD_VIEWS, LEGACY_CHARACTER_LOCATION
from castmill.plans.registry import PLANS
from castmill.runtime import map_concurrently
from castmill.sources.inputs import Inputs
from castmill.sources.warehouse import Warehouse
from tests.support import assert_rows_equal


def get_reference_sql(plan_name: str) -> str | None:
    return getattr(
        import_module(f"{PLANS[plan_name].__module__}_sql"), plan_name.upper(), None
    )


@pytest.mark.parametrize(
    "name", [name for name in PLANS if not get_reference_sql(name)]
)
def test_plan_without_sql_handles_edge_case_and_empty_inputs(
    spark, name, odd_folder, empty_folder
):
    def collect_result(folder: str) -> tuple[list, list]:
        result_df = PLANS[name](spark, folder)
        return result_df.dtypes, result_df.collect()

    results = map_concurrently(spark, collect_result, [odd_folder, empty_folder])
    (edge_case_dtypes, edge_case_rows), (empty_input_dtypes, empty_input_rows) = results
    assert edge_case_dtypes == empty_input_dtypes
    assert len(empty_input_rows) == {
        "bronze_column_profile": len(edge_case_rows),
        "crawl_pages": 3,
    }.get(name, 0)


def run_plan(warehouse: Warehouse, plan_name: str, folder: str):
    with patch.object(Warehouse, "scratch", return_value=warehouse):
        return PLANS[plan_name](warehouse.spark, folder)


def test_table_recreate_starts_from_populated_table(spark, warehouse, odd_folder):
    run_plan(warehouse, "table_recreate", odd_folder)
    [obsolete_path] = warehouse.obsolete_paths()
    assert_rows_equal(
        spark.read.parquet(obsolete_path), Inputs(spark, odd_folder).bronze(LOCATION)
    )


def test_view_is_published_before_data_is_loaded(warehouse, odd_folder):
    publish, row_counts = warehouse.publish_view, []
    with patch.object(
        warehouse, "publish_view", lambda view: row_counts.append(publish(view).count())
    ):
        assert run_plan(warehouse, "view_publish", odd_folder).count() > 0
    assert row_counts == [0]


@pytest.mark.parametrize(
    ("name", "tables"),
    [
        *(
            (view.name, view.tables)
            for view in (*GOLD_VIEWS, LEGACY_CHARACTER_LOCATION)
        ),
        ("refresh_keep_last_good", SILVER_TABLES),
    ],
)
def test_plans_that_write_silver_quarantine_rejected_rows(
    warehouse, odd_folder, name, tables
):
    run_plan(warehouse, name, odd_folder)
    assert set(warehouse.all_quarantined()) >= {table.name for table in tables}
    assert any(warehouse.quarantined(table.name).count() for table in tables)
