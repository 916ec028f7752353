"""End-to-end refresh tests on a small synthetic dataset: results, quality gates and restarts."""

from __future__ import annotations

from dataclasses import dataclass, field
from pathlib import Path

import pytest

from castmill.jobs.refresh import Refresh
from castmill.model import CHARACTER, ENTITIES, EPISODE, LOCATION, SILVER_TABLES
from castmill.operators.views import (
    CHARACTER_EPISODE,
    GOLD_VIEWS,
    LEGACY_CHARACTER_LOCATION,
)
from castmill.plans.refresh import refresh_rejects
from castmill.sources.service import TIME_LIMIT_MS, build_endpoint_requests
from castmill.sources.warehouse import Warehouse
from tests.odd_inputs import DST_START_DATE, character, episode, location, page
from tests.small_serial import EXPECTED_GOLD, EXPECTED_LEGACY, PAGES, EXPECTED_SILVER
from tests.support import (
    SimulatedCrash,
    assert_rows_equal,
    create_df,
    crash_before_commit,
    write_inputs,
)


@dataclass
class FakeService:
    """Test double that serves one page per endpoint and records the requested endpoints."""

    pages: dict[str, str]
    asked: list[str] = field(default_factory=list)
    time_limit_ms: int = TIME_LIMIT_MS

    def answer(self, requests):
        rows = requests.select("url", "endpoint").collect()
        self.asked += [row.endpoint for row in rows]
        return create_df(
            requests.sparkSession,
            [(*row, 200, 1, self.pages.get(row.endpoint)) for row in rows],
            "url string, endpoint string, status int, elapsed_ms int, body string",
        )


def refresh(warehouse, service, refetch=True, **options) -> dict[str, tuple]:
    requests = build_endpoint_requests(
        warehouse.spark, "https://catalog.example/api", list(PAGES)
    )
    outcomes = Refresh(warehouse, **options).run(service, requests, refetch)
    return {
        name: (outcome.status, outcome.row_count) for name, outcome in outcomes.items()
    }


def read_catalog_table(warehouse, relation):
    return warehouse.spark.table(warehouse.catalog_name(relation))


def assert_refresh_complete(warehouse, report):
    for relation in (*SILVER_TABLES, *GOLD_VIEWS):
        expected = (EXPECTED_SILVER | EXPECTED_GOLD)[relation.name]
        assert_rows_equal(
            read_catalog_table(warehouse, relation), expected, relation.name
        )
        assert report[relation.name][1] == len(expected)


def test_refresh_builds_all_layers_and_is_idempotent(warehouse):
    service = FakeService(PAGES)
    first_report = refresh(warehouse, service)
    assert refresh(warehouse, service, refetch=False) == first_report
    assert sorted(service.asked) == sorted(PAGES)
    assert_refresh_complete(warehouse, first_report)
    assert_rows_equal(
        warehouse.publish_view(LEGACY_CHARACTER_LOCATION), EXPECTED_LEGACY
    )


def test_skipping_csv_staging_produces_same_tables(warehouse):
    report = refresh(warehouse, FakeService(PAGES), skip_staging=True, strict=True)
    assert_refresh_complete(warehouse, report)
    assert warehouse.staging(EPISODE).folder.latest() is None


def test_failed_quality_gate_blocks_only_downstream_steps(warehouse):
    report = refresh(
        warehouse, FakeService(PAGES | {"location": page(location(1), location(1))})
    )
    assert report["bronze_location"] == ("duplicate_keys", 2)
    assert report[CHARACTER_EPISODE.name] == ("published", 3)
    blocked = [
        *LOCATION.silver_tables,
        *(view for view in GOLD_VIEWS if LOCATION in view.entities),
    ]
    for relation in blocked:
        assert report[relation.name] == ("blocked", None)
        assert not warehouse.spark.catalog.tableExists(warehouse.catalog_name(relation))


@pytest.mark.parametrize(
    "folder",
    [
        "landing/fetch_log",
        "staging/episode",
        "bronze/bronze_character",
        "silver/dim_episode",
        "silver/bridge_location_character",
    ],
)
def test_interrupted_refresh_resumes_without_refetching_or_reloading(
    spark, warehouse, folder
):
    service = FakeService(PAGES)
    with crash_before_commit(folder), pytest.raises(SimulatedCrash):
        refresh(warehouse, service)
    restarted = Warehouse(spark, warehouse.root, f"{warehouse.prefix}restarted_")
    assert_refresh_complete(restarted, refresh(restarted, service, resume=True))
    assert sorted(service.asked) == sorted(PAGES)
    root = Path(warehouse.root.removeprefix("file:"))
    assert len(list((root / folder).iterdir())) == 2
    for layer in ("landing", "staging", "bronze", "silver"):
        for table_dir in (root / layer).iterdir():
            assert len(list(table_dir.glob("*/_COMMITTED"))) == 1, table_dir


def test_failed_entity_keeps_last_good_tables(warehouse):
    refresh(warehouse, FakeService(PAGES))
    updated_pages = {
        "character": page(character(1, "Renamed")),
        "episode": page(episode(10, [1], air_date="soon")),
        "location": page(location(None)),
    }
    report = refresh(warehouse, FakeService(updated_pages))
    statuses = [report[entity.dimension.name][0] for entity in ENTITIES]
    assert statuses == ["passed", "empty", "blocked"]
    for table in (*EPISODE.silver_tables, *LOCATION.silver_tables):
        assert_rows_equal(
            read_catalog_table(warehouse, table), EXPECTED_SILVER[table.name]
        )
    view_df = read_catalog_table(warehouse, CHARACTER_EPISODE)
    assert_rows_equal(
        view_df.select("character_name", "episode_name"), [("Renamed", "Arrival")]
    )


def test_blocked_view_still_returns_last_good_rows(warehouse):
    refresh(warehouse, FakeService(PAGES))
    invalid_date_page = page(episode(10, [3], air_date="soon"))
    report = refresh(warehouse, FakeService(PAGES | {"episode": invalid_date_page}))
    assert report[CHARACTER_EPISODE.name] == ("blocked", None)
    assert_rows_equal(
        read_catalog_table(warehouse, CHARACTER_EPISODE),
        EXPECTED_GOLD[CHARACTER_EPISODE.name],
    )


def test_strict_refresh_refuses_table_with_any_rejected_row(warehouse):
    pages = {
        "character": page(character(1), character(2, "x" * 41)),
        "episode": page(episode(10, [1, 1, 1])),
        "location": PAGES["location"],
    }
    report = refresh(warehouse, FakeService(pages), strict=True)
    assert (
        report[CHARACTER.bronze.name]
        == report[EPISODE.bridge.name]
        == ("refused", None)
    )
    assert report[EPISODE.dimension.name] == ("passed", 1)
    assert report[LOCATION.bridge.name] == ("loaded", 4)
    assert all(report[view.name] == ("blocked", None) for view in GOLD_VIEWS)


def test_rejects_are_counted_by_step_and_reason(spark, tmp_path):
    pages = {
        "character": page(character(1), character(2, "x" * 41), character("x"), {}, {}),
        "episode": page(episode(10, [1, "x", "x", "y"])),
    }
    tables = {
        "page_requests": [(name, name, 1) for name in PAGES],
        "api_responses": [
            (i, name, name, DST_START_DATE, 200, 1, pages.get(name))
            for i, name in enumerate(PAGES)
        ],
    }
    assert_rows_equal(
        refresh_rejects(spark, write_inputs(tmp_path, tables)),
        [
            ("failed_pages", "invalid_json", 1),
            ("staging_character", "missing_key", 2),
            ("bronze_character", "too_long", 1),
            ("dim_character", "bad_id", 1),
            ("bridge_episode_character", "bad_piece", 3),
        ],
    )
