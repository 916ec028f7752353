"""Tests for fetching and landing pages. The service is faked; no network connection is opened."""

from __future__ import annotations

import json
from pathlib import Path

from pyspark.sql import functions as F

from castmill.jobs.crawl import crawl
from castmill.jobs.ingest import FAILED_PAGES, fetch_all, fetch_missing
from castmill.operators.pages import audit_pages
from castmill.sources.inputs import SCHEMAS, Inputs
from castmill.sources.service import (
    HttpService,
    RecordedService,
    build_endpoint_requests,
)
from castmill.sources.warehouse import Warehouse
from tests.odd_inputs import DST_START_DATE
from tests.support import assert_rows_equal, create_df

BASE_URL = "https://catalog.example/api"


def create_fake_service(log_path: Path, time_limit_ms: int = 60_000) -> HttpService:
    """Create a fake service that logs each request and responds based on the last URL segment."""

    def open_url(url, timeout):
        import io
        import time
        from urllib.error import HTTPError, URLError

        endpoint = url.rsplit("/", 1)[1]
        with log_path.open("a") as file:
            file.write(f"{endpoint}\n")
        if endpoint == "down":
            raise URLError("no route")
        if endpoint == "gone":
            raise HTTPError(url, 404, "Not Found", None, None)
        if endpoint == "slow":
            time.sleep(2 * timeout)
        bodies = {"html": b"<html>", "binary": b"\xff\xfe", "hollow": b"{}"}
        response = io.BytesIO(bodies.get(endpoint, '{"results": ["é", 2]}'.encode()))
        response.status = 204 if endpoint == "quiet" else 200
        return response

    return HttpService(2, time_limit_ms, open_url, pages_per_task=2)


def landed_before(spark, **bodies):
    rows = [
        (f"{BASE_URL}/{name}", name, DST_START_DATE, body)
        for name, body in bodies.items()
    ]
    return create_df(spark, rows, SCHEMAS["landing_files"])


def test_fetch_all_deduplicates_urls_and_lands_only_valid_documents(spark, tmp_path):
    expected_outcomes = [
        ("fine", 200, "landed"),
        ("quiet", 204, "http_error"),
        ("gone", 404, "http_error"),
        ("down", None, "unreachable"),
        ("html", 200, "invalid_json"),
        ("binary", 200, "invalid_json"),
    ]
    endpoints = [endpoint for endpoint, _, _ in expected_outcomes]
    warehouse = Warehouse.scratch(spark, landed_before(spark, fine="[1]", gone="[2]"))
    requests_df = build_endpoint_requests(spark, BASE_URL, endpoints * 2)
    report_df = fetch_all(warehouse, create_fake_service(tmp_path / "log"), requests_df)

    assert_rows_equal(
        report_df.select("endpoint", "status", "outcome"), expected_outcomes
    )
    assert_rows_equal(
        warehouse.quarantined(FAILED_PAGES).drop("url"), expected_outcomes[1:]
    )
    landing_df = warehouse.landing.read().select("endpoint", "body")
    assert_rows_equal(landing_df, [("fine", '{"results": ["é", 2]}'), ("gone", "[2]")])
    assert sorted((tmp_path / "log").read_text().split()) == sorted(endpoints)


def test_timeout_is_reported_as_unreachable(spark, warehouse, tmp_path):
    service = create_fake_service(tmp_path / "log", time_limit_ms=50)
    report_df = fetch_all(
        warehouse, service, build_endpoint_requests(spark, BASE_URL, ["slow"])
    )
    assert_rows_equal(report_df.select("outcome"), [("unreachable",)])


def test_non_http_urls_are_not_opened(spark, warehouse, tmp_path):
    requests_df = build_endpoint_requests(spark, "file:///etc", ["hosts"])
    report_df = fetch_all(warehouse, create_fake_service(tmp_path / "log"), requests_df)
    assert_rows_equal(report_df.select("outcome"), [("unreachable",)])
    assert not (tmp_path / "log").exists()


def test_fetch_missing_skips_ready_pages(spark, tmp_path):
    warehouse = Warehouse.scratch(
        spark, landed_before(spark, ready="[1]", empty="[]", corrupt="[")
    )
    requests_df = build_endpoint_requests(
        spark, BASE_URL, ["ready", "empty", "corrupt", "missing"]
    )
    fetch_missing(
        warehouse, create_fake_service(tmp_path / "log"), requests_df
    ).collect()
    assert sorted((tmp_path / "log").read_text().split()) == [
        "corrupt",
        "empty",
        "missing",
    ]


def test_stored_page_states_match_recomputed_audit(spark, odd_folder):
    inputs = Inputs(spark, odd_folder)
    warehouse = Warehouse.scratch(spark, inputs.landed())
    fetch_missing(warehouse, inputs.service(), inputs.requests())
    landing_df = warehouse.landing.read()
    assert_rows_equal(
        landing_df.selectExpr("state IS NULL").distinct(), [(True,), (False,)]
    )
    masked_df = landing_df.withColumn(
        "body", F.expr("if(state IS NULL, body, 'never parsed')")
    )
    expected_df = audit_pages(inputs.requests(), landing_df.select("url", "body"))
    assert_rows_equal(audit_pages(inputs.requests(), masked_df), expected_df)


def test_ingest_is_idempotent(spark, odd_folder):
    inputs = Inputs(spark, odd_folder)
    warehouse = Warehouse.scratch(spark, inputs.landed())
    snapshots = []
    for _ in range(2):
        fetch_missing(warehouse, inputs.service(), inputs.requests())
        snapshots.append(warehouse.landing.read().drop("landed_at"))
    assert_rows_equal(*snapshots)


def test_crawl_follows_next_links_and_requests_each_page_once(spark):
    def build_page(next_page: str) -> str:
        return json.dumps(
            {"paging": {"next": f"{BASE_URL}/{next_page}"}, "results": [1]}
        )

    bodies = {"start": build_page("a"), "a": build_page("b"), "b": build_page("start")}
    bodies |= {"hollow": build_page("gone"), "cut": "{}", "ready": "[2]"}
    rows = [
        (i, f"{BASE_URL}/{page}", "x", DST_START_DATE, 200, 1, bodies[page])
        for i, page in enumerate(bodies)
    ]
    service = RecordedService(create_df(spark, rows, SCHEMAS["api_responses"]))
    existing = {
        "ready": build_page("hollow"),
        "also": build_page("start"),
        "hollow": "[]",
        "cut": "{",
    }
    warehouse = Warehouse.scratch(spark, landed_before(spark, **existing))
    start_pages_df = build_endpoint_requests(spark, BASE_URL, ["start", "ready", "cut"])
    page_name = F.substring_index("url", "/", -1)

    assert_rows_equal(
        crawl(warehouse, service, start_pages_df).select(
            page_name, "endpoint", "round_no", "outcome"
        ),
        [
            ("start", "start", 1, "landed"),
            ("hollow", "ready", 1, "landed"),
            ("cut", "cut", 1, "landed"),
            ("a", "start", 2, "landed"),
            ("gone", "ready", 2, "unreachable"),
            ("b", "start", 3, "landed"),
        ],
    )
    expected = existing | bodies | {"ready": existing["ready"]}
    assert_rows_equal(
        crawl(warehouse, service, start_pages_df).select(page_name),
        [("cut",), ("gone",)],
    )
    assert_rows_equal(
        warehouse.landing.read().select(page_name, "body"), expected.items()
    )
