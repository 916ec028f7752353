"""Ingest API pages into the landing zone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castmill.model import FETCH_LOG
from castmill.operators.pages import audit_pages, inspect_pages
from castmill.runtime import (
    run_concurrently,
    materialize,
    materialize_with_count,
    persisted,
)
from castmill.sources.service import Service
from castmill.sources.warehouse import Warehouse

LANDED = "landed"
FAILED_PAGES = "failed_pages"


def classify_responses(responses: DataFrame, timeout_ms: int) -> DataFrame:
    """Add each response's ``outcome``, and the ``state`` and ``record_count`` of its body.

    The outcome is ``unreachable``, ``http_error``, ``invalid_json`` or ``landed``. Only HTTP 200
    responses received within the timeout are parsed.
    """
    status = F.col("status")
    failure_reason = F.when(
        status.isNull() | (F.col("elapsed_ms") > timeout_ms), "unreachable"
    ).when(status != 200, "http_error")
    inspected_df = inspect_pages(
        responses.withColumn("body", F.when(failure_reason.isNull(), F.col("body")))
    )
    is_invalid = F.col("state").isin("missing", "corrupt")
    return inspected_df.withColumn(
        "outcome", failure_reason.when(is_invalid, "invalid_json").otherwise(LANDED)
    )


def fetch_all(warehouse: Warehouse, service: Service, requests: DataFrame) -> DataFrame:
    """Fetch each URL once and upsert the valid documents into the landing zone.

    Failed pages are quarantined under ``failed_pages`` instead of being landed. Returns the stored
    fetch log, with one row per URL.
    """
    responses = service.answer(requests.select("url", "endpoint").distinct())
    with persisted(
        classify_responses(responses, service.time_limit_ms)
    ) as classified_df:
        upsert_landing_pages(warehouse, classified_df)
        return write_fetch_log(warehouse, classified_df)


def upsert_landing_pages(warehouse: Warehouse, classified_df: DataFrame) -> None:
    """Upsert the valid documents from `classify_responses` into the landing zone."""
    now_utc = F.convert_timezone(None, F.lit("UTC"), F.localtimestamp())
    pages = classified_df.filter(F.col("outcome") == LANDED).withColumn(
        "landed_at", now_utc
    )
    warehouse.landing.upsert(pages, label=warehouse.run)


def write_fetch_log(warehouse: Warehouse, classified_df: DataFrame) -> DataFrame:
    """Replace the fetch log and the failed-page quarantine, and return the stored log."""
    failed_df = classified_df.filter(F.col("outcome") != LANDED)
    quarantine_df = failed_df.selectExpr(
        "url", "endpoint", "status", "outcome AS reason"
    )
    staged_log, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.draft(FETCH_LOG, classified_df.select(*FETCH_LOG.columns)),
        lambda: warehouse.quarantine(FAILED_PAGES, quarantine_df),
    )
    warehouse.publish(staged_log)
    return staged_log.rows


def fetch_missing(
    warehouse: Warehouse, service: Service, requests: DataFrame
) -> DataFrame:
    """Fetch only the pages whose landed file is missing, empty or corrupt.

    Returns one row per URL with ``state_before``, ``action`` (``reused``, ``fetched`` or
    ``failed``), ``state_after`` and ``record_count``.
    """
    audit_df = materialize(audit_pages(requests, warehouse.landing.read()))
    is_ready = F.col("state") == "ready"
    fetched_df = (
        fetch_all(warehouse, service, audit_df.filter(~is_ready))
        .filter(F.col("outcome") == LANDED)
        .select("url", F.struct("state", "record_count").alias("fresh"))
    )
    action = (
        F.when(is_ready, "reused")
        .when(F.isnull("fresh"), "failed")
        .otherwise("fetched")
    )
    final_status = F.coalesce("fresh", F.struct("state", "record_count"))
    return audit_df.join(fetched_df, "url", "left").select(
        "url",
        "endpoint",
        F.col("state").alias("state_before"),
        action.alias("action"),
        final_status["state"].alias("state_after"),
        final_status["record_count"].alias("record_count"),
    )


def filter_requested_pages(files: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the landed files for the requested URLs, with ``endpoint`` taken from the request.

    Joining files to requests would shuffle every body. Instead, a join on the keys alone finds
    files that are unrequested or have a different endpoint. There are usually few of these, so
    the bodies do not need to be shuffled.
    """
    requested_df = requests.select(
        "url", F.col("endpoint").alias("requested_as")
    ).distinct()
    joined_df = files.select("url", "endpoint").join(requested_df, "url", "left")
    mismatched_df, mismatch_count = materialize_with_count(
        joined_df.filter("NOT (endpoint <=> requested_as)").select(
            "url", "requested_as"
        )
    )
    if not mismatch_count:
        return files
    reassigned_df = files.join(mismatched_df.dropna(), "url").withColumn(
        "endpoint", F.col("requested_as")
    )
    return files.join(mismatched_df, "url", "left_anti").unionByName(
        reassigned_df.drop("requested_as")
    )
