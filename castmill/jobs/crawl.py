"""Populate the landing zone by following pagination links."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castmill.jobs.ingest import (
    classify_responses,
    upsert_landing_pages,
    write_fetch_log,
)
from castmill.model import FETCH_LOG
from castmill.operators.frames import with_tags, union_all
from castmill.operators.pages import inspect_pages, next_url
from castmill.runtime import (
    ScratchTable,
    materialize,
    materialize_with_count,
    persisted,
)
from castmill.sources.service import Service
from castmill.sources.warehouse import Warehouse


def crawl(warehouse: Warehouse, service: Service, start_pages: DataFrame) -> DataFrame:
    """Fetch the start pages and all pages reachable from landed ones, skipping ``ready`` pages.

    The crawl is breadth-first: each round requests all pending URLs and scans only newly landed
    pages for more. No URL is requested twice, so cycles terminate. A URL linked from several
    endpoints is assigned to the first alphabetically. Returns the stored fetch log's columns plus
    a 1-based ``round_no``.
    """
    landed_pages = inspect_pages(
        warehouse.landing.read().select("url", "endpoint", "body")
    )
    frontier = materialize(landed_pages.select("url", "endpoint", "state", next_url()))
    ready_urls = frontier.filter("state = 'ready'").select("url")
    fetch_log = ScratchTable(
        warehouse.spark, f"{FETCH_LOG.schema}, next_url string, round_no int"
    )

    for round_no in count(1):
        links = frontier.selectExpr("next_url AS url", "endpoint", "1 AS rank").dropna(
            subset="url"
        )
        if round_no == 1:
            links = union_all(
                [links, with_tags(start_pages.select("url", "endpoint"), rank=0)]
            )
        endpoint = F.min(F.struct("rank", "endpoint"))["endpoint"].alias("endpoint")
        candidates = materialize(links.groupBy("url").agg(endpoint))
        # Semi-join against this round's few candidates to avoid shuffling all visited URLs.
        visited = ready_urls.union(fetch_log.read().select("url")).join(
            candidates, "url", "left_semi"
        )
        requests, request_count = materialize_with_count(
            candidates.join(visited, "url", "left_anti")
        )
        if not request_count:
            break
        with persisted(
            classify_responses(service.answer(requests), service.time_limit_ms)
        ) as classified_df:
            upsert_landing_pages(warehouse, classified_df)
            fetch_log.append(
                classified_df.select(*FETCH_LOG.columns, next_url(), F.lit(round_no))
            )
        frontier = fetch_log.read().filter(F.col("round_no") == round_no)

    write_fetch_log(warehouse, fetch_log.read())
    return fetch_log.read().drop("next_url")
