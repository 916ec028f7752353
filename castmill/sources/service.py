"""Catalogue service clients that send live HTTP requests or replay recorded responses."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Protocol
from urllib.request import urlopen

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castmill.operators.frames import latest, create_literal_df, union_all
from castmill.runtime import ScratchTable, materialize

# Default base URL of the catalogue service.
SERVICE_URL = "https://catalog.example/api"
FIRST_PAGE = "?page=1"

# Responses that take longer than two minutes are treated as timeouts.
TIME_LIMIT_MS = 120_000

_RESPONSE_SCHEMA = (
    "url string, endpoint string, status int, elapsed_ms int, body string"
)


class Service(Protocol):
    """Interface for fetching pages from the service."""

    time_limit_ms: int

    def answer(self, requests_df: DataFrame) -> DataFrame:
        """Add ``status``, ``elapsed_ms`` and ``body`` to distinct rows of ``url`` and ``endpoint``.

        The status is null if no response was received. Repeated reads return the same rows.
        """


@dataclass(frozen=True)
class RecordedService:
    """Replays the latest recorded response for each URL."""

    responses: DataFrame
    time_limit_ms: int = TIME_LIMIT_MS

    def answer(self, requests_df: DataFrame) -> DataFrame:
        """Select the latest responses, then read bodies only for successes within the timeout."""
        order_by = ["fetched_at", "response_id"]
        metadata_df = self.responses.select("url", *order_by, "status", "elapsed_ms")
        latest_df = latest(
            metadata_df.join(requests_df, "url", "left_semi"), ["url"], order_by
        )
        status_df = materialize(requests_df.join(latest_df, "url", "left"))
        within_timeout = F.zeroifnull("elapsed_ms") <= self.time_limit_ms
        is_ok = F.col("status").eqNullSafe(200) & within_timeout
        body_df = self.responses.where(is_ok).select("response_id", "body")
        ok_df = body_df.join(status_df.where(is_ok), "response_id").dropDuplicates(
            ["response_id"]
        )
        return union_all([status_df.where(~is_ok), ok_df]).drop(*order_by)


@dataclass(frozen=True)
class HttpService:
    """Sends one GET request per URL from the executors, without retries.

    Attributes:
        connections: Maximum number of concurrent requests across the cluster.
        open_url: Replacement for `urllib.request.urlopen`, e.g. to add credentials or a proxy.
        pages_per_task: Approximate number of requests per task, all repeated if the task fails.
    """

    connections: int = 8
    time_limit_ms: int = TIME_LIMIT_MS
    open_url: Callable = urlopen
    pages_per_task: int = 1000

    def answer(self, requests_df: DataFrame) -> DataFrame:
        """Fetch eagerly and materialize the responses so downstream steps never resend requests."""
        requests_df = requests_df.select("url", "endpoint")
        num_batches = math.ceil(
            requests_df.count() / (self.connections * self.pages_per_task)
        )
        df = requests_df.withColumn(
            "wave", F.pmod(F.xxhash64("url"), F.lit(max(num_batches, 1)))
        )
        queue_df = materialize(df.orderBy("wave"))
        fetch_partition = _make_fetcher(self.open_url, self.time_limit_ms / 1000)
        response_table = ScratchTable(requests_df.sparkSession, _RESPONSE_SCHEMA)
        for batch in range(num_batches):
            batch_df = queue_df.where(F.col("wave") == batch).repartition(
                self.connections, "url"
            )
            response_table.append(
                batch_df.mapInPandas(fetch_partition, _RESPONSE_SCHEMA)
            )
        return response_table.read()


def build_endpoint_requests(
    spark: SparkSession, base_url: str, endpoints: Sequence[str], query: str = ""
) -> DataFrame:
    """Build one request per endpoint. For paginated endpoints, ``query`` selects the first page."""
    base_url = base_url.rstrip("/")
    rows = (
        {"url": f"{base_url}/{name}{query}", "endpoint": name} for name in endpoints
    )
    return create_literal_df(spark, rows, "url string, endpoint string")


def _make_fetcher(
    open_url: Callable, timeout_secs: float, pages_per_batch: int = 64
) -> Callable:
    """Build the task function as a closure, so executors don't need this package installed."""
    import time
    from http.client import HTTPException
    from urllib.error import HTTPError

    import pandas as pd

    def fetch_url(url: str, deadline: float) -> tuple[int | None, str | None]:
        if not url.lower().startswith(("http://", "https://")):
            return None, None
        try:
            with open_url(url, timeout=timeout_secs) as response:
                status, content = response.status, bytearray()
                while chunk := response.read1(1 << 16):
                    if time.monotonic() > deadline:
                        return None, None
                    content += chunk
        except HTTPError as error:
            return error.code, None
        except (OSError, HTTPException, ValueError):
            return None, None
        try:
            return status, content.decode("utf-8-sig")
        except UnicodeDecodeError:
            return status, None

    def fetch_timed(url: str, endpoint: str) -> tuple:
        start = time.monotonic()
        status, body = fetch_url(url, start + timeout_secs)
        return url, endpoint, status, int((time.monotonic() - start) * 1000), body

    def fetch_partition(batches):
        for batch in batches:
            for offset in range(0, len(batch), pages_per_batch):
                pages = batch.iloc[offset : offset + pages_per_batch]
                yield pd.DataFrame(
                    map(fetch_timed, pages["url"], pages["endpoint"]), dtype=object
                )

    return fetch_partition
