"""Ingestion from the API into the bronze layer: fetching, auditing, converting and loading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from castmill.jobs.crawl import crawl
from castmill.jobs.export import publish_entity_files
from castmill.jobs.ingest import fetch_all, fetch_missing, filter_requested_pages
from castmill.jobs.load import load_bronze_files, stage_pages
from castmill.model import CHARACTER, ENTITIES, EPISODE, LOCATION, Entity
from castmill.reports import landing
from castmill.sources.inputs import Inputs
from castmill.sources.service import FIRST_PAGE, SERVICE_URL, build_endpoint_requests
from castmill.sources.warehouse import Warehouse


def fetch_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Fetch every requested page, write valid responses to the landing zone and report outcomes.

    Returns one row per distinct URL. The API is simulated by replaying the latest logged response,
    without retries. Only HTTP 200 responses with valid JSON received within the timeout are saved.
    """
    inputs = Inputs(spark, folder)
    return fetch_all(
        Warehouse.scratch(spark), inputs.service(), inputs.requests()
    ).drop("state")


def landing_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each requested page is ready to convert or must be fetched.

    Returns one row per distinct URL, with a ``state`` of ``missing``, ``corrupt``, ``empty`` or
    ``ready``. File freshness is not checked.
    """
    inputs = Inputs(spark, folder)
    return landing.get_next_steps(inputs.requests(), inputs.landed())


def ingest_if_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Fetch only the requested pages that have no valid file in the landing zone.

    Returns one row per distinct URL, with its state before and after. A failed request leaves the
    existing file unchanged, so the job is safe to rerun.
    """
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.scratch(spark, landed_before=inputs.landed())
    return fetch_missing(warehouse, inputs.service(), inputs.requests())


def crawl_pages(
    spark: SparkSession, folder: str, start_pages: DataFrame | None = None
) -> DataFrame:
    """Fetch missing pages by following pagination links instead of a request list.

    Returns one row per requested URL, with the crawl round that discovered it. ``start_pages`` has
    ``url`` and ``endpoint`` columns and defaults to each entity's first page.
    """
    inputs = Inputs(spark, folder)
    if start_pages is None:
        endpoints = [entity.name for entity in ENTITIES]
        start_pages = build_endpoint_requests(spark, SERVICE_URL, endpoints, FIRST_PAGE)
    crawl_log_df = crawl(
        Warehouse.scratch(spark, inputs.landed()), inputs.service(), start_pages
    )
    return crawl_log_df.select("url", "endpoint", "round_no", "outcome", "record_count")


def export_entity_files(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Fetch missing pages and publish each entity's JSON and CSV to fixed paths.

    Returns one row per path under ``output``, with its document and record counts.
    """
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.scratch(spark, inputs.landed())
    fetch_missing(warehouse, inputs.service(), inputs.requests())
    pages_df = filter_requested_pages(warehouse.landing.read(), inputs.requests())
    return publish_entity_files(
        warehouse, pages_df, output or warehouse.path("published")
    )


def convert_character_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten the landed character pages into staging CSV.

    Returns the rows read back as untrimmed strings. Pages without results and records missing a
    required key are quarantined. Duplicate and null ids are left for the quality gate to detect.
    """
    return _convert_entity_csv(spark, folder, CHARACTER)


def convert_episode_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten the landed episode pages into staging CSV, with each cast as a list of ids.

    Works like `convert_character_csv`, and also rejects records with a character URL that has too
    few path segments to contain an id.
    """
    return _convert_entity_csv(spark, folder, EPISODE)


def convert_location_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten the landed location pages into staging CSV, with the residents as a list of ids."""
    return _convert_entity_csv(spark, folder, LOCATION)


def load_bronze_character(spark: SparkSession, folder: str) -> DataFrame:
    """Recreate the bronze character table from the staging files.

    Returns the stored rows. Files with a mismatched header, and records with the wrong number of
    fields or a value over the length limit, are quarantined. Values that exceed the limit only by
    trailing spaces are truncated instead.
    """
    return _load_bronze_entity(spark, folder, CHARACTER)


def load_bronze_episode(spark: SparkSession, folder: str) -> DataFrame:
    """Recreate the bronze episode table from the staging files.

    Works like `load_bronze_character`, and also rejects non-integer ids.
    """
    return _load_bronze_entity(spark, folder, EPISODE)


def load_bronze_location(spark: SparkSession, folder: str) -> DataFrame:
    """Recreate the bronze location table from the staging files."""
    return _load_bronze_entity(spark, folder, LOCATION)


def staging_file_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Run the quality gate on each staging file to find those that would fail a bronze load.

    Returns one row per file, counting only loadable records. An unreadable file is ``empty``.
    """
    return landing.validate_staging_files(Inputs(spark, folder).staged())


def check_required_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Count the missing keys and invalid list fields in the landed pages.

    Returns one row per endpoint, field and problem. Null values are allowed except in list
    fields.
    """
    return landing.count_required_field_violations(Inputs(spark, folder).landed())


def landing_field_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """List every key and value type in the landed records to detect schema drift.

    Returns one row per endpoint, key and JSON type, with its earliest landing timestamp.
    """
    return landing.build_field_inventory(Inputs(spark, folder).landed())


def page_fetch_history(spark: SparkSession, folder: str) -> DataFrame:
    """Find stale and persistently failing pages in the API response log.

    Returns one row per URL, with its last success and the number of failures since. Any HTTP 200
    response counts as a success in this report.
    """
    return landing.summarize_fetch_history(Inputs(spark, folder).table("api_responses"))


def pages_to_refetch(spark: SparkSession, folder: str) -> DataFrame:
    """Find the landed pages whose duplicate or null ids would fail a bronze quality gate.

    Returns one row per affected page. Refetching just these usually unblocks the entity's load.
    """
    return landing.find_pages_failing_gate(Inputs(spark, folder).landed())


def next_page_requests(spark: SparkSession, folder: str) -> DataFrame:
    """List the next-page URLs referenced by landed pages that have no valid landing file yet."""
    return landing.find_missing_next_pages(Inputs(spark, folder).landed())


def _convert_entity_csv(spark: SparkSession, folder: str, entity: Entity) -> DataFrame:
    return stage_pages(Warehouse.scratch(spark), entity, Inputs(spark, folder).landed())


def _load_bronze_entity(spark: SparkSession, folder: str, entity: Entity) -> DataFrame:
    return load_bronze_files(
        Warehouse.scratch(spark), entity, Inputs(spark, folder).staged()
    )
