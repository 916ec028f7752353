"""Pre-load reports on landed files, staging files and API responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castmill.functions.documents import json_type, parse_structure
from castmill.functions.logic import first_matching_name
from castmill.model import ENTITIES, Entity
from castmill.operators.bronze import parse_csv_files, enforce_schema
from castmill.operators.frames import (
    accepted,
    with_columns_once,
    prepare_skew_join,
    union_all,
)
from castmill.operators.gates import EMPTY, build_gate_report, find_null_keys
from castmill.operators.pages import (
    audit_pages,
    flatten,
    inspect_pages,
    next_url,
    filter_by_entity,
    unnest_records,
)
from castmill.runtime import materialize

# Casting a record to this type keeps all of its keys and turns non-array values into null.
_KEYS_AND_LISTS = "map<string, array<struct<>>>"


def get_next_steps(requests: DataFrame, files: DataFrame) -> DataFrame:
    """Return the file ``state`` and ``next_step`` (convert or fetch) for each requested URL."""
    next_step = F.when(F.col("state") == "ready", "convert").otherwise("fetch")
    return audit_pages(requests, files).select(
        "url", "endpoint", "state", next_step.alias("next_step")
    )


def count_required_field_violations(files: DataFrame) -> DataFrame:
    """Count missing required keys and invalid lists, and the number of files affected.

    Files with invalid JSON are excluded because `get_next_steps` reports them.
    """

    def find_violations(entity: Entity) -> DataFrame:
        pages = filter_by_entity(files, entity).select("url", "endpoint", "body")
        checks = [
            _build_violation(
                "results", F.nullif("page_problem", F.lit("invalid_json"))
            ),
            *(
                _build_violation(key, _check_required_key(entity, key))
                for key in entity.required_keys
            ),
        ]
        record_map = parse_structure(F.col("record")).try_cast(_KEYS_AND_LISTS)
        return (
            with_columns_once(unnest_records(pages), record=record_map)
            .select("url", "endpoint", F.inline(F.array(*checks)))
            .dropna(subset="problem")
        )

    return (
        union_all(map(find_violations, ENTITIES))
        .groupBy("endpoint", "field", "problem")
        .agg(F.count("*").alias("violations"), F.count_distinct("url").alias("files"))
    )


def build_field_inventory(files: DataFrame) -> DataFrame:
    """List each landed field and JSON type with its first-seen time, to detect schema drift."""
    fields = F.explode(
        parse_structure(F.col("record")).try_cast("map<string, variant>")
    )
    return (
        unnest_records(files.select("url", "endpoint", "landed_at", "body"))
        .select("url", "endpoint", "landed_at", fields.alias("field", "value"))
        .groupBy("endpoint", "field", json_type(F.col("value")).alias("json_type"))
        .agg(
            F.count("*").alias("records"),
            F.count_distinct("url").alias("files"),
            F.min("landed_at").alias("first_landed_at"),
        )
    )


def validate_staging_files(files: DataFrame) -> DataFrame:
    """Build a quality gate report for the rows each CSV file would load on its own."""

    def get_accepted_ids(entity: Entity) -> DataFrame:
        records = parse_csv_files(
            filter_by_entity(files, entity).select("file_name", "body"), entity.bronze
        )
        accepted_df = accepted(enforce_schema(records, entity.bronze))
        return accepted_df.select("file_name", F.col("id").cast("string"))

    reports = build_gate_report(
        union_all(map(get_accepted_ids, ENTITIES)), by=["file_name"]
    )
    return (
        files.select("file_name", "endpoint")
        .join(reports, "file_name", "left")
        .fillna(
            {"total_rows": 0, "duplicate_keys": 0, "null_keys": 0, "verdict": EMPTY}
        )
    )


def find_pages_failing_gate(files: DataFrame) -> DataFrame:
    """Find landed pages that would fail the bronze quality gate and need to be refetched.

    ``repeated_ids`` counts a page's records whose id is duplicated within or across pages, which
    happens when pagination shifts during a fetch. ``null_ids`` counts records without an id.
    """

    def get_accepted_ids(entity: Entity) -> DataFrame:
        records = flatten(
            filter_by_entity(files, entity).select("url", "endpoint", "body"), entity
        )
        accepted_df = accepted(enforce_schema(records, entity.bronze))
        return accepted_df.selectExpr("url", "endpoint", "string(id) AS id")

    ids = materialize(union_all(map(get_accepted_ids, ENTITIES)))
    duplicate_ids = ids.groupBy("endpoint", "id").count().filter("count > 1")
    return (
        ids.join(prepare_skew_join(duplicate_ids), ["endpoint", "id"], "left_semi")
        .unionByName(find_null_keys(ids))
        .groupBy("url", "endpoint")
        .agg(
            F.count("id").alias("repeated_ids"),
            F.count_if(F.isnull("id")).alias("null_ids"),
        )
    )


def find_missing_next_pages(files: DataFrame) -> DataFrame:
    """Find next-page URLs that are referenced by a landed page but have no valid file.

    The result can be used as requests, so repeatedly fetching it paginates to the last page.
    ``named_by`` is the URL of a referring page.
    """
    pages = materialize(
        inspect_pages(files).select("url", "endpoint", "state", next_url())
    )
    return (
        pages.dropna(subset="next_url")
        .groupBy(F.col("next_url").alias("url"), "endpoint")
        .agg(F.min("url").alias("named_by"))
        .join(pages.filter("state = 'ready'"), "url", "left_anti")
    )


def summarize_fetch_history(responses: DataFrame) -> DataFrame:
    """Summarize each URL's attempts, last success and subsequent failures to find stale pages.

    Uses two aggregations instead of a window, which would send all rows for a frequently polled
    URL to a single task.
    """
    attempts = (
        responses.select("url", "fetched_at", "response_id", "status")
        .distinct()
        .select("url", "status", F.struct("fetched_at", "response_id").alias("turn"))
    )
    is_success = F.col("status").eqNullSafe(200)
    last_successes = attempts.groupBy("url").agg(
        F.max(F.when(is_success, F.col("turn"))).alias("last_success")
    )
    is_after_last_success = F.isnull("last_success") | (
        F.col("turn") > F.col("last_success")
    )
    return (
        attempts.join(prepare_skew_join(last_successes), "url")
        .groupBy("url")
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(is_success).alias("successes"),
            F.max_by("status", "turn").alias("last_status"),
            F.max("last_success.fetched_at").alias("last_success_at"),
            F.count_if(is_after_last_success).alias("failures_since"),
        )
    )


def _build_violation(field: str, problem: Column) -> Column:
    return F.struct(F.lit(field).alias("field"), problem.alias("problem"))


def _check_required_key(entity: Entity, key: str) -> Column:
    record = F.col("record")
    checks = {"missing": record.isNull() | ~F.map_contains_key(record, key)}
    if key == entity.link_key:
        checks["not_list"] = record[key].isNull()
    return F.when(F.isnull("page_problem"), first_matching_name(**checks))
