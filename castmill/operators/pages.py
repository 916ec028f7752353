"""Parse JSON pages into flat records.

Every function takes rows with a ``body`` column and passes the other columns through, so it works
on landed files, logged responses and streams. Parsing requires no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castmill.functions.documents import (
    classify_document,
    has_key,
    has_string_list,
    parse_structure,
    parse_document,
    read_json,
    records_to_json,
    diagnose_results_error,
    get_text_at_path,
)
from castmill.functions.ids import (
    encode_id_list,
    has_missing_segments,
    extract_id_segments,
)
from castmill.functions.logic import any_of, first_matching_name
from castmill.functions.text import empty_to_null
from castmill.model import ID_LIST_COLUMN, Entity
from castmill.operators.frames import with_columns_once


def filter_by_entity(df: DataFrame, entity: Entity) -> DataFrame:
    """Filter requests, pages or files to the entity's endpoint."""
    return df.filter(F.col("endpoint") == entity.name)


def inspect_pages(pages: DataFrame) -> DataFrame:
    """Add each page's ``state`` and ``record_count`` (null if the page has no results list)."""
    document = F.col("document")
    return (
        with_columns_once(pages, document=parse_document(F.col("body")))
        .withColumns(
            {
                "state": classify_document(F.col("body"), document),
                "record_count": F.array_size(document["records"]).cast("bigint"),
            }
        )
        .drop("document")
    )


def audit_pages(requests: DataFrame, files: DataFrame) -> DataFrame:
    """Return the ``state`` and ``record_count`` of the file for each requested URL.

    Bodies are classified before the join, so only the results are shuffled. Files whose state was
    recorded on landing are not parsed again.
    """
    requested_urls = requests.select("url", "endpoint").distinct()
    return requested_urls.join(_get_file_states(files), "url", "left").fillna(
        {"state": "missing"}
    )


def next_url() -> Column:
    """Extract ``next_url`` from an `inspect_pages` row, or null if there is none."""
    url = empty_to_null(get_text_at_path(F.col("body"), "paging", "next"))
    return F.when(F.col("state") == "ready", url).alias("next_url")


def unnest_records(pages: DataFrame) -> DataFrame:
    """Explode ``results`` into rows with a 1-based ``record_no`` and the JSON in ``record``.

    A page with no records yields one row that keeps its ``body`` and sets ``page_problem`` to
    ``invalid_json``, ``empty_list`` or the result of `diagnose_results_error`.
    """
    body, document = F.col("body"), F.col("document")
    records = document["records"]
    page_error = (
        F.when(document.isNull(), "invalid_json")
        .when(records.isNull(), diagnose_results_error(body))
        .when(F.array_size(records) == 0, "empty_list")
    )
    exploded_records = F.posexplode_outer(records_to_json(body, records)).alias(
        "at", "record"
    )
    error_body = F.when(F.isnotnull("page_problem"), body).alias("body")
    passthrough_columns = (
        error_body if name == "body" else name for name in pages.columns
    )
    return (
        with_columns_once(
            with_columns_once(pages, document=parse_document(body)),
            page_problem=page_error,
        )
        .select(*passthrough_columns, "page_problem", exploded_records)
        .select(
            *pages.columns,
            "page_problem",
            (F.col("at") + 1).alias("record_no"),
            "record",
        )
    )


def flatten(pages: DataFrame, entity: Entity) -> DataFrame:
    """Return one row per record, with ``record_no`` and the entity's bronze columns as strings.

    A record or page that cannot be converted gets a ``reason`` and keeps its JSON in ``body``.
    """
    record = F.col("record")
    fields = F.col("fields")
    structure = F.col("shape")
    records = with_columns_once(
        unnest_records(pages), fields=read_json(record, entity.record_type)
    )
    # Parsing with a schema can't distinguish nulls from missing keys, or string links from others.
    is_ambiguous = any_of(fields[key].isNull() for key in entity.required_keys)
    if entity.link_key:
        is_ambiguous |= F.exists(
            fields[entity.link_key], lambda url: F.ascii(url).isin(*b"[{")
        )
    records = with_columns_once(
        records, shape=F.when(is_ambiguous, parse_structure(record))
    )

    values = {key: empty_to_null(fields[key]) for key in entity.scalar_keys}
    error_conditions = {
        "invalid_json": F.col("page_problem") == "invalid_json",
        "too_complex": F.col("page_problem") == "too_complex",
        "no_results": F.col("page_problem").isNotNull(),
        "not_an_object": ~record.startswith("{"),
        "missing_key": any_of(
            fields[key].isNull() & ~has_key(structure, key)
            for key in entity.required_keys
        ),
    }
    if entity.link_key:
        id_segments = F.col("pieces")
        links_are_strings = structure.isNull() | has_string_list(
            structure, entity.link_key
        )
        records = with_columns_once(
            records, pieces=extract_id_segments(fields[entity.link_key])
        )
        values[ID_LIST_COLUMN] = encode_id_list(id_segments)
        error_conditions["bad_links"] = (
            has_missing_segments(id_segments) | ~links_are_strings
        )

    error_body = F.when(F.col("reason").isNotNull(), F.coalesce("body", record))
    return with_columns_once(
        records, reason=first_matching_name(**error_conditions)
    ).select(
        *(error_body.alias(name) if name == "body" else name for name in pages.columns),
        "record_no",
        *(values[name].alias(name) for name in entity.bronze.columns),
        "reason",
    )


def _get_file_states(files: DataFrame) -> DataFrame:
    if "state" not in files.columns:
        return inspect_pages(files.select("url", "body")).drop("body")
    recorded_states = files.filter("state IS NOT NULL").select(
        "url", "state", "record_count"
    )
    return recorded_states.unionByName(
        _get_file_states(files.filter("state IS NULL").drop("state"))
    )
