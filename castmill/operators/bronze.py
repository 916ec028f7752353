"""Parse staged text into rows that match a bronze schema. No operator here causes a shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castmill.functions.csv_text import parse_record, split_records, starts_with_header
from castmill.functions.ids import parse_integer
from castmill.functions.logic import any_of, first_matching_name
from castmill.functions.text import exceeds_length
from castmill.model import Entity, Table
from castmill.operators.frames import accepted, with_columns_once
from castmill.operators.pages import flatten, filter_by_entity


def parse_csv_files(files_df: DataFrame, table: Table) -> DataFrame:
    """Parse each CSV ``body`` into rows with ``record_no`` and the table's columns as strings.

    A record with the wrong field count, or a whole file with an invalid header, gets a rejection
    ``reason`` and keeps its raw text in ``body``.
    """
    body = F.col("body")
    record = F.col("record")
    fields = F.col("fields")
    has_valid_header = F.coalesce(starts_with_header(body, table.columns), F.lit(False))
    passthrough_cols = [name for name in files_df.columns if name != "body"]
    records_df = files_df.select(
        *passthrough_cols,
        F.when(~has_valid_header, body).alias("body"),
        F.when(has_valid_header, split_records(body)).alias("records"),
    ).select(
        *files_df.columns, F.posexplode_outer("records").alias("record_no", "record")
    )
    data_df = records_df.filter(record.isNull() | (F.col("record_no") > 0))
    reason = first_matching_name(
        bad_header=record.isNull(), field_count=fields["malformed"].isNotNull()
    )
    return with_columns_once(
        data_df, fields=parse_record(record, table.text_schema)
    ).select(
        *passthrough_cols,
        F.when(reason.isNotNull(), F.coalesce(record, body)).alias("body"),
        "record_no",
        *(fields[name].alias(name) for name in table.columns),
        reason.alias("reason"),
    )


def enforce_schema(df: DataFrame, table: Table) -> DataFrame:
    """Cast string columns to the table's types and truncate them to its length limits.

    Invalid records get the ``reason`` ``bad_id`` or ``too_long``, with their original values as
    JSON in ``body``. Previously rejected records keep their reason and body.
    """
    missing_cols = [name for name in ("body", "reason") if name not in df.columns]
    df = df.withColumns({name: F.lit(None).cast("string") for name in missing_cols})

    integers = {
        field.name: parse_integer(F.col(field.name))
        for field in table.fields
        if field.type == "bigint"
    }
    truncated = {
        name: F.substring(name, 1, limit) for name, limit in table.limits.items()
    }
    reject_reason = first_matching_name(
        bad_id=any_of(
            F.col(name).isNotNull() & value.isNull() for name, value in integers.items()
        ),
        too_long=any_of(
            exceeds_length(F.col(name), limit) for name, limit in table.limits.items()
        ),
    )
    raw_payload = F.coalesce("body", F.to_json(F.struct(*table.columns)))
    return df.withColumn("reason", F.coalesce("reason", reject_reason)).withColumns(
        {
            "body": F.when(F.col("reason").isNotNull(), raw_payload),
            **integers,
            **truncated,
        }
    )


def bronze_from_pages(pages_df: DataFrame, entity: Entity) -> DataFrame:
    """Build the same bronze rows as a CSV conversion and load, directly from the entity's pages."""
    records_df = flatten(filter_by_entity(pages_df, entity).select("body"), entity)
    return accepted(enforce_schema(records_df, entity.bronze)).select(
        *entity.bronze.columns
    )
