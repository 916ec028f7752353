"""Clean and deduplicate raw rows into a dimension table with one row per id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from castmill.functions.dates import parse_long_date
from castmill.functions.ids import parse_integer
from castmill.functions.logic import any_of, first_matching_name
from castmill.functions.text import clean_text, normalize_category
from castmill.model import Field, Table
from castmill.operators.frames import with_columns_once, filter_rejected


def parse_id_column(raw_df: DataFrame) -> Column:
    """Return the ``id`` column as an integer, with null for strings that cannot be parsed."""
    is_string = isinstance(raw_df.schema["id"].dataType, StringType)
    return parse_integer(F.col("id")) if is_string else F.col("id")


def clean_attribute(field: Field) -> Column:
    """Derive a cleaned dimension attribute from its bronze column."""
    raw_col = F.col(field.raw_name)
    if field.type == "date":
        return parse_long_date(raw_col)
    if field.categories:
        return normalize_category(raw_col, field.categories, field.default)
    return clean_text(raw_col, field.default)


def clean_and_validate_rows(raw_df: DataFrame, table: Table) -> DataFrame:
    """Apply row-level cleaning and validation.

    Returns the table's columns, the original row in ``raw`` and the first failed value check in
    ``bad_value``. ``reason`` is ``null_id`` if the raw id is null, otherwise ``bad_value``.
    """
    attributes = [field for field in table.fields if field.name != "id"]
    values = (clean_attribute(field).alias(field.name) for field in attributes)
    df = with_columns_once(
        raw_df, clean=F.struct(parse_id_column(raw_df).alias("id"), *values)
    )
    cleaned = F.col("clean")

    def is_unparseable(name: str, raw_name: str) -> Column:
        return cleaned[name].isNull() & F.isnotnull(raw_name)

    date_fields = [field for field in attributes if field.type == "date"]
    validation_error = first_matching_name(
        bad_id=is_unparseable("id", "id"),
        bad_date=any_of(
            is_unparseable(field.name, field.raw_name) for field in date_fields
        ),
        too_long=any_of(
            F.length(cleaned[name]) > limit for name, limit in table.limits.items()
        ),
    )
    return df.select(
        "clean.*",
        F.struct(*raw_df.columns).alias("raw"),
        validation_error.alias("bad_value"),
        F.when(F.isnull("id"), "null_id").otherwise(validation_error).alias("reason"),
    )


def aggregate_by_id(raw_df: DataFrame, table: Table) -> DataFrame:
    """Aggregate cleaned rows by id to detect duplicates and conflicts.

    ``copies`` counts valid rows and ``faults`` counts invalid rows. ``agree`` is true if the valid
    rows have identical attributes, which are returned in ``values``. It is null for an id with no
    valid rows, such as a null id.

    Rows are identical exactly when their min equals their max. This needs a single shuffle, and
    partial aggregation first reduces even a hot id to one row per task.
    """
    values = F.when(F.isnull("reason"), F.struct(*table.attributes))
    return (
        clean_and_validate_rows(raw_df, table)
        .groupBy("id")
        .agg(
            F.count_if(F.isnull("reason")).alias("copies"),
            F.count("reason").alias("faults"),
            (F.min(values) == F.max(values)).alias("agree"),
            F.min(values).alias("values"),
        )
    )


def select_consistent_rows(agg_df: DataFrame) -> DataFrame:
    """Return one row for each id in the `aggregate_by_id` output whose valid rows all match."""
    return agg_df.filter("agree").select("id", "values.*")


def build_dimension(raw_df: DataFrame, table: Table) -> DataFrame:
    """Build the dimension, deduplicating cleaned rows and excluding ids with conflicting values."""
    return select_consistent_rows(aggregate_by_id(raw_df, table))


def find_dimension_rejects(
    raw_df: DataFrame, table: Table, agg_df: DataFrame
) -> DataFrame:
    """Return the raw rows rejected from the dimension, unchanged, each with its ``reason``.

    Only ids with invalid or conflicting rows are revalidated.
    """
    flagged_ids_df = agg_df.filter("faults > 0 OR NOT agree").selectExpr(
        "id AS _id", "agree AS _agree"
    )
    candidates_df = raw_df.join(
        flagged_ids_df, parse_id_column(raw_df).eqNullSafe(F.col("_id"))
    )
    reason = F.coalesce("reason", F.when(~F.col("raw._agree"), "conflicting_id"))
    df = clean_and_validate_rows(candidates_df, table).select(
        "raw.*", reason.alias("reason")
    )
    return filter_rejected(df).drop("_id", "_agree")
