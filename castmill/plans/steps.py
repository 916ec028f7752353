"""Individual refresh steps, each run in isolation over a full table.

Use these to debug an unexpected silver value by inspecting it before and after each step.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castmill.functions import dates, documents, ids, text
from castmill.jobs.ingest import LANDED, fetch_all, classify_responses
from castmill.jobs.load import load_bronze, stage_pages, load_silver_tables
from castmill.model import (
    CHARACTER,
    ENTITIES,
    EPISODE,
    GENDERS,
    ID_LIST_COLUMN,
    LOCATION,
    UNKNOWN,
    UNKNOWN_MISSPELT,
    Entity,
)
from castmill.operators import gates, pages
from castmill.operators.bridges import explode_id_lists
from castmill.operators.bronze import bronze_from_pages
from castmill.operators.frames import accepted, with_tags, union_all
from castmill.operators.views import CHARACTER_LOCATION
from castmill.sources.inputs import Inputs
from castmill.sources.warehouse import Warehouse


def source_rest_json(spark: SparkSession, folder: str) -> DataFrame:
    """Fetch the requested pages from the API and return the valid JSON responses."""
    inputs = Inputs(spark, folder)
    service = inputs.service()
    responses_df = service.answer(
        inputs.requests().select("url", "endpoint").distinct()
    )
    classified_df = classify_responses(responses_df, service.time_limit_ms)
    return classified_df.filter(F.col("outcome") == LANDED).select(
        "url", "endpoint", "body"
    )


def sink_json_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Refetch every requested page and return the contents of the landing zone."""
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.scratch(spark, landed_before=inputs.landed())
    fetch_all(warehouse, inputs.service(), inputs.requests())
    return warehouse.landing.read().select("url", "endpoint", "body")


def scan_json_envelope(spark: SparkSession, folder: str) -> DataFrame:
    """Return the state and record count of every landed file, including unrequested files."""
    files_df = Inputs(spark, folder).landed()
    return pages.inspect_pages(files_df).select(
        "url", "endpoint", "state", "record_count"
    )


def unnest_results(spark: SparkSession, folder: str) -> DataFrame:
    """Explode landed pages into JSON records, each with its source page and position."""
    records_df = pages.unnest_records(Inputs(spark, folder).landed()).dropna(
        subset="record_no"
    )
    return records_df.select("url", "endpoint", "record_no", "record")


def json_field(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the ``error`` field from each logged response that has one."""
    responses_df = Inputs(spark, folder).table("api_responses")
    parsed_df = pages.inspect_pages(responses_df).filter("state = 'ready'")
    error = documents.get_text_at_path(F.col("body"), "error")
    return parsed_df.select("response_id", "status", error.alias("error")).dropna(
        subset="error"
    )


def flatten_character(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten landed character records into string columns, keeping the source page."""
    return _flatten(spark, folder, CHARACTER)


def flatten_episode(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten landed episode records into string columns, keeping the source page."""
    return _flatten(spark, folder, EPISODE)


def flatten_location(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten landed location records into string columns, keeping the source page."""
    return _flatten(spark, folder, LOCATION)


def url_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Explode the link URLs in episode updates and extract the id segment of each."""
    links_df = (
        Inputs(spark, folder)
        .updates(EPISODE)
        .select("update_id", F.explode(EPISODE.link_key).alias("url"))
    )
    return links_df.withColumn("piece", ids.link_piece(F.col("url")))


def id_list_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Encode the residents of each location update as a bronze id list.

    A null list, or one containing a null or too-short URL, yields null with reason ``bad_links``.
    """
    segments = ids.extract_id_segments(F.col(LOCATION.link_key)).alias("pieces")
    updates_df = Inputs(spark, folder).updates(LOCATION).select("update_id", segments)
    has_bad_links = ids.has_missing_segments(F.col("pieces"))
    return updates_df.select(
        "update_id",
        F.when(~has_bad_links, ids.encode_id_list(F.col("pieces"))).alias(
            ID_LIST_COLUMN
        ),
        F.when(has_bad_links, "bad_links").alias("reason"),
    )


def sink_csv_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Write the bronze episodes to staging as CSV and read them back."""
    staging = Warehouse.scratch(spark).staging(EPISODE)
    staging.overwrite(Inputs(spark, folder).bronze(EPISODE))
    return staging.read()


def load_csv_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the landed episode pages as CSV and load them into bronze."""
    warehouse = Warehouse.scratch(spark)
    staged = stage_pages(warehouse, EPISODE, Inputs(spark, folder).landed())
    return load_bronze(warehouse, EPISODE, staged)


def table_recreate(spark: SparkSession, folder: str) -> DataFrame:
    """Seed the bronze location table, then recreate it with only the landed records."""
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.scratch(spark)
    warehouse.recreate(LOCATION.bronze, inputs.bronze(LOCATION))
    warehouse.recreate(LOCATION.bronze, bronze_from_pages(inputs.landed(), LOCATION))
    return spark.table(warehouse.catalog_name(LOCATION.bronze))


def insert_select(spark: SparkSession, folder: str) -> DataFrame:
    """Seed the bronze location table, then append landed records, matching columns by position."""
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.scratch(spark)
    warehouse.recreate(LOCATION.bronze, inputs.bronze(LOCATION))
    warehouse.insert(LOCATION.bronze, bronze_from_pages(inputs.landed(), LOCATION))
    return spark.table(warehouse.catalog_name(LOCATION.bronze))


def scan_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write the location dimension and read it back from the catalog by layer and name."""
    table = LOCATION.dimension
    warehouse = Warehouse.scratch(spark)
    warehouse.recreate(table, Inputs(spark, folder).silver().table(table))
    return spark.table(warehouse.catalog_name(table))


def view_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the location view over an empty bridge table, load the table and read the view."""
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.scratch(spark)
    load_silver_tables(
        warehouse, inputs.bronze, [CHARACTER.dimension, LOCATION.dimension]
    )
    warehouse.recreate(LOCATION.bridge)
    warehouse.publish_view(CHARACTER_LOCATION)
    load_silver_tables(warehouse, inputs.bronze, [LOCATION.bridge])
    return spark.table(warehouse.catalog_name(CHARACTER_LOCATION))


def count_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows in each bronze table."""
    return _measure_bronze_tables(
        spark, folder, lambda df: df.agg(F.count("*").alias("total_rows"))
    )


def key_duplicate_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Flag each bronze character id with 1 if it is duplicated and 0 otherwise."""
    return gates.flag_duplicate_keys(Inputs(spark, folder).bronze(CHARACTER))


def count_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Count the duplicated ids in each bronze table."""
    duplicate_count = F.zeroifnull(F.sum("indicator")).alias("duplicate_keys")
    return _measure_bronze_tables(
        spark, folder, lambda df: gates.flag_duplicate_keys(df).agg(duplicate_count)
    )


def filter_null_key(spark: SparkSession, folder: str) -> DataFrame:
    """Return the bronze character rows with a null id."""
    return gates.find_null_keys(Inputs(spark, folder).bronze(CHARACTER))


def count_null_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows with a null id in each bronze table."""
    null_count = F.count("*").alias("null_keys")
    return _measure_bronze_tables(
        spark, folder, lambda df: gates.find_null_keys(df).agg(null_count)
    )


def quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Run the quality gate on bronze rows built from the landed pages, without writing tables."""
    landed_df = Inputs(spark, folder).landed()
    return union_all(
        with_tags(
            gates.build_gate_report(bronze_from_pages(landed_df, entity)),
            table_name=entity.bronze.name,
        )
        for entity in ENTITIES
    )


def cast_integer(spark: SparkSession, folder: str) -> DataFrame:
    """Return each bronze character id with its integer value, which is null if unparseable."""
    integer_id = ids.parse_integer(F.col("id"))
    return (
        Inputs(spark, folder)
        .bronze(CHARACTER)
        .select("id", integer_id.alias("integer_id"))
    )


def coalesce_default(spark: SparkSession, folder: str) -> DataFrame:
    """Return each bronze character's type before and after filling nulls with the default."""
    filled = text.with_default(F.col("type"), UNKNOWN_MISSPELT)
    return (
        Inputs(spark, folder)
        .bronze(CHARACTER)
        .select("id", "type", filled.alias("filled"))
    )


def trim_text(spark: SparkSession, folder: str) -> DataFrame:
    """Return each bronze character's name before and after filling nulls and trimming."""
    trimmed = text.clean_text(F.col("name"), UNKNOWN)
    return (
        Inputs(spark, folder)
        .bronze(CHARACTER)
        .select("id", "name", trimmed.alias("trimmed"))
    )


def upper_text(spark: SparkSession, folder: str) -> DataFrame:
    """Count bronze character rows by uppercased gender value."""
    characters_df = Inputs(spark, folder).bronze(CHARACTER)
    upper_gender = F.upper("gender").alias("spelling")
    return characters_df.groupBy(upper_gender).agg(F.count("*").alias("row_count"))


def predicate_in_list(spark: SparkSession, folder: str) -> DataFrame:
    """Check each bronze character's gender against the accepted values of each category."""
    flags = (
        text.is_one_of(F.col("gender"), values).alias(f"is_{name}")
        for name, values in GENDERS
    )
    return Inputs(spark, folder).bronze(CHARACTER).select("id", "gender", *flags)


def normalize_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return each bronze character's gender with its normalized category."""
    category = text.normalize_category(F.col("gender"), GENDERS, UNKNOWN_MISSPELT)
    characters_df = Inputs(spark, folder).bronze(CHARACTER)
    return characters_df.select("id", "gender", category.alias("category"))


def parse_long_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return each bronze air date string with its parsed date, which is null if unparseable."""
    parsed_date = dates.parse_long_date(F.col("air_date"))
    return (
        Inputs(spark, folder)
        .bronze(EPISODE)
        .select("id", "air_date", parsed_date.alias("air_day"))
    )


def strip_list_syntax(spark: SparkSession, folder: str) -> DataFrame:
    """Strip the brackets and quotes from each bronze episode's id list."""
    stripped = ids.strip_list_syntax(F.col(ID_LIST_COLUMN))
    return (
        Inputs(spark, folder).bronze(EPISODE).select("id", stripped.alias("stripped"))
    )


def split_to_array(spark: SparkSession, folder: str) -> DataFrame:
    """Split each bronze episode's id list and return the pipe-delimited elements and their count.

    The count is 0 for an empty list and null for a null list.
    """
    elements = ids.decode_id_list(F.col(ID_LIST_COLUMN))
    return (
        Inputs(spark, folder)
        .bronze(EPISODE)
        .select(
            "id",
            F.array_join(elements, "|").alias("pieces"),
            F.array_size(elements).alias("piece_count"),
        )
    )


def unnest_array(spark: SparkSession, folder: str) -> DataFrame:
    """Explode each bronze episode's id list into one row per element, with its parsed id if any."""
    return explode_id_lists(Inputs(spark, folder).bronze(EPISODE), EPISODE.bridge)


def _flatten(spark: SparkSession, folder: str, entity: Entity) -> DataFrame:
    records_df = pages.flatten(
        pages.filter_by_entity(Inputs(spark, folder).landed(), entity), entity
    )
    return accepted(records_df).select("url", "record_no", *entity.bronze.columns)


def _measure_bronze_tables(
    spark: SparkSession, folder: str, measure: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    inputs = Inputs(spark, folder)
    return union_all(
        with_tags(measure(inputs.bronze(entity)), table_name=entity.bronze.name)
        for entity in ENTITIES
    )
