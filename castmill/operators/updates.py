"""Incremental updates fetched after the bronze load. Each is a full record, not a delta."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from castmill.functions.ids import extract_link_id, link_piece, linked_ids
from castmill.functions.logic import first_matching_name
from castmill.functions.text import empty_to_null
from castmill.model import Entity
from castmill.operators.dimensions import clean_and_validate_rows
from castmill.operators.frames import accepted

# Updates to an ID are ordered by fetch time, regardless of arrival order.
UPDATE_ORDER = ("fetched_at", "update_id")


def validate_updates(updates: DataFrame, entity: Entity) -> DataFrame:
    """Clean and validate updates like bronze rows, first nulling empty strings to match bronze.

    Returns the dimension's columns, `UPDATE_ORDER`, the ``raw`` update and a rejection ``reason``.
    """
    normalized_strings = {
        name: empty_to_null(F.col(name))
        for name, dtype in updates.dtypes
        if dtype == "string"
    }
    validated_df = clean_and_validate_rows(
        updates.withColumns(normalized_strings), entity.dimension
    )
    order_cols = (f"raw.{name}" for name in UPDATE_ORDER)
    return validated_df.select(*entity.dimension.columns, *order_cols, "raw", "reason")


def get_valid_updates(updates: DataFrame, entity: Entity) -> DataFrame:
    """Return the cleaned updates that pass dimension validation, with `UPDATE_ORDER`."""
    return accepted(validate_updates(updates, entity)).drop("raw", "reason")


def prepare_updates_for_merge(updates: DataFrame, entity: Entity) -> DataFrame:
    """Deduplicate the output of `validate_updates` for a merge, in a single pass.

    Returns the latest valid update per ID, and each invalid update with its count in ``copies``.
    """
    is_valid = F.isnull("reason")
    validated_df = validate_updates(updates, entity).withColumn(
        "raw", F.when(~is_valid, F.col("raw"))
    )
    latest_update = F.max_by(F.struct("*"), F.struct(*UPDATE_ORDER))
    return (
        validated_df.groupBy(
            is_valid, F.when(is_valid, F.col("id")).otherwise(F.col("update_id"))
        )
        .agg(latest_update.alias("newest"), F.count("*").alias("copies"))
        .select("newest.*", "copies")
    )


def validate_link_updates(updates: DataFrame, entity: Entity) -> DataFrame:
    """Add a rejection ``reason`` to updates with a null ID or link list. Empty lists are valid."""
    reason = first_matching_name(
        null_id=F.col("id").isNull(), null_list=F.col(entity.link_key).isNull()
    )
    return updates.withColumn("reason", reason)


def extract_link_lists(updates: DataFrame, entity: Entity) -> DataFrame:
    """Return each valid update's ``id``, `UPDATE_ORDER` and distinct linked ``character_ids``."""
    character_ids = linked_ids(F.col(entity.link_key)).alias("character_ids")
    return accepted(validate_link_updates(updates, entity)).select(
        "id", *UPDATE_ORDER, character_ids
    )


def explode_link_lists(link_lists: DataFrame, entity: Entity) -> DataFrame:
    """Explode the output of `extract_link_lists` into bridge rows."""
    parent_key, member_key = entity.bridge.key
    return link_lists.select(
        F.col("id").alias(parent_key), F.explode("character_ids").alias(member_key)
    )


def find_invalid_links(updates: DataFrame, entity: Entity) -> DataFrame:
    """Find links with a missing, malformed or duplicate character ID.

    Each is returned with its ``link_no`` and ``problem``. Valid lists are filtered out before the
    shuffle, and a window partition covers at most one list.
    """
    links, url = F.col(entity.link_key), F.col("url")
    exploded_links = (
        updates.select("update_id", links)
        .filter(F.array_size(linked_ids(links)) < F.array_size(links))
        .dropDuplicates(["update_id"])
        .select("update_id", F.posexplode(links).alias("at", "url"))
        .withColumn("character_id", extract_link_id(url))
    )
    duplicate_window = Window.partitionBy("update_id", "character_id").orderBy("at")
    link_error = first_matching_name(
        null_link=url.isNull(),
        too_short=link_piece(url).isNull(),
        not_integer=F.col("character_id").isNull(),
        repeated=F.row_number().over(duplicate_window) > 1,
    )
    return exploded_links.select(
        "update_id",
        (F.col("at") + 1).alias("link_no"),
        url,
        link_error.alias("problem"),
    ).dropna(subset="problem")
