"""Build bridge tables with one row per key pair from lists of character ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castmill.functions.ids import decode_id_list, parse_integer
from castmill.functions.logic import first_matching_name
from castmill.model import ID_LIST_COLUMN, Table
from castmill.operators.frames import with_columns_once


def explode_id_lists(bronze_df: DataFrame, bridge: Table) -> DataFrame:
    """Explode id lists to one row per element (``piece``), with both nullable bridge keys."""
    parent_key, child_key = bridge.key
    exploded_df = bronze_df.select(
        F.col("id").alias(parent_key),
        F.explode(decode_id_list(F.col(ID_LIST_COLUMN))).alias("piece"),
    )
    return with_columns_once(exploded_df, **{child_key: parse_integer(F.col("piece"))})


def filter_complete_pairs(df: DataFrame, bridge: Table) -> DataFrame:
    """Select the two bridge keys from rows where neither is null."""
    parent_key, child_key = bridge.key
    return df.filter(F.isnotnull(parent_key) & F.isnotnull(child_key)).select(
        parent_key, child_key
    )


def build_bridge(bronze_df: DataFrame, bridge: Table) -> DataFrame:
    """Return the distinct non-null key pairs. Shuffling on both keys avoids skew from a hot id."""
    return filter_complete_pairs(explode_id_lists(bronze_df, bridge), bridge).distinct()


def count_and_validate_pairs(bronze_df: DataFrame, bridge: Table) -> DataFrame:
    """Count the ``occurrences`` of each distinct pair and set a ``reason`` if it fails validation.

    ``null_id`` and ``bad_piece`` exclude a pair from the bridge; a ``repeated_pair`` is loaded
    once. Non-integer list elements are preserved in ``piece``.
    """
    parent_id, child_id = (F.col(name) for name in bridge.key)
    reason = first_matching_name(
        null_id=parent_id.isNull(),
        bad_piece=child_id.isNull(),
        repeated_pair=F.col("occurrences") > 1,
    )
    return (
        explode_id_lists(bronze_df, bridge)
        .groupBy(
            parent_id,
            child_id,
            F.when(child_id.isNull(), F.col("piece")).alias("piece"),
        )
        .agg(F.count("*").alias("occurrences"))
        .withColumn("reason", reason)
    )
