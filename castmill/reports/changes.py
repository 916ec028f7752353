"""Reports on record changes between fetches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castmill.model import CHARACTER, EPISODE, Entity, Table
from castmill.operators.frames import prepare_skew_join, union_all
from castmill.operators.timeline import (
    as_of_join,
    build_version_periods,
    with_previous_value,
)
from castmill.operators.updates import (
    UPDATE_ORDER,
    extract_link_lists,
    get_valid_updates,
)
from castmill.runtime import materialize

# Each row holds an entire array, so the hot key threshold is much lower than usual.
_HOT_KEY_LISTS = 2_000


def build_version_history(updates: DataFrame, entity: Entity) -> DataFrame:
    """Return every version of each record with its ``version_no`` and validity period."""
    return build_version_periods(
        get_valid_updates(updates, entity), "id", *UPDATE_ORDER
    )


def get_casts_as_of_fetch(
    episode_updates: DataFrame, character_updates: DataFrame
) -> DataFrame:
    """Return each episode update's cast, with character attributes as of its fetch time."""
    cast_lists = extract_link_lists(episode_updates, EPISODE).dropDuplicates(
        ["update_id"]
    )
    appearances = cast_lists.select(
        "update_id",
        F.explode("character_ids").alias("character_id"),
        F.col("id").alias("episode_id"),
        "fetched_at",
    )
    versions = get_valid_updates(character_updates, CHARACTER).selectExpr(
        "id AS character_id",
        *UPDATE_ORDER,
        "character_name",
        "status",
        "type AS character_type",
    )
    return as_of_join(appearances, versions, "character_id", *UPDATE_ORDER)


def compute_link_changes(
    bridge_df: DataFrame, updates: DataFrame, entity: Entity
) -> DataFrame:
    """Return the links added (``arrived``) and removed (``left``) by each update.

    Consecutive updates are compared as arrays. A record's first update is compared with the bridge
    table row by row, because the number of bridge rows per record is unbounded.
    """
    parent_key, member_key = entity.bridge.key
    link_lists = materialize(
        extract_link_lists(updates, entity)
        .dropDuplicates(["update_id"])
        .withColumnRenamed("id", parent_key)
    )
    update_columns = ["update_id", parent_key, "fetched_at"]

    differences = F.create_map(
        F.lit("arrived"),
        F.array_except("character_ids", "previous"),
        F.lit("left"),
        F.array_except("previous", "character_ids"),
    )
    subsequent_changes = (
        with_previous_value(
            link_lists, parent_key, UPDATE_ORDER, "character_ids", _HOT_KEY_LISTS
        )
        .select(*update_columns, F.explode(differences).alias("change_type", "members"))
        .select(*update_columns, "change_type", F.explode("members").alias(member_key))
    )

    earliest_update = F.min(F.struct(*UPDATE_ORDER, "character_ids")).alias("first")
    first_updates = prepare_skew_join(
        link_lists.groupBy(parent_key)
        .agg(earliest_update)
        .select(parent_key, "first.*")
    )
    deltas = union_all(
        [
            first_updates.selectExpr(
                *update_columns, f"explode(character_ids) AS {member_key}", "1 AS vote"
            ),
            bridge_df.join(first_updates, parent_key).selectExpr(
                *update_columns, member_key, "-1 AS vote"
            ),
        ]
    )
    change_type = F.when(F.sum("vote") > 0, "arrived").when(F.sum("vote") < 0, "left")
    initial_changes = (
        deltas.groupBy(*update_columns, member_key)
        .agg(change_type.alias("change_type"))
        .dropna()
    )
    return initial_changes.unionByName(subsequent_changes).select(
        "update_id", member_key, parent_key, "fetched_at", "change_type"
    )


def diff_dimension_snapshots(
    old_df: DataFrame, new_df: DataFrame, table: Table
) -> DataFrame:
    """Return ids ``added``, ``removed`` or ``changed`` between snapshots, with changed columns."""
    attributes = F.struct(*table.attributes)
    before, after = F.col("before"), F.col("after")
    changed_columns = (
        F.when(~before[name].eqNullSafe(after[name]), name)
        for name in sorted(table.attributes)
    )
    change_type = (
        F.when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("changed")
    )
    return (
        old_df.select("id", attributes.alias("before"))
        .join(new_df.select("id", attributes.alias("after")), "id", "full")
        .filter(~before.eqNullSafe(after))
        .select(
            "id",
            change_type.alias("change_type"),
            F.when(change_type == "changed", F.concat_ws(",", *changed_columns)).alias(
                "changed_columns"
            ),
        )
    )
