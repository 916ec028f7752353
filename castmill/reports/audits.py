"""Data quality audits of values changed by cleaning and rows dropped by joins."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castmill.functions.text import name_key, normalize_category
from castmill.model import CHARACTER, ENTITIES, LINKED_ENTITIES, UNKNOWN, Entity, Field
from castmill.operators.bridges import build_bridge
from castmill.operators.dimensions import aggregate_by_id, parse_id_column
from castmill.operators.frames import (
    with_columns_once,
    prepare_skew_join,
    aggregate_summaries,
    with_tags,
    union_all,
)
from castmill.operators.silver import Silver
from castmill.operators.views import (
    CHARACTER_EPISODE,
    CHARACTER_LOCATION,
    LEGACY_CHARACTER_LOCATION,
    View,
)
from castmill.runtime import map_concurrently, materialize


def reconcile_layers(bronze_dfs: Mapping[Entity, DataFrame]) -> DataFrame:
    """Count rejected, deduplicated and loaded bronze rows and distinct gold ids for each entity.

    Each table is cleaned once and reduced to its loaded ids. Gold ids are derived without building
    the character-episode-location view, which avoids its join fan-out.
    """

    def get_loaded_ids(entity: Entity) -> DataFrame:
        valid_df = aggregate_by_id(bronze_dfs[entity], entity.dimension).filter("agree")
        return materialize(valid_df.selectExpr(f"id AS {entity.name}_id", "copies"))

    spark = bronze_dfs[CHARACTER].sparkSession
    loaded_ids = dict(zip(ENTITIES, map_concurrently(spark, get_loaded_ids, ENTITIES)))
    links = union_all(
        with_tags(
            build_bridge(bronze_dfs[entity], entity.bridge)
            .join(loaded_ids[entity], f"{entity.name}_id", "left_semi")
            .toDF("id", "character_id"),
            entity=entity.name,
        )
        for entity in LINKED_ENTITIES
    )
    gold_characters = (
        links.groupBy("character_id")
        .agg(
            F.expr(
                "bool_or(entity = 'episode') AND bool_or(entity = 'location') AS both_kinds"
            )
        )
        .filter("both_kinds")
        .join(loaded_ids[CHARACTER], "character_id", "left_semi")
    )
    gold_ids = (
        links.join(prepare_skew_join(gold_characters), "character_id")
        .selectExpr(
            "stack(2, entity, id, 'character', character_id) AS (entity, gold_id)"
        )
        .distinct()
    )
    combined_df = union_all(
        [
            *(
                with_tags(bronze_dfs[entity].groupBy().count(), entity=entity.name)
                for entity in ENTITIES
            ),
            *(
                with_tags(loaded_ids[entity].select("copies"), entity=entity.name)
                for entity in ENTITIES
            ),
            gold_ids,
        ]
    )
    bronze_count = F.sum("count")
    loaded_count = F.zeroifnull(F.sum("copies"))
    return combined_df.groupBy("entity").agg(
        bronze_count.alias("bronze_rows"),
        (bronze_count - loaded_count).alias("rejected_rows"),
        (loaded_count - F.count("copies")).alias("merged_copies"),
        F.count("copies").alias("silver_rows"),
        F.count("gold_id").alias("gold_ids"),
    )


def count_rejects(quarantined: Mapping[str, DataFrame]) -> DataFrame:
    """Count quarantined pages, records or links by load ``step`` and ``reason``."""

    def select_reasons(step: str, df: DataFrame) -> DataFrame:
        occurrences = F.col("occurrences") if "occurrences" in df.columns else F.lit(1)
        return with_tags(df.select("reason", occurrences.alias("copies")), step=step)

    rejects = union_all(select_reasons(step, df) for step, df in quarantined.items())
    return rejects.groupBy("step", "reason").agg(F.sum("copies").alias("rejects"))


def find_orphan_links(silver: Silver, entity: Entity) -> DataFrame:
    """Return the bridge rows that the views drop, flagging which side has no dimension row."""

    def get_dimension_ids(dimension_entity: Entity, prefix: str) -> DataFrame:
        ids = silver.table(dimension_entity.dimension).select(
            F.col("id").alias(f"{prefix}_id")
        )
        return ids.withColumn(f"{prefix}_missing", F.lit(False))

    return (
        silver.table(entity.bridge)
        .toDF("parent_id", "character_id")
        .join(get_dimension_ids(entity, "parent"), "parent_id", "left")
        .join(get_dimension_ids(CHARACTER, "character"), "character_id", "left")
        .select("parent_id", "character_id", "parent_missing", "character_missing")
        .fillna(True)
        .filter("parent_missing OR character_missing")
    )


def build_missing_character_requests(
    silver: Silver, bronze_characters: DataFrame, base_url: str
) -> DataFrame:
    """Build a request for each linked character missing from bronze, with its link counts."""
    links = union_all(
        with_tags(
            silver.table(entity.bridge).select("character_id"), entity=entity.name
        )
        for entity in LINKED_ENTITIES
    )
    link_counts = [
        F.count_if(F.col("entity") == entity.name).alias(f"{entity.name}_links")
        for entity in LINKED_ENTITIES
    ]
    loaded_ids = bronze_characters.select(
        parse_id_column(bronze_characters).alias("character_id")
    )
    url = F.concat(F.lit(f"{base_url.rstrip('/')}/{CHARACTER.name}/"), "character_id")
    return (
        links.unionByName(with_tags(loaded_ids, entity=CHARACTER.name))
        .groupBy("character_id")
        .agg(
            url.alias("url"),
            *link_counts,
            F.expr("bool_or(entity = 'character') AS loaded"),
        )
        .filter("NOT loaded")
        .drop("loaded")
    )


def unlinked_rows(silver: Silver) -> DataFrame:
    """Return the dimension rows missing from the episode or location view, tagged by view name."""

    def select_names(entity: Entity) -> DataFrame:
        df = silver.table(entity.dimension).selectExpr(
            "id", f"{entity.name}_name AS name"
        )
        return with_tags(df, entity=entity.name)

    def find_unmatched_rows(view: View, view_df: DataFrame) -> DataFrame:
        id_columns = [
            F.col(f"{entity.name}_id").alias(entity.name) for entity in view.entities
        ]
        view_ids = view_df.unpivot([], id_columns, "entity", "id").distinct()
        unmatched_df = union_all(map(select_names, view.entities)).join(
            view_ids, ["entity", "id"], "left_anti"
        )
        return with_tags(unmatched_df, view_name=view.name)

    views = {
        CHARACTER_EPISODE: silver.appearances,
        CHARACTER_LOCATION: silver.residences,
    }
    return union_all(find_unmatched_rows(view, df) for view, df in views.items())


def location_view_difference(silver: Silver) -> DataFrame:
    """Count each location's rows in the legacy view, the corrected view and their intersection."""
    legacy_df = silver.view(LEGACY_CHARACTER_LOCATION)
    corrected_df = silver.view(CHARACTER_LOCATION)
    combined_df = with_tags(legacy_df, legacy=1, corrected=0).union(
        with_tags(corrected_df, legacy=0, corrected=1)
    )
    # The other location columns are determined by location_id, so they need not be compared.
    return (
        combined_df.groupBy(
            "location_id", "character_name", "gender", "status", "character_type"
        )
        .agg(F.sum("legacy").alias("legacy"), F.sum("corrected").alias("corrected"))
        .groupBy("location_id")
        .agg(
            F.sum("legacy").alias("legacy_rows"),
            F.sum("corrected").alias("corrected_rows"),
            F.sum(F.least("legacy", "corrected")).alias("shared_rows"),
        )
        .withColumn(
            "differs",
            F.col("shared_rows") < F.greatest("legacy_rows", "corrected_rows"),
        )
    )


def count_default_fills(bronze_df: DataFrame, entity: Entity) -> DataFrame:
    """Count defaulted, space-padded and blank values for each column that has a default."""

    def build_summary(field: Field) -> dict[str, Column]:
        raw = F.col(field.raw_name)
        normalized = (
            normalize_category(raw, field.categories) if field.categories else raw
        )
        is_blank = F.trim(raw) == ""
        return {
            "column_name": F.lit(field.raw_name),
            "total_rows": F.count("*"),
            "defaulted": F.count_if(normalized.isNull()),
            "padded": F.count_if((F.trim(raw) != raw) & ~is_blank),
            "blank": F.count_if(is_blank),
        }

    fields_with_defaults = (field for field in entity.dimension.fields if field.default)
    return aggregate_summaries(bronze_df, map(build_summary, fields_with_defaults))


def namesakes(silver: Silver) -> DataFrame:
    """Return characters that share a normalized name, with each group's size and minimum id."""
    keyed_df = with_columns_once(
        silver.characters, name_key=name_key(F.col("character_name"))
    )
    named_df = keyed_df.filter(~F.col("name_key").isin("", UNKNOWN))
    duplicate_names = (
        named_df.groupBy("name_key")
        .agg(F.count("*").alias("group_size"), F.min("character_id").alias("first_id"))
        .filter("group_size > 1")
    )
    return named_df.join(prepare_skew_join(duplicate_names), "name_key").select(
        "character_id", "name_key", "group_size", "first_id"
    )
