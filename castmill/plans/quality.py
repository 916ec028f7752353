"""Quality gates, constraint checks and audits for the warehouse layers."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from castmill.jobs.load import load_silver_strict, load_silver_tables
from castmill.model import (
    CHARACTER,
    CHARACTER_REQUESTS,
    ENTITIES,
    EPISODE,
    LINKED_ENTITIES,
    SILVER_TABLES,
    Entity,
    Table,
)
from castmill.operators import constraints, dimensions
from castmill.operators.frames import create_literal_df, with_tags, union_all
from castmill.operators.gates import (
    enforce_gate_report,
    build_catalog_gate_report,
    build_gate_report,
)
from castmill.operators.updates import find_invalid_links
from castmill.operators.views import CHARACTER_EPISODE
from castmill.reports import audits
from castmill.runtime import map_concurrently
from castmill.sources.inputs import Inputs
from castmill.sources.service import SERVICE_URL
from castmill.sources.warehouse import Warehouse

# Key columns of the external tables checked by the quality gate.
_OUTSIDE_KEYS = {
    "character_updates": ("id",),
    "api_responses": ("url", "fetched_at"),
    "lineitem": ("l_orderkey", "l_linenumber"),
}


def bronze_quality_gate(
    spark: SparkSession, folder: str, enforce: bool = False
) -> DataFrame:
    """Check that the three bronze tables are non-empty and have no duplicate or null ids.

    Failures appear in the report. With ``enforce``, they raise an error with the table and verdict.
    """
    inputs = Inputs(spark, folder)
    report = union_all(
        with_tags(
            build_gate_report(inputs.bronze(entity)), table_name=entity.bronze.name
        )
        for entity in ENTITIES
    )
    return enforce_gate_report(report) if enforce else report


def gate_named_tables(
    spark: SparkSession, folder: str, enforce: bool = False
) -> DataFrame:
    """Run the quality gate on three external tables, a bridge table and a gold view.

    Each is looked up in the catalog by schema and name, then checked on its key columns.
    Failures appear in the report. With ``enforce``, they raise an error with the table and verdict.
    """
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.scratch(spark)
    load_silver_tables(warehouse, inputs.bronze, CHARACTER_EPISODE.tables)
    warehouse.publish_view(CHARACTER_EPISODE)
    keys = dict.fromkeys([EPISODE.bridge, CHARACTER_EPISODE], EPISODE.bridge.key)
    for name, key in _OUTSIDE_KEYS.items():
        table = Table.of_types("inputs", name, inputs.table(name).dtypes)
        warehouse.link(table, inputs.path(name))
        keys[table] = key
    report = union_all(
        build_catalog_gate_report(
            spark, warehouse.prefix + relation.layer, relation.name, key
        )
        for relation, key in keys.items()
    )
    return enforce_gate_report(report) if enforce else report


def silver_quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Run the quality gate on each dimension's integer ids, before and after loading.

    The ``candidate`` stage parses bronze ids as integers, so it detects key collisions such as 7
    and 07 that the bronze gate misses.
    """
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.scratch(spark)

    def load_and_check_dimension(entity: Entity) -> DataFrame:
        bronze_df = inputs.bronze(entity)
        table = entity.dimension
        warehouse.recreate(table, dimensions.build_dimension(bronze_df, table))
        stages = {
            "candidate": bronze_df.select(
                dimensions.parse_id_column(bronze_df).alias("id")
            ),
            "loaded": spark.table(warehouse.catalog_name(table)),
        }
        return union_all(
            with_tags(build_gate_report(df), table_name=table.name, stage=stage)
            for stage, df in stages.items()
        )

    return union_all(map_concurrently(spark, load_and_check_dimension, ENTITIES))


def check_link_urls(spark: SparkSession, folder: str) -> DataFrame:
    """List link URLs in the update feeds with an invalid or duplicate character id.

    Returns one row per failing array element, with ``problem`` set to ``null_link``, ``too_short``,
    ``not_integer`` or ``repeated``.
    """
    inputs = Inputs(spark, folder)
    return _union_entity_reports(
        LINKED_ENTITIES,
        lambda entity: find_invalid_links(inputs.updates(entity), entity),
    )


def check_varchar_length(spark: SparkSession, folder: str) -> DataFrame:
    """Count update values that would be truncated or rejected, per length-limited bronze column.

    Shows whether a limit needs raising before the next load. Lengths are in code points.
    """
    inputs = Inputs(spark, folder)
    return union_all(
        with_tags(
            constraints.length_report(inputs.updates(entity), entity.bronze.limits),
            table_name=f"{entity.name}_updates",
        )
        for entity in ENTITIES
        if entity.bronze.limits
    )


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    """List null and duplicate ids that would violate each dimension's primary key.

    Returns one row per entity and integer id. Unparseable ids count as null, and exact duplicate
    rows also count as violations.
    """
    inputs = Inputs(spark, folder)
    return _union_entity_reports(
        ENTITIES,
        lambda entity: constraints.primary_key_violations(inputs.bronze(entity)),
    )


def check_composite_key(spark: SparkSession, folder: str) -> DataFrame:
    """List incomplete and duplicate id pairs that would violate each bridge table's composite key.

    Returns one row per entity and pair, evaluated before rejection and deduplication.
    """
    inputs = Inputs(spark, folder)

    def find_violations(entity: Entity) -> DataFrame:
        violations_df = constraints.composite_key_violations(
            inputs.bronze(entity), entity.bridge
        )
        return violations_df.withColumnRenamed(entity.bridge.key[0], "parent_id")

    return _union_entity_reports(LINKED_ENTITIES, find_violations)


def strict_load_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Run an all-or-nothing load of each silver table and report its constraint violations.

    Returns one row per table. This mirrors a database that enforces key and type constraints.
    """
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.scratch(spark)

    def load_table(table: Table) -> dict:
        verdict = load_silver_strict(
            warehouse, table, inputs.bronze(SILVER_TABLES[table])
        )
        return {"table_name": table.name, **verdict.asDict()}

    return create_literal_df(
        spark,
        map_concurrently(spark, load_table, SILVER_TABLES),
        "table_name string, candidate_rows bigint, bad_values bigint, null_keys bigint, "
        "duplicate_keys bigint, accepted boolean",
    )


def dimension_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine bronze rows that fail dimension validation and list them with reasons.

    The reason is ``null_id``, ``bad_id``, ``bad_date``, ``too_long`` or ``conflicting_id``. Rows
    that deduplicate to a single loaded row are not rejects.
    """
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.scratch(spark)

    def quarantine_rejects(entity: Entity) -> DataFrame:
        bronze_df = inputs.bronze(entity)
        table = entity.dimension
        rejects_df = dimensions.find_dimension_rejects(
            bronze_df, table, dimensions.aggregate_by_id(bronze_df, table)
        )
        quarantined_df = warehouse.quarantine(table.name, rejects_df)
        report = quarantined_df.selectExpr(
            "string(id) AS raw_id", "name AS raw_name", "reason"
        )
        return with_tags(report, entity=entity.name)

    return union_all(map_concurrently(spark, quarantine_rejects, ENTITIES))


def layer_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile row counts across the bronze, silver and gold layers.

    Returns one row per entity. Rejected, merged and loaded row counts sum to the bronze row count.
    """
    inputs = Inputs(spark, folder)
    return audits.reconcile_layers(
        {entity: inputs.bronze(entity) for entity in ENTITIES}
    )


def orphan_links(spark: SparkSession, folder: str) -> DataFrame:
    """List bridge rows that the views drop because a foreign key has no matching dimension row.

    A view's row count plus its orphan count equals the bridge table's row count.
    """
    silver = Inputs(spark, folder).silver()
    return _union_entity_reports(
        LINKED_ENTITIES, lambda entity: audits.find_orphan_links(silver, entity)
    )


def missing_character_requests(
    spark: SparkSession, folder: str, service_url: str = SERVICE_URL
) -> DataFrame:
    """Store API requests for characters that are referenced by links but were never loaded.

    A character that reached bronze and was rejected later is not listed, since fetching it again
    would not help.
    """
    inputs = Inputs(spark, folder)
    requests_df = audits.build_missing_character_requests(
        inputs.silver(), inputs.bronze(CHARACTER), service_url
    )
    return Warehouse.scratch(spark).recreate(CHARACTER_REQUESTS, requests_df)


def unlinked_dimension_rows(spark: SparkSession, folder: str) -> DataFrame:
    """List characters, episodes and locations excluded from a view because they have no links.

    Returns one row per view and dimension row. Links to unknown ids are ignored.
    """
    return audits.unlinked_rows(Inputs(spark, folder).silver())


def location_view_fix_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the corrected and legacy location views for each location.

    Lets consumers of the legacy view assess the impact before migrating.
    """
    return audits.location_view_difference(Inputs(spark, folder).silver())


def default_fill_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count the defaulted, padded and blank values encountered during cleaning.

    Returns one row per bronze column that has a default. Counts include rows rejected downstream.
    """
    inputs = Inputs(spark, folder)
    return union_all(
        with_tags(
            audits.count_default_fills(inputs.bronze(entity), entity),
            table_name=entity.bronze.name,
        )
        for entity in ENTITIES
    )


def namesake_characters(spark: SparkSession, folder: str) -> DataFrame:
    """Find potential duplicate characters with the same name but different ids.

    Returns one row per matching character. Matching normalizes ASCII case and whitespace, and
    excludes empty and unknown names.
    """
    return audits.namesakes(Inputs(spark, folder).silver())


def _union_entity_reports(
    entities: Iterable[Entity], report: Callable[[Entity], DataFrame]
) -> DataFrame:
    return union_all(
        with_tags(report(entity), entity=entity.name) for entity in entities
    )
