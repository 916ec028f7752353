"""Load each layer from the previous one, quarantining rejected records with a reason."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import asdict

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from castmill.model import ENTITIES, SILVER_TABLES, Entity, Table
from castmill.operators.bridges import filter_complete_pairs, count_and_validate_pairs
from castmill.operators.bronze import parse_csv_files, enforce_schema
from castmill.operators.constraints import strict_verdict
from castmill.operators.dimensions import (
    aggregate_by_id,
    find_dimension_rejects,
    select_consistent_rows,
)
from castmill.operators.frames import accepted, filter_rejected, union_all
from castmill.operators.gates import run_gate
from castmill.operators.pages import flatten, filter_by_entity
from castmill.operators.silver import silver_rows
from castmill.runtime import run_concurrently, map_concurrently, persisted
from castmill.sources.files import read_whole_files
from castmill.sources.warehouse import StagedWrite, Warehouse

_LOAD_REPORT_SCHEMA = (
    "table_name string, loaded_files bigint, rejected_files bigint, rejected_records bigint, "
    "total_rows bigint, duplicate_keys bigint, null_keys bigint, verdict string"
)


def stage_pages(warehouse: Warehouse, entity: Entity, pages: DataFrame) -> DataFrame:
    """Flatten the entity's JSON pages into its staging CSV and return the rows read back."""
    staging = warehouse.staging(entity)
    columns = entity.bronze.columns
    with persisted(
        flatten(filter_by_entity(pages, entity).select("url", "body"), entity)
    ) as records:
        warehouse.quarantine(
            entity.staging_name, filter_rejected(records).drop(*columns)
        )
        staging.overwrite(accepted(records).select(*columns), warehouse.run)
    return staging.read()


def load_bronze(warehouse: Warehouse, entity: Entity, records: DataFrame) -> DataFrame:
    """Recreate the bronze table from string records that meet its type and length constraints."""
    table = entity.bronze
    with persisted(enforce_schema(records, table)) as validated_df:
        warehouse.quarantine(
            table.name, filter_rejected(validated_df).drop(*table.columns)
        )
        return warehouse.recreate(table, accepted(validated_df).select(*table.columns))


def load_bronze_files(
    warehouse: Warehouse, entity: Entity, files: DataFrame
) -> DataFrame:
    """Recreate the bronze table from possibly malformed CSV files, given as rows with a ``body``."""
    entity_files = filter_by_entity(files, entity).select("file_name", "body")
    return load_bronze(warehouse, entity, parse_csv_files(entity_files, entity.bronze))


def load_bronze_pages(
    warehouse: Warehouse, entity: Entity, pages: DataFrame
) -> DataFrame:
    """Recreate the bronze table directly from JSON pages, with the same rows as a staged load."""
    entity_pages = filter_by_entity(pages, entity).select("url", "body")
    return load_bronze(warehouse, entity, flatten(entity_pages, entity))


def load_csv_folder(warehouse: Warehouse, path: str, suffix: str = ".csv") -> DataFrame:
    """Recreate all three bronze tables from a folder of CSV files and run their quality gates.

    Returns one row per table with the gate result and counts of loaded files, rejected files and
    records rejected from loaded files. A table that fails its gate is not rolled back. See
    `read_whole_files` for the file naming convention.
    """
    files = read_whole_files(warehouse.spark, path, suffix)
    is_rejected_file = F.col("reason") == "bad_header"

    def load_entity(entity: Entity) -> DataFrame:
        gate_result = run_gate(
            load_bronze_files(warehouse, entity, files), entity.bronze.name
        )
        load_counts = warehouse.quarantined(gate_result.table_name).agg(
            (
                filter_by_entity(files, entity).count() - F.count_if(is_rejected_file)
            ).alias("loaded_files"),
            F.count_if(is_rejected_file).alias("rejected_files"),
            F.count_if(~is_rejected_file).alias("rejected_records"),
        )
        gate_columns = {
            name: F.lit(value) for name, value in asdict(gate_result).items()
        }
        return load_counts.withColumns(gate_columns).to(
            StructType.fromDDL(_LOAD_REPORT_SCHEMA)
        )

    return union_all(map_concurrently(warehouse.spark, load_entity, ENTITIES))


def write_silver_draft(
    warehouse: Warehouse, table: Table, bronze_df: DataFrame
) -> StagedWrite:
    """Write an unpublished dimension or bridge table from bronze rows and quarantine its rejects."""
    if table.is_bridge:
        aggregated_df = count_and_validate_pairs(bronze_df, table)
        valid_df, rejected_df = filter_complete_pairs(
            aggregated_df, table
        ), filter_rejected(aggregated_df)
    else:
        aggregated_df = aggregate_by_id(bronze_df, table)
        valid_df, rejected_df = select_consistent_rows(
            aggregated_df
        ), find_dimension_rejects(bronze_df, table, aggregated_df)
    with persisted(aggregated_df):
        staged_write, _ = run_concurrently(
            warehouse.spark,
            lambda: warehouse.draft(table, valid_df),
            lambda: warehouse.quarantine(table.name, rejected_df),
        )
    return staged_write


def validate_and_publish(warehouse: Warehouse, staged_write: StagedWrite) -> DataFrame:
    """Publish a staged silver table. A dimension's stored IDs must pass the quality gate first."""
    if not staged_write.table.is_bridge:
        run_gate(staged_write.rows, staged_write.table.name).enforce(allow_empty=True)
    warehouse.publish(staged_write)
    return staged_write.rows


def load_silver(warehouse: Warehouse, table: Table, bronze_df: DataFrame) -> DataFrame:
    """Recreate a dimension or bridge table from bronze rows and return the stored table."""
    return validate_and_publish(
        warehouse, write_silver_draft(warehouse, table, bronze_df)
    )


def load_silver_tables(
    warehouse: Warehouse,
    read_bronze: Callable[[Entity], DataFrame],
    tables: Iterable[Table],
) -> None:
    """Run `load_silver` concurrently for the given tables, using each entity's bronze rows."""
    bronze_by_table = {table: read_bronze(SILVER_TABLES[table]) for table in tables}
    map_concurrently(
        warehouse.spark,
        lambda item: load_silver(warehouse, *item),
        bronze_by_table.items(),
    )


def load_silver_strict(warehouse: Warehouse, table: Table, bronze_df: DataFrame) -> Row:
    """Load a silver table only if no row violates a constraint. Return the violation counts."""
    [validation_result] = strict_verdict(bronze_df, table).collect()
    if validation_result.accepted:
        warehouse.recreate(table, silver_rows(bronze_df, table))
    return validation_result
