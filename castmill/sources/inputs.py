"""Readers for input tables, each a Parquet file or directory named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from castmill.model import ENTITIES, Entity
from castmill.operators.silver import Silver
from castmill.session import configure_session
from castmill.sources.service import RecordedService


def _update_schema(entity: Entity) -> str:
    columns = [
        "update_id bigint",
        "fetched_at timestamp_ntz",
        "received_at timestamp_ntz",
    ]
    columns += [
        f"`{field.name}` {field.type}"
        for field in entity.bronze.fields
        if field.name in entity.scalar_keys
    ]
    if entity.link_key:
        columns.append(f"`{entity.link_key}` array<string>")
    return ", ".join(columns)


SCHEMAS = {
    "page_requests": "url string, endpoint string, page bigint",
    "api_responses": (
        "response_id bigint, url string, endpoint string, fetched_at timestamp_ntz, status int, "
        "elapsed_ms int, body string"
    ),
    "landing_files": "url string, endpoint string, landed_at timestamp_ntz, body string",
    "staging_files": "file_name string, endpoint string, body string",
    **{entity.bronze.name: entity.bronze.schema for entity in ENTITIES},
    **{f"{entity.name}_updates": _update_schema(entity) for entity in ENTITIES},
    "lineitem": "l_orderkey bigint, l_linenumber int",
}


class Inputs:
    """Reads the input tables with their declared schemas, in batch or streaming mode."""

    def __init__(self, spark: SparkSession, input_dir: str):
        self.spark = configure_session(spark)
        self.folder = str(input_dir).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def stream(self, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """Read the table as a file stream that also picks up newly added files."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        # File streams treat a plain path as a directory, whereas a glob can also match one file.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")

    def requests(self) -> DataFrame:
        return self.table("page_requests")

    def service(self) -> RecordedService:
        return RecordedService(self.table("api_responses"))

    def landed(self) -> DataFrame:
        return self.table("landing_files")

    def staged(self) -> DataFrame:
        return self.table("staging_files")

    def bronze(self, entity: Entity) -> DataFrame:
        return self.table(entity.bronze.name)

    def updates(self, entity: Entity) -> DataFrame:
        return self.table(f"{entity.name}_updates")

    def silver(self) -> Silver:
        """Build the silver tables from the bronze inputs."""
        return Silver.from_bronze(lambda table: self.table(table.name))
