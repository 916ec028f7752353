"""A warehouse of Parquet tables under one root, registered in the Spark catalog by layer."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from castmill.model import ENTITIES, Entity, Table
from castmill.operators.views import GOLD_VIEWS, View
from castmill.runtime import new_scratch_path
from castmill.session import configure_session, get_shuffle_partitions
from castmill.sources.files import CSV, FileSet
from castmill.sources.incremental import UpsertTable
from castmill.sources.inputs import SCHEMAS
from castmill.sources.versions import Version, VersionedFolder
from castmill.storage import list_child_names, qualify_path

QUARANTINE = "quarantine"
RUNS = "runs"


@dataclass(frozen=True)
class StagedWrite:
    """A table version that is written and ready for validation but not yet visible to readers."""

    table: Table
    version: Version
    rows: DataFrame


@dataclass
class Warehouse:
    """Stores tables at ``<root>/<layer>/<table>``, registered as ``<prefix><layer>.<table>``.

    The file system is the source of truth: a new session can restore the catalog from ``root``.

    Attributes:
        prefix: Database name prefix that lets multiple warehouses share a catalog.
        landed_before: Previously landed external pages that seed the landing zone without a copy.
        run: Label applied to the versions written by this instance.
    """

    spark: SparkSession
    root: str
    prefix: str = ""
    landed_before: DataFrame | None = None
    run: str = ""

    def __post_init__(self) -> None:
        self.root = qualify_path(configure_session(self.spark), str(self.root))
        self._registered: dict[Table, str] = {}
        self._databases: set[str] = set()

    @classmethod
    def scratch(
        cls, spark: SparkSession, landed_before: DataFrame | None = None
    ) -> Warehouse:
        """Create a warehouse in scratch storage with a unique database prefix."""
        prefix = f"scratch_{uuid.uuid4().hex[:12]}_"
        return cls(spark, new_scratch_path(spark, "warehouse"), prefix, landed_before)

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def folder(self, *parts: str) -> VersionedFolder:
        return VersionedFolder(self.spark, self.path(*parts))

    def catalog_name(self, relation: Table | View) -> str:
        return f"`{self.prefix}{relation.layer}`.`{relation.name}`"

    @property
    def landing(self) -> UpsertTable:
        """Landed pages and their validation state, keyed by URL and partitioned by endpoint.

        Pages are stored as Parquet rows because one file per page would not scale to billions of
        pages.
        """
        return UpsertTable(
            self.spark,
            self.path("landing", "pages"),
            f"{SCHEMAS['landing_files']}, state string, record_count bigint",
            key=["url"],
            partition_by=["endpoint"],
            initial=self.landed_before,
        )

    def staging(self, entity: Entity) -> FileSet:
        """Return the staging dataset for an entity's flattened records, as CSV with a header."""
        path = self.path("staging", entity.name)
        return FileSet(self.spark, path, CSV, entity.bronze.text_schema)

    def draft(self, table: Table, df: DataFrame | None) -> StagedWrite:
        """Stage a new, unpublished table version, inserting rows by column position.

        Spark rejects the insert if a value violates a declared type or length.
        """
        version = self.folder(table.layer, table.name).begin(label=self.run)
        temp_table = f"`{self.prefix}{table.layer}`.`draft_{uuid.uuid4().hex}`"
        self._create_table(temp_table, table, version.path)
        try:
            df = self.spark.table(temp_table).limit(0) if df is None else df
            df.write.insertInto(temp_table)
        finally:
            self.spark.sql(f"DROP TABLE {temp_table}")
        return StagedWrite(table, version, self._scan(table, version.path))

    def publish(self, staged: StagedWrite) -> None:
        """Commit a staged write and expose it through the catalog table and dependent views."""
        self.folder(staged.table.layer, staged.table.name).commit(staged.version)
        self._register(staged.table, staged.version.path)

    def holds(self, table: Table) -> bool:
        """Return whether the table has a published version."""
        return self.folder(table.layer, table.name).latest() is not None

    def published(self, table: Table) -> StagedWrite | None:
        """Return the table's current version if this run published it, otherwise None."""
        version = self.folder(table.layer, table.name).latest()
        if version is None or version.label != self.run:
            return None
        return StagedWrite(table, version, self._scan(table, version.path))

    def recreate(self, table: Table, df: DataFrame | None = None) -> DataFrame:
        """Overwrite a table with ``df``, or empty it if None, and return the stored rows."""
        staged = self.draft(table, df)
        self.publish(staged)
        return staged.rows

    def insert(self, table: Table, df: DataFrame) -> None:
        """Append rows to the current version, matching columns by position rather than name."""
        df.write.insertInto(self.attach(table))

    def read(self, table: Table) -> DataFrame:
        """Read a table's current version. Later overwrites do not affect the returned DataFrame."""
        return self._scan(table, self.folder(table.layer, table.name).latest_path())

    def attach(self, table: Table) -> str:
        """Register a table's current version in the catalog and return its qualified name."""
        path = self.folder(table.layer, table.name).latest_path()
        if self._registered.get(table) != path:
            self._register(table, path)
        return self.catalog_name(table)

    def publish_view(self, view: View) -> DataFrame:
        """Create or replace a catalog view that tracks the current versions of its tables."""
        table_names = {table.name: self.attach(table) for table in view.tables}
        query = view.query.format(
            tasks=get_shuffle_partitions(self.spark), **table_names
        )
        self._create_database(view.layer)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.catalog_name(view)} AS {query}")
        return self.spark.table(self.catalog_name(view))

    def attach_all(self) -> None:
        """Register all published entity tables and every gold view whose source tables exist."""
        tables = (
            table
            for entity in ENTITIES
            for table in (entity.bronze, *entity.silver_tables)
        )
        published_tables = set(filter(self.holds, tables))
        for table in published_tables:
            self.attach(table)
        for view in GOLD_VIEWS:
            if published_tables.issuperset(view.tables):
                self.publish_view(view)

    def link(self, table: Table, path: str) -> None:
        """Register Parquet files outside the warehouse as a catalog table without copying them."""
        self._register(table, qualify_path(self.spark, path))

    def quarantine(self, name: str, rejected_df: DataFrame) -> DataFrame:
        """Overwrite the named quarantine table and return the stored rows."""
        table = Table.of_types(QUARANTINE, name, rejected_df.dtypes)
        version = self.folder(QUARANTINE, name).begin(label=self.run)
        rejected_df.write.parquet(version.path, "append")
        staged = StagedWrite(table, version, self._scan(table, version.path))
        self.publish(staged)
        return staged.rows

    def quarantined(self, name: str) -> DataFrame:
        """Read the rejected rows from the named quarantine table."""
        return self.spark.read.parquet(self.folder(QUARANTINE, name).latest_path())

    def all_quarantined(self) -> dict[str, DataFrame]:
        """Return all committed quarantine tables, keyed by name."""
        names = list_child_names(self.spark, self.path(QUARANTINE))
        committed_names = (
            name for name in names if self.folder(QUARANTINE, name).latest()
        )
        return {name: self.quarantined(name) for name in committed_names}

    def obsolete_paths(self) -> list[str]:
        """Return the paths of obsolete versions. The library never deletes them itself."""
        return [
            version.path
            for layer in list_child_names(self.spark, self.path())
            if layer != RUNS
            for name in list_child_names(self.spark, self.path(layer))
            for version in self.folder(layer, name).obsolete()
        ]

    def _scan(self, table: Table, path: str) -> DataFrame:
        return self.spark.read.schema(table.schema).parquet(path)

    def _register(self, table: Table, path: str) -> None:
        """Create or update the table's catalog entry to point at ``path``.

        Where possible, the location is updated atomically so readers never find the table missing.
        """
        name = self.catalog_name(table)
        if not self.spark.catalog.tableExists(name):
            self._create_table(name, table, path)
        elif not table.partition_by and self._declaration(name) == table.ddl:
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION :path", {"path": path})
        else:
            self.spark.sql(f"DROP TABLE {name}")
            self._create_table(name, table, path)
        self._registered[table] = path

    def _declaration(self, name: str) -> str:
        return self.spark.sql(f"SHOW TBLPROPERTIES {name} ('declaration')").first()[1]

    def _create_table(self, name: str, table: Table, path: str) -> None:
        """Create an external table, so dropping it later does not delete the data files."""
        self._create_database(table.layer)
        clause = (
            f"PARTITIONED BY ({', '.join(table.partition_by)})"
            if table.partition_by
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE {name} ({table.ddl}) USING parquet {clause} LOCATION :path "
            "TBLPROPERTIES ('declaration' = :ddl)",
            {"path": path, "ddl": table.ddl},
        )
        if table.partition_by:
            self.spark.catalog.recoverPartitions(name)

    def _create_database(self, layer: str) -> None:
        if layer not in self._databases:
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS `{self.prefix}{layer}` LOCATION :path",
                {"path": self.path(layer)},
            )
            self._databases.add(layer)
