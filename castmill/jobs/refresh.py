"""Full refresh pipeline: service -> landing -> staging CSV -> bronze -> silver -> gold.

Quality gates follow the bronze and silver stages. Entities are rebuilt concurrently, and a failed
gate blocks only its downstream tables and views.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from castmill.jobs.ingest import (
    FAILED_PAGES,
    fetch_all,
    fetch_missing,
    filter_requested_pages,
)
from castmill.jobs.load import (
    write_silver_draft,
    load_bronze,
    load_bronze_pages,
    stage_pages,
)
from castmill.model import ENTITIES, FETCH_LOG, SILVER_TABLES, Entity, Table
from castmill.operators.frames import create_literal_df
from castmill.operators.gates import PASSED, run_gate
from castmill.operators.pages import filter_by_entity
from castmill.operators.silver import Silver
from castmill.operators.views import View, get_views_for_entities
from castmill.runtime import map_concurrently
from castmill.sources.service import Service
from castmill.sources.warehouse import RUNS, StagedWrite, Warehouse

BLOCKED = "blocked"
LOADED = "loaded"
PUBLISHED = "published"
REFUSED = "refused"


@dataclass(frozen=True)
class RefreshOutcome:
    """Result of refreshing a table or view.

    The status is the quality gate's verdict, ``loaded`` for a bridge table, ``published`` for a
    view, ``blocked`` after an upstream failure, or ``refused`` if rejected in strict mode.
    """

    object_name: str
    status: str
    row_count: int | None = None

    @property
    def succeeded(self) -> bool:
        return self.status in (PASSED, LOADED, PUBLISHED)


RefreshOutcomes = dict[str, RefreshOutcome]


def outcomes_to_df(spark: SparkSession, outcomes: RefreshOutcomes) -> DataFrame:
    """Convert refresh outcomes to a DataFrame."""
    schema = "object_name string, status string, row_count bigint"
    return create_literal_df(spark, map(asdict, outcomes.values()), schema)


class Refresh:
    """A single refresh run. `run` executes every stage; a scheduler may also call them separately.

    Every committed version is tagged with the run ID. A resumed run reads the latest run ID from
    the warehouse, reuses the versions committed under it and reruns the rest, including the
    quality gates.

    Args:
        resume: Resume the last run instead of starting a new one.
        strict: Reject a whole table if any page fails or any row is rejected.
        skip_staging: Skip the staging CSV. Saves a full copy of the data if nothing else reads it.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        entities: Iterable[Entity] = ENTITIES,
        *,
        resume: bool = False,
        strict: bool = False,
        skip_staging: bool = False,
    ):
        runs = warehouse.folder(RUNS)
        run = (runs.latest() if resume else None) or runs.begin()
        runs.commit(run)
        self.warehouse = replace(warehouse, run=f"run{run.number}")
        self.spark = warehouse.spark
        self.entities = tuple(entities)
        self.strict = strict
        self.skip_staging = skip_staging

    def run(
        self, service: Service, requests_df: DataFrame, refetch: bool = False
    ) -> RefreshOutcomes:
        """Ingest the requested pages and rebuild all tables and views from them."""
        return self.rebuild(self.ingest(service, requests_df, refetch))

    def ingest(
        self, service: Service, requests_df: DataFrame, refetch: bool = False
    ) -> DataFrame:
        """Fetch pages with no valid landing file (all if ``refetch``) and return the landed pages."""
        warehouse = self.warehouse
        entity_names = [entity.name for entity in self.entities]
        requests_df = requests_df.filter(requests_df["endpoint"].isin(entity_names))
        if warehouse.landing.is_new():
            fetch_all(warehouse, service, requests_df)
            return warehouse.landing.read()
        if not warehouse.published(FETCH_LOG):
            should_refetch = refetch and not warehouse.landing.folder.written_by(
                warehouse.run
            )
            (fetch_all if should_refetch else fetch_missing)(
                warehouse, service, requests_df
            )
        return filter_requested_pages(warehouse.landing.read(), requests_df)

    def rebuild(self, pages_df: DataFrame) -> RefreshOutcomes:
        """Rebuild the tables from the pages, then publish views whose source tables succeeded."""

        def rebuild_entity(entity: Entity) -> list[RefreshOutcome]:
            bronze_outcome = self.build_bronze(entity, pages_df)
            if bronze_outcome.succeeded:
                return [bronze_outcome, *self.build_silver(entity)]
            return [
                bronze_outcome,
                *(
                    RefreshOutcome(table.name, BLOCKED)
                    for table in entity.silver_tables
                ),
            ]

        entity_outcomes = map_concurrently(self.spark, rebuild_entity, self.entities)
        table_outcomes = _index_by_name(
            [outcome for outcomes in entity_outcomes for outcome in outcomes]
        )
        views = get_views_for_entities(self.entities)
        view_outcomes = map_concurrently(
            self.spark, lambda view: self._publish(view, table_outcomes), views
        )
        return table_outcomes | _index_by_name(view_outcomes)

    def build_bronze(self, entity: Entity, pages_df: DataFrame) -> RefreshOutcome:
        """Write the entity's staging CSV, load it into the bronze table and run the quality gate."""
        if not self.warehouse.published(entity.bronze):
            self._load_bronze(entity, pages_df)
        if self.strict and self._lost_records(entity):
            return RefreshOutcome(entity.bronze.name, REFUSED)
        return _validate_table(entity.bronze, self.warehouse.read(entity.bronze))

    def build_silver(self, entity: Entity) -> list[RefreshOutcome]:
        """Build the entity's dimension and bridge from bronze, then validate and publish them.

        Tables from a previous run are replaced only if all new tables pass validation, so the
        views keep serving the last known good data.
        """

        def stage_and_validate(table: Table) -> tuple[StagedWrite, RefreshOutcome]:
            draft = self.draft(entity, table)
            if self.strict and not self.warehouse.quarantined(table.name).isEmpty():
                return draft, RefreshOutcome(table.name, REFUSED)
            return draft, _validate_table(table, draft.rows)

        results = map_concurrently(self.spark, stage_and_validate, entity.silver_tables)
        outcomes = [outcome for _, outcome in results]
        if not all(
            outcome.succeeded for outcome in outcomes
        ) and self._has_earlier_tables(entity):
            return [
                (
                    RefreshOutcome(outcome.object_name, BLOCKED)
                    if outcome.succeeded
                    else outcome
                )
                for outcome in outcomes
            ]
        for draft, outcome in results:
            if outcome.status != REFUSED:
                self.warehouse.publish(draft)
        return outcomes

    def draft(self, entity: Entity, table: Table) -> StagedWrite:
        """Return the silver table version already published by this run, or write a new draft."""
        warehouse = self.warehouse
        return warehouse.published(table) or write_silver_draft(
            warehouse, table, warehouse.read(entity.bronze)
        )

    def _load_bronze(self, entity: Entity, pages_df: DataFrame) -> None:
        warehouse = self.warehouse
        staging = self.warehouse.staging(entity)
        if self.skip_staging:
            load_bronze_pages(warehouse, entity, pages_df)
        elif self._has_staged(entity):
            load_bronze(warehouse, entity, staging.read())
        else:
            load_bronze(warehouse, entity, stage_pages(warehouse, entity, pages_df))

    def _has_earlier_tables(self, entity: Entity) -> bool:
        existing_tables = filter(self.warehouse.holds, entity.silver_tables)
        return not all(map(self.warehouse.published, existing_tables))

    def _has_staged(self, entity: Entity) -> bool:
        return self.warehouse.staging(entity).folder.written_by(self.warehouse.run)

    def _lost_records(self, entity: Entity) -> bool:
        warehouse = self.warehouse
        quarantined_dfs = [warehouse.quarantined(entity.bronze.name)]
        if self._has_staged(entity):
            quarantined_dfs.append(warehouse.quarantined(entity.staging_name))
        if warehouse.published(FETCH_LOG):
            quarantined_dfs.append(
                filter_by_entity(warehouse.quarantined(FAILED_PAGES), entity)
            )
        return not all(df.isEmpty() for df in quarantined_dfs)

    def _publish(self, view: View, table_outcomes: RefreshOutcomes) -> RefreshOutcome:
        if not all(table_outcomes[table.name].succeeded for table in view.tables):
            return RefreshOutcome(view.name, BLOCKED)
        self.warehouse.publish_view(view)
        return RefreshOutcome(
            view.name, PUBLISHED, Silver(self.warehouse.read).view_size(view)
        )


def reload_with_fallback(warehouse: Warehouse, pages_df: DataFrame) -> DataFrame:
    """Reload a populated warehouse from landed pages; failed entities keep their silver tables.

    Returns one row per silver table with its entity's ``bronze_verdict``, an ``action`` of
    ``replaced`` or ``kept``, and the row counts before and after the reload.
    """
    spark = warehouse.spark
    counts_before = map_concurrently(
        spark, lambda table: warehouse.read(table).count(), SILVER_TABLES
    )
    outcomes = Refresh(warehouse).rebuild(pages_df)

    def build_report_row(table_and_count: tuple[Table, int]) -> dict:
        table, rows_before = table_and_count
        return {
            "table_name": table.name,
            "bronze_verdict": outcomes[SILVER_TABLES[table].bronze.name].status,
            "action": "replaced" if outcomes[table.name].succeeded else "kept",
            "rows_before": rows_before,
            "rows_after": warehouse.read(table).count(),
        }

    return create_literal_df(
        spark,
        map_concurrently(spark, build_report_row, zip(SILVER_TABLES, counts_before)),
        "table_name string, bronze_verdict string, action string, rows_before bigint, "
        "rows_after bigint",
    )


def _validate_table(table: Table, df: DataFrame) -> RefreshOutcome:
    if table.is_bridge:
        return RefreshOutcome(table.name, LOADED, df.count())
    gate_result = run_gate(df, table.name)
    return RefreshOutcome(table.name, gate_result.verdict, gate_result.total_rows)


def _index_by_name(outcomes: Sequence[RefreshOutcome]) -> RefreshOutcomes:
    return {outcome.object_name: outcome for outcome in outcomes}
