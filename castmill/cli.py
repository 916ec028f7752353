"""Command-line interface. A scheduler runs ``castmill refresh`` daily and checks its exit code."""

from __future__ import annotations

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from castmill.jobs import crawl as crawling
from castmill.jobs.export import publish_entity_files
from castmill.jobs.ingest import LANDED
from castmill.jobs.load import load_csv_folder
from castmill.jobs.merge import merge_updates
from castmill.jobs.refresh import Refresh
from castmill.model import ENTITIES, Entity, Table
from castmill.operators.gates import PASSED, build_catalog_gate_report
from castmill.operators.silver import Silver
from castmill.operators.views import GOLD_VIEWS, get_views_for_entities
from castmill.plans.registry import PLANS
from castmill.reports.audits import count_rejects
from castmill.reports.registry import SILVER_REPORTS
from castmill.runtime import clear_scratch
from castmill.session import build_session
from castmill.sources.files import read_whole_files
from castmill.sources.inputs import Inputs
from castmill.sources.jdbc import Database
from castmill.sources.service import (
    FIRST_PAGE,
    SERVICE_URL,
    HttpService,
    build_endpoint_requests,
)
from castmill.sources.warehouse import Warehouse

_TABLES = [
    table for entity in ENTITIES for table in (entity.bronze, *entity.silver_tables)
]
_LAYER_BY_NAME = {item.name: item.layer for item in (*_TABLES, *GOLD_VIEWS)}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code. Clear scratch data if the session is created here."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        for name, plan in PLANS.items():
            print(f"{name}: {inspect.getdoc(plan).splitlines()[0]}")
        return 0
    if (
        options.command == "run"
        and options.state
        and not options.plan.startswith("stream_")
    ):
        parser.error("--state applies to streaming plans only")
    if options.command == "gate" and not options.schema:
        if not options.warehouse or options.table not in _LAYER_BY_NAME:
            parser.error(
                "name one of a --warehouse's tables or views, or give its --schema"
            )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("castmill").setLevel(logging.INFO)
    if spark:
        return options.handler(spark, options)
    spark = build_session(options.master)
    try:
        return options.handler(spark, options)
    finally:
        clear_scratch(spark)


def refresh(spark: SparkSession, options: Namespace) -> int:
    """Rebuild the warehouse; fail unless every table and view is refreshed successfully."""
    entities = _select_entities(options)
    job = Refresh(
        _create_warehouse(spark, options),
        entities,
        resume=options.resume,
        strict=options.strict,
        skip_staging=options.skip_staging,
    )
    http_service = HttpService(options.connections)
    if options.json_files:
        outcomes = job.rebuild(read_whole_files(spark, options.json_files, ".json"))
    elif options.landed:
        outcomes = job.rebuild(job.warehouse.landing.read())
    elif options.service_url:
        entity_names = [entity.name for entity in entities]
        requests = build_endpoint_requests(spark, options.service_url, entity_names)
        outcomes = job.run(http_service, requests, options.refetch)
    else:
        inputs = Inputs(spark, options.inputs)
        service = http_service if options.live else inputs.service()
        outcomes = job.run(service, inputs.requests(), options.refetch)
    for outcome in outcomes.values():
        _print_status(outcome.object_name, outcome.status, outcome.row_count)
    return 0 if all(outcome.succeeded for outcome in outcomes.values()) else 1


def crawl(spark: SparkSession, options: Namespace) -> int:
    """Follow each entity's pagination links and land the pages; fail if any fetch fails."""
    entity_names = [entity.name for entity in _select_entities(options)]
    start_pages = build_endpoint_requests(
        spark, options.service_url, entity_names, FIRST_PAGE
    )
    http_service = HttpService(options.connections)
    service = (
        Inputs(spark, options.inputs).service() if options.inputs else http_service
    )
    fetch_log = crawling.crawl(_create_warehouse(spark, options), service, start_pages)
    counts = sorted(fetch_log.groupBy("endpoint", "outcome").count().collect())
    for row in counts:
        _print_status(*row)
    return 0 if all(row.outcome == LANDED for row in counts) else 1


def load(spark: SparkSession, options: Namespace) -> int:
    """Recreate the bronze tables from a CSV folder; fail unless all pass the quality gate."""
    results = load_csv_folder(
        _create_warehouse(spark, options), options.csv_files
    ).collect()
    for result in results:
        _print_status(result.table_name, result.verdict, result.total_rows)
        for metric in ("loaded_files", "rejected_files", "rejected_records"):
            _print_status("", metric, result[metric])
    return 0 if all(result.verdict == PASSED for result in results) else 1


def merge(spark: SparkSession, options: Namespace) -> int:
    """Merge incremental updates into the silver tables, regardless of batching or arrival order."""
    inputs = Inputs(spark, options.inputs)
    updates = {entity: inputs.updates(entity) for entity in _select_entities(options)}
    for table, changes in merge_updates(
        _create_warehouse(spark, options), updates
    ).items():
        changes_by_type = changes.groupBy(
            "change_type" if table.is_bridge else "action"
        )
        for change_type, row_count in sorted(changes_by_type.count().collect()):
            _print_status(table.name, change_type, row_count)
    return 0


def gate(spark: SparkSession, options: Namespace) -> int:
    """Run the quality gate on a table or view; fail if it is empty or has duplicate or null keys."""
    if options.warehouse:
        _create_warehouse(spark, options).attach_all()
    schema = options.schema or options.prefix + _LAYER_BY_NAME[options.table]
    [result] = build_catalog_gate_report(
        spark, schema, options.table, options.key or ["id"]
    ).collect()
    _print_status(result.table_name, result.verdict, result.total_rows)
    return 0 if result.verdict == PASSED else 1


def publish(spark: SparkSession, options: Namespace) -> int:
    """Publish each entity's landed pages and their rows as <entity>.json and <entity>.csv."""
    warehouse = _create_warehouse(spark, options)
    for row in publish_entity_files(
        warehouse, warehouse.landing.read(), options.output
    ).collect():
        _print_status(row.path, "published", row.record_count)
    return 0


def path(spark: SparkSession, options: Namespace) -> int:
    """Print the path to the current version of a table or of an entity's staging CSV."""
    print(
        _create_warehouse(spark, options)
        .folder(options.layer, options.name)
        .latest_path()
    )
    return 0


def rejects(spark: SparkSession, options: Namespace) -> int:
    """Count the rejects from each step's latest run, by reason."""
    quarantined = _create_warehouse(spark, options).all_quarantined()
    if quarantined:
        for row in sorted(count_rejects(quarantined).collect()):
            _print_status(*row)
    return 0


def report(spark: SparkSession, options: Namespace) -> int:
    """Run a report over the stored silver tables."""
    _write_or_show(
        SILVER_REPORTS[options.report](Silver(_create_warehouse(spark, options).read)),
        options,
    )
    return 0


def export(spark: SparkSession, options: Namespace) -> int:
    """Export a layer to a relational database over JDBC, replacing tables with the same names."""
    properties = (
        json.loads(options.jdbc_properties.read_text())
        if options.jdbc_properties
        else {}
    )
    database = Database(options.jdbc_url, properties, options.connections)
    tables = _read_layer(
        _create_warehouse(spark, options), options.layer, _select_entities(options)
    )
    for table, df in tables.items():
        _print_status(table.name, "exported", database.write(table, df))
    return 0


def obsolete(spark: SparkSession, options: Namespace) -> int:
    """List the superseded folders, which a retention policy may expire."""
    for folder in _create_warehouse(spark, options).obsolete_paths():
        print(folder)
    return 0


def run(spark: SparkSession, options: Namespace) -> int:
    """Run a plan over a folder of input tables."""
    plan_kwargs = {"state": options.state} if options.state else {}
    _write_or_show(PLANS[options.plan](spark, options.inputs, **plan_kwargs), options)
    return 0


def _create_warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    return Warehouse(spark, options.warehouse, options.prefix)


def _select_entities(options: Namespace) -> list[Entity]:
    return [
        entity
        for entity in ENTITIES
        if not options.entity or entity.name in options.entity
    ]


def _read_layer(
    warehouse: Warehouse, layer: str, entities: Sequence[Entity]
) -> dict[Table, DataFrame]:
    if layer == "gold":
        views = {
            view.name: Silver(warehouse.read).view(view)
            for view in get_views_for_entities(entities)
        }
        return {
            Table.of_types(layer, name, df.dtypes): df for name, df in views.items()
        }
    tables = (
        table for entity in entities for table in (entity.bronze, *entity.silver_tables)
    )
    return {table: warehouse.read(table) for table in tables if table.layer == layer}


def _print_status(name: str, status: str, count: int | None) -> None:
    print(f"{name:<36}{status:<18}{'' if count is None else count}".rstrip())


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(truncate=40)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="castmill")
    parser.add_argument(
        "--master", help="Spark master; by default the one of spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(handler: Callable, *parents: ArgumentParser) -> ArgumentParser:
        doc = handler.__doc__
        command = subparsers.add_parser(
            handler.__name__, parents=parents, help=doc, description=doc
        )
        command.set_defaults(handler=handler)
        return command

    warehouse_args, entity_args, output_args = (
        ArgumentParser(add_help=False) for _ in range(3)
    )
    warehouse_args.add_argument(
        "--warehouse", required=True, help="the warehouse's root folder"
    )
    warehouse_args.add_argument(
        "--prefix", default="", help="put before its catalog databases' names"
    )
    entity_names = [entity.name for entity in ENTITIES]
    entity_args.add_argument(
        "--entity", action="append", choices=entity_names, help="by default all three"
    )
    output_args.add_argument(
        "--output", help="new Parquet folder for the result; else it is shown"
    )

    subparser = add_command(refresh, warehouse_args, entity_args)
    source = subparser.add_mutually_exclusive_group(required=True)
    source.add_argument("--inputs", help="folder with page_requests and api_responses")
    source.add_argument(
        "--service-url", help="fetch one page per entity from this address"
    )
    source.add_argument(
        "--json-files", help="fetch nothing; read <entity>*.json from this folder"
    )
    source.add_argument(
        "--landed", action="store_true", help="fetch nothing; use all landed pages"
    )
    subparser.add_argument(
        "--connections", type=int, default=8, help="most requests at once"
    )
    for flag, help_text in {
        "--live": "send page_requests over HTTP instead of replaying api_responses",
        "--refetch": "fetch pages that have a usable file too",
        "--resume": "go on with the last run",
        "--strict": "refuse a whole table for one failed page or rejected row",
        "--skip-staging": "load bronze straight from the pages, without writing CSV",
    }.items():
        subparser.add_argument(flag, action="store_true", help=help_text)

    subparser = add_command(crawl, warehouse_args, entity_args)
    subparser.add_argument(
        "--service-url", default=SERVICE_URL, help="where the first pages are"
    )
    subparser.add_argument(
        "--inputs", help="replay this folder's api_responses instead of using HTTP"
    )
    subparser.add_argument(
        "--connections", type=int, default=8, help="most requests at once"
    )

    subparser = add_command(load, warehouse_args)
    subparser.add_argument(
        "--csv-files", required=True, help="folder of <entity>*.csv or <entity>/*.csv"
    )

    subparser = add_command(merge, warehouse_args, entity_args)
    subparser.add_argument(
        "--inputs", required=True, help="folder with the <entity>_updates tables"
    )

    subparser = add_command(gate)
    subparser.add_argument("table", help="name of a table or view")
    subparser.add_argument(
        "--schema", help="its schema; by default its layer in the warehouse"
    )
    subparser.add_argument("--key", action="append", help="a key column; by default id")
    subparser.add_argument(
        "--warehouse", help="root of a warehouse that the catalog should know first"
    )
    subparser.add_argument(
        "--prefix", default="", help="put before its catalog databases' names"
    )

    add_command(publish, warehouse_args).add_argument(
        "--output", required=True, help="folder for the files"
    )

    subparser = add_command(path, warehouse_args)
    subparser.add_argument(
        "layer", choices=["staging", "bronze", "silver", "gold", "quarantine"]
    )
    subparser.add_argument("name", help="the table, or in staging the entity")

    add_command(rejects, warehouse_args)

    subparser = add_command(report, warehouse_args, output_args)
    subparser.add_argument(
        "report", choices=SILVER_REPORTS, metavar="report", help="%(choices)s"
    )

    subparser = add_command(export, warehouse_args, entity_args)
    subparser.add_argument(
        "--layer", choices=["bronze", "silver", "gold"], default="silver"
    )
    subparser.add_argument("--jdbc-url", required=True)
    subparser.add_argument(
        "--jdbc-properties", type=Path, help="JSON file with user and password"
    )
    subparser.add_argument(
        "--connections", type=int, default=8, help="most connections at once"
    )

    add_command(obsolete, warehouse_args)

    subparser = add_command(run, output_args)
    subparser.add_argument(
        "plan", choices=PLANS, metavar="plan", help="a name from 'castmill list'"
    )
    subparser.add_argument(
        "--inputs", required=True, help="folder with the input tables"
    )
    subparser.add_argument("--state", help="folder from which a streaming plan resumes")

    subparsers.add_parser("list", help="List the plans.")
    return parser
