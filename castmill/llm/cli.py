"""Runs a job over a folder of corpus tables and writes its result as Parquet."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from castmill.llm import queries
from castmill.runtime import scratch_scope
from castmill.session import build_session
from castmill.storage import exists

Job = Callable[[SparkSession, str], DataFrame]

OPERATOR_JOBS = (
    queries.page_texts,
    queries.document_languages,
    queries.quality_verdicts,
    queries.toxicity_scores,
    queries.duplicate_groups,
    queries.benchmark_leaks,
    queries.personal_data,
    queries.conversation_texts,
    queries.packed_pieces,
    queries.document_shards,
)


def main(
    jobs: Sequence[Job] = OPERATOR_JOBS,
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
) -> None:
    """Run the selected job and clean up its temporary files. Fails if the output already exists."""
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    spark = spark or build_session(args.master)
    # Fail fast: Spark would reject the path only after building the models and intermediate tables.
    if exists(spark, args.output):
        parser.error(f"{args.output} exists already")
    with scratch_scope(spark):
        args.job(spark, args.corpus).write.parquet(args.output)


def _build_parser(jobs: Sequence[Job]) -> ArgumentParser:
    parser = ArgumentParser(description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in jobs:
        subparser = subparsers.add_parser(
            job.__name__, help=inspect.getdoc(job).replace("%", "%%")
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--corpus", required=True, help="folder of corpus tables"
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit names one"
        )
    return parser
