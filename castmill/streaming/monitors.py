"""Incremental ingestion metrics that are updated as late rows arrive."""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from castmill.functions.dates import hour_start
from castmill.model import ENTITIES
from castmill.operators.frames import with_tags, union_all
from castmill.operators.gates import verdict
from castmill.runtime import materialize, scratch_scope
from castmill.sources.buckets import BUCKETS, BucketedTable
from castmill.sources.incremental import UpsertTable
from castmill.streaming.job import StreamJob
from castmill.streaming.ledger import DayLedger


class _Monitor(StreamJob):
    """Base class that adds each batch's new facts to running totals, counting each fact once.

    Writes are labelled with the batch id so that a replayed batch can skip those already committed.
    """

    fact_key: str
    totals_schema: str
    totals_key: tuple[str, ...]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.ledger = DayLedger(spark, self.path("ledger"), self.fact_key)
        self.table = UpsertTable(
            spark, self.path("table"), self.totals_schema, self.totals_key
        )

    @abstractmethod
    def facts(self, *streams: DataFrame) -> DataFrame:
        """Select the columns that the report needs from the input streams."""

    @abstractmethod
    def count(self, facts_df: DataFrame, label: str) -> None:
        """Aggregate the facts and merge them into the running totals using `add`."""

    def writers(self, *streams: DataFrame) -> dict[str, DataStreamWriter]:
        return {"table": self.facts(*streams).writeStream.foreachBatch(self._apply)}

    def add(self, increments_df: DataFrame, label: str) -> None:
        """Add the increments to the totals by key; ``max_...`` columns take the maximum instead."""
        if self.table.folder.written_by(label):
            return
        key_cols = list(self.totals_key)
        aggs = (
            (F.max if name.startswith("max_") else F.sum)(name).alias(name)
            for name in self.table.columns
            if name not in key_cols
        )
        combined_df = union_all(
            [self.table.read(), with_tags(increments_df, touched=True)]
        )
        totals_df = combined_df.groupBy(*key_cols).agg(
            *aggs, F.bool_or("touched").alias("touched")
        )
        self.table.upsert(totals_df.filter("touched"), label=label)

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            new_facts_df = materialize(self.ledger.unseen(batch_df), reader=self.spark)
            self.count(new_facts_df, f"batch{batch_id}")
            self.ledger.note(new_facts_df)


class DailyGate(_Monitor):
    """Data quality gate per entity and pull date, with a count of rows more than an hour late.

    Takes the character, episode and location update streams, in that order. Daily pull counts per
    id are stored in a bucketed table so that duplicate keys are detected across batches.
    """

    fact_key = "update_id bigint, entity string"
    totals_schema = (
        "entity string, pull_date date, total_rows bigint, duplicate_keys bigint, "
        "null_keys bigint, late_rows bigint"
    )
    totals_key = ("entity", "pull_date")

    def __init__(self, spark: SparkSession, folder: str, num_buckets: int = BUCKETS):
        super().__init__(spark, folder)
        schema = (
            "pull struct<entity: string, pull_date: date, id: string>, copies bigint"
        )
        self.pulls = BucketedTable(
            spark, self.path("pulls"), schema, ["pull"], num_buckets
        )

    def facts(self, *streams: DataFrame) -> DataFrame:
        columns = (
            "update_id",
            "fetched_at",
            "string(id) AS id",
            "received_at > fetched_at + INTERVAL 1 HOUR AS late",
        )
        return union_all(
            with_tags(updates_df.selectExpr(*columns), entity=entity.name)
            for entity, updates_df in zip(ENTITIES, streams, strict=True)
        )

    def count(self, facts_df: DataFrame, label: str) -> None:
        if self.pulls.rows.folder.written_by(label):
            return
        pull_key = F.struct(
            "entity", F.col("fetched_at").cast("date").alias("pull_date"), "id"
        )
        new_counts_df = facts_df.groupBy(pull_key.alias("pull")).agg(
            F.count("*").alias("new"), F.count_if("late").alias("late")
        )
        stored_df = self.pulls.look_up(new_counts_df, "pull").withColumnRenamed(
            "copies", "earlier"
        )
        counts_df = new_counts_df.join(stored_df, "pull", "left").fillna({"earlier": 0})
        increments_df = counts_df.groupBy("pull.entity", "pull.pull_date").agg(
            F.sum("new").alias("total_rows"),
            F.expr("count_if(earlier < 2 AND earlier + new >= 2) AS duplicate_keys"),
            F.expr("sum(if(pull.id IS NULL, new, 0)) AS null_keys"),
            F.sum("late").alias("late_rows"),
        )
        self.add(increments_df, label)
        self.pulls.upsert(
            counts_df.selectExpr("pull", "earlier + new AS copies"), label=label
        )

    def read(self) -> DataFrame:
        return self.table.read().withColumn("verdict", verdict())


class FetchHealth(_Monitor):
    """Error counts and latency per endpoint and hour, computed from the response stream."""

    fact_key = "response_id bigint"
    totals_schema = (
        "endpoint string, hour_start timestamp_ntz, requests bigint, successes bigint, "
        "http_errors bigint, transport_errors bigint, timed bigint, elapsed_ms bigint, "
        "max_elapsed_ms int"
    )
    totals_key = ("endpoint", "hour_start")

    def facts(self, responses_df: DataFrame) -> DataFrame:
        return responses_df.select(
            "response_id", "endpoint", "fetched_at", "status", "elapsed_ms"
        )

    def count(self, facts_df: DataFrame, label: str) -> None:
        status = F.col("status")
        hour = hour_start(F.col("fetched_at"))
        increments_df = facts_df.groupBy("endpoint", hour.alias("hour_start")).agg(
            F.count("*").alias("requests"),
            F.count_if(status == 200).alias("successes"),
            F.count_if(status != 200).alias("http_errors"),
            F.count_if(status.isNull()).alias("transport_errors"),
            F.count("elapsed_ms").alias("timed"),
            F.sum("elapsed_ms").alias("elapsed_ms"),
            F.max("elapsed_ms").alias("max_elapsed_ms"),
        )
        self.add(increments_df, label)

    def read(self) -> DataFrame:
        report_cols = self.table.columns[: self.table.columns.index("timed")]
        mean_latency = F.try_divide("elapsed_ms", "timed").alias("mean_elapsed_ms")
        return self.table.read().select(*report_cols, mean_latency, "max_elapsed_ms")
