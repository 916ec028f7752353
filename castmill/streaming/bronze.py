"""Streaming ingestion of service responses into an append-only bronze table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from castmill.model import Entity
from castmill.operators.bronze import enforce_schema
from castmill.operators.frames import accepted, filter_rejected
from castmill.operators.pages import flatten, filter_by_entity
from castmill.runtime import persisted
from castmill.sources.incremental import AppendTable
from castmill.streaming.job import StreamJob
from castmill.streaming.ledger import DayLedger


class BronzeStream(StreamJob):
    """Ingests an entity's records, processing each successful response exactly once."""

    def __init__(self, spark: SparkSession, base_dir: str, entity: Entity):
        super().__init__(spark, base_dir)
        self.entity = entity
        id_ddl = "response_id bigint, record_no int"
        self.table = AppendTable(
            spark, self.path("table"), f"{id_ddl}, {entity.bronze.schema}"
        )
        rejects_schema = f"{id_ddl}, body string, reason string"
        self.rejects = AppendTable(spark, self.path("rejects"), rejects_schema)
        self.seen = DayLedger(spark, self.path("seen"), "response_id bigint")

    def writers(self, responses_df: DataFrame) -> dict[str, DataStreamWriter]:
        successful_df = filter_by_entity(responses_df, self.entity).filter(
            "status = 200"
        )
        pages_df = successful_df.select("response_id", "fetched_at", "body")
        return {"table": pages_df.writeStream.foreachBatch(self._apply)}

    def read(self) -> DataFrame:
        return self.table.read()

    def _apply(self, pages_df: DataFrame, batch_id: int) -> None:
        with persisted(pages_df):
            new_pages_df = self.seen.unseen(pages_df)
            records_df = enforce_schema(
                flatten(new_pages_df, self.entity), self.entity.bronze
            )
            with persisted(records_df):
                self.table.append(accepted(records_df), batch_id)
                self.rejects.append(filter_rejected(records_df), batch_id)
            self.seen.note(new_pages_df)
