"""Base class for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from castmill.session import configure_session


class StreamJob(ABC):
    """A set of streaming queries that keep a target table up to date.

    The table, rejected records and checkpoints are all stored under ``folder``. A new job on the
    same folder resumes from the last checkpoint without losing or duplicating rows.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure_session(spark)
        self.folder = str(folder).rstrip("/")

    @abstractmethod
    def writers(self, *streams: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the stream writers by checkpoint name. Names must be stable across runs."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current contents of the target table."""

    def start(
        self, *streams: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        """Start the queries with a trigger interval such as ``"5 minutes"``, or ``availableNow``."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return [
            writer.trigger(**trigger).start(
                checkpointLocation=self.path("checkpoints", name)
            )
            for name, writer in self.writers(*streams).items()
        ]

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available data, stop the queries and return the target table."""
        queries = self.start(*streams)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self.read()

    def path(self, *parts: str) -> str:
        return "/".join([self.folder, *parts])
