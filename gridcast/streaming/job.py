"""Base class for the streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gridcast.sources.keyed_table import KeyedTable


class StreamJob(ABC):
    """A streaming job that stores its checkpoints and tables under one directory.

    Each micro-batch uses its batch ID as the table version and reads the snapshots preceding that
    version. Replays are therefore idempotent: a batch that Spark retries after a restart completes
    any missing commits and skips the rest.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def apply_batch(self, batch_df: DataFrame, version: int) -> None:
        """Commit one micro-batch from :meth:`prepare`; ``version`` is Spark's batch ID."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result as of the last committed batch."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint name."""
        writer = self.prepare(stream).writeStream.outputMode("update")
        return {"main": writer.foreachBatch(self.apply_batch)}

    def start(self, stream: DataFrame, **trigger) -> list[StreamingQuery]:
        """Start or resume the job, passing ``trigger`` to ``DataStreamWriter.trigger``."""
        return [
            writer.option("checkpointLocation", f"{self.folder}/checkpoints/{name}")
            .trigger(**(trigger or {"processingTime": "1 minute"}))
            .start()
            for name, writer in self.writers(stream).items()
        ]

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all data that arrived since the last run, then stop and return the result."""
        queries = self.start(stream, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self.result()

    def table(
        self, name: str, schema: str, keys: Sequence[str], time: str | None = "ts"
    ) -> KeyedTable:
        """Return a keyed table stored under the job's directory."""
        return KeyedTable(self.spark, f"{self.folder}/{name}", schema, keys, time)
