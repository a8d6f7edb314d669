"""Base class and shared configuration for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from porchlight.session import temporary_settings
from porchlight.sinks.batches import BatchTable, UpsertTable

# State never expires, so keep it on disk in RocksDB. Changelog checkpointing uploads only each batch's changes.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming job that stores its output tables and checkpoint in one folder and resumes from it on restart."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._checkpoint = f"{folder}/checkpoint"
        self._update_tables = []

    @abstractmethod
    def plan(self, *sources: DataFrame) -> DataFrame:
        """Build the streaming DataFrame of rows or updated aggregates to write."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Implementations must be idempotent; an exception fails the query."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def start(self, *sources: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every``. If omitted, process all available data and stop."""
        writer = (
            self.plan(*sources)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.store)
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        with temporary_settings(self._spark, _STATE_STORE_CONFIG):
            return writer.option("checkpointLocation", self._checkpoint).start()

    def catch_up(self, *sources: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(*sources).awaitTermination()
        return self.result()

    def fold(self) -> None:
        """Compact the upsert tables, making ``result`` cheaper to read without changing its rows."""
        for table in self._update_tables:
            table.fold()

    def _table(self, name: str, schema: str) -> BatchTable:
        return BatchTable(self._spark, f"{self._folder}/{name}", schema)

    def _update_table(
        self, name: str, schema: str, key: str, precedence: Column | None = None
    ) -> UpsertTable:
        self._update_tables.append(
            UpsertTable(self._spark, f"{self._folder}/{name}", schema, key, precedence)
        )
        return self._update_tables[-1]
