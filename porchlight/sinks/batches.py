"""Streaming sink tables, written one micro-batch at a time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by, struct

from porchlight.sinks.folders import read_committed_rows
from porchlight.sinks.snapshot import SnapshotTable


class BatchTable:
    """A table partitioned by ``batch_id``.

    After a failure, Spark replays the micro-batch with the same ID. The replay overwrites that ID's partition, so
    writes are idempotent and every batch is stored exactly once.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._path = path
        self._schema = schema

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch to its partition."""
        (
            df.hint("rebalance")
            .withColumn("batch_id", lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(self._path)
        )

    def read(self) -> DataFrame:
        """Return the current contents of the table."""
        return self._with_batch_ids().drop("batch_id")

    def _with_batch_ids(self) -> DataFrame:
        return read_committed_rows(
            self._spark, self._path, f"{self._schema}, batch_id bigint"
        )


class UpsertTable(BatchTable):
    """A merge-on-read table with one row per ``key``, where each batch writes only new or changed rows.

    Reads return the row with the lowest ``precedence`` value per key, by default the one from the latest batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: str,
        precedence: Column | None = None,
    ):
        super().__init__(spark, path, schema)
        self._key = key
        self._precedence = -col("batch_id") if precedence is None else precedence
        self._folded = SnapshotTable(spark, f"{path}/_folded")

    def fold(self) -> None:
        """Compact existing batches into a snapshot so readers can skip them. Safe while the stream is running."""
        self._folded.replace(self._with_batch_ids())

    def _with_batch_ids(self) -> DataFrame:
        df = super()._with_batch_ids()
        if self._folded.exists():
            snapshot = self._folded.read()
            # Re-read the last compacted batch, which may have been only partially written during compaction.
            df = snapshot.union(
                df.filter(
                    col("batch_id") >= (snapshot.agg(F.max("batch_id")).first()[0] or 0)
                )
            )
        return (
            df.groupBy(self._key)
            .agg(min_by(struct("*"), self._precedence).alias("row"))
            .select("row.*")
        )
