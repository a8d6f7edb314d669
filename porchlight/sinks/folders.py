"""Helpers for reading and writing plain Parquet directories."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from porchlight import storage
from porchlight.sinks.commits import CommitLog


def create_compressed_writer(rows: DataFrame) -> DataFrameWriter:
    """Create a writer using the session's codec if set, or Zstandard, which suits text better than Spark's default."""
    return rows.write.option(
        "compression",
        rows.sparkSession.conf.get("spark.sql.parquet.compression.codec", "zstd"),
    )


def write_new(rows: DataFrame, path: str) -> DataFrame:
    """Write rows to a new directory and read them back. Fails if ``path`` exists."""
    rows.write.parquet(path)
    return read_committed_rows(rows.sparkSession, path, rows.schema)


def set_aside(rows: DataFrame, path: str) -> None:
    """Append rows to a quarantine or log table. Each task has few rows, so rebalance to avoid small files."""
    rows.hint("rebalance").write.mode("append").parquet(path)


def read_committed_rows(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a table's committed rows with columns in ``schema`` order. The result is empty if nothing was written."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    reader = spark.read.schema(schema)
    table_exists = storage.exists(spark, path)
    df = (
        CommitLog(spark, path).read(lambda: reader.parquet(path))
        if table_exists
        else reader.parquet()
    )
    return df.selectExpr(*schema.fieldNames())
