"""Writers for date-partitioned tables. Batch and streaming appends share the same layout."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import avg, spark_partition_id

from porchlight import storage
from porchlight.operators.packed_texts import TextPacking
from porchlight.session import temporary_settings
from porchlight.sinks.commits import staging_path
from porchlight.sinks.folders import create_compressed_writer, read_committed_rows

DATE_COLUMN = "ingest_date"

# Below this source size, shuffling is faster than checking whether a shuffle is needed.
_SMALL_SOURCE_BYTES = 16 << 20
# A shuffle is worthwhile if output files would otherwise average fewer rows than this.
_FILE_ROWS = 4_000
# Each task sorts one input split of listing rows in memory. Spark's default 128 MB split needs over a gigabyte.
_SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
_SPLIT_BYTES = "32m"


def ingest_append(rows: DataFrame, path: str, date_column: str = DATE_COLUMN) -> None:
    """Append rows to their date partitions. Not idempotent: appending a batch twice creates duplicates."""
    _create_partitioned_writer(rows, date_column).mode("append").parquet(path)


def ingest_append_once(rows: DataFrame, path: str, checkpoint_dir: str) -> None:
    """Append rows exactly once across interruptions and retries that use the same ``checkpoint_dir``."""
    spark = rows.sparkSession
    if not storage.list_child_names(spark, checkpoint_dir):
        storage.create_marker(spark, f"{checkpoint_dir}/{stage_rows(rows, path)}")
    publish_staged(spark, path, storage.list_child_names(spark, checkpoint_dir)[0])


def ingest_overwrite(
    rows: DataFrame, path: str, date_column: str = DATE_COLUMN
) -> None:
    """Overwrite the date partitions present in ``rows``, leaving other partitions untouched."""
    _create_partitioned_writer(rows, date_column).mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).parquet(path)


def ingest_create(
    rows: DataFrame, path: str, date_column: str = DATE_COLUMN
) -> DataFrame:
    """Write a new table and read it back. Fails if ``path`` exists."""
    _create_partitioned_writer(rows, date_column).parquet(path)
    return read_committed_rows(rows.sparkSession, path, rows.schema)


def ingest_split_by_flag(
    rows: DataFrame,
    flag_column: str,
    flagged_path: str,
    unflagged_path: str,
    gathered: bool = False,
) -> None:
    """Append each row to one of two tables in a single pass, based on the boolean ``flag_column``.

    Both tables must be on the same file system. Set ``gathered`` to skip the shuffle if the rows are already
    partitioned by date.
    """
    staging_dir = staging_path(unflagged_path, uuid.uuid4().hex)
    _create_partitioned_writer(
        rows, DATE_COLUMN, flag_column, gathered=gathered
    ).parquet(staging_dir)
    move_date_partitions(
        rows.sparkSession, f"{staging_dir}/{flag_column}=true", flagged_path
    )
    move_date_partitions(
        rows.sparkSession, f"{staging_dir}/{flag_column}=false", unflagged_path
    )


def stage_rows(rows: DataFrame, path: str, gathered: bool = False) -> str:
    """Write rows to a staging directory hidden from the table's readers, and return the staging ID.

    Large file scans are written without a shuffle, unless that would produce small files.
    """
    spark = rows.sparkSession
    staging_id = uuid.uuid4().hex
    if gathered or not _is_large_scan(rows):
        _create_partitioned_writer(rows, DATE_COLUMN, gathered=gathered).parquet(
            staging_path(path, staging_id)
        )
    else:
        with temporary_settings(
            spark, {_SPLIT_SETTING: spark.conf.get(_SPLIT_SETTING, _SPLIT_BYTES)}
        ):
            _create_partitioned_writer(
                rows, DATE_COLUMN, shuffle=_would_write_small_files(rows)
            ).parquet(staging_path(path, staging_id))
    return staging_id


def publish_staged(spark: SparkSession, path: str, name: str) -> None:
    """Move staged files into the table. A retry moves only the remaining files."""
    move_date_partitions(spark, staging_path(path, name), path)


def move_date_partitions(spark: SparkSession, source: str, target: str) -> None:
    """Move the files in each date partition of ``source`` to the matching partition of ``target``."""
    incoming = set(list_date_partitions(spark, source))
    existing = set(list_date_partitions(spark, target))
    files = [
        f"{partition}/{name}"
        for partition in incoming & existing
        for name in storage.list_child_names(spark, f"{source}/{partition}")
    ]
    storage.move_paths(spark, source, target, sorted([*incoming - existing, *files]))


def list_date_partitions(spark: SparkSession, path: str) -> list[str]:
    """Return a table's partition directory names, oldest first."""
    return [
        name
        for name in storage.list_child_names(spark, path)
        if name.startswith(f"{DATE_COLUMN}=")
    ]


def _would_write_small_files(rows: DataFrame) -> bool:
    """Return whether writing without a shuffle would average too few rows per file. Reads only the date column."""
    row_counts_df = rows.groupBy(spark_partition_id(), DATE_COLUMN).count()
    return (row_counts_df.agg(avg("count")).first()[0] or 0) < _FILE_ROWS


def _is_large_scan(rows: DataFrame) -> bool:
    """Return whether the plan is a large file scan with only projections and filters on top.

    Output from a join, shuffle or parser does not qualify, because inspecting it first would repeat that work.
    """
    plan = rows._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    return (
        plan.nodeName() == "LogicalRelation"
        and plan.stats().sizeInBytes() >= _SMALL_SOURCE_BYTES
    )


def _create_partitioned_writer(
    rows: DataFrame,
    date_column: str,
    *outer_partition_columns: str,
    gathered: bool = False,
    shuffle: bool = True,
) -> DataFrameWriter:
    """Create a date-partitioned writer.

    Rebalancing writes a small partition as one file and splits a large one across as many tasks as needed.
    """
    partition_columns = [*outer_partition_columns, date_column]
    if gathered:
        return create_compressed_writer(rows).partitionBy(partition_columns)
    packing = TextPacking(rows.drop(date_column).schema)
    packed_df = rows.select(date_column, *packing.columns())
    output_df = packed_df.hint("rebalance", date_column) if shuffle else packed_df
    return create_compressed_writer(
        packing.unpack(output_df.sortWithinPartitions(partition_columns))
    ).partitionBy(partition_columns)
