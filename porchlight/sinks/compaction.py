"""Compacts the small files of a date-partitioned table without changing its data.

Compaction stages new files for a batch of partitions and validates their row counts. It then swaps them in one partition
at a time, each swap being one commit in the table's ``CommitLog``. The next compaction completes any interrupted swaps.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from porchlight import storage
from porchlight.functions.arrays import typed_literal
from porchlight.session import run_concurrently
from porchlight.sinks.commits import CommitLog, staging_path
from porchlight.sinks.dated import DATE_COLUMN, list_date_partitions
from porchlight.sinks.folders import create_compressed_writer

TARGET_FILE_BYTES = 256 << 20
_SWAP = "swap "


@dataclass(frozen=True)
class _DatePartition:
    """A partition's folder, its data file paths relative to the table, and its size-based target file count."""

    folder: str
    files: list[str]
    n_needed: int

    @property
    def iso_date(self) -> str:
        return self.folder.partition("=")[2]


def compact(
    spark: SparkSession,
    table: str,
    file_bytes: int = TARGET_FILE_BYTES,
    first_date: date | None = None,
    last_date: date | None = None,
    dates_per_step: int = 128,
) -> DataFrame:
    """Compact partitions with at least twice their target file count; return each date's file count before and after.

    Concurrent appends are safe, because only the files listed at the start are replaced, and never those of an
    uncommitted load. If a load overwrites a partition, that partition's swap is aborted. Only one compaction may run at
    a time, and it holds the file names of ``dates_per_step`` partitions in memory at once.
    """
    finish_swaps(spark, table)
    first_folder, last_folder = (
        f"{DATE_COLUMN}={day}"
        for day in (first_date or date.min, last_date or date.max)
    )
    file_counts = []
    for folders in batched(
        (
            name
            for name in list_date_partitions(spark, table)
            if first_folder <= name <= last_folder
        ),
        dates_per_step,
    ):
        before = after = _list_date_partitions(spark, table, folders, file_bytes)
        if partitions_to_compact := [
            partition
            for partition in before
            if len(partition.files) >= 2 * partition.n_needed
        ]:
            _begin_swap_commits(spark, table, partitions_to_compact)
            finish_swaps(spark, table)
            after = _list_date_partitions(spark, table, folders, file_bytes)
        file_counts += [
            {
                DATE_COLUMN: old.iso_date,
                "n_files_before": len(old.files),
                "n_files_after": len(new.files),
            }
            for old, new in zip(before, after)
        ]
    report = typed_literal(
        file_counts,
        f"array<struct<{DATE_COLUMN}: date, n_files_before: int, n_files_after: int>>",
    )
    return spark.range(1, numPartitions=1).select(inline(report))


def finish_swaps(spark: SparkSession, table: str) -> None:
    """Complete each pending swap, or abort it if the files it replaces are no longer part of the table."""
    commit_log = CommitLog(spark, table)
    pending_swaps = [
        commit for commit in commit_log.open_changes() if commit.name.startswith(_SWAP)
    ]
    conflicting_files = commit_log.contested_files()
    for swap in sorted(pending_swaps, key=lambda commit: commit.folders):
        commit_log.finish(swap, conflicting_files)


def _begin_swap_commits(
    spark: SparkSession, table: str, days: Sequence[_DatePartition]
) -> None:
    staging_id = uuid.uuid4().hex
    source_paths = [f"{table}/{file}" for partition in days for file in partition.files]
    # Merge schemas to preserve the extra lineage columns that some loads write.
    source_df = spark.read.options(basePath=table, mergeSchema=True).parquet(
        *source_paths
    )
    file_schema = source_df.drop(DATE_COLUMN).schema

    def compact_partition(partition: _DatePartition) -> None:
        partition_df = spark.read.schema(file_schema).parquet(
            *(f"{table}/{file}" for file in partition.files)
        )
        create_compressed_writer(partition_df.coalesce(partition.n_needed)).parquet(
            f"{staging_path(table, staging_id)}/{partition.folder}"
        )

    # Each partition's files contain a single date, so they can be rewritten without a shuffle.
    run_concurrently(
        spark,
        *(partial(compact_partition, partition) for partition in days),
        at_once=spark.sparkContext.defaultParallelism,
    )

    staged_df = spark.read.schema(source_df.schema).parquet(
        staging_path(table, staging_id)
    )
    if mismatched_dates := {
        str(day) for day, _ in _row_counts(source_df) ^ _row_counts(staged_df)
    }:
        raise RuntimeError(
            f"compaction changed the row count of {sorted(mismatched_dates)}; the old files stay"
        )
    for partition in days:
        CommitLog(spark, table).begin(
            f"{_SWAP}{staging_id} {partition.iso_date}",
            staging_id,
            [partition.folder],
            partition.files,
        )


def _list_date_partitions(
    spark: SparkSession, table: str, folders: Sequence[str], file_bytes: int
) -> list[_DatePartition]:
    files_by_folder = {
        folder: storage.list_data_files(spark, f"{table}/{folder}")
        for folder in folders
    }
    # A load begins its commit before moving any files in, so read the commit log after listing the files.
    pending_commits = CommitLog(spark, table).open_changes()
    uncommitted_prefixes = tuple(commit.key for commit in pending_commits)
    files_being_replaced = {
        file for commit in pending_commits for file in commit.replaced
    }
    partitions = []
    for folder, files in files_by_folder.items():
        file_sizes = {
            f"{folder}/{name}": size
            for name, size in files.items()
            if not name.startswith(uncommitted_prefixes)
        }
        file_sizes = {
            file: size
            for file, size in file_sizes.items()
            if file not in files_being_replaced
        }
        partitions.append(
            _DatePartition(
                folder,
                list(file_sizes),
                math.ceil(sum(file_sizes.values()) / file_bytes) or 1,
            )
        )
    return partitions


def _row_counts(df: DataFrame) -> set[tuple[date, int]]:
    return set(map(tuple, df.groupBy(DATE_COLUMN).count().collect()))
