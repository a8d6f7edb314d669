"""Readers for directories of saved pages, scan results and exported mail. Each file becomes one row."""

from __future__ import annotations

import math
import re
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    make_valid_utf8,
    regexp_extract,
    spark_partition_id,
    try_url_decode,
)

from porchlight.functions.json_objects import parse_object
from porchlight.functions.text import substitute
from porchlight.operators.columns import with_computed
from porchlight.operators.joins import join_lookup

RESULT_FILE_SCHEMA = (
    "scan_id bigint, mailbox string, page_token string, response string"
)
_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"

# Spark packs at most 32 small files into a split, too little work to offset the startup cost of a Python task.
_SPLITS_PER_TASK = 32
_TASK_BYTES = 128 << 20


def read_page_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``<fetch date>/<page id>.html`` files as ``path``, ``page_id``, ``fetch_date``, ``n_bytes`` and ``html``."""
    return _files_to_pages(_read_whole_files(spark, folder, ".html"))


def stream_page_files(
    spark: SparkSession, folder: str, batch_files: int = 200_000
) -> DataFrame:
    """Streaming version of ``read_page_files``. Picks up new folders and reads up to ``batch_files`` files per batch.

    Each file is read once, on discovery, so it must be written under a temporary name and then renamed. Files are read
    regardless of age; by default, Spark would ignore those more than a week older than the newest.
    """
    options = {
        "recursiveFileLookup": True,
        "pathGlobFilter": "*.html",
        "maxFileAge": "100000d",
    }
    files = spark.readStream.load(
        folder, "binaryFile", _FILE_SCHEMA, maxFilesPerTrigger=batch_files, **options
    )
    return _files_to_pages(_with_name_columns(files, ".html"))


def read_url_index(
    spark: SparkSession, path: str, page_ids: DataFrame | None = None
) -> DataFrame:
    """Read a JSON Lines index of ``page_id`` and ``url``, deduplicated by page and optionally filtered to ``page_ids``.

    A malformed line fails the job.
    """
    url_index = spark.read.json(path, "page_id bigint, url string", mode="FAILFAST")
    filtered_index = (
        url_index
        if page_ids is None
        else join_lookup(url_index, page_ids, ["page_id"], "semi")
    )
    return filtered_index.groupBy("page_id").agg(F.min("url").alias("url"))


def read_result_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``.json`` files that each hold one result page of a mailbox scan, along with their ``path``.

    If a file is not a single JSON object, every column except ``path`` is null.
    """
    page = parse_object(
        make_valid_utf8(col("content").cast("string")), RESULT_FILE_SCHEMA
    )
    return with_computed(
        _read_whole_files(spark, folder, ".json"), "page", page
    ).select("path", "page.*")


def read_mail_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``<mailbox>/<id>.eml`` files as ``mailbox``, ``id``, ``n_bytes``, ``saved_at`` and the raw ``content``."""
    return _read_whole_files(spark, folder, ".eml").select(
        col("parent").alias("mailbox"),
        col("name").alias("id"),
        "n_bytes",
        "saved_at",
        "content",
    )


def coalesce_file_scan(files: DataFrame) -> DataFrame:
    """Coalesce a scan of many small files into fewer partitions, but no fewer than the number of cores.

    Spark puts the largest files in adjacent splits, so the number of splits per task is chosen such that even the
    largest splits, measured by ``n_bytes``, fit within the per-task byte limit.
    """
    n_cores = files.sparkSession.sparkContext.defaultParallelism
    n_splits = files.rdd.getNumPartitions()
    if n_splits <= n_cores:
        return files
    file_sizes = files.select(spark_partition_id().alias("split"), "n_bytes").coalesce(
        n_cores
    )
    split_sizes = file_sizes.groupBy("split").agg(F.sum("n_bytes").alias("n_bytes"))
    largest_splits = split_sizes.orderBy(desc("n_bytes")).take(_SPLITS_PER_TASK)
    splits_per_task = sum(
        total <= _TASK_BYTES
        for total in accumulate(split.n_bytes for split in largest_splits)
    )
    return files.coalesce(max(n_cores, math.ceil(n_splits / (splits_per_task or 1))))


def estimate_task_count(files: DataFrame) -> int:
    """Estimate the number of tasks needed to bound the ``n_bytes`` per task, with at least one task per core."""
    n_bytes = files.agg(F.sum("n_bytes")).first()[0] or 0
    return max(
        files.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_bytes / _TASK_BYTES),
    )


def _read_whole_files(spark: SparkSession, folder: str, suffix: str) -> DataFrame:
    files = spark.read.load(
        folder, "binaryFile", recursiveFileLookup=True, pathGlobFilter=f"*{suffix}"
    )
    return coalesce_file_scan(_with_name_columns(files, suffix))


def _files_to_pages(files: DataFrame) -> DataFrame:
    return files.select(
        "path",
        col("name").try_cast("bigint").alias("page_id"),
        col("parent").try_cast("date").alias("fetch_date"),
        "n_bytes",
        make_valid_utf8(col("content").cast("string")).alias("html"),
    )


def _with_name_columns(files: DataFrame, suffix: str) -> DataFrame:
    """Extract the file name and parent folder name from each path, decoding any percent-encoding."""

    def extract_path_part(group: int) -> Column:
        part = regexp_extract("path", rf"([^/]*)/([^/]*){re.escape(suffix)}\z", group)
        return coalesce(try_url_decode(substitute(part, "+", "%2B")), part)

    return files.select(
        "path",
        extract_path_part(1).alias("parent"),
        extract_path_part(2).alias("name"),
        col("length").alias("n_bytes"),
        col("modificationTime").alias("saved_at"),
        "content",
    )
