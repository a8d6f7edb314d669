"""Ingests saved HTML files into a page table that any load can use as input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, when

from porchlight.functions.dates import utc_midnight
from porchlight.operators.joins import fits_broadcast, estimate_row_bytes
from porchlight.plans.ingest.load import load_pages
from porchlight.plans.listings.extract import ENTRY_KEY
from porchlight.plans.listings.pages import split_pages
from porchlight.session import temporary_settings
from porchlight.sinks.dated import ingest_append, ingest_create
from porchlight.sinks.folders import read_committed_rows, set_aside
from porchlight.site import LAYOUT, ReportLayout
from porchlight.sources.files import (
    read_page_files,
    read_url_index,
    estimate_task_count,
)
from porchlight.sources.tables import REPORT_PAGES

_HAS_VALID_NAME = "page_id IS NOT NULL AND fetch_date IS NOT NULL"


def ingest_page_files(
    spark: SparkSession,
    folder: str,
    target: str,
    url_index: str | None = None,
    layout: ReportLayout = LAYOUT,
) -> DataFrame:
    """Append each file with its title check and entry count to a page table, and return the table."""
    files = _read_saved_pages(spark, folder, url_index, target).withColumn(
        "source", col("html")
    )
    pages = split_pages(files, layout=layout).select(
        *[
            "page_id",
            "fetch_date",
            "n_bytes",
            "title",
            "is_report",
            "n_entries",
            col("source").alias("html"),
        ],
        *["run_id", "fetched_at", "url"],
    )
    ingest_append(pages, target, "fetch_date")
    return read_committed_rows(spark, target, pages.schema)


def load_page_files(
    spark: SparkSession,
    folder: str,
    page_table: str,
    target: str,
    quarantine: str,
    url_index: str | None = None,
    layout: ReportLayout = LAYOUT,
) -> None:
    """Write the files to a new ``page_table``, then load it into the listing table with page and entry lineage."""
    stored_pages = ingest_create(
        _read_saved_pages(spark, folder, url_index, page_table),
        page_table,
        "fetch_date",
    )
    # Spark sizes input splits by on-disk bytes, so one split of highly compressed pages would hold gigabytes of HTML.
    with temporary_settings(
        spark,
        {"spark.sql.files.minPartitionNum": str(estimate_task_count(stored_pages))},
    ):
        load_pages(
            REPORT_PAGES.read(spark, page_table),
            target,
            quarantine,
            layout=layout,
            origin=ENTRY_KEY,
        )


def files_to_pages(files: DataFrame) -> DataFrame:
    """Convert files whose path has a page id and date to pages with no ``url`` and ``fetched_at`` at midnight UTC."""
    pages = files.filter(_HAS_VALID_NAME).drop("path")
    return pages.withColumns(
        {"run_id": lit(None).cast("bigint"), "fetched_at": utc_midnight("fetch_date")}
    )


def misnamed_files(files: DataFrame) -> DataFrame:
    """Return the ``path`` and rejection ``reason`` of each file whose path lacks a page id or date."""
    reason = (
        when(col("page_id").isNull(), "no_page_id").otherwise("no_date").alias("reason")
    )
    return files.filter(f"NOT ({_HAS_VALID_NAME})").select("path", reason)


def _read_saved_pages(
    spark: SparkSession, folder: str, url_index: str | None, page_table: str
) -> DataFrame:
    """Read the files as pages. Misnamed files are skipped and recorded in ``<page_table>_misnamed``."""
    files = read_page_files(spark, folder)
    set_aside(misnamed_files(files), f"{page_table.rstrip('/')}_misnamed")
    if url_index is None:
        return files_to_pages(files).withColumn("url", lit(None).cast("string"))
    return _with_urls(files_to_pages(files), read_url_index(spark, url_index))


def _with_urls(pages: DataFrame, urls: DataFrame) -> DataFrame:
    """Left-join URLs to pages, broadcasting them when they fit to avoid shuffling the HTML.

    Otherwise use a shuffle hash join, which needs no sort, over partitions of bounded size.
    """
    if fits_broadcast(
        pages.sparkSession, urls.agg(F.sum(estimate_row_bytes(urls))).first()[0] or 0
    ):
        return pages.join(broadcast(urls), "page_id", "left")
    n_partitions = estimate_task_count(pages)
    partitioned_urls = urls.repartition(n_partitions, "page_id").hint("shuffle_hash")
    return pages.repartition(n_partitions, "page_id").join(
        partitioned_urls, "page_id", "left"
    )
