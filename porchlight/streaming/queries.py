"""Queries that run each streaming job over all available data, writing to a new path under the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from porchlight.plans.listings.extract import pack_cell_fields
from porchlight.sources.tables import (
    LISTING_HISTORY,
    PORTAL_PAGES,
    RAW_MESSAGES,
    REPORT_PAGES,
    Table,
)
from porchlight.streaming.job import StreamJob
from porchlight.streaming.mail import LoginLinks
from porchlight.streaming.pages import (
    ListingIngest,
    NewListings,
    PageHealth,
    RunCompletion,
)
from porchlight.streaming.prices import PriceAlerts
from porchlight.workspace import new_temp_path


def listing_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the report page stream and return the resulting listing table."""
    job = ListingIngest(spark, new_temp_path(spark, "ingest"))
    return pack_cell_fields(_run_catch_up(spark, data_dir, job, REPORT_PAGES))


def page_health_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pages and parse failures per six-hour window."""
    return _run_catch_up(
        spark, data_dir, PageHealth(spark, new_temp_path(spark, "health")), REPORT_PAGES
    )


def new_listing_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest record of each listing that is not in the history table."""
    job = NewListings(
        spark,
        new_temp_path(spark, "new-listings"),
        LISTING_HISTORY.load(spark, data_dir),
    )
    return _run_catch_up(spark, data_dir, job, REPORT_PAGES)


def run_completion_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each run's report was fetched within the timeout."""
    return _run_catch_up(
        spark,
        data_dir,
        RunCompletion(spark, new_temp_path(spark, "runs")),
        PORTAL_PAGES,
        REPORT_PAGES,
    )


def login_links_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the agent's login links, deduplicated by message."""
    return _run_catch_up(
        spark, data_dir, LoginLinks(spark, new_temp_path(spark, "logins")), RAW_MESSAGES
    )


def price_change_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each price decrease or increase."""
    return _run_catch_up(
        spark,
        data_dir,
        PriceAlerts(spark, new_temp_path(spark, "alerts")),
        LISTING_HISTORY,
    )


def _run_catch_up(
    spark: SparkSession, data_dir: str, job: StreamJob, *tables: Table
) -> DataFrame:
    return job.catch_up(
        *(table.stream(spark, table.path(data_dir)) for table in tables)
    )
