"""Queries that load pages from a data directory into new tables under the shared directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from porchlight.plans.ingest import current, end_to_end, load, portal, replay
from porchlight.plans.listings.extract import pack_cell_fields
from porchlight.plans.listings.pages import check_pages
from porchlight.sinks.folders import read_committed_rows
from porchlight.sinks.keyed import KeyedTable
from porchlight.sources.tables import (
    LISTING_HISTORY,
    MAILBOX_PAGES,
    PORTAL_PAGES,
    RAW_MESSAGES,
    REPORT_PAGES,
)
from porchlight.workspace import new_temp_path


def listing_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all report pages and return the resulting listing table."""
    folder = new_temp_path(spark, "ingest")
    load.load_pages(
        REPORT_PAGES.load(spark, data_dir), f"{folder}/listings", f"{folder}/quarantine"
    )
    return pack_cell_fields(
        read_committed_rows(spark, f"{folder}/listings", LISTING_HISTORY.schema)
    )


def listing_current_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the listing history and then the report pages, and return the current row for each listing."""
    table = KeyedTable(spark, new_temp_path(spark, "current"), "ml_num")
    current.upsert_listings(LISTING_HISTORY.load(spark, data_dir), table)
    current.upsert_listings(
        load.load_rows(check_pages(REPORT_PAGES.load(spark, data_dir))), table
    )
    return pack_cell_fields(table.read())


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the rejected reports and return the recovery status of each entry."""
    folder = new_temp_path(spark, "replay")
    entries = replay.replay_rejected(
        REPORT_PAGES.load(spark, data_dir), f"{folder}/listings", f"{folder}/quarantine"
    )
    status_cols = ["used_offset", "n_unreadable", "recovered"]
    return entries.select(
        "page_id",
        "listing_idx",
        *status_cols,
        "ml_num",
        "last_price",
        "bedrooms",
        "heating",
    )


def portal_report_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the link to the printable report on each portal page."""
    return portal.extract_report_links(PORTAL_PAGES.load(spark, data_dir))


def portal_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each run's report and return the run outcomes."""
    folder = new_temp_path(spark, "runs")
    portal_pages = PORTAL_PAGES.load(spark, data_dir)
    report_pages = REPORT_PAGES.load(spark, data_dir)
    return portal.load_runs(
        portal_pages, report_pages, f"{folder}/listings", f"{folder}/log"
    )


def mail_to_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline and return each loaded listing with the key of its source message."""
    folder = new_temp_path(spark, "traced")
    sources = (
        table.load(spark, data_dir)
        for table in (MAILBOX_PAGES, RAW_MESSAGES, PORTAL_PAGES)
    )
    runs = end_to_end.match_runs_to_messages(*sources)
    end_to_end.load_matched_runs(
        runs,
        REPORT_PAGES.load(spark, data_dir),
        f"{folder}/listings",
        f"{folder}/unexplained",
    )
    return read_committed_rows(
        spark, f"{folder}/listings", end_to_end.LINEAGE_SCHEMA
    ).select(
        "page_id",
        "listing_idx",
        "run_id",
        "mailbox",
        "id",
        "ingest_date",
        "ml_num",
        "town",
        "last_price",
    )
