"""Resumable backfill that loads an archive of pages by date."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from porchlight.functions.dates import utc_date, utc_midnight
from porchlight.plans.ingest.load import add_ingest_date, load_rows
from porchlight.plans.listings.pages import check_pages, is_rejected
from porchlight.sinks.dated import ingest_overwrite
from porchlight.sinks.folders import read_committed_rows
from porchlight.site import LAYOUT, ReportLayout
from porchlight.workspace import materialize


class BackfillCheckpoint:
    """Persistent record of completed dates and their page counts."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    def read(self) -> DataFrame:
        return read_committed_rows(
            self._spark,
            self._path,
            "ingest_date date, n_pages bigint, n_rejected bigint",
        )

    def record(self, checked: DataFrame) -> None:
        """Mark the ingest dates of the checked pages as completed."""
        by_date = add_ingest_date(checked).groupBy("ingest_date")
        counts = by_date.agg(
            count("*").alias("n_pages"), count_if(is_rejected()).alias("n_rejected")
        )
        counts.write.mode("append").parquet(self._path)


def backfill(
    pages: DataFrame,
    target: str,
    checkpoint: BackfillCheckpoint,
    first_date: date | None = None,
    last_date: date | None = None,
    dates_per_step: int = 31,
    layout: ReportLayout = LAYOUT,
) -> list[date]:
    """Load and return the dates from ``first_date`` to ``last_date`` that are not yet checkpointed, oldest first.

    Each batch overwrites its date partitions in ``target`` before updating the checkpoint. If a run stops in between,
    the next run retries the batch, which is safe because the overwrite is idempotent.
    """
    in_range = add_ingest_date(pages.filter(_fetched_between(first_date, last_date)))
    pending_df = (
        in_range.select("ingest_date")
        .distinct()
        .join(checkpoint.read(), "ingest_date", "anti")
    )
    pending = sorted(day for (day,) in pending_df.collect())
    for start in range(0, len(pending), dates_per_step):
        checked = materialize(
            check_pages(
                _filter_by_fetch_dates(pages, pending[start : start + dates_per_step]),
                layout,
            )
        )
        ingest_overwrite(load_rows(checked), target)
        checkpoint.record(checked)
    return pending


def reconcile(checkpoint: BackfillCheckpoint, listings: DataFrame) -> DataFrame:
    """Join each completed date's page counts to its row count and price sum in the listing table."""
    totals = listings.groupBy("ingest_date").agg(
        count("*").alias("n_rows"), F.sum("last_price").alias("price_sum")
    )
    return (
        checkpoint.read()
        .join(totals, "ingest_date", "left")
        .fillna(0, ["n_rows", "price_sum"])
    )


def _filter_by_fetch_dates(pages: DataFrame, dates: Sequence[date]) -> DataFrame:
    return pages.filter(
        _fetched_between(min(dates), max(dates)) & utc_date("fetched_at").isin(*dates)
    )


def _fetched_between(first_date: date | None, last_date: date | None) -> Column:
    """Build a range filter directly on ``fetched_at`` so that predicate pushdown can skip row groups."""
    condition = lit(True)
    if first_date:
        condition &= col("fetched_at") >= utc_midnight(lit(first_date))
    if last_date:
        condition &= col("fetched_at") < utc_midnight(
            lit(last_date + timedelta(days=1))
        )
    return condition
