"""Streaming jobs that process incoming report and portal pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    floor,
    struct,
    unix_seconds,
    when,
    window,
)

from porchlight.functions.dates import seconds_between
from porchlight.operators.columns import union_by_name
from porchlight.plans.history.sightings import filter_with_listing_number
from porchlight.plans.ingest.load import load_rows
from porchlight.plans.listings.extract import ENTRY_KEY
from porchlight.plans.listings.pages import (
    LOADABLE,
    REJECTED_SCHEMA,
    check_pages,
    rejected_pages,
)
from porchlight.sinks.dated import ingest_append_once
from porchlight.sinks.folders import read_committed_rows
from porchlight.sinks.keyed import KeyedTable
from porchlight.site import LAYOUT, ReportLayout
from porchlight.sources.tables import SOURCED_LISTINGS_SCHEMA
from porchlight.streaming.job import StreamJob
from porchlight.workspace import materialize

HEALTH_PERIOD = "6 hours"
REPORT_TIMEOUT_SECONDS = 600


class ListingIngest(StreamJob):
    """Appends the rows of each loadable page to a listing table exactly once; rejected pages go to ``quarantine``.

    ``table`` defaults to ``listings`` in the job's folder. Batch loads may append to the same table.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        layout: ReportLayout = LAYOUT,
        table: str | None = None,
    ):
        super().__init__(spark, folder)
        self._layout = layout
        self.table = table or f"{folder}/listings"
        self.quarantine = self._table("quarantine", REJECTED_SCHEMA)

    def plan(self, pages: DataFrame) -> DataFrame:
        return check_pages(pages, self._layout)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        checked_pages = materialize(batch_df)
        # Batch IDs are only unique within a checkpoint, so store their commit receipts in the checkpoint folder.
        ingest_append_once(
            load_rows(checked_pages, *ENTRY_KEY),
            self.table,
            f"{self._checkpoint}/receipts/{batch_id}",
        )
        self.quarantine.write(rejected_pages(checked_pages), batch_id)

    def result(self) -> DataFrame:
        return read_committed_rows(self._spark, self.table, SOURCED_LISTINGS_SCHEMA)


class PageHealth(StreamJob):
    """Writes page and parse failure counts per six-hour window to ``periods``, to detect site changes early."""

    def __init__(self, spark: SparkSession, folder: str, layout: ReportLayout = LAYOUT):
        super().__init__(spark, folder)
        self._layout = layout
        counts_schema = "n_pages bigint, n_reports bigint, n_loadable bigint, n_entries bigint, n_bad bigint"
        self.periods = self._update_table(
            "periods", f"period_start timestamp, {counts_schema}", "period_start"
        )

    def plan(self, pages: DataFrame) -> DataFrame:
        return (
            check_pages(pages, self._layout)
            .groupBy(window("fetched_at", HEALTH_PERIOD)["start"].alias("period_start"))
            .agg(
                count("*").alias("n_pages"),
                count_if("is_report").alias("n_reports"),
                count_if(col("outcome") == LOADABLE).alias("n_loadable"),
                F.sum("n_entries").alias("n_entries"),
                F.sum("n_bad").alias("n_bad"),
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.periods.write(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.periods.read()


class NewListings(StreamJob):
    """Upserts into ``announced`` the earliest record of each listing that is not in ``history``.

    Known listing numbers are snapshotted once, on the first start, and each batch looks up only its own keys. The
    state holds one record per listing; a late-arriving page with an earlier record updates that listing's row.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        history: DataFrame,
        layout: ReportLayout = LAYOUT,
    ):
        super().__init__(spark, folder)
        self._history = history
        self._layout = layout
        self._known = KeyedTable(spark, f"{folder}/known", "ml_num")
        first_seen_schema = "first_seen_at timestamp, page_id bigint, address string, town string, last_price bigint"
        self.announced = self._update_table(
            "announced", f"ml_num string, {first_seen_schema}", "ml_num"
        )

    def plan(self, pages: DataFrame) -> DataFrame:
        if not self._known.exists():
            self._known.merge(
                filter_with_listing_number(self._history).select("ml_num"),
                lambda df: df.distinct(),
            )
        listings = filter_with_listing_number(
            load_rows(check_pages(pages, self._layout), "fetched_at", *ENTRY_KEY)
        )
        record = struct(
            col("fetched_at").alias("first_seen_at"),
            *ENTRY_KEY,
            "address",
            "town",
            "last_price",
        )
        return (
            listings.groupBy("ml_num")
            .agg(F.min(record).alias("first"))
            .select("ml_num", "first.*")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        listings = materialize(batch_df.drop("listing_idx"))
        self.announced.write(
            listings.join(self._known.look_up(listings), "ml_num", "anti"), batch_id
        )

    def result(self) -> DataFrame:
        return self.announced.read()


class RunCompletion(StreamJob):
    """Tracks in ``runs`` whether each run's report was fetched within ten minutes after its portal page.

    A run is written as ``timed_out`` as soon as its portal page arrives, then upserted with each batch's best match;
    the earliest match takes precedence. The stream-stream join has no watermark, since one would delay the latest runs
    and drop late pages. Its state is keyed by run and time bucket, so a batch looks up only candidate matches.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._earliest = struct(col("page_id").isNull(), "wait", "page_id")
        self.runs = self._update_table(
            "runs",
            "run_id bigint, page_id bigint, wait double",
            "run_id",
            self._earliest,
        )

    def plan(self, portal_pages: DataFrame, report_pages: DataFrame) -> DataFrame:
        bucket = floor(unix_seconds("fetched_at") / REPORT_TIMEOUT_SECONDS)
        reports = report_pages.select(
            "run_id", "fetched_at", "page_id", bucket.alias("stretch")
        ).dropna()
        run_starts = portal_pages.select(
            "run_id",
            col("fetched_at").alias("started_at"),
            explode(array(bucket, bucket + 1)).alias("stretch"),
        )
        matches = (
            run_starts.join(reports, ["run_id", "stretch"])
            .select(
                "run_id",
                "page_id",
                seconds_between("started_at", "fetched_at").alias("wait"),
            )
            .filter(col("wait").between(0, REPORT_TIMEOUT_SECONDS))
        )
        return union_by_name(matches, portal_pages.select("run_id"))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        earliest_matches = batch_df.groupBy("run_id").agg(
            F.min(self._earliest).alias("best")
        )
        self.runs.write(
            earliest_matches.select("run_id", "best.page_id", "best.wait"), batch_id
        )

    def result(self) -> DataFrame:
        status = (
            when(col("page_id").isNull(), "timed_out").otherwise("done").alias("status")
        )
        return self.runs.read().select(
            "run_id", "page_id", floor("wait").alias("wait_seconds"), status
        )
