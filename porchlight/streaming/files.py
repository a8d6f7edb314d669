"""Streaming job that ingests saved HTML files as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from porchlight.operators.joins import join_lookup
from porchlight.plans.ingest.page_files import misnamed_files, files_to_pages
from porchlight.plans.listings.pages import check_pages
from porchlight.site import LAYOUT, ReportLayout
from porchlight.sources.files import coalesce_file_scan, read_url_index
from porchlight.streaming.pages import ListingIngest
from porchlight.workspace import materialize


class PageFileIngest(ListingIngest):
    """Appends the listings in each file from ``stream_page_files`` to a listing table exactly once.

    Rejected pages go to ``quarantine``, and files whose path has no valid page ID or date go to ``misnamed``. The
    ``url_index`` is reloaded for each batch, so a URL only needs to be indexed before its page is saved. The index is
    filtered to the batch's pages before it is broadcast, which avoids shuffling the HTML.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        url_index: str | None = None,
        layout: ReportLayout = LAYOUT,
        table: str | None = None,
    ):
        super().__init__(spark, folder, layout, table)
        self._url_index = url_index
        self.misnamed = self._table("misnamed", "path string, reason string")

    def plan(self, files: DataFrame) -> DataFrame:
        return files

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        files = coalesce_file_scan(materialize(batch_df))
        super().store(
            check_pages(self._with_urls(files_to_pages(files)), self._layout), batch_id
        )
        self.misnamed.write(misnamed_files(files), batch_id)

    def _with_urls(self, pages: DataFrame) -> DataFrame:
        if self._url_index is None:
            return pages.withColumn("url", lit(None).cast("string"))
        urls = read_url_index(
            pages.sparkSession, self._url_index, pages.select("page_id")
        )
        return join_lookup(pages, urls, ["page_id"], "left")
