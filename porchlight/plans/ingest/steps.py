"""Previews individual load steps over all pages without writing anything."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, map_from_arrays

from porchlight.functions import links, text
from porchlight.functions.arrays import typed_literal
from porchlight.operators.documents import parse_links
from porchlight.plans.ingest import load
from porchlight.plans.listings.extract import explode_records
from porchlight.plans.listings.pages import check_pages
from porchlight.site import FIELD_NAMES, REPORT_ICON_CLASS, REPORT_LINK_TEXT
from porchlight.sources.tables import PORTAL_PAGES, REPORT_PAGES


def link_by_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw ``href`` of each portal page's report link."""
    link = links.link_by_text(col("links"), REPORT_LINK_TEXT)
    return _load_portal_links(spark, data_dir).select(
        "run_id", link["href"].alias("href")
    )


def link_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the element a run would follow on each portal page: the report link, falling back to the printer icon."""
    link = links.link_by_text_or_class(
        col("links"), REPORT_LINK_TEXT, REPORT_ICON_CLASS
    )
    return (
        _load_portal_links(spark, data_dir)
        .withColumn("link", link)
        .select("run_id", "link.*")
    )


def add_ingest_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ingest date that each report page would be assigned."""
    return load.add_ingest_date(
        REPORT_PAGES.load(spark, data_dir).select("page_id", "fetched_at")
    )


def strip_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extracted and stored values of every field that quote stripping changes during a load."""
    records = explode_records(check_pages(REPORT_PAGES.load(spark, data_dir)))
    field_map = map_from_arrays(
        typed_literal(list(FIELD_NAMES), "array<string>"), "values"
    )
    values = records.select(
        "page_id", "listing_idx", explode(field_map).alias("field", "extracted")
    )
    return values.withColumn("stored", text.strip_quotes(col("extracted"))).filter(
        "stored <> extracted"
    )


def _load_portal_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_links(PORTAL_PAGES.load(spark, data_dir).select("run_id", "html"))
