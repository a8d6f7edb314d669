"""Dashboard queries over the listing history table in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from porchlight.plans.ingest.load import load_rows
from porchlight.plans.listings.pages import check_pages
from porchlight.plans.market import (
    comparisons,
    price_index,
    relistings,
    sketches,
    summaries,
    supply,
)
from porchlight.sinks.dated import ingest_create
from porchlight.sinks.folders import write_new
from porchlight.sinks.snapshot import SnapshotTable
from porchlight.sources.tables import LISTING_HISTORY, REPORT_PAGES
from porchlight.workspace import new_temp_path


def market_summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily summary, then refresh it incrementally after ingesting the report pages."""
    temp_dir = new_temp_path(spark, "summary")
    summary_table = SnapshotTable(spark, f"{temp_dir}/daily")
    history = LISTING_HISTORY.load(spark, data_dir)
    summaries.refresh_summary(summary_table, history)
    new_rows = ingest_create(
        load_rows(check_pages(REPORT_PAGES.load(spark, data_dir))), f"{temp_dir}/loaded"
    )
    summaries.refresh_summary(summary_table, history.unionByName(new_rows), new_rows)
    return summary_table.read()


def market_weekly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly listing counts and medians per town."""
    return summaries.weekly_summary(LISTING_HISTORY.load(spark, data_dir))


def market_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up listing counts and prices by county, town and style."""
    return summaries.rollup_summary(LISTING_HISTORY.load(spark, data_dir))


def days_on_market_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise listings by county and days-on-market band."""
    return summaries.age_bands(LISTING_HISTORY.load(spark, data_dir))


def building_cost_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median asking price and monthly cost per building."""
    return summaries.building_costs(LISTING_HISTORY.load(spark, data_dir))


def feature_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price-per-square-foot premium for each feature value."""
    return summaries.feature_premiums(LISTING_HISTORY.load(spark, data_dir))


def market_weekly_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, delisted and active listings per county and week."""
    return supply.weekly_flow(LISTING_HISTORY.load(spark, data_dir))


def market_snapshot_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a snapshot of active listings as of each month end."""
    return supply.month_end_snapshots(LISTING_HISTORY.load(spark, data_dir))


def time_on_market_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time-on-market survival curve for each county."""
    return supply.survival_curves(LISTING_HISTORY.load(spark, data_dir))


def top_price_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest price cuts per town."""
    return comparisons.deepest_cuts(LISTING_HISTORY.load(spark, data_dir))


def comparable_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five closest comparables for each listing."""
    return comparisons.find_comparables(LISTING_HISTORY.load(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings that are price outliers within their town."""
    return comparisons.find_price_outliers(LISTING_HISTORY.load(spark, data_dir))


def property_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a shared property ID to listings of the same property."""
    return relistings.resolve_properties(LISTING_HISTORY.load(spark, data_dir))


def near_duplicate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of listings with near-duplicate descriptions."""
    return relistings.find_near_duplicates(LISTING_HISTORY.load(spark, data_dir))


def asking_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly asking price index per county."""
    return price_index.weekly_index(LISTING_HISTORY.load(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate price percentiles per town and month."""
    return sketches.price_bands(LISTING_HISTORY.load(spark, data_dir))


def approx_distinct_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct listing counts per county and month from stored daily sketches."""
    sketch_df = write_new(
        sketches.daily_sketches(LISTING_HISTORY.load(spark, data_dir)),
        new_temp_path(spark, "sketches"),
    )
    return sketches.distinct_listings(sketch_df)
