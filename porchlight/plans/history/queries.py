"""Maintenance and audit queries over the listing table in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from porchlight.plans.history import (
    anomalies,
    changes,
    cleanup,
    photos,
    quality,
    shift_repair,
)
from porchlight.plans.ingest.load import load_rows
from porchlight.plans.listings.extract import pack_cell_fields
from porchlight.plans.listings.pages import check_pages
from porchlight.sinks.dated import ingest_create
from porchlight.sinks.folders import write_new
from porchlight.sources.tables import (
    LISTING_HISTORY,
    REPORT_PAGES,
    REPARTITIONED_HISTORY,
)
from porchlight.workspace import new_temp_path


def history_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a deduplicated copy of the table with one row per listing and day."""
    output_dir = new_temp_path(spark, "dedup")
    deduped_df = cleanup.write_deduplicated(
        REPARTITIONED_HISTORY.load(spark, data_dir),
        f"{output_dir}/kept",
        f"{output_dir}/unnumbered",
    )
    return pack_cell_fields(deduped_df)


def history_typed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a typed copy of the table and return its keys, style, and main numeric and boolean columns."""
    typed_df = ingest_create(
        cleanup.clean_and_cast(REPARTITIONED_HISTORY.load(spark, data_dir)),
        new_temp_path(spark, "typed"),
    )
    room_columns = ["bedrooms", "full_baths", "half_baths"]
    measure_columns = ["year_built", "sqft", *cleanup.AMOUNT_TEXT_COLUMNS]
    return typed_df.select(
        "ingest_date",
        "ml_num",
        "last_price",
        "style",
        *room_columns,
        *measure_columns,
        "for_lease",
        "n_photos",
    )


def history_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count validation failures by date and rule."""
    return quality.validate_table(
        spark, LISTING_HISTORY.path(data_dir), new_temp_path(spark, "quarantine")
    )


def history_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every text field by month."""
    return quality.profile_fields(REPARTITIONED_HISTORY.load(spark, data_dir))


def history_partition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each daily load ran exactly once."""
    return quality.audit_dates(LISTING_HISTORY.load(spark, data_dir))


def history_column_shift_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair rows shifted one column to the left and return them with their log odds and original values."""
    repaired_df = shift_repair.repair_shifts(
        LISTING_HISTORY.load(spark, data_dir)
    ).dropna(subset="shift_evidence")
    return repaired_df.select(
        "ingest_date",
        "ml_num",
        *shift_repair.SHIFTED_COLUMNS,
        "shift_evidence",
        "stored_values",
    )


def price_typo_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mistyped and placeholder prices and suggest a correction for each."""
    return anomalies.detect_price_typos(LISTING_HISTORY.load(spark, data_dir))


def market_age_resets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings whose days on market were reset and report their true age."""
    return anomalies.detect_age_resets(LISTING_HISTORY.load(spark, data_dir))


def listing_price_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a table of each listing's prices with their validity periods."""
    return write_new(
        changes.build_price_versions(LISTING_HISTORY.load(spark, data_dir)),
        new_temp_path(spark, "prices"),
    )


def listing_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each listing's time on the market in one row."""
    return changes.summarize_lifecycles(LISTING_HISTORY.load(spark, data_dir))


def listing_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the field-level changes between consecutive observations of each listing."""
    return changes.detect_field_changes(LISTING_HISTORY.load(spark, data_dir))


def fresh_listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each listing in the saved reports is new or has a lower, higher or unchanged price."""
    incoming_df = load_rows(check_pages(REPORT_PAGES.load(spark, data_dir)))
    return changes.compare_with_stored(
        incoming_df, LISTING_HISTORY.load(spark, data_dir)
    )


def photo_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a manifest of distinct photos to download."""
    return write_new(
        photos.distinct_photos(LISTING_HISTORY.load(spark, data_dir)),
        new_temp_path(spark, "photos"),
    )
