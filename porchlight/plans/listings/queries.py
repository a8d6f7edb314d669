"""Extraction and layout queries over the report pages in a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from porchlight.functions.dates import utc_midnight
from porchlight.plans.listings import audits, extract, induction, label_table
from porchlight.plans.listings.label_runs import LabelTable
from porchlight.sources.tables import REPORT_PAGES
from porchlight.workspace import new_temp_path

# The label table's first run loads the pages fetched before this date, and its second run loads the rest.
SECOND_RUN_DATE = date(2024, 5, 10)


def listing_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one typed record per listing, reporting unreadable fields instead of failing the run."""
    listings = extract.extract_listings(
        REPORT_PAGES.load(spark, data_dir), new_temp_path(spark, "quarantine")
    )
    return extract.pack_cell_fields(listings)


def listing_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's id, full text and layout."""
    return extract.entry_overview(REPORT_PAGES.load(spark, data_dir))


def listing_box_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's price, number, address and days on market."""
    return extract.box_fields(REPORT_PAGES.load(spark, data_dir))


def listing_header_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's twelve header fields, matched by label."""
    return extract.extract_header_fields(REPORT_PAGES.load(spark, data_dir))


def listing_cell_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's 46 positional fields."""
    return extract.cell_fields(REPORT_PAGES.load(spark, data_dir))


def listing_photo_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all photo URLs for each listing."""
    return extract.photos(REPORT_PAGES.load(spark, data_dir))


def listing_cell_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all table cells for each listing."""
    return extract.extract_cell_grid(REPORT_PAGES.load(spark, data_dir))


def listing_record_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each listing's two header rows into one record with no fixed set of labels."""
    return extract.extract_header_records(REPORT_PAGES.load(spark, data_dir))


def listing_batch_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the table that combines all days' header labels, and return each label's coverage per day."""
    entries = label_table.labelled_entries(REPORT_PAGES.load(spark, data_dir))
    label_table.write_label_table(entries, new_temp_path(spark, "labels"))
    return label_table.label_coverage(entries)


def label_table_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append two separate runs to a label table, and return every cell with the run that added its column."""
    pages = REPORT_PAGES.load(spark, data_dir)
    path = new_temp_path(spark, "labels")
    in_first_run = col("fetched_at") < utc_midnight(lit(SECOND_RUN_DATE))
    for batch in (pages.filter(in_first_run), pages.filter(~in_first_run)):
        LabelTable(spark, path).append(label_table.labelled_entries(batch))
    return LabelTable(spark, path).cells()


def page_load_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's outcome in a dry run of the load."""
    return audits.dry_run_load(REPORT_PAGES.load(spark, data_dir))


def repeated_report_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate pages saved by reruns on the same day."""
    return audits.find_duplicate_pages(REPORT_PAGES.load(spark, data_dir))


def layout_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings for which the tour keyword heuristic gives the wrong layout offset."""
    return audits.find_offset_mismatches(REPORT_PAGES.load(spark, data_dir))


def header_layout_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the header layouts that the site has served."""
    return audits.summarize_header_layouts(REPORT_PAGES.load(spark, data_dir))


def page_layout_induction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each field's position, inferred from the latest reports, with its configured position."""
    return induction.infer_layout(REPORT_PAGES.load(spark, data_dir))
