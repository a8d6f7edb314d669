"""Audits saved pages for load rejections, duplicates and deviations from the expected layout."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    bool_and,
    col,
    count,
    count_distinct,
    inline,
    lit,
    sha2,
    struct,
)

from porchlight.functions.arrays import typed_literal
from porchlight.functions.dates import utc_date
from porchlight.operators.columns import with_computed
from porchlight.operators.documents import FIELD_PARTS
from porchlight.operators.joins import join_lookup
from porchlight.plans.listings import record
from porchlight.plans.listings.pages import check_pages, listing_explode
from porchlight.site import LAYOUT, HeaderRow, ReportLayout
from porchlight.workspace import materialize


def dry_run_load(pages: DataFrame, layout: ReportLayout = LAYOUT) -> DataFrame:
    """Report whether a load would accept each page and, if not, why."""
    return check_pages(pages, layout).select(
        "page_id", "title", "n_entries", "n_bad", "over_cap", "outcome"
    )


def find_duplicate_pages(pages: DataFrame) -> DataFrame:
    """Find pages with the same HTML as an earlier page from the same day, which would load duplicate rows.

    Digests are shuffled instead of the HTML, and no page is parsed.
    """
    dedup_key = ["fetch_date", "digest"]
    digests = materialize(
        pages.dropna(subset="html").select(
            "page_id",
            "fetched_at",
            utc_date("fetched_at").alias("fetch_date"),
            sha2("html", 256).alias("digest"),
        )
    )
    originals = digests.groupBy(dedup_key).agg(
        F.min(struct("fetched_at", "page_id"))["page_id"].alias("first_page_id"),
        count("*").alias("n_copies"),
    )
    duplicates = join_lookup(
        digests, originals.filter("n_copies > 1"), dedup_key
    ).filter("page_id <> first_page_id")
    return duplicates.select("page_id", "fetch_date", "first_page_id", "n_copies")


def find_offset_mismatches(
    pages: DataFrame, layout: ReportLayout = LAYOUT
) -> DataFrame:
    """Find entries whose table offset differs from the one guessed from tour keywords, and count unreadable fields."""
    entry = col("entry")
    entries = listing_explode(pages, [*FIELD_PARTS, "lead_text"], layout)
    return (
        with_computed(entries, "found_offset", record.found_offset(entry, layout))
        .filter(~col("found_offset").eqNullSafe(col("offset")))
        .select(
            "page_id",
            "listing_idx",
            col("offset").alias("guessed_offset"),
            "found_offset",
            array_size("entry.tables").alias("n_tables"),
            record.count_unreadable(
                record.read_record(entry, col("offset"), layout)["values"]
            ).alias("n_unreadable"),
        )
    )


def summarize_header_layouts(
    pages: DataFrame, layout: ReportLayout = LAYOUT
) -> DataFrame:
    """Summarize each distinct header label sequence: its frequency, date range and whether it matches the layout."""

    def build_header_struct(row_no: int, row: HeaderRow) -> Column:
        return struct(
            lit(row_no).alias("header_row"),
            record.get_table_parts(col("entry"), col("offset") + row.table).alias(
                "pieces"
            ),
            typed_literal(row.labels, "array<string>").alias("known"),
        )

    headers = array(
        *(
            build_header_struct(row_no, row)
            for row_no, row in enumerate(layout.header_rows, start=1)
        )
    )
    return (
        listing_explode(pages, ["text"], layout)
        .select("page_id", utc_date("fetched_at").alias("fetch_date"), inline(headers))
        .filter(col("pieces").isNotNull())
        .groupBy("header_row", array_join("pieces", "|").alias("labels"))
        .agg(
            count("*").alias("n_entries"),
            count_distinct("page_id").alias("n_pages"),
            F.min("fetch_date").alias("first_date"),
            F.max("fetch_date").alias("last_date"),
            bool_and(col("pieces") == col("known")).alias("expected"),
        )
    )
