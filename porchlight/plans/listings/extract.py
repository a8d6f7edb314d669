"""Extracts listing records and their parts as rows. Each page is parsed once in its input partition, with no shuffle."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    arrays_zip,
    coalesce,
    col,
    create_map,
    explode,
    inline,
    lit,
    map_from_entries,
    posexplode,
    struct,
    transform,
)

from porchlight.functions.fields import (
    has_photo_list,
    merge_disjoint_maps,
    photo_url,
    common_keys,
)
from porchlight.functions.text import squeeze_ws
from porchlight.operators.columns import array_to_select_exprs, with_computed
from porchlight.operators.ranges import explode_range
from porchlight.plans.listings import record
from porchlight.plans.listings.pages import (
    check_pages,
    fail_on_rejected,
    listing_explode,
    rejected_pages,
)
from porchlight.session import run_concurrently
from porchlight.sinks.folders import set_aside
from porchlight.site import (
    BOX_NAMES,
    CELL_NAMES,
    FIELD_NAMES,
    HEADER_NAMES,
    INTEGER_NAMES,
    LAYOUT,
    ReportLayout,
)
from porchlight.workspace import materialize

ENTRY_KEY = ("page_id", "listing_idx")


def explode_records(checked: DataFrame) -> DataFrame:
    """Explode checked pages into one row per record, with ``listing_idx`` and ``values`` (image URLs expanded)."""
    records = checked.select("*", inline("records"))
    expanded_values = record.expand_image_urls(
        col("values"), col("photos"), checked.sparkSession
    )
    return records.withColumn("values", expanded_values).drop("records", "photos")


def rename_by_spec(records: DataFrame) -> DataFrame:
    """Replace the ``values`` array with the listing table's 70 named and typed columns."""
    exprs = array_to_select_exprs("values", FIELD_NAMES, INTEGER_NAMES)
    return records.selectExpr(
        *(
            expr
            for name in records.columns
            for expr in (exprs if name == "values" else [name])
        )
    )


def pack_cell_fields(listings: DataFrame) -> DataFrame:
    """Replace the 46 cell columns with a single ``cell_fields`` array for a narrower, more readable view."""
    packed = {CELL_NAMES[0]: f"array({', '.join(CELL_NAMES)}) AS cell_fields"}
    return listings.selectExpr(
        *(
            packed.get(name, name)
            for name in listings.columns
            if name not in CELL_NAMES[1:]
        )
    )


def extract_listings(
    pages: DataFrame,
    quarantine: str | None = None,
    strict: bool = False,
    layout: ReportLayout = LAYOUT,
) -> DataFrame:
    """Extract one typed 70-field record per entry. Unreadable fields are null and listed in ``parse_errors``.

    Non-report pages are appended to ``<quarantine>/pages``, and records with errors are copied to
    ``<quarantine>/entries``. With ``strict``, a wrong title, a numbering gap or an invalid field fails the run.
    """
    checked = check_pages(pages, layout)
    if strict:
        checked = fail_on_rejected(checked, "no_entries")
    if quarantine or strict:
        checked = materialize(checked)
    records = explode_records(checked.select("page_id", "records"))
    listings = rename_by_spec(
        records.withColumn("parse_errors", record.unreadable_field_names(col("values")))
    )
    if quarantine:
        run_concurrently(
            pages.sparkSession,
            partial(
                set_aside,
                rejected_pages(checked.filter(~col("is_report"))),
                f"{quarantine}/pages",
            ),
            partial(
                set_aside,
                listings.filter(array_size("parse_errors") > 0),
                f"{quarantine}/entries",
            ),
        )
    return listings


def entry_overview(pages: DataFrame, layout: ReportLayout = LAYOUT) -> DataFrame:
    """Return each entry's id, first image, searchable text and layout."""
    return listing_explode(pages, ["lead_text"], layout).select(
        *ENTRY_KEY,
        "entry.listing_id",
        array_size("entry.tables").alias("n_tables"),
        "entry.first_img",
        squeeze_ws(col("entry.text")).alias("entry_text"),
        record.has_tour(col("entry"), layout).alias("has_tour"),
        col("offset").alias("layout_offset"),
    )


def box_fields(pages: DataFrame, layout: ReportLayout = LAYOUT) -> DataFrame:
    """Extract price, listing number, address and time on market from each entry's labelled box.

    These fields do not depend on the table offset.
    """
    entries = listing_explode(pages, [], layout).withColumn(
        "box", record.box_values(col("entry"), layout)
    )
    return entries.selectExpr(
        *ENTRY_KEY, *array_to_select_exprs("box", BOX_NAMES, INTEGER_NAMES)
    )


def extract_header_fields(pages: DataFrame, layout: ReportLayout = LAYOUT) -> DataFrame:
    """Extract the twelve fields under each entry's two header rows."""
    values = record.header_values(col("entry"), col("offset"), layout)
    entries = listing_explode(pages, ["text"], layout).withColumn("header", values)
    return entries.selectExpr(
        *ENTRY_KEY, *array_to_select_exprs("header", HEADER_NAMES)
    )


def cell_fields(pages: DataFrame, layout: ReportLayout = LAYOUT) -> DataFrame:
    """Extract the 46 room, building and feature fields of each entry."""
    values = record.cell_values(col("entry"), col("offset"), layout)
    entries = listing_explode(pages, ["first_texts"], layout).withColumn(
        "cells", values
    )
    return entries.selectExpr(*ENTRY_KEY, *array_to_select_exprs("cells", CELL_NAMES))


def photos(pages: DataFrame, layout: ReportLayout = LAYOUT) -> DataFrame:
    """Return one row per photo of each entry; ``fallback`` flags a first image used when the count is unreadable.

    The photo count is not capped. Entries with very large counts are distributed across multiple tasks.
    """
    series = col("photos")
    count = col("photos.count")
    entries = with_computed(
        listing_explode(pages, [], layout),
        "photos",
        record.photo_series(col("entry"), layout),
    )
    with_photos = entries.filter(has_photo_list(series)).select(*ENTRY_KEY, "photos")
    exploded = explode_range(with_photos, coalesce(count, lit(1)), "photo_no")
    url = photo_url(series, col("photo_no")).alias("photo_url")
    return exploded.select(
        *ENTRY_KEY, "photo_no", url, count.isNull().alias("fallback")
    )


def extract_cell_grid(pages: DataFrame, layout: ReportLayout = LAYOUT) -> DataFrame:
    """Return one row per table cell of each entry, so that new fields can be derived without reparsing pages."""
    return (
        listing_explode(pages, ["first_texts", "cell_texts"], layout)
        .select(*ENTRY_KEY, posexplode("entry.tables").alias("table_idx", "table"))
        .select(*ENTRY_KEY, "table_idx", "table.*")
        .select(
            "*",
            posexplode(arrays_zip("first_texts", "cell_texts")).alias(
                "cell_idx", "cell"
            ),
        )
        .select(
            *ENTRY_KEY,
            "table_idx",
            "cell_idx",
            col("cell.first_texts").alias("first_text"),
            col("cell.cell_texts").alias("cell_text"),
        )
    )


def extract_header_records(
    pages: DataFrame, layout: ReportLayout = LAYOUT
) -> DataFrame:
    """Extract each entry's header label-value pairs, including unknown labels.

    If any label appears in both header rows, the entry yields only the conflicting labels, with null values and
    ``clash`` set to true.
    """
    empty_map = create_map().cast("map<string,string>")
    entry, offset = col("entry"), col("offset")
    maps = [
        coalesce(record.header_map(entry, offset, row), empty_map)
        for row in layout.header_rows
    ]
    first, second = col("maps")[0], col("maps")[1]
    conflicts = map_from_entries(
        transform(
            common_keys(first, second),
            lambda label: struct(label, lit(None).cast("string")),
        )
    )
    return (
        with_computed(listing_explode(pages, ["text"], layout), "maps", array(*maps))
        .select(
            *ENTRY_KEY,
            explode(coalesce(merge_disjoint_maps(first, second), conflicts)).alias(
                "label", "value"
            ),
        )
        .withColumn("clash", col("value").isNull())
    )
