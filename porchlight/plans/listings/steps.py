"""Individual extraction steps over all report pages, each showing its input alongside its output.

Use them to debug an extracted field value without running a load.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, explode, octet_length, posexplode

from porchlight.functions import fields, text
from porchlight.functions.arrays import typed_literal
from porchlight.operators.documents import parse_titles
from porchlight.plans.listings import extract, pages, record
from porchlight.plans.listings.extract import ENTRY_KEY
from porchlight.site import BOX_FIELDS, CELL_FIELDS, LAYOUT
from porchlight.sources.tables import REPORT_PAGES


def page_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved page's URL, size in bytes and raw title."""
    return parse_titles(
        REPORT_PAGES.load(spark, data_dir).withColumn("n_bytes", octet_length("html"))
    )


def title_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page passes the title check."""
    titles = parse_titles(REPORT_PAGES.load(spark, data_dir).select("page_id", "html"))
    return pages.check_title(titles, LAYOUT.title, "is_report")


def listing_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of listings parsed from each page, and whether the page exceeds the entry limit."""
    return pages.split_pages(REPORT_PAGES.load(spark, data_dir)).select(
        "page_id", "n_entries", "over_cap"
    )


def element_by_attr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values parsed from each entry's photo frame, photo counter, first image and box."""
    element_columns = [
        "entry.listing_id",
        "entry.count_text",
        "entry.first_img",
        "entry.box_text",
    ]
    return _entries(spark, data_dir).select(*ENTRY_KEY, *element_columns)


def element_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full text of every table in each entry."""
    tables = posexplode("entry.tables.text").alias("table_idx", "table_text")
    return _entries(spark, data_dir, "text").select(*ENTRY_KEY, tables)


def layout_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each entry has the tour keywords, and the offset derived from that and its page URL."""
    has_tour = record.has_tour(col("entry"), LAYOUT).alias("has_tour")
    return _entries(spark, data_dir).select(*ENTRY_KEY, "url", has_tour, "offset")


def label_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text after each label in each entry's box."""
    return _box_texts(spark, data_dir, [field.label for field in BOX_FIELDS])


def int_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each days-on-market value as raw text and as a parsed integer."""
    return _box_texts(spark, data_dir, ["DOM"]).withColumn(
        "number", text.int_parse(col("shown"))
    )


def money_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each price before and after removing its dollar sign and commas."""
    prices = _box_texts(
        spark, data_dir, [field.label for field in BOX_FIELDS if field.money]
    )
    return prices.withColumn("cleaned", text.money_clean(col("shown")))


def title_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw county spelling with its entry count and title-cased form."""
    spellings = (
        _box_texts(spark, data_dir, ["County"])
        .groupBy("shown")
        .agg(count("*").alias("n_entries"))
    )
    return spellings.withColumn("cleaned", text.title_case(col("shown")))


def strip_ws(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cell values with leading or trailing whitespace, by field."""
    return (
        _cell_texts(spark, data_dir)
        .withColumn("cleaned", text.strip_ws(col("shown")))
        .filter("cleaned <> shown")
    )


def empty_sentinel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cell values that get the blank placeholder, by field; it is also substituted within longer values."""
    cleaned = text.empty_sentinel(col("shown"))
    return (
        _cell_texts(spark, data_dir)
        .withColumn("cleaned", cleaned)
        .filter("cleaned <> shown")
    )


def row_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label-value pairs in each entry's header rows."""
    header_maps = array(
        *(
            record.header_map(col("entry"), col("offset"), row)
            for row in LAYOUT.header_rows
        )
    )
    rows = _entries(spark, data_dir, "text").select(*ENTRY_KEY, posexplode(header_maps))
    return rows.select(
        *ENTRY_KEY,
        (col("pos") + 1).alias("header_row"),
        explode("col").alias("label", "value"),
    )


def last_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry's photo counter text and the count parsed from its last token."""
    count_text = col("entry.count_text")
    return _entries(spark, data_dir).select(
        *ENTRY_KEY, count_text, fields.photo_count(count_text).alias("n_photos")
    )


def rename_by_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry's record with the listing table's 70 column names."""
    return extract.extract_listings(REPORT_PAGES.load(spark, data_dir))


def _entries(spark: SparkSession, data_dir: str, *table_parts: str) -> DataFrame:
    return pages.listing_explode(REPORT_PAGES.load(spark, data_dir), table_parts)


def _box_texts(spark: SparkSession, data_dir: str, labels: Sequence[str]) -> DataFrame:
    boxes = _entries(spark, data_dir).select(
        *ENTRY_KEY, record.box_lines(col("entry")).alias("box")
    )
    labelled = boxes.withColumn(
        "label", explode(typed_literal(list(labels), "array<string>"))
    )
    return labelled.select(
        *ENTRY_KEY,
        "label",
        fields.extract_labeled_field(col("box"), col("label")).alias("shown"),
    )


def _cell_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    field = col("field")
    raw_value = fields.cell_at(
        col("entry.tables"), col("offset") + field["table"], field["cell"]
    )
    return (
        _entries(spark, data_dir, "first_texts")
        .withColumn("field", explode(record.cell_spec(CELL_FIELDS)))
        .groupBy(field["name"].alias("field"), raw_value.alias("shown"))
        .agg(count("*").alias("n_entries"))
    )
