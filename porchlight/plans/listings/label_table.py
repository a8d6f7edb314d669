"""Builds a wide table with one column per header label from daily batches whose labels differ."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    explode,
    inline,
    map_concat,
    map_filter,
    map_keys,
    struct,
)

from porchlight.functions.dates import utc_date
from porchlight.operators.columns import with_computed
from porchlight.operators.documents import FIELD_PARTS
from porchlight.plans.listings import record
from porchlight.plans.listings.pages import LOADABLE, validate_pages
from porchlight.sinks.dated import ingest_create
from porchlight.site import BLANK_PLACEHOLDER, LAYOUT, ReportLayout
from porchlight.workspace import materialize


def labelled_entries(pages: DataFrame, layout: ReportLayout = LAYOUT) -> DataFrame:
    """Materialize the entries of loadable pages with a ``header`` map. Duplicate labels take the second row's value."""
    entry = col("entry")
    first_row = col("maps")[0]
    second_row = col("maps")[1]
    entries = (
        validate_pages(pages, FIELD_PARTS, layout)
        .filter(col("outcome") == LOADABLE)
        .select(
            "page_id",
            "url",
            utc_date("fetched_at").alias("fetch_date"),
            explode("entries").alias("entry"),
        )
    )
    entries = with_computed(
        entries, "offset", record.guessed_offset(entry, col("url"), layout)
    )
    header_maps = array(
        *(record.header_map(entry, col("offset"), row) for row in layout.header_rows)
    )
    header = map_concat(
        map_filter(first_row, lambda label, _: second_row[label].isNull()), second_row
    ).alias("header")
    entries = with_computed(entries, "maps", header_maps)
    return materialize(
        entries.select("fetch_date", "page_id", "entry.listing_idx", header)
    )


def write_label_table(entries: DataFrame, target: str) -> DataFrame:
    """Write labelled entries with one string column per label, and return the table.

    All dates are projected onto the union of their labels at once, which equals a union by name of the daily
    batches without a plan that grows with the number of days. Only the labels are collected, to build the schema.
    """
    columns = label_columns(distinct_labels(entries))
    return ingest_create(
        entries.select("fetch_date", "page_id", "listing_idx", *columns),
        target,
        "fetch_date",
    )


def label_coverage(entries: DataFrame) -> DataFrame:
    """For each date and label, count all entries, those that have the label, and those where it is not blank."""
    counts = (
        entries.select("fetch_date", explode("header").alias("label", "value"))
        .groupBy("fetch_date", "label")
        .agg(
            count("*").alias("n_present"),
            count_if(col("value") != BLANK_PLACEHOLDER).alias("n_filled"),
        )
    )
    daily_totals = (
        entries.groupBy("fetch_date")
        .agg(count("*").alias("n_rows"))
        .select(collect_list(struct("*")))
    )
    label_dates = (
        counts.select("label")
        .distinct()
        .withColumn("days", daily_totals.scalar())
        .select("label", inline("days"))
    )
    return label_dates.join(counts, ["fetch_date", "label"], "left").fillna(0)


def distinct_labels(entries: DataFrame) -> list[str]:
    """Collect the sorted distinct header labels. They define the table's columns, so the driver needs them."""
    return sorted(
        label
        for (label,) in entries.select(explode(map_keys("header"))).distinct().collect()
    )


def label_columns(labels: list[str]) -> list[Column]:
    """Return one column per label holding the entry's header value, or null if the label is absent."""
    return [
        col("header")[label].alias(column_name(label), metadata={"label": label})
        for label in labels
    ]


def column_name(label: str) -> str:
    """Build a deterministic column name. The hash distinguishes labels that differ only in case or punctuation."""
    slug = "_".join(re.findall("[a-z0-9]+", label.lower()))
    return f"h_{slug[:40]}_{hashlib.sha256(label.encode()).hexdigest()[:16]}"
