"""Splits saved pages into entries and validates the pages for loading."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    array_size,
    assert_true,
    col,
    exists,
    explode,
    format_string,
    isnull,
    lit,
    transform,
    when,
)

from porchlight.functions.arrays import count_where
from porchlight.functions.text import squeeze_ws
from porchlight.operators.columns import with_computed
from porchlight.operators.documents import FIELD_PARTS, parse_reports
from porchlight.plans.listings import record
from porchlight.site import LAYOUT, ReportLayout

LOADABLE = "loadable"
REJECTED_SCHEMA = "page_id bigint, run_id bigint, fetched_at timestamp, url string, title string, reason string"


def check_title(pages: DataFrame, expected: str, flag_col: str) -> DataFrame:
    """Normalize ``title`` whitespace as a browser does, and add ``flag_col``: whether it equals ``expected``."""
    normalized = pages.withColumn("title", squeeze_ws(col("title")))
    return normalized.withColumn(flag_col, col("title").eqNullSafe(expected))


def may_have_title(html: Column, expected: str) -> Column:
    """Build a JVM-side prefilter on raw HTML for the title ``expected``, with no false negatives.

    A title tag must be followed by that text, ignoring whitespace. The page also passes as soon as the match reaches
    something that requires a parser: an entity in the text, or a quote or bracket in the tag.
    """
    whitespace = r"\p{IsWhite_Space}*+"
    pattern = r"(?:[&<]|\z)"
    for character in reversed(expected.replace(" ", "")):
        pattern = f"(?:&|{re.escape(character)}{whitespace}{pattern})"
    return (
        html.rlike(rf"""<(?i:title)[^<>"']*+(?:[<"']|>{whitespace}{pattern})""")
        if expected
        else lit(True)
    )


def split_pages(
    pages: DataFrame, table_parts: Sequence[str] = (), layout: ReportLayout = LAYOUT
) -> DataFrame:
    """Parse each page, replacing ``html`` with ``title``, ``is_report``, ``entries``, ``n_entries`` and ``over_cap``.

    Only reports have entries. ``over_cap`` flags reports with more listings than ``layout.max_entries``.
    """
    parsed = check_title(
        parse_reports(pages, table_parts, layout), layout.title, "is_report"
    )
    is_report = col("is_report")
    return parsed.withColumns(
        {
            "entries": when(is_report, col("entries")).otherwise(array()),
            "n_entries": when(is_report, array_size("entries")).otherwise(0),
            "over_cap": is_report & array_contains("span_numbers", layout.max_entries),
        }
    ).drop("span_numbers")


def listing_explode(
    pages: DataFrame, table_parts: Sequence[str] = (), layout: ReportLayout = LAYOUT
) -> DataFrame:
    """Return one row per entry with its page's columns, ``listing_idx``, the parsed ``entry`` and its ``offset``.

    Pages that cannot be reports are dropped at the scan, and are never sent to the parser.
    """
    page_columns = [name for name in pages.columns if name != "html"]
    candidates = pages.filter(may_have_title(col("html"), layout.title))
    entries = split_pages(candidates, table_parts, layout).select(
        *page_columns, explode("entries").alias("entry")
    )
    offset = record.guessed_offset(col("entry"), col("url"), layout)
    return with_computed(entries, "offset", offset).withColumn(
        "listing_idx", col("entry.listing_idx")
    )


def check_pages(pages: DataFrame, layout: ReportLayout = LAYOUT) -> DataFrame:
    """Return one row per page with its ``records``, ``n_bad`` and load ``outcome``; see ``validate_pages``."""
    return validate_pages(pages, FIELD_PARTS, layout).drop("entries")


def validate_pages(
    pages: DataFrame, table_parts: Sequence[str], layout: ReportLayout = LAYOUT
) -> DataFrame:
    """Run ``split_pages``, extract the entries into ``records``, and add each page's validation result.

    ``n_bad`` counts the records with an unreadable field. ``outcome`` is the first of ``no_html``, ``wrong_title``,
    ``no_entries``, ``id_gap`` and ``bad_field`` that applies, else ``loadable``. ``rejection`` is why a load skips the
    page: a failing outcome, or ``oversized_photo_list`` if an entry has too many URLs for a row.
    """
    parsed = split_pages(
        pages.withColumn("has_html", col("html").isNotNull()), table_parts, layout
    )
    n_bad = count_where(col("records"), lambda rec: exists(rec["values"], isnull))
    outcome = (
        when(~col("has_html"), "no_html")
        .when(~col("is_report"), "wrong_title")
        .when(col("n_entries") == 0, "no_entries")
        .when(array_max("records.listing_idx") >= col("n_entries"), "id_gap")
        .when(col("n_bad") > 0, "bad_field")
        .otherwise(LOADABLE)
    )
    oversized = exists(
        "records", lambda rec: record.is_oversized(rec["photos"], pages.sparkSession)
    )
    rejection = when(col("outcome") != LOADABLE, col("outcome")).when(
        oversized, "oversized_photo_list"
    )
    extracted = with_computed(parsed, "records", _records(layout)).withColumn(
        "n_bad", n_bad
    )
    return (
        extracted.withColumn("outcome", outcome)
        .withColumn("rejection", rejection)
        .drop("has_html")
    )


def is_rejected() -> Column:
    """Return whether a validated page is excluded from the load."""
    return col("rejection").isNotNull()


def rejected_pages(validated: DataFrame) -> DataFrame:
    """Return the rejected pages with the reason. Their HTML can be looked up in the source by ``page_id``."""
    return validated.filter(is_rejected()).select(
        "page_id",
        "run_id",
        "fetched_at",
        "url",
        "title",
        col("rejection").alias("reason"),
    )


def fail_on_rejected(validated: DataFrame, *allowed_reasons: str) -> DataFrame:
    """Add an assertion that fails the job, with the page id, on the first rejection not in ``allowed_reasons``."""
    message = format_string("page %d is rejected: %s", "page_id", "rejection")
    return validated.filter(
        assert_true(
            ~is_rejected() | col("rejection").isin(*allowed_reasons), message
        ).isNull()
    )


@cache
def _records(layout: ReportLayout) -> Column:
    """Build the ``records`` expression. Cached per layout, because building it takes hundreds of JVM calls."""

    def extract_record(entry: Column) -> Column:
        return record.read_record(
            entry, record.guessed_offset(entry, col("url"), layout), layout
        )

    return transform("entries", extract_record)
