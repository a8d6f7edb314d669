"""Daily load: each report page is either loaded into the listing table in full or quarantined."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    inline,
    lit,
    struct,
    transform,
)

from porchlight.functions.dates import utc_date
from porchlight.functions.fields import join_photo_urls
from porchlight.functions.text import strip_quotes
from porchlight.operators.packed_texts import mark_large_column
from porchlight.plans.listings.extract import rename_by_spec
from porchlight.plans.listings.pages import (
    check_pages,
    fail_on_rejected,
    is_rejected,
    rejected_pages,
)
from porchlight.sinks.dated import ingest_append, ingest_overwrite
from porchlight.sinks.folders import set_aside
from porchlight.sinks.named_loads import NamedLoad
from porchlight.site import LAYOUT, URL_SEPARATOR, ReportLayout
from porchlight.workspace import materialize


def add_ingest_date(pages: DataFrame, run_date: date | None = None) -> DataFrame:
    """Add ``ingest_date`` from ``run_date`` or the UTC fetch date, never the clock, so reruns are deterministic."""
    return pages.withColumn(
        "ingest_date", lit(run_date) if run_date else utc_date("fetched_at")
    )


def to_storage_format(values: Column | str) -> Column:
    """Strip quotes from a record's values to match the listing table's storage format."""
    return transform(values, strip_quotes)


def load_rows(
    checked: DataFrame, *origin: str, run_date: date | None = None
) -> DataFrame:
    """Build listing table rows from the loadable pages, with any ``origin`` columns (e.g. ``listing_idx``) first.

    The photo URL list can be very long and every step would copy it, so it is built last, from quote-stripped parts.
    """
    records = add_ingest_date(checked.filter(~is_rejected()), run_date).select(
        "*", inline("records")
    )
    url_parts = [
        strip_quotes(col("photos")[name]).alias(name)
        for name in ("prefix", "suffix", "fallback")
    ]
    storage_cols = [
        to_storage_format("values").alias("values"),
        struct("photos.count", *url_parts).alias("photos"),
    ]
    listings = rename_by_spec(records.select(*origin, "ingest_date", *storage_cols))
    listings = listings.withColumn(
        "image_urls", join_photo_urls(col("photos"), URL_SEPARATOR)
    )
    return mark_large_column(listings.drop("photos"), "image_urls")


def load_pages(
    pages: DataFrame,
    target: str,
    quarantine: str,
    run_date: date | None = None,
    replace_dates: bool = False,
    strict: bool = False,
    layout: ReportLayout = LAYOUT,
    origin: Sequence[str] = (),
) -> None:
    """Append the loadable pages to the listing table at ``target``, and rejected pages to ``quarantine``.

    Rows are not deduplicated, so reloading a batch creates duplicates; ``replace_dates`` instead overwrites the date
    partitions that receive rows. With ``strict``, any rejected page fails the run and nothing is written. The lineage
    columns in ``origin``, such as ``page_id``, are stored with each row.
    """
    checked = check_pages(pages, layout)
    checked = materialize(fail_on_rejected(checked) if strict else checked)
    set_aside(rejected_pages(checked), quarantine)
    # Write the listing table last so that a failed run can be retried without duplicating its rows.
    write = ingest_overwrite if replace_dates else ingest_append
    write(load_rows(checked, *origin, run_date=run_date), target)


def load_pages_atomically(
    pages: DataFrame,
    target: str,
    quarantine: str,
    name: str,
    run_date: date | None = None,
    layout: ReportLayout = LAYOUT,
    replace_dates: bool = False,
) -> None:
    """Like ``load_pages``, but commit all dates atomically and exactly once per load ``name``.

    An interrupted load exposes no rows and does not block other loads. Rerunning it completes it. With
    ``replace_dates``, the existing rows for its dates are removed in the same commit.
    """
    load = NamedLoad(pages.sparkSession, target, name)
    if not load.resume():
        checked = materialize(check_pages(pages, layout))
        NamedLoad(pages.sparkSession, quarantine, name).append(rejected_pages(checked))
        write = load.replace_dates if replace_dates else load.append
        write(load_rows(checked, run_date=run_date))


def control_totals(listings: DataFrame, *keys: str) -> DataFrame:
    """Compute the row count, distinct listing count and price sum per ingest date and any additional ``keys``."""
    return listings.groupBy("ingest_date", *keys).agg(
        count("*").alias("n_rows"),
        count_distinct("ml_num").alias("n_listings"),
        F.sum("last_price").alias("price_sum"),
    )


def reload_totals(listings: DataFrame, batch: DataFrame) -> DataFrame:
    """Compute control totals per date and county after a reload; ``replaced`` flags the dates present in ``batch``."""
    batch_dates = batch.select("ingest_date", lit(True).alias("replaced")).distinct()
    return (
        control_totals(listings, "county")
        .join(batch_dates, "ingest_date", "left")
        .fillna(False, "replaced")
    )
