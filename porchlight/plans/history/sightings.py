"""Base views of the listing table shared by most jobs.

The table has one row per observation of a listing by a load, so a listing has many rows, sometimes several per day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, unix_date, upper, when

from porchlight.functions.text import int_parse
from porchlight.operators.first_rows import descending_key, first_row_per_key_pruned

# A listing is considered active for this many days after it was last seen.
GRACE_DAYS = 13


def filter_with_listing_number(history_df: DataFrame) -> DataFrame:
    """Keep rows with a non-empty listing number."""
    return history_df.filter(col("ml_num") != "")


def filter_with_price(history_df: DataFrame) -> DataFrame:
    """Keep rows with a listing number and a positive price."""
    return filter_with_listing_number(history_df).filter(col("last_price") >= 1)


def latest_first() -> list[Column]:
    """Return the sort keys that rank a listing's rows by latest date, then lowest price."""
    return [descending_key(unix_date("ingest_date")), col("last_price")]


def latest_rows(
    history_df: DataFrame, columns: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return ``ml_num`` and ``columns`` from each listing's latest row, plus ``aggregates`` over all its rows."""
    return first_row_per_key_pruned(
        filter_with_listing_number(history_df),
        ["ml_num"],
        latest_first(),
        columns,
        "ingest_date",
        **aggregates,
    )


def daily_min_prices(history_df: DataFrame, *extra_keys: Column | str) -> DataFrame:
    """Return each listing's minimum ``price`` per date, which is unaffected by duplicate rows."""
    return (
        filter_with_price(history_df)
        .groupBy("ml_num", "ingest_date", *extra_keys)
        .agg(F.min("last_price").alias("price"))
    )


def listing_date_window() -> WindowSpec:
    """Return a per-listing window ordered by date. Use only with one row per listing and date, to bound partition size."""
    return Window.partitionBy("ml_num").orderBy("ingest_date")


def last_load_date(history_df: DataFrame) -> Column:
    """Return the table's latest ingest date as a scalar subquery."""
    return history_df.select(F.max("ingest_date")).scalar()


def days_before_last_load(history_df: DataFrame, day: Column | str) -> Column:
    """Return the number of days from ``day`` to the table's latest ingest date."""
    return datediff(last_load_date(history_df), day)


def still_offered(history_df: DataFrame, last_seen: Column | str) -> Column:
    """Check whether a listing with the given ``last_seen`` date is still active as of the latest ingest date."""
    return days_before_last_load(history_df, last_seen) <= GRACE_DAYS


def floor_area() -> Column:
    """Return the floor area in square feet, or null if it is not a positive integer."""
    area = int_parse(col("approx_unit_sqtf"))
    return when(area > 0, area)


def town_key() -> Column:
    """Normalize the town to upper case, because its casing varies between loads."""
    return upper("town").alias("town")
