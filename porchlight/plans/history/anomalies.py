"""Detects values that are inconsistent with other observations of the same listing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    floor,
    get,
    lag,
    last,
    sort_array,
    unix_date,
    when,
)

from porchlight.plans.history.quality import MAX_PRICE_FACTOR
from porchlight.plans.history.sightings import (
    filter_with_listing_number,
    listing_date_window,
)
from porchlight.workspace import materialize

# No home is listed for less; lower prices are placeholder values.
MIN_PLAUSIBLE_PRICE = 100


def detect_price_typos(history_df: DataFrame) -> DataFrame:
    """Return each distinct implausible ``stored_price`` per listing, date and ``field``, with a ``suggested_price``.

    Both price fields are compared with the listing's median price. ``kind`` is ``extra_digit`` if dropping the last
    digit makes the price plausible. Otherwise it is ``placeholder``, and the suggestion is the field's latest plausible
    value as of that date, falling back to the median. Listings that never had a real price have no baseline and are skipped.
    """
    price = col("stored_price")
    median_price = col("usual_price")
    keys = ["ml_num", "ingest_date", "field"]

    def is_plausible(amount: Column) -> Column:
        return (amount / median_price).between(1 / MAX_PRICE_FACTOR, MAX_PRICE_FACTOR)

    prices_df = filter_with_listing_number(history_df).unpivot(
        keys[:2], ["last_price", "original_lp"], "field", "stored_price"
    )
    prices_df = materialize(prices_df.distinct())
    with_median_df = prices_df.join(_median_prices(prices_df), "ml_num")
    field_window = Window.partitionBy("ml_num", "field").orderBy("ingest_date")
    forward_filled_df = (
        with_median_df.groupBy(keys)
        .agg(F.min(when(is_plausible(price), price)).alias("sound_price"))
        .select(
            *keys,
            last("sound_price", ignorenulls=True)
            .over(field_window)
            .alias("known_price"),
        )
    )
    has_extra_digit = is_plausible(price / 10)
    return (
        with_median_df.filter(~is_plausible(price))
        .join(forward_filled_df, keys)
        .select(
            *keys,
            price,
            when(has_extra_digit, "extra_digit").otherwise("placeholder").alias("kind"),
            coalesce(
                when(has_extra_digit, floor(price / 10)), "known_price", median_price
            ).alias("suggested_price"),
        )
    )


def detect_age_resets(history_df: DataFrame) -> DataFrame:
    """Find the dates on which a listing's days on market decreased, making a stale listing look new.

    ``true_days`` counts from the earliest start date implied by any of its observations up to that date.
    """
    days_on_market = col("days_on_mkt")
    earliest_start = F.min(unix_date("ingest_date") - days_on_market).over(
        listing_date_window()
    )
    return (
        filter_with_listing_number(history_df)
        .filter(days_on_market >= 0)
        .groupBy("ml_num", "ingest_date")
        .agg(F.max(days_on_market).alias("days_on_mkt"))
        .withColumn("previous_days", lag(days_on_market).over(listing_date_window()))
        .withColumn("true_days", unix_date("ingest_date") - earliest_start)
        .filter(days_on_market < col("previous_days"))
    )


def _median_prices(prices_df: DataFrame) -> DataFrame:
    """Compute each listing's median over its daily prices and its original list price, which is counted once.

    Uses the lower median for even counts, because realistic-looking typos have an extra digit.
    """
    sample_key = when(col("field") == "last_price", col("ingest_date"))
    sorted_prices = sort_array(collect_list("price"))
    return (
        prices_df.filter(col("stored_price") >= MIN_PLAUSIBLE_PRICE)
        .groupBy("ml_num", sample_key)
        .agg(F.min("stored_price").alias("price"))
        .groupBy("ml_num")
        .agg(
            get(sorted_prices, ((count("*") - 1) / 2).cast("int")).alias("usual_price")
        )
    )
