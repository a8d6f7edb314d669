"""Change detection between consecutive observations of a listing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    inline,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    transform,
    when,
)

from porchlight.functions.arrays import typed_literal
from porchlight.operators.columns import as_array
from porchlight.operators.packed_texts import pack_texts, unpack_texts
from porchlight.plans.history.cleanup import deduplicate_daily
from porchlight.plans.history.sightings import (
    daily_min_prices,
    latest_first,
    filter_with_price,
    still_offered,
    listing_date_window,
)
from porchlight.site import FIELD_NAMES

# Days on market changes every day, so it is not tracked.
TRACKED_FIELDS = [name for name in FIELD_NAMES if name != "days_on_mkt"]


def classify_price_change(old_price: Column, new_price: Column) -> Column:
    """Classify a price change as ``cut``, ``raised`` or ``same``; null if either price is null."""
    return (
        when(new_price < old_price, "cut")
        .when(new_price > old_price, "raised")
        .when(new_price == old_price, "same")
    )


def price_steps(prices_df: DataFrame) -> DataFrame:
    """Add the listing's ``previous_date``, ``old_price`` and ``change`` type to each daily price."""
    lag_columns = {
        "previous_date": lag("ingest_date").over(listing_date_window()),
        "old_price": lag("price").over(listing_date_window()),
    }
    return prices_df.withColumns(lag_columns).withColumn(
        "change", classify_price_change(col("old_price"), col("price"))
    )


def build_price_versions(history_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each listing's daily price. ``valid_to`` is the next version's start (exclusive)."""
    is_new_version = ~col("change").eqNullSafe("same")
    return (
        price_steps(daily_min_prices(history_df))
        .withColumn(
            "version_no",
            count_if(is_new_version).over(listing_date_window()).cast("int"),
        )
        .groupBy("ml_num", "version_no", "price")
        .agg(
            F.min("ingest_date").alias("valid_from"),
            F.max("ingest_date").alias("last_seen"),
            count("*").alias("days_seen"),
        )
        .withColumn(
            "valid_to",
            lead("valid_from").over(Window.partitionBy("ml_num").orderBy("version_no")),
        )
        .select(
            "ml_num",
            "version_no",
            "price",
            "valid_from",
            "valid_to",
            "last_seen",
            "days_seen",
        )
    )


def summarize_lifecycles(history_df: DataFrame) -> DataFrame:
    """Summarize each listing's observed date range, price changes and active status."""
    gap_days = coalesce(datediff("ingest_date", "previous_date") - 1, lit(0))
    return (
        price_steps(daily_min_prices(history_df))
        .groupBy("ml_num")
        .agg(
            F.min("ingest_date").alias("first_seen"),
            F.max("ingest_date").alias("last_seen"),
            count("*").alias("days_seen"),
            min_by("price", "ingest_date").alias("first_price"),
            max_by("price", "ingest_date").alias("final_price"),
            count_if(col("change") == "cut").alias("n_cuts"),
            count_if(col("change") == "raised").alias("n_raises"),
            F.max(gap_days).alias("longest_gap"),
        )
        .withColumn("active", still_offered(history_df, "last_seen"))
    )


def detect_field_changes(history_df: DataFrame) -> DataFrame:
    """Return one row per tracked field that changed between a listing's consecutive observation dates."""
    old, new = col("old"), col("new")
    field_pairs = transform(
        typed_literal(TRACKED_FIELDS, "array<string>"),
        lambda field, i: struct(
            field.alias("field"), old[i].alias("old_value"), new[i].alias("new_value")
        ),
    )
    changed_fields = F.filter(
        field_pairs, lambda pair: ~pair["old_value"].eqNullSafe(pair["new_value"])
    )
    return (
        deduplicate_daily(history_df)
        .select(
            "ml_num", "ingest_date", pack_texts(as_array(TRACKED_FIELDS)).alias("new")
        )
        .withColumns(
            {
                "previous_date": lag("ingest_date").over(listing_date_window()),
                "old": lag(new).over(listing_date_window()),
            }
        )
        .filter(old != new)
        .withColumns(
            {
                side: unpack_texts(col(side), len(TRACKED_FIELDS))
                for side in ("old", "new")
            }
        )
        .select("ml_num", "ingest_date", "previous_date", inline(changed_fields))
        .select(
            "ml_num", "ingest_date", "field", "previous_date", "old_value", "new_value"
        )
    )


def compare_with_stored(incoming_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Compare each incoming listing's latest price with its latest stored one; ``change`` is ``new`` if none is stored."""

    def get_latest_prices(df: DataFrame, prefix: str) -> DataFrame:
        observation = struct(
            col("ingest_date").alias(f"{prefix}_date"),
            col("last_price").alias(f"{prefix}_price"),
        )
        latest = min_by(observation, struct(*latest_first())).alias("latest")
        return (
            filter_with_price(df)
            .groupBy("ml_num")
            .agg(latest)
            .select("ml_num", "latest.*")
        )

    change = coalesce(
        classify_price_change(col("old_price"), col("new_price")), lit("new")
    )
    return (
        get_latest_prices(incoming_df, "new")
        .join(get_latest_prices(history_df, "old"), "ml_num", "left")
        .withColumn("change", change)
    )
