"""Price summaries by location, week, days on market, building and feature. All medians are exact."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    inline,
    lag,
    least,
    lit,
    lower,
    struct,
    upper,
    when,
)

from porchlight.functions.dates import week_start
from porchlight.functions.text import (
    MISSING_TEXTS,
    amount_parse,
    present_text,
    strip_ws,
)
from porchlight.operators.first_rows import first_row_per_key_pruned
from porchlight.operators.quantiles import MEDIAN, aggregate_with_quantiles
from porchlight.plans.history.sightings import (
    daily_min_prices,
    floor_area,
    latest_first,
    latest_rows,
    filter_with_price,
    town_key,
)
from porchlight.sinks.snapshot import SnapshotTable
from porchlight.site import BLANK_PLACEHOLDER
from porchlight.workspace import materialize

# Placeholder for rolled-up dimensions in total and subtotal rows.
ALL = "ALL"

BAND_DAYS = 30
LAST_BAND_START = 180
COMPARED_FEATURES = ("waterfront", "garage", "cooling", "ownership", "high_school")


def daily_summary(listings: DataFrame) -> DataFrame:
    """Return the listing count and the minimum, median and maximum price per date and county."""
    return aggregate_with_quantiles(
        materialize(daily_min_prices(listings, "county").drop("ml_num")),
        ["ingest_date", "county"],
        {"median_price": ("price", MEDIAN)},
        count("*").alias("n_listings"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    ).select(
        "ingest_date", "county", "n_listings", "min_price", "median_price", "max_price"
    )


def refresh_summary(
    table: SnapshotTable, listings: DataFrame, new_rows: DataFrame | None = None
) -> None:
    """Incrementally refresh the stored daily summary after ``new_rows`` were added to ``listings``.

    Only the affected dates are read and recomputed. Without ``new_rows`` or a stored summary, run a full refresh.
    """
    if new_rows is None or not table.exists():
        table.replace(daily_summary(listings))
        return
    is_affected = col("ingest_date").isin(
        [day for (day,) in new_rows.select("ingest_date").distinct().collect()]
    )
    table.replace(
        table.read()
        .filter(~is_affected)
        .unionByName(daily_summary(listings.filter(is_affected)))
    )


def weekly_summary(history: DataFrame) -> DataFrame:
    """Return each town's weekly listing count, medians, share of reduced listings and week-over-week price ratio."""
    latest_per_week = first_row_per_key_pruned(
        filter_with_price(history).withColumn("week_start", week_start("ingest_date")),
        ["ml_num", "week_start"],
        latest_first(),
        ["county", "town", "last_price", "original_lp", "days_on_mkt"],
        "ingest_date",
    )
    weekly_stats = aggregate_with_quantiles(
        latest_per_week.withColumn("town", town_key()),
        ["week_start", "county", "town"],
        {
            "median_price": ("last_price", MEDIAN),
            "median_days": ("days_on_mkt", MEDIAN),
        },
        count("*").alias("n_listings"),
        _reduced_share(),
    )
    town_window = Window.partitionBy("county", "town").orderBy("week_start")
    prev = lag(struct("week_start", "median_price")).over(town_window)
    ratio = when(
        datediff("week_start", prev["week_start"]) == 7,
        col("median_price") / prev["median_price"],
    )
    return weekly_stats.select(
        "week_start",
        "county",
        "town",
        "n_listings",
        "median_price",
        "median_days",
        "reduced_share",
    ).withColumn("price_ratio", ratio)


def rollup_summary(history: DataFrame) -> DataFrame:
    """Roll up listing counts and prices: grand total (level 0), county (1), town (2) and style (3)."""
    latest = latest_rows(
        history, ["county", "town", "style", "last_price", "approx_unit_sqtf"]
    )
    listings = latest.filter(col("last_price") > 0).select(
        "county",
        town_key(),
        coalesce("style", lit(BLANK_PLACEHOLDER)).alias("style"),
        "last_price",
        floor_area().alias("sqft"),
    )
    dimensions = ["county", "town", "style"]
    price = col("last_price").cast("double")
    sqft = col("sqft").cast("double")
    return aggregate_with_quantiles(
        explode_rollup_levels(listings, dimensions),
        ["level", *dimensions],
        {"median_price": ("last_price", MEDIAN)},
        count("*").alias("n_listings"),
        avg(price).alias("mean_price"),
        (F.sum(when(sqft.isNotNull(), price)) / F.sum(sqft)).alias("price_per_sqft"),
    ).select(
        "level",
        *dimensions,
        "n_listings",
        "mean_price",
        "median_price",
        "price_per_sqft",
    )


def explode_rollup_levels(df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Explode each row into one row per rollup ``level``, setting the dimensions beyond that level to ``ALL``."""
    levels = [
        struct(
            lit(level).alias("level"),
            *dimensions[:level],
            *(lit(ALL).alias(name) for name in dimensions[level:]),
        )
        for level in range(len(dimensions) + 1)
    ]
    return df.select(
        inline(array(*levels)), *(name for name in df.columns if name not in dimensions)
    )


def age_bands(history: DataFrame) -> DataFrame:
    """Summarise listing counts and price reductions per county, in 30-day bands of days on market."""
    days = col("days_on_mkt")
    listings = (
        latest_rows(history, ["county", "last_price", "original_lp", "days_on_mkt"])
        .filter((col("last_price") > 0) & (col("original_lp") > 0) & (days >= 0))
        .withColumn(
            "band_start",
            least(days - days % BAND_DAYS, lit(LAST_BAND_START)).cast("int"),
        )
        .withColumn("ratio", col("last_price") / col("original_lp"))
    )
    bands = aggregate_with_quantiles(
        listings,
        ["county", "band_start"],
        {"median_ratio": ("ratio", MEDIAN)},
        count("*").alias("n_listings"),
        _reduced_share(),
    )
    share = col("n_listings") / F.sum("n_listings").over(Window.partitionBy("county"))
    return bands.select(
        "county",
        "band_start",
        "n_listings",
        share.alias("county_share"),
        "reduced_share",
        "median_ratio",
    )


def building_costs(history: DataFrame) -> DataFrame:
    """Return the median price and median monthly cost (maintenance plus taxes) for each named building."""
    latest = latest_rows(
        history,
        [
            "county",
            "town",
            "building_complex",
            "last_price",
            "monthly_maintenance",
            "taxes",
        ],
    )
    maintenance, taxes = (
        amount_parse(col(name)).cast("double")
        for name in ("monthly_maintenance", "taxes")
    )
    listings = latest.select(
        "county",
        town_key(),
        upper(strip_ws(col("building_complex"))).alias("building"),
        "last_price",
        (maintenance + taxes / 12).alias("cost"),
    ).filter(
        ~col("building").isin([text.upper() for text in MISSING_TEXTS])
        & (col("last_price") > 0)
    )
    return aggregate_with_quantiles(
        listings,
        ["county", "town", "building"],
        {
            "median_price": ("last_price", MEDIAN),
            "median_monthly_cost": ("cost", MEDIAN),
        },
        count("*").alias("n_listings"),
        count("cost").alias("n_costed"),
    ).select(
        "county",
        "town",
        "building",
        "n_listings",
        "median_price",
        "n_costed",
        "median_monthly_cost",
    )


def unit_prices(history: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``columns`` and ``unit_price`` (price per square foot) for listings with a price and a floor area."""
    latest = latest_rows(history, [*columns, "last_price", "approx_unit_sqtf"])
    unit_price = col("last_price") / floor_area()
    return latest.select("ml_num", *columns, unit_price.alias("unit_price")).filter(
        col("unit_price") > 0
    )


def feature_premiums(history: DataFrame) -> DataFrame:
    """Return the median price per square foot for each feature value, and its ratio to the county median."""
    feature_values = [
        struct(
            lit(name).alias("feature"),
            coalesce(present_text(lower(name)), lit(BLANK_PLACEHOLDER)).alias("value"),
        )
        for name in COMPARED_FEATURES
    ]
    county_rollup = struct(lit(ALL).alias("feature"), lit(ALL).alias("value"))
    listings = unit_prices(history, ["county", *COMPARED_FEATURES])
    medians = aggregate_with_quantiles(
        listings.select(
            "county", "unit_price", inline(array(*feature_values, county_rollup))
        ),
        ["county", "feature", "value"],
        {"median_unit_price": ("unit_price", MEDIAN)},
        count("*").alias("n_listings"),
    )
    medians = materialize(medians)
    county_medians = medians.filter(col("feature") == ALL).select(
        "county", col("median_unit_price").alias("level")
    )
    return (
        medians.filter(col("feature") != ALL)
        .join(county_medians, "county")
        .select(
            *medians.columns,
            (col("median_unit_price") / col("level")).alias("county_ratio"),
        )
    )


def _reduced_share() -> Column:
    return (count_if(col("last_price") < col("original_lp")) / count("*")).alias(
        "reduced_share"
    )
