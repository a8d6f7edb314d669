"""Approximate aggregations using mergeable, bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    date_format,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
)

from porchlight.functions.dates import month_start
from porchlight.operators.columns import array_to_select_exprs
from porchlight.plans.history.sightings import (
    daily_min_prices,
    filter_with_listing_number,
    town_key,
)
from porchlight.plans.market.summaries import explode_rollup_levels

# 2^14 HyperLogLog registers: at most 16 KB per sketch, with a standard error of 0.8 percent.
SKETCH_BITS = 14
# Price percentiles and their percentile_approx accuracy (1 / maximum relative rank error).
PRICE_BANDS = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
BAND_ACCURACY = 1000


def daily_sketches(history: DataFrame) -> DataFrame:
    """Return the row count and a HyperLogLog sketch of listing numbers per date and county."""
    return (
        filter_with_listing_number(history)
        .groupBy("ingest_date", "county")
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg("ml_num", SKETCH_BITS).alias("listings"),
        )
    )


def distinct_listings(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct listings overall (level 0), by county (1) and by county-month (2)."""
    dimensions = ["county", "period"]
    return (
        explode_rollup_levels(
            sketches.withColumn("period", date_format("ingest_date", "yyyy-MM")),
            dimensions,
        )
        .groupBy("level", *dimensions)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            hll_sketch_estimate(hll_union_agg("listings")).alias("approx_listings"),
        )
    )


def price_bands(history: DataFrame) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of daily prices per town and month, without interpolation."""
    group_keys = ["county", "town", "month_start"]
    percentiles = percentile_approx("price", list(PRICE_BANDS.values()), BAND_ACCURACY)
    return (
        daily_min_prices(history, "county", town_key())
        .withColumn("month_start", month_start("ingest_date"))
        .groupBy(group_keys)
        .agg(count("*").alias("n_prices"), percentiles.alias("bands"))
        .selectExpr(
            *group_keys, "n_prices", *array_to_select_exprs("bands", list(PRICE_BANDS))
        )
    )
