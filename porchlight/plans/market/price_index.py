"""Weekly asking price index that tracks the same listings over time to control for changes in the housing mix.

The fixed-effects model is log price = listing effect + week effect. Demeaning each listing eliminates the listing
effects exactly, leaving normal equations in the week effects alone. Spark aggregates these over all listings, so
each task solves only a weeks-by-weeks linear system, regardless of how many listings a county has.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    col,
    collect_list,
    count,
    explode,
    inline,
    log,
    struct,
)

from porchlight.functions.dates import week_start
from porchlight.plans.history.sightings import filter_with_listing_number

# Prices that differ from the original asking price by more than this factor are treated as data entry errors.
MAX_PRICE_FACTOR = 2


def weekly_index(history: DataFrame) -> DataFrame:
    """Compute each county's weekly price index, with its first week as the base (100).

    The index is null for weeks not connected to the base week through overlapping listings.
    """
    price = col("last_price")
    original_price = col("original_lp")
    is_plausible = (
        (original_price > 0)
        & (price * MAX_PRICE_FACTOR >= original_price)
        & (price <= original_price * MAX_PRICE_FACTOR)
    )
    listings = (
        filter_with_listing_number(history)
        .where(is_plausible)
        .groupBy("county", "ml_num", week_start("ingest_date").alias("week_start"))
        .agg(log(F.min(price)).alias("log_price"))
        .groupBy("county", "ml_num")
        .agg(
            collect_list(struct("week_start", "log_price")).alias("seen"),
            avg("log_price").alias("mean"),
        )
    )
    terms = (
        listings.select(
            "county", "mean", col("seen.week_start").alias("weeks"), inline("seen")
        )
        .withColumn("other_week", explode("weeks"))
        .groupBy("county", "week_start", "other_week")
        .agg(
            count("*").alias("n_listings"),
            F.sum(1 / array_size("weeks")).alias("coupling"),
            F.sum(col("log_price") - col("mean")).alias("deviation"),
        )
    )
    schema = "county string, week_start date, n_listings bigint, price_index double"
    return terms.groupBy("county").applyInPandas(_solve_county_index, schema)


def _solve_county_index(terms: pd.DataFrame) -> pd.DataFrame:
    weeks = terms[terms["week_start"] == terms["other_week"]].sort_values("week_start")
    coupling = (
        terms.pivot(index="week_start", columns="other_week", values="coupling")
        .fillna(0.0)
        .to_numpy()
    )
    normal_matrix = np.diag(weeks["n_listings"]) - coupling

    connected = np.arange(len(weeks)) == 0
    while (reachable := coupling[connected].any(axis=0)).sum() > connected.sum():
        connected = reachable

    free_idx = np.flatnonzero(connected)[1:]
    effects = np.where(connected, 0.0, np.nan)
    effects[free_idx] = np.linalg.solve(
        normal_matrix[np.ix_(free_idx, free_idx)],
        weeks["deviation"].to_numpy()[free_idx],
    )
    return weeks[["county", "week_start", "n_listings"]].assign(
        price_index=100 * np.exp(effects)
    )
