"""Compare listings within each town: largest price cuts, nearest comparables and price outliers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    flatten,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from porchlight.functions.text import int_parse
from porchlight.operators.joins import join_lookup
from porchlight.operators.ordering import top_k_per_group
from porchlight.operators.quantiles import aggregate_with_quantiles
from porchlight.plans.history.sightings import (
    floor_area,
    latest_rows,
    still_offered,
    town_key,
)
from porchlight.plans.market.summaries import unit_prices

# Multiplier for Tukey's fences, and the minimum number of listings a town needs for meaningful quartiles.
IQR_MULTIPLIER = 1.5
MIN_TOWN_LISTINGS = 5


def deepest_cuts(history: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` active listings in each town by relative price reduction."""
    price = col("last_price")
    original_price = col("original_lp")
    reduced_listings = (
        latest_rows(
            history,
            ["ingest_date", "county", "town", "address", "original_lp", "last_price"],
        )
        .filter(
            still_offered(history, "ingest_date")
            & (price > 0)
            & (price < original_price)
        )
        .withColumns(
            {"town": town_key(), "cut_share": (original_price - price) / original_price}
        )
    )
    return top_k_per_group(
        reduced_listings, ["county", "town"], [desc("cut_share"), "ml_num"], k
    ).select(
        "county",
        "town",
        "place",
        "ml_num",
        "address",
        "original_lp",
        "last_price",
        "cut_share",
    )


def find_comparables(history: DataFrame, k: int = 5) -> DataFrame:
    """Find each listing's ``k`` nearest neighbours by floor area among those with the same town and bedroom count.

    Ties are broken by ``ml_num``, so only the first ``k + 1`` listings per floor area can be comparables, and only
    for areas at most ``k`` distinct values away. To avoid a pairwise self-join, a sliding window builds one candidate
    list per distinct area, and each listing uses its area's list, excluding itself.
    """
    group_key = ["county", "town", "bedrooms"]
    area_key = [*group_key, "sqft"]
    listings = (
        latest_rows(history, [*group_key, "approx_unit_sqtf", "last_price"])
        .withColumns(
            {
                "town": town_key(),
                "bedrooms": int_parse(col("bedrooms")),
                "sqft": floor_area(),
            }
        )
        .select(*area_key, "ml_num", col("last_price").alias("price"))
        .filter(
            (col("price") > 0) & col("bedrooms").isNotNull() & col("sqft").isNotNull()
        )
    )

    def build_candidate(other: Column) -> Column:
        sqft_gap = F.abs(other["sqft"] - col("sqft")).alias("sqft_gap")
        return struct(
            sqft_gap,
            other["ml_num"].alias("comp_ml_num"),
            other["price"].alias("comp_price"),
        )

    neighbours = collect_list("firsts").over(
        Window.partitionBy(group_key).orderBy("sqft").rowsBetween(-k, k)
    )
    candidates = F.slice(
        sort_array(transform(flatten("neighbours"), build_candidate)), 1, k + 1
    )
    candidates_by_area = (
        top_k_per_group(listings, area_key, ["ml_num"], k + 1)
        .groupBy(area_key)
        .agg(collect_list(struct("sqft", "ml_num", "price")).alias("firsts"))
        .withColumn("neighbours", neighbours)
        .select(*area_key, candidates.alias("shortlist"))
    )
    comparables = F.slice(
        F.filter(
            "shortlist", lambda candidate: candidate["comp_ml_num"] != col("ml_num")
        ),
        1,
        k,
    )
    return (
        join_lookup(listings, candidates_by_area, area_key)
        .select("ml_num", "price", posexplode(comparables))
        .selectExpr(
            "ml_num",
            "pos + 1 AS place",
            "col.comp_ml_num",
            "col.sqft_gap",
            "price",
            "col.comp_price",
        )
    )


def find_price_outliers(history: DataFrame) -> DataFrame:
    """Find listings whose price per square foot is outside their town's Tukey fences (bargains or data entry errors)."""
    group_key = ["county", "town"]
    listings = unit_prices(history, group_key).withColumn("town", town_key())
    quartiles = aggregate_with_quantiles(
        listings,
        group_key,
        {"q1": ("unit_price", 0.25), "q3": ("unit_price", 0.75)},
        count("*").alias("n_listings"),
    ).filter(col("n_listings") >= MIN_TOWN_LISTINGS)
    unit_price = col("unit_price")
    margin = IQR_MULTIPLIER * (col("q3") - col("q1"))
    side = when(unit_price < col("q1") - margin, "low").when(
        unit_price > col("q3") + margin, "high"
    )
    return (
        join_lookup(listings, quartiles, group_key)
        .select("ml_num", *group_key, "unit_price", "q1", "q3", side.alias("side"))
        .filter(col("side").isNotNull())
    )
