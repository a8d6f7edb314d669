"""Entity resolution for properties relisted under a new listing number."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    greatest,
    lit,
    lower,
    nullif,
    struct,
    to_json,
    upper,
    when,
)

from porchlight.functions.arrays import bind
from porchlight.functions.text import MISSING_TEXTS, squeeze_ws, substitute
from porchlight.operators.components import connected_components
from porchlight.operators.joins import join_lookup
from porchlight.operators.similarity import find_similar_pairs
from porchlight.plans.history.sightings import latest_rows
from porchlight.site import BLANK_PLACEHOLDER

IDENTITY_FIELDS = ("town", "address", "unit_num", "tax_condo_num")
DESCRIPTION_FIELDS = ("direct", "first_floor", "second_floor", "items_included", "misc")


def resolve_properties(history: DataFrame) -> DataFrame:
    """Return each listing with its property's ID, listing count and total days on market.

    Within a county, listings with the same address and unit or the same tax number belong to one property, and
    matches are transitive. Addresses and tax numbers are the graph's nodes, and a listing with both is an edge,
    so a frequently listed address is a single node rather than a clique.
    """
    latest = latest_rows(history, ["county", *IDENTITY_FIELDS, "days_on_mkt"])
    address_key = when(
        col("address") != "", to_json(struct("county", "town", "address", "unit_num"))
    )
    tax_number_key = when(
        col("tax_condo_num") != "", to_json(struct("county", "tax_condo_num"))
    )
    listings = latest.withColumns(
        {name: _normalise_field(name) for name in IDENTITY_FIELDS}
    ).select("ml_num", "days_on_mkt", address_key.alias("a"), tax_number_key.alias("b"))

    nodes = listings.withColumn("node", coalesce("a", "b", to_json(struct("ml_num"))))
    resolved = join_lookup(
        nodes, connected_components(listings.select("a", "b")), ["node"], "left"
    ).select("ml_num", "days_on_mkt", coalesce("component", "node").alias("home"))
    totals = resolved.groupBy("home").agg(
        F.min("ml_num").alias("property_id"),
        count("*").alias("n_listings"),
        F.sum(greatest("days_on_mkt", lit(0))).alias("total_days"),
    )
    return join_lookup(resolved, totals, ["home"]).select(
        "ml_num", "property_id", "n_listings", "total_days"
    )


def find_near_duplicates(history: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Find listing pairs with near-duplicate descriptions, to catch relistings whose address was typed differently."""
    parts = (nullif(name, lit(BLANK_PLACEHOLDER)) for name in DESCRIPTION_FIELDS)
    descriptions = latest_rows(history, DESCRIPTION_FIELDS).select(
        col("ml_num").alias("id"), lower(concat_ws(" ", *parts)).alias("text")
    )
    return find_similar_pairs(descriptions, threshold).toDF(
        "ml_num_a", "ml_num_b", "similarity"
    )


def _normalise_field(name: str) -> Column:
    """Uppercase a column and remove periods and extra whitespace. Missing values become empty strings."""
    missing_values = [text.upper() for text in MISSING_TEXTS]
    cleaned = squeeze_ws(substitute(upper(name), "."))
    return bind(
        cleaned, lambda text: when(~text.isin(missing_values), text).otherwise("")
    )
