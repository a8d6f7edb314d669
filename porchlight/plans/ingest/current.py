"""Maintains the current listings table, with one row per listing number, by upserting each load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from porchlight.operators.first_rows import first_row_per_key
from porchlight.plans.history.sightings import latest_first, filter_with_listing_number
from porchlight.sinks.keyed import KeyedTable


def upsert_listings(listings: DataFrame, current_table: KeyedTable) -> None:
    """Upsert listings, keeping the entire latest row and the earliest ``first_seen`` for each listing number.

    Both are minimums over a listing's rows, so merges are idempotent and order-independent.
    """
    current_table.merge(
        filter_with_listing_number(listings).withColumn(
            "first_seen", col("ingest_date")
        ),
        lambda df: first_row_per_key(
            df, ["ml_num"], latest_first(), first_seen=F.min("first_seen")
        ),
    )
