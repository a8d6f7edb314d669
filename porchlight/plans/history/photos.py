"""Extracts the photo URLs referenced by the listing table."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    count_distinct,
    explode,
    lit,
    nullif,
    split,
)

from porchlight.site import URL_SEPARATOR


def stored_urls() -> Column:
    """Split ``image_urls`` into an array of non-empty URLs."""
    return array_remove(split("image_urls", re.escape(URL_SEPARATOR)), "")


def distinct_photos(history_df: DataFrame) -> DataFrame:
    """Return one row per photo URL with its date range and listing count, which is high for placeholder images.

    A listing repeats its URL list from day to day, so identical lists are deduplicated before being exploded.
    """
    url_lists_df = history_df.groupBy(
        nullif("ml_num", lit("")).alias("ml_num"), "image_urls"
    ).agg(
        F.min("ingest_date").alias("first_seen"),
        F.max("ingest_date").alias("last_seen"),
    )
    return (
        url_lists_df.withColumn("photo_url", explode(stored_urls()))
        .groupBy("photo_url")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            count_distinct("ml_num").alias("n_listings"),
            F.min("ml_num").alias("ml_num"),
        )
    )
