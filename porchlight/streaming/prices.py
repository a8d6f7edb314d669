"""Streaming job that generates price change alerts."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    get,
    inline,
    sort_array,
    struct,
    transform,
)

from porchlight.functions.arrays import bind
from porchlight.plans.history.changes import classify_price_change
from porchlight.plans.history.sightings import filter_with_price
from porchlight.streaming.job import StreamJob

_ALERT = "ingest_date: date, previous_date: date, old_price: bigint, new_price: bigint, change: string"


class PriceAlerts(StreamJob):
    """Maintains an alert for each date on which a listing's price changed from its previous observed date.

    Late data can add, update or retract alerts, so the state holds each listing's prices by date. Each batch looks up
    only its own listings in the state and upserts their complete alert lists into ``alerts``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.alerts = self._update_table(
            "alerts", f"ml_num string, alerts array<struct<{_ALERT}>>", "ml_num"
        )

    def plan(self, listings: DataFrame) -> DataFrame:
        prices = filter_with_price(listings).select(
            "ml_num", "ingest_date", col("last_price").alias("price")
        )
        return (
            prices.mapInArrow(_min_daily_price_batches, prices.schema)
            .groupBy("ml_num")
            .agg(
                sort_array(collect_set(struct("ingest_date", "price"))).alias("prices")
            )
            .select(
                "ml_num",
                bind(_min_price_per_date(col("prices")), _build_price_alerts).alias(
                    "alerts"
                ),
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.alerts.write(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.alerts.read().select("ml_num", inline("alerts"))


def _min_daily_price_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate each Arrow batch to the minimum price per listing and date, to reduce state size.

    This runs in Arrow because Spark allows only one aggregation in this streaming query.
    """
    for batch in batches:
        grouped = pa.Table.from_batches([batch]).group_by(
            ["ml_num", "ingest_date"], use_threads=False
        )
        yield from grouped.aggregate([("price", "min")]).rename_columns(
            batch.column_names
        ).to_batches()


def _min_price_per_date(prices: Column) -> Column:
    """Keep the first entry per date, which has the minimum price because the array is sorted."""
    return F.filter(
        prices,
        lambda entry, i: ~entry["ingest_date"].eqNullSafe(
            get(prices, i - 1)["ingest_date"]
        ),
    )


def _build_price_alerts(day_prices: Column) -> Column:
    def build_alert(current: Column, i: Column) -> Column:
        previous = get(day_prices, i - 1)
        return struct(
            current["ingest_date"].alias("ingest_date"),
            previous["ingest_date"].alias("previous_date"),
            previous["price"].alias("old_price"),
            current["price"].alias("new_price"),
            classify_price_change(previous["price"], current["price"]).alias("change"),
        )

    return F.filter(
        transform(day_prices, build_alert),
        lambda alert: alert["old_price"] != alert["new_price"],
    )
