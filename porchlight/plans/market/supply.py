"""Listing inventory over time and time-on-market analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    create_map,
    date_add,
    datediff,
    desc,
    explode,
    expr,
    last_day,
    lit,
    product,
    sequence,
)

from porchlight.functions.dates import week_start
from porchlight.operators.first_rows import first_row_per_key_pruned
from porchlight.plans.history.sightings import (
    GRACE_DAYS,
    last_load_date,
    latest_first,
    latest_rows,
    filter_with_listing_number,
    still_offered,
)


def weekly_flow(history: DataFrame) -> DataFrame:
    """Count new, delisted and active listings per county for every week in the table's date range."""
    listings = latest_rows(
        history,
        ["county"],
        first_seen=F.min("ingest_date"),
        last_seen=F.max("ingest_date"),
    )
    entry_week = week_start("first_seen")
    exit_week = date_add(week_start("last_seen"), 7)
    events = listings.select(
        "county", explode(create_map(lit("new"), entry_week, lit("gone"), exit_week))
    )
    counts = events.groupBy("county", col("value").alias("week_start")).agg(
        count_if(col("key") == "new").alias("n_new"),
        count_if(col("key") == "gone").alias("n_gone"),
    )
    weeks = sequence(
        week_start(F.min("ingest_date")),
        week_start(F.max("ingest_date")),
        expr("INTERVAL 7 DAYS"),
    )
    counties = (
        listings.select("county")
        .distinct()
        .withColumn("weeks", history.select(weeks).scalar())
    )
    n_active = F.sum(col("n_new") - col("n_gone")).over(
        Window.partitionBy("county").orderBy("week_start")
    )
    return (
        counties.select("county", explode("weeks").alias("week_start"))
        .join(counts, ["county", "week_start"], "left")
        .fillna(0)
        .withColumn("n_active", n_active)
    )


def month_end_snapshots(history: DataFrame) -> DataFrame:
    """Return the latest record for each active listing as of each month end.

    The grace period is shorter than any month, so a row can only appear in its own month's snapshot.
    """
    as_of = col("as_of")
    recent = filter_with_listing_number(history).withColumn(
        "as_of", last_day("ingest_date")
    )
    recent = recent.filter(
        (datediff(as_of, "ingest_date") <= GRACE_DAYS)
        & (as_of <= last_load_date(history))
    )
    columns = ["ingest_date", "county", "town", "last_price", "days_on_mkt"]
    snapshots = first_row_per_key_pruned(
        recent, ["as_of", "ml_num"], latest_first(), columns, "ingest_date"
    )
    return snapshots.withColumnRenamed("ingest_date", "last_seen")


def survival_curves(history: DataFrame) -> DataFrame:
    """Compute a Kaplan-Meier curve of days on market per county. Active listings are right-censored.

    The window functions run over each county's distinct durations rather than its individual listings.
    """
    durations = (
        latest_rows(history, ["ingest_date", "county", "days_on_mkt"])
        .filter(col("days_on_mkt") >= 0)
        .withColumn("censored", still_offered(history, "ingest_date"))
        .groupBy("county", col("days_on_mkt").alias("duration"))
        .agg(
            count_if(~col("censored")).alias("n_ended"),
            count_if("censored").alias("n_censored"),
        )
    )
    county_window = Window.partitionBy("county")
    at_risk = F.sum(col("n_ended") + col("n_censored")).over(
        county_window.orderBy(desc("duration"))
    )
    survival = product(1 - col("n_ended") / col("n_at_risk")).over(
        county_window.orderBy("duration")
    )
    curves = durations.select(
        "county", "duration", at_risk.alias("n_at_risk"), "n_ended", "n_censored"
    )
    return curves.withColumn("survival", survival)
