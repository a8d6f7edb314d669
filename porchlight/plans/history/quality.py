"""Data quality checks for the listing table: invalid rows, sparse fields, and missing or duplicate loads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_remove,
    array_size,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    sha2,
    struct,
    to_json,
    try_multiply,
    when,
)

from porchlight.functions.arrays import typed_literal
from porchlight.functions.dates import month_start
from porchlight.functions.text import MISSING_TEXTS, strip_ws
from porchlight.operators.columns import as_array, as_struct, with_computed
from porchlight.sinks.folders import write_new
from porchlight.site import BLANK_PLACEHOLDER, TEXT_NAMES
from porchlight.sources.tables import HISTORY_COLUMNS, LISTING_HISTORY

# Neither asking price may exceed the other by more than this factor.
MAX_PRICE_FACTOR = 5
# A date with more than this fraction of exact duplicates is treated as loaded more than once.
RERUN_SHARE = 0.25


def validation_rules() -> dict[str, Column]:
    """Map each rule name to a predicate that is true when a row violates the rule."""
    min_price = least("last_price", "original_lp")
    max_price = greatest("last_price", "original_lp")
    values = as_array(HISTORY_COLUMNS)
    return {
        "blank_number": col("ml_num") == "",
        "bad_price": (min_price < 1)
        | (max_price > try_multiply(min_price, lit(MAX_PRICE_FACTOR))),
        "bad_days": col("days_on_mkt") < 0,
        "bad_zip": ~col("zipcode").rlike(r"\A[0-9]{5}(-[0-9]{4})?\z"),
        "glued": concat_ws(" ", array_remove(values, BLANK_PLACEHOLDER)).contains(
            BLANK_PLACEHOLDER
        ),
        # When there is no match, array_contains returns null if and only if the array contains a null.
        "null": coalesce(array_contains(values, "nan"), lit(True)),
    }


def find_invalid_rows(history_df: DataFrame) -> DataFrame:
    """Return the rows that fail validation, with the violated rule names in ``broken_rules``."""
    violations = array_compact(
        array(
            *(when(predicate, name) for name, predicate in validation_rules().items())
        )
    )
    return with_computed(history_df, "broken_rules", violations).filter(
        array_size("broken_rules") > 0
    )


def validate_table(
    spark: SparkSession, source_path: str, quarantine_path: str
) -> DataFrame:
    """Validate the table's schema, copy invalid rows to a new table at ``quarantine_path`` and count them by date.

    Full rows are scanned once; the counts use only the quarantine table and the source's date column.
    """
    LISTING_HISTORY.check(spark, source_path)
    history_df = LISTING_HISTORY.read(spark, source_path)
    rule_counts = [
        count_if(array_contains("broken_rules", name)).alias(f"n_{name}")
        for name in validation_rules()
    ]
    failures_by_date = write_new(
        find_invalid_rows(history_df), quarantine_path
    ).groupBy("ingest_date")
    totals_df = history_df.groupBy("ingest_date").agg(count("*").alias("n_rows"))
    return totals_df.join(
        failures_by_date.agg(*rule_counts, count("*").alias("n_failed")),
        "ingest_date",
        "left",
    ).fillna(0)


def profile_fields(history_df: DataFrame) -> DataFrame:
    """Profile each text field by month: null, blank and distinct counts, and the most frequent value."""
    value, frequency = col("value"), col("n")
    value_counts_df = (
        history_df.select(
            month_start("ingest_date").alias("month_start"),
            as_array(TEXT_NAMES).alias("texts"),
        )
        .select("month_start", posexplode("texts").alias("field_no", "value"))
        .groupBy("month_start", "field_no", "value")
        .agg(count("*").alias("n"))
        .groupBy("month_start", "field_no", strip_ws(value).alias("value"))
        .agg(F.sum("n").alias("n"))
    )
    is_blank = value.isin(*MISSING_TEXTS)
    return value_counts_df.groupBy(
        "month_start",
        typed_literal(list(TEXT_NAMES), "array<string>")[col("field_no")].alias(
            "field"
        ),
    ).agg(
        F.sum(frequency).alias("n_rows"),
        F.sum(when(value.isNull(), frequency).otherwise(0)).alias("n_null"),
        F.sum(when(is_blank, frequency).otherwise(0)).alias("n_blank"),
        count_if(~is_blank).alias("n_distinct"),
        F.min(when(~is_blank, struct(-frequency, value)))["value"].alias("top_value"),
        F.max(when(~is_blank, frequency).otherwise(0)).alias("top_count"),
    )


def audit_dates(history_df: DataFrame) -> DataFrame:
    """Report duplicates, conflicts and a status (``missing``, ``rerun`` or ``ok``) for every date in the table's range.

    Rows are compared by SHA-256 hash, so only a digest is shuffled instead of 71 columns.
    """
    has_listing_number = col("ml_num") != ""
    daily_stats_df = (
        history_df.groupBy("ingest_date", "ml_num")
        .agg(
            count("*").alias("n_rows"),
            count_distinct(sha2(to_json(as_struct(HISTORY_COLUMNS)), 256)).alias(
                "n_different"
            ),
        )
        .groupBy("ingest_date")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum(col("n_rows") - col("n_different")).alias("n_copies"),
            count_if(has_listing_number).alias("n_listings"),
            count_if(has_listing_number & (col("n_different") > 1)).alias(
                "n_conflicts"
            ),
        )
    )
    date_range_df = history_df.agg(
        sequence(F.min("ingest_date"), F.max("ingest_date")).alias("days")
    )
    status = (
        when(col("n_rows") == 0, "missing")
        .when(col("n_copies") > col("n_rows") * RERUN_SHARE, "rerun")
        .otherwise("ok")
    )
    date_spine_df = date_range_df.select(explode("days").alias("ingest_date"))
    return (
        date_spine_df.join(daily_stats_df, "ingest_date", "left")
        .fillna(0)
        .withColumn("status", status)
    )
