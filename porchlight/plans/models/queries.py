"""Queries that train models on the listing history table in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from porchlight.plans.models import price_cuts, segments, valuation
from porchlight.sinks.folders import write_new
from porchlight.sources.tables import LISTING_HISTORY
from porchlight.workspace import new_temp_path


def asking_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict asking prices for the newest listings with a model trained on older ones."""
    return valuation.train_price_model(
        LISTING_HISTORY.load(spark, data_dir), new_temp_path(spark, "price-model")
    )


def price_cut_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price cut probabilities and actual outcomes for the holdout listings."""
    return price_cuts.train_cut_model(
        LISTING_HISTORY.load(spark, data_dir), new_temp_path(spark, "cut-model")
    )


def floor_area_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the floor area of every listing."""
    return valuation.impute_floor_areas(LISTING_HISTORY.load(spark, data_dir))


def market_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's market segment, and write the segment centroids and sizes to the shared directory."""
    segmented = segments.segment_listings(LISTING_HISTORY.load(spark, data_dir))
    write_new(segments.segment_centres(segmented), new_temp_path(spark, "segments"))
    return segmented.select("ml_num", "segment")
