"""Market segmentation using k-means clustering on price, floor area and bedroom count."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    exp,
    lit,
    log,
    stddev_pop,
    when,
)

from porchlight.functions.text import int_parse
from porchlight.plans.history.sightings import floor_area, latest_rows
from porchlight.workspace import materialize_with_metrics

_FEATURE_COLUMNS = ("log_price", "log_sqft", "bedrooms")


def segment_listings(history: DataFrame, k: int = 6, seed: int = 1) -> DataFrame:
    """Cluster listings that have a price, floor area and bedroom count, returning their features and ``segment``."""
    features = latest_rows(
        history, ["original_lp", "approx_unit_sqtf", "bedrooms"]
    ).select(
        "ml_num",
        log("original_lp").alias("log_price"),
        log(floor_area()).alias("log_sqft"),
        int_parse(col("bedrooms")).alias("bedrooms"),
    )
    features, stats = materialize_with_metrics(
        features.dropna(),
        n_rows=count("*"),
        **{f"mean_{name}": avg(name) for name in _FEATURE_COLUMNS},
        **{
            f"spread_{name}": when(F.min(name) < F.max(name), stddev_pop(name))
            for name in _FEATURE_COLUMNS
        },
    )
    if not stats["n_rows"]:
        return features.withColumn("segment", lit(0))

    def standardise(name: str) -> Column:
        stddev = stats[f"spread_{name}"]
        return (col(name) - stats[f"mean_{name}"]) / stddev if stddev else lit(0.0)

    vectors = features.withColumn(
        "features", array_to_vector(array(*map(standardise, _FEATURE_COLUMNS)))
    )
    model = KMeans(k=k, seed=seed, maxIter=100, tol=0.005, predictionCol="segment").fit(
        vectors
    )
    return model.transform(vectors).drop("features")


def segment_centres(segmented: DataFrame) -> DataFrame:
    """Return each segment's listing count and its centroid in dollars, square feet and bedrooms."""
    return segmented.groupBy("segment").agg(
        count("*").alias("n_listings"),
        exp(avg("log_price")).alias("price"),
        exp(avg("log_sqft")).alias("sqft"),
        avg("bedrooms").alias("bedrooms"),
    )
