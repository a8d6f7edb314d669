"""Classifier that predicts a price cut within four weeks of a listing's first observation."""

from __future__ import annotations

import math

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    datediff,
    first,
    lit,
    log,
    log1p,
    struct,
    tanh,
    try_divide,
    unix_date,
)

from porchlight.functions.text import amount_parse
from porchlight.operators.first_rows import first_row_per_key_pruned
from porchlight.plans.history.sightings import (
    daily_min_prices,
    days_before_last_load,
    floor_area,
    filter_with_price,
    listing_date_window,
)
from porchlight.plans.models import training
from porchlight.plans.models.training import Features, normalise_category
from porchlight.workspace import materialize

HORIZON_DAYS = 28

SIGHTING_COLUMNS = (
    "county",
    "last_price",
    "original_lp",
    "days_on_mkt",
    "taxes",
    "municipal_assessment",
    "approx_unit_sqtf",
)
FEATURES = Features(
    ["over_assessment", "over_taxes", "over_area", "over_original", "market_age"],
    ["county"],
)

_SCORE_STEPS = 10_000


def train_cut_model(history: DataFrame, output_dir: str) -> DataFrame:
    """Train on listings whose label was known four weeks ago, and score those whose label has become known since.

    The model and its holdout metrics are saved to ``output_dir``.
    """
    earliest_first = [unix_date("ingest_date"), col("last_price")]
    listings = materialize(
        first_row_per_key_pruned(
            filter_with_price(history),
            ["ml_num"],
            earliest_first,
            ["ingest_date", *SIGHTING_COLUMNS],
            "ingest_date",
        )
        .withColumn("age", days_before_last_load(history, "ingest_date"))
        .filter(col("age") >= HORIZON_DAYS)
        .join(_build_labels(history), "ml_num")
    )
    is_train = col("age") >= HORIZON_DAYS + training.HOLD_OUT_DAYS
    examples = _build_features(listings.filter(is_train)).withColumn(
        "label", col("was_cut").cast("double")
    )
    estimator = LogisticRegression(
        family="binomial", regParam=0.02, standardization=False
    )
    model = training.fit(examples, FEATURES, estimator)
    if model:
        # A fitted logistic model references its session and cannot be serialised for tasks until saved and reloaded.
        training.save(model, output_dir)
        model = training.load(output_dir)
    scored = materialize(
        predict_cuts(listings.filter(~is_train), model).select(
            "ml_num", "was_cut", "cut_probability"
        )
    )
    if model:
        training.save_report(evaluate_holdout(scored), output_dir)
    return scored


def predict_cuts(listings: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add a ``cut_probability`` column, null if ``model`` is None. The input must contain ``SIGHTING_COLUMNS``."""
    if model is None:
        return listings.withColumn("cut_probability", lit(None).cast("double"))
    probability = vector_to_array("probability")[1]
    return model.transform(_build_features(listings)).select(
        *listings.columns, probability.alias("cut_probability")
    )


def evaluate_holdout(scored: DataFrame) -> DataFrame:
    """Return one row with the holdout size, price cut rate, Brier score and ROC AUC over binned scores."""
    positives = col("n_cut")
    negatives = col("n_kept")
    score_bins = scored.groupBy(
        F.round(col("cut_probability") * _SCORE_STEPS).alias("step")
    ).agg(
        count_if("was_cut").cast("double").alias("n_cut"),
        count_if(~col("was_cut")).cast("double").alias("n_kept"),
        F.sum((col("cut_probability") - col("was_cut").cast("double")) ** 2).alias(
            "squared_error"
        ),
    )
    negatives_below = (
        F.sum(negatives).over(Window.partitionBy(lit(0)).orderBy("step"))
        - negatives / 2
    )
    return score_bins.withColumn("outranked", negatives_below).agg(
        F.sum(positives + negatives).cast("bigint").alias("n_held_out"),
        (F.sum(positives) / F.sum(positives + negatives)).alias("cut_share"),
        (F.sum("squared_error") / F.sum(positives + negatives)).alias("brier_score"),
        try_divide(
            F.sum(positives * col("outranked")), F.sum(positives) * F.sum(negatives)
        ).alias("roc_area"),
    )


def _build_labels(history: DataFrame) -> DataFrame:
    first_row = first(struct("ingest_date", "price")).over(listing_date_window())
    within_horizon = datediff("ingest_date", "first.ingest_date") <= HORIZON_DAYS
    was_cut = bool_or(within_horizon & (col("price") < col("first.price")))
    return (
        daily_min_prices(history)
        .withColumn("first", first_row)
        .groupBy("ml_num")
        .agg(was_cut.alias("was_cut"))
    )


def _build_features(listings: DataFrame) -> DataFrame:
    """Add feature columns, mostly log ratios of the asking price to other measures of property value.

    These ratios use the original list price, which has fewer data entry errors than the current price.
    """
    log_list_price = log("original_lp")
    log_ratio_scale = math.log(2)
    return listings.withColumns(
        {
            "county": normalise_category("county"),
            "over_assessment": log_list_price
            - log(amount_parse(col("municipal_assessment"))),
            "over_taxes": log_list_price - log(amount_parse(col("taxes"))),
            "over_area": log_list_price - log(floor_area()),
            "over_original": tanh(
                (log("last_price") - log_list_price) / log_ratio_scale
            ),
            "market_age": log1p("days_on_mkt"),
        }
    )
