"""Log-linear models of a property's asking price and floor area."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, lit, log, percentile_approx, when

from porchlight.functions.text import amount_parse, first_match
from porchlight.plans.history.sightings import (
    days_before_last_load,
    floor_area,
    latest_rows,
)
from porchlight.plans.models import training
from porchlight.plans.models.training import Features, normalise_category
from porchlight.workspace import materialize

_CATEGORICAL_COLUMNS = (
    "county",
    "style",
    "bedrooms",
    "full_baths",
    "waterfront",
    "garage",
    "cooling",
)
HOME_COLUMNS = (*_CATEGORICAL_COLUMNS, "town", "year_built", "approx_unit_sqtf")
_VALUE_COLUMNS = ("taxes", "municipal_assessment")

PRICE_FEATURES = Features(
    ["log_sqft", "year"], [*_CATEGORICAL_COLUMNS, "town", "rooms_without_area"]
)
AREA_FEATURES = Features(
    ["log_assessment", "log_taxes", "year"],
    [*_CATEGORICAL_COLUMNS, "town", "rooms_without_assessment"],
)


def train_price_model(history: DataFrame, output_dir: str) -> DataFrame:
    """Train on the original list prices of older listings, and return predictions for the newest ones.

    The model is saved to ``output_dir`` with a report comparing its error to a training-median baseline.
    """
    listings = _prepare_listings(history, "original_lp").filter(col("original_lp") > 0)
    train_df = listings.filter("NOT held_out")
    holdout_df = listings.filter("held_out")
    examples = _price_features(train_df).withColumn("label", log("original_lp"))
    model = training.fit(examples, PRICE_FEATURES, training.ridge_regression())
    scored = materialize(
        predict_prices(holdout_df, model).select(
            "ml_num", "original_lp", "predicted_price"
        )
    )
    if model:
        actual = col("original_lp")
        baseline = train_df.select(percentile_approx("original_lp", 0.5)).scalar()
        report = scored.withColumn("baseline", baseline).agg(
            count("*").alias("n_held_out"),
            training.median_error(col("predicted_price"), actual).alias("median_error"),
            training.median_error(col("baseline"), actual).alias(
                "baseline_median_error"
            ),
        )
        training.save(model, output_dir)
        training.save_report(report, output_dir)
    return scored


def predict_prices(listings: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add a ``predicted_price`` column, null if ``model`` is None. The input must contain ``HOME_COLUMNS``."""
    return _predict(_price_features(listings), model, "predicted_price")


def impute_floor_areas(history: DataFrame) -> DataFrame:
    """Predict every listing's floor area from its room counts, location and assessed value.

    ``role`` is ``missing`` if the area is unknown, ``held_out`` for the newest listings, and ``train`` otherwise.
    """
    log_assessment, log_taxes = (
        log(amount_parse(col(name))) for name in ("municipal_assessment", "taxes")
    )
    listings = _home_features(_prepare_listings(history, *_VALUE_COLUMNS)).withColumns(
        {
            "role": when(col("sqft").isNull(), "missing")
            .when(col("held_out"), "held_out")
            .otherwise("train"),
            "log_assessment": log_assessment,
            "log_taxes": log_taxes,
            "rooms_without_assessment": when(log_assessment.isNull(), col("bedrooms")),
        }
    )
    examples = listings.filter(col("role") == "train").withColumn("label", log("sqft"))
    model = training.fit(examples, AREA_FEATURES, training.ridge_regression())
    return _predict(listings, model, "predicted_sqft").select(
        "ml_num", "role", "sqft", "predicted_sqft"
    )


def _prepare_listings(history: DataFrame, *extra_columns: str) -> DataFrame:
    latest = latest_rows(
        history, [*HOME_COLUMNS, *extra_columns], first_seen=F.min("ingest_date")
    )
    return latest.withColumn(
        "held_out",
        days_before_last_load(history, "first_seen") < training.HOLD_OUT_DAYS,
    )


def _home_features(listings: DataFrame) -> DataFrame:
    return listings.withColumns(
        {
            **{name: normalise_category(name) for name in _CATEGORICAL_COLUMNS},
            "town": normalise_category("county", "town"),
            "year": first_match(col("year_built"), "([0-9]{4})").cast("double"),
            "sqft": floor_area(),
        }
    )


def _price_features(listings: DataFrame) -> DataFrame:
    """Add the price model's features, with an extra bedroom term as a proxy for missing floor area."""
    return _home_features(listings).withColumns(
        {
            "log_sqft": log("sqft"),
            "rooms_without_area": when(col("sqft").isNull(), col("bedrooms")),
        }
    )


def _predict(
    df: DataFrame, model: PipelineModel | None, output_column: str
) -> DataFrame:
    if model is None:
        return df.withColumn(output_column, lit(None).cast("double"))
    return model.transform(df).select(
        *df.columns, exp("prediction").alias(output_column)
    )
