"""Shared utilities for supervised models: feature encoding, training, persistence and evaluation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    concat_ws,
    count,
    lit,
    lower,
    percentile_approx,
    stddev_pop,
)

from porchlight.functions.text import present_text
from porchlight.workspace import materialize_with_metrics

# Listings first seen in the table's last four weeks are held out for evaluation and excluded from training.
HOLD_OUT_DAYS = 28

_MAX_DEVIATIONS = 4
_NUM_HASH_BUCKETS = 1 << 16


@dataclass(frozen=True)
class Features:
    """The names of a model's numeric and categorical input columns."""

    numbers: Sequence[str]
    categories: Sequence[str]


def normalise_category(*parts: Column | str) -> Column:
    """Lowercase, trim and concatenate ``parts`` into a categorical value. Missing values form their own category."""
    return concat_ws(
        "|", *(coalesce(present_text(lower(part)), lit("")) for part in parts)
    )


def ridge_regression() -> LinearRegression:
    """Create a linear regression with just enough L2 regularisation to handle collinear categories."""
    return LinearRegression(regParam=0.003, solver="l-bfgs", maxIter=50)


def fit(
    train_df: DataFrame, features: Features, estimator: Estimator
) -> PipelineModel | None:
    """Fit ``estimator`` to the ``label`` column, or return None if ``train_df`` is empty.

    Numeric features are standardised, clipped and mean-imputed. Categorical features are hashed, so there is no
    vocabulary to build and unseen values need no special handling. The hash space is fixed regardless of data size.
    """
    train_df, stats = materialize_with_metrics(
        train_df.select("label", *features.numbers, *features.categories),
        n_rows=count("*"),
        **{f"mean_{name}": avg(name) for name in features.numbers},
        **{f"spread_{name}": stddev_pop(name) for name in features.numbers},
    )
    if not stats["n_rows"]:
        return None

    def build_scaling_expr(name: str) -> str:
        z_score = f"({name} - {stats[f'mean_{name}'] or 0.0:.17e}) / {stats[f'spread_{name}'] or 1.0:.17e}"
        return f"greatest(-{_MAX_DEVIATIONS}, least({_MAX_DEVIATIONS}, coalesce({z_score}, 0))) AS scaled_{name}"

    input_columns = [
        *(f"scaled_{name}" for name in features.numbers),
        *features.categories,
    ]
    stages = [
        SQLTransformer(
            statement=f"SELECT *, {', '.join(map(build_scaling_expr, features.numbers))} FROM __THIS__"
        ),
        FeatureHasher(
            inputCols=input_columns, outputCol="features", numFeatures=_NUM_HASH_BUCKETS
        ),
        estimator,
    ]
    return Pipeline(stages=stages).fit(train_df)


def save(model: PipelineModel, folder: str) -> None:
    """Save a model to a new directory."""
    model.save(f"{folder}/model")


def save_report(report: DataFrame, folder: str) -> None:
    """Write the holdout evaluation report as JSON alongside the model."""
    report.write.json(f"{folder}/report")


def load(folder: str) -> PipelineModel:
    """Load a model written by ``save``."""
    return PipelineModel.load(f"{folder}/model")


def median_error(predicted: Column, actual: Column) -> Column:
    """Return an aggregate expression for the approximate median absolute relative error."""
    return percentile_approx(F.abs(predicted / actual - 1), 0.5)
