"""Document quality classifier using regularised quadratic discriminant analysis on document-level features."""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, col, covar_pop, posexplode_outer

from porchlight.llm.arrays import (
    code_points,
    gram_hashes,
    nest,
    offsets_to_row_indices,
    unnest,
)
from porchlight.llm.tasks import map_texts
from porchlight.llm.words import lower_words

STATISTIC_NAMES = (
    "length",
    "word_length",
    "capitals",
    "digits",
    "symbols",
    "stops",
    "line_ends",
    "short_words",
    "letterless_words",
    "distinct_words",
    "doubled_words",
    "repeated_trigrams",
)

_CHAR_CLASSES = ("small", "capital", "digit", "stop", "line_end", "space", "symbol")
_PUNCTUATION = ".,;:。、，"
_SHORT_WORD_LENGTH = 3


def document_statistics(text: Column | str) -> Column:
    """Compute each text's feature array, in ``STATISTIC_NAMES`` order. Null text is treated as empty and yields zeros.

    Lengths are log-transformed and proportions are arcsine-square-root-transformed to make them closer to Gaussian.
    """
    return map_texts(_compute_statistics, "array<double>", text)


@dataclass(frozen=True)
class Gaussian:
    """Multivariate normal distribution for one class. ``factor`` is the lower Cholesky factor of its covariance."""

    mean: np.ndarray
    factor: np.ndarray

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log density of each row, up to an additive constant shared by all classes."""
        whitened = np.linalg.solve(self.factor, (features - self.mean).T)
        return (
            -0.5 * np.square(whitened).sum(axis=0)
            - np.log(self.factor.diagonal()).sum()
        )


@dataclass(frozen=True)
class QualityModel:
    """Class-conditional distributions for labels 0 (poor) and 1 (good), and the prior log odds of label 1."""

    poor: Gaussian
    good: Gaussian
    prior_log_odds: float

    def score(self, statistics: Column | str) -> Column:
        """Return the probability of label 1 from precomputed statistics."""

        def predict_proba(batch: pa.Array) -> pa.Array:
            return self._posterior(batch)

        return arrow_udf(predict_proba, "double")(statistics)

    def score_text(self, text: Column | str) -> Column:
        """Return the probability of label 1 from raw text."""
        return map_texts(
            lambda texts: self._posterior(_compute_statistics(texts)), "double", text
        )

    def _posterior(self, statistics: pa.Array) -> pa.Array:
        features = unnest(statistics)[0].reshape(-1, len(STATISTIC_NAMES))
        log_odds = (
            self.prior_log_odds
            + self.good.log_density(features)
            - self.poor.log_density(features)
        )
        return pa.array(np.exp(-np.logaddexp(0, -log_odds)))


def fit_quality(
    train_df: DataFrame, pooling: float = 0.5, ridge: float = 0.05
) -> QualityModel:
    """Fit a model on ``statistics`` and a 0/1 ``label`` (Friedman, "Regularized discriminant analysis", 1989).

    Each class covariance is shrunk by ``pooling`` towards the pooled covariance, then by ``ridge`` towards the pooled
    variances. All rows labelled 0 or 1 are used, including duplicates; null or other labels are ignored. If either
    class is missing, the model always predicts the smoothed prior of label 1, which is 0.5 for an empty training set.
    """
    counts, means, covariances = _class_moments(train_df)
    prior_log_odds = float(np.log((counts[1] + 1) / (counts[0] + 1)))
    if not counts.all():
        fallback = Gaussian(means[0], np.eye(len(STATISTIC_NAMES)))
        return QualityModel(fallback, fallback, prior_log_odds)

    pooled_cov = np.average(covariances, axis=0, weights=counts)
    # The variance floor prevents a feature that is nearly constant in training from dominating the score.
    variances = np.diag(np.maximum(pooled_cov.diagonal(), 0.01))
    shrunk_covs = (1 - ridge) * (
        (1 - pooling) * covariances + pooling * pooled_cov
    ) + ridge * variances
    return QualityModel(
        *map(Gaussian, means, np.linalg.cholesky(shrunk_covs)), prior_log_odds
    )


def _class_moments(train_df: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute per-class counts, means and covariances, aggregating in Spark to one row per matrix entry."""
    # With a non-outer explode, Spark adds an empty-array filter that would compute the statistics a second time.
    moments_df = (
        train_df.filter(col("label").isin(0, 1))
        .select(
            col("label").cast("int"),
            "statistics",
            posexplode_outer("statistics").alias("i", "x"),
        )
        .select("label", "i", "x", posexplode_outer("statistics").alias("j", "y"))
        .groupBy("label", "i", "j")
        .agg(F.count("*"), avg("x"), covar_pop("x", "y"))
    )
    n_features = len(STATISTIC_NAMES)
    counts = np.zeros(2)
    means = np.zeros((2, n_features))
    covariances = np.zeros((2, n_features, n_features))
    for label, i, j, count, mean, covariance in moments_df.collect():
        counts[label], means[label, i], covariances[label, i, j] = (
            count,
            mean,
            covariance,
        )
    return counts, means, covariances


def _compute_statistics(texts: pa.Array) -> pa.Array:
    char_counts = _count_characters(texts)
    n_visible = (
        sum(char_counts.values()) - char_counts["space"] - char_counts["line_end"]
    )
    words = lower_words(texts)
    rows = words.rows()
    n_words = np.diff(words.offsets)
    trigrams, trigram_rows = gram_hashes(words.hashes(), rows, (0, 1, 2))

    def count_per_text(rows: np.ndarray) -> np.ndarray:
        return np.bincount(rows, minlength=len(texts))

    def count_words(vocab_mask: pa.Array) -> np.ndarray:
        return count_per_text(
            rows[vocab_mask.to_numpy(zero_copy_only=False)[words.codes]]
        )

    def count_duplicates(items: np.ndarray, rows: np.ndarray) -> np.ndarray:
        keys = np.sort(rows << 40 | items.astype(np.int64) & ((1 << 40) - 1))
        return count_per_text(keys[1:][np.diff(keys) == 0] >> 40)

    def arcsine_ratio(count: np.ndarray, total: np.ndarray) -> np.ndarray:
        return np.arcsin(np.sqrt(count / np.maximum(total, 1)))

    features = {
        "length": np.log1p(n_words),
        "word_length": np.log1p(n_visible / np.maximum(n_words, 1)),
        "capitals": arcsine_ratio(
            char_counts["capital"], char_counts["capital"] + char_counts["small"]
        ),
        "digits": arcsine_ratio(char_counts["digit"], n_visible),
        "symbols": arcsine_ratio(char_counts["symbol"], n_visible),
        "stops": arcsine_ratio(char_counts["stop"], n_visible),
        "line_ends": arcsine_ratio(
            char_counts["line_end"], char_counts["line_end"] + n_words
        ),
        "short_words": arcsine_ratio(
            count_words(
                pc.less_equal(pc.utf8_length(words.distinct), _SHORT_WORD_LENGTH)
            ),
            n_words,
        ),
        "letterless_words": arcsine_ratio(
            n_words - count_words(pc.match_substring_regex(words.distinct, r"\pL")),
            n_words,
        ),
        "distinct_words": arcsine_ratio(
            n_words - count_duplicates(words.codes, rows), n_words
        ),
        "doubled_words": arcsine_ratio(
            count_per_text(
                rows[1:][(np.diff(words.codes) == 0) & (np.diff(rows) == 0)]
            ),
            n_words,
        ),
        "repeated_trigrams": arcsine_ratio(
            count_duplicates(trigrams, trigram_rows), n_words
        ),
    }
    matrix = np.column_stack([features[name] for name in STATISTIC_NAMES])
    return nest(matrix.ravel(), np.arange(len(texts) + 1) * len(STATISTIC_NAMES))


def _count_characters(texts: pa.Array) -> dict[str, np.ndarray]:
    """Count the characters in each text by character class."""
    char_codes, offsets = code_points(texts)
    class_ids = np.bincount(char_codes)
    for char_code in np.flatnonzero(class_ids):
        class_ids[char_code] = _CHAR_CLASSES.index(_classify_character(chr(char_code)))
    counts = np.bincount(
        offsets_to_row_indices(offsets) * len(_CHAR_CLASSES) + class_ids[char_codes],
        minlength=len(texts) * len(_CHAR_CLASSES),
    )
    return dict(zip(_CHAR_CLASSES, counts.reshape(-1, len(_CHAR_CLASSES)).T))


def _classify_character(character: str) -> str:
    if character.isspace():
        return "line_end" if character == "\n" else "space"
    if unicodedata.category(character)[0] in "LM":
        return "capital" if character.isupper() else "small"
    if character.isnumeric():
        return "digit"
    return "stop" if character in _PUNCTUATION else "symbol"
