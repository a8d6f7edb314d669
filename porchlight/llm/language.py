"""Language identification by word frequencies, backing off to character n-grams for unseen words.

The method is that of Jauhiainen, Linden and Jauhiainen, "HeLI, a word-based backoff method for language
identification", 2016.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    format_string,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    sequence,
    substring,
    when,
)

from porchlight.llm.arrays import (
    code_points,
    find,
    gram_hashes,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)
from porchlight.llm.tasks import count_words, map_texts, stored_meanwhile
from porchlight.llm.words import Words, lower_words
from porchlight.operators.joins import join_lookup

UNDETERMINED = "und"

# A feature's order is its n-gram length in characters. This sentinel order marks whole-word features.
_WHOLE_WORD = 0
# A feature missing from a language is scored as this many times rarer than the minimum retained frequency.
_ABSENCE_PENALTY = 10
# Spark's substring scans from the start of the string, so longer words are split into overlapping windows.
_WINDOW_GRAMS = 64


@dataclass(frozen=True)
class LanguageModel:
    """Language identification model with one entry per (feature, language) pair, sorted by feature hash.

    An entry's gain is the feature's log frequency in that language minus that of a missing feature. A language's
    coverage is the expected fraction of word occurrences in unseen text that are in its vocabulary.
    """

    languages: list[str]
    max_order: int
    hashes: np.ndarray
    entry_languages: np.ndarray
    gains: np.ndarray
    coverages: np.ndarray

    def predict(self, text: Column | str) -> Column:
        """Return a struct of each full text's most likely ``language`` and its posterior probability (``score``).

        Returns ``und`` with score 0 if the text is null or has no letters, or if the model has no languages.
        Ties go to the language that sorts first; all languages tie on a text in an unknown script.
        """
        return map_texts(self._predict, "struct<language: string, score: double>", text)

    def accepts(
        self, text: Column | str, min_score: float, significance_level: float = 1e-4
    ) -> Column:
        """Return whether each full text is in one of the model's languages. Texts predicted as ``und`` are rejected.

        The score must exceed ``min_score``. Scores only compare the model's languages, so any long text in the same
        script scores high. A text is therefore also rejected if its in-vocabulary rate is significantly below half
        the language's coverage, at ``significance_level``. A few rare words alone never cause a rejection.
        """

        def accept_batch(texts: pa.Array) -> pa.Array:
            words = _split_letter_words(texts)
            lang_ids, scores = self._likeliest(texts, words)
            is_known = (
                find(self.hashes, _feature_hashes(words.distinct, _WHOLE_WORD)[0]) >= 0
            )
            n_known = np.diff(lengths_to_offsets(is_known[words.codes])[words.offsets])
            p_values = _binomial_tail_bound(
                n_known,
                np.diff(words.offsets),
                np.append(self.coverages, 0)[lang_ids] / 2,
            )
            return pa.array(
                (lang_ids >= 0)
                & (scores > min_score)
                & (p_values >= significance_level)
            )

        return map_texts(accept_batch, "boolean", text)

    def _predict(self, texts: pa.Array) -> pa.Array:
        lang_ids, scores = self._likeliest(texts, _split_letter_words(texts))
        labels = np.array([*self.languages, UNDETERMINED], object)[lang_ids]
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), scores], ["language", "score"]
        )

    def _likeliest(
        self, texts: pa.Array, words: Words
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's most likely language index (-1 if undetermined) and its posterior probability."""
        lang_ids = np.full(len(texts), -1)
        scores = np.zeros(len(texts))
        if self.languages:
            rows = words.rows()
            gains = self._word_gains(words.distinct).T
            totals = np.column_stack(
                [np.bincount(rows, gain[words.codes], len(texts)) for gain in gains]
            )
            has_letters = (
                pc.match_substring_regex(texts, r"\pL")
                .fill_null(False)
                .to_numpy(zero_copy_only=False)
            )
            totals = totals[has_letters]
            lang_ids[has_letters] = totals.argmax(axis=1)
            scores[has_letters] = 1 / np.exp(
                totals - totals.max(axis=1, keepdims=True)
            ).sum(axis=1)
        return lang_ids, scores

    def _word_gains(self, words: pa.Array) -> np.ndarray:
        """Return the mean gain per word and language, backing off to the word's longest features in the model."""
        gains = np.zeros((len(words), len(self.languages)))
        unscored = np.arange(len(words))
        for order in (_WHOLE_WORD, *range(self.max_order, 0, -1)):
            tokens = words.take(unscored)
            if order > 1:
                tokens = pc.binary_join_element_wise(
                    " ", tokens.cast(pa.string()), " ", ""
                )
            hashes, rows = _feature_hashes(tokens, order)
            starts = np.searchsorted(self.hashes, hashes)
            n_entries = np.searchsorted(self.hashes, hashes, "right") - starts
            entries = concat_ranges(starts, n_entries)
            entry_rows = np.repeat(rows, n_entries)
            n_known = np.bincount(rows[n_entries > 0], minlength=len(unscored))
            gain_indices = (unscored[entry_rows], self.entry_languages[entries])
            np.add.at(gains, gain_indices, self.gains[entries] / n_known[entry_rows])
            unscored = unscored[n_known == 0]
        return gains


def fit_languages(
    examples: DataFrame, max_order: int = 4, min_share: float = 5e-6
) -> LanguageModel:
    """Fit a model on word and n-gram counts from ``text`` and ``lang``. Rows with a null in either are ignored.

    Each language keeps features whose relative frequency within their order is at least ``min_share``. This caps the
    model at 1 / ``min_share`` entries per language and order, regardless of corpus size. Rows are not deduplicated.
    """
    texts = examples.select(col("lang").alias("tag"), "text").dropna()
    with stored_meanwhile(
        _count_features(count_words(texts, _split_letter_words), max_order)
    ) as counts:
        totals = counts.groupBy("tag", "order").agg(F.sum("n").alias("total"))
        shares = (
            join_lookup(counts, totals, ["tag", "order"])
            .withColumn("share", col("n") / col("total"))
            .drop("total")
        )
        entries = shares.filter(col("share") >= min_share).toArrow()

    languages = sorted(entries["tag"].unique().to_pylist())
    orders = entries["order"].to_numpy()
    hashes = np.zeros(len(entries), np.uint64)
    for order in range(max_order + 1):
        hashes[orders == order] = _feature_hashes(
            entries["feature"].combine_chunks().filter(orders == order), order
        )[0]
    by_hash = np.argsort(hashes)
    entry_languages = pc.index_in(
        entries["tag"], pa.array(languages, pa.string())
    ).to_numpy()
    gains = np.log(entries["share"].to_numpy() * _ABSENCE_PENALTY / min_share)
    # Good-Turing estimate: words seen once approximate the probability mass of unseen words (Good, 1953).
    is_repeated = (orders == _WHOLE_WORD) & (entries["n"].to_numpy() > 1)
    coverages = np.bincount(
        entry_languages[is_repeated],
        entries["share"].to_numpy()[is_repeated],
        len(languages),
    )
    return LanguageModel(
        languages,
        max_order,
        hashes[by_hash],
        entry_languages[by_hash],
        gains[by_hash],
        coverages,
    )


def _binomial_tail_bound(
    n_successes: np.ndarray, n_trials: np.ndarray, success_rates: np.ndarray
) -> np.ndarray:
    """Return Hoeffding's bound on the probability of at most ``n_successes`` in ``n_trials`` at ``success_rates``."""
    shortfalls = np.maximum(success_rates * n_trials - n_successes, 0)
    return np.exp(-2 * shortfalls**2 / np.maximum(n_trials, 1))


def _count_features(word_counts: DataFrame, max_order: int) -> DataFrame:
    """Derive n-gram counts from word counts. For order 2 and above, words are padded with a space on each side."""
    order = col("order")
    padded = when(order > 1, concat(lit(" "), "word", lit(" "))).otherwise(col("word"))
    window_pattern = format_string(
        "(?=(.{1,%d})).{1,%d}", order + (_WINDOW_GRAMS - 1), lit(_WINDOW_GRAMS)
    )
    is_single_window = (order == _WHOLE_WORD) | (octet_length("word") <= _WINDOW_GRAMS)
    windows = when(is_single_window, array(padded)).otherwise(
        regexp_extract_all(padded, window_pattern)
    )
    return (
        word_counts.withColumn(
            "order", explode(sequence(lit(_WHOLE_WORD), lit(max_order)))
        )
        .select("tag", "n", "order", explode(windows).alias("spelling"))
        .withColumn(
            "width", when(order == _WHOLE_WORD, length("spelling")).otherwise(order)
        )
        .filter(col("width") <= length("spelling"))
        .withColumn(
            "start", explode(sequence(lit(1), length("spelling") - col("width") + 1))
        )
        .groupBy(
            "tag",
            "order",
            substring("spelling", col("start"), col("width")).alias("feature"),
        )
        .agg(F.sum("n").alias("n"))
    )


def _split_letter_words(texts: pa.Array) -> Words:
    return lower_words(texts).split(r"[^\pL\pM]+")


def _feature_hashes(tokens: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every feature of the given order and the index of its source token."""
    if order == _WHOLE_WORD:
        words = Words.of(tokens, np.arange(len(tokens) + 1))
        return words.hashes(), words.rows()
    points, offsets = code_points(tokens)
    return gram_hashes(points, offsets_to_row_indices(offsets), range(order))
