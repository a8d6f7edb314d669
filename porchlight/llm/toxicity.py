"""A toxicity classifier: logistic regression over hashed word n-grams and skip-grams, trained with FTRL-proximal.

The optimiser follows McMahan et al., "Ad click prediction: a view from the trenches", 2013.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    xxhash64,
)

from porchlight.llm.arrays import find, gram_hashes
from porchlight.llm.slot_sums import add_sparse, sum_over_shards, to_sparse
from porchlight.llm.tasks import map_texts, stored_meanwhile, text_slices
from porchlight.llm.words import lower_words

# Words get a separate range of hash slots, so the far more numerous pairs cannot collide with a predictive word.
_WORD_SLOTS = 3 << 20
_PAIR_SLOTS = 1 << 20
_BIAS_SLOT = _WORD_SLOTS + _PAIR_SLOTS
_N_SLOTS = _BIAS_SLOT + 1
# Bigrams, and skip-grams with a gap of one or two words.
_PAIR_SHAPES = ((0, 1), (0, 2), (0, 3))
# Longer words also emit a prefix of this length as a stem feature, so unseen inflections are recognised.
_STEM_LETTERS = 5
# Above this word count, feature values are scaled down with the square root of the text length.
_FULL_WEIGHT_WORDS = 256
# Smoothing prior: each feature starts as if seen in this many documents that are toxic at the base rate.
_PRIOR_DOCUMENTS = 10
_MIN_SHARDS = 4


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse model: the sorted slots with non-zero weights after L1 regularisation, and those weights."""

    slots: np.ndarray
    weights: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability of label 1 for each text, without truncation. Null or empty texts use only the bias."""
        return map_texts(self._score, "double", text)

    def _score(self, texts: pa.Array) -> pa.Array:
        rows, slots, values = _extract_features(texts)
        weights = np.append(self.weights, 0)[find(self.slots, slots)]
        return pa.array(_sigmoid(np.bincount(rows, weights * values, len(texts))))


@dataclass(frozen=True)
class Ftrl:
    """FTRL-proximal hyperparameters. The per-coordinate learning rate is ``alpha / (beta + sqrt_n)``.

    The optimiser state has two rows: ``z``, the adjusted sum of each coordinate's gradients, and ``sqrt_n``, the
    square root of the sum of its squared gradients.
    """

    alpha: float = 1.0
    beta: float = 0.5
    l1: float = 1.0
    l2: float = 0.01

    def weights(self, z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        """Compute the weights from the optimiser state. A weight is exactly zero while ``abs(z) <= l1``."""
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + sqrt_n) / self.alpha + self.l2
        )

    def learn(
        self, state: np.ndarray, slots: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        """Update the state in place with one example. Its slots must be distinct."""
        z, sqrt_n = state[0][slots], state[1][slots]
        weights = self.weights(z, sqrt_n)
        gradient = (_sigmoid(weights @ values) - label) * values
        new_sqrt_n = np.sqrt(sqrt_n * sqrt_n + gradient * gradient)
        state[0][slots] = z + gradient - (new_sqrt_n - sqrt_n) / self.alpha * weights
        state[1][slots] = new_sqrt_n


def fit_toxicity(
    examples: DataFrame,
    optimiser: Ftrl = Ftrl(),
    epochs: int = 3,
    shard_bytes: int = 32 << 20,
) -> ToxicityModel:
    """Train a classifier on the ``text`` of all rows with a ``label`` of 0 or 1.

    Rows with null or other labels are ignored, null text is treated as empty, and rows are deduplicated. With no
    examples, every score is 0.5. The model does not depend on row order or partitioning.

    Shards train in parallel waves. All shards in a wave start from the same state, and each coordinate is then averaged
    over the shards that contain that feature. Shards that start from a zero state each overfit their own rare features,
    so the first epoch warms up with waves that double in size. This keeps sparsity and accuracy roughly independent of
    ``shard_bytes``. Each later epoch is a single wave.

    Features are scaled by their log-count ratio between the classes (Wang and Manning, "Baselines and bigrams",
    2012), so the many neutral words in a long text do not outweigh a few predictive ones.
    """
    labelled_df = examples.filter(col("label").isin(0, 1))
    text = make_valid_utf8(coalesce("text", lit("")))
    # The input is usually a join with all documents. Materializing it frees that shuffle before the next one starts.
    with (
        stored_meanwhile(
            labelled_df.select(text.alias("text"), col("label").cast("int"))
        ) as input_df,
        stored_meanwhile(input_df.distinct()) as distinct_df,
    ):
        return _train(
            distinct_df.withColumn("turn", xxhash64("text", "label")),
            optimiser,
            epochs,
            shard_bytes,
        )


def _train(
    examples: DataFrame, optimiser: Ftrl, epochs: int, shard_bytes: int
) -> ToxicityModel:
    n_examples, n_toxic, n_bytes = examples.agg(
        count("*"), count_if(col("label") == 1), F.sum(octet_length("text"))
    ).first()
    n_shards = max(_MIN_SHARDS, math.ceil((n_bytes or 0) / shard_bytes))
    examples = examples.withColumn("shard", pmod("turn", n_shards).cast("int"))

    clean_counts, toxic_counts = sum_over_shards(
        examples, n_shards, _count_documents, (2, _N_SLOTS)
    )
    base_rate = (n_toxic + 1) / (n_examples + 2)
    scales = np.log(
        (toxic_counts / base_rate + _PRIOR_DOCUMENTS)
        / (clean_counts / (1 - base_rate) + _PRIOR_DOCUMENTS)
    )
    scales[_BIAS_SLOT] = 1
    state = np.zeros((2, _N_SLOTS), np.float32)
    for wave in _schedule_waves(n_shards, epochs):
        state += _mean_state_delta(examples, wave, optimiser, scales, state)
    weights = optimiser.weights(*state) * scales
    return ToxicityModel(np.flatnonzero(weights), weights[weights != 0])


def _schedule_waves(n_shards: int, epochs: int) -> Iterator[range]:
    """Yield ranges of shards to train in parallel. No wave after the first is larger than all earlier ones combined."""
    n_done = 0
    while n_done < epochs * n_shards:
        wave = range(n_done % n_shards, n_shards)[: max(n_done, _MIN_SHARDS)]
        n_done += len(wave)
        yield wave


def _count_documents(shard: pa.Table) -> np.ndarray:
    counts = np.zeros((2, _N_SLOTS), np.float32)
    for slots, _, label in _iter_examples(shard):
        counts[label][slots] += 1
    return counts


def _mean_state_delta(
    examples: DataFrame,
    wave: range,
    optimiser: Ftrl,
    scales: np.ndarray,
    state: np.ndarray,
) -> np.ndarray:
    """Train one wave and return the state delta, averaged per slot over the shards that updated it."""
    # Rows 0-1 hold the state and row 2 the scales. Each shard adds a row 3 to flag the slots it updates.
    broadcast_state = examples.sparkSession.sparkContext.broadcast(
        to_sparse(np.vstack([state, scales]))
    )

    def train_shard(shard: pa.Table) -> np.ndarray:
        local_state = np.zeros((4, _N_SLOTS), np.float32)
        add_sparse(local_state[:3], broadcast_state.value)
        for slots, values, label in _iter_examples(shard):
            optimiser.learn(local_state, slots, values * local_state[2][slots], label)
            local_state[3][slots] = 1
        add_sparse(local_state[:3], broadcast_state.value, -1)
        local_state[2] = local_state[3]
        return local_state[:3]

    shard_offset = col("shard") - wave.start
    wave_df = examples.filter(shard_offset.between(0, len(wave) - 1)).withColumn(
        "shard", shard_offset
    )
    sums = sum_over_shards(wave_df, len(wave), train_shard, (3, _N_SLOTS))
    broadcast_state.destroy(blocking=True)
    return sums[:2] / np.maximum(sums[2], 1)


def _iter_examples(shard: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Yield the slots, values and label of each example in a deterministic pseudo-random order."""
    for batch in shard.sort_by("turn").to_batches():
        for row_slice in text_slices(batch["text"]):
            labels = batch["label"][row_slice].to_pylist()
            rows, slots, values = _extract_features(batch["text"][row_slice])
            for label, (start, stop) in zip(
                labels, pairwise(np.searchsorted(rows, np.arange(len(labels) + 1)))
            ):
                yield slots[start:stop], values[start:stop], label


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, slot and value of each text's features, sorted by row. Values use log-scaled term frequency."""
    words = lower_words(texts).split(r"[^\pL\pM\pN]+")
    hashes, rows = words.hashes(), words.rows()
    stem_hashes = replace(
        words, distinct=pc.utf8_slice_codeunits(words.distinct, 0, _STEM_LETTERS)
    ).hashes()
    packed_keys = [
        np.arange(len(texts)) << 32 | _BIAS_SLOT,
        rows << 32 | (hashes % _WORD_SLOTS).astype(np.int64),
        (rows << 32 | (~stem_hashes % _WORD_SLOTS).astype(np.int64))[
            stem_hashes != hashes
        ],
    ]
    for shape in _PAIR_SHAPES:
        pair_hashes, pair_rows = gram_hashes(hashes, rows, shape)
        packed_keys.append(
            pair_rows << 32
            | _WORD_SLOTS + (pair_hashes & (_PAIR_SLOTS - 1)).astype(np.int64)
        )
    packed_keys, counts = np.unique(np.concatenate(packed_keys), return_counts=True)
    rows = packed_keys >> 32
    slots = packed_keys & 0xFFFFFFFF
    length_norms = np.sqrt(
        np.maximum(np.diff(words.offsets) / _FULL_WEIGHT_WORDS, 1), dtype=np.float32
    )
    values = (1 + np.log(counts, dtype=np.float32)) / length_norms[rows]
    return rows, slots, np.where(slots == _BIAS_SLOT, 1, values)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
