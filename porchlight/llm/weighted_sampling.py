"""Weighted MinHash: Ioffe, "Improved consistent sampling, weighted minhash and L1 sketching", 2010."""

from __future__ import annotations

import numpy as np

from porchlight.llm.arrays import mix64

_ELEMENTS_PER_STEP = 128


class ConsistentWeightedSampler:
    """Samples weighted sets. The collision probability of two sets' samples is their weighted Jaccard similarity."""

    def __init__(self, n_samples: int):
        self._multipliers = (
            np.random.default_rng(0).integers(
                1 << 64, size=(5, n_samples, 1), dtype=np.uint64
            )
            | 1
        )

    def sample(self, elements: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return a hash of each sample's element and quantized log weight (``t`` in the paper).

        ``elements`` must be 64-bit hashes and ``weights`` must be positive.
        """
        sample_indices = np.arange(self._multipliers.shape[1])
        min_log_a = np.full(len(sample_indices), np.inf)
        samples = np.zeros(len(sample_indices), np.uint64)
        for start in range(0, len(elements), _ELEMENTS_PER_STEP):
            chunk = slice(start, start + _ELEMENTS_PER_STEP)
            u1, u2, u3, u4, beta = self._uniforms(elements[chunk])
            r, c = -np.log(u1 * u2), -np.log(u3 * u4)
            t = np.floor(np.log(weights[chunk], dtype=np.float32) / r + beta)
            log_a = np.log(c) - r * (t - beta + 1)

            min_indices = log_a.argmin(axis=1)
            candidates = elements[chunk][min_indices] + t[
                sample_indices, min_indices
            ].astype(np.int64).view(np.uint64)
            samples = np.where(
                log_a[sample_indices, min_indices] < min_log_a, candidates, samples
            )
            min_log_a = np.minimum(log_a[sample_indices, min_indices], min_log_a)
        return mix64(samples ^ self._multipliers[0, :, 0])

    def _uniforms(self, elements: np.ndarray) -> np.ndarray:
        """Return five uniform values in (0, 1) per sample and element. An element gets the same values in every set."""
        bits = (self._multipliers * elements >> 41).astype(np.int32)
        return (bits.astype(np.float32) + 0.5) * np.float32(2**-23)
