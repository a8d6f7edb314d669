"""Dictionary-encoded words for a batch of texts, so that each distinct word is processed only once."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from porchlight.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)

_SLOT_DTYPE = np.dtype(
    [("check", np.uint64), ("start", np.int32), ("length", np.int32)]
)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words, where text ``i`` is ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, offsets: np.ndarray) -> Words:
        """Dictionary-encode a flat array of words, with ``offsets`` marking the text boundaries."""
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @classmethod
    def of_lists(cls, word_lists: pa.Array) -> Words:
        """Dictionary-encode one word list per text, dropping empty strings and treating null lists as empty."""
        words = word_lists.flatten()
        non_empty = pc.binary_length(words).to_numpy() > 0
        offsets = lengths_to_offsets(word_lists.value_lengths().fill_null(0).to_numpy())
        return cls.of(words.filter(non_empty), lengths_to_offsets(non_empty)[offsets])

    @property
    def n_texts(self) -> int:
        return len(self.offsets) - 1

    def rows(self) -> np.ndarray:
        """Return the text index of each word occurrence."""
        return offsets_to_row_indices(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each word occurrence."""
        word_bytes = self.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )[self.codes]

    def substitute(self, values: np.ndarray, offsets: np.ndarray) -> Ragged:
        """Expand values and offsets per distinct word into values and offsets per text."""
        lengths = np.diff(offsets)[self.codes]
        return (
            values[concat_ranges(offsets[self.codes], lengths)],
            lengths_to_offsets(lengths)[self.offsets],
        )

    def split(self, separator: str) -> Words:
        """Split each word on the ``separator`` regex."""
        parts = self.of_lists(pc.split_pattern_regex(self.distinct, separator))
        return type(self)(parts.distinct, *self.substitute(parts.codes, parts.offsets))


def lower_words(texts: pa.Array) -> Words:
    """Lowercase the texts and split them on whitespace."""
    # Trim first: Arrow's splitter reads one byte past a trailing space and may then leave the space in the word.
    return Words.of_lists(
        pc.utf8_split_whitespace(pc.utf8_trim_whitespace(pc.utf8_lower(texts)))
    )


def fingerprints(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's 128-bit hash as two 64-bit halves."""
    word_bytes = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    halves = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, word_bytes)), np.uint64)
    return halves[::2], halves[1::2]


class WordCache:
    """Fixed-size, direct-mapped cache of the ids computed for each word.

    Each word maps to one slot and evicts any existing entry. The cache is cleared when the id buffer overflows.
    """

    def __init__(self, n_slots: int = 1 << 21, n_ids: int = 1 << 23):
        self._slots = np.zeros(n_slots, _SLOT_DTYPE)
        self._ids = np.empty(n_ids, np.uint32)
        self._n_ids = 0

    def look_up(self, words: pa.Array, compute: Callable[[pa.Array], Ragged]) -> Ragged:
        """Return the ids and offsets for distinct ``words``, calling ``compute`` on the cache misses."""
        slot_indices, checksums = fingerprints(words)
        slot_indices = (slot_indices % len(self._slots)).astype(np.int64)
        entries = self._slots[slot_indices]
        is_miss = entries["check"] != checksums
        ids, offsets = compute(words.filter(is_miss))

        entries["check"] = checksums
        entries["start"][is_miss], entries["length"][is_miss] = self._n_ids + offsets[
            :-1
        ], np.diff(offsets)
        id_buffer = self._remember(slot_indices[is_miss], entries[is_miss], ids)
        return id_buffer[
            concat_ranges(entries["start"], entries["length"])
        ], lengths_to_offsets(entries["length"])

    def _remember(
        self, slot_indices: np.ndarray, entries: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        """Return the cached ids followed by ``ids``. Store the new entries if they fit; otherwise clear the cache."""
        start, stop = self._n_ids, self._n_ids + len(ids)
        if stop > len(self._ids):
            self._slots[:], self._n_ids = 0, 0
            return np.append(self._ids[:start], ids.astype(np.uint32))
        self._slots[slot_indices], self._ids[start:stop], self._n_ids = (
            entries,
            ids,
            stop,
        )
        return self._ids
