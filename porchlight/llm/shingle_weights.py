"""TF-IDF weights of word shingles, using corpus-wide document frequencies.

Most shingles occur only once, so one row per shingle would be several times larger than the input. Instead, each block
of texts shuffles its distinct shingles to the reducers as packed arrays and receives their counts in the same order.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData

from porchlight.llm.arrays import find, gram_hashes, pack_ragged, unpack
from porchlight.llm.tasks import one_group_per_task, text_slices
from porchlight.llm.words import lower_words

ITEM_DTYPE = np.dtype([("shingle", "<u8"), ("weight", "<f4"), ("n_texts", "<f4")])

# Unicode scripts that do not separate words with spaces.
_UNSPACED_SCRIPTS = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}]"
)
# A hash's high bits select its reducer. The low 48 bits distinguish it from the few million others in that partition.
_SHUFFLE_HASH_DTYPE = np.dtype([("low", "<u4"), ("middle", "<u2")])
_VECTORS_SCHEMA = (
    "digest binary, total double, shared double, rarity double, items binary"
)


@dataclass(frozen=True)
class _Postings:
    """One entry per distinct (text, shingle) pair: the shingle hash, row index into ``digests`` and sublinear TF."""

    digests: pa.Array
    shingles: np.ndarray
    rows: np.ndarray
    tf: np.ndarray


def shingle_vectors(
    blocks: GroupedData,
    n_blocks: int,
    n_texts: int,
    shingle_size: int,
    min_idf: float,
    min_shared: float,
) -> DataFrame:
    """Compute TF-IDF shingle vectors for ``n_texts`` rows of ``digest`` and ``text``, grouped by ``block``.

    A shingle's weight is (1 + ln tf) * IDF, where IDF is ln((1 + n_texts) / df) rescaled to [``min_idf``, 1].
    ``total`` is a text's total weight and ``rarity`` is its mean IDF. ``items`` holds only the shingles that also occur
    in another text, sorted, and ``shared`` is their total weight. Since shared / total is an upper bound on a text's
    similarity to any other, texts whose ratio is below ``min_shared`` are filtered out.
    """

    def build_count_requests(block: pa.Table) -> pa.Table:
        shingles, local_doc_freqs = _distinct_shingles(
            _iter_postings(block, shingle_size)
        )
        lower_bounds = np.arange(n_blocks, dtype=np.uint64) * np.uint64(
            (2**64 - 1) // n_blocks
        )
        offsets = np.append(np.searchsorted(shingles, lower_bounds), len(shingles))
        truncated_hashes = np.empty(len(shingles), _SHUFFLE_HASH_DTYPE)
        truncated_hashes["low"], truncated_hashes["middle"] = shingles, shingles >> 32
        requests = {
            "counter": np.arange(n_blocks, dtype=np.int32),
            "block": pa.repeat(block["block"][0], n_blocks),
            "shingles": pack_ragged(truncated_hashes, offsets),
            "counts": pack_ragged(local_doc_freqs, offsets),
        }
        return pa.table(requests).filter(np.diff(offsets) > 0)

    def vectorize_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        batches = list(_iter_postings(block, shingle_size))
        doc_freqs = unpack(
            responses.sort_by("counter")["counts"].combine_chunks(), np.float32
        )[0]
        # Append a sentinel frequency for index -1, which marks a shingle that occurs in only one text.
        vocab, doc_freqs = _distinct_shingles(batches)[0][doc_freqs > 1], np.append(
            doc_freqs[doc_freqs > 1], np.float32(1)
        )
        idf = 1 - (1 - min_idf) * np.log(doc_freqs) / np.log(1 + n_texts)
        return pa.concat_tables(
            _apply_tf_idf(batch, vocab, doc_freqs, idf, min_shared) for batch in batches
        ).combine_chunks()

    requests_df = blocks.applyInArrow(
        build_count_requests, "counter int, block int, shingles binary, counts binary"
    )
    grouped_requests = one_group_per_task(requests_df, "counter", n_blocks)
    responses_df = grouped_requests.applyInArrow(
        _sum_block_counts, "counter int, block int, counts binary"
    )
    return blocks.cogroup(
        one_group_per_task(responses_df, "block", n_blocks)
    ).applyInArrow(vectorize_block, _VECTORS_SCHEMA)


def _sum_block_counts(requests: pa.Table) -> pa.Table:
    """Replace per-block counts with global counts. Even a frequent shingle is shuffled only once per block."""
    hashes, offsets = unpack(requests["shingles"].combine_chunks(), _SHUFFLE_HASH_DTYPE)
    _, shingle_ids = np.unique(
        hashes["middle"].astype(np.int64) << 32 | hashes["low"], return_inverse=True
    )
    totals = np.bincount(
        shingle_ids, unpack(requests["counts"].combine_chunks(), np.float32)[0]
    ).astype(np.float32)
    return requests.select(["counter", "block"]).append_column(
        "counts", pack_ragged(totals[shingle_ids], offsets)
    )


def _apply_tf_idf(
    postings: _Postings,
    vocab: np.ndarray,
    doc_freqs: np.ndarray,
    idf: np.ndarray,
    min_shared: float,
) -> pa.Table:
    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(postings.rows, values, len(postings.digests)).astype(
            np.float64
        )

    vocab_indices = find(vocab, postings.shingles)
    weights = postings.tf * idf[vocab_indices]
    shared_indices = np.flatnonzero(vocab_indices >= 0)
    shared_indices = shared_indices[
        np.lexsort((vocab_indices[shared_indices], postings.rows[shared_indices]))
    ]
    items = np.empty(len(shared_indices), ITEM_DTYPE)
    items["shingle"], items["weight"] = (
        postings.shingles[shared_indices],
        weights[shared_indices],
    )
    items["n_texts"] = doc_freqs[vocab_indices[shared_indices]]

    total_weight = sum_per_text(weights)
    shared_weight = sum_per_text(weights * (vocab_indices >= 0))
    vectors = {
        "digest": postings.digests,
        "total": total_weight,
        "shared": shared_weight,
        "rarity": total_weight / np.maximum(sum_per_text(postings.tf), 1),
        "items": pack_ragged(
            items,
            np.searchsorted(
                postings.rows[shared_indices], np.arange(len(total_weight) + 1)
            ),
        ),
    }
    return pa.table(vectors).filter(
        (total_weight > 0) & (shared_weight >= min_shared * total_weight)
    )


def _distinct_shingles(batches: Iterable[_Postings]) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's sorted distinct shingles and their document frequencies within the block."""
    shingles = np.concatenate([postings.shingles for postings in batches])
    shingles.sort()
    is_run_start, doc_freqs = _runs(shingles)
    return shingles[is_run_start], doc_freqs


def _iter_postings(block: pa.Table, shingle_size: int) -> Iterator[_Postings]:
    for texts in (
        batch[chunk]
        for batch in block.to_batches()
        for chunk in text_slices(batch["text"])
    ):
        shingles, rows = _hash_shingles(texts["text"], shingle_size)
        # Pack the row index into the hash's low bits so a single sort groups duplicate shingles within each text.
        row_bits = len(texts).bit_length()
        keys = shingles >> row_bits << row_bits | rows.astype(np.uint64)
        order = np.argsort(keys)
        is_run_start, term_freqs = _runs(keys[order])
        unique_indices = order[is_run_start]
        yield _Postings(
            texts["digest"],
            shingles[unique_indices],
            rows[unique_indices].astype(np.int32),
            1 + np.log(term_freqs),
        )


def _hash_shingles(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and row index of every ``shingle_size``-word shingle. A shorter text yields a single shingle.

    In scripts written without spaces, each character is treated as a word.
    """
    words = lower_words(pc.replace_substring_regex(texts, _UNSPACED_SCRIPTS, r" \0 "))
    hashes = words.hashes()
    rows = words.rows()
    lengths = np.diff(words.offsets)
    results = [gram_hashes(hashes, rows, range(shingle_size))]
    for length in set(lengths[(lengths > 0) & (lengths < shingle_size)].tolist()):
        length_mask = lengths[rows] == length
        results.append(
            gram_hashes(hashes[length_mask], rows[length_mask], range(length))
        )
    return tuple(map(np.concatenate, zip(*results)))


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask marking the start of each run of equal values, and the run lengths."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    duplicate_indices = np.flatnonzero(~is_run_start)
    lengths = np.ones(len(values) - len(duplicate_indices), np.float32)
    np.add.at(
        lengths,
        duplicate_indices - np.arange(1, len(duplicate_indices) + 1),
        np.float32(1),
    )
    return is_run_start, lengths
