"""Approximate nearest neighbour search by cosine similarity, using multi-index hashing of learned binary codes.

The codes come from iterative quantization (Gong and Lazebnik, 2011), and the index follows Norouzi, Punjani and
Fleet, "Fast search in Hamming space with multi-index hashing", 2012.

Rows are partitioned into shards. Each shard is shuffled, encoded and indexed once, and the queries are then streamed
through it. Shards are searched in waves of increasing size, with each query's k-th best similarity carried forward as a
lower bound. As a result, most shards only need to be probed within a small Hamming radius.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    exists,
    explode,
    isnotnull,
    lit,
    min_by,
    sequence,
    xxhash64,
)

from porchlight.llm.arrays import lengths_to_offsets, concat_ranges, unnest
from porchlight.llm.block_search import (
    top_k_hits,
    top_k_indices,
    is_finite,
    assign_blocks,
    deduplicate_by_id,
)
from porchlight.llm.tasks import shuffle_cleanup
from porchlight.session import use_small_arrow_batches
from porchlight.workspace import materialize

CODE_BITS = 64
_SUBSTRING_BITS = 16
_N_SUBSTRINGS = CODE_BITS // _SUBSTRING_BITS
_ROTATION_STEPS = 30
_WAVE_GROWTH = 8
_HITS_SCHEMA = "query_id bigint, id bigint, score double"


def nearest_neighbours(
    queries: DataFrame,
    rows: DataFrame,
    k: int,
    recall: float = 0.95,
    sample_rows: int = 8192,
    block_rows: int = 1 << 16,
    first_wave: int = 16,
) -> DataFrame:
    """Return each query's approximate ``k`` nearest rows, as ``query_id``, ``rank``, ``id`` and exact cosine ``score``.

    Both inputs need an ``id`` and a ``vector``; other columns are ignored. The rotation is trained on at most
    ``sample_rows`` rows, and every row is indexed. Each query widens its Hamming radius until a row as similar as its
    k-th best would fall within it with probability ``recall``. All rows within the radius are reranked. A shard has
    about ``block_rows`` rows, and ``first_wave`` shards are searched before any bounds are shared between shards.

    Vectors that are null, zero or have a null or non-finite component are excluded, as is the row with the query's
    own id. Shorter vectors are zero-padded. Ties are broken by smallest id, duplicate ids count once, and the result
    is empty if either input is empty.
    """
    spark = rows.sparkSession
    use_small_arrow_batches(spark)
    rows, n_shards = assign_blocks(_filter_valid_vectors(rows), block_rows)
    # Each shard is a random subset of the rows, so sample from one shard to avoid sorting the full dataset.
    sample = (
        rows.filter("block = 0").orderBy(xxhash64("id"), "vector").limit(sample_rows)
    )
    sample = sample.toArrow()["vector"].combine_chunks()
    search = partial(
        _search_shard,
        rotation=learn_rotation(_to_matrix(sample)),
        k=k + 1,
        recall=recall,
    )
    canonical_vector = min_by("vector", xxhash64("id", "vector")).alias("vector")
    queries = materialize(
        _filter_valid_vectors(queries)
        .dropna(subset="id")
        .groupBy("id")
        .agg(canonical_vector)
    )

    top_hits = top_k_hits(spark.createDataFrame([], _HITS_SCHEMA), k)
    wave = range(n_shards)[:first_wave]
    while wave:
        min_scores = top_hits.filter(col("rank") == k).selectExpr(
            "query_id AS id", "score AS floor"
        )
        hits = _partition_rows_and_queries(
            rows, queries.join(min_scores, "id", "left"), wave
        ).mapInArrow(search, _HITS_SCHEMA)
        with shuffle_cleanup(spark):
            top_hits = materialize(
                top_k_hits(hits.unionByName(top_hits.drop("rank")), k)
            )
        wave = range(n_shards)[wave.stop : wave.stop * _WAVE_GROWTH]
    return top_hits


def learn_rotation(sample: np.ndarray) -> np.ndarray:
    """Learn a rotation, with one column per bit, that minimizes binary quantization error on the normalized sample."""
    normalized = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    centred = normalized - normalized.sum(axis=0) / max(len(sample), 1)

    def orthogonalize(matrix: np.ndarray) -> np.ndarray:
        u, _, vt = np.linalg.svd(matrix, full_matrices=False)
        return u @ vt

    rotation = orthogonalize(
        np.random.default_rng(0).standard_normal((sample.shape[1], CODE_BITS))
    )
    for _ in range(_ROTATION_STEPS):
        # Add the previous rotation to preserve it in directions that the sample does not span.
        rotation = orthogonalize(centred.T @ np.sign(centred @ rotation) + rotation)
    return rotation


class MultiIndex:
    """One hash table per code substring. Codes within radius r differ by at most r // m bits in one of the m tables."""

    def __init__(self, codes: np.ndarray):
        self._codes = codes
        self._tables = [
            (
                np.argsort(keys, kind="stable"),
                lengths_to_offsets(np.bincount(keys, minlength=1 << _SUBSTRING_BITS)),
            )
            for keys in _split_codes(codes)
        ]
        masks = np.arange(1 << _SUBSTRING_BITS)
        self._flips = [
            masks[np.bitwise_count(masks) == n_bits]
            for n_bits in range(_SUBSTRING_BITS + 1)
        ]

    def rings(self, code: np.uint64) -> Iterator[np.ndarray]:
        """Yield the sorted indices of all codes at Hamming distance 0, 1, 2 and so on.

        Each step widens one table's probe radius by one bit. Codes outside the probed buckets are never compared.
        """
        keys = _split_codes(np.array([code]))
        candidates = np.empty(0, np.int64)
        distances = np.empty(0, np.uint8)
        for radius in range(CODE_BITS + 1):
            n_flips, table_index = divmod(radius, _N_SUBSTRINGS)
            indices, offsets = self._tables[table_index]
            probes = self._flips[n_flips] ^ keys[table_index]
            hits = indices[
                concat_ranges(offsets[probes], offsets[probes + 1] - offsets[probes])
            ]
            candidates = np.append(candidates, hits)
            distances = np.append(distances, np.bitwise_count(self._codes[hits] ^ code))
            matches = np.sort(candidates[distances == radius])
            yield matches[np.diff(matches, prepend=-1) > 0]


class IndexedShard:
    """A shard's vectors and the index of their binary codes. ``n_reranked`` counts exact similarity computations."""

    def __init__(self, vectors: np.ndarray, rotation: np.ndarray, recall: float):
        self._vectors, self._rotation = vectors, rotation
        self._norms = np.sqrt(np.square(vectors).sum(axis=1))
        self._index = MultiIndex(self._encode(vectors))
        self._settled = _cosine_thresholds_by_radius(recall)
        self.n_reranked = 0

    def nearest(
        self, query: np.ndarray, k: int, floor: float = -math.inf
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and cosine scores of up to ``k`` approximate nearest vectors scoring at least ``floor``."""
        query_norm = np.sqrt(np.square(query).sum())
        n_dims = self._vectors.shape[1]
        top_indices = np.empty(0, np.int64)
        scores = np.empty(0)
        for radius, candidates in enumerate(
            self._index.rings(self._encode(query[None])[0])
        ):
            if len(candidates):
                self.n_reranked += len(candidates)
                # Unlike a matrix product, this sum rounds the same at any row position, so duplicates tie exactly.
                new_scores = (self._vectors[candidates] * query[:n_dims]).sum(
                    axis=1
                ) / (self._norms[candidates] * query_norm)
                top_indices = np.append(top_indices, candidates)
                scores = np.append(scores, new_scores)
                index_order = np.argsort(top_indices, kind="stable")
                selected = index_order[top_k_indices(scores[index_order], k)]
                top_indices = top_indices[selected]
                scores = scores[selected]
            if len(top_indices) == k:
                floor = max(floor, scores.min())
            if floor >= self._settled[radius]:
                break
        return top_indices[scores >= floor], scores[scores >= floor]

    def _encode(self, vectors: np.ndarray) -> np.ndarray:
        return (
            np.packbits(vectors[:, : len(self._rotation)] @ self._rotation > 0, axis=1)
            .view(np.uint64)
            .ravel()
        )


def _partition_rows_and_queries(
    rows: DataFrame, queries: DataFrame, wave: range
) -> DataFrame:
    """Create one partition per shard in the wave, with its rows followed by all queries. Only queries have a ``floor``."""
    blocks = explode(sequence(lit(wave.start), lit(wave.stop - 1)))
    shard_queries = queries.withColumn(
        "floor", coalesce("floor", lit(-math.inf))
    ).withColumn("block", blocks)
    combined = rows.filter(col("block").between(wave.start, wave.stop - 1)).unionByName(
        shard_queries, allowMissingColumns=True
    )
    return combined.repartitionById(
        len(wave), col("block") - wave.start
    ).sortWithinPartitions(isnotnull("floor"))


def _search_shard(
    batches: Iterator[pa.RecordBatch], rotation: np.ndarray, k: int, recall: float
) -> Iterator[pa.RecordBatch]:
    """Index a partition's rows, then run its queries batch by batch."""
    batches_with_counts = ((batch, batch["floor"].null_count) for batch in batches)
    chunks = (
        chunk
        for batch, n_rows in batches_with_counts
        for chunk in (batch[:n_rows], batch[n_rows:])
    )
    shard = None
    for is_index_data, group in groupby(
        filter(len, chunks), lambda chunk: chunk["floor"].null_count > 0
    ):
        if is_index_data:
            rows = deduplicate_by_id(pa.Table.from_batches(group))
            vectors = _to_matrix(rows["vector"], len(rotation))
            shard = IndexedShard(vectors, rotation, recall)
        elif shard:
            for query_batch in group:
                queries = zip(
                    _to_matrix(query_batch["vector"], vectors.shape[1]),
                    query_batch["floor"].to_pylist(),
                )
                indices, scores = zip(
                    *(shard.nearest(query, k, floor) for query, floor in queries)
                )
                query_ids = np.repeat(
                    query_batch["id"].to_numpy(), list(map(len, indices))
                )
                hit_cols = [
                    query_ids,
                    rows["id"].take(np.concatenate(indices)),
                    np.concatenate(scores),
                ]
                yield pa.record_batch(hit_cols, ["query_id", "id", "score"])


def _cosine_thresholds_by_radius(recall: float) -> np.ndarray:
    """Return, per radius, the minimum cosine at which a row's code falls within it with probability ``recall``.

    A random hyperplane separates two vectors with probability equal to their angle divided by pi.
    """
    angles = np.linspace(0, math.pi, 2001)
    flip_prob = angles / math.pi
    distance = np.arange(CODE_BITS + 1)[:, None]
    binomial_coeffs = np.array(
        [[float(math.comb(CODE_BITS, n))] for n in range(CODE_BITS + 1)]
    )
    cdf = np.cumsum(
        binomial_coeffs
        * flip_prob**distance
        * (1 - flip_prob) ** (CODE_BITS - distance),
        axis=0,
    )
    return np.where(cdf >= recall, np.cos(angles), np.inf).min(axis=1)


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    is_valid = is_finite("vector") & exists("vector", lambda component: component != 0)
    return rows.filter(is_valid).select(
        col("id").cast("bigint"), col("vector").cast("array<double>")
    )


def _to_matrix(vectors: pa.Array, min_width: int = 1) -> np.ndarray:
    components, offsets = unnest(vectors)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(vectors), lengths.max(initial=min_width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = components
    return matrix


def _split_codes(codes: np.ndarray) -> np.ndarray:
    """Split codes into 16-bit substrings, with one row per substring position."""
    return codes.view(np.uint16).reshape(-1, _N_SUBSTRINGS).T
