"""Exact top-k search by inner product, accumulating scores one term at a time."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_size,
    col,
    transform,
    when,
)
from pyspark.sql.types import IntegralType

from porchlight.llm.arrays import offsets_to_row_indices, unnest
from porchlight.llm.block_search import Hits, top_k_indices, is_finite, search_in_blocks

# Number of queries and rows scored at a time, sized to keep the score matrix in the CPU cache.
_TILE_QUERIES = 512
_STRIPE_ROWS = 128


def to_sparse_columns(vector: Column) -> list[Column]:
    """Convert a dense vector to ``terms`` (the indices of its non-zero components) and their ``weights``."""
    indices = transform(
        vector, lambda weight, index: when(~weight.eqNullSafe(0), index)
    )
    weights = F.filter(vector, lambda weight: ~weight.eqNullSafe(0))
    return [array_compact(indices).alias("terms"), weights.alias("weights")]


def exact_top_k(
    queries: DataFrame,
    rows: DataFrame,
    k: int,
    block_queries: int = 1 << 14,
    block_rows: int = 1 << 13,
) -> DataFrame:
    """Return each query's top ``k`` rows by inner product, as ``query_id``, ``rank``, ``id`` and ``score``.

    Both inputs hold sparse vectors: an ``id``, distinct integer ``terms`` and ``weights`` of the same length. Other
    columns are ignored. Scores are exact 64-bit integers if both inputs have integer weights, and doubles otherwise.
    Rows with no terms in common with the query score 0. Vectors with null or non-finite values are excluded, as is the
    row with the query's own id. Ties are broken by smallest id, duplicate ids count once, and the result is empty if
    either input is empty. An integer score that overflows 64 bits fails the job.
    """
    weight_types = [df.schema["weights"].dataType.elementType for df in (queries, rows)]
    score_type = (
        "bigint"
        if all(isinstance(weight_type, IntegralType) for weight_type in weight_types)
        else "double"
    )

    def filter_valid(df: DataFrame) -> DataFrame:
        sizes_match = array_size(array_distinct(array_compact("terms"))) == array_size(
            "weights"
        )
        return df.filter(
            sizes_match
            & (array_size("terms") == array_size("weights"))
            & is_finite("weights")
        ).select(
            col("id").cast("bigint"),
            col("terms").cast("array<bigint>"),
            col("weights").cast(f"array<{score_type}>"),
        )

    search = partial(_search_block, k=k + 1)
    return search_in_blocks(
        filter_valid(queries),
        filter_valid(rows),
        search,
        k,
        score_type,
        block_queries,
        block_rows,
    )


def _search_block(queries: pa.RecordBatch, rows: pa.RecordBatch, k: int) -> Hits:
    score_type = _score_type(queries, rows)
    for scores in _iter_query_scores(queries, rows, score_type):
        top_indices = top_k_indices(scores, k)
        yield top_indices, scores[top_indices].astype(
            np.result_type(score_type, np.int64)
        )


def _iter_query_scores(
    queries: pa.RecordBatch, rows: pa.RecordBatch, score_type: type
) -> Iterator[np.ndarray]:
    """Yield each query's scores against all rows, in query order."""
    stripes = [
        _InvertedIndex(rows.slice(start, _STRIPE_ROWS), score_type)
        for start in range(0, len(rows), _STRIPE_ROWS)
    ]
    for start in range(0, len(queries), _TILE_QUERIES):
        query_tile = _InvertedIndex(queries.slice(start, _TILE_QUERIES), score_type)
        yield from np.hstack(
            [stripe.accumulate(query_tile).T for stripe in stripes]
        ).copy(order="C")


class _InvertedIndex:
    """Mapping from each term to its postings: the indices of the vectors that contain it, and their weights."""

    def __init__(self, vectors: pa.RecordBatch, score_type: type):
        terms, offsets = unnest(vectors["terms"])
        order = np.argsort(terms, kind="stable")
        unique_terms, starts = np.unique(terms[order], return_index=True)
        indices = offsets_to_row_indices(offsets)[order]
        weights = unnest(vectors["weights"])[0][order].astype(score_type)
        self._lists = dict(
            zip(
                unique_terms.tolist(),
                zip(np.split(indices, starts[1:]), np.split(weights, starts[1:])),
            )
        )
        self._n_vectors = len(vectors)
        self._score_type = score_type

    def accumulate(self, queries: _InvertedIndex) -> np.ndarray:
        """Return a dense score matrix with one column per query, scattering each term's postings once for all queries."""
        scores = np.zeros((self._n_vectors, queries._n_vectors), self._score_type)
        for term, (query_indices, query_weights) in queries._lists.items():
            if term in self._lists:
                row_indices, weights = self._lists[term]
                dense_query_weights = np.zeros(queries._n_vectors, self._score_type)
                dense_query_weights[query_indices] = query_weights
                scores[row_indices] += weights[:, None] * dense_query_weights
        return scores


def _score_type(queries: pa.RecordBatch, rows: pa.RecordBatch) -> type:
    """Choose the narrowest dtype for the partial sums, which are bounded by the product of the inputs' maximum norms."""
    weights = [unnest(batch["weights"]) for batch in (queries, rows)]
    if weights[0][0].dtype.kind == "f":
        return np.float64
    squared_norms = [
        np.bincount(offsets_to_row_indices(offsets), np.square(values, dtype=float))
        for values, offsets in weights
    ]
    bound = math.sqrt(math.prod(norms.max(initial=1) for norms in squared_norms))
    if bound >= 2.0**62:
        _check_overflow(queries, rows)
    return np.int32 if bound < 2.0**30 else np.int64


def _check_overflow(queries: pa.RecordBatch, rows: pa.RecordBatch) -> None:
    """Raise ``OverflowError`` if a final score overflows 64 bits. Partial sums and self-match scores may wrap."""
    for query_id, scores in zip(
        queries["id"].to_numpy(), _iter_query_scores(queries, rows, np.float64)
    ):
        if (np.abs(scores[rows["id"].to_numpy() != query_id]) >= 2.0**63).any():
            raise OverflowError(
                f"a score of query {query_id} leaves 64 bits; give the weights as doubles"
            )
