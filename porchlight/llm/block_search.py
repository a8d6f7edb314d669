"""Blockwise top-k search: score every query block against every corpus block, then merge the results."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from porchlight.llm.tasks import one_group_per_task
from porchlight.operators.ordering import top_k_per_group

# One entry per query, in block order: the indices of its top rows within the corpus block, and their scores.
Hits = Iterator[tuple[np.ndarray, np.ndarray]]


def is_finite(vector: Column | str) -> Column:
    """Check that a vector is not null and has no null, infinite or NaN components."""
    return coalesce(
        forall(vector, lambda component: F.abs(component) < math.inf), lit(False)
    )


def top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` highest scores using a partial sort. Ties are broken by lowest index."""
    if len(scores) <= k:
        return np.arange(len(scores))
    threshold = np.partition(scores, -k)[-k]
    candidates = np.flatnonzero(scores >= threshold)
    return candidates[np.argsort(scores[candidates] == threshold, kind="stable")[:k]]


def search_in_blocks(
    queries_df: DataFrame,
    corpus_df: DataFrame,
    search_fn: Callable[[pa.RecordBatch, pa.RecordBatch], Hits],
    k: int,
    score_type: str,
    query_block_size: int,
    corpus_block_size: int,
) -> DataFrame:
    """Return the top ``k`` corpus rows per query as ``query_id``, ``rank`` (1-based), ``id`` and ``score``.

    Both inputs need a bigint ``id``. Rows with a null id are dropped, and the rest are deduplicated by id
    deterministically. Score ties are broken by lowest id.

    ``search_fn`` is called once per pair of query block and corpus block, both sorted by id. It should return ``k + 1``
    hits per query, because self-matches are removed afterwards. Blocks are hash-partitioned by id, so duplicate vectors
    are spread across all blocks.
    """
    queries_df, n_query_blocks = assign_blocks(queries_df, query_block_size)
    corpus_df, n_corpus_blocks = assign_blocks(corpus_df, corpus_block_size)
    block = col("block")
    n_cells = n_query_blocks * n_corpus_blocks
    query_cells = sequence(block * n_corpus_blocks, (block + 1) * n_corpus_blocks - 1)
    corpus_cells = sequence(block, lit(n_cells - 1), lit(n_corpus_blocks))

    def search_cell(query_block: pa.Table, corpus_block: pa.Table) -> pa.Table:
        if not len(query_block) or not len(corpus_block):
            return pa.table({})
        query_block = deduplicate_by_id(query_block)
        corpus_block = deduplicate_by_id(corpus_block)
        indices, scores = zip(*search_fn(query_block, corpus_block))
        query_ids = np.repeat(query_block["id"].to_numpy(), list(map(len, indices)))
        columns = [
            query_ids,
            corpus_block["id"].take(np.concatenate(indices)),
            np.concatenate(scores),
        ]
        return pa.table(columns, ["query_id", "id", "score"])

    hits_df = (
        one_group_per_task(
            queries_df.withColumn("cell", explode(query_cells)), "cell", n_cells
        )
        .cogroup(
            one_group_per_task(
                corpus_df.withColumn("cell", explode(corpus_cells)), "cell", n_cells
            )
        )
        .applyInArrow(search_cell, f"query_id bigint, id bigint, score {score_type}")
    )
    return top_k_hits(hits_df, k)


def top_k_hits(hits_df: DataFrame, k: int) -> DataFrame:
    """Rank each query's hits by score, excluding self-matches, and keep the top ``k``."""
    top_k_df = top_k_per_group(
        hits_df.filter("id <> query_id"), ["query_id"], [desc("score"), "id"], k
    )
    return top_k_df.select("query_id", col("place").alias("rank"), "id", "score")


def assign_blocks(df: DataFrame, block_size: int) -> tuple[DataFrame, int]:
    """Drop rows with a null id and assign the rest to a ``block`` by id hash. Return the rows and the block count."""
    df = df.filter(col("id").isNotNull())
    n_blocks = max(1, math.ceil(df.count() / block_size))
    block = pmod(xxhash64("id"), n_blocks).cast("int")
    aliased_columns = [col(name).alias(name) for name in df.columns]
    return (
        df.select(
            *aliased_columns,
            block.alias("block"),
            xxhash64(*df.columns).alias("precedence"),
        ),
        n_blocks,
    )


def deduplicate_by_id(block: pa.Table) -> pa.RecordBatch:
    """Sort a block by id and deduplicate it deterministically, keeping the row with the lowest ``precedence``."""
    order = np.lexsort((block["precedence"].to_numpy(), block["id"].to_numpy()))
    _, first_indices = np.unique(block["id"].to_numpy()[order], return_index=True)
    return block.take(order[first_indices]).combine_chunks().to_batches()[0]
