"""Packs documents into fixed-capacity sequences, splitting only documents that exceed the capacity."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    posexplode_outer,
    sort_array,
    struct,
    when,
    xxhash64,
)

from porchlight.llm.arrays import nest, lengths_to_offsets, pack_ragged, concat_ranges
from porchlight.llm.bin_plan import Plan, plan_sequences
from porchlight.llm.tasks import map_texts, store, worker_cache
from porchlight.llm.tokenizing import TextEncoder
from porchlight.operators.ordering import exclusive_running_sum

_ID_DTYPE = np.dtype("<u4")
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "n_pieces",
    "copies",
    "first_sequence",
    "first_offset",
)


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id`` and split into chunks of ``capacity`` tokens; the last may be shorter.

    Each chunk has a ``doc_id``, a zero-based index (``piece``), its ``start`` in the document, its ``length`` and its
    ``ids`` as little-endian uint32. Null or empty text yields one chunk containing only ``eos_id``. Every row is a
    document, even with a null or duplicate id, and other columns are ignored. Empty input returns no rows.
    """
    encoder = TextEncoder(tokenizer_path)
    cache = worker_cache()

    def chunk_batch(texts: pa.Array) -> pa.Array:
        ids, offsets = encoder.encode(texts, cache())
        ids = np.insert(ids, offsets[1:], eos_id)
        offsets = offsets + np.arange(len(offsets))
        n_chunks = -(-np.diff(offsets) // capacity)
        starts = np.repeat(offsets[:-1], n_chunks) + capacity * concat_ranges(
            np.zeros_like(n_chunks), n_chunks
        )
        return nest(
            pack_ragged(ids.astype(_ID_DTYPE, copy=False), np.append(starts, len(ids))),
            lengths_to_offsets(n_chunks),
        )

    chunks = docs.select(
        "doc_id", map_texts(chunk_batch, "array<binary>", "text").alias("pieces")
    )
    return chunks.select(
        "doc_id", posexplode_outer("pieces").alias("piece", "ids")
    ).selectExpr(
        "doc_id",
        "piece",
        f"piece * {capacity}L AS start",
        f"octet_length(ids) DIV {_ID_DTYPE.itemsize} AS length",
        "ids",
    )


def assign_to_sequences(chunks: DataFrame, capacity: int) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and a contiguous ``offset`` within it, overwriting those columns if present.

    Every ``length`` must be between 1 and ``capacity``. The packing plan is computed once for the whole corpus from
    the histogram of chunk lengths. Chunks of equal length fill their slots in a deterministic, value-based order.
    """
    spark = chunks.sparkSession
    chunks = store(chunks.drop("sequence_id", "offset"))
    valid_length = when(col("length").between(1, capacity), col("length"))
    counts = np.zeros(capacity + 1, np.int64)
    for length, n_chunks in chunks.groupBy(valid_length).count().collect():
        if length is None:
            raise ValueError(f"{n_chunks} pieces have no length from 1 to {capacity}")
        counts[length] = n_chunks
    slots = spark.createDataFrame(_slots(plan_sequences(counts)))

    # Lengths can be heavily skewed, especially toward the capacity, so rank the chunks of each length in blocks.
    rows = chunks.select("length", struct("*").alias("row"))
    block = pmod(xxhash64("row"), int(spark.conf.get("spark.sql.shuffle.partitions")))
    return (
        exclusive_running_sum(rows, ["length"], block, ["row"], lit(1), "rank")
        .join(broadcast(slots), "length")
        .withColumn("turn", col("rank") - col("first_rank"))
        .filter("turn >= 0 AND turn < n_pieces")
        .selectExpr(
            "row.*",
            "first_sequence + turn DIV copies AS sequence_id",
            "first_offset + turn % copies * length AS offset",
        )
    )


def assemble_sequences(assigned_chunks: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id``, keeping the chunks' ``doc_ids`` and ``offsets`` for attention masks."""
    chunks = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    return (
        assigned_chunks.groupBy("sequence_id")
        .agg(chunks)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _slots(plan: Plan) -> pa.Table:
    """Return one row per (pattern, length). Each length has at most a few patterns, so this is safe to broadcast."""
    slots = []
    assigned_counts = Counter()
    first_sequence = 0
    for pattern, n_sequences in plan:
        offset = 0
        for length, copies in pattern:
            slots.append(
                (
                    length,
                    assigned_counts[length],
                    copies * n_sequences,
                    copies,
                    first_sequence,
                    offset,
                )
            )
            assigned_counts[length] += copies * n_sequences
            offset += copies * length
        first_sequence += n_sequences
    return pa.table(
        list(np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T), _SLOT_COLUMNS
    )
