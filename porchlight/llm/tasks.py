"""Batching, partitioning and materialization helpers shared by the corpus operators."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    make_valid_utf8,
    sha2,
    substring,
    unhex,
)

from porchlight.llm.arrays import slice_by_size
from porchlight.llm.words import WordCache, Words
from porchlight.session import temporary_settings, use_small_arrow_batches
from porchlight.workspace import new_temp_path, scratch_folder

# Target size of a slice of texts, which limits per-task memory usage. A single larger text is not split.
_SLICE_BYTES = 384 << 10
_SLICES_PER_TOTAL = 128


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a batch of texts into slices of roughly ``_SLICE_BYTES`` bytes."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), _SLICE_BYTES)


def map_slices(
    func: Callable[..., pa.Array], return_type: str, *columns: Column | str
) -> Column:
    """Apply ``func`` as an Arrow UDF to slices of ``columns``, sized by the byte length of the first column."""

    def process_batch(*arrays: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(*(array[chunk] for array in arrays))
                for chunk in text_slices(arrays[0])
            ]
        )

    use_small_arrow_batches(SparkSession.active())
    return arrow_udf(process_batch, return_type)(*columns)


def map_texts(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column | str
) -> Column:
    """Apply ``map_slices`` to a text column, replacing invalid UTF-8 with U+FFFD."""
    return map_slices(func, return_type, make_valid_utf8(text))


def text_digest(text: Column | str) -> Column:
    """Return the first 128 bits of the text's SHA-256 hash, for use as a join key. Null text is treated as empty."""
    return unhex(substring(sha2(coalesce(text, lit("")), 256), 1, 32)).alias("digest")


def count_words(texts: DataFrame, tokenize: Callable[[pa.Array], Words]) -> DataFrame:
    """Count occurrences (``n``) of each ``word`` per ``tag``, given a ``text`` column and a non-null ``tag`` column.

    Counts are pre-aggregated per slice and then per task, so even a frequent word shuffles only one row per task.
    """
    column_names = ["tag", "word", "n"]

    def count_slice(tags: pa.Array, words: Words) -> pa.Table:
        tags = tags.dictionary_encode()
        packed_keys = (
            tags.indices.to_numpy().astype(np.int64)[words.rows()] << 32
        ) | words.codes
        keys, counts = np.unique(packed_keys, return_counts=True)
        return pa.table(
            [
                tags.dictionary.take(keys >> 32),
                words.distinct.take(keys & 0xFFFFFFFF),
                counts,
            ],
            column_names,
        )

    def merge_counts(partial_counts: list[pa.Table]) -> list[pa.RecordBatch]:
        totals = (
            pa.concat_tables(partial_counts)
            .group_by(column_names[:2], use_threads=False)
            .aggregate([("n", "sum")])
        )
        return (
            totals.rename_columns(column_names)
            .combine_chunks()
            .to_batches(1 + len(totals) // _SLICES_PER_TOTAL)
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_counts, output_queue = [], deque()
        for rows in (
            batch[chunk] for batch in batches for chunk in text_slices(batch["text"])
        ):
            if len(partial_counts) == _SLICES_PER_TOTAL:
                output_queue += merge_counts(partial_counts)
                partial_counts = []
            partial_counts.append(count_slice(rows["tag"], tokenize(rows["text"])))
            # Emit one small batch of totals per input slice so that output keeps pace with input.
            if output_queue:
                yield output_queue.popleft()
        yield from output_queue
        if partial_counts:
            yield from merge_counts(partial_counts)

    use_small_arrow_batches(texts.sparkSession)
    texts = texts.select("tag", make_valid_utf8("text").alias("text"))
    partial_counts_df = texts.mapInArrow(
        count_partition, "tag string, word string, n bigint"
    )
    return partial_counts_df.groupBy("tag", "word").agg(F.sum("n").alias("n"))


def worker_cache() -> Callable[[], WordCache]:
    """Return a getter for a cache that is local to each Python worker and reused across tasks."""
    # A worker retains a broadcast value for as long as its tasks reference it.
    cache_broadcast = SparkSession.active().sparkContext.broadcast([])

    def get_cache() -> WordCache:
        if not cache_broadcast.value:
            cache_broadcast.value.append(WordCache())
        return cache_broadcast.value[0]

    return get_cache


def one_group_per_task(rows: DataFrame, number: str, n_groups: int) -> GroupedData:
    """Group by a zero-based integer column with one group per partition, avoiding the skew of hash partitioning."""
    return rows.repartitionById(n_groups, number).groupBy(number)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Temporarily make Spark delete shuffle files when each action completes, not at a later garbage collection."""
    return temporary_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def store(rows: DataFrame) -> DataFrame:
    """Write a large intermediate result to the shared directory as compressed Parquet and read it back."""
    return _materialize_to_parquet(rows, new_temp_path(rows.sparkSession, "corpus"))


@contextmanager
def stored_meanwhile(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a result like ``store``, but keep the files only until the context exits."""
    with scratch_folder(rows.sparkSession, "corpus") as path:
        yield _materialize_to_parquet(rows, path)


def _materialize_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    with shuffle_cleanup(rows.sparkSession):
        rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
