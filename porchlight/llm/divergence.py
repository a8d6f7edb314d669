"""Audit how term distributions differ between the sources of each language.

Each source's smoothed term distribution is a column of shares (probabilities scaled to integers) over its language's
vocabulary. Sources are compared by the L1 distance between their columns. Counts repeat often, especially zero, so the
vocabulary is reordered to make equal counts adjacent and the columns are run-length encoded. Comparing a pair then
costs one multiplication per interval where both columns are constant, and terms missing from a source need no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    greatest,
    inline,
    lit,
    make_valid_utf8,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from porchlight.llm.arrays import lengths_to_offsets, pack_ragged, unpack
from porchlight.llm.tasks import store, text_slices
from porchlight.llm.words import Words
from porchlight.operators.joins import join_lookup
from porchlight.operators.ordering import top_k_per_group
from porchlight.session import use_small_arrow_batches
from porchlight.workspace import materialize

GROUP_KEYS = ["lang", "source"]

# Number of text slices per partial aggregation, and maximum number of rows per output batch.
_SLICES_PER_TOTAL = 48
_ROWS_PER_BATCH = 8192


@dataclass(frozen=True)
class SmoothingConfig:
    """Settings for vocabulary filtering and additive smoothing.

    A language's vocabulary is the V terms that occur in at least ``min_documents`` of its documents. Out of N total
    occurrences of those terms, one that occurs n times has the share 1 + floor(scale * (n + prior) / (N + prior * V)).
    """

    min_documents: int = 30
    prior: int = 5
    scale: int = 10**9

    def share(self, count_expr: str, total_expr: str) -> Column:
        """Return the exact smoothed share. Requires an ``n_terms`` column, and uses decimals to avoid 64-bit overflow."""
        numerator = f"CAST({count_expr} + {self.prior} AS DECIMAL(19)) * {self.scale}"
        return expr(
            f"1 + {numerator} DIV greatest({total_expr} + {self.prior} * n_terms, 1)"
        )


def audit_sources(
    docs: DataFrame,
    smoothing: SmoothingConfig = SmoothingConfig(),
    top_terms: int = 50,
    block_cells: int = 1 << 17,
) -> DataFrame:
    """Return two rankings per ``lang`` and ``source``, as rows of ``part``, ``item``, ``value`` and 1-based ``rank``.

    Part ``pair`` ranks all other sources of the language by their distance. Part ``term`` ranks the ``top_terms`` terms
    whose share in the source most exceeds their share in the language. Ties are broken by item, in UTF-8 byte order.

    Only ``text``, ``lang`` and ``source`` are read, and nulls are treated as empty strings. Texts are not truncated and
    rows are not deduplicated. A source without terms has a uniform distribution, distances are 0 in a language with an
    empty vocabulary, and empty input returns no rows. ``block_cells`` is the approximate number of counts per task and
    does not affect the result.
    """
    cleaned_cols = [
        make_valid_utf8(coalesce(name, lit(""))).alias(name)
        for name in (*GROUP_KEYS, "text")
    ]
    docs = docs.select(cleaned_cols)
    counts = store(count_vocabulary_terms(docs, smoothing.min_documents))
    groups = materialize(_group_totals(docs, counts))
    cells = join_lookup(counts, groups, GROUP_KEYS).withColumn(
        "share", smoothing.share("n", "n_in_group")
    )

    sort_order = [desc("value"), "item"]
    pairs = pair_distances(
        run_length_encode_columns(cells, groups, smoothing, block_cells)
    )
    pairs = pairs.withColumn(
        "place", row_number().over(Window.partitionBy(GROUP_KEYS).orderBy(*sort_order))
    )
    excess_share = (col("share") - smoothing.share("n_of_term", "n_in_lang")).alias(
        "value"
    )
    overrepresented = cells.select(
        *GROUP_KEYS, col("term").alias("item"), excess_share
    ).filter("value > 0")
    terms = top_k_per_group(overrepresented, GROUP_KEYS, sort_order, top_terms)
    rankings = pairs.withColumn("part", lit("pair")).unionByName(
        terms.withColumn("part", lit("term"))
    )
    return rankings.select(
        *GROUP_KEYS, "part", "item", "value", col("place").alias("rank")
    )


def split_terms(texts: pa.Array) -> Words:
    """Tokenize texts into runs of ASCII letters and non-ASCII characters, lowercasing only A to Z."""
    data, offsets = unpack(pc.ascii_lower(texts), np.uint8)
    in_term = (data >= 0x80) | ((data >= ord("a")) & (data <= ord("z")))
    prev_in_term = np.append(False, in_term)
    prev_in_term[offsets] = False
    is_start = in_term & ~prev_in_term[:-1]
    term_bytes = data[in_term]
    terms = pack_ragged(
        term_bytes, np.append(np.flatnonzero(is_start[in_term]), len(term_bytes))
    ).view(pa.string())
    return Words.of(terms, np.searchsorted(np.flatnonzero(is_start), offsets))


def count_vocabulary_terms(docs: DataFrame, min_documents: int) -> DataFrame:
    """Count each vocabulary ``term`` per group that contains it (``n``) and per language (``n_of_term``).

    Counts are pre-aggregated within each task, so large sources and frequent terms do not cause key skew.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slice_counts = (
            _document_terms(batch[row_slice])
            for batch in batches
            for row_slice in text_slices(batch["text"])
        )
        for chunk in batched(slice_counts, _SLICES_PER_TOTAL):
            by_term = pa.concat_tables(chunk).group_by(
                [*GROUP_KEYS, "term"], use_threads=False
            )
            totals = by_term.aggregate([("n", "sum"), ([], "count_all")])
            yield from totals.rename_columns(
                [*GROUP_KEYS, "term", "n", "n_docs"]
            ).to_batches(_ROWS_PER_BATCH)

    use_small_arrow_batches(docs.sparkSession)
    term_window = Window.partitionBy("lang", "term")
    return (
        docs.mapInArrow(
            count_partition,
            "lang string, source string, term string, n bigint, n_docs bigint",
        )
        .repartition("lang", "term")
        .groupBy(*GROUP_KEYS, "term")
        .agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))
        .withColumns(
            {
                "n_of_term": F.sum("n").over(term_window),
                "n_docs": F.sum("n_docs").over(term_window),
            }
        )
        .filter(col("n_docs") >= min_documents)
        .drop("n_docs")
    )


def run_length_encode_columns(
    cells: DataFrame, groups: DataFrame, smoothing: SmoothingConfig, block_cells: int
) -> DataFrame:
    """Run-length encode each group's distribution per vocabulary ``block``, as run ``ends`` and ``shares``."""
    n_blocks = greatest(ceil(col("n_cells") / block_cells), lit(1))
    cells = cells.select(
        *GROUP_KEYS, pmod(xxhash64("term"), n_blocks).alias("block"), "term", "share"
    )
    blocks = explode(sequence(lit(0), n_blocks - 1)).alias("block")
    groups = groups.select(
        *GROUP_KEYS, blocks, smoothing.share("0", "n_in_group").alias("unseen_share")
    )
    schema = "lang string, source string, block bigint, ends array<bigint>, shares array<bigint>"
    return (
        cells.groupBy("lang", "block")
        .cogroup(groups.groupBy("lang", "block"))
        .applyInArrow(encode_block, schema)
    )


def encode_block(cells: pa.Table, groups: pa.Table) -> pa.Table:
    """Sort a block's terms lexicographically by their per-source shares, then run-length encode each source's column.

    The lowest-cardinality column is the primary sort key, which tends to give the fewest runs (Lemire and Kaser,
    "Reordering columns for smaller indexes", 2011). Only one dense column is materialized at a time.
    """
    vocabulary = pc.unique(cells["term"])
    term_indices = pc.index_in(cells["term"], vocabulary).to_numpy()
    shares = cells["share"].to_numpy()
    sources = pc.index_in(cells["source"], groups["source"]).to_numpy()
    rows_by_source = np.split(
        np.argsort(sources),
        lengths_to_offsets(np.bincount(sources, minlength=len(groups)))[1:-1],
    )
    unseen_shares = groups["unseen_share"].to_numpy()

    def build_dense_column(source: int) -> np.ndarray:
        values = np.full(len(vocabulary), unseen_shares[source])
        values[term_indices[rows_by_source[source]]] = shares[rows_by_source[source]]
        return values

    order = np.arange(len(vocabulary))
    for source in np.argsort(
        [-len(np.unique(shares[source_rows])) for source_rows in rows_by_source]
    ):
        order = order[np.argsort(build_dense_column(source)[order], kind="stable")]
    runs = zip(
        *(_runs(build_dense_column(source)[order]) for source in range(len(groups)))
    )
    ends, run_shares = (pa.array(arrays, pa.list_(pa.int64())) for arrays in runs)
    return (
        groups.select([*GROUP_KEYS, "block"])
        .append_column("ends", ends)
        .append_column("shares", run_shares)
    )


def pair_distances(encoded_columns: DataFrame) -> DataFrame:
    """Compute the L1 distance (``value``) from each group to every other source (``item``) in its language."""

    def compare_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = pa.concat_batches(batches)
        runs = [
            [field.values.to_numpy() for field in column]
            for column in zip(block["ends"], block["shares"])
        ]
        for i, source_runs in enumerate(runs):
            distances = pa.array(
                [
                    _run_length_distance(*source_runs, *other_runs)
                    for other_runs in runs[:i]
                ],
                pa.int64(),
            )
            pairs = block.select(GROUP_KEYS)[:i].append_column(
                "item", pa.repeat(block["source"][i], i)
            )
            yield pairs.append_column("value", distances)

    symmetric_pairs = inline(
        expr("array(struct(source, item), struct(item AS source, source AS item))")
    )
    return (
        encoded_columns.groupBy("lang", "block")
        .applyInArrow(
            compare_block, "lang string, source string, item string, value bigint"
        )
        .select("lang", symmetric_pairs, "value")
        .groupBy(*GROUP_KEYS, "item")
        .agg(F.sum("value").alias("value"))
    )


def _group_totals(docs: DataFrame, counts: DataFrame) -> DataFrame:
    """Return each group's token count, with its language's token count, vocabulary size and number of non-zero cells."""
    group_totals = counts.groupBy(GROUP_KEYS).agg(F.sum("n").alias("n_in_group"))
    lang_totals = counts.groupBy("lang").agg(
        F.sum("n").alias("n_in_lang"),
        count_distinct("term").alias("n_terms"),
        count("*").alias("n_cells"),
    )
    return (
        docs.select(GROUP_KEYS)
        .distinct()
        .join(group_totals, GROUP_KEYS, "left")
        .join(lang_totals, "lang", "left")
        .fillna(0)
    )


def _document_terms(docs: pa.RecordBatch) -> pa.Table:
    """Return one row per document and distinct term, with the group keys and the term frequency."""
    words = split_terms(docs["text"])
    pairs, term_counts = np.unique(words.rows() << 32 | words.codes, return_counts=True)
    group_cols = {name: docs[name].take(pairs >> 32) for name in GROUP_KEYS}
    return pa.table(
        {
            **group_cols,
            "term": words.distinct.take(pairs & 0xFFFFFFFF),
            "n": term_counts,
        }
    )


def _runs(shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    last_indices = np.flatnonzero(np.diff(shares, append=0))
    return last_indices + 1, shares[last_indices]


def _run_length_distance(
    ends: np.ndarray,
    shares: np.ndarray,
    other_ends: np.ndarray,
    other_shares: np.ndarray,
) -> int:
    """Compute the L1 distance between two run-length encoded columns.

    Both columns are constant between consecutive merged run boundaries. A shared boundary adds a zero-length interval.
    """
    boundaries = np.sort(np.concatenate([ends, other_ends]), kind="stable")
    differences = (
        shares[np.searchsorted(ends, boundaries)]
        - other_shares[np.searchsorted(other_ends, boundaries)]
    )
    return np.abs(differences) @ np.diff(boundaries, prepend=0)
