"""SentencePiece encoding and decoding. Each distinct word's lattice is built with a join and solved with Viterbi."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_append,
    array_join,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    conv,
    desc,
    explode,
    expr,
    flatten,
    get,
    greatest,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    xxhash64,
)

from porchlight.functions.arrays import bind
from porchlight.llm.arrays import find, nest, lengths_to_offsets, concat_ranges, unnest
from porchlight.llm.pieces import PieceModel
from porchlight.llm.tasks import (
    count_words,
    map_slices,
    map_texts,
    store,
    stored_meanwhile,
    text_digest,
)
from porchlight.llm.words import Words, fingerprints

# A word is at most 1 KiB, so this fits at least the 4,096 most frequent words, regardless of their length.
_COMMON_WORD_BYTES = 4 << 20
# Each word has dozens of lattice edges, which the task holds in memory while grouping them.
_WORDS_PER_TASK = 20_000
_END_OF_WORD = -1

# Folds a word's edges, sorted by end position, into the best path to each position. Returns the final path's ids.
_VITERBI = """
    aggregate(
        edges,
        array(named_struct('cost', 0L, 'ids', CAST(array() AS ARRAY<INT>))),
        (best, edge) -> IF(
            get(best, edge.stop).cost <= get(best, edge.start).cost + edge.cost,
            best,
            array_append(
                IF(size(best) = edge.stop, best, slice(best, 1, edge.stop)),
                named_struct(
                    'cost', get(best, edge.start).cost + edge.cost,
                    'ids', array_append(get(best, edge.start).ids, edge.id)
                )
            )
        ),
        best -> element_at(best, -1).ids
    )
"""


def encode(
    docs: DataFrame,
    model: PieceModel,
    n_common: int = 1 << 18,
    sample_fraction: float = 0.1,
) -> DataFrame:
    """Encode each ``text``, returning ``doc_id``, token ``ids`` and the text's ``xxhash64`` for round-trip checks.

    Null text yields null ids and empty text an empty array. Long texts are not truncated. Ties between equally
    probable encodings go to the shortest, then to the one with the longest trailing pieces. Duplicate rows and rows
    with a null ``doc_id`` are preserved, other columns are ignored, and empty input returns no rows.

    Each distinct word is segmented once. Hot keys (up to ``n_common`` of the most frequent words in a sample of the
    texts) are sent to every task. The rest are joined back to their documents, so tuning does not affect the output.
    """
    texts = docs.select(
        "doc_id", "text", struct("doc_id", text_digest("text")).alias("key")
    )
    counts = count_words(
        texts.sample(sample_fraction, 0).withColumn("tag", lit("")), model.pre_tokens
    )
    with stored_meanwhile(_top_frequent_words(counts, n_common)) as top_words:
        common = _CommonWords(model, _build_lexicon(top_words, model).toArrow())

    missing = texts.select(
        "key", map_texts(common.missing_words, "array<string>", "text").alias("words")
    )
    # With a plain explode, Spark adds a filter for empty arrays, which would process every text a second time.
    with stored_meanwhile(
        missing.select("key", posexplode_outer("words").alias("place", "word"))
    ) as rare:
        delimited_ids = struct("place", array_append("ids", _END_OF_WORD).alias("ids"))
        ordered_ids = flatten(sort_array(collect_set(delimited_ids))["ids"]).alias(
            "rare_ids"
        )
        rare_ids = store(
            rare.join(_build_lexicon(rare, model), "word")
            .repartition("key")
            .groupBy("key")
            .agg(ordered_ids)
        )

    # Text dominates the shuffle size, and Zstandard makes it 25% smaller than Spark's default codec does.
    compressed = map_texts(_compress, "binary", "text").alias("packed")
    joined = texts.select("key", compressed, xxhash64("text").alias("xxhash64")).join(
        rare_ids, "key", "left"
    )
    ids = map_slices(
        lambda texts, rare: common.assemble(_decompress(texts), rare),
        "array<int>",
        "packed",
        "rare_ids",
    )
    return joined.select(
        "key.doc_id", when(col("packed").isNotNull(), ids).alias("ids"), "xxhash64"
    )


def decode(ids: Column | str, model: PieceModel) -> Column:
    """Decode each array of token ids back to the exact original text.

    Null input returns null. Control and out-of-range ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    # A character can span several ids, so concatenate the bytes first, representing each as one Latin-1 character.
    surfaces = split(
        lit("\u0100".join(surface.decode("latin-1") for surface in model.surfaces)),
        "\u0100",
    )
    raw_bytes = F.encode(
        array_join(transform(ids, lambda piece_id: get(surfaces, piece_id)), ""),
        "ISO-8859-1",
    )
    text = make_valid_utf8(raw_bytes.cast("string"))
    return bind(
        text,
        lambda prefixed: substr(prefixed, prefixed.startswith(" ").cast("int") + 1),
    )


def segment(words: DataFrame, model: PieceModel) -> DataFrame:
    """Add the token ``ids`` of each word's lowest-cost path. Rows must be distinct and have a non-empty ``word``."""
    input_cols = words.columns
    stop, start = col("stop"), col("start")
    starts = sequence(greatest(stop - model.longest_piece, lit(0)), stop - 1)
    # Sorting before the explode leaves the far more numerous edges sorted, so grouping costs one comparison per edge.
    substrings = (
        words.sortWithinPartitions(*input_cols)
        .withColumn("stop", explode(sequence(lit(1), length("word"))))
        .withColumn("start", explode(starts))
        .withColumn("piece", substring("word", start + 1, stop - start))
    )
    pieces = broadcast(words.sparkSession.createDataFrame(model.table))
    # Keep edges for out-of-vocabulary characters so that every word has a path. Their id is the negated position.
    edges = (
        substrings.join(pieces, "piece", "left")
        .filter(col("id").isNotNull() | (stop - start == 1))
        .withColumn(
            "cost", coalesce("cost", octet_length("piece") + lit(model.unknown_cost))
        )
        .withColumn(
            "edge", struct("stop", "start", "cost", coalesce("id", -stop).alias("id"))
        )
    )
    lattices = edges.groupBy(*input_cols).agg(
        sort_array(collect_list("edge")).alias("edges")
    )
    return lattices.select(
        *input_cols,
        bind(expr(_VITERBI), lambda ids: _apply_byte_fallback(ids, model)).alias("ids"),
    )


def _top_frequent_words(counts: DataFrame, max_words: int) -> DataFrame:
    """Return the most frequent words, limited by both ``max_words`` and the per-task byte budget."""
    order = [desc("n"), "word"]
    cumulative_bytes = F.sum(octet_length("word")).over(
        Window.partitionBy("tag").orderBy(order)
    )
    ranked = (
        counts.orderBy(order).limit(max_words).withColumn("n_bytes", cumulative_bytes)
    )
    return ranked.filter(col("n_bytes") <= _COMMON_WORD_BYTES).select("word")


def _build_lexicon(words: DataFrame, model: PieceModel) -> DataFrame:
    """Return the token ``ids`` of each distinct ``word``. The input should already be materialized."""
    n_partitions = (
        1 + words.select(approx_count_distinct("word")).first()[0] // _WORDS_PER_TASK
    )
    return segment(
        words.select("word").dropna().distinct().repartition(n_partitions, "word"),
        model,
    )


def _apply_byte_fallback(ids: Column, model: PieceModel) -> Column:
    """Replace each negative id with the ids of its character's UTF-8 bytes."""

    def expand_id(piece_id: Column) -> Column:
        hex_bytes = regexp_extract_all(
            F.hex(substring("word", -piece_id, 1)), lit(".."), 0
        )
        byte_ids = transform(
            hex_bytes, lambda byte: conv(byte, 16, 10).cast("int") + model.first_byte_id
        )
        return when(piece_id < 0, byte_ids).otherwise(array(piece_id))

    return when(array_min(ids) < 0, flatten(transform(ids, expand_id))).otherwise(ids)


def _compress(texts: pa.Array) -> pa.Array:
    compress = zstandard.ZstdCompressor(1).compress
    return pa.array(
        [text and compress(text) for text in texts.cast(pa.binary()).to_pylist()],
        pa.binary(),
    )


def _decompress(texts: pa.Array) -> pa.Array:
    decompress = zstandard.ZstdDecompressor().decompress
    return pa.array(
        [text and decompress(text) for text in texts.to_pylist()], pa.binary()
    ).view(pa.string())


class _CommonWords:
    """Lookup table of token ids for frequent words, sorted by word fingerprint and sent to every task."""

    def __init__(self, model: PieceModel, lexicon: pa.Table):
        keys, checksums = fingerprints(lexicon["word"].combine_chunks())
        order = np.argsort(keys)
        self._model = model
        # Append a sentinel checksum for index -1 (not found).
        self._keys = keys[order]
        self._checks = np.append(checksums[order], np.uint64(0))
        self._ids, self._offsets = unnest(lexicon["ids"].combine_chunks().take(order))

    def missing_words(self, texts: pa.Array) -> pa.Array:
        """Return each text's words that are not in the lookup table, in order."""
        words, indices = self._look_up(texts)
        return nest(
            words.distinct.take(words.codes[indices < 0]),
            lengths_to_offsets(indices < 0)[words.offsets],
        )

    def assemble(self, texts: pa.Array, missing_ids: pa.Array) -> pa.Array:
        """Assemble each text's ids, given the ids of its ``missing_words`` with ``_END_OF_WORD`` after each word."""
        words, indices = self._look_up(texts)
        is_common = indices >= 0
        rare_ids = unnest(missing_ids)[0]
        starts = self._offsets[indices]
        lengths = self._offsets[indices + 1] - starts
        lengths[~is_common] = (
            np.diff(np.flatnonzero(rare_ids == _END_OF_WORD), prepend=-1) - 1
        )

        ids = np.empty(lengths.sum(), np.int32)
        from_common = np.repeat(is_common, lengths)
        ids[from_common] = self._ids[
            concat_ranges(starts[is_common], lengths[is_common])
        ]
        ids[~from_common] = rare_ids[rare_ids != _END_OF_WORD]
        return nest(ids, lengths_to_offsets(lengths)[words.offsets])

    def _look_up(self, texts: pa.Array) -> tuple[Words, np.ndarray]:
        """Return the pre-tokenized words and each occurrence's index in the lookup table (-1 if not found)."""
        words = self._model.pre_tokens(texts)
        keys, checksums = fingerprints(words.distinct)
        order = np.argsort(keys)
        indices = np.empty(len(keys), np.int64)
        indices[order] = find(self._keys, keys[order])
        return (
            words,
            np.where(self._checks[indices] == checksums, indices, -1)[words.codes],
        )
