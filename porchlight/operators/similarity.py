"""Near-duplicate text detection using the Jaccard similarity of word shingles."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_size,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    md5,
    pmod,
    sequence,
    sort_array,
    transform,
    unhex,
    when,
    xxhash64,
)

from porchlight.functions.arrays import bind
from porchlight.functions.text import words
from porchlight.operators.arrow import convert_column
from porchlight.operators.columns import with_computed
from porchlight.operators.joins import join_lookup
from porchlight.workspace import materialize

# A pair with Jaccard similarity j shares a MinHash band with probability 1 - (1 - j^5)^32, or 99.7% at j = 0.7.
BANDS = 32
HASHES_PER_BAND = 5

SETS_PER_TILE = 64
COPIES_PER_CHUNK = 1000


def shingles(text: Column, width: int) -> Column:
    """Return the distinct ``width``-word shingles as sorted 64-bit hashes, or null if the text has too few words."""

    def hash_shingles(tokens: Column) -> Column:
        starts = sequence(lit(1), array_size(tokens) - (width - 1))
        hashes = transform(
            starts, lambda start: xxhash64(F.slice(tokens, start, width))
        )
        return when(array_size(tokens) >= width, sort_array(array_distinct(hashes)))

    return bind(words(text), hash_shingles)


def find_similar_pairs(texts: DataFrame, threshold: float, width: int = 3) -> DataFrame:
    """Find pairs ``id_a`` < ``id_b`` of (``id``, ``text``) rows whose exact ``similarity`` is at least ``threshold``.

    Texts with identical shingle sets are compared once and always paired. Other candidates come from MinHash LSH
    buckets, tuned for thresholds of 0.7 and above. Each bucket is split into tiles and each tile pair gets its own
    join key, so a bucket skewed by shared boilerplate is distributed across many tasks.
    """
    docs_df = with_computed(texts, "items", shingles(col("text"), width)).filter(
        col("items").isNotNull()
    )
    docs_df = materialize(
        docs_df.select(
            "id", "items", unhex(md5(col("items").cast("string"))).alias("set")
        )
    )
    n_chunks = ceil(count("*") / COPIES_PER_CHUNK).alias("chunks")
    sets = materialize(
        docs_df.groupBy("set", "items").agg(n_chunks, (count("*") > 1).alias("copied"))
    )

    def build_join_side(suffix: str) -> DataFrame:
        return sets.select(
            *(
                col(column).alias(f"{column}_{suffix}")
                for column in ("set", "chunks", "items")
            )
        )

    intersection_size = array_size(array_intersect("items_a", "items_b"))
    jaccard = intersection_size / (
        array_size("items_a") + array_size("items_b") - intersection_size
    )
    candidates_df = (
        _find_candidate_pairs(sets, threshold)
        .join(build_join_side("a"), "set_a")
        .join(build_join_side("b"), "set_b")
    )
    similar_df = with_computed(candidates_df, "similarity", jaccard).filter(
        col("similarity") >= threshold
    )
    identical_df = sets.filter("copied").select(
        "set", "chunks", "set", "chunks", lit(1.0)
    )
    set_pairs_df = similar_df.select(
        "set_a", "chunks_a", "set_b", "chunks_b", "similarity"
    ).union(identical_df)
    return _expand_to_id_pairs(set_pairs_df, docs_df, sets)


def _find_candidate_pairs(sets: DataFrame, threshold: float) -> DataFrame:
    """Find pairs of sets that share an LSH bucket and are close enough in size to reach ``threshold``."""
    sized_df = sets.select("set", array_size("items").alias("size"), "items")
    band_keys_df = materialize(
        convert_column(sized_df, "items", _band_keys, "buckets array<bigint>")
    )
    assignments_df = band_keys_df.select(
        "set", "size", explode("buckets").alias("bucket")
    )
    buckets_df = assignments_df.groupBy("bucket").count().filter("count > 1")
    tiled_df = join_lookup(
        assignments_df,
        buckets_df.select("bucket", ceil(col("count") / SETS_PER_TILE).alias("tiles")),
        ["bucket"],
    )

    def build_join_side(
        suffix: str, other_suffix: str, first_tile: Column, last_tile: Column
    ) -> DataFrame:
        side_columns = [
            col(column).alias(f"{column}_{suffix}")
            for column in ("set", "size", "tile")
        ]
        other_tiles = explode(sequence(first_tile, last_tile)).alias(
            f"tile_{other_suffix}"
        )
        return tiled_df.withColumn("tile", pmod(xxhash64("set"), "tiles")).select(
            "bucket", *side_columns, other_tiles
        )

    tile = col("tile")
    join_keys = ["bucket", "tile_a", "tile_b"]
    return (
        build_join_side("a", "b", tile, col("tiles") - 1)
        .join(build_join_side("b", "a", lit(0), tile).hint("merge"), join_keys)
        .filter("tile_a < tile_b OR set_a < set_b")
        .filter(least("size_a", "size_b") / greatest("size_a", "size_b") >= threshold)
        .select(
            least("set_a", "set_b").alias("set_a"),
            greatest("set_a", "set_b").alias("set_b"),
        )
        .distinct()
    )


def _band_keys(sets: pa.Array) -> list[pa.Array]:
    """Compute one hash per band of each set's MinHash signature."""
    shingle_hashes = sets.flatten().to_numpy().view(np.uint64)
    sizes = sets.value_lengths().to_numpy()
    offsets = np.cumsum(sizes) - sizes
    multipliers = (
        np.random.default_rng(0).integers(
            2**64, size=(BANDS, HASHES_PER_BAND), dtype=np.uint64
        )
        | 1
    )
    keys = np.zeros((len(sets), BANDS), np.uint64)
    for (band, _), multiplier in np.ndenumerate(multipliers):
        keys[:, band] += np.minimum.reduceat(shingle_hashes * multiplier, offsets)
    return [
        pa.ListArray.from_arrays(
            np.arange(len(sets) + 1) * BANDS, keys.ravel().view(np.int64)
        )
    ]


def _expand_to_id_pairs(
    set_pairs_df: DataFrame, docs_df: DataFrame, sets: DataFrame
) -> DataFrame:
    """Expand set pairs into ID pairs, salting the joins by chunk to spread heavily duplicated texts across tasks."""
    salted_df = join_lookup(
        docs_df.select("set", "id"),
        sets.filter("chunks > 1").select("set", "chunks"),
        ["set"],
        "left",
    )
    salted_df = salted_df.select(
        "set", pmod(xxhash64("id"), coalesce("chunks", lit(1))), "id"
    )
    pairs_df = set_pairs_df
    for side in "ab":
        join_keys = [f"set_{side}", f"chunk_{side}"]
        pairs_df = pairs_df.withColumn(
            join_keys[1], explode(sequence(lit(0), col(f"chunks_{side}") - 1))
        )
        pairs_df = pairs_df.repartition(*join_keys).join(
            salted_df.toDF(*join_keys, f"id_{side}"), join_keys
        )
    return pairs_df.filter("set_a <> set_b OR id_a < id_b").select(
        least("id_a", "id_b").alias("id_a"),
        greatest("id_a", "id_b").alias("id_b"),
        "similarity",
    )
