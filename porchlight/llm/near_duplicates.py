"""Near-duplicate clustering by the weighted Jaccard similarity of TF-IDF word shingles.

Exact duplicates are merged first. Distinct texts are sketched with consistent weighted sampling, and texts that match
on a band of samples share an LSH bucket. Two texts are joined by an edge if they share a bucket and their exact
similarity meets the threshold. Each connected component is a cluster.

Texts in a bucket are first compared with its pivot (the most typical text), which resolves a group of near duplicates
in linear time. An exact prefix filter on the rarest shingles then separates texts that only share boilerplate.
Candidate pairs are generated only between clusters still unresolved after both steps, and are verified per tile pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    inline_outer,
    least,
    lit,
    lpad,
    make_valid_utf8,
    octet_length,
    pmod,
    sequence,
    struct,
    unhex,
    xxhash64,
)

from porchlight.llm.arrays import find, nest, lengths_to_offsets
from porchlight.llm.shingle_weights import ITEM_DTYPE, shingle_vectors
from porchlight.llm.tasks import shuffle_cleanup, stored_meanwhile, text_digest
from porchlight.llm.weighted_sampling import ConsistentWeightedSampler
from porchlight.operators.components import connected_components, relabel
from porchlight.operators.joins import salted_join
from porchlight.workspace import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

_ROW_OVERHEAD_BYTES = 32
# Bounds are relaxed by this much so that rounding errors never prune a matching pair.
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class MatchingConfig:
    """Similarity and partitioning settings for near-duplicate detection.

    A shingle present in every text has ``least_idf`` times the weight of a unique one. Without this floor, the more
    copies a text has, the more an edit would dominate its weight. With the defaults, two texts with an unweighted
    similarity of 5/6 meet the threshold in any corpus, and two below 16/21 never do.

    By default, a pair at the threshold shares no band with probability (1 - 0.8^5)^32, or three in a million.
    Each task gets ``block_bytes`` of text or ``tile_texts`` texts of a bucket; neither setting affects the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    least_idf: float = 0.8
    bands: int = 32
    samples_per_band: int = 5
    block_bytes: int = 12 << 20
    tile_texts: int = 128


def near_duplicate_classes(
    docs: DataFrame, matching: MatchingConfig = MatchingConfig()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``class_id``, the minimum ``doc_id`` in its near-duplicate cluster.

    Only ``doc_id`` and ``text`` are read. Words are lowercased and texts are never truncated. In Chinese and other
    unspaced scripts, each character is a word. A text shorter than a shingle is treated as one shingle, and a text
    without words matches only exact duplicates. Null text is treated as empty. ``class_id`` is null only if every id
    in the cluster is null. Duplicate rows are preserved but count once in document frequencies. Empty input returns
    no rows.
    """
    members, texts, canonical = _cluster_documents(docs, matching)
    class_ids = salted_join(texts, canonical, ["component"]).select(
        "digest", col("keeper.doc_id").alias("class_id")
    )
    return salted_join(members, class_ids, ["digest"]).select("doc_id", "class_id")


def drop_near_duplicates(
    docs: DataFrame, matching: MatchingConfig = MatchingConfig()
) -> DataFrame:
    """Keep one unmodified row per ``near_duplicate_classes`` cluster, choosing one with the minimum ``doc_id``."""
    *_, canonical = _cluster_documents(docs, matching)
    canonical = canonical.select(struct("keeper.doc_id", "keeper.digest").alias("key"))
    keyed = docs.select(
        struct("doc_id", text_digest("text")).alias("key"), struct("*").alias("row")
    )
    return keyed.join(canonical, "key", "semi").dropDuplicates(["key"]).select("row.*")


def _cluster_documents(
    docs: DataFrame, matching: MatchingConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return ``doc_id`` and ``digest`` per row, ``component`` per digest and the canonical ``keeper`` per component."""
    with shuffle_cleanup(docs.sparkSession):
        n_bytes = coalesce(octet_length("text"), lit(0)) + _ROW_OVERHEAD_BYTES
        members = materialize(
            docs.select("doc_id", text_digest("text"), n_bytes.alias("n_bytes"))
        )
        texts, corpus_stats = materialize_with_metrics(
            members.groupBy("digest").agg(
                F.min("doc_id").alias("doc_id"), F.sum("n_bytes").alias("n_bytes")
            ),
            n_texts=count("*"),
            n_bytes=coalesce(F.sum("n_bytes"), lit(0)),
        )
        with stored_meanwhile(
            _vectors(docs, texts, matching, **corpus_stats)
        ) as vectors:
            components = _find_components(_add_sketches(vectors, matching), matching)
        texts = texts.join(components, "digest", "left").withColumn(
            "component", coalesce("component", "digest")
        )
        rank = struct(col("doc_id").isNull().alias("nameless"), "doc_id", "digest")
        texts = materialize(texts.select("digest", "component", rank.alias("rank")))
    return (
        members,
        texts,
        materialize(texts.groupBy("component").agg(F.min("rank").alias("keeper"))),
    )


def _vectors(
    docs: DataFrame,
    texts: DataFrame,
    matching: MatchingConfig,
    n_texts: int,
    n_bytes: int,
) -> DataFrame:
    """Build a weighted shingle vector for each distinct text that may have a match."""
    shuffle_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_blocks = max(shuffle_partitions, math.ceil(n_bytes / matching.block_bytes))
    # Fewer than n_blocks texts can have duplicates totaling more than a block. Drop those duplicates before shuffling.
    hot_keys = texts.filter(col("n_bytes") > n_bytes / n_blocks).select(
        "digest", col("doc_id").alias("first_id")
    )
    blocks = (
        docs.select(
            "doc_id",
            text_digest("text"),
            make_valid_utf8(coalesce("text", lit(""))).alias("text"),
        )
        .join(broadcast(hot_keys), "digest", "left")
        .filter("first_id IS NULL OR doc_id = first_id")
        .select(
            pmod(xxhash64("digest"), n_blocks).cast("int").alias("block"),
            "digest",
            "text",
        )
        .repartitionById(n_blocks, "block")
        .distinct()
        .groupBy("block")
    )
    min_shared = matching.threshold - _TOLERANCE
    return shingle_vectors(
        blocks,
        n_blocks,
        n_texts,
        matching.shingle_words,
        matching.least_idf,
        min_shared,
    )


def _add_sketches(vectors: DataFrame, matching: MatchingConfig) -> DataFrame:
    """Add each vector's LSH ``buckets`` and a ``node`` id that sorts the most typical texts first."""
    sampler = ConsistentWeightedSampler(matching.bands * matching.samples_per_band)

    def hash_bands(
        digests: pa.Array, unique_weights: pa.Array, item_lists: pa.Array
    ) -> pa.Array:
        bands = np.zeros((len(digests), matching.bands), np.uint64)
        for row, (digest, unique_weight, packed) in enumerate(
            zip(digests, unique_weights.to_pylist(), item_lists)
        ):
            items = np.frombuffer(packed.as_buffer(), ITEM_DTYPE)
            if unique_weight > 0:
                # Shingles unique to this text can never match, so sample them as one item with their combined weight.
                items = np.append(
                    items,
                    np.array(
                        (int.from_bytes(digest.as_py()[:8]), unique_weight, 1),
                        ITEM_DTYPE,
                    ),
                )
            bands[row] = (
                sampler.sample(items["shingle"].copy(), items["weight"])
                .reshape(matching.bands, -1)
                .sum(1)
            )
        return nest(
            bands.ravel().view(np.int64), np.arange(len(digests) + 1) * matching.bands
        )

    buckets = arrow_udf(hash_bands, "array<bigint>")(
        "digest", col("total") - col("shared"), "items"
    )
    rarity_prefix = unhex(lpad(F.hex((col("rarity") * (1 << 20)).cast("int")), 8, "0"))
    return vectors.withColumns(
        {"node": concat(rarity_prefix, "digest"), "buckets": buckets}
    )


def _find_components(sketches: DataFrame, matching: MatchingConfig) -> DataFrame:
    """Return the connected ``component`` of each sketched ``digest``."""
    banded = materialize(sketches.select("node", "total", "shared", "buckets"))
    members = banded.select(
        "node", "total", "shared", explode("buckets").alias("bucket")
    )
    buckets = (
        members.groupBy("bucket")
        .agg(F.min("node").alias("pivot"), count("*").alias("size"))
        .filter("size > 1")
    )
    members = materialize(
        salted_join(members, buckets, ["bucket"]).filter("node <> pivot")
    )

    def filter_matches(pairs: DataFrame) -> DataFrame:
        return pairs.filter(col("similarity") >= matching.threshold)

    pivot_pairs = _compare_with_pivots(
        materialize(members.selectExpr("pivot AS a", "node AS b").distinct()), sketches
    )
    clusters = sketches.select("digest", "node", col("node").alias("component"))
    clusters = materialize(
        relabel(
            clusters, "component", connected_components(filter_matches(pivot_pairs))
        )
    )

    pivot_scores = pivot_pairs.selectExpr("a AS pivot", "b AS node", "similarity")
    members = materialize(
        members.filter("size > 2")
        .join(pivot_scores, ["pivot", "node"])
        .join(clusters.drop("digest"), "node")
    )
    unresolved = (
        _filter_multi_component_buckets(members)
        .select("node", "component", "shared")
        .distinct()
    )
    candidates, n_candidates = materialize_with_count(
        _group_by_prefix_filter(materialize(unresolved), sketches, matching)
    )
    if n_candidates:
        members = materialize(
            members.join(candidates, "node").withColumn(
                "bucket", xxhash64("bucket", "family")
            )
        )
        component_edges = filter_matches(
            _compare_in_tiles(_generate_candidate_pairs(members, matching), sketches)
        )
        merged = connected_components(
            component_edges.selectExpr("component_a AS a", "component_b AS b")
        )
        clusters = relabel(clusters, "component", merged)
    return clusters.select("digest", "component")


def _filter_multi_component_buckets(members: DataFrame) -> DataFrame:
    """Keep members of buckets with multiple components, adding the bucket's ``size`` and ``largest`` component."""
    mixed_buckets = (
        members.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(struct("count", "component")).alias("most"),
            F.sum("count").alias("size"),
        )
        .filter("size > most.count")
        .selectExpr("bucket", "size", "most.component AS largest")
    )
    return salted_join(members.drop("size"), mixed_buckets, ["bucket"])


def _group_by_prefix_filter(
    texts: DataFrame, sketches: DataFrame, matching: MatchingConfig
) -> DataFrame:
    """Group the nodes' components so that every match falls within one ``family``. Isolated components are dropped.

    With shingles ordered rarest first, the overlap of two texts is bounded by either one's remaining weight at their
    first common shingle. A match at threshold t needs an overlap of t / (1 + t) of their combined weight (Xiao et al.,
    "Efficient similarity joins for near duplicate detection", 2008). Both texts must therefore have enough remaining
    weight at that shingle to match the lowest-weight text indexed under it.
    """
    threshold = matching.threshold - _TOLERANCE
    overlap_ratio = threshold / (1 + threshold)
    prefixes = arrow_udf(
        _rare_shingle_prefixes, "array<struct<shingle: bigint, left: double>>"
    )("items", col("total") * threshold)
    postings = materialize(
        texts.join(sketches, "node")
        .select("component", "total", inline_outer(prefixes))
        .dropna()
        .groupBy("shingle", "component")
        .agg(
            F.min("total").alias("total"),
            F.max(col("left") - overlap_ratio * col("total")).alias("spare"),
        )
    )
    min_weight_entry = F.min(struct("total", "component")).alias("hub")
    hubs = (
        postings.groupBy("shingle")
        .agg(min_weight_entry, count("*").alias("n"))
        .filter("n > 1")
    )
    edges = salted_join(postings, hubs, ["shingle"]).filter(
        col("spare") >= overlap_ratio * col("hub.total")
    )
    edges = edges.selectExpr("component AS a", "hub.component AS b")
    groups = connected_components(edges).toDF("component", "family")

    candidates = texts.join(groups, "component")
    tile_fraction = 1 / matching.tile_texts + col("shared") * (
        ITEM_DTYPE.itemsize / matching.block_bytes
    )
    tile_counts = candidates.groupBy("family").agg(
        ceil(F.sum(tile_fraction)).alias("n_tiles")
    )
    return candidates.join(tile_counts, "family").select(
        "node", "family", pmod(xxhash64("node"), "n_tiles").alias("home")
    )


def _rare_shingle_prefixes(item_lists: pa.Array, least_overlaps: pa.Array) -> pa.Array:
    """Return each text's shingles, rarest first, while the remaining weight (``left``) meets its minimum overlap."""
    shingles, weights = [], []
    for packed, min_overlap in zip(item_lists, least_overlaps.to_pylist()):
        items = np.frombuffer(packed.as_buffer(), ITEM_DTYPE)
        items = items[np.argsort(items["n_texts"], kind="stable")]
        suffix_weights = np.cumsum(items["weight"][::-1], dtype=np.float64)[::-1]
        shingles.append(items["shingle"][suffix_weights >= min_overlap])
        weights.append(suffix_weights[suffix_weights >= min_overlap])
    fields = [np.concatenate(shingles).view(np.int64), np.concatenate(weights)]
    return nest(
        pa.StructArray.from_arrays(fields, ["shingle", "left"]),
        lengths_to_offsets(list(map(len, weights))),
    )


def _generate_candidate_pairs(
    members: DataFrame, matching: MatchingConfig
) -> DataFrame:
    """Return each bucket's cross-component pairs that pass the exact similarity bounds, with their ``tiles`` key.

    Each pair has a text outside the bucket's largest component, so only those texts are replicated to every sub-bucket.
    """
    members = _filter_multi_component_buckets(members)
    n_parts = ceil(col("size") / matching.tile_texts)
    member = struct(
        "node", "component", "total", "shared", "similarity", "family", "home"
    )
    replicated = members.filter("component <> largest").select(
        "bucket",
        explode(sequence(lit(0), n_parts - 1)).alias("part"),
        member.alias("a"),
    )
    salted = members.select(
        "bucket",
        pmod(xxhash64("node"), n_parts).alias("part"),
        "largest",
        member.alias("b"),
    )

    max_overlap = least("a.shared", "b.shared")
    passes_overlap = max_overlap >= (matching.threshold - _TOLERANCE) * (
        col("a.total") + col("b.total") - max_overlap
    )
    # Jaccard distance satisfies the triangle inequality, so similar texts are about the same distance from the pivot.
    passes_triangle = (
        F.abs(col("a.similarity") - col("b.similarity"))
        <= 1 - matching.threshold + _TOLERANCE
    )
    pair_cols = [
        "a.node AS a",
        "b.node AS b",
        "a.component AS component_a",
        "b.component AS component_b",
    ]
    return materialize(
        replicated.join(salted, ["bucket", "part"])
        .filter(
            expr("b.component = largest OR a.component < b.component")
            & passes_overlap
            & passes_triangle
        )
        .selectExpr(*pair_cols, "xxhash64(a.family, a.home, b.home) AS tiles")
        .distinct()
    )


def _compare_with_pivots(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """Add the exact ``similarity`` to each pair of pivot ``a`` and node ``b``, and materialize the result."""

    def select_vectors(side: str) -> DataFrame:
        return sketches.selectExpr(
            f"node AS {side}", f"struct(total, items) AS vector_{side}"
        )

    def compare(vectors_a: pa.Array, vectors_b: pa.Array) -> pa.Array:
        return _weighted_jaccard(zip(vectors_a, vectors_b))

    vectors = salted_join(
        pairs.join(select_vectors("b"), "b"), select_vectors("a"), ["a"]
    )
    similarity = arrow_udf(compare, "double")("vector_a", "vector_b")
    return materialize(vectors.select("a", "b", similarity.alias("similarity")))


def _compare_in_tiles(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """Return each pair's components and exact ``similarity``, shuffling each vector only once per ``tiles`` key."""

    def compare(tile_pairs: pa.Table, texts: pa.Table) -> pa.Table:
        vectors = dict(zip(texts["node"].to_pylist(), texts["vector"]))
        sides = (map(vectors.get, tile_pairs[side].to_pylist()) for side in "ab")
        return tile_pairs.select(["component_a", "component_b"]).append_column(
            "similarity", _weighted_jaccard(zip(*sides))
        )

    tile_nodes = pairs.select(
        col("tiles").alias("place"), explode(array("a", "b")).alias("node")
    ).distinct()
    texts = tile_nodes.join(
        sketches.selectExpr("node", "struct(total, items) AS vector"), "node"
    )
    schema = "component_a binary, component_b binary, similarity double"
    return (
        pairs.groupBy("tiles")
        .cogroup(texts.groupBy("place"))
        .applyInArrow(compare, schema)
    )


def _weighted_jaccard(
    pairs: Iterable[tuple[pa.StructScalar, pa.StructScalar]],
) -> pa.Array:
    """Compute the weighted Jaccard similarity of each pair of vectors (structs of ``total`` and ``items``)."""
    similarities = []
    for pair in pairs:
        items_a, items_b = (
            np.frombuffer(vector["items"].as_buffer(), ITEM_DTYPE) for vector in pair
        )
        indices = find(items_a["shingle"], items_b["shingle"])
        overlap = np.minimum(items_a["weight"][indices], items_b["weight"])[
            indices >= 0
        ].sum(dtype=np.float64)
        similarities.append(
            overlap / (sum(vector["total"].as_py() for vector in pair) - overlap)
        )
    return pa.array(similarities, pa.float64())
