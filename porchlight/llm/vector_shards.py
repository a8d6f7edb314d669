"""Assign vectors to overlapping shards of bounded size, so that similar vectors share a shard.

The input has a unique ``node``, a pseudo-random ``draw`` and a ``vector``. An assignment maps a node to a ``shard``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    ceil,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from porchlight.llm.arrays import as_matrix
from porchlight.llm.tasks import store
from porchlight.operators.columns import union_by_name
from porchlight.operators.joins import join_lookup
from porchlight.workspace import materialize_with_count

# Maximum number of centroids per cluster split, and approximate number of rows sampled to fit each one.
_MAX_CENTROIDS = 256
_SAMPLE_ROWS_PER_CENTROID = 32
_KMEANS_ITERATIONS = 4
_ROWS_PER_TASK = 1 << 13
_BYTES_PER_SIZE_ROW = 48
# A dense cluster needs at least this many sampled rows within the similarity threshold of a single row.
_MIN_SAMPLE_SUPPORT = 8
# Safety margin on angles, so that rounding errors never violate the triangle inequality.
_TOLERANCE = 1e-6


def unit_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """L2-normalize vectors in double precision. They must be non-zero and have the same dimension."""
    matrix = as_matrix(vectors, np.float64)
    return _l2_normalize(matrix / np.abs(matrix).max(axis=1, keepdims=True))


def group_by_dimension(
    rows: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[pa.Table | pa.RecordBatch, np.ndarray]]:
    """Group rows by the dimension of ``vector``, and yield each group with its unit vectors."""
    dimensions = pc.list_value_length(rows["vector"]).to_numpy()
    for dimension in np.unique(dimensions):
        group = rows.filter(dimensions == dimension)
        yield group, unit_vectors(group["vector"])


def cluster_seats(
    nodes: DataFrame, shard_rows: int, overlap: int, seed: int
) -> DataFrame:
    """Assign shards by recursively clustering the vectors of each dimension down to ``shard_rows`` rows per cluster.

    Each split assigns a vector to its ``overlap`` nearest clusters. Centroids are fitted and applied on the executors,
    using a bounded sample per cluster. A cluster that retains most of its parent's rows is treated as unsplittable and
    left as is.
    """
    root_shard = xxhash64(lit(seed), array_size("vector")).alias("shard")
    assignments = nodes.select(
        "node", "draw", root_shard, lit(math.inf).alias("parent_size")
    )
    finalized = []
    while True:
        shard_sizes = assignments.groupBy("shard", "parent_size").agg(
            count("*").alias("size")
        )
        oversized = shard_sizes.filter(
            col("size").between(shard_rows + 1, 0.75 * col("parent_size"))
        )
        oversized, n_oversized = materialize_with_count(oversized.drop("parent_size"))
        if not n_oversized:
            return union_by_name(assignments, *finalized).select(
                "node", "draw", "shard"
            )
        with_sizes = join_lookup(
            assignments, oversized, ["shard"], "left", n_oversized * _BYTES_PER_SIZE_ROW
        )
        finalized.append(with_sizes.filter("size IS NULL"))
        members = with_sizes.filter("size IS NOT NULL").join(
            nodes.select("node", "vector"), "node"
        )
        assignments = store(_split_shards(members, shard_rows, overlap))


def find_dense_clusters(
    sample: pa.Table, min_fraction: float, threshold: float
) -> list[np.ndarray]:
    """Return the centroids of dense clusters that cover at least ``min_fraction`` of the sample, largest first."""
    centroids = []
    min_support = max(_MIN_SAMPLE_SUPPORT, min_fraction * len(sample))
    for _, vectors in group_by_dimension(sample):
        adjacency = vectors @ vectors.T >= threshold
        while (
            members := adjacency[adjacency.sum(axis=1).argmax()].copy()
        ).sum() >= min_support:
            centroids.append(_l2_normalize(vectors[members].sum(axis=0)))
            adjacency[:, members] = False
    return centroids


def assign_dense_cluster_shards(
    nodes: DataFrame, centroids: Sequence[np.ndarray], threshold: float
) -> DataFrame:
    """Assign each dense cluster's ``core`` and surrounding vectors to one shard, numbering the shards from 0.

    Core vectors lie within half the threshold angle of the centroid, so every pair of them meets the similarity
    threshold, and any other vector that matches one lies within 1.5 times that angle. A core vector is not assigned to
    any later shard.
    """
    angle = math.acos(threshold)
    core_cosine = math.cos(max(angle / 2 - _TOLERANCE, 0))
    outer_cosine = math.cos(min(1.5 * angle + _TOLERANCE, math.pi))

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, vectors in (
            group for batch in batches for group in group_by_dimension(batch)
        ):
            is_eligible = np.ones(len(rows), bool)
            for cluster_id, centroid in enumerate(centroids):
                if len(centroid) == vectors.shape[1]:
                    similarity = vectors @ centroid
                    assignments = {
                        "shard": np.full(len(rows), cluster_id),
                        "core": similarity > core_cosine,
                    }
                    assignments = pa.record_batch(
                        {"node": rows["node"], "draw": rows["draw"], **assignments}
                    )
                    yield assignments.filter(is_eligible & (similarity >= outer_cosine))
                    is_eligible &= similarity <= core_cosine

    schema = "node bigint, draw bigint, shard bigint, core boolean"
    return nodes.select("node", "draw", "vector").mapInArrow(assign_shards, schema)


def _split_shards(members: DataFrame, shard_rows: int, overlap: int) -> DataFrame:
    """Split each shard into children with a target size of half of ``shard_rows``, and return the new assignments."""
    n_centroids = least(
        ceil(col("size") * 2 * overlap / shard_rows), lit(_MAX_CENTROIDS)
    )
    members = members.withColumn("lot", pmod(xxhash64("draw", "shard"), "size"))
    sample = members.filter(
        col("lot") < n_centroids * _SAMPLE_ROWS_PER_CENTROID
    ).withColumn("n_centres", n_centroids)
    centroids = sample.groupBy("shard").applyInArrow(
        _fit_centroids, "shard bigint, size bigint, centres binary"
    )

    last_block = expr(f"size DIV {_ROWS_PER_TASK}")
    blocks = members.withColumn("block", col("lot") % (last_block + 1)).groupBy(
        "shard", "block"
    )
    centroids = centroids.withColumn(
        "block", explode(sequence(lit(0), last_block))
    ).groupBy("shard", "block")
    schema = "node bigint, draw bigint, shard bigint, size bigint, child bigint"
    assignments = blocks.cogroup(centroids).applyInArrow(
        lambda rows, model: _assign_nearest_centroids(rows, model, overlap), schema
    )
    return assignments.selectExpr(
        "node", "draw", "xxhash64(shard, child) AS shard", "double(size) AS parent_size"
    )


def _fit_centroids(sample: pa.Table) -> pa.Table:
    """Fit spherical k-means, initializing the centroids from the rows with the lowest sampling keys (``lot``)."""
    vectors = unit_vectors(
        sample.sort_by([("lot", "ascending"), ("draw", "ascending")])["vector"]
    )
    centroids = vectors[: sample["n_centres"][0].as_py()]
    for _ in range(_KMEANS_ITERATIONS):
        # Start from a tiny multiple of the previous centroid so that an empty cluster keeps its position.
        sums = _TOLERANCE * centroids
        np.add.at(sums, (vectors @ centroids.T).argmax(axis=1), vectors)
        centroids = _l2_normalize(sums)
    return sample.select(["shard", "size"])[:1].append_column(
        "centres", [[centroids.tobytes()]]
    )


def _assign_nearest_centroids(
    rows: pa.Table, model: pa.Table, overlap: int
) -> pa.Table:
    child_ids = np.zeros((len(rows), 1), np.int64)
    if len(rows) and len(model):
        vectors = unit_vectors(rows["vector"])
        centroids = np.frombuffer(model["centres"][0].as_buffer()).reshape(
            -1, vectors.shape[1]
        )
        child_ids = np.argsort(-vectors @ centroids.T, axis=1)[:, :overlap]
    assignments = rows.select(["node", "draw", "shard", "size"]).take(
        np.arange(len(rows)).repeat(child_ids.shape[1])
    )
    return assignments.append_column("child", [child_ids.ravel()])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)
