"""Lloyd's k-means on integer vectors, using an n-simplex projection to prune most distance computations.

A few pivots span a base simplex, and a vector's distances to them determine an apex above that base. The distance
between two apexes is a lower bound on the distance between their vectors; reflecting one apex across the base gives an
upper bound (Connor, Vadicamo and Rabitti, "High-dimensional simplexes for supermetric search", 2017). The bounds only
select candidates. Assignments use integer arithmetic, so results match standard Lloyd iterations for any partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    forall,
    isnotnull,
    lit,
    posexplode,
    sha2,
)

from porchlight.llm.arrays import as_matrix, nest, pack_rows, unpack_rows
from porchlight.llm.tasks import store, stored_meanwhile
from porchlight.session import use_small_arrow_batches

_ASSIGNMENTS_SCHEMA = "id bigint, cluster int, distance bigint, n_compared int"
# Reject a pivot if it would make the base so ill-conditioned that rounding errors grow by more than this factor.
_MAX_CONDITION_NUMBER = 1e3
# Squared bounds are widened by this fraction of the squared norms involved, which far exceeds any rounding error.
_TOLERANCE = 1e-5


@dataclass(frozen=True)
class ClusteringResult:
    """The final ``centroids``, the inertia (sum of squared distances) of each cluster, and the cluster assignments.

    ``assignments`` has each vector's ``id``, its ``cluster``, the squared ``distance`` to that centroid, and
    ``n_compared``, the number of centroids that needed an exact comparison after pruning.
    """

    centroids: np.ndarray
    inertias: list[int]
    assignments: DataFrame


def cluster_vectors(
    df: DataFrame,
    k: int,
    dimensions: int,
    rounds: int,
    seed: int = 0,
    n_pivots: int = 40,
) -> ClusteringResult:
    """Run k-means on rows with an ``id`` and an integer ``vector``. Other columns are ignored.

    The initial centroids are the ``k`` vectors with the lowest SHA-256 of ``<seed>:<id>``, or all vectors if there are
    fewer. Each round assigns every vector to its nearest centroid, breaking ties by lowest index, and updates each
    centroid to the floor of its cluster's mean. Empty clusters keep their centroid. A final assignment pass follows.

    Vectors that are null, contain a null or do not have ``dimensions`` components are dropped. Duplicate rows are
    counted separately, rows with a null id are chosen last as initial centroids, and empty input produces no centroids.
    The job fails if a component is large enough that a squared distance could overflow int64.

    The apexes are computed once and materialized. Each round reads them and shuffles ``k`` partial sums per task.
    """
    use_small_arrow_batches(df.sparkSession)
    is_valid = (array_size("vector") == dimensions) & forall("vector", isnotnull)
    vectors_df = df.filter(is_valid).select(
        col("id").cast("bigint"), col("vector").cast("array<bigint>")
    )
    sample_key = sha2(concat(lit(f"{seed}:"), col("id").cast("string")), 256)
    initial_vectors = (
        vectors_df.orderBy(sample_key.asc_nulls_last(), "vector")
        .limit(k)
        .toArrow()["vector"]
    )
    if not len(initial_vectors):
        return ClusteringResult(
            np.empty((0, dimensions), np.int64),
            [],
            df.sparkSession.createDataFrame([], _ASSIGNMENTS_SCHEMA),
        )

    centroids = as_matrix(initial_vectors, np.int64)
    simplex = Simplex.spanning(centroids, n_pivots)
    with stored_meanwhile(_with_apexes(vectors_df, simplex)) as projected_df:
        for _ in range(rounds):
            centroids = _update_centroids(
                projected_df, NearestCentroid(centroids, simplex)
            )
        assignments_df = store(
            _assign_clusters(projected_df, NearestCentroid(centroids, simplex))
        )
    inertias = dict(
        assignments_df.groupBy("cluster")
        .agg(F.sum(col("distance").cast("decimal(38)")))
        .collect()
    )
    return ClusteringResult(
        centroids,
        [int(inertias.get(cluster, 0)) for cluster in range(len(centroids))],
        assignments_df,
    )


class Simplex:
    """A base simplex whose edge lengths are the pairwise distances between pivots. The first pivot is the origin."""

    def __init__(self, pivots: np.ndarray):
        self._pivots = pivots
        edges = _squared_distances(pivots, pivots)
        self._from_origin = edges[0, 1:]
        self._vertices = np.linalg.cholesky(
            (edges[1:, :1] + self._from_origin - edges[1:, 1:]) / 2
        )
        self.squared_size = edges.max()

    @classmethod
    def spanning(cls, candidates: np.ndarray, n_pivots: int) -> Simplex:
        """Build a simplex from up to ``n_pivots`` candidates, greedily adding the farthest from the current base."""
        simplex = cls(candidates[:1])
        while len(simplex._pivots) < n_pivots:
            apexes = simplex.apexes(candidates)
            farthest_index = apexes[:, -1].argmax()
            vertices = np.vstack(
                [np.pad(simplex._vertices, ((0, 0), (0, 1))), apexes[farthest_index]]
            )
            if np.linalg.cond(vertices) > _MAX_CONDITION_NUMBER:
                break
            simplex = cls(np.vstack([simplex._pivots, candidates[farthest_index]]))
        return simplex

    def apexes(self, vectors: np.ndarray) -> np.ndarray:
        """Project each vector to its apex, preserving distances to the pivots. The last coordinate is the height."""
        distances = _squared_distances(vectors, self._pivots)
        dot_products = (distances[:, :1] + self._from_origin - distances[:, 1:]) / 2
        base_coords = np.linalg.solve(self._vertices, dot_products.T).T
        return np.column_stack(
            [
                base_coords,
                np.sqrt(np.maximum(distances[:, 0] - _squared_norms(base_coords), 0)),
            ]
        )


class NearestCentroid:
    """Finds each vector's nearest centroid, using apex distance bounds to prune candidates."""

    def __init__(self, centroids: np.ndarray, simplex: Simplex):
        self.centroids = centroids
        self._apexes = simplex.apexes(centroids)
        self._squared_size = simplex.squared_size

    def bounds(self, apexes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on the squared distance from each apex's vector to each centroid."""
        squared_norm_sums = _squared_norms(apexes)[:, None] + _squared_norms(
            self._apexes
        )
        lower = squared_norm_sums - 2 * apexes @ self._apexes.T
        upper = lower + 4 * np.outer(apexes[:, -1], self._apexes[:, -1])
        margin = _TOLERANCE * (squared_norm_sums + self._squared_size)
        return lower - margin, upper + margin

    def find(
        self, vectors: np.ndarray, apexes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each vector's nearest centroid index, squared distance to it, and number of centroids compared."""
        lower, upper = self.bounds(apexes)
        # Start with the centroid that has the lowest upper bound. Its exact distance is an even tighter bound.
        threshold = _squared_norms(vectors - self.centroids[upper.argmin(axis=1)])
        is_candidate = lower <= threshold[:, None]
        distances = np.full(lower.shape, np.iinfo(np.int64).max)
        for cluster, centroid in enumerate(self.centroids):
            row_indices = np.flatnonzero(is_candidate[:, cluster])
            distances[row_indices, cluster] = _squared_norms(
                vectors[row_indices] - centroid
            )
        return (
            distances.argmin(axis=1).astype(np.int32),
            distances.min(axis=1),
            is_candidate.sum(axis=1, dtype=np.int32),
        )


def _with_apexes(vectors_df: DataFrame, simplex: Simplex) -> DataFrame:
    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = as_matrix(batch["vector"], np.int64)
            packed = [
                pack_rows(matrix.astype(np.int32)),
                pack_rows(simplex.apexes(matrix).astype(np.float32)),
            ]
            yield pa.record_batch([batch["id"], *packed], ["id", "vector", "apex"])

    return vectors_df.mapInArrow(project, "id bigint, vector binary, apex binary")


def _update_centroids(projected_df: DataFrame, nearest: NearestCentroid) -> np.ndarray:
    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros_like(nearest.centroids)
        counts = np.zeros(len(nearest.centroids), np.int64)
        for vectors, apexes in map(_unpack_batch, batches):
            clusters, _, _ = nearest.find(vectors, apexes)
            np.add.at(sums, clusters, vectors)
            np.add.at(counts, clusters, 1)
        sums = nest(sums.ravel(), np.arange(len(sums) + 1) * sums.shape[1])
        yield pa.record_batch(
            {"cluster": np.arange(len(counts)), "n": counts, "sums": sums}
        ).filter(counts > 0)

    totals_df = (
        projected_df.mapInArrow(
            compute_partial_sums, "cluster bigint, n bigint, sums array<bigint>"
        )
        .select("cluster", "n", posexplode("sums").alias("component", "total"))
        .groupBy("cluster", "component")
        .agg(F.sum(col("total").cast("decimal(38)")), F.sum("n"))
    )
    new_centroids = nearest.centroids.copy()
    for cluster, component, total, n_vectors in totals_df.collect():
        new_centroids[cluster, component] = int(total) // n_vectors
    return new_centroids


def _assign_clusters(projected_df: DataFrame, nearest: NearestCentroid) -> DataFrame:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            assignments = nearest.find(*_unpack_batch(batch))
            yield pa.record_batch(
                [batch["id"], *assignments], ["id", "cluster", "distance", "n_compared"]
            )

    return projected_df.mapInArrow(assign, _ASSIGNMENTS_SCHEMA)


def _unpack_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return unpack_rows(batch["vector"], np.int32).astype(np.int64), unpack_rows(
        batch["apex"], np.float32
    ).astype(float)


def _squared_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances in exact integer arithmetic, then convert them to floats."""
    max_component = math.isqrt(np.iinfo(np.int64).max // vectors.shape[1]) // 2
    if vectors.min() < -max_component or vectors.max() > max_component:
        raise ValueError(
            f"components must lie within ±{max_component}, or squared distances would leave 64 bits"
        )
    return (
        _squared_norms(vectors)[:, None]
        + _squared_norms(pivots)
        - 2 * vectors @ pivots.T
    ).astype(float)


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)
