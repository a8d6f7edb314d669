"""Per-shard proximity graph, built with robust pruning and queried with batched greedy search.

Based on Subramanya et al., "DiskANN", 2019. Nodes are row indices into a matrix of unit vectors. Node lists are stored
as rows of an integer matrix, padded with -1.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from porchlight.llm.arrays import (
    lengths_to_offsets,
    to_padded_matrix,
    slice_by_size,
    concat_ranges,
)

# Batch sizes for inserting or querying nodes and for scoring pairs. Both limit per-task memory usage.
_BATCH_NODES = 512
_BATCH_PAIRS = 1 << 14


def medoid(vectors: np.ndarray) -> int:
    """Return the node with the highest total cosine similarity to all nodes."""
    return int((vectors @ vectors.sum(axis=0)).argmax())


def cosines(
    vectors: np.ndarray, left_nodes: np.ndarray, right_nodes: np.ndarray
) -> np.ndarray:
    """Compute the cosine similarity of each node pair, using the dtype of ``vectors``."""
    similarities = np.empty(len(left_nodes), vectors.dtype)
    for start in range(0, len(similarities), _BATCH_PAIRS):
        batch = slice(start, start + _BATCH_PAIRS)
        similarities[batch] = np.einsum(
            "ij,ij->i", vectors[left_nodes[batch]], vectors[right_nodes[batch]]
        )
    return similarities


def build_graph(
    vectors: np.ndarray, degree: int, beam_width: int, alpha: float
) -> np.ndarray:
    """Build adjacency lists with at most ``degree`` neighbours per node.

    Nodes are inserted in order, in batches that double in size. A new node's neighbours are selected by pruning the
    nodes visited while searching for it. The reverse edges are then added as candidates and pruned in turn.
    """
    entry_point = medoid(vectors)
    adjacency = np.full((len(vectors), degree), -1)
    pending = np.delete(np.arange(len(vectors)), entry_point)
    while len(pending):
        batch, pending = np.split(
            pending, [min(len(vectors) - len(pending), _BATCH_NODES)]
        )
        visited = greedy_search(vectors, adjacency, batch, entry_point, beam_width)
        adjacency[batch] = neighbours = robust_prune(
            vectors, batch, visited, degree, alpha
        )
        cols, rows = np.nonzero(neighbours.T >= 0)
        targets, target_indices = np.unique(neighbours[rows, cols], return_inverse=True)
        back_edges = to_padded_matrix(target_indices, batch[rows], len(targets))[
            :, :degree
        ]
        adjacency[targets] = robust_prune(
            vectors, targets, np.hstack([adjacency[targets], back_edges]), degree, alpha
        )
    return adjacency


def robust_prune(
    vectors: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Select distinct candidates nearest first, pruning any that is ``alpha`` times closer to one already selected."""
    rows = np.arange(len(nodes))
    candidate_vectors = vectors[candidates]
    # For unit vectors, cosine distance is half the squared Euclidean distance.
    distances = np.where(
        candidates >= 0,
        1 - (candidate_vectors @ vectors[nodes, :, None])[..., 0],
        np.inf,
    )
    scaled_pair_distances = alpha**2 * (
        1 - candidate_vectors @ np.ascontiguousarray(candidate_vectors.mT)
    )
    neighbours = np.full((len(nodes), degree), -1)
    for rank in range(degree):
        nearest = distances.argmin(axis=1)
        neighbours[:, rank] = np.where(
            distances[rows, nearest] < np.inf, candidates[rows, nearest], -1
        )
        distances[scaled_pair_distances[rows, nearest] <= distances] = np.inf
        distances[rows, nearest] = np.inf
    return neighbours


def greedy_search(
    vectors: np.ndarray,
    adjacency: np.ndarray,
    queries: np.ndarray,
    entry_point: int,
    beam_width: int,
) -> np.ndarray:
    """Return the nodes visited by each query's beam search, which always expands the nearest unvisited candidate."""
    query_vectors = vectors[queries, :, None]
    # The extra column is a sentinel for the padding index -1.
    seen = np.zeros((len(queries), len(vectors) + 1), bool)
    seen[:, [entry_point, -1]] = True
    active = np.arange(len(queries))
    nodes = np.full((len(queries), 1), entry_point)
    scores = vectors[entry_point] @ query_vectors
    unvisited = np.ones(nodes.shape, bool)
    visited_nodes = []
    while len(active):
        rows = np.arange(len(active))
        cols = unvisited.argmax(axis=1)
        unvisited[rows, cols] = False
        visited_nodes.append(np.full(len(queries), -1))
        visited_nodes[-1][active] = nodes[rows, cols]

        neighbours = adjacency[nodes[rows, cols]]
        is_new = ~seen[active[:, None], neighbours]
        seen[active[:, None], neighbours] = True
        scores = np.hstack(
            [
                scores,
                np.where(
                    is_new,
                    (vectors[neighbours] @ query_vectors[active])[..., 0],
                    -np.inf,
                ),
            ]
        )
        top_k = rows[:, None], np.argsort(-scores, axis=1)[:, :beam_width]
        unvisited = np.hstack([unvisited, is_new])[top_k]
        has_unvisited = unvisited.any(axis=1)
        nodes = np.hstack([nodes, neighbours])[top_k][has_unvisited]
        scores = scores[top_k][has_unvisited]
        active = active[has_unvisited]
        unvisited = unvisited[has_unvisited]
    return np.column_stack(visited_nodes)


def range_search(
    vectors: np.ndarray,
    adjacency: np.ndarray,
    queries: np.ndarray,
    entry_point: int,
    beam_width: int,
    min_cosine: float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (query, node) pairs with a cosine similarity of at least ``min_cosine``.

    Each query's frontier is seeded with its own node and those visited by a greedy search from ``entry_point``. The
    search then follows edges in both directions from every node in range, with no limit on the number of results.
    """
    src, cols = np.nonzero(adjacency >= 0)
    dst = adjacency[src, cols]
    edges = np.unique(np.concatenate([src << 32 | dst, dst << 32 | src]))
    targets = edges & 0xFFFFFFFF
    degrees = np.bincount(edges >> 32, minlength=len(vectors))
    offsets = lengths_to_offsets(degrees)

    for start in range(0, len(queries), _BATCH_NODES):
        batch = queries[start : start + _BATCH_NODES]
        seeds = np.column_stack(
            [batch, greedy_search(vectors, adjacency, batch, entry_point, beam_width)]
        )
        seen, scored = np.zeros((2, len(batch), len(vectors)), bool)
        seen[np.nonzero(seeds >= 0)[0], seeds[seeds >= 0]] = True
        while len(frontier := np.flatnonzero(seen != scored)):
            scored.flat[frontier] = True
            rows, nodes = np.divmod(frontier, len(vectors))
            in_range = cosines(vectors, batch[rows], nodes) >= min_cosine
            rows, nodes = rows[in_range], nodes[in_range]
            yield batch[rows], nodes
            for chunk in slice_by_size(degrees[nodes], 16 * _BATCH_PAIRS):
                lengths = degrees[nodes[chunk]]
                seen[
                    np.repeat(rows[chunk], lengths),
                    targets[concat_ranges(offsets[nodes[chunk]], lengths)],
                ] = True
