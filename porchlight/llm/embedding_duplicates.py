"""Find near-duplicate embeddings using range searches in a robust-pruned graph.

Identical vectors are deduplicated into one node. Nodes are assigned to overlapping cluster shards, each shard builds a
graph, and each node's adjacency lists are merged. Each shard is then extended with halo nodes (its nodes' close
neighbours from other shards), and every node searches the shard from its medoid. Candidates are verified in double
precision. A brute-force audit estimates recall, and more sets of shards are added while recall is below the target.

The full list of links is never materialized. Each task counts the links it owns, and emits one count and one spanning
edge per node.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    exists,
    explode,
    flatten,
    lit,
    monotonically_increasing_id,
    sequence,
    when,
    xxhash64,
)

from porchlight.llm.arrays import (
    nest,
    lengths_to_offsets,
    offsets_to_row_indices,
    to_padded_matrix,
    unnest,
)
from porchlight.llm.block_search import is_finite
from porchlight.llm.pruned_graph import build_graph, cosines, medoid, range_search
from porchlight.llm.tasks import store, stored_meanwhile
from porchlight.llm.vector_shards import (
    group_by_dimension,
    cluster_seats,
    assign_dense_cluster_shards,
    find_dense_clusters,
    unit_vectors,
)
from porchlight.operators.components import connected_components, relabel
from porchlight.operators.joins import join_lookup
from porchlight.session import use_small_arrow_batches
from porchlight.workspace import materialize

# The two halves of a vector's 128-bit hash.
_HASH_COLUMNS = ["draw", "check"]


@dataclass(frozen=True)
class LinkingConfig:
    """Cosine similarity threshold and search settings for linking near-duplicate vectors.

    ``degree``, ``beam`` and ``alpha`` control graph construction. A search expands nodes within ``reach`` times the
    threshold angle. ``sample_rows`` distinct vectors are sampled to audit recall and detect dense clusters. At most
    ``max_passes`` sets of shards are built to meet the target ``recall``, with a wider search beam on each pass.
    """

    threshold: float = 0.95
    recall: float = 0.95
    shard_rows: int = 2048
    overlap: int = 2
    degree: int = 16
    beam: int = 12
    alpha: float = 1.2
    reach: float = 1.25
    sample_rows: int = 2048
    max_passes: int = 6

    @property
    def range_cosine(self) -> float:
        """Minimum cosine similarity within the search radius, with a tolerance for single-precision rounding."""
        return math.cos(min(self.reach * math.acos(self.threshold), math.pi)) - 1e-4


@dataclass(frozen=True)
class DuplicateResult:
    """Each row's ``id``, ``n_links`` and ``component_id``, and the mean link recall over the audit sample."""

    rows: DataFrame
    recall: float


def find_embedding_duplicates(
    rows: DataFrame, linking: LinkingConfig = LinkingConfig()
) -> DuplicateResult:
    """Count each row's links to other rows, and label its connected component with the smallest id.

    Only ``id`` and ``vector`` are read. Pairs below the threshold or with different dimensions are never linked, nor
    are vectors that are null, empty, zero or have a null or non-finite component. Duplicate rows are preserved and link
    to each other. A component's id is null only if all its ids are null, and empty input returns no rows. If the target
    recall is not met, the result is returned with a warning.

    Identical vectors share one node, and the core of a dense cluster detected in the sample takes linear time. Any
    other group of linked vectors takes time quadratic in its size, spread over tasks of bounded size.
    """
    use_small_arrow_batches(rows.sparkSession)
    is_valid = is_finite("vector") & exists("vector", lambda component: component != 0)
    hashes = [xxhash64(lit(name), "vector").alias(name) for name in _HASH_COLUMNS]
    distinct_vectors = (
        rows.filter(is_valid)
        .groupBy("vector")
        .agg(F.min("id").alias("least_id"), count("*").alias("n_copies"))
    )
    with stored_meanwhile(
        distinct_vectors.select(
            "*", *hashes, monotonically_increasing_id().alias("node")
        )
    ) as nodes:
        link_stats, recall = _search_until_audit_passes(nodes, linking)
        labelled = join_lookup(
            rows.select("id", *hashes),
            _resolve_components(nodes, link_stats),
            _HASH_COLUMNS,
            "left",
        )
    output_cols = (
        "id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component_id, id) AS component_id",
    )
    return DuplicateResult(labelled.selectExpr(*output_cols), recall)


def _search_until_audit_passes(
    nodes: DataFrame, linking: LinkingConfig
) -> tuple[DataFrame, float]:
    """Search until the target recall or the pass limit is reached, and return link statistics and the audited recall.

    Each row holds a ``node``, a partial link count (``n_links``) and a ``root`` in the same component.
    """
    n_nodes = max(nodes.count(), 1)
    # Sample the nodes with the smallest hashes. Prefilter to about twice the sample size to keep the sort small.
    candidates = nodes.filter(
        col("draw") / 2.0**64 + 0.5 <= 2 * linking.sample_rows / n_nodes
    )
    sample = (
        candidates.orderBy(_HASH_COLUMNS)
        .limit(linking.sample_rows)
        .select("node", "n_copies", "vector")
        .toArrow()
    )
    true_counts = _brute_force_links(sample, nodes, linking.threshold)
    centres = find_dense_clusters(
        sample, linking.shard_rows / 4 / n_nodes, linking.threshold
    )
    dense_members = materialize(
        assign_dense_cluster_shards(
            nodes if centres else nodes.limit(0), centres, linking.threshold
        )
    )
    core_nodes = dense_members.filter("core")
    non_core_nodes = nodes.join(core_nodes, "node", "anti")

    assignments = _partition_shards(
        dense_members.withColumn("in_crowd", lit(True)), linking
    )
    adjacency = _build_graphs(assignments.filter("core"), nodes, linking)
    core_link_stats = store(
        _link_cores(core_nodes.join(nodes.select("node", "n_copies"), "node"))
    )
    for pass_no in range(1, linking.max_passes + 1):
        clustered = cluster_seats(
            non_core_nodes, linking.shard_rows, linking.overlap, pass_no
        )
        clustered = _partition_shards(
            clustered.selectExpr("*", "false AS core", "false AS in_crowd"), linking
        )
        assignments = assignments.unionByName(clustered)
        adjacency = adjacency.union(_build_graphs(clustered, nodes, linking))
        link_stats = _search_shards(
            _add_halo_nodes(assignments, adjacency),
            adjacency,
            nodes,
            linking,
            pass_no * linking.beam,
        )
        link_stats = store(link_stats).unionByName(core_link_stats)
        if (recall := _mean_recall(link_stats, true_counts)) >= linking.recall:
            return link_stats, recall
    warnings.warn(
        f"the audit found {recall:.3f} of the links, less than the asked {linking.recall}",
        stacklevel=3,
    )
    return link_stats, recall


def _partition_shards(seats: DataFrame, linking: LinkingConfig) -> DataFrame:
    """Assign each shard member a partition (``part``) and the range of partitions to search for its matches.

    Most shards have one partition. A dense cluster's core takes the last partitions and is only compared with the
    cluster's non-core vectors.
    """
    n_partitions = [
        ceil(count_if(col("core") == is_core) / linking.shard_rows)
        for is_core in (False, True)
    ]
    partition_counts = seats.groupBy("shard").agg(
        n_partitions[0].alias("n_outer"), n_partitions[1].alias("n_core")
    )
    partitioned = join_lookup(seats, partition_counts, ["shard"]).selectExpr(
        *["node", "shard", "core", "in_crowd"],
        "IF(core, n_outer + pmod(draw, n_core), pmod(draw, n_outer)) AS part",
        "IF(in_crowd AND NOT core, n_outer, 0) AS first_partner",
        "IF(core, n_outer, n_outer + n_core) - 1 AS last_partner",
    )
    return materialize(partitioned)


def _build_graphs(
    seats: DataFrame, nodes: DataFrame, linking: LinkingConfig
) -> DataFrame:
    """Build a graph per shard partition, returning each ``node``, its ``neighbours`` and those in range (``close``)."""

    def build_partition_graph(partition: pa.Table) -> pa.Table:
        partition = partition.sort_by("draw")
        node_ids = partition["node"].to_numpy()
        vectors = unit_vectors(partition["vector"]).astype(np.float32)
        graph = build_graph(vectors, linking.degree, linking.beam, linking.alpha)
        src = np.nonzero(graph >= 0)[0]
        dst = graph[graph >= 0]

        def to_adjacency(edge_filter: np.ndarray | slice) -> pa.Array:
            return nest(
                node_ids[dst[edge_filter]],
                lengths_to_offsets(
                    np.bincount(src[edge_filter], minlength=len(node_ids))
                ),
            )

        is_close = cosines(vectors, src, dst) >= linking.range_cosine
        return pa.table(
            {
                "node": node_ids,
                "neighbours": to_adjacency(slice(None)),
                "close": to_adjacency(is_close),
            }
        )

    members = seats.select("node", "shard", "part").join(
        nodes.select("node", "draw", "vector"), "node"
    )
    schema = "node bigint, neighbours array<bigint>, close array<bigint>"
    return store(
        members.groupBy("shard", "part").applyInArrow(build_partition_graph, schema)
    )


def _add_halo_nodes(seats: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Replicate each node's close neighbours into its shard, so searches can follow edges across shard boundaries."""
    close_edges = adjacency.select("node", explode("close").alias("guest"))
    halo_nodes = (
        seats.filter("NOT in_crowd")
        .join(close_edges, "node")
        .withColumn("node", col("guest"))
        .drop("guest")
    )
    candidates = seats.withColumn("is_guest", lit(False)).unionByName(
        halo_nodes.withColumn("is_guest", lit(True))
    )
    original_partition = F.min(when(~col("is_guest"), col("part")))
    by_assignment = candidates.groupBy(
        "node", "shard", "in_crowd", "first_partner", "last_partner"
    )
    return materialize(
        by_assignment.agg(coalesce(original_partition, F.min("part")).alias("part"))
    )


def _search_shards(
    seats: DataFrame,
    adjacency: DataFrame,
    nodes: DataFrame,
    linking: LinkingConfig,
    beam: int,
) -> DataFrame:
    """Search each shard partition against itself and later partitions, with one task per partition pair."""
    all_neighbours = array_distinct(flatten(collect_list("neighbours")))
    merged_adjacency = adjacency.groupBy("node").agg(all_neighbours.alias("neighbours"))
    node_shards = (
        seats.filter("NOT in_crowd")
        .groupBy("node")
        .agg(collect_list("shard").alias("shards"))
    )
    members = (
        seats.filter("first_partner <= last_partner")
        .join(nodes, "node")
        .join(merged_adjacency, "node")
        .join(node_shards, "node", "left")
        .withColumn("partner", explode(sequence("first_partner", "last_partner")))
        .selectExpr(
            *[
                "shard",
                "least(part, partner) AS asking",
                "greatest(part, partner) AS searched",
            ],
            *["part", "node", "draw", "n_copies", "vector", "neighbours"],
            "filter(shards, other -> other < shard) AS earlier_shards",
        )
    )
    schema = "node bigint, n_links bigint, root bigint"
    partition_pairs = members.groupBy("shard", "asking", "searched")
    return partition_pairs.applyInArrow(
        lambda cell: _search_partition_pair(cell, linking, beam), schema
    )


def _search_partition_pair(
    cell: pa.Table, linking: LinkingConfig, beam: int
) -> pa.Table:
    """Query a partition's graph with its own or another partition's nodes, returning link counts and component roots."""
    cell = cell.sort_by("draw")
    node_ids = cell["node"].to_numpy()
    partition_ids = cell["part"].to_numpy()
    vectors = unit_vectors(cell["vector"])
    is_target = partition_ids == cell["searched"][0].as_py()
    neighbours, offsets = unnest(cell["neighbours"].combine_chunks())
    src = offsets_to_row_indices(offsets)
    dst = pc.index_in(neighbours, cell["node"]).fill_null(-1).to_numpy()
    edges = np.sort((src << 32 | dst)[(dst >= 0) & is_target[dst]])
    graph = to_padded_matrix(edges >> 32, edges & 0xFFFFFFFF, len(cell))

    queries = np.flatnonzero(partition_ids == cell["asking"][0].as_py())
    entry_point = np.flatnonzero(is_target)[medoid(vectors[is_target])]
    candidates = range_search(
        vectors.astype(np.float32),
        graph,
        queries,
        entry_point,
        beam,
        linking.range_cosine,
    )
    pairs = np.unique(
        np.concatenate(
            [(np.minimum(a, b) << 32 | np.maximum(a, b))[a != b] for a, b in candidates]
        )
    )
    firsts, seconds = pairs >> 32, pairs & 0xFFFFFFFF
    is_linked = ~_shares_earlier_shard(
        cell["earlier_shards"].combine_chunks(), firsts, seconds
    )
    is_linked[is_linked] = (
        cosines(vectors, firsts[is_linked], seconds[is_linked]) >= linking.threshold
    )
    firsts = firsts[is_linked]
    seconds = seconds[is_linked]

    n_links = np.zeros(len(cell), np.int64)
    n_copies = cell["n_copies"].to_numpy()
    np.add.at(n_links, firsts, n_copies[seconds])
    np.add.at(n_links, seconds, n_copies[firsts])
    roots = node_ids[_find_component_roots(len(cell), firsts, seconds)]
    return pa.table({"node": node_ids, "n_links": n_links, "root": roots}).filter(
        n_links > 0
    )


def _shares_earlier_shard(
    earlier_shards: pa.Array, firsts: np.ndarray, seconds: np.ndarray
) -> np.ndarray:
    """Flag pairs that also share an earlier shard, so each link is counted only in its first shared shard."""
    shards, offsets = unnest(earlier_shards)
    columns = to_padded_matrix(
        offsets_to_row_indices(offsets),
        np.unique(shards, return_inverse=True)[1],
        len(earlier_shards),
    ).T
    shares_shard = np.zeros(len(firsts), bool)
    for column in columns:
        pending = np.flatnonzero(~shares_shard & (column[firsts] >= 0))
        shard_ids, other_nodes = column[firsts[pending]], seconds[pending]
        shares_shard[pending] = np.logical_or.reduce(
            [other_column[other_nodes] == shard_ids for other_column in columns]
        )
    return shares_shard


def _find_component_roots(
    n_nodes: int, firsts: np.ndarray, seconds: np.ndarray
) -> np.ndarray:
    """Return the smallest node index in each node's component, using union-find with path compression."""
    roots = np.arange(n_nodes)
    while (roots_differ := roots[firsts] != roots[seconds]).any():
        firsts = roots[firsts[roots_differ]]
        seconds = roots[seconds[roots_differ]]
        np.minimum.at(roots, np.maximum(firsts, seconds), np.minimum(firsts, seconds))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _link_cores(core_nodes: DataFrame) -> DataFrame:
    """Return link counts and roots for dense cluster cores, where the triangle inequality guarantees all pairs link."""
    totals = core_nodes.groupBy("shard").agg(
        F.sum("n_copies").alias("n_rows"), F.min("node").alias("root")
    )
    return join_lookup(core_nodes, totals, ["shard"]).selectExpr(
        "node", "n_rows - n_copies AS n_links", "root"
    )


def _brute_force_links(
    sample: pa.Table, nodes: DataFrame, threshold: float
) -> dict[int, int]:
    """Return each sampled node's exact count of links to other nodes' rows, omitting nodes with no links."""
    queries = {
        vectors.shape[1]: (rows["node"].to_numpy(), vectors)
        for rows, vectors in group_by_dimension(sample)
    }

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, vectors in (
            group
            for batch in batches
            for group in group_by_dimension(batch)
            if group[1].shape[1] in queries
        ):
            query_ids, query_vectors = queries[vectors.shape[1]]
            is_linked = (query_vectors @ vectors.T >= threshold) & (
                query_ids[:, None] != rows["node"].to_numpy()
            )
            has_links = is_linked.any(axis=1)
            yield pa.record_batch(
                {
                    "node": query_ids[has_links],
                    "n_links": is_linked[has_links] @ rows["n_copies"].to_numpy(),
                }
            )

    counts = nodes.select("node", "n_copies", "vector").mapInArrow(
        count_links, "node bigint, n_links bigint"
    )
    return dict(counts.groupBy("node").sum("n_links").collect())


def _mean_recall(link_stats: DataFrame, true_counts: dict[int, int]) -> float:
    """Macro-average recall over the audited nodes, so one large cluster cannot mask many missed pairs."""
    if not true_counts:
        return 1.0
    found_counts = (
        link_stats.filter(f"node IN ({', '.join(map(str, true_counts))})")
        .groupBy("node")
        .sum("n_links")
        .collect()
    )
    return math.fsum(
        n_links / true_counts[node] for node, n_links in found_counts
    ) / len(true_counts)


def _resolve_components(nodes: DataFrame, link_stats: DataFrame) -> DataFrame:
    """Return ``n_links`` and ``component_id`` for each distinct vector whose rows have links."""
    components = connected_components(link_stats.selectExpr("node AS a", "root AS b"))
    singletons = nodes.drop("vector").withColumn("component", col("node"))
    labelled = materialize(relabel(singletons, "component", components))
    component_ids = labelled.groupBy("component").agg(
        F.min("least_id").alias("component_id")
    )
    link_counts = link_stats.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    return (
        join_lookup(labelled, component_ids, ["component"])
        .join(link_counts, "node", "left")
        .selectExpr(
            *_HASH_COLUMNS,
            "coalesce(n_links, 0) + n_copies - 1 AS n_links",
            "component_id",
        )
        .filter("n_links > 0")
    )
