"""Connected components of a graph given as a DataFrame of edges."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from porchlight.workspace import materialize, materialize_with_count


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list (``a``, ``b``) with a representative node of its ``component``.

    Self-loops are ignored. The graph is contracted until no edges remain. The first iteration merges every node into
    its smallest neighbour, which resolves stars and cliques. Later iterations choose the neighbour with the minimum
    hash, reseeded each time. This removes a constant fraction of the nodes regardless of topology, so even chains
    converge in O(log n) iterations (Boegeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    mappings = []
    for iteration in count():
        canonical_edges = edges.filter("a <> b").select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        )
        edges, n_edges = materialize_with_count(canonical_edges.distinct())
        if not n_edges:
            break
        mappings.append(materialize(_merge_targets(edges, iteration)))
        edges = relabel(relabel(edges, "a", mappings[-1]), "b", mappings[-1])

    labels = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        labels = relabel(mapping, "component", labels)
    return labels.select("node", "component")


def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component, leaving unlabelled nodes unchanged.

    Adaptive query execution handles the join skew caused by high-degree nodes.
    """
    lookup = labels.select(
        F.col("node").alias(column), F.col("component").alias("_label")
    )
    return (
        df.join(lookup, column, "left")
        .withColumn(column, coalesce("_label", column))
        .drop("_label")
    )


def _merge_targets(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each node to the minimum of itself and its neighbours under this iteration's ordering."""
    endpoints = [
        struct(
            (xxhash64(lit(iteration), col) if iteration else lit(0)).alias("hash"),
            F.col(col).alias("node"),
        )
        for col in ("a", "b")
    ]
    return (
        edges.select(
            explode(array("a", "b")).alias("node"), least(*endpoints).alias("target")
        )
        .groupBy("node")
        .agg(F.min("target")["node"].alias("component"))
    )
