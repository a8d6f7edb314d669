"""Distributed linked-list ranking by pointer jumping."""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from porchlight.sinks.folders import write_new
from porchlight.workspace import materialize, scratch_folder

_NODE_KEYS = ["chain", "node"]


def rank_chains(links: DataFrame) -> DataFrame:
    """Return the zero-based ``position`` of each ``node`` reachable from the start of its ``chain``.

    ``links`` has one row per chain and node, with a ``next`` pointer and an ``is_start`` flag. A chain has at most one
    start and ends when the next node is null, missing or already visited. Unreachable nodes, which may point into the
    chain or form separate cycles, are omitted.

    In each iteration, every ranked node assigns a position to its target, and every pointer then doubles its stride.
    A chain of n nodes takes log2(n) iterations and is never collected into a single task. Completed chains are
    excluded from later iterations.
    """
    nodes = links.selectExpr(
        *_NODE_KEYS, "next", "next AS target", "IF(is_start, 0L, NULL) AS position"
    )
    completed = []
    with scratch_folder(links.sparkSession, "chains") as folder:
        for stride in (1 << power for power in count()):
            # Unlike a checkpoint, a table has accurate size statistics. A self-join's estimate would square each iteration.
            nodes = write_new(nodes, f"{folder}/{stride}")
            active_chains = nodes.filter(
                (col("position") == stride - 1) & col("next").isNotNull()
            ).select("chain")
            if active_chains.isEmpty():
                return materialize(
                    reduce(DataFrame.union, completed, _select_ranked_nodes(nodes))
                )
            completed.append(
                _select_ranked_nodes(nodes).join(active_chains, "chain", "anti")
            )
            nodes = _pointer_jump(nodes.join(active_chains, "chain", "semi"), stride)


def _pointer_jump(nodes: DataFrame, stride: int) -> DataFrame:
    """Given positions below ``stride`` and targets ``stride`` hops ahead, compute both for twice the stride."""
    candidates = (
        nodes.filter("position IS NOT NULL AND target IS NOT NULL")
        .groupBy("chain", col("target").alias("node"))
        .agg((F.min("position") + stride).alias("offered"))
    )
    ranked = nodes.join(candidates, _NODE_KEYS, "left").withColumn(
        "position", coalesce("position", "offered")
    )
    # Join nodes with a null target to themselves. This yields null again and avoids skew on the null join key.
    sources = ranked.withColumn("target", coalesce("target", "node"))
    targets = nodes.selectExpr("chain", "node AS target", "target AS further")
    return sources.join(targets, ["chain", "target"], "left").selectExpr(
        *_NODE_KEYS, "next", "further AS target", "position"
    )


def _select_ranked_nodes(nodes: DataFrame) -> DataFrame:
    return nodes.filter("position IS NOT NULL").select(*_NODE_KEYS, "position")
