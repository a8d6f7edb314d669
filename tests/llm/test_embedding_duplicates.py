"""Tests for near-duplicate embedding detection against a brute-force pairwise comparison."""

from math import inf, nan

import numpy as np
import pyarrow as pa
import pytest

from porchlight.llm import embedding_duplicates as operator
from porchlight.llm import queries
from porchlight.llm.corpus import EMBEDDINGS
from porchlight.llm.embedding_duplicates import LinkingConfig, find_embedding_duplicates
from porchlight.llm.pruned_graph import build_graph, greedy_search, medoid, robust_prune
from tests.llm.support import with_conflicting_columns
from tests.support.builders import write_table
from tests.support.compare import assert_tuples


def random_unit_vectors(rng, n, dimensions=64):
    vectors = rng.standard_normal((n, dimensions))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def perturb_vectors(rng, originals, noise):
    return originals + noise * random_unit_vectors(rng, *originals.shape)


def brute_force_components(vectors):
    """Return each vector's link count and the minimum index in its connected component."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    labels = np.arange(len(vectors))
    while (
        (propagated := np.where(adjacency, labels, len(labels)).min(axis=1)) != labels
    ).any():
        labels = propagated[propagated]
    return adjacency.sum(axis=1) - 1, labels


def run_duplicate_detection(spark, vectors, config):
    df = spark.createDataFrame(
        pa.table({"id": np.arange(len(vectors)), "vector": list(vectors)})
    )
    result = find_embedding_duplicates(df, config)
    _, n_links, components = np.array(sorted(result.rows.collect())).T
    return n_links, components, result.recall


def test_query_finds_pairs_clusters_and_chains_without_false_positives(spark, tmp_path):
    rng = np.random.default_rng(0)
    originals = random_unit_vectors(rng, 3000)
    angles = np.arange(12)[:, None] * 0.25
    chain = np.cos(angles) * np.eye(64)[0] + np.sin(angles) * np.eye(64)[1]
    perturbed = [
        perturb_vectors(rng, originals[:300], 0.15),
        perturb_vectors(rng, originals[300:600], 0.31),
        perturb_vectors(rng, originals[600:700], 0.38),
    ]
    clusters = [
        perturb_vectors(rng, originals[[700] * 150], 0.1),
        perturb_vectors(rng, originals[[701] * 100], 0.23),
        3 * originals[[702] * 50],
    ]
    vectors = np.vstack([originals, chain, *perturbed, *clusters]).astype(np.float32)
    rows = [{"vec_id": n, "embedding": vector} for n, vector in enumerate(vectors)]
    result = (
        queries.embedding_components(spark, write_table(tmp_path, EMBEDDINGS, rows))
        .orderBy("vec_id")
        .toPandas()
    )

    n_links, components = brute_force_components(vectors.astype(float))
    assert (result.n_links <= n_links).all() and result.n_links.sum() % 2 == 0
    assert (components[result.component_id] == components).all()
    assert (result.kept == (result.vec_id == result.component_id)).all()
    recall = (result.n_links[n_links > 0] / n_links[n_links > 0]).mean()
    assert recall >= 0.97 and result.audited_recall[0] == pytest.approx(
        recall, abs=0.02
    )


def test_counts_dense_cluster_links_without_pairwise_comparison(spark, monkeypatch):
    rng = np.random.default_rng(1)
    originals = random_unit_vectors(rng, 1500)
    vectors = np.vstack(
        [
            originals,
            perturb_vectors(rng, originals[[0] * 800], 0.1),
            perturb_vectors(rng, originals[[0] * 40], 0.3),
            originals[[0, 1] * 9],
        ]
    )
    search_inputs = []
    search_shards = operator._search_shards
    monkeypatch.setattr(
        operator,
        "_search_shards",
        lambda *args: search_inputs.append(args[0]) or search_shards(*args),
    )
    n_links, components, _ = run_duplicate_detection(
        spark, vectors, LinkingConfig(shard_rows=256)
    )

    true_links, true_components = brute_force_components(vectors)
    assert (n_links <= true_links).all() and n_links.sum() >= 0.999 * true_links.sum()
    assert components.tolist() == true_components.tolist()
    assert (
        search_inputs[0]
        .groupBy("shard", "part")
        .count()
        .groupBy()
        .max("count")
        .first()[0]
        < 350
    )
    assert search_inputs[0].where("in_crowd AND part > 0").selectExpr(
        "count(*) >= 800", "max(last_partner)"
    ).first() == (True, 0)


def test_searches_unsplittable_diffuse_cluster_across_partition_pairs(
    spark, monkeypatch
):
    rng = np.random.default_rng(2)
    vectors = perturb_vectors(rng, random_unit_vectors(rng, 1)[[0] * 500], 0.225)
    monkeypatch.setattr(
        operator,
        "cluster_seats",
        lambda nodes, *_: nodes.selectExpr("node", "draw", "-1L AS shard"),
    )
    n_links, components, _ = run_duplicate_detection(
        spark, vectors, LinkingConfig(shard_rows=128)
    )
    true_links, true_components = brute_force_components(vectors)
    assert (n_links <= true_links).all() and n_links.sum() >= 0.99 * true_links.sum()
    assert components.tolist() == true_components.tolist()


def test_failed_recall_audit_adds_shards(spark):
    rng = np.random.default_rng(3)
    originals = random_unit_vectors(rng, 600)
    vectors = np.vstack([originals, perturb_vectors(rng, originals, 0.3)])
    with pytest.warns(UserWarning, match="audit"):
        assert (
            run_duplicate_detection(
                spark, vectors, LinkingConfig(shard_rows=256, overlap=1, max_passes=1)
            )[2]
            < 0.9
        )
    n_links, _, recall = run_duplicate_detection(
        spark, vectors, LinkingConfig(shard_rows=256, overlap=1)
    )
    assert (
        (n_links <= brute_force_components(vectors)[0]).all()
        and n_links.mean() >= 0.93
        and recall >= 0.95
    )


def test_handles_edge_case_ids_and_vectors(spark):
    rows = [
        *[
            (5, [1.0, 0.0]),
            (5, [1.0, 0.0]),
            (3, [1e300, -0.0]),
            (None, [1.0, 0.1]),
            (4, [1e-300, 0.0]),
        ],
        *[(6, [1.0, 0.0, 0.0]), (7, [-1.0, 0.0]), (None, [0.0, 1.0])],
        *enumerate([None, [], [0.0, 0.0], [1.0, None], [1.0, nan], [inf, 0.0]] * 2, 10),
    ]
    df = spark.createDataFrame(rows, "id bigint, vector array<double>").selectExpr(
        "*", "0 AS node", "0 AS n_links"
    )
    singletons = [(id_, 0, id_) for id_, _ in rows[5:]]
    assert_tuples(
        find_embedding_duplicates(with_conflicting_columns(df)).rows,
        *[(id_, 4, 3) for id_, _ in rows[:5]],
        *singletons,
    )
    assert find_embedding_duplicates(df.limit(0)).rows.collect() == []


def test_robust_prune_drops_candidate_occluded_by_closer_neighbor():
    angles = np.array([0, 0.5, 0.6, -0.7])
    unit_vectors = np.column_stack([np.cos(angles), np.sin(angles)])
    assert robust_prune(
        unit_vectors, np.array([0]), np.array([[2, 3, -1, 1]]), 3, 1.2
    ).tolist() == [[1, 3, -1]]


def test_greedy_search_from_medoid_reaches_targets_in_few_steps():
    unit_vectors = random_unit_vectors(np.random.default_rng(4), 1000, 16).astype(
        np.float32
    )
    nodes = np.arange(len(unit_vectors))
    visited = greedy_search(
        unit_vectors,
        build_graph(unit_vectors, 16, 12, 1.2),
        nodes,
        medoid(unit_vectors),
        12,
    )
    assert (visited == nodes[:, None]).any(axis=1).mean() > 0.97
    assert (visited >= 0).sum(axis=1).mean() < 25
