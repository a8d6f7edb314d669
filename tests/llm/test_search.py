"""Tests for exact and approximate vector search against a brute-force baseline."""

import math
import random

import duckdb
import numpy as np
import pytest

from porchlight.llm import queries
from porchlight.llm.corpus import EMBEDDINGS
from porchlight.llm.exact_search import exact_top_k
from porchlight.llm.hamming_search import (
    CODE_BITS,
    IndexedShard,
    MultiIndex,
    learn_rotation,
    nearest_neighbours,
)
from porchlight.plans.statements import duckdb_sql
from tests.llm.support import with_conflicting_columns
from tests.support.builders import write_table
from tests.support.compare import read_table_rows
from tests.support.costs import measured

SPARSE_SCHEMA = "id bigint, terms array<bigint>, weights array<{}>"
DENSE_SCHEMA = "id bigint, vector array<double>"
INVALID_VECTORS = [None, [1.0, None], [math.nan, 1.0], [1.0, -math.inf]]


def brute_force_top_k(vectors: dict, query_ids, k, score_fn) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        scored = sorted(
            (-score_fn(vectors[query_id], vector), id_)
            for id_, vector in vectors.items()
            if id_ != query_id
        )
        rows += [
            (query_id, rank, id_, -score)
            for rank, (score, id_) in enumerate(scored[:k], 1)
        ]
    return sorted(rows)


def cosine(first, second) -> float:
    return math.sumprod(first[: len(second)], second[: len(first)]) / (
        math.hypot(*first) * math.hypot(*second)
    )


@pytest.mark.parametrize(
    "block_rows, weight_type, unit", [(1000, "int", 10**8), (25, "double", 0.5)]
)
def test_exact_search_handles_ties_duplicates_and_disjoint_vectors(
    spark, block_rows, weight_type, unit
):
    rng = random.Random(0)
    vectors = {
        id_: {
            term * 10**12: unit * rng.randint(-2, 2)
            for term in rng.sample(range(-6, 6), rng.randrange(5))
        }
        for id_ in range(-20, 30)
    }
    vectors |= {id_: {0: unit} for id_ in range(30, 60)}
    rows = [
        (id_, list(vector), list(vector.values())) for id_, vector in vectors.items()
    ]
    invalid_rows = [
        (None, [0], [unit]),
        (99, None, None),
        (102, [0], [None]),
        (105, [None], [unit]),
        (108, [0, 1], [unit]),
    ]
    df = with_conflicting_columns(
        spark.createDataFrame(
            rows + rows[:9] + invalid_rows, SPARSE_SCHEMA.format(weight_type)
        )
    )

    def dot_product(first, second):
        return sum(weight * second.get(term, 0) for term, weight in first.items())

    result_df = exact_top_k(
        df.filter("id % 3 = 0"), df, 7, block_queries=20, block_rows=block_rows
    )
    assert sorted(result_df.collect()) == brute_force_top_k(
        vectors, [id_ for id_ in vectors if id_ % 3 == 0], 7, dot_product
    )


def test_empty_queries_or_corpus_return_no_rows(spark):
    sparse_df = spark.createDataFrame([(1, [1], [1])], SPARSE_SCHEMA.format("int"))
    empty_df = spark.createDataFrame([], DENSE_SCHEMA)
    assert exact_top_k(sparse_df, sparse_df.limit(0), 3).collect() == []
    assert exact_top_k(sparse_df.limit(0), sparse_df, 3).collect() == []
    single_row_df = spark.createDataFrame([(1, [1.0])], DENSE_SCHEMA)
    for inputs in [
        (empty_df, empty_df),
        (single_row_df, empty_df),
        (empty_df, single_row_df),
    ]:
        assert nearest_neighbours(*inputs, 3).collect() == []


def test_int64_score_overflow_raises_except_for_self_match(spark):
    df = spark.createDataFrame(
        [(1, [0], [2**40]), (2, [0], [-3]), (3, [0], [2**23])],
        SPARSE_SCHEMA.format("bigint"),
    )
    assert exact_top_k(df.filter("id = 1"), df.filter("id < 3"), 2).collect() == [
        (1, 1, 2, -3 * 2**40)
    ]
    with pytest.raises(Exception, match="query 1 leaves 64 bits"):
        exact_top_k(df.filter("id = 1"), df, 2).collect()


def test_top_inner_products_matches_duckdb(spark, sample_feed):
    with duckdb.connect() as connection:
        connection.read_parquet(EMBEDDINGS.path(sample_feed)).create_view("embeddings")
        expected = connection.sql(duckdb_sql(queries.top_inner_products)).fetchall()
    assert sorted(queries.top_inner_products(spark, sample_feed).collect()) == sorted(
        expected
    )


def test_rounds_components_down_and_excludes_invalid_embeddings(spark, tmp_path):
    vectors = {0: [1.0, -0.001], 1: [0.02, 0.5], 2: [0.0, 0.0], 3: []} | dict(
        zip(range(100, 500, 100), INVALID_VECTORS)
    )
    data_dir = write_table(
        tmp_path,
        EMBEDDINGS,
        [{"vec_id": id_, "embedding": vector} for id_, vector in vectors.items()],
    )
    assert sorted(queries.top_inner_products(spark, data_dir).collect()) == [
        (0, 1, 1, 32),
        (0, 2, 2, 0),
        (0, 3, 3, 0),
    ]
    assert [
        row[:3] for row in queries.nearest_embeddings(spark, data_dir).collect()
    ] == [(0, 1, 1)]


def test_multi_index_groups_codes_by_exact_hamming_distance():
    rng = np.random.default_rng(0)
    bit_flips = rng.random((3000, CODE_BITS)) < rng.random((3000, 1))
    query_code = np.uint64(0x0123456789ABCDEF)
    buckets = MultiIndex(
        np.packbits(bit_flips, axis=1).view(np.uint64).ravel() ^ query_code
    ).rings(query_code)
    expected = [
        np.flatnonzero(bit_flips.sum(axis=1) == distance).tolist()
        for distance in range(CODE_BITS + 1)
    ]
    assert [bucket.tolist() for bucket in buckets] == expected


def test_learned_rotation_reduces_quantization_error():
    rng = np.random.default_rng(1)
    sample = rng.normal(size=(20, 64))[rng.integers(20, size=500)] + rng.normal(
        0, 0.3, (500, 64)
    )
    learned_rotation = learn_rotation(sample)
    initial_rotation = learn_rotation(sample[:0])
    assert learned_rotation.T @ learned_rotation == pytest.approx(
        np.eye(CODE_BITS), abs=1e-9
    )
    assert (
        np.abs(sample @ learned_rotation).mean()
        > 1.1 * np.abs(sample @ initial_rotation).mean()
    )


def test_nearest_neighbours_handles_duplicate_and_invalid_vectors(spark):
    vectors = {id_: [0.3, 0.1, -0.7] for id_ in range(10, 40)} | {
        0: [1.0],
        1: [-1.0, 0.0, 0.0, 0.5],
        2: [0.1, 0.2],
    }
    rows = [
        *vectors.items(),
        (10, vectors[10]),
        (None, [1.0]),
        *enumerate([*INVALID_VECTORS, [0.0], []], 50),
    ]
    df = with_conflicting_columns(spark.createDataFrame(rows, DENSE_SCHEMA))
    for k, query_ids in [(3, [10, 39]), (40, [0, 1, 2])]:
        queries_df = df.filter(df["id"].isin(*query_ids, 51, 54))
        actual = sorted(
            nearest_neighbours(
                queries_df, df, k, sample_rows=4, block_rows=16, first_wave=1
            ).collect()
        )
        expected = brute_force_top_k(vectors, query_ids, k, cosine)
        assert actual == [
            (*row[:3], pytest.approx(row[3], abs=1e-14)) for row in expected
        ]


def test_recall_against_brute_force(spark, large_sample_feed):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_table_rows(large_sample_feed, "embeddings")
    }
    expected = {
        (query_id, id_)
        for query_id, _, id_, _ in brute_force_top_k(
            vectors, [id_ for id_ in vectors if id_ % 50 == 0], 5, cosine
        )
    }
    actual = queries.nearest_embeddings(spark, large_sample_feed).collect()
    assert len(actual) == len(expected)
    assert sum((row.query_id, row.vec_id) in expected for row in actual) >= 0.95 * len(
        expected
    )
    assert all(
        math.isclose(row.score, cosine(vectors[row.query_id], vectors[row.vec_id]))
        for row in actual
    )


def make_clustered_vectors(n_vectors: int) -> np.ndarray:
    rng = np.random.default_rng(2)
    return rng.normal(size=(n_vectors // 100, 64)).repeat(100, axis=0) + rng.normal(
        0, 0.3, (n_vectors, 64)
    )


def test_multi_round_search_shuffles_corpus_once_and_preserves_recall(spark):
    vectors = make_clustered_vectors(4000)
    shuffled_rows = {}
    df = spark.createDataFrame(enumerate(vectors.tolist()), DENSE_SCHEMA)
    for n_queries in (10, 2100):
        with measured(spark) as metrics:
            result_df = nearest_neighbours(
                df.filter(df["id"] < n_queries), df, 1, block_rows=2000, first_wave=1
            )
        shuffled_rows[n_queries] = metrics["shuffled"]
    # The upper bound allows for sorting one shard to get the rotation's training sample. Each query is deduplicated once,
    # and in each of two search rounds it is joined to its score threshold, routed to a shard and has its results merged.
    for n_queries, n_rows in shuffled_rows.items():
        assert 4000 <= n_rows <= 4000 + 2100 + 10 * n_queries

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    nearest_ids = np.argsort(-unit_vectors[:2100] @ unit_vectors.T)[:, 1]
    assert (
        sum(nearest_ids[row.query_id] == row.id for row in result_df.collect())
        >= 0.95 * 2100
    )


def test_clustered_data_and_shared_score_threshold_reduce_reranking():
    vectors = make_clustered_vectors(8000)
    rotation = learn_rotation(vectors)
    query_shard, baseline_shard, pruned_shard = (
        IndexedShard(part, rotation, 0.95)
        for part in (vectors[:4000], *[vectors[4000:]] * 2)
    )
    for query in vectors[:4000:40]:
        baseline_shard.nearest(query, 5)
        pruned_shard.nearest(query, 5, floor=query_shard.nearest(query, 5)[1].min())
    assert query_shard.n_reranked <= 0.03 * 100 * 4000
    assert pruned_shard.n_reranked <= 0.01 * baseline_shard.n_reranked
