"""Test shared operators against brute-force results, using skewed keys and low limits to cover every code path."""

import random
from itertools import accumulate, combinations

import numpy as np
import pytest
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    floor,
    lit,
    spark_partition_id,
    when,
)

from porchlight.operators import quantiles, similarity
from porchlight.operators.columns import union_by_name
from porchlight.operators.components import connected_components
from porchlight.operators.first_rows import descending_key, first_row_per_key_pruned
from porchlight.operators.joins import join_lookup, parse_and_join_lookup, salted_join
from porchlight.operators.ordering import (
    running_max,
    add_row_number,
    exclusive_running_sum,
)
from porchlight.operators.quantiles import aggregate_with_quantiles
from porchlight.session import temporary_settings
from tests.support.compare import assert_rows, get_executed_plan
from tests.support.plain_history import group_rows


@pytest.fixture
def skewed(spark):
    """Return 3,000 rows where half share one key and a few have a null key."""
    key = when(col("id") % 2 == 0, 0).when(col("id") % 99 != 0, col("id") % 50)
    return spark.range(3000, numPartitions=5).withColumn("key", key)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup_df = spark.range(30).select(
        col("id").alias("key"), (col("id") * 2).alias("value")
    )
    assert sorted(
        salted_join(skewed, lookup_df, ["key"], how).collect(), key=repr
    ) == sorted(skewed.join(lookup_df, "key", how).collect(), key=repr)


@pytest.mark.parametrize("hot_key", [0, None])
def test_salted_join_distributes_hot_or_null_key_across_partitions(spark, hot_key):
    key = when(col("id") % 2 == 0, lit(hot_key)).otherwise(col("id"))
    df = spark.range(8000, numPartitions=16).withColumn("key", key)
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        joined_df = salted_join(df, spark.range(50).toDF("key"), ["key"], "left")
        partition_sizes = [
            n_rows
            for _, n_rows in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 8000
    assert max(partition_sizes) < 3000


def test_join_lookup_broadcasts_small_lookup(spark, skewed):
    assert "Exchange hashpartitioning" not in get_executed_plan(
        join_lookup(skewed, spark.range(50).toDF("key"), ["key"])
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_join_lookup_salts_when_lookup_is_too_large_to_broadcast(spark, skewed):
    assert "_slice" in get_executed_plan(
        join_lookup(skewed, spark.range(50).toDF("key"), ["key"])
    )


def test_parses_rows_at_most_once_and_skips_unmatched_rows_when_broadcasting(
    spark, skewed, either_join
):
    n_parsed = spark.sparkContext.accumulator(0)
    lookup_df = spark.range(10).selectExpr("id AS key", "-id AS value")

    def count_rows(batches):
        for batch in batches:
            n_parsed.add(len(batch))
            yield batch

    joined_rows = parse_and_join_lookup(
        skewed, lambda df: df.mapInArrow(count_rows, df.schema), lookup_df, ["key"]
    ).collect()
    assert sorted(joined_rows) == sorted(skewed.join(lookup_df, "key").collect())
    assert n_parsed.value == (len(joined_rows) if either_join == "broadcast" else 3000)


@pytest.mark.parametrize("task_values", [10, 1000, 100_000])
def test_quantiles_are_exact_for_any_per_task_value_limit(spark, task_values):
    rng = np.random.default_rng(task_values)
    groups = {
        "hot": rng.lognormal(12, 1, 30_000),
        "ties": rng.integers(0, 4, 2_000),
        "sorted": np.arange(1_001),
        "two_clumps": np.repeat([1, 1e9], 400) + rng.random(800),
        **{f"size_{n}": rng.normal(size=n) for n in (1, 2, 9, 10, 11, 12, 101, 102)},
    }
    rows = [(name, float(value)) for name, values in groups.items() for value in values]
    rows += [
        (name, None) for name in ("hot", "size_2", "only_nulls") for _ in range(200)
    ]
    fractions = {"least": 0.0, "q1": 0.25, "median": 0.5, "p999": 0.999}
    result = aggregate_with_quantiles(
        spark.createDataFrame(rows, "name string, value double"),
        ["name"],
        {column: ("value", fraction) for column, fraction in fractions.items()},
        count("value").alias("n"),
        task_values=task_values,
    )
    expected = [
        {
            "name": name,
            "n": len(values),
            **{
                column: float(np.quantile(values, q)) for column, q in fractions.items()
            },
        }
        for name, values in groups.items()
    ]
    assert_rows(
        result, [*expected, {"name": "only_nulls", "n": 0, **dict.fromkeys(fractions)}]
    )


def test_quantiles_narrow_large_group_to_per_task_value_limit(spark, monkeypatch):
    monkeypatch.setattr(
        quantiles.F, "percentile", lambda value, _: count_distinct(value)
    )
    df = spark.range(200_000).withColumn("name", lit("all"))
    assert (
        aggregate_with_quantiles(df, ["name"], {"n_left": ("id", 0.5)}, task_values=50)
        .first()
        .n_left
        <= 50
    )


def test_running_aggregates_carry_across_blocks(spark):
    rng = random.Random(1)
    values = {
        key: [rng.choice([None, None, None, rng.randrange(1, 99)]) for _ in range(60)]
        for key in "ab"
    }
    df = spark.createDataFrame(
        [(k, n, v) for k in values for n, v in enumerate(values[k])],
        "k string, n int, v int",
    )
    window_args = (["k"], floor(col("n") / 4), ["n"], col("v"))
    result = running_max(
        exclusive_running_sum(df, *window_args, "total"), *window_args, "greatest"
    ).drop("v")
    expected = [
        {
            "k": key,
            "n": n,
            "total": sum(filter(None, series[:n])),
            "greatest": max_value or None,
        }
        for key, series in values.items()
        for n, max_value in enumerate(accumulate((value or 0 for value in series), max))
    ]
    assert_rows(result, expected)


def test_row_numbers_are_consecutive_for_skewed_keys(skewed):
    df = skewed.dropna()
    expected = [
        {"key": key, "id": id_, "seq": seq}
        for key, group in group_rows(df.collect(), lambda row: row.key).items()
        for seq, id_ in enumerate(sorted((row.id for row in group), reverse=True))
    ]
    assert_rows(add_row_number(df, ["key"], [desc("id")], "seq"), expected)


def test_ties_are_broken_by_unselected_columns(spark):
    rows = [
        ("tied", 2, "b", "x"),
        ("tied", 2, None, "y"),
        ("tied", 1, None, "a"),
        ("clear", 5, "z", None),
    ]
    df = spark.createDataFrame(
        rows, "key string, day int, earlier string, wanted string"
    )
    result = first_row_per_key_pruned(
        df, ["key"], [descending_key(col("day"))], ["wanted"], "day", n=count("*")
    )
    assert sorted(result.collect()) == [("clear", None, 1), ("tied", "y", 3)]


def test_connected_components_of_chain_star_and_pairs(spark):
    chain = [(n, n + 1) for n in range(120)]
    star = [(1000, 1001 + n) for n in range(80)]
    edges = [
        *chain,
        *star,
        *star[:5],
        (2001, 2000),
        (2000, 2001),
        (3000, 3000),
        (4000, None),
    ]
    labels = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    ).collect()
    components = [
        sorted(row.node for row in rows)
        for rows in group_rows(labels, lambda row: row.component).values()
    ]
    assert sorted(components) == [
        list(range(121)),
        list(range(1000, 1081)),
        [2000, 2001],
    ]


@pytest.mark.parametrize("sets_per_tile", [1, 8, 1000])
def test_finds_similar_pairs_with_boilerplate_and_duplicates(
    spark, sets_per_tile, monkeypatch
):
    monkeypatch.setattr(similarity, "SETS_PER_TILE", sets_per_tile)
    monkeypatch.setattr(similarity, "COPIES_PER_CHUNK", 4)
    rng = random.Random(5)

    def make_words(n):
        return [f"w{rng.randrange(10**6)}" for _ in range(n)]

    boilerplate = make_words(30)
    originals = [
        *(boilerplate + make_words(rng.randrange(2, 30)) for _ in range(60)),
        *(make_words(40) for _ in range(30)),
    ]
    edited = [words[: -rng.randrange(1, 9)] + make_words(2) for words in originals]
    duplicates = ["one two three", *["one  two\xa0three"] * 14]
    texts = [
        *map(" ".join, originals + edited),
        *duplicates,
        "too short",
        "too short",
        "",
    ]

    shingles = [
        set(zip(words, words[1:], words[2:])) for words in map(str.split, texts)
    ]
    jaccard = {
        (a, b): len(x & y) / len(x | y)
        for (a, x), (b, y) in combinations(enumerate(shingles), 2)
        if x and y
    }
    expected = {pair: score for pair, score in jaccard.items() if score >= 0.7}
    df = spark.createDataFrame(
        [*enumerate(texts), (len(texts), None)], "id int, text string"
    )
    rows = similarity.find_similar_pairs(df, 0.7).collect()
    actual = {(row.id_a, row.id_b): row.similarity for row in rows}
    assert len(actual) == len(rows) >= 0.99 * len(expected)
    assert actual.items() <= expected.items()
    assert all(pair in actual for pair, score in expected.items() if score == 1)


def test_union_by_name_fills_missing_columns(spark):
    batches = [
        spark.createDataFrame([(1, 2)], "a int, b int"),
        spark.createDataFrame([(3, 4)], "c int, a int"),
    ]
    assert_rows(
        union_by_name(*batches),
        [{"a": 1, "b": 2, "c": None}, {"a": 4, "b": None, "c": 3}],
    )
