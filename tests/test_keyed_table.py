"""Tests for KeyedTable correctness against a reference dict, and for merge and lookup costs."""

import random
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from porchlight.sinks.keyed import KeyedTable
from porchlight.sinks.snapshot import SnapshotTable
from tests.support.compare import get_executed_plan
from tests.support.costs import measured


def greatest(rows):
    return rows.groupBy("id").agg(F.max("value").alias("value"))


def numbers(spark, *range_args: int, value: int = 1):
    return spark.range(*range_args).withColumn("value", lit(value))


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path), "id")


def test_merges_match_reference_dict_with_bounded_layer_count(spark, table):
    rng = random.Random(0)
    expected = {}
    layer_counts = []
    for batch_size in (1200, 80, 6, 6, 0, 30, 1):
        batch = [(rng.randrange(900), rng.randrange(100)) for _ in range(batch_size)]
        table.merge(spark.createDataFrame(batch, "id bigint, value int"), greatest)
        for key, value in batch:
            expected[key] = max(value, expected.get(key, 0))
        assert sorted(table.read().collect()) == sorted(expected.items())
        layer_counts.append(len(table._layers()))
    assert layer_counts == [1, 2, 3, 3, 3, 2, 3]
    table.fold()
    assert len(table._layers()) == 1 and sorted(table.read().collect()) == sorted(
        expected.items()
    )


def test_small_merge_cost_does_not_scale_with_table_size(spark, tmp_path):
    costs = []
    for n_rows in (40_000, 400_000):
        table = KeyedTable(spark, f"{tmp_path}/{n_rows}", "id")
        table.merge(numbers(spark, n_rows), greatest)
        with measured(spark) as cost:
            table.merge(numbers(spark, 0, n_rows, n_rows // 16, value=2), greatest)
        costs.append(cost)
        assert table.read().agg(count("*"), F.sum("value")).first() == (
            n_rows,
            n_rows + 16,
        )
    assert costs[0]["written"] == costs[1]["written"] == 16
    assert costs[1]["read"] <= min(1.5 * costs[0]["read"], 20_000)


@pytest.mark.usefixtures("without_broadcasts")
def test_large_merge_and_read_do_not_shuffle_existing_rows(spark, table, monkeypatch):
    table.merge(numbers(spark, 100), greatest)
    plans, original_write = [], table._write
    monkeypatch.setattr(
        table,
        "_write",
        lambda rows, *args: plans.append(get_executed_plan(rows))
        or original_write(rows, *args),
    )
    table.merge(
        spark.range(98, 102).withColumn("value", (col("id") % 2 * 2).cast("int")),
        greatest,
    )

    assert dict(table.read().collect()) == {
        **dict.fromkeys(range(99), 1),
        99: 2,
        100: 0,
        101: 2,
    }
    assert (
        len(re.findall(r"FileScan parquet.*Bucketed: true", plans[0]))
        == plans[0].count("FileScan")
        == 1
    )
    assert not re.search(r"Exchange.*\n(.*Filter.*\n)?.*FileScan", plans[0])
    assert "Exchange" not in get_executed_plan(table.read())


@pytest.mark.parametrize(
    "wanted",
    [
        [],
        [None],
        ["", "it's \\", "é", "7", "7", "absent", None],
        [*map(str, range(50))],
    ],
)
def test_lookup_handles_small_and_large_key_sets(spark, table, wanted):
    stored_keys = ["", "it's \\", "é", *map(str, range(9000))]
    table.replace(spark.createDataFrame([(key,) for key in stored_keys], "id string"))
    result = table.look_up(
        spark.createDataFrame([(key,) for key in wanted], "id string")
    )
    assert sorted(row.id for row in result.collect()) == sorted(
        set(wanted) & set(stored_keys)
    )


def test_unpublished_layer_is_not_visible_to_readers(spark, table, monkeypatch):
    table.merge(numbers(spark, 20), greatest)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(table, "_publish", lambda _: 1 / 0)
        table.merge(numbers(spark, 1, value=9), greatest)
    table.merge(numbers(spark, 1, 2, value=5), greatest)
    assert dict(table.read().collect()) == dict.fromkeys(range(20), 1) | {1: 5}


def test_first_merge_migrates_existing_snapshot_table(spark, table, tmp_path):
    SnapshotTable(spark, str(tmp_path)).replace(numbers(spark, 20))
    table.merge(numbers(spark, 19, 21, value=5), greatest)
    assert dict(table.read().collect()) == dict.fromkeys(range(19), 1) | {19: 5, 20: 5}
