"""Test concurrent Spark actions and checkpointing."""

import threading
from functools import partial

import pytest
from pyspark.sql.functions import col

from porchlight.session import run_concurrently
from porchlight.workspace import materialize, materialize_concurrently


def test_actions_run_concurrently_and_inherit_job_properties(spark):
    sc = spark.sparkContext
    barrier = threading.Barrier(2, timeout=30)

    def run_action(action_id):
        barrier.wait()
        return action_id, sc.getLocalProperty("spark.job.description")

    sc.setJobDescription("nightly load")
    try:
        assert run_concurrently(
            spark, partial(run_action, 1), partial(run_action, 2)
        ) == [(1, "nightly load"), (2, "nightly load")]
    finally:
        sc.setJobDescription(None)


def test_concurrent_write_completes_before_failure_is_raised(spark, tmp_path):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark,
            lambda: 1 / 0,
            partial(spark.range(5).write.parquet, f"{tmp_path}/rows"),
        )
    assert (tmp_path / "rows" / "_SUCCESS").exists()


def test_materialize_concurrently_preserves_argument_order(spark):
    assert [
        df.count()
        for df in materialize_concurrently(
            spark.range(3), spark.range(0), spark.range(7)
        )
    ] == [3, 0, 7]


def test_size_estimate_stays_bounded_across_iterative_joins_and_checkpoints(spark):
    df = spark.range(3)
    for _ in range(12):
        df = materialize(
            df.join(df.selectExpr("id AS other"), col("id") == col("other")).drop(
                "other"
            )
        )
    assert df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 1 << 64
    assert sorted(df.collect()) == [(0,), (1,), (2,)]
