"""Helpers that store intermediate results in the cluster's shared checkpoint folder, so they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from porchlight import storage
from porchlight.session import run_concurrently

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    current_checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or current_checkpoint_dir
    if folder is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="porchlight-")
    if current_checkpoint_dir is None:
        sc.setCheckpointDir(folder)
    return folder


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a path from ``new_temp_path`` and delete it recursively on exit."""
    path = new_temp_path(spark, purpose)
    try:
        yield path
    finally:
        fs, hadoop_path = storage.get_fs_and_path(spark, path)
        fs.delete(hadoop_path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder and return the checkpointed DataFrame."""
    get_shared_folder(rows.sparkSession)
    return _reset_size_estimate(rows.checkpoint())


def _reset_size_estimate(stored: DataFrame) -> DataFrame:
    """Discard a checkpointed DataFrame's size estimate once it exceeds 64 bits and is no longer meaningful.

    A checkpoint inherits its plan's size estimate, and a join multiplies the estimates of its inputs. In iterative
    joins, the number of digits doubles on every iteration until query planning takes longer than execution.
    """
    spark = stored.sparkSession
    query_execution = stored._jdf.queryExecution()
    if query_execution.analyzed().stats().sizeInBytes() < 1 << 64:
        return stored
    jdf = spark._jsparkSession.internalCreateDataFrame(
        query_execution.toRdd(), stored._jdf.schema(), False
    )
    return DataFrame(jdf, spark)


def materialize_concurrently(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    spark = dfs[0].sparkSession
    get_shared_folder(spark)
    return run_concurrently(spark, *(partial(materialize, df) for df in dfs))


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and compute aggregate metrics in the same pass."""
    observation = Observation()
    materialized = materialize(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return materialized, observation.get


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count them in the same pass."""
    materialized, metrics = materialize_with_metrics(rows, n_rows=count("*"))
    return materialized, metrics["n_rows"]
