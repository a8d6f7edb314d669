"""Explodes an arbitrarily large count into that many rows."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    explode,
    expr,
    least,
    lit,
    sequence,
    when,
)

from porchlight.workspace import materialize_with_metrics

# Upper limit on both the array length and the number of tasks a range is distributed across.
_FAN_OUT = 1 << 15


def explode_range(
    df: DataFrame, count: Column, name: str, task_rows: int = 1 << 21
) -> DataFrame:
    """Emit each row once per index from 1 to ``count``, storing the index in the bigint column ``name``.

    Rows whose count is null or below 1 are dropped. Short ranges are exploded without a shuffle. Long ranges are split
    into blocks and repartitioned to about ``task_rows`` output rows per task before exploding. Only blocks are shuffled.
    """
    range_end = col("_last")
    ranges_df = df.withColumns(
        {"_last": count.cast("bigint"), name: lit(1).cast("bigint")}
    ).filter(range_end >= 1)
    is_long = range_end > _FAN_OUT
    ranges_df, metrics = materialize_with_metrics(
        ranges_df,
        most=F.max(range_end),
        total=F.sum(when(is_long, range_end.cast("double"))),
    )
    short_ranges_df = _cut(ranges_df.filter(~is_long), name, lit(1))
    if not metrics["total"]:
        return short_ranges_df.drop("_last")

    blocks_df = _cut(
        ranges_df.filter(is_long),
        name,
        expr(f"greatest(_last DIV {_FAN_OUT} + 1, {_FAN_OUT})"),
    )
    blocks_df = blocks_df.repartition(
        min(math.ceil(metrics["total"] / task_rows), _FAN_OUT), *blocks_df.columns
    )
    # For ranges in the billions, even one block exceeds the array limit, so split blocks in stages.
    for width in (
        _FAN_OUT**power
        for power in (3, 2, 1, 0)
        if _FAN_OUT ** (power + 1) <= metrics["most"]
    ):
        blocks_df = _cut(blocks_df, name, lit(width))
    return short_ranges_df.unionByName(blocks_df).drop("_last")


def _cut(ranges_df: DataFrame, first: str, width: Column) -> DataFrame:
    """Split each range from ``first`` to ``_last`` into subranges of at most ``width`` values."""
    # Spark's sequence overflows near the bigint limit, so use it only to generate block indices.
    block_indices = sequence(
        lit(0), call_function("div", col("_last") - col(first), width)
    )
    start = col(first) + col("_cut") * width
    blocks_df = ranges_df.withColumn("_cut", explode(block_indices))
    return blocks_df.withColumns(
        {first: start, "_last": start + least(col("_last") - start, width - 1)}
    ).drop("_cut")
