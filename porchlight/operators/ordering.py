"""Row numbers, running aggregates and top-k per group, without sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, spark_partition_id

from porchlight.workspace import materialize


def exclusive_running_sum(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    order_by: Sequence[Column | str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the sum of ``value`` over the preceding rows in each group, or 0 for the first row.

    ``block`` must split each group into ranges of bounded size and be non-decreasing when sorted by ``order_by``.
    """
    df = _aggregate_preceding_by_block(df, keys, block, order_by, value, F.sum)
    total = coalesce("_earlier_blocks", lit(0)) + coalesce("_this_block", lit(0))
    return df.withColumn(output_col, total).drop("_earlier_blocks", "_this_block")


def running_max(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    order_by: Sequence[Column | str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the inclusive running maximum of ``value``, ignoring nulls. See ``exclusive_running_sum`` for ``block``."""
    df = _aggregate_preceding_by_block(df, keys, block, order_by, value, F.max)
    max_value = greatest("_earlier_blocks", "_this_block", value)
    return df.withColumn(output_col, max_value).drop("_earlier_blocks", "_this_block")


def add_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a zero-based row number within each group.

    Blocks are range partitions of roughly equal size. Their bounds are sampled, so they are materialized before use.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    return exclusive_running_sum(
        partitioned_df, keys, col("_range"), order_by, lit(1), output_col
    ).drop("_range")


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their one-based row number in ``place``.

    Spark plans this pattern as a window group limit on both sides of the shuffle, so no task emits more than ``k``
    rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= k)


def _aggregate_preceding_by_block(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    order_by: Sequence[Column | str],
    value: Column,
    agg_func: Callable[[Column | str], Column],
) -> DataFrame:
    """Aggregate ``value`` over preceding blocks (``_earlier_blocks``) and preceding in-block rows (``_this_block``)."""
    blocked_df = df.withColumn("_block", block)
    block_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    row_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_prefixes = (
        blocked_df.groupBy(*keys, "_block")
        .agg(agg_func(value).alias("_total"))
        .select(
            *keys,
            "_block",
            agg_func("_total").over(block_window).alias("_earlier_blocks"),
        )
    )
    running_df = blocked_df.withColumn("_this_block", agg_func(value).over(row_window))
    return running_df.join(block_prefixes, [*keys, "_block"]).drop("_block")
