"""Reduce rows by key and partition them by date for writing, in a single shuffle."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from datetime import date
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, inline, lit, pmod

from porchlight.functions.arrays import typed_literal

# Target number of listing rows for a task to sort in memory and write as one file.
_SLICE_ROWS = 150_000


class DateSize(NamedTuple):
    """Total row count and largest group size for one date."""

    day: date | None
    n_rows: int
    largest_group: int


def date_sizes(df: DataFrame, date_col: str, group_key: Column) -> list[DateSize]:
    """Return the row counts for each date, oldest first. Only the dates and ``group_key`` values are shuffled."""
    sizes = (
        df.groupBy(date_col, group_key)
        .count()
        .groupBy(date_col)
        .agg(F.sum("count"), F.max("count"))
    )
    return sorted(
        (DateSize(*row) for row in sizes.collect()),
        key=lambda size: size.day or date.min,
    )


def reduce_in_slices(
    df: DataFrame,
    date_col: str,
    keys: Sequence[str],
    sizes: Sequence[DateSize],
    reducer: Callable[[DataFrame, Sequence[str]], DataFrame],
) -> DataFrame:
    """Apply ``reducer(df, keys)`` with one slice of one date per partition. Larger dates get more slices.

    ``keys`` must include ``date_col``. ``reducer`` returns one row per key and must accept its own output, because
    rows are pre-aggregated map-side if any group is larger than a slice. ``sizes`` never affects the result.
    """
    if any(size.largest_group > _SLICE_ROWS for size in sizes):
        df = reducer(df, keys)
    slice_counts = [math.ceil(size.n_rows / _SLICE_ROWS) for size in sizes]
    slice_ranges = [
        {
            "_day": size.day and size.day.isoformat(),
            "_first_slice": first_slice,
            "_n_slices": n_slices,
        }
        for size, first_slice, n_slices in zip(
            sizes, accumulate(slice_counts, initial=0), slice_counts
        )
    ]
    ranges_literal = typed_literal(
        slice_ranges, "array<struct<_day: date, _first_slice: int, _n_slices: int>>"
    )
    slice_lookup = broadcast(
        df.sparkSession.range(1, numPartitions=1).select(inline(ranges_literal))
    )
    slice_id = col("_first_slice") + pmod(
        F.hash(*(f"`{key}`" for key in keys)), "_n_slices"
    )
    sliced_df = df.join(slice_lookup, col(date_col).eqNullSafe(col("_day")), "left")
    sliced_df = sliced_df.withColumn("_slice", coalesce(slice_id, lit(0))).drop(
        *slice_lookup.columns
    )
    return reducer(
        sliced_df.repartitionById(sum(slice_counts) or 1, "_slice"), [*keys, "_slice"]
    ).drop("_slice")
