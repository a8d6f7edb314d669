"""Exact quantiles of groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    floor,
    get,
    lit,
    percentile,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from porchlight.operators.joins import join_lookup
from porchlight.workspace import materialize_with_metrics

MEDIAN = 0.5

# Each pass splits a range into this many equal-frequency steps and keeps at most a few around the target quantile.
_STEPS = 1000
_KEPT_STEPS = 6


def aggregate_with_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, tuple[str, float]],
    *aggregates: Column,
    task_values: int = 100_000,
) -> DataFrame:
    """Group by non-null ``keys`` and compute ``aggregates`` and exact, linearly interpolated ``quantiles``.

    ``quantiles`` maps each output name to a numeric column and a fraction. ``df`` is scanned at least twice.

    Spark's exact ``percentile`` collects all distinct values of a group in one task, so group sizes are counted first.
    For large groups, mergeable sketches narrow the bounds around the quantile until about ``task_values`` values
    remain between them. Clamping all values to those bounds does not change the quantile.
    """
    large_groups_df = df.groupBy(*keys).count().filter(col("count") > task_values)
    bounds_df, metrics = materialize_with_metrics(large_groups_df, most=F.max("count"))
    values = {name: col(column) for name, (column, _) in quantiles.items()}

    if n_in_range := metrics["most"]:
        initial_bounds = {
            f"_{bound}_{name}": lit(None).cast(df.schema[column].dataType)
            for name, (column, _) in quantiles.items()
            for bound in ("low", "high")
        }
        bounds_df = bounds_df.drop("count").withColumns(initial_bounds)
        while n_in_range > task_values:
            bounds_df = _narrow_bounds(
                join_lookup(df, bounds_df, keys), keys, quantiles
            )
            n_in_range = n_in_range * _KEPT_STEPS // _STEPS
        df = join_lookup(df, bounds_df, keys, "left")
        values = {
            name: _clamp(value, *_bound_columns(name)) for name, value in values.items()
        }

    exact_quantiles = [
        percentile(values[name], fraction).alias(name)
        for name, (_, fraction) in quantiles.items()
    ]
    return df.groupBy(*keys).agg(*aggregates, *exact_quantiles)


def _narrow_bounds(
    df: DataFrame, keys: Sequence[str], quantiles: Mapping[str, tuple[str, float]]
) -> DataFrame:
    """Compute tighter bounds for each group from rows joined to its current bounds. Null means unbounded."""
    percentages = F.expr(
        f"array({', '.join(f'{step / _STEPS}D' for step in range(_STEPS + 1))})"
    )
    sketches, next_bounds = [], []
    for name, (column, fraction) in quantiles.items():
        value, (low, high) = col(column), _bound_columns(name)
        in_range_value = when((value <= low) | (value >= high), None).otherwise(value)
        rank = fraction * (count(value) - 1) - count_if(value <= low)
        cut_points = percentile_approx(in_range_value, percentages, 2 * _STEPS)
        sketch = {
            "rank": rank,
            "n_inside": count(in_range_value),
            "marks": cut_points,
            "low": F.min(low),
            "high": F.max(high),
        }
        sketches.append(
            struct(*(expr.alias(field) for field, expr in sketch.items())).alias(name)
        )

        # The margins cover the two adjacent values needed for interpolation, plus the sketch's half-step error.
        rank, n_in_range, cut_points, low, high = (col(name)[field] for field in sketch)
        low_index = floor(try_divide((rank - 1) * _STEPS, n_in_range)) - 1
        high_index = ceil(try_divide((rank + 3) * _STEPS, n_in_range)) + 1
        next_bounds += [
            coalesce(
                get(cut_points, _clamp(low_index, -1, _STEPS).cast("int")), low
            ).alias(f"_low_{name}"),
            coalesce(
                get(cut_points, _clamp(high_index, 0, _STEPS + 1).cast("int")), high
            ).alias(f"_high_{name}"),
        ]
    return df.groupBy(*keys).agg(*sketches).select(*keys, *next_bounds)


def _bound_columns(name: str) -> tuple[Column, Column]:
    return col(f"_low_{name}"), col(f"_high_{name}")


def _clamp(value: Column, low: Column | int, high: Column | int) -> Column:
    return when(value < low, low).when(value > high, high).otherwise(value)
