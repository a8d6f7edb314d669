"""Operators that add or reshape columns without a shuffle."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode


def with_computed(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column, ensuring it is evaluated only once per row.

    Predicate pushdown copies a projected expression into any filter on that column. Such filters cannot be pushed
    through a generator, so the value is produced by exploding a single-element array.
    """
    return df.select("*", explode(array(expr)).alias(name))


def as_array(columns: Sequence[str]) -> Column:
    """Combine columns into a string array so that one expression can be applied to all of them."""
    return F.expr(f"array({', '.join(f'CAST({name} AS STRING)' for name in columns)})")


def as_struct(columns: Sequence[str]) -> Column:
    """Combine columns into a struct, which compares field by field with nulls first."""
    return F.expr(f"struct({', '.join(columns)})")


def array_to_select_exprs(
    array_col: str, columns: Sequence[str], integer_cols: Collection[str] = ()
) -> list[str]:
    """Build select expressions that unpack an array into named columns, casting ``integer_cols`` to BIGINT."""
    return [
        (
            f"CAST({array_col}[{index}] AS BIGINT) AS {name}"
            if name in integer_cols
            else f"{array_col}[{index}] AS {name}"
        )
        for index, name in enumerate(columns)
    ]


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
