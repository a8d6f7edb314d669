"""Repairs rows whose values were shifted one column to the left by earlier loads.

Those loads mapped header values by position. When a page lacked the Taxes label, each of the next five values was
written to the preceding column, and ``sub_style`` was left blank. Detection needs no predefined vocabulary: each
column's distribution of value shapes is learned from rows whose taxes parse as an amount, as these cannot have shifted.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    element_at,
    isnotnull,
    lit,
    log,
    posexplode,
    transform,
    when,
)

from porchlight.functions.text import amount_parse, present_text, value_shape
from porchlight.operators.columns import as_array
from porchlight.operators.joins import join_lookup
from porchlight.site import BLANK_PLACEHOLDER, HEADER_ROWS
from porchlight.workspace import materialize

SHIFTED_COLUMNS = [field.name for field in HEADER_ROWS[1].fields]

# Additive smoothing, so a shape never observed in a column still has a non-zero weight.
_UNSEEN_PSEUDOCOUNT = 0.1


def repair_shifts(history_df: DataFrame, min_odds: float = 20.0) -> DataFrame:
    """Return the full table with shifted rows realigned; their unrecoverable taxes are left blank.

    A row is repaired if its values are at least ``min_odds`` times more likely one column to the right. Repaired rows
    have the log odds in ``shift_evidence`` and their original values in ``stored_values``; both are null for other rows.
    """
    stored_values = as_array(SHIFTED_COLUMNS)
    with_shapes_df = history_df.withColumns(
        {
            "_shapes": transform(
                stored_values, lambda text: value_shape(present_text(text))
            ),
            "_trusted": amount_parse(col("taxes")).isNotNull(),
        }
    )
    patterns_df = materialize(with_shapes_df.groupBy("_shapes", "_trusted").count())
    shifted_patterns_df = _score(patterns_df).filter(
        col("shift_evidence") >= math.log(min_odds)
    )

    is_shifted = col("shift_evidence").isNotNull()
    sources = [lit(BLANK_PLACEHOLDER), *(col(name) for name in SHIFTED_COLUMNS[:-1])]
    repairs = {
        name: when(is_shifted, source).otherwise(col(name))
        for name, source in zip(SHIFTED_COLUMNS, sources)
    }
    return (
        join_lookup(
            with_shapes_df, shifted_patterns_df, ["_shapes", "_trusted"], "left"
        )
        .withColumns({**repairs, "stored_values": when(is_shifted, stored_values)})
        .selectExpr(*history_df.columns, "shift_evidence", "stored_values")
    )


def _score(patterns_df: DataFrame) -> DataFrame:
    """Compute the log odds of a shift for each shape pattern that a shift could have produced, ignoring blanks."""
    shapes_df = patterns_df.select(
        "*", posexplode("_shapes").alias("column_no", "shape")
    ).filter(isnotnull("shape"))
    column_index = col("column_no")
    counts = col("seen")
    count_exprs = (
        F.sum(when(column_index == i, col("count")).otherwise(0))
        for i in range(len(SHIFTED_COLUMNS))
    )
    shape_counts_df = (
        shapes_df.filter("_trusted")
        .groupBy("shape")
        .agg(array(*count_exprs).alias("seen"))
    )
    candidates_df = shapes_df.filter(
        ~col("_trusted") & element_at("_shapes", -1).isNull()
    )
    return (
        join_lookup(candidates_df, shape_counts_df, ["shape"])
        .groupBy("_shapes", "_trusted")
        .agg(
            F.sum(
                log(
                    (counts[column_index + 1] + _UNSEEN_PSEUDOCOUNT)
                    / (counts[column_index] + _UNSEEN_PSEUDOCOUNT)
                )
            ).alias("shift_evidence")
        )
    )
