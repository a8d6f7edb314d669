"""Deduplicate wide tables by key, reading only the columns needed to choose a row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bitwise_not,
    col,
    collect_set,
    struct,
    when,
)

from porchlight.operators.columns import as_struct, with_computed
from porchlight.operators.joins import join_lookup, estimate_row_bytes
from porchlight.operators.packed_texts import TextPacking
from porchlight.workspace import materialize, materialize_with_metrics


def descending_key(rank: Column) -> Column:
    """Reverse an integer's sort order using the bitwise complement, which unlike negation cannot overflow."""
    return bitwise_not(rank)


def first_row_per_key(
    df: DataFrame, keys: Sequence[str], ranks: Sequence[Column], **aggs: Column
) -> DataFrame:
    """Return the first row per key, ordered by the integer ``ranks`` and then by all columns, ascending, nulls first.

    ``aggs`` are computed over all rows of the key and replace any column of the same name. Because this is an
    aggregation, hot keys are reduced map-side before the shuffle.
    """
    columns = [name for name in df.columns if name not in aggs]
    return _min_row_per_key(df, keys, ranks, columns, aggs).selectExpr(*columns, *aggs)


def first_row_per_key_pruned(
    df: DataFrame,
    keys: Sequence[str],
    ranks: Sequence[Column],
    columns: Sequence[str],
    date_col: str,
    **aggs: Column,
) -> DataFrame:
    """Materialize only the non-null keys, ``columns`` and ``aggs`` of ``first_row_per_key``.

    The first pass reads only those columns. The others are needed only to break ties between top-ranked rows that
    differ in them. If such ties exist, a second pass scans the affected dates and shuffles only the tied rows.
    ``date_col`` is the table's partition column and must have the same value for rows of equal rank.
    """
    payload = as_struct(list(dict.fromkeys([*columns, date_col])))
    candidates = df.groupBy(*keys).agg(
        F.min(_ranked(ranks, payload)).alias("_first"),
        F.max(_ranked([descending_key(rank) for rank in ranks], payload)).alias(
            "_rival"
        ),
        *_alias_aggregates(aggs),
    )
    candidates = candidates.selectExpr(
        *keys,
        "_first.row.*",
        *aggs,
        "_first.ranks AS _ranks",
        "NOT _first.row <=> _rival.row AS _tied",
    )
    tie_cols = [*keys, "_ranks", *aggs]
    is_tied = col("_tied")
    candidates, tie_metrics = materialize_with_metrics(
        candidates,
        n_bytes=F.sum(when(is_tied, estimate_row_bytes(candidates.select(tie_cols)))),
        days=array_join(collect_set(when(is_tied, col(date_col).cast("string"))), " "),
    )
    untied_df = candidates.filter(~is_tied).select(*keys, *columns, *aggs)
    if not tie_metrics["n_bytes"]:
        return untied_df

    sort_cols = df.columns[: max(map(df.columns.index, columns)) + 1]
    date_type = df.schema[date_col].dataType.simpleString()
    tied_dates = ", ".join(
        f"CAST('{date_str}' AS {date_type})" for date_str in tie_metrics["days"].split()
    )
    pruned_df = df.filter(f"{date_col} IN ({tied_dates})").select(
        *dict.fromkeys([*keys, *sort_cols]), _combine_ranks(ranks)
    )
    best_ranks = candidates.filter(is_tied).select(tie_cols)
    tied_df = join_lookup(
        pruned_df, best_ranks, [*keys, "_ranks"], n_bytes=tie_metrics["n_bytes"]
    )
    resolved_df = _min_row_per_key(tied_df, [*keys, *aggs], [], sort_cols, {})
    return untied_df.union(materialize(resolved_df.select(untied_df.columns)))


def _min_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    ranks: Sequence[Column],
    sort_cols: Sequence[str],
    aggs: dict[str, Column],
) -> DataFrame:
    packing = TextPacking(df.schema[name] for name in sort_cols if name not in keys)
    ranked_df = with_computed(df, "_ranked", _ranked(ranks, struct(*packing.columns())))
    min_df = ranked_df.groupBy(*keys).agg(
        F.min("_ranked").alias("_first"), *_alias_aggregates(aggs)
    )
    return packing.unpack(min_df.selectExpr(*keys, "_first.row.*", *aggs))


def _ranked(ranks: Sequence[Column], row: Column) -> Column:
    return struct(_combine_ranks(ranks).alias("ranks"), row.alias("row"))


def _combine_ranks(ranks: Sequence[Column]) -> Column:
    return struct(*(rank.alias(f"rank_{i}") for i, rank in enumerate(ranks))).alias(
        "_ranks"
    )


def _alias_aggregates(aggs: dict[str, Column]) -> list[Column]:
    return [agg.alias(name) for name, agg in aggs.items()]
