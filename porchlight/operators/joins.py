"""Many-to-one joins for skewed keys. Use a plain join when keys are unique or nearly unique."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
    when,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from porchlight.workspace import materialize_with_metrics

BROADCAST_SETTING = "spark.porchlight.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 64 << 20
_BYTES_PER_VALUE = 16


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    n_bytes: int | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table with few rows per key; ``how`` is inner, left, semi or anti.

    Uses a broadcast join if the lookup fits within ``spark.porchlight.broadcastBytes``, and ``salted_join`` otherwise.
    The lookup is materialized and measured here, unless the caller has already done so and passes ``n_bytes``.
    """
    return parse_and_join_lookup(df, lambda x: x, lookup, keys, how, n_bytes)


def parse_and_join_lookup(
    df: DataFrame,
    parse: Callable[[DataFrame], DataFrame],
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    n_bytes: int | None = None,
) -> DataFrame:
    """Like ``join_lookup``, for rows that are too large to shuffle until ``parse`` has reduced their size.

    A broadcast join runs before parsing, so rows it drops are never parsed. A salted join runs after parsing.
    Either way, each row is parsed at most once. ``parse`` must preserve the join keys and the lookup's columns.
    """
    if n_bytes is None:
        lookup, metrics = materialize_with_metrics(
            lookup, n_bytes=F.sum(estimate_row_bytes(lookup))
        )
        n_bytes = metrics["n_bytes"] or 0
    if fits_broadcast(df.sparkSession, n_bytes):
        return parse(df.join(broadcast(lookup), list(keys), how))
    return salted_join(parse(df), lookup, keys, how, counted=df)


def fits_broadcast(spark: SparkSession, n_bytes: int) -> bool:
    """Return whether ``n_bytes``, a lookup's total ``estimate_row_bytes``, is within the broadcast threshold."""
    return n_bytes <= int(
        spark.conf.get(BROADCAST_SETTING, str(_DEFAULT_BROADCAST_BYTES))
    )


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the in-memory size of each row in bytes."""
    variable_width_types = (StringType, BinaryType, ArrayType, MapType, StructType)
    variable_width_cols = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, variable_width_types)
    ]
    length_exprs = [
        f"coalesce(octet_length(string({name})), 0)" for name in variable_width_cols
    ]
    return expr(" + ".join([f"{_BYTES_PER_VALUE * len(df.columns)}L", *length_exprs]))


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    counted: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join that salts the hot keys of ``df`` and replicates their lookup rows for each salt value.

    Key frequencies are computed first; pass ``counted`` to compute them from a cheaper source of the same keys.
    Null keys never match, so their rows get a separate salt per input partition.
    """
    keys = list(keys)
    has_key = expr(" AND ".join(f"{key} IS NOT NULL" for key in keys))
    hot_keys = broadcast(
        _find_hot_keys((df if counted is None else counted).filter(has_key), keys)
    )
    n_salts = coalesce("_slices", lit(1))
    # Salt with the input partition id rather than a random number, so that task retries shuffle deterministically.
    tagged_df = df.withColumn("_slice", spark_partition_id()).join(
        hot_keys, keys, "left"
    )
    salted_df = tagged_df.withColumn(
        "_slice", when(has_key, col("_slice") % n_salts).otherwise(col("_slice"))
    )
    replicas = lookup.join(hot_keys, keys, "left").withColumn(
        "_slice", explode(sequence(lit(0), n_salts - 1))
    )
    return (
        salted_df.drop("_slices")
        .join(replicas.drop("_slices").hint("merge"), [*keys, "_slice"], how)
        .drop("_slice")
    )


def _find_hot_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Return keys with more rows than an average shuffle partition. These are always fewer than the partitions."""
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_counts, metrics = materialize_with_metrics(
        df.groupBy(keys).count(), n_rows=F.sum("count")
    )
    n_salts = ceil(col("count") * n_partitions / (metrics["n_rows"] or 1))
    return key_counts.select(*keys, n_salts.alias("_slices")).filter(col("_slices") > 1)
