"""Deduplication and type casting for the listing table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    lit,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from porchlight import storage
from porchlight.functions.text import amount_parse, int_parse, present_text
from porchlight.operators.columns import as_array, array_to_select_exprs
from porchlight.operators.date_slices import DateSize, date_sizes, reduce_in_slices
from porchlight.operators.first_rows import first_row_per_key
from porchlight.operators.packed_texts import TextPacking
from porchlight.plans.history.photos import stored_urls
from porchlight.plans.history.sightings import filter_with_listing_number
from porchlight.sinks.dated import ingest_split_by_flag
from porchlight.sinks.folders import read_committed_rows
from porchlight.sinks.named_loads import NamedLoad
from porchlight.site import TEXT_NAMES
from porchlight.sources.tables import LISTING_HISTORY

INTEGER_TEXT_COLUMNS = (
    "bedrooms",
    "full_baths",
    "half_baths",
    "year_built",
    "approx_unit_sqtf",
)
AMOUNT_TEXT_COLUMNS = ("taxes", "monthly_maintenance", "municipal_assessment")


def deduplicate_daily(history_df: DataFrame) -> DataFrame:
    """Keep the lowest-priced row per listing and date, unchanged; ``n_rows`` is the group's original row count."""
    # Rows are sorted by key. Putting the listing number first clusters a listing's rows, which improves compression.
    return first_row_per_key(
        filter_with_listing_number(history_df),
        ["ml_num", "ingest_date"],
        [col("last_price")],
        n_rows=count("*"),
    )


def write_deduplicated(
    history_df: DataFrame, target_path: str, unnumbered_path: str
) -> DataFrame:
    """Write the equivalent of ``deduplicate_daily`` to a new table and return it. Full rows are read once, after a key count.

    Rows without a listing number are written to ``unnumbered_path``, with only exact duplicates removed.
    """
    spark = history_df.sparkSession
    if storage.exists(spark, target_path):
        raise FileExistsError(target_path)
    is_blank = col("ml_num") == ""
    helper_columns = {
        "is_blank": is_blank,
        "blank_row": when(is_blank, to_json(struct("*"))),
    }
    keys = ["is_blank", "ingest_date", "ml_num", "blank_row"]
    packing = TextPacking(history_df.drop(*keys, "n_rows").schema)
    packed_df = history_df.withColumns(helper_columns).select(
        *keys, *packing.columns(), lit(1).alias("n_rows")
    )

    def keep_lowest_priced(df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
        return first_row_per_key(
            df, group_keys, [col("last_price")], n_rows=F.sum("n_rows")
        )

    deduped_df = reduce_in_slices(
        packed_df,
        "ingest_date",
        keys,
        date_sizes(history_df, "ingest_date", col("ml_num")),
        keep_lowest_priced,
    )
    deduped_df = packing.unpack(deduped_df).select(
        *history_df.drop("n_rows").columns, "n_rows", "is_blank"
    )
    ingest_split_by_flag(
        deduped_df, "is_blank", unnumbered_path, target_path, gathered=True
    )
    return read_committed_rows(spark, target_path, deduped_df.drop("is_blank").schema)


def remove_exact_duplicates(
    spark: SparkSession, table_path: str, load_name: str
) -> None:
    """Deduplicate the table on all stored columns, atomically and in place.

    A first pass shuffles only hashes to find the dates with duplicates, and only those are rewritten. Full rows are then
    compared, so hash collisions cannot lose data. Rerun with the same ``load_name`` to resume an interrupted run.
    """
    dedup_load = NamedLoad(spark, table_path, load_name)
    if not dedup_load.resume():
        history_df = LISTING_HISTORY.read(spark, table_path)
        sizes = date_sizes(history_df, "ingest_date", xxhash64(*history_df.columns))
        affected_sizes = [size for size in sizes if size.largest_group > 1]
        dedup_load.rewrite_dates(
            [size.day for size in affected_sizes],
            lambda df: _drop_duplicates(df, affected_sizes),
            gathered=True,
        )


def clean_and_cast(history_df: DataFrame) -> DataFrame:
    """Trim strings, convert missing values to null and cast numeric and boolean columns. Floor area is renamed ``sqft``."""
    text_columns = [name for name in TEXT_NAMES if name != "ml_num"]
    cleaned_exprs = dict(
        zip(text_columns, array_to_select_exprs("texts", text_columns))
    )
    cleaned_df = history_df.withColumns(
        {
            "texts": transform(as_array(text_columns), present_text),
            "n_photos": array_size(stored_urls()),
        }
    ).selectExpr(
        *(cleaned_exprs.get(name, name) for name in history_df.columns), "n_photos"
    )
    return cleaned_df.withColumns(
        {
            **{name: int_parse(col(name)) for name in INTEGER_TEXT_COLUMNS},
            **{name: amount_parse(col(name)) for name in AMOUNT_TEXT_COLUMNS},
            "for_lease": when(col("for_lease").isin("Y", "N"), col("for_lease") == "Y"),
        }
    ).withColumnRenamed("approx_unit_sqtf", "sqft")


def _drop_duplicates(df: DataFrame, sizes: Sequence[DateSize]) -> DataFrame:
    packing = TextPacking(df.schema)
    packed_df = df.select(packing.columns())
    deduped_df = reduce_in_slices(
        packed_df,
        "ingest_date",
        packed_df.columns,
        sizes,
        lambda slice_df, _: slice_df.distinct(),
    )
    return packing.unpack(deduped_df.sortWithinPartitions("ingest_date"))
