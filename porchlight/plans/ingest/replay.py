"""Recovers valid listings from reports that a load rejected."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, explode

from porchlight.operators.columns import with_computed
from porchlight.operators.documents import FIELD_PARTS
from porchlight.plans.ingest.load import add_ingest_date, to_storage_format
from porchlight.plans.listings import record
from porchlight.plans.listings.extract import rename_by_spec
from porchlight.plans.listings.pages import is_rejected, validate_pages
from porchlight.sinks.dated import ingest_append
from porchlight.sinks.folders import read_committed_rows
from porchlight.site import FIELD_NAMES, LAYOUT, ReportLayout
from porchlight.workspace import materialize

_KEY = ["page_id", "listing_idx", "ingest_date"]


def reparse_rejected(pages: DataFrame, layout: ReportLayout = LAYOUT) -> DataFrame:
    """Reparse each entry of the rejected reports at its detected header offset, falling back to the guessed offset."""
    entry, values = col("entry"), col("values")
    rejected = validate_pages(pages, [*FIELD_PARTS, "lead_text"], layout).filter(
        is_rejected()
    )
    entries = add_ingest_date(rejected).select(
        "page_id", "url", "ingest_date", explode("entries").alias("entry")
    )
    offset = coalesce(
        record.found_offset(entry, layout),
        record.guessed_offset(entry, col("url"), layout),
    )
    entries = entries.withColumn("used_offset", offset)
    records = with_computed(
        entries, "read", record.read_record(entry, col("used_offset"), layout)
    )
    expanded_values = record.expand_image_urls(
        col("read.values"), col("read.photos"), pages.sparkSession
    )
    records = records.withColumn("values", to_storage_format(expanded_values))
    return rename_by_spec(
        records.select(
            "page_id",
            "entry.listing_idx",
            "ingest_date",
            "used_offset",
            record.count_unreadable(values).alias("n_unreadable"),
            (record.count_unreadable(values) == 0).alias("recovered"),
            record.unreadable_field_names(values).alias("parse_errors"),
            "values",
        )
    )


def replay_rejected(
    pages: DataFrame, target: str, quarantine: str, layout: ReportLayout = LAYOUT
) -> DataFrame:
    """Append the recovered entries to ``target`` and the rest to ``quarantine``, and return all entries.

    Rows are keyed by page, entry index and ingest date. Keys already in the destination table are skipped, so
    replays are idempotent.
    """
    entries = materialize(reparse_rejected(pages, layout))
    _append_new(entries.filter("recovered").selectExpr(*_KEY, *FIELD_NAMES), target)
    _append_new(entries.filter("NOT recovered").drop("recovered"), quarantine)
    return entries


def _append_new(df: DataFrame, path: str) -> None:
    existing_keys = read_committed_rows(df.sparkSession, path, df.select(_KEY).schema)
    ingest_append(df.join(existing_keys, _KEY, "anti"), path)
