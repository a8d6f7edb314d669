"""Parse and audit mailbox scans: saved, paginated JSON responses that list message ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    from_json,
    lit,
    max_by,
    min_by,
    posexplode,
    transform,
    when,
)

from porchlight.functions.json_objects import parse_object
from porchlight.functions.mail import raw_error_reason
from porchlight.operators.columns import with_computed
from porchlight.operators.ordering import exclusive_running_sum
from porchlight.plans.mail.messages import MESSAGE_KEY
from porchlight.sinks.folders import set_aside
from porchlight.workspace import materialize

# Parse array elements individually so that one malformed element does not invalidate the rest.
RESPONSE_SCHEMA = "messages array<string>, nextPageToken string, error string"
ELEMENT_SCHEMA = "id string"

_PAGES_PER_BLOCK = 4096


def parse_results(mailbox_pages: DataFrame) -> DataFrame:
    """Parse result pages with ``read_responses`` and deduplicate them."""
    pages = mailbox_pages.select(
        "scan_id", "mailbox", "page_no", "page_token", "listed_at", "response"
    )
    return read_responses(pages).distinct()


def read_responses(pages: DataFrame) -> DataFrame:
    """Replace each ``response`` with its parsed ``ids``, ``next_token`` and ``fault``, if any.

    ``fault`` is ``null_response``, ``malformed`` or ``error_response``. A truncated response yields no ids, even if
    its leading elements are valid.
    """
    response = col("response")
    payload = col("answer")
    ids = transform(
        payload["messages"], lambda element: from_json(element, ELEMENT_SCHEMA)["id"]
    )
    error_reason = (
        when(response.isNull(), "null_response")
        .when(payload.isNull(), "malformed")
        .when(payload["error"].isNotNull(), "error_response")
    )
    columns = {
        "ids": coalesce(array_compact(ids), array()),
        "next_token": payload["nextPageToken"],
        "fault": error_reason,
    }
    parsed = with_computed(pages, "answer", parse_object(response, RESPONSE_SCHEMA))
    return parsed.withColumns(columns).drop("response", "answer")


def find_failed_results(results: DataFrame) -> DataFrame:
    """Return the result pages to retry, with the failure reason."""
    return results.filter(col("fault").isNotNull()).select(
        "scan_id",
        "mailbox",
        "page_no",
        "page_token",
        "listed_at",
        col("fault").alias("reason"),
    )


def listed_ids(results: DataFrame) -> DataFrame:
    """Explode ``ids`` into one row per ``id``, with its position on the page as ``pos``."""
    return results.select("*", posexplode("ids").alias("pos", "id")).drop("ids")


def number_listed_messages(results: DataFrame) -> DataFrame:
    """Assign each listed id a zero-based ``seq`` within its scan. ``results`` is read twice.

    Only pages are sorted: ``seq`` is the count of ids on earlier pages plus the id's position on its own page.
    """
    block = floor(col("page_no") / _PAGES_PER_BLOCK)
    pages = exclusive_running_sum(
        results, ["scan_id"], block, ["page_no"], array_size("ids"), "n_earlier"
    )
    seq = (col("n_earlier") + col("pos")).alias("seq")
    return listed_ids(pages).select("scan_id", seq, "mailbox", "page_no", "id")


def number_matches(matches: DataFrame) -> DataFrame:
    """Assign a zero-based ``seq`` within each scan to a filtered subset of ``listed_ids``."""
    block = floor(col("page_no") / _PAGES_PER_BLOCK)
    return exclusive_running_sum(
        matches, ["scan_id"], block, ["page_no", "pos"], lit(1), "seq"
    )


def count_messages(results: DataFrame) -> DataFrame:
    """Count the message ids listed by each scan."""
    return results.groupBy("scan_id").agg(
        min_by("mailbox", "page_no").alias("mailbox"),
        F.sum(array_size("ids")).alias("n_messages"),
    )


def list_messages(mailbox_pages: DataFrame, quarantine_path: str) -> DataFrame:
    """Return each scan's ordered ids and append failed result pages to ``quarantine_path``."""
    results = materialize(parse_results(mailbox_pages))
    set_aside(find_failed_results(results), quarantine_path)
    return number_listed_messages(results)


def audit_scans(mailbox_pages: DataFrame) -> DataFrame:
    """Return each scan's counts and whether its pages are valid and form a complete token chain from page 0."""
    results = materialize(parse_results(mailbox_pages))
    expected_tokens = results.select(
        "scan_id",
        (col("page_no") + 1).alias("page_no"),
        col("next_token").alias("offered"),
    )
    page_token = col("page_token")
    is_chained = when(col("page_no") == 0, page_token.isNull()).otherwise(
        page_token == col("offered")
    )
    scans = (
        results.join(expected_tokens, ["scan_id", "page_no"], "left")
        .groupBy("scan_id")
        .agg(
            min_by("mailbox", "page_no").alias("mailbox"),
            count("*").alias("n_pages"),
            count("fault").alias("n_bad_pages"),
            F.sum(array_size("ids")).alias("n_messages"),
            count_if(is_chained).alias("n_chained"),
            max_by(col("next_token").isNull(), "page_no").alias("ends"),
        )
    )
    distinct_counts = (
        listed_ids(results)
        .groupBy("scan_id")
        .agg(count_distinct("id").alias("n_distinct"))
    )
    return scans.join(distinct_counts, "scan_id", "left").select(
        "scan_id",
        "mailbox",
        "n_pages",
        "n_bad_pages",
        "n_messages",
        coalesce("n_distinct", lit(0)).alias("n_distinct"),
        (
            (col("n_bad_pages") == 0)
            & (col("n_chained") == col("n_pages"))
            & col("ends")
        ).alias("complete"),
    )


def build_fetch_backlog(results: DataFrame, raw_messages: DataFrame) -> DataFrame:
    """Return listed messages to refetch, with the reason: ``missing``, ``null_raw`` or ``bad_encoding``."""
    fetched = raw_messages.select(
        *MESSAGE_KEY, raw_error_reason(col("raw")).alias("fault")
    )
    return unusable_messages(results, fetched.distinct())


def unusable_messages(results: DataFrame, fetched: DataFrame) -> DataFrame:
    """Return the same backlog as ``build_fetch_backlog`` from distinct messages with a precomputed ``fault``."""
    listed = (
        listed_ids(results)
        .groupBy(MESSAGE_KEY)
        .agg(
            count_distinct("scan_id").alias("n_scans"),
            F.min("listed_at").alias("first_listed_at"),
        )
    )
    reason = when(col("fetched"), col("fault")).otherwise("missing")
    return (
        listed.join(fetched.withColumn("fetched", lit(True)), MESSAGE_KEY, "left")
        .select(*MESSAGE_KEY, reason.alias("reason"), "n_scans", "first_listed_at")
        .filter(col("reason").isNotNull())
    )
