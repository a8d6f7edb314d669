"""End-to-end pipeline: matches the agent's emails to the runs that opened their links, and loads the reports."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from porchlight.operators.joins import parse_and_join_lookup, estimate_row_bytes
from porchlight.plans.ingest.load import load_rows
from porchlight.plans.ingest.portal import portal_visits
from porchlight.plans.listings.pages import check_pages
from porchlight.plans.mail.messages import MESSAGE_KEY, extract_agent_messages
from porchlight.plans.mail.scans import listed_ids, parse_results
from porchlight.sinks.dated import ingest_append
from porchlight.sinks.folders import set_aside
from porchlight.site import AGENT_SENDER, LAYOUT, LOGIN_BASE_URL, ReportLayout
from porchlight.sources.tables import LISTING_HISTORY
from porchlight.workspace import materialize_with_metrics

LINEAGE_SCHEMA = f"page_id bigint, listing_idx int, run_id bigint, mailbox string, id string, {LISTING_HISTORY.schema}"


def match_runs_to_messages(
    mailbox_pages: DataFrame,
    raw_messages: DataFrame,
    portal_pages: DataFrame,
    sender: str = AGENT_SENDER,
    login_base_url: str = LOGIN_BASE_URL,
) -> DataFrame:
    """Return each run with the ``mailbox`` and ``id`` of the earliest listed message containing its login URL.

    Both are null unless the message was received at or before the run's fetch time. The join key may be heavily
    skewed, since any number of runs can open the same URL.
    """
    listed_keys = (
        listed_ids(parse_results(mailbox_pages)).select(MESSAGE_KEY).distinct()
    )
    first_messages = (
        extract_agent_messages(raw_messages, sender, login_base_url)
        .filter(col("login_url").isNotNull())
        .join(listed_keys, MESSAGE_KEY, "semi")
        .groupBy(col("login_url").alias("url"))
        .agg(F.min(struct("received_at", *MESSAGE_KEY)).alias("message"))
    )
    prior_message = when(
        col("message.received_at") <= col("fetched_at"), col("message")
    )
    return parse_and_join_lookup(
        portal_pages, portal_visits, first_messages, ["url"], "left"
    ).select(
        "run_id",
        "fetched_at",
        "url",
        "signed_in",
        *(prior_message[name].alias(name) for name in MESSAGE_KEY),
    )


def load_matched_runs(
    runs: DataFrame,
    report_pages: DataFrame,
    target: str,
    unmatched_path: str,
    layout: ReportLayout = LAYOUT,
) -> None:
    """Append the reports of matched, signed-in runs to ``target``, and runs without a message to ``unmatched_path``."""
    is_eligible = col("signed_in") & col("id").isNotNull()
    lineage_cols = ["run_id", *MESSAGE_KEY]
    runs, metrics = materialize_with_metrics(
        runs,
        n_bytes=F.sum(when(is_eligible, estimate_row_bytes(runs.select(lineage_cols)))),
    )
    set_aside(runs.filter(col("id").isNull()).drop(*MESSAGE_KEY), unmatched_path)
    lineage = runs.filter(is_eligible).select(lineage_cols)
    n_bytes = metrics["n_bytes"] or 0
    pages = report_pages.filter(col("run_id").isNotNull())
    reports = parse_and_join_lookup(
        pages, partial(check_pages, layout=layout), lineage, ["run_id"], n_bytes=n_bytes
    )
    ingest_append(load_rows(reports, "page_id", "listing_idx", *lineage_cols), target)
