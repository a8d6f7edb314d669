"""Traces each run from its portal landing page to its report."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from porchlight.functions.links import link_by_text, link_by_text_or_class, resolve_url
from porchlight.operators.documents import parse_links, parse_titles
from porchlight.operators.joins import parse_and_join_lookup, estimate_row_bytes
from porchlight.plans.ingest.load import load_rows
from porchlight.plans.listings.pages import check_pages, is_rejected, check_title
from porchlight.sinks.dated import ingest_append
from porchlight.sinks.folders import set_aside
from porchlight.site import (
    LAYOUT,
    PORTAL_TITLE,
    REPORT_ICON_CLASS,
    REPORT_LINK_TEXT,
    ReportLayout,
)
from porchlight.workspace import materialize, materialize_with_metrics


def portal_visits(portal_pages: DataFrame) -> DataFrame:
    """Return portal pages without their HTML; ``signed_in`` indicates whether the login link led to the portal."""
    return check_title(parse_titles(portal_pages), PORTAL_TITLE, "signed_in")


def extract_report_links(portal_pages: DataFrame) -> DataFrame:
    """Extract each run's absolute ``report_url``; ``found_by`` is ``text``, ``icon``, ``none`` or ``wrong_title``."""
    links = col("links")
    signed_in = col("signed_in")
    pages = check_title(
        parse_links(portal_pages.select("run_id", "url", "html")),
        PORTAL_TITLE,
        "signed_in",
    )
    with_link = pages.withColumn(
        "link",
        when(
            signed_in, link_by_text_or_class(links, REPORT_LINK_TEXT, REPORT_ICON_CLASS)
        ),
    )
    found_by = (
        when(~signed_in, "wrong_title")
        .when(col("link").isNull(), "none")
        .when(link_by_text(links, REPORT_LINK_TEXT).isNotNull(), "text")
        .otherwise("icon")
    )
    return with_link.select(
        "run_id",
        found_by.alias("found_by"),
        resolve_url(col("url"), col("link.href")).alias("report_url"),
    )


def load_runs(
    portal_pages: DataFrame,
    report_pages: DataFrame,
    target: str,
    run_log: str,
    login_url: str | None = None,
    layout: ReportLayout = LAYOUT,
) -> DataFrame:
    """Append each run's first report to ``target`` and every run's outcome to ``run_log``; return the outcomes.

    The outcome is the first of ``portal_title``, ``no_link``, ``no_report``, ``report_title`` and ``not_loadable``
    that applies, or ``loaded`` if none does. With ``login_url``, only the runs that opened that URL are processed.
    """
    if login_url:
        portal_pages = portal_pages.filter(col("url") == login_url)
    first_pages = report_pages.groupBy("run_id").agg(
        F.min(struct("fetched_at", "page_id"))["page_id"].alias("first")
    )
    runs = (
        extract_report_links(portal_pages)
        .join(first_pages, "run_id", "left")
        .select(
            "run_id",
            "found_by",
            when(col("found_by").isin("text", "icon"), col("first")).alias("page_id"),
        )
    )
    runs, metrics = materialize_with_metrics(
        runs, n_bytes=F.sum(estimate_row_bytes(runs.select("page_id")))
    )

    page_ids = runs.select("page_id").dropna()
    parse = partial(check_pages, layout=layout)
    reports = materialize(
        parse_and_join_lookup(
            report_pages, parse, page_ids, ["page_id"], "semi", metrics["n_bytes"] or 0
        )
    )
    ingest_append(load_rows(reports), target)
    outcomes = _run_outcomes(runs, reports)
    set_aside(outcomes, run_log)
    return outcomes


def _run_outcomes(runs: DataFrame, reports: DataFrame) -> DataFrame:
    report_status = reports.select(
        "run_id", "is_report", "n_entries", (~is_rejected()).alias("loadable")
    )
    outcome = (
        when(col("found_by") == "wrong_title", "portal_title")
        .when(col("found_by") == "none", "no_link")
        .when(col("page_id").isNull(), "no_report")
        .when(~col("is_report"), "report_title")
        .when(~col("loadable"), "not_loadable")
        .otherwise("loaded")
    )
    n_rows = when(col("loadable"), col("n_entries")).otherwise(0).cast("bigint")
    return runs.join(report_status, "run_id", "left").select(
        "run_id", outcome.alias("outcome"), "page_id", n_rows.alias("n_rows")
    )
