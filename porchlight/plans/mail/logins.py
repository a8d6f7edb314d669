"""Extract login links from scans, track the latest link per mailbox, and measure how long links stay valid."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    count,
    count_if,
    floor,
    lit,
    struct,
    when,
)

from porchlight.functions.dates import SECONDS_PER_DAY, seconds_between
from porchlight.functions.mail_query import parse_mail_query
from porchlight.operators.joins import join_lookup
from porchlight.operators.ordering import running_max
from porchlight.plans.ingest.portal import portal_visits
from porchlight.plans.mail import scans
from porchlight.plans.mail.messages import (
    MESSAGE_KEY,
    extract_agent_messages,
    inspect_mail,
    filter_messages,
)
from porchlight.session import run_concurrently
from porchlight.sinks.folders import write_new
from porchlight.sinks.keyed import KeyedTable
from porchlight.site import AGENT_SENDER, LOGIN_BASE_URL
from porchlight.workspace import materialize, materialize_concurrently

_LINK_COLUMNS = ("scan_id", "seq", *MESSAGE_KEY, "date_text", "login_url")
_MESSAGES_PER_BLOCK = 1 << 18


def join_messages(
    listed: DataFrame, messages: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join listed ids to deduplicated messages on mailbox and id."""
    return listed.join(messages, MESSAGE_KEY, how)


def extract_scan_links(
    results: DataFrame,
    raw_messages: DataFrame,
    sender: str = AGENT_SENDER,
    login_address: str = LOGIN_BASE_URL,
) -> DataFrame:
    """Return the date, login URL and scan sequence number of each listed message from the agent."""
    agent_messages = extract_agent_messages(raw_messages, sender, login_address).drop(
        "received_at"
    )
    return join_messages(scans.number_listed_messages(results), agent_messages).select(
        *_LINK_COLUMNS
    )


def forward_fill_tokens(links: DataFrame) -> DataFrame:
    """Forward-fill missing login tokens within each scan.

    ``token_seq`` is the ``seq`` of the token's source message, and ``carried`` flags rows that were forward-filled.
    """
    current_link = when(col("login_url").isNotNull(), struct("seq", "login_url"))
    block = floor(col("seq") / _MESSAGES_PER_BLOCK)
    filled = running_max(
        materialize(links), ["scan_id"], block, ["seq"], current_link, "last"
    )
    return filled.withColumns(
        {
            "login_url": col("last.login_url"),
            "token_seq": col("last.seq"),
            "carried": coalesce(col("last.seq") < col("seq"), lit(False)),
        }
    ).drop("last")


def export_login_links(
    mailbox_pages: DataFrame,
    raw_messages: DataFrame,
    folder: str,
    mailbox: str | None = None,
    sender: str = AGENT_SENDER,
    login_address: str = LOGIN_BASE_URL,
    carry_forward: bool = False,
    label: str | None = None,
    query: str = "",
) -> DataFrame:
    """Write the login links for one or all mailboxes to a new ``folder`` and return them.

    If a ``label`` or mailbox ``query`` is given, only matching messages are searched and numbered. In addition to
    ``links``, writes per-scan message and match counts to ``scan_counts``, and unreadable or missing records to
    ``bad_pages`` and ``bad_messages``.
    """
    predicate = parse_mail_query(query) & (
        lit(True) if label is None else array_contains("label_ids", label)
    )
    results, fetched = materialize_concurrently(
        scans.parse_results(filter_messages(mailbox_pages, mailbox)),
        inspect_mail(
            filter_messages(raw_messages, mailbox), predicate, sender, login_address
        ),
    )
    counts = scans.count_messages(results)
    if label is None and not query.strip():
        numbered = join_messages(scans.number_listed_messages(results), fetched)
    else:
        matches = materialize(
            join_messages(
                scans.listed_ids(results.drop("fault")), fetched.filter("is_match")
            )
        )
        match_counts = matches.groupBy("scan_id").agg(count("*").alias("n_matches"))
        numbered = scans.number_matches(matches)
        counts = counts.join(match_counts, "scan_id", "left").fillna(0)

    links = numbered.filter("from_sender").select(*_LINK_COLUMNS)
    outputs = {
        "links": forward_fill_tokens(links) if carry_forward else links,
        "scan_counts": counts,
        "bad_pages": scans.find_failed_results(results).hint("rebalance"),
        "bad_messages": scans.unusable_messages(results, fetched).hint("rebalance"),
    }
    writes = (
        partial(write_new, df, f"{folder}/{name}") for name, df in outputs.items()
    )
    return run_concurrently(links.sparkSession, *writes)[0]


def upsert_latest_links(
    raw_messages: DataFrame,
    table: KeyedTable,
    sender: str = AGENT_SENDER,
    login_address: str = LOGIN_BASE_URL,
) -> None:
    """Upsert the latest login link for each mailbox. The result is independent of message arrival order."""
    columns = ["mailbox", "id", "received_at", "login_url"]

    def get_latest_links(links: DataFrame) -> DataFrame:
        latest = links.groupBy("mailbox").agg(
            F.max(struct("received_at", "id", "login_url")).alias("link")
        )
        return latest.select("mailbox", "link.*").select(columns)

    table.merge(
        extract_agent_messages(raw_messages, sender, login_address)
        .dropna(subset="login_url")
        .select(columns),
        get_latest_links,
    )


def summarize_link_usage(latest_links: DataFrame, portal_pages: DataFrame) -> DataFrame:
    """Return the latest links with the number of runs that opened each one and when it was last opened."""
    usage = portal_pages.groupBy(col("url").alias("login_url")).agg(
        count("*").alias("n_runs"), F.max("fetched_at").alias("last_opened_at")
    )
    return latest_links.join(usage, "login_url", "left").select(
        *latest_links.columns,
        coalesce("n_runs", lit(0)).alias("n_runs"),
        "last_opened_at",
    )


def success_by_age(
    raw_messages: DataFrame,
    portal_pages: DataFrame,
    sender: str = AGENT_SENDER,
    login_address: str = LOGIN_BASE_URL,
) -> DataFrame:
    """Compute the portal login success rate by link age in days. The age is -1 if the link was not yet issued."""
    issue_times = (
        extract_agent_messages(raw_messages, sender, login_address)
        .groupBy(col("login_url").alias("url"))
        .agg(F.min("received_at").alias("issued_at"))
    )
    age_seconds = seconds_between("issued_at", "fetched_at")
    age_days = (
        when(age_seconds >= 0, floor(age_seconds / SECONDS_PER_DAY))
        .otherwise(-1)
        .cast("int")
    )
    return (
        portal_visits(portal_pages)
        .join(issue_times, "url", "left")
        .groupBy(age_days.alias("age_days"))
        .agg(count("*").alias("n_runs"), count_if("signed_in").alias("n_ok"))
        .withColumn("ok_share", col("n_ok") / col("n_runs"))
    )


def funnel(
    results: DataFrame,
    raw_messages: DataFrame,
    portal_pages: DataFrame,
    sender: str = AGENT_SENDER,
    login_address: str = LOGIN_BASE_URL,
) -> DataFrame:
    """Count each mailbox's messages at every funnel stage, from being listed in a scan to a successful login."""
    listed = scans.listed_ids(results).select(MESSAGE_KEY).distinct()
    fetched = materialize(inspect_mail(raw_messages, lit(True), sender, login_address))
    opened = (
        portal_visits(portal_pages)
        .groupBy(col("url").alias("login_url"))
        .agg(F.max("signed_in").alias("ok"))
    )
    was_fetched = col("from_sender").isNotNull()
    return (
        listed.join(
            join_lookup(fetched, opened, ["login_url"], "left"), MESSAGE_KEY, "left"
        )
        .groupBy("mailbox")
        .agg(
            count("*").alias("n_listed"),
            count_if(was_fetched).alias("n_fetched"),
            count_if(was_fetched & col("fault").isNull()).alias("n_readable"),
            count_if("from_sender").alias("n_from_agent"),
            count("login_url").alias("n_with_token"),
            count("ok").alias("n_opened"),
            count_if("ok").alias("n_signed_in"),
        )
    )
