"""Queries over a data folder's mailbox scans and messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from porchlight.operators.columns import union_by_name
from porchlight.plans.mail import logins, messages, scans, search
from porchlight.sinks.keyed import KeyedTable
from porchlight.site import AGENT_ADDRESS, AGENT_SENDER, LOGIN_BASE_URL
from porchlight.sources.tables import MAILBOX_PAGES, PORTAL_PAGES, RAW_MESSAGES
from porchlight.workspace import new_temp_path

# Daily searches: unread mail from the agent, and inbox mail from the agent's listing desk.
DAILY_SEARCHES = (
    {"label": "UNREAD", "sender": AGENT_SENDER, "login_address": LOGIN_BASE_URL},
    {
        "label": "INBOX",
        "sender": f"Listing Desk {AGENT_SENDER}",
        "login_address": "https://desk.example/enter",
    },
)

# Saved mailbox queries: all mail, recent unread agent mail, older mail to file, and read mail from other senders.
SAVED_QUERIES = (
    "",
    f"label:UNREAD from:{AGENT_ADDRESS} after:2024/05/01",
    "before:2024/05/06 label:IMPORTANT OR -label:INBOX",
    '-(from:"listing desk" OR label:UNREAD)',
)


def login_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date and login URL of each listed message from the agent."""
    mailbox_pages = MAILBOX_PAGES.load(spark, data_dir)
    raw_messages = RAW_MESSAGES.load(spark, data_dir)
    return logins.export_login_links(
        mailbox_pages, raw_messages, new_temp_path(spark, "logins")
    )


def login_link_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the login links found by each daily search, tagged with its ``search_no``."""
    tables = MAILBOX_PAGES.load(spark, data_dir), RAW_MESSAGES.load(spark, data_dir)
    results = (
        logins.export_login_links(*tables, new_temp_path(spark, "search"), **params)
        for params in DAILY_SEARCHES
    )
    return union_by_name(
        *(
            links.select(lit(n).alias("search_no"), "*")
            for n, links in enumerate(results, 1)
        )
    )


def login_token_carry_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return login links with missing tokens forward-filled within each scan."""
    results = scans.parse_results(MAILBOX_PAGES.load(spark, data_dir))
    return logins.forward_fill_tokens(
        logins.extract_scan_links(results, RAW_MESSAGES.load(spark, data_dir)).drop(
            "mailbox"
        )
    )


def latest_login_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each mailbox's latest login link with its usage statistics."""
    table = KeyedTable(spark, new_temp_path(spark, "latest-links"), "mailbox")
    logins.upsert_latest_links(RAW_MESSAGES.load(spark, data_dir), table)
    return logins.summarize_link_usage(table.read(), PORTAL_PAGES.load(spark, data_dir))


def login_success_by_token_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the login success rate by link age."""
    return logins.success_by_age(
        RAW_MESSAGES.load(spark, data_dir), PORTAL_PAGES.load(spark, data_dir)
    )


def login_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each mailbox's messages at every funnel stage from scan to portal login."""
    results = scans.parse_results(MAILBOX_PAGES.load(spark, data_dir))
    return logins.funnel(
        results, RAW_MESSAGES.load(spark, data_dir), PORTAL_PAGES.load(spark, data_dir)
    )


def mailbox_message_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scan's ordered message ids."""
    return scans.list_messages(
        MAILBOX_PAGES.load(spark, data_dir), new_temp_path(spark, "quarantine")
    )


def mailbox_scan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scan's page and message counts and whether it is complete."""
    return scans.audit_scans(MAILBOX_PAGES.load(spark, data_dir))


def message_fetch_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listed messages that are missing or unreadable."""
    results = scans.parse_results(MAILBOX_PAGES.load(spark, data_dir))
    return scans.build_fetch_backlog(results, RAW_MESSAGES.load(spark, data_dir))


def mailbox_label_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each mailbox's unread messages, numbered newest first."""
    return messages.search_mailboxes(RAW_MESSAGES.load(spark, data_dir), label="UNREAD")


def mailbox_query_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matches for each saved query and mailbox, numbered newest first."""
    return search.export_query_matches(
        RAW_MESSAGES.load(spark, data_dir),
        SAVED_QUERIES,
        new_temp_path(spark, "answers"),
    )


def mail_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each message's headers, send time and body."""
    return messages.decode_messages(RAW_MESSAGES.load(spark, data_dir))


def mail_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per link in each message."""
    return messages.explode_links(RAW_MESSAGES.load(spark, data_dir))


def sender_near_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find senders that contain the agent's address but fail the exact-match filter."""
    return messages.find_near_miss_senders(RAW_MESSAGES.load(spark, data_dir))
