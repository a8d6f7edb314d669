"""Individual stages of the login link pipeline, run over all mail to debug where a message is dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from porchlight.plans.mail import logins, messages, scans
from porchlight.plans.mail.messages import MESSAGE_KEY
from porchlight.sources.tables import MAILBOX_PAGES, RAW_MESSAGES


def message_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages listed by each scan."""
    return scans.count_messages(
        scans.parse_results(MAILBOX_PAGES.load(spark, data_dir))
    )


def message_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed id with its arrival time and snippet; both are null if the message was never fetched."""
    listed = scans.number_listed_messages(
        scans.parse_results(MAILBOX_PAGES.load(spark, data_dir))
    )
    fetched = (
        RAW_MESSAGES.load(spark, data_dir)
        .select(*MESSAGE_KEY, "received_at", "snippet")
        .distinct()
    )
    return logins.join_messages(listed, fetched, "left")


def b64url_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored message's decoded bytes, or the reason decoding failed."""
    return messages.with_content(RAW_MESSAGES.load(spark, data_dir))


def sender_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headers of messages whose sender exactly matches the agent."""
    parsed = messages.with_headers(b64url_decode(spark, data_dir))
    return (
        messages.filter_by_sender(parsed)
        .select(*MESSAGE_KEY, "sender", "subject", "date_text")
        .distinct()
    )


def link_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first link token from each message, regardless of sender."""
    return messages.with_token(
        b64url_decode(spark, data_dir).select(*MESSAGE_KEY, "content")
    ).distinct()
