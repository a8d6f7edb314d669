"""Filter and decode raw messages, and extract their headers, bodies and links.

Base64, headers and single-part bodies are parsed in the JVM, and the sender filter runs before any body is sent to
Python. Rows are deduplicated after decoding, when they are smaller.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    count_distinct,
    desc,
    length,
    posexplode,
    when,
)

from porchlight.functions import mail
from porchlight.functions.links import first_token, link_token, login_url
from porchlight.functions.text import squeeze_ws, strip_ws, substitute
from porchlight.operators.columns import with_computed
from porchlight.operators.documents import parse_bodies, parse_body_links
from porchlight.operators.joins import join_lookup
from porchlight.operators.ordering import add_row_number
from porchlight.site import AGENT_ADDRESS, AGENT_SENDER, LOGIN_BASE_URL

# Message ids are unique only within a mailbox.
MESSAGE_KEY = ["mailbox", "id"]

_HEADER_COLUMNS = {"sender": "From", "subject": "Subject", "date_text": "Date"}


def filter_messages(
    df: DataFrame, mailbox: str | None = None, label: str | None = None
) -> DataFrame:
    """Filter rows by mailbox, label or both."""
    if mailbox is not None:
        df = df.filter(col("mailbox") == mailbox)
    if label is not None:
        df = df.filter(array_contains("label_ids", label))
    return df


def with_content(raw_messages: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each message's key, ``received_at``, ``extra_columns`` and decoded ``content``, or ``fault`` on failure."""
    decoded = with_computed(raw_messages, "content", mail.b64url_decode(col("raw")))
    error_reason = when(col("content").isNull(), mail.raw_error_reason(col("raw")))
    return decoded.select(
        *MESSAGE_KEY,
        "received_at",
        *extra_columns,
        "content",
        error_reason.alias("fault"),
    )


def with_headers(messages: DataFrame) -> DataFrame:
    """Add ``sender``, ``subject`` and ``date_text`` columns parsed from ``content``."""
    headers = {
        column: mail.header(col("head"), name)
        for column, name in _HEADER_COLUMNS.items()
    }
    return (
        with_computed(messages, "head", mail.header_block(col("content")))
        .withColumns(headers)
        .drop("head")
    )


def with_token(messages: DataFrame) -> DataFrame:
    """Replace ``content`` with the first link ``token`` in its body."""
    return with_computed(
        parse_body_links(messages), "token", first_token(col("links"))
    ).drop("links")


def filter_by_sender(messages: DataFrame, sender: str = AGENT_SENDER) -> DataFrame:
    """Keep messages whose From header exactly matches ``sender``, including case and any display name."""
    return messages.filter(col("sender") == sender)


def extract_agent_messages(
    raw_messages: DataFrame,
    sender: str = AGENT_SENDER,
    login_address: str = LOGIN_BASE_URL,
) -> DataFrame:
    """Return distinct messages from the agent with ``date_text`` and ``login_url`` (null if there is no token)."""
    agent_messages = filter_by_sender(with_headers(with_content(raw_messages)), sender)
    return (
        with_token(
            agent_messages.select(*MESSAGE_KEY, "received_at", "date_text", "content")
        )
        .withColumn("login_url", login_url(col("token"), login_address))
        .drop("token")
        .distinct()
    )


def inspect_mail(
    raw_messages: DataFrame,
    predicate: Column,
    sender: str = AGENT_SENDER,
    login_address: str = LOGIN_BASE_URL,
) -> DataFrame:
    """Compute the search fields for each distinct message in a single pass over the raw data.

    Returns ``fault``, ``is_match`` and ``from_sender``, plus the date and login URL for matches from ``sender``.
    """
    messages = with_headers(with_content(raw_messages, "label_ids")).withColumn(
        "is_match", predicate.eqNullSafe(True)
    )
    from_sender = col("is_match") & col("sender").eqNullSafe(sender)
    masked_columns = [
        when(from_sender, col(name)).alias(name) for name in ("date_text", "content")
    ]
    return (
        with_token(
            messages.select(
                *MESSAGE_KEY,
                "fault",
                "is_match",
                from_sender.alias("from_sender"),
                *masked_columns,
            )
        )
        .withColumn("login_url", login_url(col("token"), login_address))
        .drop("token")
        .distinct()
    )


def decode_messages(raw_messages: DataFrame) -> DataFrame:
    """Return each distinct message's headers, send time and decoded body, all null if the message is unreadable."""
    messages = with_headers(with_content(raw_messages)).withColumn(
        "readable", col("content").isNotNull()
    )
    return (
        parse_bodies(messages)
        .select(
            *MESSAGE_KEY,
            "readable",
            *_HEADER_COLUMNS,
            mail.mail_instant(col("date_text")).alias("sent_at"),
            "multipart",
            strip_ws(substitute(col("body"), "\r\n", "\n")).alias("body"),
        )
        .distinct()
    )


def explode_links(raw_messages: DataFrame) -> DataFrame:
    """Return one row per anchor in each distinct message's body, with its text and token, if any."""
    readable = with_content(raw_messages).filter(col("content").isNotNull())
    return (
        parse_body_links(readable.select(*MESSAGE_KEY, "content"))
        .distinct()
        .select(*MESSAGE_KEY, posexplode("links").alias("pos", "link"))
        .select(
            *MESSAGE_KEY,
            "pos",
            "link.href",
            squeeze_ws(col("link.text")).alias("link_text"),
            link_token(col("link.href")).alias("token"),
        )
    )


def search_mailboxes(
    raw_messages: DataFrame, mailbox: str | None = None, label: str | None = None
) -> DataFrame:
    """Return matching messages, numbered newest first within each mailbox, with the mailbox's match count."""
    matches = (
        filter_messages(raw_messages, mailbox, label)
        .select(*MESSAGE_KEY, "received_at", "snippet")
        .distinct()
    )
    numbered = add_row_number(matches, ["mailbox"], [desc("received_at"), "id"], "seq")
    totals = numbered.groupBy("mailbox").agg(count("*").alias("n_matches"))
    return join_lookup(numbered, totals, ["mailbox"]).select(
        *MESSAGE_KEY, "seq", "n_matches", "received_at", "snippet"
    )


def find_near_miss_senders(
    raw_messages: DataFrame, address: str = AGENT_ADDRESS
) -> DataFrame:
    """Find senders that contain the agent's address but fail the exact-match filter.

    ``same_address`` distinguishes formatting variants of the agent's own address from look-alike addresses.
    """
    sender = col("sender")
    messages = with_headers(with_content(raw_messages))
    near_misses = messages.filter(
        _contains_address(sender, address) & (sender != f"<{address}>")
    )
    from_address = mail.mail_address(sender)
    return (
        with_token(near_misses.select(*MESSAGE_KEY, "sender", "content"))
        .distinct()
        .groupBy("sender")
        .agg(
            count("*").alias("n_messages"),
            count_distinct("mailbox").alias("n_mailboxes"),
            count("token").alias("n_with_token"),
        )
        .withColumn(
            "same_address",
            _contains_address(from_address, address)
            & (length(from_address) == len(address)),
        )
    )


def _contains_address(text: Column, address: str) -> Column:
    """Check whether ``text`` contains ``address``, ignoring ASCII case only.

    Unicode letters that case-fold to ASCII are look-alikes and must not match.
    """
    return text.rlike(f"(?i){re.escape(address)}")
