"""Ingest exported mail files into a message table compatible with all mail jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, lit

from porchlight.functions import mail
from porchlight.plans.mail.messages import (
    MESSAGE_KEY,
    extract_agent_messages,
    with_headers,
    with_token,
)
from porchlight.sinks.folders import read_committed_rows, write_new
from porchlight.site import AGENT_SENDER, LOGIN_BASE_URL
from porchlight.sources.files import read_mail_files
from porchlight.sources.tables import RAW_MESSAGES


def ingest_mail_files(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Append each file with its sender, date and token to a message table; return the table with decoded ``content``."""
    messages = with_token(_read_exported_messages(spark, folder))
    messages.hint("rebalance").write.mode("append").parquet(target)
    return read_committed_rows(spark, target, messages.schema).withColumn(
        "content", mail.b64url_decode(col("raw"))
    )


def export_file_links(
    spark: SparkSession,
    folder: str,
    target: str,
    sender: str = AGENT_SENDER,
    login_address: str = LOGIN_BASE_URL,
) -> DataFrame:
    """Write the date and login URL of each file from ``sender`` to ``<target>/links`` and return them.

    No mailbox scan is required. All files are also written to a new message table at ``<target>/messages``.
    """
    write_new(
        _read_exported_messages(spark, folder).drop("content").hint("rebalance"),
        f"{target}/messages",
    )
    links = extract_agent_messages(
        RAW_MESSAGES.read(spark, f"{target}/messages"), sender, login_address
    )
    return write_new(
        links.select(*MESSAGE_KEY, "date_text", "login_url"), f"{target}/links"
    )


def _read_exported_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Read mail files as messages, with the file bytes base64url-encoded in ``raw``.

    ``received_at`` comes from the Date header, falling back to the file's save time if it is missing or invalid.
    """
    files = with_headers(read_mail_files(spark, folder))
    return files.withColumns(
        {
            "received_at": coalesce(mail.mail_instant(col("date_text")), "saved_at"),
            "label_ids": array().cast("array<string>"),
            "snippet": lit(None).cast("string"),
            "raw": mail.b64url_encode(col("content")),
        }
    ).drop("saved_at")
