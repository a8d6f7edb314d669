"""Streaming job that extracts login links from mail."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from porchlight.functions.links import login_url
from porchlight.plans.mail.messages import (
    MESSAGE_KEY,
    with_content,
    with_headers,
    with_token,
)
from porchlight.site import AGENT_SENDER, LOGIN_BASE_URL
from porchlight.streaming.job import StreamJob
from porchlight.workspace import materialize


class LoginLinks(StreamJob):
    """Appends the agent's login links to ``links`` and malformed messages to ``quarantine``, deduplicated by message.

    A duplicate can arrive at any time, so the state retains the key of every message written.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        sender: str = AGENT_SENDER,
        login_address: str = LOGIN_BASE_URL,
    ):
        super().__init__(spark, folder)
        self._sender = sender
        self._login_address = login_address
        message_schema = "mailbox string, id string, received_at timestamp"
        self.links = self._table(
            "links", f"{message_schema}, date_text string, login_url string"
        )
        self.quarantine = self._table("quarantine", f"{message_schema}, reason string")

    def plan(self, raw_messages: DataFrame) -> DataFrame:
        is_malformed = col("reason").isNotNull()
        messages = with_headers(with_content(raw_messages)).withColumnRenamed(
            "fault", "reason"
        )
        return (
            with_token(messages.filter(is_malformed | (col("sender") == self._sender)))
            .filter(is_malformed | col("token").isNotNull())
            .withColumn("login_url", login_url(col("token"), self._login_address))
            .select(*MESSAGE_KEY, "received_at", "date_text", "login_url", "reason")
            .dropDuplicates(MESSAGE_KEY)
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        messages = materialize(batch_df)
        self.links.write(
            messages.filter(col("reason").isNull()).drop("reason"), batch_id
        )
        self.quarantine.write(
            messages.filter(col("reason").isNotNull()).drop("date_text", "login_url"),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.links.read()
