"""Run mailbox queries against fetched messages."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, desc, explode, lit, when

from porchlight.functions.mail_query import parse_mail_query
from porchlight.operators.ordering import add_row_number
from porchlight.plans.mail.messages import (
    MESSAGE_KEY,
    filter_messages,
    with_content,
    with_headers,
)
from porchlight.sinks.folders import write_new

_RESULT_KEY = ["query_no", "mailbox"]


def matching_messages(raw_messages: DataFrame, queries: Sequence[str]) -> DataFrame:
    """Return one row per distinct message and matching query, with ``sender`` and a one-based ``query_no``.

    All queries share one table scan and run entirely in the JVM. Only the few output columns are shuffled.
    """
    conditions = [parse_mail_query(query) for query in queries]
    query_numbers = array(
        *(when(condition, query_no) for query_no, condition in enumerate(conditions, 1))
    )
    return (
        with_headers(with_content(raw_messages, "label_ids"))
        .filter(reduce(operator.or_, conditions, lit(False)))
        .select(
            explode(query_numbers.cast("array<int>")).alias("query_no"),
            *MESSAGE_KEY,
            "received_at",
            "sender",
        )
        .filter(col("query_no").isNotNull())
        .distinct()
    )


def export_query_matches(
    raw_messages: DataFrame,
    queries: Sequence[str],
    folder: str,
    mailbox: str | None = None,
) -> DataFrame:
    """Write each query's matches for one or all mailboxes to a new ``folder`` and return them.

    ``seq`` is a zero-based row number per query and mailbox, ordered newest first and then by id. In addition to
    ``matches``, writes ``counts`` by query and mailbox, including zeros. Nothing is written if any query is malformed.
    """
    messages = filter_messages(raw_messages, mailbox)
    numbered = add_row_number(
        matching_messages(messages, queries),
        _RESULT_KEY,
        [desc("received_at"), "id"],
        "seq",
    )
    matches = write_new(
        numbered.select(*_RESULT_KEY, "id", "seq", "received_at", "sender"),
        f"{folder}/matches",
    )

    query_no = explode(lit(list(range(1, len(queries) + 1))).cast("array<int>"))
    mailbox_query_pairs = (
        messages.select("mailbox").distinct().withColumn("query_no", query_no)
    )
    counts = matches.groupBy(_RESULT_KEY).agg(count("*").alias("n_matches"))
    write_new(
        mailbox_query_pairs.join(counts, _RESULT_KEY, "left").fillna(0),
        f"{folder}/counts",
    )
    return matches
