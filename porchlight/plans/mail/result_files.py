"""Order saved result files by their page tokens, the only ordering information the mail service provides.

A scan's pagination chain starts at the page requested without a token. Each subsequent page is the one whose
``page_token`` matches the previous page's ``next_token``. The chain ends with one of these statuses:

============  ===================================================
``complete``  the last page has no next token
``broken``    no page matches the expected token
``forked``    multiple distinct pages match, so none is used
``bad_page``  the matching page has no valid response
``circular``  the matching page is already in the chain
============  ===================================================
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    max_by,
    sha2,
    when,
)

from porchlight.operators.chains import rank_chains
from porchlight.operators.columns import union_by_name
from porchlight.operators.joins import join_lookup
from porchlight.plans.mail.scans import number_listed_messages, read_responses
from porchlight.session import run_concurrently
from porchlight.sinks.folders import write_new
from porchlight.sources.files import read_result_files
from porchlight.workspace import materialize

# A slot is the join key shared by all pages in a scan that were requested with the same token.
_SLOT = ["scan_id", "slot"]
_FIRST_SLOT = "first"


def chain_result_files(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Write each scan's ordered message ids from the files in ``folder`` to a new ``target`` and return them.

    Identical files are deduplicated. In addition to ``ids``, writes each scan's status and counts to ``scans``, and
    quarantines unchained files in ``set_aside`` with a reason: ``unreadable_file``, ``forked``, ``unreached`` or the
    response's ``fault``.
    """
    # Deduplicate on a hash of the response, which is much cheaper to shuffle.
    files = materialize(
        read_responses(
            read_result_files(spark, folder).withColumn("digest", sha2("response", 256))
        )
    )
    dedup_key = [name for name in files.columns if name != "path"]
    pages = assign_page_numbers(
        files.filter("scan_id IS NOT NULL")
        .groupBy(dedup_key)
        .agg(F.min("path").alias("path"))
    )
    scans = write_new(scan_statuses(pages), f"{target}/scans")

    unreadable = files.filter("scan_id IS NULL").select(
        "path", lit("unreadable_file").alias("reason")
    )
    outputs = {
        "ids": chained_ids(pages, scans),
        "set_aside": union_by_name(unchained_pages(pages), unreadable),
    }
    return run_concurrently(
        spark,
        *(partial(write_new, df, f"{target}/{name}") for name, df in outputs.items()),
    )[0]


def assign_page_numbers(results: DataFrame) -> DataFrame:
    """Add ``page_no`` (null outside the scan's chain) and ``n_fitting`` (pages per slot) to distinct result pages."""
    pages = materialize(
        results.withColumn("slot", coalesce(_slot("page_token"), lit(_FIRST_SLOT)))
    )
    pages = join_lookup(
        pages, pages.groupBy(_SLOT).agg(count("*").alias("n_fitting")), _SLOT
    )
    edges = pages.filter("n_fitting = 1 AND fault IS NULL").select(
        col("scan_id").alias("chain"),
        col("slot").alias("node"),
        _slot("next_token").alias("next"),
        col("page_token").isNull().alias("is_start"),
    )
    return materialize(
        join_lookup(pages, rank_chains(edges).toDF(*_SLOT, "page_no"), _SLOT, "left")
    )


def scan_statuses(pages: DataFrame) -> DataFrame:
    """Return each scan's ``status`` and its counts of chained pages, excluded pages and message ids in the chain."""
    is_chained = col("page_no").isNotNull()
    expected_slot = when(
        bool_or(is_chained), max_by(_slot("next_token"), "page_no")
    ).otherwise(_FIRST_SLOT)
    scans = pages.groupBy("scan_id").agg(
        expected_slot.alias("slot"),
        count_if(is_chained).alias("n_pages"),
        count_if(~is_chained).alias("n_set_aside"),
        F.sum(when(is_chained, array_size("ids")).otherwise(0)).alias("n_messages"),
    )
    rejection_reason = (
        when(col("n_fitting") > 1, "forked")
        .when(is_chained, "circular")
        .otherwise("bad_page")
    )
    rejections = pages.select(*_SLOT, rejection_reason.alias("refusal")).distinct()
    status = when(col("slot").isNull(), "complete").otherwise(
        coalesce("refusal", lit("broken"))
    )
    return scans.join(rejections, _SLOT, "left").select(
        "scan_id", status.alias("status"), "n_pages", "n_set_aside", "n_messages"
    )


def chained_ids(pages: DataFrame, scans: DataFrame) -> DataFrame:
    """Return the ids from chained pages with ``seq`` and scan status. Empty scans get one row with ``seq`` = -1."""
    ids = number_listed_messages(pages.filter("page_no IS NOT NULL")).drop("page_no")
    empty_scans = scans.filter("n_messages = 0").selectExpr(
        "scan_id", "-1L AS seq", "status"
    )
    return union_by_name(
        join_lookup(ids, scans.select("scan_id", "status"), ["scan_id"]), empty_scans
    )


def unchained_pages(pages: DataFrame) -> DataFrame:
    """Return the pages excluded from their scan's chain, with the ``reason``."""
    reason = coalesce(
        "fault", when(col("n_fitting") > 1, "forked").otherwise("unreached")
    )
    return pages.filter("page_no IS NULL").select(
        "path", "scan_id", "mailbox", "page_token", reason.alias("reason")
    )


def _slot(token_column: str) -> Column:
    """Build a token's slot key, or null if the token is null.

    The prefix prevents any token, even an empty one, from colliding with ``_FIRST_SLOT``.
    """
    return concat(lit("after "), token_column)
