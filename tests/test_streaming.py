"""Each stream matches its batch result regardless of row order, micro-batch boundaries and restarts."""

import random
from datetime import UTC
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from porchlight.plans.statements import duckdb_sql
from porchlight.sources.tables import (
    LISTING_HISTORY,
    PORTAL_PAGES,
    RAW_MESSAGES,
    REPORT_PAGES,
)
from porchlight.streaming import queries
from porchlight.streaming.mail import LoginLinks
from porchlight.streaming.pages import (
    ListingIngest,
    NewListings,
    PageHealth,
    RunCompletion,
)
from porchlight.streaming.prices import PriceAlerts
from tests.support import plain_mail, plain_pages
from tests.support.builders import (
    entry_html,
    make_dataframe,
    make_login_mail,
    make_portal_page,
    make_raw_message,
    report_html,
    make_report_page,
    make_history_row,
    write_table,
)
from tests.support.compare import assert_rows, run_duckdb_query, read_table_rows
from tests.support.costs import get_job_group_metrics
from tests.support.plain_history import group_by_listing, group_rows


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that adds a file of rows to each table's input directory and runs the job to catch up."""
    input_dir = str(tmp_path / "inbox")
    part_numbers = count()

    def write_and_run(job, rows_by_table):
        for table, rows in rows_by_table.items():
            write_table(input_dir, table, rows, next(part_numbers))
        return job.catch_up(
            *(table.stream(spark, table.path(input_dir)) for table in rows_by_table)
        )

    return write_and_run


@pytest.fixture
def run_roughly(odd_feed, deliver, monkeypatch):
    """Run a job on three batches of randomly ordered rows, failing the second between its write and its commit."""

    def run(job, *tables):
        rows_by_table = {
            table: read_table_rows(odd_feed, table.name) for table in tables
        }
        for rows in rows_by_table.values():
            random.Random(3).shuffle(rows)
        first, second, third = (
            {table: rows_by_table[table][n::3] for table in tables} for n in range(3)
        )
        original_store = job.store

        def store_and_fail(batch_df, batch_id):
            original_store(batch_df, batch_id)
            raise OSError("lost the connection")

        deliver(job, first)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="lost the connection"
        ):
            patch.setattr(job, "store", store_and_fail)
            deliver(job, second)
        return deliver(job, third)

    return run


def health(data_dir):
    def get_period_start(page):
        fetched_at = page.row["fetched_at"].astimezone(UTC)
        return fetched_at.replace(
            hour=fetched_at.hour // 6 * 6, minute=0, second=0, microsecond=0
        )

    return [
        {
            "period_start": start,
            "n_pages": len(pages),
            "n_reports": sum(page.is_report for page in pages),
            "n_loadable": sum(page.loadable for page in pages),
            "n_entries": sum(len(page.entries) for page in pages),
            "n_bad": sum(page.n_bad for page in pages),
        }
        for start, pages in group_rows(
            plain_pages.pages(data_dir), get_period_start
        ).items()
    ]


def new_listings(data_dir):
    known_listings = group_by_listing(read_table_rows(data_dir, "listing_history"))
    earliest_rows = [
        min(
            listing_rows,
            key=lambda row: (row["fetched_at"], row["page_id"], row["listing_idx"]),
        )
        for ml_num, listing_rows in group_by_listing(
            plain_pages.load_rows(data_dir)
        ).items()
        if ml_num not in known_listings
    ]
    return [{**row, "first_seen_at": row["fetched_at"]} for row in earliest_rows]


def packed_load_rows(data_dir):
    return list(map(plain_pages.packed, plain_pages.load_rows(data_dir)))


@pytest.mark.parametrize(
    "query, expected",
    [
        (queries.listing_ingest_stream, packed_load_rows),
        (queries.page_health_stream, health),
        (queries.new_listing_stream, new_listings),
        (queries.login_links_stream, plain_mail.login_mail),
    ],
)
def test_stream_matches_batch_result_on_sample_feed(
    spark, sample_feed, query, expected
):
    assert_rows(query(spark, sample_feed), expected(sample_feed))


def test_ingest_recovers_after_restart(spark, odd_feed, folder, run_roughly):
    job = ListingIngest(spark, folder)
    assert_rows(run_roughly(job, REPORT_PAGES), plain_pages.load_rows(odd_feed))
    rejected = [page for page in plain_pages.pages(odd_feed) if not page.loadable]
    assert_rows(
        job.quarantine.read(),
        [
            {**page.row, "title": page.title, "reason": page.outcome}
            for page in rejected
        ],
    )


def test_page_health_recovers_after_restart(spark, odd_feed, folder, run_roughly):
    assert_rows(run_roughly(PageHealth(spark, folder), REPORT_PAGES), health(odd_feed))


def test_new_listings_recover_after_restart(spark, odd_feed, folder, run_roughly):
    job = NewListings(spark, folder, LISTING_HISTORY.load(spark, odd_feed))
    assert_rows(run_roughly(job, REPORT_PAGES), new_listings(odd_feed))


def test_run_completion_recovers_after_restart(spark, odd_feed, folder, run_roughly):
    result_df = run_roughly(RunCompletion(spark, folder), PORTAL_PAGES, REPORT_PAGES)
    assert_rows(
        result_df, run_duckdb_query(duckdb_sql(queries.run_completion_stream), odd_feed)
    )


def test_login_links_recover_after_restart(
    spark, odd_feed, folder, run_roughly, deliver
):
    job = LoginLinks(spark, folder)
    run_roughly(job, RAW_MESSAGES)
    after_replay_df = deliver(
        job, {RAW_MESSAGES: read_table_rows(odd_feed, "raw_messages")}
    )
    assert_rows(after_replay_df, plain_mail.login_mail(odd_feed))
    unreadable = [
        message
        for message in plain_mail.messages(odd_feed).values()
        if not message["readable"]
    ]
    expected_rows = [
        {**mail, "reason": "null_raw" if mail["raw"] is None else "bad_encoding"}
        for mail in unreadable
    ]
    assert_rows(job.quarantine.read(), expected_rows)


def test_price_alerts_recover_after_restart(spark, odd_feed, folder, run_roughly):
    result_df = run_roughly(PriceAlerts(spark, folder), LISTING_HISTORY)
    assert_rows(
        result_df, run_duckdb_query(duckdb_sql(queries.price_change_stream), odd_feed)
    )


def test_late_rows_insert_update_and_retract_alerts(spark, folder, deliver):
    def ingest_and_get_alerts(*history_rows):
        result_df = deliver(
            PriceAlerts(spark, folder), {LISTING_HISTORY: list(history_rows)}
        )
        return sorted(
            (row.ingest_date.day, row.old_price, row.new_price)
            for row in result_df.collect()
        )

    assert ingest_and_get_alerts(
        make_history_row("1", 0, 100), make_history_row("1", 4, 90)
    ) == [(5, 100, 90)]
    assert ingest_and_get_alerts(make_history_row("1", 2, 95)) == [
        (3, 100, 95),
        (5, 95, 90),
    ]
    assert ingest_and_get_alerts(make_history_row("1", 2, 90)) == [(3, 100, 90)]


def test_late_report_completes_timed_out_run(spark, folder, deliver):
    job = RunCompletion(spark, folder)
    unmatched_df = deliver(
        job, {PORTAL_PAGES: [make_portal_page(1, None)], REPORT_PAGES: []}
    )
    assert unmatched_df.collect() == [(1, None, None, "timed_out")]
    joined_df = deliver(
        job,
        {
            PORTAL_PAGES: [],
            REPORT_PAGES: [make_report_page(7, None, run_id=1, seconds=30.9)],
        },
    )
    assert joined_df.collect() == [(1, 7, 30, "done")]


def make_micro_batches(batch_id: int) -> dict:
    return {
        LISTING_HISTORY: [
            make_history_row(str(batch_id), 0, 9),
            make_history_row(str(batch_id), 1, 8),
        ],
        PORTAL_PAGES: [make_portal_page(batch_id, None)],
        REPORT_PAGES: [
            make_report_page(
                batch_id,
                report_html(entry_html(box={"ML#": str(batch_id)})),
                run_id=batch_id,
            )
        ],
        RAW_MESSAGES: [
            make_raw_message(str(batch_id), make_login_mail(f"t{batch_id}"))
        ],
    }


def count_rows_read(spark, query) -> int:
    """Return the number of rows a finished streaming query read from files and shuffles across all stages."""
    metrics = get_job_group_metrics(spark, str(query.runId))
    return metrics["read"] + metrics["shuffled"]


def test_new_listing_rows_read_do_not_scale_with_history_size(spark, tmp_path):
    page = make_report_page(1, report_html(entry_html(box={"ML#": "5a"})))
    source_path = REPORT_PAGES.path(write_table(tmp_path, REPORT_PAGES, [page]))
    rows_read = []
    for n_known in (20_000, 200_000):
        job = NewListings(
            spark,
            f"{tmp_path}/{n_known}",
            spark.range(n_known).selectExpr("string(id) AS ml_num"),
        )
        query = job.start(REPORT_PAGES.stream(spark, source_path))
        query.awaitTermination()
        rows_read.append(count_rows_read(spark, query))
        assert [row.ml_num for row in job.result().collect()] == ["5a"]
    assert 0 < rows_read[1] <= min(1.2 * rows_read[0], 2000)


@pytest.mark.parametrize(
    "job_type, tables",
    [
        (PriceAlerts, [LISTING_HISTORY]),
        (RunCompletion, [PORTAL_PAGES, REPORT_PAGES]),
        (LoginLinks, [RAW_MESSAGES]),
        (NewListings, [REPORT_PAGES]),
    ],
)
def test_rows_read_per_trigger_do_not_grow_as_batches_accumulate(
    spark, folder, tmp_path, job_type, tables
):
    job_args = (
        [make_dataframe(spark, LISTING_HISTORY, [make_history_row("known", 0)])]
        if job_type is NewListings
        else []
    )
    job = job_type(spark, folder, *job_args)
    rows_read = []
    for n in range(4):
        source_paths = [
            table.path(write_table(tmp_path, table, make_micro_batches(n)[table], n))
            for table in tables
        ]
        query = job.start(
            *(
                table.stream(spark, source_path)
                for table, source_path in zip(tables, source_paths)
            )
        )
        query.awaitTermination()
        rows_read.append(count_rows_read(spark, query))
        assert (
            "rocksdbGetCount"
            in query.lastProgress["stateOperators"][0]["customMetrics"]
        )
    assert 0 < max(rows_read) == rows_read[0]
    job.fold()
    assert job.result().count() == 4
