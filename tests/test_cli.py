"""CLI tests that run in the shared test SparkSession. The login address is fictitious."""

import json
from datetime import date

import pytest
from pyspark.sql.functions import col

from porchlight import site
from porchlight.cli import main
from porchlight.sinks.snapshot import SnapshotTable
from porchlight.streaming.pages import PageHealth
from tests.support import plain_pages
from tests.support.builders import entry_html, make_login_mail, login_url, report_html
from tests.support.compare import assert_tuples

OTHER_SENDER = (
    "--sender==?utf-8?q?Caf=C3=A9?= <café@shop.example>",
    "--login-address=https://shop.example/enter",
)
OTHER_LINK = "https://shop.example/enter?token=t9"


@pytest.fixture
def run(spark, odd_feed, tmp_path):
    """Run a CLI command, expanding ``in/`` to the feed directory and ``out/`` to a temporary directory."""

    def run_command(line, *extra_args):
        args = [
            arg.replace("in/", f"{odd_feed}/").replace("out/", f"{tmp_path}/")
            for arg in line.split()
        ]
        main([*args, *extra_args])

    return run_command


@pytest.fixture
def written(spark, tmp_path):
    return lambda name: spark.read.parquet(f"{tmp_path}/{name}")


def test_ingest_with_run_date_and_update_downstream_tables(
    spark, run, written, odd_feed, tmp_path
):
    run("ingest in/report_pages.parquet out/listings --run-date 2024-06-01")
    date_counts_df = written("listings").groupBy("ingest_date").count()
    assert date_counts_df.collect() == [
        (date(2024, 6, 1), len(plain_pages.load_rows(odd_feed)))
    ]
    assert written("listings_quarantine").count() > 0

    run("upsert out/listings out/current --since 2024-06-01")
    assert SnapshotTable(spark, f"{tmp_path}/current").read().count() == 5
    run("summarise out/listings out/summary")
    assert {
        row.county
        for row in SnapshotTable(spark, f"{tmp_path}/summary").read().collect()
    } >= {"North"}
    run("validate out/listings out/failing --output out/counts")
    assert written("counts").first().n_failed == written("failing").count()


def test_login_links_filters_by_mailbox_sender_and_address(run, written):
    line = "login-links in/mailbox_pages.parquet in/raw_messages.parquet out/found --mailbox ann"
    run(line, *OTHER_SENDER)
    assert written("found/links").select("id", "login_url").collect() == [
        ("other", OTHER_LINK)
    ]


def test_login_links_filters_by_label(run, written):
    run(
        "login-links in/mailbox_pages.parquet in/raw_messages.parquet out/found --label UNREADY"
    )
    assert_tuples(
        written("found/links").select("scan_id", "seq", "mailbox", "id"),
        (3, 0, "bob", "m1"),
    )
    assert_tuples(
        written("found/scan_counts").filter("scan_id IN (1, 3)"),
        (1, "ann", 11, 0),
        (3, "bob", 3, 1),
    )


def test_login_jobs_accept_sender_and_address_options(run, written):
    run("latest-links in/ out/latest --output out/work", *OTHER_SENDER)
    run("stream login-links in/ out/live", *OTHER_SENDER)
    assert [
        row.login_url
        for name in ("work", "live/links")
        for row in written(name).collect()
    ] == [OTHER_LINK] * 2
    run("login-funnel in/ --output out/funnel", *OTHER_SENDER)
    assert_tuples(
        written("funnel").select("mailbox", "n_with_token", "n_opened"),
        ("ann", 1, 0),
        ("bob", 0, 0),
    )
    run("link-ages in/ --output out/ages", *OTHER_SENDER)
    assert_tuples(written("ages").select("age_days", "n_runs"), (-1, 9))


def test_ingest_files_matches_collect_pages_then_ingest(run, written, tmp_path):
    (tmp_path / "saved" / "2024-05-01").mkdir(parents=True)
    for page_id in (7, 8):
        (tmp_path / "saved" / "2024-05-01" / f"{page_id}.html").write_text(
            report_html(entry_html(note="Virtual Tour"))
        )
    (tmp_path / "urls.json").write_text(
        json.dumps({"page_id": 7, "url": site.LAYOUT.print_url})
    )

    run("collect-pages out/saved out/pages --url-index out/urls.json")
    run("ingest out/pages out/listings")
    run("ingest-files out/saved out/listings --url-index out/urls.json")
    assert_tuples(
        written("listings").select("ingest_date", "ml_num"),
        *[(date(2024, 5, 1), "9001")] * 2,
    )
    assert_tuples(
        written("listings_quarantine").select("page_id", "reason"),
        *[(8, "bad_field")] * 2,
    )


def test_extracts_links_from_exported_mail_with_or_without_scan(run, written, tmp_path):
    (tmp_path / "export" / "ann").mkdir(parents=True)
    (tmp_path / "export" / "ann" / "m2.eml").write_bytes(
        make_login_mail("exported" * 20)
    )
    run("collect-mail out/export out/messages")
    run("login-links in/mailbox_pages.parquet out/messages out/scanned")
    run("file-links out/export out/direct")
    for output_dir in ("scanned", "direct"):
        assert_tuples(
            written(f"{output_dir}/links").select("id", "login_url"),
            ("m2", login_url("exported" * 20)),
        )


@pytest.mark.parametrize(
    "line, column",
    [
        ("ingest in/portal_pages.parquet out/table", "page_id"),
        (
            "login-links in/mailbox_pages.parquet in/mailbox_pages.parquet out/table",
            "raw",
        ),
    ],
)
def test_rejects_source_missing_required_column(run, line, column):
    with pytest.raises(ValueError, match=f"lacks .*{column}"):
        run(line)


def test_compacts_table_shared_by_streaming_and_batch_loads(run, written, odd_feed):
    run("stream ingest in/ out/live --table out/listings")
    run("ingest in/report_pages.parquet out/listings")
    run("compact out/listings --file-bytes 1000000 --output out/report")
    run("stream ingest in/ out/live --table out/listings")
    assert {row[1:] for row in written("report").collect()} == {(2, 1)}
    assert written("listings").count() == 2 * len(plain_pages.load_rows(odd_feed))


@pytest.mark.parametrize(
    "line, table",
    [
        ("backfill in/report_pages.parquet out/table", "table"),
        (
            "follow-runs in/portal_pages.parquet in/report_pages.parquet out/table",
            "table",
        ),
        ("mail-to-listings in/ out/table", "table"),
        ("replay in/report_pages.parquet out/table", "table"),
        ("stage in/report_pages.parquet out/table", "table/v*"),
        ("stream ingest in/ out/live", "live/listings"),
    ],
)
def test_load_commands_apply_layout_option(spark, run, written, tmp_path, line, table):
    schema = "field string, status string, caption string, table_idx int, cell_idx int, share double"
    spark.createDataFrame(
        [("heating", "moved", "Heating:", 42, 3, 1.0)], schema
    ).write.parquet(f"{tmp_path}/layout")
    run(f"{line} --layout out/layout")
    assert {row.heating == row.pets for row in written(table).collect()} == {True}


def test_search_mail_prints_results(run, capsys):
    run("search-mail in/raw_messages.parquet --mailbox bob --label UNREADY")
    assert capsys.readouterr().out.count("bob") == 1


def test_login_links_filters_by_query(run, written):
    run(
        "login-links in/mailbox_pages.parquet in/raw_messages.parquet out/found",
        "--query=label:UNREADY from:AGENT",
    )
    assert_tuples(
        written("found/links").select("scan_id", "seq", "mailbox", "id"),
        (3, 0, "bob", "m1"),
    )


def test_query_mail_writes_counts_and_rejects_unknown_terms(run, written):
    run(
        "query-mail in/raw_messages.parquet out/found --mailbox bob --query label:UNREADY"
    )
    assert_tuples(written("found/counts"), (1, "bob", 1))
    with pytest.raises(SystemExit, match="unknown term 'to:ann'"):
        run("query-mail in/raw_messages.parquet out/other --query to:ann")


def test_named_loads_of_pages_and_listings_are_idempotent(run, written, odd_feed):
    for _ in range(2):
        run("append in/report_pages.parquet out/listings first")
        run("append out/listings out/listings second --run-date 2024-06-01")
    counts_df = (
        written("listings").groupBy(col("ingest_date") == date(2024, 6, 1)).count()
    )
    assert_tuples(
        counts_df,
        *((is_copy, len(plain_pages.load_rows(odd_feed))) for is_copy in (False, True)),
    )


def test_append_labels_outputs_column_mapping(run, written):
    run("append-labels in/report_pages.parquet out/labels --output out/columns")
    assert (
        written("columns").filter("label = 'Sub-Style'").first().column
        in written("labels").columns
    )


def test_chain_results_reports_each_scan(run, written, tmp_path):
    (tmp_path / "files").mkdir()
    (tmp_path / "files" / "a.json").write_text(
        json.dumps({"scan_id": 4, "mailbox": "ann", "response": "{}"})
    )
    run("chain-results out/files out/chains --output out/report")
    assert_tuples(written("report"), (4, "complete", 1, 0, 0))


def test_follow_runs_filters_by_login_url(run, written):
    run(
        "follow-runs in/portal_pages.parquet in/report_pages.parquet out/listings",
        "--login-url",
        login_url("t2"),
    )
    assert written("listings_runs").collect() == [(3, "report_title", 4, 0)]


def test_table_with_lineage_columns_passes_schema_validation(run, written):
    run("replay in/report_pages.parquet out/listings")
    run("validate out/listings out/failing --output out/counts")
    assert (
        sum(row.n_rows for row in written("counts").collect())
        == written("listings").count()
        > 0
    )


def test_backfill_date_range(run, written):
    run(
        "backfill in/report_pages.parquet out/listings --first-date 2024-04-27 --last-date 2024-04-29"
    )
    assert written("listings_ledger").collect() == [(date(2024, 4, 27), 1, 0)]


def test_extract_with_inferred_layout(run, written, odd_feed):
    run("learn-layout in/report_pages.parquet --output out/layout")
    run("extract in/report_pages.parquet --layout out/layout --output out/records")
    assert written("records").count() == len(plain_pages.entries(odd_feed))


def test_train_and_score(run, written):
    run("train in/listing_history.parquet out/models")
    run("score in/listing_history.parquet out/models --output out/scores")
    assert written("scores").count() == written("scores").dropna().count() > 0


def test_stream_processes_all_available_input(spark, run, odd_feed, tmp_path):
    run("stream health in/ out/health")
    periods = PageHealth(spark, f"{tmp_path}/health").result().collect()
    assert sum(row.n_pages for row in periods) == len(plain_pages.pages(odd_feed))


@pytest.mark.parametrize(
    "line",
    [
        "mail-to-listings in/ out/table",
        "deduplicate in/listing_history.parquet out/table",
        "repair in/listing_history.parquet out/table",
        "query top_price_cuts in/ --output out/table",
    ],
)
def test_command_writes_output_table(run, written, line):
    run(line)
    assert written("table").count() > 0


def test_unknown_query_lists_available_queries(run):
    with pytest.raises(SystemExit, match="top_price_cuts"):
        run("query nothing in/")


def test_roll_back_duplicate_load_and_overwrite_partition(
    spark, run, written, odd_feed
):
    n_rows = spark.read.parquet(f"{odd_feed}/listing_history.parquet").count()
    for name in ("first", "second"):
        run(
            f"append in/listing_history.parquet out/listings {name} --run-date 2024-06-01"
        )
    with pytest.raises(ValueError, match="no load named third"):
        run("withdraw out/listings third")
    run("withdraw out/listings second")
    assert written("listings").count() == n_rows
    run(
        "append in/report_pages.parquet out/listings pages --run-date 2024-06-01 --replace-dates"
    )
    assert written("listings").count() == len(plain_pages.load_rows(odd_feed))
    run("list-changes out/listings --finish --output out/changes")
    commit_names = [
        "load first",
        "load second",
        "withdrawal of load second",
        "load pages",
    ]
    assert_tuples(
        written("changes").select("name", "state"),
        *((name, "committed") for name in commit_names),
    )
