"""Test exactly-once ingestion of saved HTML files across late arrivals, stream failures and restarts."""

import json
import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from porchlight.cli import main
from porchlight.operators import documents
from porchlight.session import temporary_settings
from porchlight.sources.files import stream_page_files
from porchlight.streaming.files import PageFileIngest
from tests.support import plain_pages
from tests.support.builders import entry_html, report_html
from tests.support.compare import assert_rows, assert_tuples


def save(root: Path, relative_path: str, html: str) -> Path:
    file = root / "saved" / relative_path
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_bytes(html.encode())
    return file


def test_ingests_files_exactly_once_across_restarts(
    spark, odd_feed, tmp_path, monkeypatch
):
    pages = [page for page in plain_pages.pages(odd_feed) if page.row["html"]]
    job = PageFileIngest(spark, f"{tmp_path}/job", f"{tmp_path}/index")
    original_store = PageFileIngest.store
    (tmp_path / "index").mkdir()

    def write_batch(batch_idx):
        lines = [
            json.dumps({name: page.row[name] for name in ("page_id", "url")})
            for page in pages[batch_idx::3]
        ]
        (tmp_path / "index" / f"{batch_idx}.json").write_text("\n".join(lines))
        return [
            save(
                tmp_path,
                f"disk {batch_idx}/{p.date}/{p.row['page_id']}.html",
                p.row["html"],
            )
            for p in pages[batch_idx::3]
        ]

    def run_stream():
        return job.catch_up(stream_page_files(spark, f"{tmp_path}/saved"))

    def store_and_fail(*args):
        original_store(*args)
        raise OSError("lost the connection")

    first_batch_files = write_batch(0)
    run_stream()
    for file in first_batch_files:
        file.write_text("changed afterwards, to show that it is not read again")
    write_batch(1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost the connection"
    ):
        patch.setattr(PageFileIngest, "store", store_and_fail)
        run_stream()
    for file in [
        *write_batch(2),
        save(tmp_path, "misc/5.html", "<p>"),
        save(tmp_path, "2024-05-01/9.html.part", "<p>"),
    ]:
        os.utime(file, (86_400, 86_400))

    assert_rows(run_stream(), plain_pages.load_rows(odd_feed))
    rejected = [
        (page.row["page_id"], page.row["url"], page.outcome)
        for page in pages
        if not page.loadable
    ]
    assert_tuples(job.quarantine.read().select("page_id", "url", "reason"), *rejected)
    assert_tuples(job.misnamed.read().select("reason"), ("no_date",))


def test_cli_runs_without_url_index_and_does_not_deduplicate_by_content(
    spark, tmp_path
):
    (tmp_path / "saved").mkdir()
    command = ["stream-files", f"{tmp_path}/saved", f"{tmp_path}/listings"]
    main(command)
    for page_id in (1, 2):
        save(tmp_path, f"2024-05-01/{page_id}.html", report_html(entry_html()))
    main(command)
    main(command)
    assert_tuples(
        spark.read.parquet(f"{tmp_path}/listings").select("page_id", "ml_num"),
        (1, "9001"),
        (2, "9001"),
    )


def test_parse_batch_size_is_bounded_for_skewed_page_sizes(
    spark, tmp_path, monkeypatch
):
    for page_id in range(30):
        html = (
            report_html(entry_html()).ljust(600_000)
            if page_id < 4
            else "<title>Sign in</title>"
        )
        save(tmp_path, f"2024-05-01/{page_id}.html", html)
    original_convert_column = documents.convert_column

    def checked_convert_column(df, source, convert, added):
        def convert_with_size_limit(html):
            if html.nbytes > 1 << 20:
                raise MemoryError(f"{html.nbytes} bytes are parsed at once")
            return convert(html)

        return original_convert_column(df, source, convert_with_size_limit, added)

    monkeypatch.setattr(documents, "convert_column", checked_convert_column)
    job = PageFileIngest(spark, f"{tmp_path}/job")
    single_batch_conf = {
        "spark.sql.files.minPartitionNum": "1",
        "spark.sql.execution.arrow.maxBytesPerBatch": "64m",
    }
    with temporary_settings(spark, single_batch_conf):
        listings_df = job.catch_up(stream_page_files(spark, f"{tmp_path}/saved"))
    assert_tuples(listings_df.select("page_id"), (0,), (1,), (2,), (3,))
    assert job.quarantine.read().count() == 26
