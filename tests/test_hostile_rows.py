"""Tests that a single bad page or message never fails a job. Counters, messages and dump lines are synthetic."""

import json
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from porchlight.functions.mail import simple_body
from porchlight.operators.mime import read_body
from porchlight.plans.ingest.dump import import_dump
from porchlight.plans.ingest.load import load_pages
from porchlight.plans.listings import queries as listings
from porchlight.plans.mail import queries as mail
from porchlight.sources.tables import LISTING_HISTORY, RAW_MESSAGES, REPORT_PAGES
from porchlight.streaming import queries as streams
from tests.support.builders import (
    entry_html,
    make_login_mail,
    make_raw_message,
    report_html,
    make_report_page,
    write_table,
)
from tests.support.compare import assert_tuples

LINK = '<a href="?token=deep">Open</a>'


@pytest.fixture(scope="module")
def hostile_feed(tmp_path_factory):
    def make_report_with_photo_count(entry_no, photo_count):
        return report_html(
            entry_html(
                entry_no, counter=f'<div id="CountDiv77">1 of {photo_count}</div>'
            )
        )

    pages = [
        report_html(entry_html()),
        make_report_with_photo_count(1, 9735550123),
        make_report_with_photo_count(0, "9" * 18),
    ]
    nested_parts = "".join(
        f"Content-Type: multipart/mixed; boundary=b{n}\n\n--b{n}\n" for n in range(1200)
    )
    messages = [
        make_raw_message(
            "deep", f"{nested_parts}Content-Type: text/html\n\n{LINK}".encode()
        ),
        make_raw_message(
            "forwarded", b"Content-Type: message/rfc822\n\nSubject: Inner\n\nPlain text"
        ),
    ]
    feed_dir = write_table(tmp_path_factory.mktemp("hostile"), RAW_MESSAGES, messages)
    return write_table(
        feed_dir,
        REPORT_PAGES,
        [make_report_page(page_id, html) for page_id, html in enumerate(pages)],
    )


def test_load_quarantines_pages_with_oversized_photo_counts(
    spark, hostile_feed, tmp_path
):
    load_pages(
        REPORT_PAGES.load(spark, hostile_feed),
        f"{tmp_path}/table",
        f"{tmp_path}/aside",
        origin=["page_id"],
    )
    assert_tuples(spark.read.parquet(f"{tmp_path}/table").select("page_id"), (0,))
    quarantined = spark.read.parquet(f"{tmp_path}/aside").select("page_id", "reason")
    assert_tuples(quarantined, (1, "id_gap"), (2, "oversized_photo_list"))
    assert_tuples(
        streams.listing_ingest_stream(spark, hostile_feed).select("page_id"), (0,)
    )


def test_page_validation_does_not_materialize_photo_lists(spark, hostile_feed):
    outcomes = listings.page_load_outcomes(spark, hostile_feed).select(
        "page_id", "n_bad", "outcome"
    )
    assert_tuples(outcomes, (0, 0, "loadable"), (1, 0, "id_gap"), (2, 0, "loadable"))
    assert_tuples(
        streams.page_health_stream(spark, hostile_feed).drop("period_start"),
        (3, 3, 2, 3, 0),
    )


def test_oversized_photo_list_reports_parse_error_instead_of_truncating(
    spark, hostile_feed
):
    records = listings.listing_extract(spark, hostile_feed).select(
        "page_id", "parse_errors"
    )
    assert_tuples(records, (0, []), (1, ["image_urls"]), (2, ["image_urls"]))
    photo_urls = listings.listing_photo_urls(spark, hostile_feed).filter("page_id = 0")
    assert_tuples(photo_urls.select("page_id", "photo_no"), (0, 1), (0, 2))


def test_parses_deeply_nested_and_forwarded_messages(spark, hostile_feed):
    bodies = mail.mail_parse(spark, hostile_feed).select("id", "multipart", "body")
    assert_tuples(
        bodies,
        ("deep", True, LINK),
        ("forwarded", False, "Subject: Inner\n\nPlain text"),
    )
    assert_tuples(
        mail.mail_links(spark, hostile_feed).select("id", "token"), ("deep", "deep")
    )


HEADER_LINES = [
    b"Content-Type: text/html; charset=utf-8\r\n",
    b"content-type: text/plain;\n charset=latin-1\n",
    *[b"Content-Transfer-Encoding:\r\n Quoted-Printable\n"] * 4,
    b"Content-Transfer-Encoding: base64\n",
    b"no header\n",
    b"X: a\rb\n",
]
BODY_FRAGMENTS = [
    b"a",
    b" ",
    b"=",
    b"=3D",
    b"=c3=A9",
    b"=E9",
    b"=\r\n",
    b"=\n",
    b"\r\n",
    b"%41+",
    b"\xc3\xa9",
    b"\xff",
]
MESSAGES = st.builds(
    lambda headers, body: b"".join([*headers, b"\n", *body]),
    st.lists(st.sampled_from(HEADER_LINES), max_size=3),
    st.lists(st.sampled_from(BODY_FRAGMENTS), max_size=5),
)


@settings(deadline=None, max_examples=6, database=None)
@given(st.lists(MESSAGES, min_size=60, max_size=60))
def test_jvm_body_decoding_matches_python_parser(spark, contents):
    df = spark.createDataFrame(
        [(content,) for content in [make_login_mail("é" * 90), *contents]],
        "content binary",
    )
    login_row, *generated_rows = df.select(
        "content", simple_body(col("content")).alias("body")
    ).collect()
    assert login_row.body is not None
    for content, body in [login_row, *generated_rows]:
        assert body is None or read_body(bytes(content)) == (False, body.encode())


def test_import_dump_preserves_text_and_quarantines_malformed_lines(spark, tmp_path):
    numeric_fields = {
        "days_on_mkt": "-3",
        "last_price": str(2**63 - 1),
        "original_lp": "0",
    }
    row = {
        "sub_Style": " é\n🙂",
        "zipcode": "00101",
        "pets": "",
        **numeric_fields,
        "partition_time": "2024-02-29 00:00:00 UTC",
    }
    invalid_overrides = [
        {"partition_time": "2023-02-29 00:00:00 UTC"},
        {"last_price": "1.5"},
        {"original_lp": None},
    ]
    lines = [
        json.dumps(row | override) for override in [{}, {}, *invalid_overrides]
    ] + [json.dumps(row) + "}", "[1]", "", '{"pets": "']
    (tmp_path / "dump").mkdir()
    (tmp_path / "dump" / "rows.json").write_text("\n".join(lines))

    import_dump(spark, f"{tmp_path}/dump", f"{tmp_path}/table", f"{tmp_path}/aside")
    imported = LISTING_HISTORY.read(spark, f"{tmp_path}/table")
    expected = (date(2024, 2, 29), " é\n🙂", "00101", "", None, -3, 2**63 - 1, 0)
    assert_tuples(
        imported.select(
            "ingest_date", "sub_style", "zipcode", "pets", "misc", *numeric_fields
        ),
        expected,
        expected,
    )
    reasons = [
        "bad_ingest_date",
        "bad_last_price",
        "bad_original_lp",
        *["not_an_object"] * 4,
    ]
    assert_tuples(spark.read.parquet(f"{tmp_path}/aside"), *zip(reasons, lines[2:]))
