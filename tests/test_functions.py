"""Tests for column functions on hand-picked and random values. All tokens are synthetic."""

import base64
import random
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import col, lit, split

from porchlight.functions import dates, fields, links, mail, text
from tests.support.compare import collect_rows


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column function's output for each input. Null maps to null by default."""

    def assert_outputs(column_func, expected):
        expected = {None: None, **expected}
        input_df = spark.createDataFrame(
            [(value,) for value in expected], "given string"
        )
        rows = collect_rows(input_df.withColumn("got", column_func(col("given"))))
        assert {row["given"]: row["got"] for row in rows} == expected

    return assert_outputs


def test_trimming_handles_unicode_whitespace(check):
    check(
        text.strip_ws,
        {"\xa0\t a  b\n\N{IDEOGRAPHIC SPACE}": "a  b", "\xa0": "", "à\x1f": "à\x1f"},
    )
    check(text.squeeze_ws, {"\n a\xa0\N{THIN SPACE}b ": "a b"})
    check(text.last_token, {"1 of\xa07 ": "7", " ": None})


def test_integer_parsing(check):
    invalid = [
        "",
        "1_000",
        "1.0",
        "3+",
        "1 2",
        "\N{ARABIC-INDIC DIGIT THREE}",
        "9" * 19,
    ]
    check(
        text.int_parse,
        {" +007\xa0": 7, "-3\n": -3, "9" * 18: 10**18 - 1, **dict.fromkeys(invalid)},
    )


def test_amount_parsing(check):
    check(
        text.amount_parse,
        {
            "12.5": 12.5,
            " 7 ": 7,
            **dict.fromkeys(["-1", "1.", ".5", "1.234", "1" * 13]),
        },
    )


def test_title_case_capitalizes_after_every_non_letter(check):
    check(
        text.title_case,
        {
            value: value.title()
            for value in ["ST. MARY'S", "north-élvane", "2ND ave", ""]
        },
    )


def test_text_cleaning(check):
    check(text.money_clean, {"$1,200, $5": "1200 5"})
    check(text.strip_quotes, {"10'x5\"": "10x5"})
    check(text.empty_sentinel, {"\xa0": "empty", "a\xa0b": "aemptyb"})
    check(
        text.present_text,
        {" nan": None, "\xa0": None, "empty": None, " half empty ": "half empty"},
    )


def test_extract_labeled_field_uses_first_match(check):
    expected = {
        "LP:\n 5 \nLP:\n6": "5",
        "Orig LP:\n7\nLP:\n8": "7",
        "LP:\n\n9": "",
        "LP: 1": None,
        "lp:\n1": None,
    }
    check(lambda box_text: fields.extract_labeled_field(box_text, lit("LP")), expected)


def test_zip_to_map_truncates_to_shorter_array_and_keeps_last_duplicate_key(check):
    expected = {"a,b": [("a", "1"), ("b", "2")], "a,b,a,b": [("b", "2"), ("a", "3")]}
    check(
        lambda labels: fields.zip_to_map(split(labels, ","), split(lit("1,2,3"), ",")),
        expected,
    )


def test_link_token(check):
    urls_without_token = [
        "/a?csrftoken=x",
        "/a#?token=x",
        "/a&token=x",
        "/a?next=/b?token=x",
        "/a?Token=x",
        "/a?token=",
    ]
    check(
        links.link_token,
        {
            "/a?token=&token=a%20b+c&token=d#e": "a%20b+c",
            **dict.fromkeys(urls_without_token),
        },
    )


def test_resolve_url_matches_rfc_3986_examples(check):
    expected = {
        "g:h": "g:h",
        "g": "http://a/b/c/g",
        "./g": "http://a/b/c/g",
        "g/": "http://a/b/c/g/",
        "/g": "http://a/g",
        "//g": "http://g",
        "?y": "http://a/b/c/d;p?y",
        "#s": "http://a/b/c/d;p?q#s",
        "g;x?y#s": "http://a/b/c/g;x?y#s",
        "": "http://a/b/c/d;p?q",
        ".": "http://a/b/c/",
        "..": "http://a/b/",
        "../..": "http://a/",
        "../../../../g": "http://a/g",
        "/../g": "http://a/g",
        "g..": "http://a/b/c/g..",
        "./g/.": "http://a/b/c/g/",
        "g;x=1/../y": "http://a/b/c/y",
        "g?y/../x": "http://a/b/c/g?y/../x",
        "http:g": "http:g",
    }
    check(lambda href: links.resolve_url(lit("http://a/b/c/d;p?q"), href), expected)


def test_base64url_round_trips_and_returns_null_for_invalid_input(check):
    contents = [
        random.Random(size).randbytes(size) for size in [*range(1, 40), 300_000]
    ]
    padded = {
        base64.urlsafe_b64encode(content).decode(): content for content in contents
    }
    invalid = dict.fromkeys(
        [
            "",
            "=",
            "A",
            "AAAAA",
            "AA=",
            "AAAA=",
            "A===",
            "AA==AAAA",
            "AA+/",
            "AAA\n",
            "AAé",
        ]
    )
    check(
        mail.b64url_decode,
        {
            **padded,
            **{raw.rstrip("="): content for raw, content in padded.items()},
            **invalid,
        },
    )


def test_header_extraction(check):
    expected = {
        "X-From: a\r\nfROM:  b\r\n\tc \r\nFrom: d\r\n\r\nbody": "b\tc",
        "From:\nTo: a\n\n": "",
        "To: a\n From: b\n\nFrom: c\n": None,
        "\nFrom: a\n": None,
    }
    check(lambda message: mail.header(mail.header_block(message), "From"), expected)


def test_mail_date_parsing(check):
    noon = datetime(2024, 5, 1, 12, tzinfo=UTC)
    valid = [
        "Wed, 01 May 2024 12:00:00 +0000",
        "1 May 2024 08:30 -0330",
        "wed,1 MAY 24 08:00:00 EDT",
        "Thu, 2 May 2024 (late (really)) 00:45:00 +1245 (local)",
        "1 May 2024 12:00:00 GMT",
    ]
    invalid = [
        "",
        "soon",
        "31 Apr 2024 12:00 +0000",
        "1 May 2024 25:00 +0000",
        "1 May 2024 12:00:00",
    ]
    check(mail.mail_instant, {**dict.fromkeys(valid, noon), **dict.fromkeys(invalid)})


def test_utc_date_ignores_session_time_zone(check):
    expected = {
        "2024-05-01 23:59:59.9Z": "2024-05-01",
        "1969-12-31 23:59:59.5Z": "1969-12-31",
    }
    check(
        lambda timestamp: dates.utc_date(timestamp.cast("timestamp")).cast("string"),
        expected,
    )
