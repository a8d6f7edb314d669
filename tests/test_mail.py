"""Tests for mail jobs against a pure-Python reference implementation. All tokens are synthetic."""

from collections import defaultdict

import pytest

from porchlight import site
from porchlight.plans.mail import logins, mail_files, messages, queries, scans
from porchlight.sinks.keyed import KeyedTable
from porchlight.sources.tables import MAILBOX_PAGES, RAW_MESSAGES
from tests.support import plain_mail, plain_pages
from tests.support.builders import (
    make_dataframe,
    make_login_mail,
    login_url,
    make_mail_bytes,
    make_raw_message,
)
from tests.support.compare import assert_rows, collect_rows
from tests.support.plain_history import group_rows


def test_mail_parse(spark, feed):
    assert_rows(
        queries.mail_parse(spark, feed), list(plain_mail.messages(feed).values())
    )


def test_mail_links(spark, feed):
    expected = [
        {**message, **link}
        for message in plain_mail.messages(feed).values()
        for link in message["links"]
    ]
    assert_rows(queries.mail_links(spark, feed), expected)


def test_message_listing(spark, feed):
    assert_rows(
        queries.mailbox_message_listing(spark, feed),
        plain_mail.read_listed_messages(feed),
    )


def test_login_links(spark, feed):
    assert_rows(queries.login_links(spark, feed), plain_mail.get_scan_links(feed))


def test_search_assigns_sequence_numbers_after_label_filter(spark, feed):
    messages_by_key = plain_mail.messages(feed)
    expected = []
    fetched = [
        {**messages_by_key.get((row["mailbox"], row["id"]), {}), **row}
        for row in plain_mail.read_listed_messages(feed)
    ]
    for search_no, search in enumerate(queries.DAILY_SEARCHES, 1):
        matches = [
            message
            for message in fetched
            if search["label"] in (message.get("label_ids") or [])
        ]
        for scan_messages in group_rows(
            matches, lambda message: message["scan_id"]
        ).values():
            for seq, message in enumerate(scan_messages):
                if message["sender"] == search["sender"]:
                    url = (
                        message["token"]
                        and f"{search['login_address']}?token={message['token']}"
                    )
                    expected.append(
                        {
                            **message,
                            "search_no": search_no,
                            "seq": seq,
                            "login_url": url,
                        }
                    )
    assert_rows(queries.login_link_search(spark, feed), expected)


def test_login_token_carry_forward(spark, feed):
    expected = []
    latest_by_scan = defaultdict(lambda: {"login_url": None, "token_seq": None})
    for link in plain_mail.get_scan_links(feed):
        if link["token"]:
            latest_by_scan[link["scan_id"]] = {
                "login_url": link["login_url"],
                "token_seq": link["seq"],
            }
        source = latest_by_scan[link["scan_id"]]
        expected.append(
            {
                **link,
                **source,
                "carried": source["token_seq"] not in (None, link["seq"]),
            }
        )
    assert_rows(queries.login_token_carry_forward(spark, feed), expected)


def test_latest_login_link(spark, feed):
    sorted_messages = sorted(
        plain_mail.login_mail(feed),
        key=lambda message: (message["received_at"], message["id"]),
    )
    fetch_times_by_url = defaultdict(list)
    for run in plain_pages.portal_runs(feed):
        fetch_times_by_url[run["url"]].append(run["fetched_at"])
    expected = [
        {
            **link,
            "n_runs": len(times := fetch_times_by_url[link["login_url"]]),
            "last_opened_at": max(times, default=None),
        }
        for link in {
            message["mailbox"]: message for message in sorted_messages
        }.values()
    ]
    assert_rows(queries.latest_login_link(spark, feed), expected)


def test_login_success_by_token_age(spark, feed):
    outcomes_by_age = defaultdict(list)
    for run in plain_pages.portal_runs(feed):
        issue_times = [
            mail["received_at"]
            for mail in plain_mail.login_mail(feed)
            if mail["login_url"] == run["url"]
        ]
        outcomes_by_age[
            max(
                [
                    -1,
                    *(
                        (run["fetched_at"] - issued_at).days
                        for issued_at in issue_times
                    ),
                ]
            )
        ].append(run["signed_in"])
    expected = [
        {
            "age_days": age,
            "n_runs": len(outcomes),
            "n_ok": sum(outcomes),
            "ok_share": sum(outcomes) / len(outcomes),
        }
        for age, outcomes in outcomes_by_age.items()
    ]
    assert_rows(queries.login_success_by_token_age(spark, feed), expected)


def test_login_funnel(spark, feed):
    runs, expected = plain_pages.portal_runs(feed), []
    for mailbox, rows in group_rows(
        plain_mail.read_listed_messages(feed), lambda row: row["mailbox"]
    ).items():
        ids = {row["id"] for row in rows}
        fetched = [
            mail
            for (mailbox_name, id_), mail in plain_mail.messages(feed).items()
            if mailbox_name == mailbox and id_ in ids
        ]
        urls = [
            message["login_url"]
            for message in fetched
            if message["sender"] == site.AGENT_SENDER
        ]
        counts = {
            "n_listed": len(ids),
            "n_fetched": len(fetched),
            "n_readable": sum(message["readable"] for message in fetched),
            "n_from_agent": len(urls),
            "n_with_token": sum(map(bool, urls)),
            "n_opened": sum(any(run["url"] == url for run in runs) for url in urls),
            "n_signed_in": sum(
                any(run["url"] == url and run["signed_in"] for run in runs)
                for url in urls
            ),
        }
        expected.append({"mailbox": mailbox, **counts})
    assert_rows(queries.login_funnel(spark, feed), expected)


def test_sender_near_misses(spark, feed):
    messages_by_sender = defaultdict(list)
    for message in plain_mail.messages(feed).values():
        if (
            site.AGENT_ADDRESS in (message["sender"] or "").lower()
            and message["sender"] != site.AGENT_SENDER
        ):
            messages_by_sender[message["sender"]].append(message)
    expected = [
        {
            "sender": sender,
            "n_messages": len(group),
            "n_mailboxes": len({message["mailbox"] for message in group}),
            "n_with_token": sum(bool(message["token"]) for message in group),
            "same_address": sender.rpartition("<")[2].partition(">")[0].lower()
            == site.AGENT_ADDRESS,
        }
        for sender, group in messages_by_sender.items()
    ]
    assert_rows(queries.sender_near_misses(spark, feed), expected)


def test_export_writes_counts_and_quarantines_unreadable_records(
    spark, odd_feed, tmp_path
):
    logins.export_login_links(
        MAILBOX_PAGES.load(spark, odd_feed),
        RAW_MESSAGES.load(spark, odd_feed),
        str(tmp_path),
    )

    def read_output(name, *columns):
        return set(spark.read.parquet(f"{tmp_path}/{name}").select(*columns).collect())

    assert read_output("scan_counts", "scan_id", "n_messages") >= {
        (1, 11),
        (2, 6),
        (19, 0),
    }
    assert read_output("bad_pages", "scan_id", "reason") == {
        (10, "null_response"),
        *((scan_id, "malformed") for scan_id in range(11, 18)),
        (18, "error_response"),
    }
    assert read_output("bad_messages", "mailbox", "id", "reason") == {
        ("ann", "absent", "missing"),
        ("bob", "m2", "missing"),
        ("ann", "null", "null_raw"),
        ("ann", "cut", "bad_encoding"),
        ("ann", "blank", "bad_encoding"),
    }


def test_list_messages_quarantines_invalid_pages(spark, odd_feed, tmp_path):
    scans.list_messages(MAILBOX_PAGES.load(spark, odd_feed), str(tmp_path))
    assert sorted(
        row.scan_id for row in spark.read.parquet(str(tmp_path)).collect()
    ) == list(range(10, 19))


@pytest.mark.parametrize("order", [1, -1])
def test_upsert_latest_links_is_independent_of_arrival_order(spark, tmp_path, order):
    raw_messages = [
        make_raw_message("a", make_login_mail("old")),
        make_raw_message("b", make_login_mail("new"), seconds=5),
        make_raw_message("c", make_mail_bytes("No link"), seconds=9),
    ]
    latest_links = KeyedTable(spark, str(tmp_path), "mailbox")
    for message in raw_messages[::order]:
        logins.upsert_latest_links(
            make_dataframe(spark, RAW_MESSAGES, [message]), latest_links
        )
    assert latest_links.read().select("id", "login_url").collect() == [
        ("b", login_url("new"))
    ]


def test_ingest_mail_files_preserves_raw_bytes(spark, tmp_path):
    content = make_login_mail("t1") + b"\xff\xfe"
    mailbox_dir = tmp_path / "export" / "2024" / "ann+homes%40example"
    mailbox_dir.mkdir(parents=True)
    (mailbox_dir / "m1.eml").write_bytes(content)
    (mailbox_dir / "notes.txt").write_text("not mail")
    [message] = collect_rows(
        mail_files.ingest_mail_files(
            spark, f"{tmp_path}/export", f"{tmp_path}/messages"
        )
    )
    expected = {
        "mailbox": "ann+homes@example",
        "id": "m1",
        "n_bytes": len(content),
        "content": content,
        "token": "t1",
    }
    assert message.items() >= expected.items()


@pytest.mark.parametrize(
    "content, body",
    [
        (b"Content-Transfer-Encoding:\r\n Quoted-Printable \r\n\r\na=3D=\r\nb", "a=b"),
        (b"Content-Type: text/html; charset=utf-7\n\n+2AA-", "+2AA-"),
    ],
)
def test_decode_messages_handles_unusual_encodings(spark, content, body):
    assert (
        messages.decode_messages(
            make_dataframe(spark, RAW_MESSAGES, [make_raw_message("m", content)])
        )
        .first()
        .body
        == body
    )
