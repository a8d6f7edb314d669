"""Test single-step queries against the pure-Python reference parsers for pages and mail."""

import re
from collections import Counter

from porchlight import site
from porchlight.plans.ingest import steps as ingest
from porchlight.plans.listings import steps as listings
from porchlight.plans.mail import steps as mail
from tests.support import plain_mail, plain_pages
from tests.support.compare import assert_rows, read_table_rows
from tests.support.plain_html import parse


def expected_box_texts(data_dir, *labels):
    return [
        {**entry.key, "label": label, "shown": entry.box_text(label)}
        for entry in plain_pages.entries(data_dir)
        for label in labels
    ]


def cleaned(rows, clean_fn):
    return [{**row, "cleaned": row["shown"] and clean_fn(row["shown"])} for row in rows]


def test_page_steps(spark, odd_feed):
    pages = [
        {
            **page.row,
            **vars(page),
            "n_entries": len(page.entries),
            "ingest_date": page.date,
        }
        for page in plain_pages.pages(odd_feed)
    ]
    for step in (listings.title_gate, listings.listing_count, ingest.add_ingest_date):
        assert_rows(step(spark, odd_feed), pages)

    for page in pages:
        title = parse(page["html"]).first("title")
        html = page["html"]
        page.update(
            title=title and title.text,
            n_bytes=None if html is None else len(html.encode()),
        )
    assert_rows(listings.page_scan(spark, odd_feed), pages)


def test_entry_steps(spark, odd_feed):
    entries = [
        {
            **entry.key,
            **entry.fields,
            **vars(entry),
            "url": entry.page.row["url"],
            "box_text": entry.box and entry.box.text,
            "count_text": entry.counter and entry.counter.text,
            "n_photos": entry.photo_count,
            "parse_errors": entry.errors,
        }
        for entry in plain_pages.entries(odd_feed)
    ]
    for step in (
        listings.element_by_attr,
        listings.layout_offset,
        listings.last_token,
        listings.rename_by_spec,
    ):
        assert_rows(step(spark, odd_feed), entries)


def test_table_steps(spark, odd_feed):
    entries = plain_pages.entries(odd_feed)
    texts = [
        {**entry.key, "table_idx": index, "table_text": table.text}
        for entry in entries
        for index, table in entry.tables.items()
    ]
    assert_rows(listings.element_text(spark, odd_feed), texts)
    pairs = [
        {**entry.key, "header_row": row_number, "label": label, "value": value}
        for entry in entries
        for row_number, header_map in enumerate(
            entry.header_maps(entry.offset), start=1
        )
        for label, value in (header_map or {}).items()
    ]
    assert_rows(listings.row_map(spark, odd_feed), pairs)


def test_box_steps(spark, odd_feed):
    assert_rows(
        listings.label_field(spark, odd_feed),
        expected_box_texts(odd_feed, *(field.label for field in site.BOX_FIELDS)),
    )
    days_on_market = [
        {**row, "number": plain_pages.integer(row["shown"])}
        for row in expected_box_texts(odd_feed, "DOM")
    ]
    assert_rows(listings.int_parse(spark, odd_feed), days_on_market)
    prices = cleaned(
        expected_box_texts(odd_feed, "LP", "Orig LP"),
        lambda text: re.sub("[$,]", "", text),
    )
    assert_rows(listings.money_clean(spark, odd_feed), prices)
    county_counts = Counter(
        row["shown"] for row in expected_box_texts(odd_feed, "County")
    )
    county_rows = [
        {"shown": raw_text, "n_entries": count}
        for raw_text, count in county_counts.items()
    ]
    assert_rows(listings.title_case(spark, odd_feed), cleaned(county_rows, str.title))


def test_cell_steps(spark, odd_feed):
    entries = plain_pages.entries(odd_feed)
    counts = Counter(
        (f.name, entry.cell_text(f, entry.offset))
        for entry in entries
        for f in site.CELL_FIELDS
    )
    cells = [
        {"field": name, "shown": raw_text, "n_entries": count}
        for (name, raw_text), count in counts.items()
    ]
    steps = {
        listings.strip_ws: str.strip,
        listings.empty_sentinel: lambda text: text.replace("\xa0", "empty"),
    }
    for step, clean_fn in steps.items():
        assert_rows(
            step(spark, odd_feed),
            [row for row in cleaned(cells, clean_fn) if row["cleaned"] != row["shown"]],
        )

    quoted_fields = [
        {
            **entry.key,
            "field": name,
            "extracted": entry.fields[name],
            "stored": stored_value,
        }
        for entry in entries
        for name, stored_value in plain_pages.strip_quotes(entry.fields).items()
        if stored_value != entry.fields[name]
    ]
    assert_rows(ingest.strip_quotes(spark, odd_feed), quoted_fields)


def test_link_steps(spark, odd_feed):
    report_href = "/report.asp?set=1&view=full"
    text_matches = {
        1: report_href,
        2: "../a/./r",
        5: "//other.example/r",
        8: report_href,
    }
    assert dict(ingest.link_by_text(spark, odd_feed).dropna().collect()) == text_matches
    links_df = (
        ingest.link_fallback(spark, odd_feed)
        .dropna(subset="is_anchor")
        .select("run_id", "href")
    )
    assert dict(links_df.collect()) == {**text_matches, 3: None, 4: "?again#top"}


def test_scan_steps(spark, odd_feed):
    listed_rows = plain_mail.read_listed_messages(odd_feed)
    messages = plain_mail.messages(odd_feed)
    counts_df = mail.message_count(spark, odd_feed).select("scan_id", "n_messages")
    assert Counter(dict(counts_df.collect())) == Counter(
        row["scan_id"] for row in listed_rows
    )
    null_fields = {"received_at": None, "snippet": None}
    expected = [
        {**row, **messages.get((row["mailbox"], row["id"]), null_fields)}
        for row in listed_rows
    ]
    assert_rows(mail.message_fetch(spark, odd_feed), expected)


def test_message_steps(spark, odd_feed):
    expected = [
        {"content": None, **plain_mail.parse_message(row)}
        for row in read_table_rows(odd_feed, "raw_messages")
    ]
    assert_rows(mail.b64url_decode(spark, odd_feed).drop("fault"), expected)
    assert_rows(
        mail.sender_filter(spark, odd_feed),
        list(plain_mail.read_agent_messages(odd_feed).values()),
    )
    assert_rows(
        mail.link_token(spark, odd_feed), list(plain_mail.messages(odd_feed).values())
    )
