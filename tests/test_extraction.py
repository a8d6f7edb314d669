"""Test report page extraction against a plain Python reference implementation."""

from collections import defaultdict

import pytest
from pyspark.errors import SparkRuntimeException

from porchlight import site
from porchlight.plans.listings import queries
from porchlight.plans.listings.extract import extract_listings
from porchlight.plans.listings.label_table import (
    label_coverage,
    labelled_entries,
    write_label_table,
)
from porchlight.sources.tables import REPORT_PAGES
from tests.support import plain_pages
from tests.support.builders import (
    entry_html,
    make_dataframe,
    report_html,
    make_report_page,
)
from tests.support.compare import assert_rows, collect_rows
from tests.support.plain_history import group_rows


def make_pages_df(spark, *html_pages):
    return make_dataframe(
        spark,
        REPORT_PAGES,
        [make_report_page(page_id, html) for page_id, html in enumerate(html_pages)],
    )


def test_extracts_expected_listing_fields(spark):
    cells = {
        "heating": " Gas,&nbsp;Oil ",
        "basement": " Dry ",
        "monthly_maintenance": "&nbsp;",
        "easements": "",
    }
    [listing] = collect_rows(
        extract_listings(make_pages_df(spark, report_html(entry_html(cells=cells))))
    )
    expected = {
        "bedrooms": "3",
        "half_baths": "empty",
        "tax_condo_num": "C-17",
        "taxes": "7200",
        "sub_style": "Detached",
        "monthly_maintenance": "\xa0",
        "basement": " Dry ",
        "easements": "empty",
        "heating": "GasemptyOil",
        "possession": "possession",
        "last_price": 350_000,
        "address": "1 Miller's Way",
        "county": "St. Mary'S-Éast",
        "direct": "Left, then right",
        "original_lp": 360_000,
        "days_on_mkt": 12,
        "image_urls": "http://img.example/77.1.JPG?v=1||http://img.example/77.2.JPG?v=1",
        "parse_errors": [],
    }
    assert {name: listing[name] for name in expected} == expected


@pytest.mark.parametrize(
    "query",
    [
        queries.listing_extract,
        queries.listing_box_fields,
        queries.listing_header_fields,
        queries.listing_cell_fields,
    ],
)
def test_fields_match_reference(spark, feed, query):
    expected = [
        {**entry.key, **entry.fields, "parse_errors": entry.errors}
        for entry in plain_pages.entries(feed)
    ]
    assert_rows(query(spark, feed), list(map(plain_pages.packed, expected)))


def test_splits_pages_into_entries(spark, feed):
    expected = [
        {
            **entry.key,
            **vars(entry),
            "n_tables": len(entry.tables),
            "entry_text": " ".join(entry.span.text.split()),
            "layout_offset": entry.offset,
        }
        for entry in plain_pages.entries(feed)
    ]
    assert_rows(queries.listing_split(spark, feed), expected)


def test_photo_urls(spark, feed):
    expected = [
        {
            **entry.key,
            "photo_no": photo_no,
            "photo_url": url,
            "fallback": entry.photo_count is None,
        }
        for entry in plain_pages.entries(feed)
        for photo_no, url in enumerate(entry.photos() or [], start=1)
    ]
    assert_rows(queries.listing_photo_urls(spark, feed), expected)


def test_cell_grid(spark, feed):
    expected = [
        {
            **entry.key,
            "table_idx": table_idx,
            "cell_idx": cell_idx,
            "first_text": cell.first_text,
            "cell_text": cell.text,
        }
        for entry in plain_pages.entries(feed)
        for table_idx, cells in entry.cells.items()
        for cell_idx, cell in enumerate(cells)
    ]
    assert_rows(queries.listing_cell_grid(spark, feed), expected)


def test_record_merge(spark, feed):
    expected = []
    for entry in plain_pages.entries(feed):
        first_header, second_header = (
            labels or {} for labels in entry.header_maps(entry.offset)
        )
        merged = (
            dict.fromkeys(first_header.keys() & second_header.keys())
            or first_header | second_header
        )
        expected += [
            {**entry.key, "label": k, "value": v, "clash": v is None}
            for k, v in merged.items()
        ]
    assert_rows(queries.listing_record_merge(spark, feed), expected)


def test_batch_union(spark, feed):
    batches = defaultdict(list)
    for entry in plain_pages.entries(feed):
        if entry.page.loadable:
            first_header, second_header = entry.header_maps(entry.offset)
            batches[entry.page.date].append(first_header | second_header)
    expected = [
        {
            "fetch_date": fetch_date,
            "label": label,
            "n_rows": len(rows),
            "n_present": sum(label in row for row in rows),
            "n_filled": sum(row.get(label, "empty") != "empty" for row in rows),
        }
        for label in {
            label for rows in batches.values() for row in rows for label in row
        }
        for fetch_date, rows in batches.items()
    ]
    assert_rows(queries.listing_batch_union(spark, feed), expected)


def test_labels_differing_only_by_case_map_to_separate_columns(spark, tmp_path):
    html = report_html(
        entry_html(
            headers=[
                (["Pool", "a.b"], ["first", "dot"]),
                (["pool", "Pool"], ["low", "second"]),
            ]
        )
    )
    labels_df = write_label_table(
        labelled_entries(make_pages_df(spark, html)), str(tmp_path / "labels")
    )
    [row] = collect_rows(labels_df)
    values_by_label = {
        field.metadata["label"]: row[field.name]
        for field in labels_df.schema
        if field.metadata
    }
    assert values_by_label == {"Pool": "second", "pool": "low", "a.b": "dot"}


def test_label_coverage_handles_more_than_ten_thousand_labels(spark):
    def make_entry(listing_idx):
        unique_labels = [f"{listing_idx}.{n}" for n in range(101)]
        return entry_html(
            listing_idx, headers=[(unique_labels, ["x"] * 101), (["Pool"], ["&nbsp;"])]
        )

    coverage_df = label_coverage(
        labelled_entries(
            make_pages_df(spark, report_html(*map(make_entry, range(100))))
        )
    )
    counts_df = coverage_df.groupBy("n_rows", "n_present", "n_filled").count()
    assert sorted(counts_df.collect()) == [(100, 1, 1, 10_100), (100, 100, 0, 1)]


def test_load_outcomes(spark, feed):
    expected = [
        {**page.row, **vars(page), "n_entries": len(page.entries)}
        for page in plain_pages.pages(feed)
    ]
    assert_rows(queries.page_load_outcomes(spark, feed), expected)


def test_detects_duplicate_pages(spark, feed):
    html_pages = [
        page for page in plain_pages.pages(feed) if page.row["html"] is not None
    ]
    html_pages.sort(key=lambda page: (page.row["fetched_at"], page.row["page_id"]))
    expected = [
        {
            **duplicate.row,
            "fetch_date": duplicate.date,
            "first_page_id": first.row["page_id"],
            "n_copies": 1 + len(duplicates),
        }
        for first, *duplicates in group_rows(
            html_pages, lambda page: (page.date, page.row["html"])
        ).values()
        for duplicate in duplicates
    ]
    assert expected
    assert_rows(queries.repeated_report_pages(spark, feed), expected)


def test_offset_audit(spark, feed):
    expected = [
        {
            **entry.key,
            "guessed_offset": entry.offset,
            "found_offset": entry.found_offset,
            "n_tables": len(entry.tables),
            "n_unreadable": len(entry.errors),
        }
        for entry in plain_pages.entries(feed)
        if entry.found_offset != entry.offset
    ]
    assert_rows(queries.layout_offset_audit(spark, feed), expected)


def test_header_drift(spark, feed):
    pages_by_header = defaultdict(list)
    for entry in plain_pages.entries(feed):
        for header_no, header in enumerate(site.HEADER_ROWS, start=1):
            if (labels := entry.pieces(header.table + entry.offset)) is not None:
                pages_by_header[
                    header_no, "|".join(labels), labels == header.labels
                ].append(entry.page)
    expected = [
        {
            **dict(zip(["header_row", "labels", "expected"], key)),
            "n_entries": len(pages),
            "n_pages": len(set(pages)),
            "first_date": min(page.date for page in pages),
            "last_date": max(page.date for page in pages),
        }
        for key, pages in pages_by_header.items()
    ]
    assert_rows(queries.header_layout_drift(spark, feed), expected)


def test_quarantines_non_report_pages_and_invalid_entries(spark, tmp_path):
    report = report_html(entry_html(0), entry_html(1, box={"DOM": "new"}))
    listings_df = extract_listings(
        make_pages_df(spark, report, report_html(title="Sign In"), None), str(tmp_path)
    )
    assert listings_df.count() == 2
    rejected_pages_df = spark.read.parquet(f"{tmp_path}/pages").select(
        "page_id", "reason"
    )
    assert sorted(rejected_pages_df.collect()) == [(1, "wrong_title"), (2, "no_html")]
    invalid_entries_df = spark.read.parquet(f"{tmp_path}/entries").select(
        "listing_idx", "parse_errors"
    )
    assert invalid_entries_df.collect() == [(1, ["days_on_mkt"])]


@pytest.mark.parametrize(
    "reason, html",
    [
        ("wrong_title", report_html(title="Sign In")),
        ("id_gap", report_html(entry_html(1))),
        ("bad_field", report_html(entry_html(n_tables=30))),
    ],
    ids=["title", "gap", "field"],
)
def test_strict_extraction_fails_on_invalid_page(spark, reason, html):
    with pytest.raises(SparkRuntimeException, match=f"page 1 is rejected: {reason}"):
        extract_listings(
            make_pages_df(spark, report_html(entry_html()), html), strict=True
        )


def test_strict_extraction_accepts_report_without_listings(spark):
    assert (
        extract_listings(
            make_pages_df(spark, report_html(entry_html()), report_html()), strict=True
        ).count()
        == 1
    )
