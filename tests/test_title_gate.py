"""Tests for the title prefilter applied to raw HTML before parsing."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from porchlight.plans.listings.extract import entry_overview
from porchlight.plans.listings.pages import may_have_title, split_pages
from porchlight.site import REPORT_TITLE
from porchlight.sources.tables import REPORT_PAGES
from tests.support import plain_pages
from tests.support.compare import get_executed_plan

WHITESPACE_VARIANTS = ["", "", " ", "\r\n\t", "\xa0", " ", "&nbsp;", "&#32;", "&#1;"]
TITLE_VARIANTS = st.tuples(
    st.sampled_from(
        [
            "",
            "<!-- <title>Sign in</title> -->",
            "<script>'<title>'</script>",
            "<title>Other</title>",
        ]
    ),
    st.sampled_from(
        [
            "<title>",
            "<TITLE >",
            "<title/>",
            "<title id=t>",
            "<title id='>x'>",
            '<title a="<" b=">x">',
        ]
    ),
    st.sampled_from(WHITESPACE_VARIANTS),
    st.sampled_from(
        ["Customer ", "&#67;ustomer\n", "Custome&#x72;&#9;", "Customer", "customer "]
    ),
    st.sampled_from(WHITESPACE_VARIANTS),
    st.sampled_from(["Report", "Report", "Repor&#116", "Reports"]),
    st.sampled_from(WHITESPACE_VARIANTS),
    st.sampled_from(["</title>", "</TITLE\n>", ""]),
).map("".join)


@settings(deadline=None, max_examples=5, database=None)
@given(st.lists(TITLE_VARIANTS, min_size=80, max_size=80))
def test_prefilter_keeps_reports_with_any_title_markup(spark, html_sources):
    pages_df = spark.createDataFrame(
        [(html, html) for html in html_sources], "source string, html string"
    ).coalesce(1)
    rejected_df = split_pages(
        pages_df.filter(~may_have_title(col("html"), REPORT_TITLE))
    )
    assert rejected_df.filter("is_report").select("source").collect() == []


def test_prefilter_keeps_only_reports(spark, sample_feed):
    matched_df = (
        REPORT_PAGES.load(spark, sample_feed)
        .filter(may_have_title(col("html"), REPORT_TITLE))
        .select("page_id")
    )
    report_page_ids = {
        page.row["page_id"] for page in plain_pages.pages(sample_feed) if page.is_report
    }
    assert {row.page_id for row in matched_df.collect()} == report_page_ids


def test_prefilter_runs_between_scan_and_python_parser(spark, sample_feed):
    downstream, _, upstream = get_executed_plan(
        entry_overview(REPORT_PAGES.load(spark, sample_feed))
    ).partition("MapInArrow")
    assert (
        "(?i:title)" in upstream.rpartition("Exchange")[2]
        and "(?i:title)" not in downstream
    )
