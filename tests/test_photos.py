"""Test photo counts of any size. The mistyped counts are synthetic test data."""

from hashlib import md5

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, spark_partition_id

from porchlight.operators import ranges
from porchlight.operators.packed_texts import TextPacking
from porchlight.operators.ranges import explode_range
from porchlight.plans.ingest.load import load_pages, load_rows
from porchlight.plans.listings.extract import extract_listings, photos
from porchlight.plans.listings.pages import check_pages
from porchlight.plans.listings.record import PHOTO_LIST_SETTING
from porchlight.session import temporary_settings
from porchlight.sources.tables import REPORT_PAGES
from tests.support.builders import (
    entry_html,
    make_dataframe,
    report_html,
    make_report_page,
)
from tests.support.compare import assert_tuples, get_executed_plan


def make_photo_count_pages(spark, *counts, listing_id="77"):
    def make_html(count):
        counter = f'<div id="CountDiv{listing_id}">1 of {count}</div>'
        return report_html(
            entry_html(
                photo=f'<div id="{listing_id}"><img src="first.jpg"></div>',
                counter=counter,
            )
        )

    return make_dataframe(
        spark,
        REPORT_PAGES,
        [
            make_report_page(page_id, make_html(count))
            for page_id, count in enumerate(counts)
        ],
    )


def digest_of_list(count, listing_id="77"):
    return md5(
        "||".join(
            f"http://img.example/{listing_id}.{n + 1}.JPG?v=1" for n in range(count)
        ).encode()
    ).hexdigest()


def test_explodes_seventy_million_photos_across_many_tasks(spark):
    n = 70_000_000
    photos_df = photos(make_photo_count_pages(spark, n, 2, 0, "many")).withColumn(
        "task", spark_partition_id()
    )
    totals_df = photos_df.groupBy("page_id").agg(
        F.count("*"), F.sum("photo_no"), count_distinct("task") > 20
    )
    assert_tuples(
        totals_df, (0, n, n * (n + 1) // 2, True), (1, 2, 3, False), (3, 1, 1, False)
    )
    assert (
        photos_df.filter(col("photo_no") == n).agg(F.max("photo_url")).first()[0]
        == f"http://img.example/77.{n}.JPG?v=1"
    )


def test_ranges_are_complete_at_every_split_level(spark, monkeypatch):
    monkeypatch.setattr(ranges, "_FAN_OUT", 4)
    counts = [None, -1, 0, *range(1, 70), 255, 256, 257, 1023, 1024, 1025, 5, 5]
    df = spark.createDataFrame([(count,) for count in counts], "count bigint")
    expected = [(count, number + 1) for count in counts for number in range(count or 0)]
    assert_tuples(explode_range(df, col("count"), "number", task_rows=1000), *expected)


def test_short_ranges_are_not_shuffled(spark):
    assert "Exchange" not in get_executed_plan(
        explode_range(spark.range(50), col("id"), "number")
    )


def test_range_split_handles_max_bigint(spark):
    max_bigint, width = 2**63 - 1, 2**62
    splits_df = ranges._cut(
        spark.sql(f"SELECT 1L AS first, {max_bigint} AS _last"), "first", lit(width)
    )
    assert_tuples(splits_df, (1, width), (width + 1, max_bigint))


def test_url_lists_are_complete_across_blocks_with_special_characters_in_id(spark):
    counts = [0, 1, 4095, 4096, 4097, 8193]
    listing_id = "7,$1||"
    digests_df = extract_listings(
        make_photo_count_pages(spark, *counts, listing_id=listing_id)
    ).select("page_id", F.md5("image_urls"))
    assert_tuples(
        digests_df,
        *(
            (page_id, digest_of_list(count, listing_id))
            for page_id, count in enumerate(counts)
        ),
    )


def test_load_strips_quotes_from_every_photo_url(spark):
    counts = [0, 1, 4097]
    df = load_rows(
        check_pages(make_photo_count_pages(spark, *counts, listing_id="7'&quot;7")),
        "page_id",
    )
    assert_tuples(
        df.select("page_id", F.md5("image_urls")),
        *enumerate(map(digest_of_list, counts)),
    )


@pytest.mark.parametrize(
    "settings, loaded", [({}, [0, 1]), ({PHOTO_LIST_SETTING: "1000"}, [0])]
)
def test_load_stores_full_photo_list_or_quarantines_page(
    spark, tmp_path, settings, loaded
):
    counts = [2, 500_000, 20240501]
    with temporary_settings(spark, settings):
        load_pages(
            make_photo_count_pages(spark, *counts),
            f"{tmp_path}/table",
            f"{tmp_path}/aside",
            origin=["page_id"],
        )
    stored_df = spark.read.parquet(f"{tmp_path}/table").select(
        "page_id", F.md5("image_urls")
    )
    assert_tuples(
        stored_df, *((page_id, digest_of_list(counts[page_id])) for page_id in loaded)
    )
    rejected_df = spark.read.parquet(f"{tmp_path}/aside").select("page_id", "reason")
    assert_tuples(
        rejected_df,
        *((page_id, "oversized_photo_list") for page_id in range(len(loaded), 3)),
    )


def test_text_packing_does_not_copy_loaded_photo_lists(spark):
    df = load_rows(check_pages(make_photo_count_pages(spark, 2)))
    assert df.select(TextPacking(df.schema).columns()).columns == df.columns
