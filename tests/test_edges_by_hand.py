"""Check full query results for edge cases against hand-computed values. Day 0 is Monday, 1 January 2024."""

from datetime import timedelta
from decimal import Decimal

import pytest

from porchlight.plans.history import queries as history
from porchlight.plans.mail import queries as mail
from porchlight.plans.market import queries as market
from porchlight.sources.tables import LISTING_HISTORY, MAILBOX_PAGES, RAW_MESSAGES
from tests.support.builders import (
    FIRST_DAY,
    after,
    make_raw_message,
    make_result_page,
    make_history_row,
    write_table,
)
from tests.support.compare import assert_tuples


def day(offset: int):
    return FIRST_DAY + timedelta(offset)


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, rows, table=LISTING_HISTORY: query(
        spark, write_table(tmp_path, table, rows)
    )


def test_scan_audit(run):
    first_page = make_result_page(1, 0, ["a", "b"], offered="t")
    pages = [
        *[
            first_page,
            first_page,
            make_result_page(1, 1, ["b", None], asked="t", mailbox="bob"),
        ],
        *[
            make_result_page(2, 0, ["a"], offered="t"),
            make_result_page(2, 1, ["c"], asked="u"),
        ],
        *[make_result_page(3, 0, offered="t"), make_result_page(3, 2, asked="t")],
        make_result_page(4, 0, response="{}"),
        make_result_page(5, 0, ["a"], offered="t"),
        make_result_page(6, 0, response='{"messages": [{"id": "a"}'),
    ]
    assert_tuples(
        run(mail.mailbox_scan_audit, pages, MAILBOX_PAGES),
        (1, "ann", 2, 0, 3, 2, True),
        (2, "ann", 2, 0, 2, 2, False),
        (3, "ann", 2, 0, 0, 0, False),
        (4, "ann", 1, 0, 0, 0, True),
        (5, "ann", 1, 0, 1, 1, False),
        (6, "ann", 1, 1, 0, 0, False),
    )


def test_label_filter(run):
    messages = [
        *[
            make_raw_message("b", b""),
            make_raw_message("a", b""),
            make_raw_message("a", b""),
        ],
        make_raw_message("c", b"", seconds=1, snippet=None, label_ids=[None, "UNREAD"]),
        make_raw_message("a", b"", "bob"),
        *(
            make_raw_message(f"x{n}", b"", label_ids=labels)
            for n, labels in enumerate([None, [], ["unread", "UNREADY"]])
        ),
    ]
    assert_tuples(
        run(mail.mailbox_label_filter, messages, RAW_MESSAGES),
        ("ann", "c", 0, 3, after(1), None),
        ("ann", "a", 1, 3, after(0), "New"),
        ("ann", "b", 2, 3, after(0), "New"),
        ("bob", "a", 0, 1, after(0), "New"),
    )


def test_typed_table(run):
    valid_fields = {
        "style": " Capeempty\xa0",
        "bedrooms": " +3",
        "half_baths": "-1",
        "taxes": "7200.5",
        "for_lease": " Y",
    }
    invalid_fields = {
        "style": "nan",
        "bedrooms": "3+",
        "year_built": "1950s",
        "taxes": "1.234",
        "for_lease": "y",
    }
    rows = [
        make_history_row("1", 0, 5, **valid_fields, image_urls="||a|||b||"),
        *[make_history_row("", 0, 0, **invalid_fields, image_urls=None)] * 2,
    ]
    assert_tuples(
        run(history.history_typed_table, rows),
        (
            day(0),
            "1",
            5,
            "Capeempty",
            3,
            None,
            -1,
            None,
            1500,
            Decimal("7200.50"),
            None,
            None,
            True,
            2,
        ),
        *[
            (
                day(0),
                "",
                0,
                None,
                None,
                None,
                None,
                None,
                1500,
                None,
                None,
                None,
                None,
                None,
            )
        ]
        * 2,
    )


def test_field_profile(run):
    heating_values = ["gas", " gas\xa0", "Oil", "Oil", "Wood", None, " nan", ""]
    rows = [
        *(make_history_row("1", 30, heating=value) for value in heating_values),
        make_history_row("1", 31),
    ]
    profile_df = run(history.history_field_profile, rows)
    assert profile_df.count() == 2 * 67
    assert_tuples(
        profile_df.filter("field = 'heating'"),
        (day(0), "heating", 8, 1, 2, 3, "Oil", 2),
        (day(31), "heating", 1, 0, 1, 0, None, 0),
    )


def test_partition_audit_flags_rerun_above_25_percent_duplicates(run):
    at_threshold = [
        make_history_row("1", 0, pets=None),
        make_history_row("1", 0, pets=None),
        make_history_row("1", 0),
        make_history_row("", 0),
    ]
    above_threshold = [
        make_history_row("1", 2),
        make_history_row("1", 2),
        make_history_row("2", 2),
    ]
    assert_tuples(
        run(history.history_partition_audit, at_threshold + above_threshold),
        (day(0), 4, 1, 1, 1, "ok"),
        (day(1), 0, 0, 0, 0, "missing"),
        (day(2), 3, 1, 2, 0, "rerun"),
    )


PRICE_HISTORY = [
    make_history_row("1", n, price)
    for n, price in [(0, 100), (3, 100), (4, 0), (5, 120), (5, 90), (9, 100)]
]


def test_reverted_price_creates_new_version(run):
    assert_tuples(
        run(history.listing_price_versions, [*PRICE_HISTORY, make_history_row("", 0)]),
        ("1", 1, 100, day(0), day(5), day(3), 2),
        ("1", 2, 90, day(5), day(9), day(5), 1),
        ("1", 3, 100, day(9), None, day(9), 1),
    )


def test_listing_becomes_inactive_14_days_after_last_seen(run):
    assert_tuples(
        run(
            history.listing_lifecycle,
            [*PRICE_HISTORY, make_history_row("2", 8, 7), make_history_row("", 22)],
        ),
        ("1", day(0), day(9), 4, 100, 100, 1, 1, 3, True),
        ("2", day(8), day(8), 1, 7, 7, 0, 0, 0, False),
    )


def test_field_changes_break_same_day_ties_with_nulls_first(run):
    rows = [
        make_history_row("1", 0, 9),
        make_history_row("1", 4, 8, heating="Gas"),
        make_history_row("1", 4, 8, heating=None, town="ELM"),
    ]
    assert_tuples(
        run(
            history.listing_field_changes,
            [*rows, make_history_row("1", 6, 8, heating=None, town="ELM")],
        ),
        ("1", day(4), "heating", day(0), "empty", None),
        ("1", day(4), "last_price", day(0), "9", "8"),
        ("1", day(4), "town", day(0), "Elm", "ELM"),
    )


def test_photo_manifest(run):
    listing_photos = [
        ("9", 1, "a||a||"),
        ("10", 2, "a|| a"),
        ("", 0, "a|||b"),
        ("3", 5, None),
    ]
    assert_tuples(
        run(
            history.photo_manifest,
            [
                make_history_row(ml_num, n, image_urls=urls)
                for ml_num, n, urls in listing_photos
            ],
        ),
        ("a", day(0), day(2), 2, "10"),
        (" a", day(2), day(2), 1, "10"),
        ("|b", day(0), day(0), 0, None),
    )


def test_weekly_summary_with_even_count_median_and_missing_week(run):
    first_week = [
        make_history_row("1", 0, 9),
        make_history_row("1", 6, 320_000),
        make_history_row("2", 1, 100_001, town="elm"),
    ]
    other_rows = [
        make_history_row("2", 2, 0),
        make_history_row("1", 7, 420_001),
        make_history_row("1", 21),
    ]
    assert_tuples(
        run(market.market_weekly_summary, first_week + other_rows),
        (day(0), "North", "ELM", 2, 210_000.5, 3.5, 0.5, None),
        (day(7), "North", "ELM", 1, 420_001.0, 7.0, 0.0, 2.0),
        (day(21), "North", "ELM", 1, 300_000.0, 21.0, 1.0, None),
    )


def test_rollup(run):
    rows = [
        make_history_row("1", 0, 3000, style="Cape"),
        *[
            make_history_row("2", 0, 1000, style="Cape"),
            make_history_row(
                "2", 0, 1000, style=None, approx_unit_sqtf="0", town="elm"
            ),
        ],
        make_history_row("3", 0, 8000, town="Oak", approx_unit_sqtf="500"),
        *[make_history_row("4", 0, 5), make_history_row("4", 1, 0)],
    ]
    assert_tuples(
        run(market.market_rollup, rows),
        (0, "ALL", "ALL", "ALL", 3, 4000.0, 3000.0, 5.5),
        (1, "North", "ALL", "ALL", 3, 4000.0, 3000.0, 5.5),
        (2, "North", "ELM", "ALL", 2, 2000.0, 2000.0, 2.0),
        (2, "North", "OAK", "ALL", 1, 8000.0, 8000.0, 16.0),
        (3, "North", "ELM", "Cape", 1, 3000.0, 3000.0, 2.0),
        (3, "North", "ELM", "empty", 1, 1000.0, 1000.0, None),
        (3, "North", "OAK", "empty", 1, 8000.0, 8000.0, 16.0),
    )


def test_days_on_market_buckets(run):
    age_price_pairs = [
        (-1, 9),
        (0, 160_000),
        (29, 320_000),
        (30, 400_000),
        (179, 80_000),
        (999, 80_000),
        (5, 0),
    ]
    assert_tuples(
        run(
            market.days_on_market_bands,
            [
                make_history_row(str(age), 0, price, days_on_mkt=age)
                for age, price in age_price_pairs
            ],
        ),
        ("North", 0, 2, 0.4, 0.5, 0.75),
        ("North", 30, 1, 0.2, 0.0, 1.25),
        ("North", 150, 1, 0.2, 1.0, 0.25),
        ("North", 180, 1, 0.2, 1.0, 0.25),
    )


def test_building_costs(run):
    rows = [
        make_history_row(
            "1",
            0,
            100,
            building_complex=" The Oaks",
            monthly_maintenance="300.25",
            taxes="1206",
        ),
        make_history_row(
            "2", 0, 201, building_complex="the oaks", monthly_maintenance="999"
        ),
        make_history_row("3", 0, 7, building_complex="Mill"),
        make_history_row("4", 0, 7, building_complex="NaN"),
    ]
    assert_tuples(
        run(market.building_cost_summary, rows),
        ("North", "ELM", "THE OAKS", 2, 150.5, 1, 400.75),
        ("North", "ELM", "MILL", 1, 7.0, 0, None),
    )


def test_feature_prices(run):
    garages = [
        (1500, " 1 CAR"),
        (4500, "1 car"),
        (6000, "NaN"),
        (15_000, None),
        (0, "2 Car"),
    ]
    other_features = [
        ("North", name, "empty", 4, 3.5, 1.0)
        for name in ("waterfront", "cooling", "ownership", "high_school")
    ]
    assert_tuples(
        run(
            market.feature_price_summary,
            [
                make_history_row(str(price), 0, price, garage=garage)
                for price, garage in garages
            ],
        ),
        ("North", "garage", "1 car", 2, 2.0, 4 / 7),
        ("North", "garage", "empty", 2, 7.0, 2.0),
        *other_features,
    )


def test_weekly_flow(run):
    rows = [
        make_history_row("1", 6),
        make_history_row("2", 0, county="South"),
        make_history_row("2", 14),
        make_history_row("", 21),
    ]
    assert_tuples(
        run(market.market_weekly_flow, rows),
        ("North", day(0), 2, 0, 2),
        ("North", day(7), 0, 1, 1),
        ("North", day(14), 0, 0, 1),
        ("North", day(21), 0, 1, 0),
    )


def test_snapshot_uses_13_day_lookback_and_excludes_future_rows(run):
    rows = [
        make_history_row("1", 16),
        make_history_row("2", 17, 9),
        make_history_row("2", 31, 8),
        make_history_row("3", 30, 0),
        make_history_row("4", 58),
    ]
    assert_tuples(
        run(market.market_snapshot_as_of, rows),
        (day(30), "2", day(17), "North", "Elm", 9, 17),
        (day(30), "3", day(30), "North", "Elm", 0, 30),
    )


def test_survival_censors_listings_seen_within_13_days(run):
    observations = [(0, 5), (1, 5), (14, 7), (0, 8), (0, 9), (0, -1)]
    rows = [
        make_history_row(str(n), last_seen, days_on_mkt=age)
        for n, (last_seen, age) in enumerate(observations)
    ]
    assert_tuples(
        run(market.time_on_market_survival, rows),
        ("North", 5, 5, 1, 1, 0.8),
        ("North", 7, 3, 0, 1, 0.8),
        ("North", 8, 2, 1, 0, 0.4),
        ("North", 9, 1, 1, 0, 0.0),
    )


def test_top_price_cuts_breaks_ties_lexicographically_and_limits_to_ten(run):
    rows = [
        *(make_history_row(str(n), 1, 240_000) for n in range(1, 12)),
        make_history_row("deep", 14, 80_000, town="elm"),
    ]
    rows += [
        make_history_row("gone", 0, 1),
        make_history_row("free", 14, 0),
        make_history_row("uncut", 14, 320_000, town="Oak"),
    ]
    ranked_ties = enumerate(["1", "10", "11", "2", "3", "4", "5", "6", "7"], 2)
    assert_tuples(
        run(market.top_price_cuts, rows),
        ("North", "ELM", 1, "deep", "deep Oak St", 320_000, 80_000, 0.75),
        *(
            ("North", "ELM", rank, ml_num, f"{ml_num} Oak St", 320_000, 240_000, 0.25)
            for rank, ml_num in ranked_ties
        ),
    )


def test_comparables_break_ties_across_smaller_and_larger_areas(run):
    areas = {"m": 1000, "z": 1000, "b": 990, "a": 1010, "c": 1010, "y": 970, "x": 1030}
    rows = [
        make_history_row(ml_num, 0, area, approx_unit_sqtf=str(area))
        for ml_num, area in areas.items()
    ]
    comparables_df = run(
        market.comparable_listings,
        [*rows, make_history_row("alone", 0, bedrooms="2", approx_unit_sqtf="1000")],
    )
    assert_tuples(
        comparables_df.filter("ml_num IN ('m', 'alone')"),
        ("m", 1, "z", 0, 1000, 1000),
        ("m", 2, "a", 10, 1000, 1010),
        ("m", 3, "b", 10, 1000, 990),
        ("m", 4, "c", 10, 1000, 1010),
        ("m", 5, "x", 30, 1000, 1030),
    )


def test_price_at_iqr_fence_is_not_an_outlier(run):
    unit_prices = {
        "Elm": [7, 10, 11, 12, 16],
        "Oak": [6, 10, 11, 12, 15],
        "Ash": [10, 10, 10, 999],
    }
    rows = [
        make_history_row(f"{town}{n}", 0, 1500 * unit_price, town=town)
        for town in unit_prices
        for n, unit_price in enumerate(unit_prices[town])
    ]
    assert_tuples(
        run(market.price_outliers, rows),
        ("Elm4", "North", "ELM", 16.0, 10.0, 12.0, "high"),
        ("Oak0", "North", "OAK", 6.0, 10.0, 12.0, "low"),
    )


def test_chain_of_300_relistings_resolves_to_one_property(run):
    relistings = [
        make_history_row(
            f"c{n}", 1, address=f"{n // 2} Oak St", tax_condo_num=f"T{(n + 1) // 2}"
        )
        for n in range(300)
    ]
    other_rows = [
        make_history_row("retyped", 0, address=" 0  oak st.", days_on_mkt=-9),
        make_history_row("unit", 2, address="0 Oak St", unit_num="2"),
        make_history_row("elsewhere", 3, tax_condo_num="T1", county="South"),
        *(
            make_history_row(f"blank{n}", 4, address="", tax_condo_num="nan")
            for n in range(2)
        ),
    ]
    assert_tuples(
        run(market.property_resolution, relistings + other_rows),
        *((row["ml_num"], "c0", 301, 300) for row in [*relistings, other_rows[0]]),
        *(
            (row["ml_num"], row["ml_num"], 1, row["days_on_mkt"])
            for row in other_rows[1:]
        ),
    )
