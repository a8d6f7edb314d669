"""Tests for market jobs that cannot be expressed in SQL, checked against brute-force implementations."""

import math
from itertools import combinations
from statistics import median

import numpy as np
import pytest

from porchlight.plans.market import price_index, queries, sketches, summaries
from porchlight.plans.market.relistings import DESCRIPTION_FIELDS
from porchlight.sinks.snapshot import SnapshotTable
from porchlight.sources.tables import LISTING_HISTORY
from tests.support import plain_pages
from tests.support.builders import make_dataframe, make_history_row
from tests.support.compare import (
    assert_rows,
    collect_rows,
    run_duckdb_query,
    read_table_rows,
)
from tests.support.plain_history import group_by_listing, group_rows, latest_rows


def test_refreshed_summary_includes_history_and_loaded_pages(spark, feed):
    rows = read_table_rows(feed, "listing_history") + plain_pages.load_rows(feed)
    rows = [row for row in rows if row["ml_num"] and row["last_price"] >= 1]
    expected = []
    for group in group_rows(
        rows, lambda row: (row["ingest_date"], row["county"])
    ).values():
        prices = [
            min(row["last_price"] for row in listing_rows)
            for listing_rows in group_by_listing(group).values()
        ]
        price_stats = {
            "min_price": min(prices),
            "median_price": float(median(prices)),
            "max_price": max(prices),
        }
        expected.append({**group[0], "n_listings": len(prices), **price_stats})
    assert_rows(queries.market_summary_refresh(spark, feed), expected)


def test_refresh_recomputes_only_loaded_dates(spark, tmp_path):
    summary = SnapshotTable(spark, str(tmp_path))
    summaries.refresh_summary(
        summary,
        make_dataframe(
            spark,
            LISTING_HISTORY,
            [make_history_row("1", 0, 100), make_history_row("1", 1, 100)],
        ),
    )
    new_rows = [make_history_row("2", 1, 300), make_history_row("2", 2, 300)]
    all_rows = [make_history_row("1", 0, 999), make_history_row("1", 1, 100), *new_rows]
    for _ in range(2):
        summaries.refresh_summary(
            summary,
            make_dataframe(spark, LISTING_HISTORY, all_rows),
            make_dataframe(spark, LISTING_HISTORY, new_rows),
        )
        assert [row.median_price for row in sorted(summary.read().collect())] == [
            100,
            200,
            300,
        ]


def test_price_index_matches_full_least_squares_fit(spark, feed):
    observations = run_duckdb_query(
        """SELECT county, ml_num, date_trunc('week', ingest_date)::DATE AS week, ln(min(last_price)) AS y
           FROM listing_history
           WHERE ml_num <> '' AND original_lp > 0 AND last_price BETWEEN original_lp / 2 AND original_lp * 2
           GROUP BY ALL""",
        feed,
    )
    expected = []
    for county, rows in group_rows(observations, lambda row: row["county"]).items():
        weeks, listings = (
            np.array([row[name] for row in rows]) for name in ("week", "ml_num")
        )
        design = (
            np.hstack(
                [
                    weeks[:, None] == np.unique(weeks)[1:],
                    listings[:, None] == np.unique(listings),
                ]
            )
            * 1.0
        )
        pseudoinverse = np.linalg.pinv(design, rcond=1e-10)
        effects = [0, *pseudoinverse @ [row["y"] for row in rows]]
        identifiability = [1, *np.diag(pseudoinverse @ design)]
        for week, count, effect, weight in zip(
            *np.unique(weeks, return_counts=True), effects, identifiability
        ):
            index = 100 * math.exp(effect) if math.isclose(weight, 1) else None
            expected.append(
                {
                    "county": county,
                    "week_start": week,
                    "n_listings": int(count),
                    "price_index": index,
                }
            )
    assert_rows(queries.asking_price_index(spark, feed), expected)


def test_price_index_chains_weeks_and_is_null_for_disconnected_weeks(spark):
    prices = [
        ("a", 0, 400),
        ("a", 1, 200),
        ("b", 1, 600),
        ("b", 3, 300),
        ("c", 2, 300),
        ("c", 4, 300),
    ]
    history = make_dataframe(
        spark,
        LISTING_HISTORY,
        [
            make_history_row(ml_num, 7 * week, 1000 * price)
            for ml_num, week, price in prices
        ],
    )
    index = [
        row.price_index for row in sorted(price_index.weekly_index(history).collect())
    ]
    assert index == [100, pytest.approx(50), None, pytest.approx(25), None]


def test_approx_distinct_counts_are_within_tolerance(spark, feed):
    exact = run_duckdb_query(
        """SELECT coalesce(county, 'ALL') AS county, coalesce(period, 'ALL') AS period, count(*) AS n_rows,
                  2 - bit_count(grouping(county, period)) AS level, count(DISTINCT ml_num) AS n_listings
           FROM (SELECT *, strftime(ingest_date, '%Y-%m') AS period FROM listing_history WHERE ml_num <> '')
           GROUP BY ROLLUP (county, period)""",
        feed,
    )
    result = queries.approx_distinct_listings(spark, feed)
    assert_rows(result.drop("approx_listings"), exact)
    estimates = {
        (row.county, row.period): row.approx_listings for row in result.collect()
    }
    assert estimates == pytest.approx(
        {(row["county"], row["period"]): row["n_listings"] for row in exact}, 0.05, 2
    )


def test_sketch_size_and_error_are_bounded_at_high_cardinality(spark):
    history = spark.range(600_000).selectExpr(
        "string(id % 200000) AS ml_num",
        "date_add(DATE '2024-01-01', int(id % 7)) AS ingest_date",
        "'North' AS county",
    )
    daily_sketches = sketches.daily_sketches(history)
    assert all(
        len(row.listings) <= 2**sketches.SKETCH_BITS + 64
        for row in daily_sketches.collect()
    )
    assert sketches.distinct_listings(
        daily_sketches
    ).first().approx_listings == pytest.approx(200_000, rel=0.05)


def test_approx_quantiles_are_observed_prices_within_rank_tolerance(spark, feed):
    exact = run_duckdb_query(
        """SELECT county, town, date_trunc('month', ingest_date)::DATE AS month_start, list(price) AS prices
           FROM (SELECT county, upper(town) AS town, ml_num, ingest_date, min(last_price) AS price
                 FROM listing_history WHERE ml_num <> '' AND last_price >= 1 GROUP BY ALL)
           GROUP BY ALL""",
        feed,
    )
    prices_by_group = {
        tuple(row.values())[:3]: np.array(row["prices"]) for row in exact
    }
    for row in collect_rows(queries.approx_price_quantiles(spark, feed)):
        prices = prices_by_group.pop(tuple(row.values())[:3])
        assert row["n_prices"] == len(prices)
        for column, quantile in sketches.PRICE_BANDS.items():
            assert row[column] in prices
            assert (prices < row[column]).mean() <= quantile + 0.01
            assert (prices <= row[column]).mean() >= quantile - 0.01
    assert not prices_by_group


def test_near_duplicates_against_exact_jaccard_similarity(spark, sample_feed):
    shingles = {}
    for row in latest_rows(read_table_rows(sample_feed, "listing_history")):
        words = (
            " ".join(
                row[name]
                for name in DESCRIPTION_FIELDS
                if row[name] not in (None, "empty")
            )
            .lower()
            .split()
        )
        shingles[row["ml_num"]] = set(zip(words, words[1:], words[2:]))
    pairs = (
        (a, b, shingles[a], shingles[b]) for a, b in combinations(sorted(shingles), 2)
    )
    expected = {
        (a, b, len(x & y) / len(x | y))
        for a, b, x, y in pairs
        if x and len(x & y) / len(x | y) >= 0.7
    }
    actual = queries.near_duplicate_listings(spark, sample_feed).collect()
    assert set(actual) <= expected
    assert len(actual) == len(set(actual)) >= 0.97 * len(expected) > 0
