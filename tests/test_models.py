"""Evaluate models on held-out listings."""

import math
from statistics import median

import numpy as np
import pytest

from porchlight.plans.models import price_cuts, segments, training, valuation
from porchlight.sources.tables import LISTING_HISTORY
from tests.support.builders import make_dataframe, make_history_row
from tests.support.compare import assert_rows, collect_rows, read_table_rows
from tests.support.plain_history import group_by_listing, latest_rows
from tests.support.plain_pages import integer


def read_model_listings(data_dir):
    rows = read_table_rows(data_dir, "listing_history")
    last_date = max(row["ingest_date"] for row in rows)
    return [
        {
            **row,
            "held_out": (last_date - row["first_seen"]).days < 28,
            "sqft": max(integer(row["approx_unit_sqtf"]) or 0, 0) or None,
        }
        for row in latest_rows(rows)
    ]


def median_error(pairs):
    return median(abs(predicted / actual - 1) for predicted, actual in pairs)


def test_price_model_beats_median_baseline_and_can_be_reloaded(
    spark, sample_feed, tmp_path
):
    listings = read_model_listings(sample_feed)
    held_out = [row for row in listings if row["held_out"]]
    result = valuation.train_price_model(
        LISTING_HISTORY.load(spark, sample_feed), str(tmp_path)
    )
    assert_rows(result.drop("predicted_price"), held_out)

    median_price = median(row["original_lp"] for row in listings if not row["held_out"])
    baseline_error = median_error(
        (median_price, row["original_lp"]) for row in held_out
    )
    error = median_error(
        (row.predicted_price, row.original_lp) for row in result.collect()
    )
    assert error <= 0.5 * baseline_error
    report = spark.read.json(f"{tmp_path}/report").first()
    assert (report.median_error, report.baseline_median_error) == pytest.approx(
        (error, baseline_error), rel=0.05
    )

    rescored_df = valuation.predict_prices(
        make_dataframe(spark, LISTING_HISTORY, held_out), training.load(str(tmp_path))
    )
    assert_rows(rescored_df.select(result.columns), collect_rows(result))


def test_held_out_listings_do_not_leak_into_price_model(spark, tmp_path):
    train_rows = [
        make_history_row(
            str(n), 0, original_lp=1000 * (100 + n), approx_unit_sqtf=str(500 + 9 * n)
        )
        for n in range(40)
    ]
    outlier = make_history_row(
        "strange",
        99,
        original_lp=1,
        approx_unit_sqtf="9" * 18,
        town="Unseen",
        style=None,
    )
    predictions = [
        {
            row.ml_num: row.predicted_price
            for row in valuation.train_price_model(
                history_df, f"{tmp_path}/{n}"
            ).collect()
        }
        for n, extra_rows in enumerate([[], [outlier]])
        for history_df in [
            make_dataframe(
                spark,
                LISTING_HISTORY,
                [*train_rows, make_history_row("new", 99), *extra_rows],
            )
        ]
    ]
    assert predictions[1]["new"] == pytest.approx(predictions[0]["new"])
    assert 0 < predictions[1]["strange"] < math.inf


def test_floor_area_imputation_beats_median_baseline(spark, sample_feed):
    listings = read_model_listings(sample_feed)
    for row in listings:
        row["role"] = (
            "missing"
            if row["sqft"] is None
            else "held_out" if row["held_out"] else "train"
        )
    result = valuation.impute_floor_areas(LISTING_HISTORY.load(spark, sample_feed))
    assert_rows(result.drop("predicted_sqft"), listings)

    rows = result.collect()
    assert all(0 < row.predicted_sqft < math.inf for row in rows)
    median_sqft = median(row.sqft for row in rows if row.role == "train")
    held_out = [row for row in rows if row.role == "held_out"]
    error = median_error((row.predicted_sqft, row.sqft) for row in held_out)
    assert error <= 0.5 * median_error((median_sqft, row.sqft) for row in held_out)


def test_price_cut_model_ranks_cut_listings_higher(spark, sample_feed, tmp_path):
    history = read_table_rows(sample_feed, "listing_history")
    last_date = max(row["ingest_date"] for row in history)
    expected = []
    for ml_num, observations in group_by_listing(
        [row for row in history if row["last_price"] >= 1]
    ).items():
        (first_date, first_price), *later_prices = sorted(
            (row["ingest_date"], row["last_price"]) for row in observations
        )
        if 28 <= (last_date - first_date).days <= 55:
            was_cut = any(
                price < first_price and (day - first_date).days <= 28
                for day, price in later_prices
            )
            expected.append({"ml_num": ml_num, "was_cut": was_cut})
    result = price_cuts.train_cut_model(
        LISTING_HISTORY.load(spark, sample_feed), str(tmp_path)
    )
    assert_rows(result.drop("cut_probability"), expected)

    rows = result.collect()
    assert all(0 <= row.cut_probability <= 1 for row in rows)
    pos_scores, neg_scores = (
        np.array([row.cut_probability for row in rows if row.was_cut == label])
        for label in (True, False)
    )
    roc_auc = (pos_scores[:, None] > neg_scores).mean()
    assert roc_auc >= 0.7
    assert spark.read.json(f"{tmp_path}/report").first().roc_area == pytest.approx(
        roc_auc, abs=0.002
    )


@pytest.mark.parametrize("n_older", [0, 1, 5])
def test_models_handle_empty_or_constant_training_data(spark, tmp_path, n_older):
    base_rows = [
        *(make_history_row(str(n), 0) for n in range(n_older)),
        make_history_row("", 99),
    ]
    valuation_df, price_cut_df = (
        make_dataframe(
            spark, LISTING_HISTORY, [*base_rows, make_history_row("new", day)]
        )
        for day in (90, 60)
    )
    [price_row] = valuation.train_price_model(
        valuation_df, f"{tmp_path}/price"
    ).collect()
    [area_row] = (
        valuation.impute_floor_areas(valuation_df).filter("role = 'held_out'").collect()
    )
    [cut_row] = price_cuts.train_cut_model(price_cut_df, f"{tmp_path}/cuts").collect()
    predictions = [
        price_row.predicted_price,
        area_row.predicted_sqft,
        cut_row.cut_probability,
    ]
    assert predictions == (
        pytest.approx([320_000, 1500, 0], abs=0.01) if n_older else [None] * 3
    )


def test_segments_are_compact_and_stable(spark, sample_feed):
    valid_rows = [
        row
        for row in read_model_listings(sample_feed)
        if row["sqft"] and integer(row["bedrooms"]) is not None
    ]
    segmented_df = segments.segment_listings(LISTING_HISTORY.load(spark, sample_feed))
    segment_by_listing = {row.ml_num: row.segment for row in segmented_df.collect()}
    labels = np.array([segment_by_listing.pop(row["ml_num"]) for row in valid_rows])
    assert not segment_by_listing

    points = np.array(
        [
            [math.log(row["original_lp"]), math.log(row["sqft"]), int(row["bedrooms"])]
            for row in valid_rows
        ]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    distances = np.stack(
        [
            ((points - points[labels == n].mean(axis=0)) ** 2).sum(axis=1)
            for n in range(6)
        ],
        axis=1,
    )
    assert (distances.argmin(axis=1) == labels).mean() >= 0.99
    assert distances[np.arange(len(labels)), labels].sum() <= 0.25 * (points**2).sum()
    centroids = sorted(segments.segment_centres(segmented_df).collect())
    assert [row.n_listings for row in centroids] == list(np.bincount(labels))


def test_identical_listings_share_one_segment(spark):
    history_df = make_dataframe(
        spark, LISTING_HISTORY, [make_history_row(str(n), 0) for n in range(3)]
    )
    assert [row.segment for row in segments.segment_listings(history_df).collect()] == [
        0,
        0,
        0,
    ]
