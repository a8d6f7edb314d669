"""Tests for writes and repairs by the history maintenance jobs. Results are compared with SQL elsewhere."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from porchlight.plans.history import anomalies, cleanup, quality
from porchlight.plans.history.shift_repair import SHIFTED_COLUMNS, repair_shifts
from porchlight.sinks.dated import ingest_append
from porchlight.sources.tables import LISTING_HISTORY
from tests.support.builders import make_dataframe, make_history_row, write_table
from tests.support.compare import (
    assert_rows,
    assert_tuples,
    collect_rows,
    read_table_rows,
)


def test_deduplication_accounts_for_every_row(spark, odd_feed, tmp_path):
    history = LISTING_HISTORY.load(spark, odd_feed)
    deduped = cleanup.write_deduplicated(
        history, f"{tmp_path}/kept", f"{tmp_path}/unnumbered"
    )
    missing_ml_num = spark.read.parquet(f"{tmp_path}/unnumbered")
    assert (
        deduped.unionByName(missing_ml_num).agg(F.sum("n_rows")).first()[0]
        == history.count()
    )
    assert (tmp_path / "kept" / "ingest_date=2024-01-01").is_dir()
    assert_rows(
        cleanup.deduplicate_daily(deduped.drop("n_rows")),
        [{**row, "n_rows": 1} for row in collect_rows(deduped)],
    )


def test_remove_exact_duplicates_rewrites_only_affected_partitions(spark, tmp_path):
    # Spark's hash skips nulls, so the last two rows are distinct but their hashes collide.
    unique_rows = [
        make_history_row("1", 0),
        make_history_row("1", 1),
        make_history_row("2", 1, misc="x", pets=None),
    ]
    unique_rows.append(make_history_row("2", 1, misc=None, pets="x"))
    ingest_append(
        make_dataframe(spark, LISTING_HISTORY, unique_rows + unique_rows[1:2] * 3),
        str(tmp_path),
    )
    unaffected_files = sorted(tmp_path.glob("ingest_date=2024-01-01/*.parquet"))
    for name in ("first", "second"):
        cleanup.remove_exact_duplicates(spark, str(tmp_path), name)
        assert_rows(
            LISTING_HISTORY.read(spark, str(tmp_path)),
            collect_rows(make_dataframe(spark, LISTING_HISTORY, unique_rows)),
        )
    assert unaffected_files and all(file.exists() for file in unaffected_files)


def test_invalid_rows_are_quarantined_with_violated_rules(spark, tmp_path):
    rows = [
        make_history_row("ok", 0),
        make_history_row("", 0, 0),
        make_history_row("odd", 0, zipcode="101", misc="Gasempty", pets="nan"),
    ]
    source_path = LISTING_HISTORY.path(write_table(tmp_path, LISTING_HISTORY, rows))
    quality.validate_table(spark, source_path, f"{tmp_path}/failing")
    quarantined = spark.read.parquet(f"{tmp_path}/failing").select(
        "ml_num", "broken_rules"
    )
    assert sorted(quarantined.collect()) == [
        ("", ["blank_number", "bad_price"]),
        ("odd", ["bad_zip", "glued", "null"]),
    ]


def test_validation_rejects_column_type_mismatch(spark, tmp_path):
    df = make_dataframe(spark, LISTING_HISTORY, [make_history_row("1", 0)]).withColumn(
        "last_price", lit("high")
    )
    df.write.parquet(f"{tmp_path}/table")
    with pytest.raises(ValueError, match="last_price"):
        quality.validate_table(spark, f"{tmp_path}/table", f"{tmp_path}/failing")


def test_repair_shifts_restores_shifted_rows_and_preserves_valid_rows(
    spark, sample_feed
):
    valid_rows = [
        row
        for row in read_table_rows(sample_feed, "listing_history")
        if (row["taxes"] or "").isdigit()
    ]
    valid_rows = [{**row, "ml_num": str(i)} for i, row in enumerate(valid_rows)]
    # Inject synthetic corruption: shift columns in 10% of the rows and blank only taxes in another 10%.
    input_rows, expected = [], []
    for i, row in enumerate(valid_rows):
        expected.append({**row, "taxes": "empty"} if i % 10 < 2 else row)
        shifted = dict(
            zip(
                SHIFTED_COLUMNS, [*(row[name] for name in SHIFTED_COLUMNS[1:]), "empty"]
            )
        )
        input_rows.append({**row, **shifted} if i % 10 == 0 else expected[-1])

    repaired = repair_shifts(make_dataframe(spark, LISTING_HISTORY, input_rows))
    history = repaired.drop("shift_evidence", "stored_values")
    assert_rows(history, expected)
    assert repaired.dropna(subset="stored_values").count() == len(valid_rows[::10])
    assert repair_shifts(history).dropna(subset="shift_evidence").count() == 0


def test_price_typo_corrections_come_from_same_listing(spark):
    prices = [0, 310_000, 1, 2_900_000, 290_000, 10**12]
    rows = [make_history_row("1", day, price) for day, price in enumerate(prices)]
    rows += [
        rows[2],
        make_history_row("", 0, 1),
        make_history_row("unpriced", 0, 5, original_lp=0),
    ]
    typos = anomalies.detect_price_typos(
        make_dataframe(spark, LISTING_HISTORY, rows)
    ).collect()
    assert [typo[3:] for typo in sorted(typos)] == [
        (0, "placeholder", 320_000),
        (1, "placeholder", 310_000),
        (2_900_000, "extra_digit", 290_000),
        (10**12, "placeholder", 290_000),
    ]


def test_detects_typos_in_either_price_column_and_multiple_per_date(spark):
    rows = [
        make_history_row("digit", 0, original_lp=3_200_000),
        make_history_row("one", 0, original_lp=1),
    ]
    rows += [
        make_history_row("two", 0),
        make_history_row("two", 1, 0),
        make_history_row("two", 1, 3_100_000),
    ]
    assert_tuples(
        anomalies.detect_price_typos(make_dataframe(spark, LISTING_HISTORY, rows)).drop(
            "ingest_date"
        ),
        ("digit", "original_lp", 3_200_000, "extra_digit", 320_000),
        ("one", "original_lp", 1, "placeholder", 300_000),
        ("two", "last_price", 0, "placeholder", 300_000),
        ("two", "last_price", 3_100_000, "extra_digit", 310_000),
    )


def test_age_resets_report_cumulative_days_on_market(spark):
    ages = {0: 40, 5: 45, 7: -1, 10: 0, 20: 10, 30: 2}
    rows = [
        make_history_row("1", day, days_on_mkt=age) for day, age in ages.items()
    ] * 2 + [make_history_row("2", 31, days_on_mkt=0)]
    resets = anomalies.detect_age_resets(
        make_dataframe(spark, LISTING_HISTORY, rows)
    ).collect()
    assert [reset[2:] for reset in sorted(resets)] == [(0, 45, 50), (2, 10, 70)]
