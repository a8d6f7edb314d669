"""Compare the shuffle size of jobs over full listing rows with a single baseline shuffle of the same rows."""

import gzip
import json
import random

import pytest

from porchlight.operators import date_slices
from porchlight.plans.history import changes, cleanup
from porchlight.plans.ingest.dump import DUMP_FIELD_MAP, import_dump
from porchlight.session import temporary_settings
from porchlight.sinks import dated
from porchlight.sinks.compaction import compact
from porchlight.sinks.dated import ingest_append
from porchlight.sinks.named_loads import NamedLoad
from porchlight.site import FIELD_NAMES, TEXT_NAMES
from porchlight.sources.tables import LISTING_HISTORY
from tests.support.builders import make_history_row, write_table
from tests.support.compare import assert_rows
from tests.support.costs import measured


@pytest.fixture(scope="module")
def sightings():
    """Return distinct history rows for 1,000 listings on each of three days."""
    rng = random.Random(0)
    text_values = ["Y", "N", "empty", "Gas", "Central Air", "Full Unfinished", "", None]
    return [
        make_history_row("", day)
        | {name: rng.choice(text_values) for name in TEXT_NAMES}
        | {"ml_num": str(ml_num)}
        for day in range(3)
        for ml_num in range(1000)
    ]


@pytest.fixture(scope="module")
def history(spark, sightings, tmp_path_factory):
    return LISTING_HISTORY.load(
        spark,
        write_table(tmp_path_factory.mktemp("history"), LISTING_HISTORY, sightings),
    )


@pytest.fixture(scope="module")
def plain_bytes(spark, history):
    with measured(spark) as metrics:
        history.repartition("ingest_date").write.format("noop").mode("append").save()
    return metrics["shuffled_bytes"]


def test_imports_gzipped_dump_without_uncompressed_copy(
    spark, sightings, plain_bytes, tmp_path, monkeypatch
):
    (tmp_path / "dump").mkdir()
    with gzip.open(tmp_path / "dump" / "rows.json.gz", "wt") as dump_file:
        for row in sightings:
            fields = {
                DUMP_FIELD_MAP[name]: str(row[name])
                for name in FIELD_NAMES
                if row[name] is not None
            }
            print(
                json.dumps(
                    {"partition_time": f"{row['ingest_date']} 00:00:00 UTC", **fields}
                ),
                file=dump_file,
            )
    monkeypatch.setattr(
        type(spark.range(0)),
        "checkpoint",
        lambda _: pytest.fail("rows were stored uncompressed"),
    )
    with measured(spark) as metrics:
        import_dump(spark, f"{tmp_path}/dump", f"{tmp_path}/table", f"{tmp_path}/aside")
    assert metrics["shuffled_bytes"] < 0.7 * plain_bytes
    assert_rows(LISTING_HISTORY.read(spark, f"{tmp_path}/table"), sightings)


def test_deduplication_shuffles_full_rows_once(
    spark, sightings, history, plain_bytes, tmp_path
):
    with measured(spark) as metrics:
        deduplicated_df = cleanup.write_deduplicated(
            history, f"{tmp_path}/kept", f"{tmp_path}/unnumbered"
        )
    assert metrics["shuffled_bytes"] < 0.7 * plain_bytes
    assert len(list(tmp_path.glob("kept/ingest_date=*/*.parquet"))) == 3
    assert_rows(deduplicated_df, [row | {"n_rows": 1} for row in sightings])


def test_deduplication_splits_large_partition_and_preaggregates_hot_key(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(date_slices, "_SLICE_ROWS", 1000)
    unique_rows = [make_history_row(str(ml_num), 0) for ml_num in range(50)]
    hot_key_rows = [make_history_row("hot", 0, price) for price in range(3000, 0, -1)]
    history = LISTING_HISTORY.load(
        spark, write_table(tmp_path, LISTING_HISTORY, unique_rows + hot_key_rows)
    )
    with measured(spark) as metrics:
        deduplicated_df = cleanup.write_deduplicated(
            history, f"{tmp_path}/kept", f"{tmp_path}/unnumbered"
        )
    assert metrics["shuffled"] < 500
    assert len(list(tmp_path.glob("kept/ingest_date=*/*.parquet"))) == 4
    assert_rows(
        deduplicated_df,
        [
            hot_key_rows[-1] | {"n_rows": 3000},
            *(row | {"n_rows": 1} for row in unique_rows),
        ],
    )


def test_field_changes_are_detected_on_packed_rows(
    spark, sightings, history, plain_bytes
):
    with measured(spark) as metrics:
        n_changes = changes.detect_field_changes(history).count()
    assert metrics["shuffled_bytes"] < 1.3 * plain_bytes
    pairs = zip(sightings, sightings[1000:])
    assert n_changes == sum(
        old[name] != new[name] for old, new in pairs for name in changes.TRACKED_FIELDS
    )


def test_exact_deduplication_shuffles_full_rows_once(
    spark, sightings, history, plain_bytes, tmp_path
):
    ingest_append(history.union(history.filter("ml_num = '7'")), str(tmp_path))
    with measured(spark) as metrics:
        cleanup.remove_exact_duplicates(spark, str(tmp_path), "cleanup")
    assert metrics["shuffled_bytes"] < 0.7 * plain_bytes
    assert len(list(tmp_path.glob("ingest_date=*/*.parquet"))) == 3
    assert_rows(LISTING_HISTORY.read(spark, str(tmp_path)), sightings)


def test_exact_deduplication_avoids_skew_from_heavily_duplicated_row(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(date_slices, "_SLICE_ROWS", 1000)
    rows = [make_history_row(str(ml_num), 0) for ml_num in range(50)]
    table_path = f"{tmp_path}/table"
    ingest_append(
        LISTING_HISTORY.load(
            spark, write_table(tmp_path, LISTING_HISTORY, rows + rows[:1] * 3000)
        ),
        table_path,
    )
    with measured(spark) as metrics:
        cleanup.remove_exact_duplicates(spark, table_path, "cleanup")
    assert metrics["shuffled"] < 500
    assert_rows(LISTING_HISTORY.read(spark, table_path), rows)


def test_compaction_shuffles_only_row_counts(spark, sightings, history, tmp_path):
    for _ in range(2):
        ingest_append(history, str(tmp_path))
    with measured(spark) as metrics:
        report = compact(spark, str(tmp_path)).collect()
    assert [(row.n_files_before, row.n_files_after) for row in report] == [(2, 1)] * 3
    assert metrics["written"] == 2 * len(sightings)
    assert metrics["shuffled"] < 50
    assert_rows(LISTING_HISTORY.read(spark, str(tmp_path)), sightings * 2)


def test_two_loads_and_rollback_shuffle_only_packed_input_rows(
    spark, sightings, history, plain_bytes, tmp_path
):
    with measured(spark) as metrics:
        for name in ("first", "rerun"):
            NamedLoad(spark, str(tmp_path), name).append(history)
        NamedLoad(spark, str(tmp_path), "rerun").withdraw()
    assert metrics["shuffled"] == metrics["written"] == 2 * len(sightings)
    assert metrics["shuffled_bytes"] < 1.3 * plain_bytes
    assert_rows(LISTING_HISTORY.read(spark, str(tmp_path)), sightings)


@pytest.fixture
def large_source(monkeypatch):
    """Lower the thresholds so the test data counts as a large source and half a day's rows fill a file."""
    monkeypatch.setattr(dated, "_SMALL_SOURCE_BYTES", 0, raising=False)
    monkeypatch.setattr(dated, "_FILE_ROWS", 500, raising=False)


def test_large_source_loads_shuffle_only_per_date_counts(
    spark, sightings, history, tmp_path, large_source
):
    with measured(spark) as metrics:
        for name in ("first", "rerun"):
            NamedLoad(spark, str(tmp_path), name).append(history)
        NamedLoad(spark, str(tmp_path), "rerun").withdraw()
    assert metrics["written"] == 2 * len(sightings)
    assert metrics["shuffled"] < 50
    assert len(list(tmp_path.glob("ingest_date=*/*.parquet"))) == 3
    assert_rows(LISTING_HISTORY.read(spark, str(tmp_path)), sightings)


def test_load_repartitions_source_not_clustered_by_date(
    spark, sightings, history, tmp_path, large_source
):
    history.repartition(8).write.parquet(f"{tmp_path}/source")
    with temporary_settings(spark, {"spark.sql.files.minPartitionNum": "8"}):
        NamedLoad(spark, f"{tmp_path}/table", "first").append(
            LISTING_HISTORY.read(spark, f"{tmp_path}/source")
        )
    assert len(list(tmp_path.glob("table/ingest_date=*/*.parquet"))) == 3
    assert_rows(LISTING_HISTORY.read(spark, f"{tmp_path}/table"), sightings)


def test_load_computes_joined_rows_once(
    spark, sightings, history, tmp_path, large_source
):
    with measured(spark) as metrics:
        NamedLoad(spark, str(tmp_path), "first").append(
            history.crossJoin(spark.sql("VALUES (1), (2)"))
        )
    assert (metrics["read"], metrics["written"]) == (len(sightings), 2 * len(sightings))
