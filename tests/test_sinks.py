"""Test versioned and compacted tables, including recovery from interrupted writes."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from porchlight.sinks import compaction, dated
from porchlight.sinks.batches import UpsertTable
from porchlight.sinks.commits import CommitLog
from porchlight.sinks.dated import ingest_append, ingest_append_once
from porchlight.sinks.snapshot import SnapshotTable
from tests.support.compare import assert_tuples


@pytest.fixture
def table(tmp_path):
    return str(tmp_path / "table")


def make_dated_df(spark, *days: int):
    return spark.createDataFrame(
        [(str(day), date(2024, 1, day)) for day in days],
        "value string, ingest_date date",
    )


def stored_values(spark, table_path) -> list[str]:
    return sorted(row.value for row in spark.read.parquet(table_path).collect())


def stop(*_):
    raise InterruptedError


def test_reads_latest_snapshot_after_older_markers_expire(spark, table):
    snapshot = SnapshotTable(spark, table)
    for n_rows in (1, 2, 3):
        snapshot.replace(spark.range(n_rows))
    for marker in sorted(Path(table, "_published").glob("v*"))[:2]:
        marker.unlink()
    snapshot.replace(spark.range(4))
    assert snapshot.read().count() == 4


def test_compacted_upsert_table_preserves_rows_and_skips_old_batches(spark, table):
    upsert_table = UpsertTable(spark, table, "id bigint, value int", "id")
    for batch_id in range(4):
        if batch_id == 3:
            upsert_table.fold()
        upsert_table.write(
            spark.range(batch_id, 4).withColumn("value", lit(batch_id)), batch_id
        )
    for file in Path(table).glob("batch_id=[01]/*.parquet"):
        file.write_text("made unreadable, to show that it is not read")
    assert_tuples(upsert_table.read(), (0, 0), (1, 1), (2, 2), (3, 3))


def test_retrying_interrupted_append_is_idempotent(spark, table, tmp_path, monkeypatch):
    ingest_append(make_dated_df(spark, 1), table)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(dated, "publish_staged", stop)
        ingest_append_once(make_dated_df(spark, 1, 2), table, f"{tmp_path}/receipt")
    assert stored_values(spark, table) == ["1"]
    for _ in range(2):
        ingest_append_once(make_dated_df(spark, 1, 2), table, f"{tmp_path}/receipt")
    assert stored_values(spark, table) == ["1", "1", "2"]


def test_compaction_merges_only_fragmented_partitions_in_range_and_preserves_columns(
    spark, table
):
    ingest_append(make_dated_df(spark, 1, 2, 3), table)
    ingest_append(make_dated_df(spark, 1, 3).withColumn("page_id", lit(7)), table)
    untouched_files = set(Path(table).glob("ingest_date=2024-01-0[23]/*"))
    report = compaction.compact(spark, table, last_date=date(2024, 1, 2))
    assert_tuples(report, (date(2024, 1, 1), 2, 1), (date(2024, 1, 2), 1, 1))
    assert set(Path(table).glob("ingest_date=2024-01-0[23]/*")) == untouched_files
    assert_tuples(
        spark.read.parquet(f"{table}/ingest_date=2024-01-01"), ("1", None), ("1", 7)
    )
    assert len(list(Path(table).glob("_replaced/*/*/*.parquet"))) == 2


def test_interrupted_compaction_resumes_after_new_load(spark, table, monkeypatch):
    for _ in range(2):
        ingest_append(make_dated_df(spark, 1, 2), table)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(CommitLog, "_commit", stop)
        compaction.compact(spark, table)
    ingest_append(make_dated_df(spark, 2), table)
    assert_tuples(
        compaction.compact(spark, table),
        (date(2024, 1, 1), 1, 1),
        (date(2024, 1, 2), 2, 1),
    )
    assert stored_values(spark, table) == ["1", "1", "2", "2", "2"]


def test_compaction_keeps_original_files_on_row_count_mismatch(
    spark, table, monkeypatch
):
    for _ in range(2):
        ingest_append(make_dated_df(spark, 1), table)
    counts = iter([{(date(2024, 1, 1), 2)}, {(date(2024, 1, 1), 1)}])
    monkeypatch.setattr(compaction, "_row_counts", lambda _: next(counts))
    with pytest.raises(RuntimeError, match="2024-01-01"):
        compaction.compact(spark, table)
    assert len(list(Path(table).glob("ingest_date=*/*.parquet"))) == 2
