"""Test loads and compactions with failures at each step and concurrent writers. The dump records are synthetic."""

import json
from contextlib import contextmanager, suppress
from datetime import date
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql.functions import explode, expr, lit, split

from porchlight import storage
from porchlight.plans.ingest.dump import import_dump
from porchlight.plans.ingest.load import load_pages_atomically
from porchlight.sinks import compaction
from porchlight.sinks.commits import CommitLog
from porchlight.sinks.dated import ingest_append, ingest_overwrite
from porchlight.sinks.folders import read_committed_rows
from porchlight.sinks.named_loads import NamedLoad
from porchlight.sources.tables import LISTING_HISTORY, REPORT_PAGES
from tests.support import plain_pages
from tests.support.compare import assert_rows


@pytest.fixture
def table(tmp_path):
    return str(tmp_path / "a table")


@pytest.fixture
def rows(spark):
    """Build a DataFrame from space-separated values like ``a2``, where the digit is the day of ``ingest_date``."""

    def make_df(values: str):
        values_df = spark.range(1, numPartitions=1).select(
            explode(split(lit(values), " ")).alias("value")
        )
        return values_df.withColumn(
            "ingest_date", expr("make_date(2024, 1, int(right(value, 1)))")
        )

    return make_df


@pytest.fixture
def seen(spark, table):
    return lambda: " ".join(
        sorted(
            row.value
            for row in read_committed_rows(spark, table, "value string").collect()
        )
    )


@pytest.fixture
def stopped_at(monkeypatch):
    @contextmanager
    def interrupt_at(step: str):
        def interrupt(*_):
            raise InterruptedError

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(CommitLog, step, interrupt)
            yield

    return interrupt_at


@pytest.fixture
def one_move_at_a_time(monkeypatch, seen):
    """Retry a job, allowing one file move per attempt, and return the snapshots readers see between attempts."""

    def run_with_retries(job):
        original_move, snapshots = storage._move_one, []

        def fail_after_first_move(*args):
            if next(move_counter):
                raise InterruptedError
            original_move(*args)

        with monkeypatch.context() as patch:
            patch.setattr(storage, "_move_one", fail_after_first_move)
            while len(snapshots) < 20:
                move_counter = count()
                with suppress(InterruptedError):
                    job()
                    break
                snapshots.append(seen())
        return snapshots

    return run_with_retries


def test_load_is_atomic_when_interrupted_after_any_move(
    spark, table, rows, seen, one_move_at_a_time
):
    ingest_append(rows("a1"), table)
    original_mtimes = {
        file: file.stat().st_mtime_ns for file in Path(table).glob("*=*/*.parquet")
    }
    snapshots = one_move_at_a_time(
        lambda: NamedLoad(spark, table, "may/1").append(rows("b1 b1 b2 b3"))
    )
    assert snapshots == ["a1"] * 3 + ["a1 b1 b1 b2 b3"]
    NamedLoad(spark, table, "may/1").append(rows("b1 b1 b2 b3"))
    assert seen() == "a1 b1 b1 b2 b3"
    assert spark.read.parquet(table).count() == 5
    assert all(
        file.stat().st_mtime_ns == mtime for file, mtime in original_mtimes.items()
    )


def test_uncommitted_load_is_invisible_and_does_not_block_writers(
    spark, table, rows, seen, stopped_at
):
    with stopped_at("_commit"):
        NamedLoad(spark, table, "a").append(rows("a1 a2"))
    for name in "bc":
        NamedLoad(spark, table, name).append(rows(f"{name}1"))
    assert compaction.compact(spark, table).first() == (date(2024, 1, 1), 2, 1)
    assert seen() == "b1 c1"
    assert NamedLoad(spark, table, "a").resume()
    assert seen() == "a1 a2 b1 c1"


def test_interrupted_load_is_rewritten_after_partition_overwrite(
    spark, table, rows, seen, stopped_at
):
    with stopped_at("_commit"):
        NamedLoad(spark, table, "a").append(rows("a1 a2"))
    ingest_overwrite(rows("b1"), table)
    NamedLoad(spark, table, "a").append(rows("a1 a2"))
    assert seen() == "a1 a2 b1"


def test_failed_write_commits_nothing_and_empty_write_succeeds(
    spark, table, rows, seen
):
    with pytest.raises(Exception, match="disk full"):
        NamedLoad(spark, table, "a").append(
            rows("a1 a2").filter("assert_true(value = 'a1', 'disk full') IS NULL")
        )
    NamedLoad(spark, table, "b").append(rows("b1").limit(0))
    assert [NamedLoad(spark, table, name).is_finished() for name in "ab"] == [
        False,
        True,
    ]
    assert seen() == ""


def test_reader_retries_file_listing_after_concurrent_commit(spark, table, rows):
    ingest_append(rows("a1"), table)
    read_attempts = []

    def list_files():
        read_attempts.append(spark.read.parquet(table))
        NamedLoad(spark, table, "b").append(rows("b1 b2"))
        return read_attempts[-1]

    assert (CommitLog(spark, table).read(list_files).count(), len(read_attempts)) == (
        3,
        2,
    )


def test_interrupted_compaction_exposes_each_row_exactly_once(
    spark, table, rows, stopped_at, one_move_at_a_time
):
    for values in ("a1 a2", "b1 b2"):
        ingest_append(rows(values), table)
    with stopped_at("finish"):
        compaction.compact(spark, table)
    assert (
        one_move_at_a_time(lambda: compaction.compact(spark, table))
        == ["a1 a2 b1 b2"] * 7
    )
    assert len(list(Path(table).glob("*=*/*.parquet"))) == 2


@pytest.mark.parametrize("step", ["_publish", "_commit", "_close"])
def test_partition_overwritten_during_compaction_keeps_only_new_rows(
    spark, table, rows, seen, stopped_at, step
):
    for values in ("a1 a1 a2", "b1 b2"):
        ingest_append(rows(values), table)
    with stopped_at(step):
        compaction.compact(spark, table)
    ingest_overwrite(rows("c1 d1 e1"), table)
    assert seen() == "a2 b2 c1 d1 e1"
    assert {
        row.n_files_after
        for row in compaction.compact(spark, table, dates_per_step=1).collect()
    } == {1}
    assert seen() == "a2 b2 c1 d1 e1"
    assert CommitLog(spark, table).open_changes() == []


def test_interrupted_dump_import_is_invisible_and_resumes_without_duplicates(
    spark, table, tmp_path, stopped_at
):
    numeric_fields = dict.fromkeys(["last_price", "original_lp", "days_on_mkt"], "1")
    lines = [
        json.dumps({"partition_time": f"2024-01-0{day} 00:00:00 UTC", **numeric_fields})
        for day in (1, 2, 3)
    ]
    (tmp_path / "dump").mkdir()
    (tmp_path / "dump" / "rows.json").write_text("\n".join([*lines, "cut off"]))

    def run_import():
        import_dump(spark, f"{tmp_path}/dump", table, f"{tmp_path}/aside")
        return (
            LISTING_HISTORY.read(spark, table).count(),
            spark.read.parquet(f"{tmp_path}/aside").count(),
        )

    with stopped_at("_close"):
        run_import()
    NamedLoad(spark, table, "other").append(
        spark.createDataFrame([], LISTING_HISTORY.schema)
    )
    with stopped_at("_commit"):
        run_import()
    assert (
        spark.read.parquet(table).count(),
        LISTING_HISTORY.read(spark, table).count(),
    ) == (3, 0)
    assert run_import() == run_import() == (3, 1)
    (tmp_path / "dump" / "rows.json").write_text(lines[0])
    assert run_import() == (4, 1)


def test_page_load_is_idempotent_for_valid_and_quarantined_rows(
    spark, odd_feed, table, tmp_path
):
    for _ in range(2):
        load_pages_atomically(
            REPORT_PAGES.load(spark, odd_feed), table, f"{tmp_path}/aside", "monday"
        )
    assert_rows(LISTING_HISTORY.read(spark, table), plain_pages.load_rows(odd_feed))
    assert spark.read.parquet(f"{tmp_path}/aside").count() == sum(
        not p.loadable for p in plain_pages.pages(odd_feed)
    )


def test_partition_overwrite_is_atomic_when_interrupted_after_any_move(
    spark, table, rows, seen, one_move_at_a_time
):
    ingest_append(rows("a1 a2 a3"), table)
    snapshots = one_move_at_a_time(
        lambda: NamedLoad(spark, table, "b").replace_dates(rows("b1 b2 b4"))
    )
    assert list(dict.fromkeys(snapshots)) == ["a1 a2 a3", "a3 b1 b2 b4"]
    NamedLoad(spark, table, "b").replace_dates(rows("c1"))
    NamedLoad(spark, table, "empty").replace_dates(rows("c1").limit(0))
    assert seen() == "a3 b1 b2 b4"
    assert spark.read.parquet(table).count() == 4


def test_retried_overwrite_replaces_rows_loaded_since_interruption(
    spark, table, rows, seen, stopped_at
):
    with stopped_at("_commit"):
        NamedLoad(spark, table, "a").replace_dates(rows("a1"))
    NamedLoad(spark, table, "b").replace_dates(rows("b1 b2"))
    NamedLoad(spark, table, "a").replace_dates(rows("a1"))
    assert seen() == "a1 b2"


@pytest.mark.parametrize("step, meanwhile", [("_commit", "a1 b1"), ("_close", "c1")])
def test_compaction_does_not_affect_interrupted_overwrite(
    spark, table, rows, seen, stopped_at, step, meanwhile
):
    for values in ("a1", "b1"):
        ingest_append(rows(values), table)
    with stopped_at(step):
        NamedLoad(spark, table, "c").replace_dates(rows("c1"))
    compaction.compact(spark, table)
    assert seen() == meanwhile
    assert NamedLoad(spark, table, "c").resume()
    assert seen() == "c1"


def test_only_one_conflicting_transaction_commits(
    spark, table, rows, seen, monkeypatch
):
    for name in "ab":
        NamedLoad(spark, table, name).append(rows(f"{name}1"))
    original_commit = CommitLog._commit

    def commit_after_conflicting_writes(commit_log, transaction):
        monkeypatch.undo()
        with pytest.raises(RuntimeError, match="met another change"):
            NamedLoad(spark, table, "c").replace_dates(rows("c1"))
        with pytest.raises(RuntimeError, match="met another change"):
            NamedLoad(spark, table, "a").withdraw()
        original_commit(commit_log, transaction)

    monkeypatch.setattr(CommitLog, "_commit", commit_after_conflicting_writes)
    assert compaction.compact(spark, table).first().n_files_after == 1
    assert seen() == "a1 b1"
    NamedLoad(spark, table, "c").replace_dates(rows("c1"))
    assert seen() == "c1"


def test_compacted_rows_can_be_overwritten_but_not_rolled_back(
    spark, table, rows, seen, stopped_at
):
    for name in "ab":
        NamedLoad(spark, table, name).append(rows(f"{name}1"))
    with stopped_at("_close"):
        compaction.compact(spark, table)
    with pytest.raises(ValueError, match="no longer be told apart"):
        NamedLoad(spark, table, "a").withdraw()
    NamedLoad(spark, table, "c").replace_dates(rows("c1"))
    with pytest.raises(ValueError, match="replaced earlier rows"):
        NamedLoad(spark, table, "c").withdraw()
    assert seen() == "c1"
    compaction.finish_swaps(spark, table)
    assert spark.read.parquet(table).count() == 1


@pytest.mark.parametrize("columns", [["value", "ingest_date"], ["value"]])
def test_rollback_is_atomic_and_permanent(
    spark, table, rows, seen, one_move_at_a_time, columns
):
    bad_load = NamedLoad(spark, table, "b")
    NamedLoad(spark, table, "a").append(rows("a1 a2").select(columns))
    bad_load.append(rows("a1 b2 b3").select(columns))
    assert set(one_move_at_a_time(bad_load.withdraw)) == {"a1 a2"}
    bad_load.withdraw()
    bad_load.append(rows("a1 b2 b3").select(columns))
    assert seen() == "a1 a2"
    assert spark.read.parquet(table).count() == 2


def test_commit_history_records_state_of_each_attempt(
    spark, table, rows, seen, stopped_at
):
    commit_log = CommitLog(spark, table)
    assert commit_log.history().isEmpty()
    for name, step in [("a", "_commit"), ("b", "_commit"), ("c", "_close")]:
        with stopped_at(step):
            NamedLoad(spark, table, name).append(rows(f"{name}1"))
    first_load = NamedLoad(spark, table, "a")
    first_load.withdraw()
    first_load.append(rows("a2 a3"))
    first_load.withdraw()
    assert seen() == "c1"
    assert sorted(commit_log.history().drop("opened_at", "folders").collect()) == [
        ("load a", "abandoned", False, 1, 0),
        ("load a", "committed", False, 2, 0),
        ("load b", "pending", True, 1, 0),
        ("load c", "committed", True, 1, 0),
        ("withdrawal of load a", "committed", False, 0, 2),
    ]


def test_rewrite_can_empty_partition_and_preserves_concurrent_appends(
    spark, table, rows, seen
):
    ingest_append(rows("a1 b1 a2 a3"), table)

    def filter_with_concurrent_append(existing_df):
        NamedLoad(spark, table, "late").append(rows("a1"))
        return existing_df.filter("value NOT LIKE 'a%'")

    for _ in range(2):
        NamedLoad(spark, table, "purge").rewrite_dates(
            [date(2024, 1, day) for day in (1, 2, 9)], filter_with_concurrent_append
        )
        assert seen() == "a1 a3 b1"
