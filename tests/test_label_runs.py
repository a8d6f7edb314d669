"""Tests for label table schema evolution: later runs add columns and preserve existing data."""

from pathlib import Path

import pytest

from porchlight.plans.listings import queries
from porchlight.plans.listings.label_runs import LabelTable
from porchlight.sinks.commits import CommitLog
from tests.support import plain_pages
from tests.support.builders import FIRST_DAY
from tests.support.compare import assert_rows, assert_tuples


def entries(spark, page_id, *headers):
    rows = [
        (FIRST_DAY, page_id, listing_idx, header)
        for listing_idx, header in enumerate(headers)
    ]
    schema = (
        "fetch_date date, page_id bigint, listing_idx int, header map<string, string>"
    )
    return spark.createDataFrame(rows, schema).coalesce(1)


def test_schema_evolution_across_two_runs(spark, feed):
    records = [
        (
            entry.key,
            1 + (entry.page.date >= queries.SECOND_RUN_DATE),
            dict.__or__(*entry.header_maps(entry.offset)),
        )
        for entry in plain_pages.entries(feed)
        if entry.page.loadable
    ]
    first_run_by_label = {
        label: run_no
        for _, run_no, header in sorted(records, key=lambda row: -row[1])
        for label in header
    }
    expected = [
        {
            **key,
            "label": label,
            "value": header.get(label),
            "run_no": run_no,
            "added_in_run": added_in_run,
        }
        for key, run_no, header in records
        for label, added_in_run in first_run_by_label.items()
    ]
    assert_rows(queries.label_table_evolution(spark, feed), expected)


def test_append_adds_columns_without_rewriting_existing_files(spark, tmp_path):
    path = str(tmp_path / "labels")
    LabelTable(spark, path).append(entries(spark, 1, {"Pool": "$1,'"}))
    columns = LabelTable(spark, path).read().columns
    files = {f: f.read_bytes() for f in Path(path).glob("*=*/*")}
    LabelTable(spark, path).append(entries(spark, 2))
    edge_case_labels = ["pool", "Pool ", "Po.ol`", "", "A"]
    LabelTable(spark, path).append(
        entries(spark, 3, {label: f"<{label}>" for label in edge_case_labels})
    )

    table = LabelTable(spark, path)
    assert table.read().columns[:5] == columns and len(set(table.read().columns)) == 10
    assert all(file.read_bytes() == content for file, content in files.items())
    assert_tuples(
        table.cells(),
        *[(1, 0, "Pool", "$1,'", 1, 1), (3, 0, "Pool", None, 2, 1)],
        *[(1, 0, label, None, 1, 2) for label in edge_case_labels],
        *[(3, 0, label, f"<{label}>", 2, 2) for label in edge_case_labels],
    )


def test_interrupted_run_adds_no_rows_or_columns_and_retry_is_idempotent(
    spark, tmp_path, monkeypatch
):
    def fail_commit(*_):
        raise InterruptedError

    table = LabelTable(spark, str(tmp_path / "labels"))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(CommitLog, "_commit", fail_commit)
        table.append(entries(spark, 1, {"Dock": "yes"}), "monday")
    table.append(entries(spark, 2, {"Pool": "no"}), "tuesday")
    assert_tuples(table.cells(), (2, 0, "Pool", "no", 2, 2))
    for _ in range(2):
        table.append(entries(spark, 1, {"Dock": "yes"}), "monday")
    assert_tuples(
        table.cells().dropna(), (1, 0, "Dock", "yes", 1, 1), (2, 0, "Pool", "no", 2, 2)
    )
