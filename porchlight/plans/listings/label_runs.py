"""Append-only label table with schema evolution: each new label adds a column, and stored rows never change."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, inline, lit, posexplode

from porchlight.functions.arrays import typed_literal
from porchlight.operators.columns import as_array
from porchlight.plans.listings.label_table import (
    column_name,
    distinct_labels,
    label_columns,
)
from porchlight.sinks.folders import read_committed_rows
from porchlight.sinks.named_loads import NamedLoad
from porchlight.sinks.snapshot import SnapshotTable

_FIXED_COLUMNS = "ingest_date date, page_id bigint, listing_idx int, run_no int"
_RUNS_SCHEMA = "array<struct<run_no: int, name: string, columns: map<string, string>>>"


class LabelTable:
    """A date-partitioned, single-writer table with one row per entry and a string column per header label.

    A run writes only the columns for its own labels, and columns missing from a file read as null. Each run's
    label-to-column mapping is stored in ``_labels``. A run's labels become visible when its rows are committed.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._runs = SnapshotTable(spark, f"{path}/_labels")

    def append(self, entries: DataFrame, run_name: str | None = None) -> None:
        """Append ``labelled_entries`` output as the next run. Empty input is a no-op; named runs are idempotent."""
        run_name = run_name or uuid.uuid4().hex
        load = NamedLoad(self._spark, self._path, run_name)
        if load.resume() or entries.isEmpty():
            return
        labels = distinct_labels(entries)
        previous_runs = self._read_runs().filter(col("name") != run_name)
        run_no = (previous_runs.agg(F.max("run_no")).first()[0] or 0) + 1
        run = {
            "run_no": run_no,
            "name": run_name,
            "columns": {label: column_name(label) for label in labels},
        }
        self._runs.replace(previous_runs.union(self._as_rows([run])).coalesce(1))

        fixed_cols = [
            col("fetch_date").alias("ingest_date"),
            "page_id",
            "listing_idx",
            lit(run_no).alias("run_no"),
        ]
        load.append(entries.select(*fixed_cols, *label_columns(labels)))

    def labels(self) -> DataFrame:
        """Return each ``label`` with its ``column`` and its first run, ``added_in_run``, in table column order."""
        runs = self._read_runs()
        run_names = [name for (name,) in runs.select("name").collect()]
        unfinished = [
            name
            for name in run_names
            if not NamedLoad(self._spark, self._path, name).is_finished()
        ]
        return (
            runs.filter(~col("name").isin(unfinished))
            .select("run_no", explode("columns").alias("label", "column"))
            .groupBy("label", "column")
            .agg(F.min("run_no").alias("added_in_run"))
            .orderBy("added_in_run", "label")
        )

    def read(self) -> DataFrame:
        """Read the entries of all runs using the merged schema."""
        return self._read(self.labels().collect())

    def cells(self) -> DataFrame:
        """Unpivot to one row per entry and label, with a null ``value`` where the entry lacks the label."""
        labels = self.labels().collect()
        metadata = typed_literal(
            [label.asDict() for label in labels],
            "array<struct<label: string, added_in_run: int>>",
        )
        values = as_array([label.column for label in labels]).cast("array<string>")
        entries = self._read(labels)
        cells = entries.select(
            "page_id",
            "listing_idx",
            "run_no",
            posexplode(values).alias("place", "value"),
        )
        return cells.withColumn("of", metadata[col("place")]).select(
            "page_id", "listing_idx", "of.label", "value", "run_no", "of.added_in_run"
        )

    def _read(self, labels: list[Row]) -> DataFrame:
        schema = ", ".join(
            [_FIXED_COLUMNS, *(f"{label.column} string" for label in labels)]
        )
        return read_committed_rows(self._spark, self._path, schema)

    def _read_runs(self) -> DataFrame:
        return self._runs.read() if self._runs.exists() else self._as_rows([])

    def _as_rows(self, runs: list[dict]) -> DataFrame:
        return self._spark.range(1, numPartitions=1).select(
            inline(typed_literal(runs, _RUNS_SCHEMA))
        )
