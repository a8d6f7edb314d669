"""Atomic, idempotent table loads with rollback support."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from porchlight.sinks.commits import Change, CommitLog, staging_path
from porchlight.sinks.dated import DATE_COLUMN, list_date_partitions, stage_rows
from porchlight.sinks.folders import set_aside


class NamedLoad:
    """A single table load that uses ``name`` as its idempotency key.

    Loads with different names may run concurrently, but only one may overwrite a given date partition at a time.
    """

    def __init__(self, spark: SparkSession, table: str, name: str):
        self._spark = spark
        self._table = table
        self._name = f"load {name}"
        self._log = CommitLog(spark, table)

    def append(self, df: DataFrame) -> None:
        """Append ``df``, unless a previous attempt already committed or is fully staged and can be resumed."""
        if not self.resume():
            self.publish(self.stage(df))

    def replace_dates(self, df: DataFrame) -> None:
        """Like ``append``, but atomically overwrite the date partitions present in ``df``.

        Other partitions are untouched, so an empty load changes no data.
        """
        if DATE_COLUMN not in df.columns:
            raise ValueError(f"rows without {DATE_COLUMN} have no dates to replace")
        if not self.resume():
            self.publish(self.stage(df), replace=True)

    def rewrite_dates(
        self,
        dates: Iterable[date],
        transform: Callable[[DataFrame], DataFrame],
        gathered: bool = False,
    ) -> None:
        """Atomically replace the stored rows for ``dates`` with the result of applying ``transform`` to them.

        ``transform`` receives every stored column and may leave a partition empty. Only the files it read are replaced,
        so concurrent appends are preserved. Set ``gathered`` to skip the shuffle if its result is already partitioned
        by date.
        """
        if self.resume():
            return
        partitions = [f"{DATE_COLUMN}={day}" for day in dates]
        if old_files := sorted(self._log.visible_files(partitions)):
            reader = self._spark.read.options(basePath=self._table, mergeSchema=True)
            existing_df = reader.parquet(
                *(f"{self._table}/{file}" for file in old_files)
            )
            staging_id = stage_rows(transform(existing_df), self._table, gathered)
            affected = {
                *partitions,
                *list_date_partitions(
                    self._spark, staging_path(self._table, staging_id)
                ),
            }
            self._carry_out(
                self._log.begin(self._name, staging_id, sorted(affected), old_files)
            )

    def withdraw(self) -> None:
        """Atomically roll back an append, or abandon an interrupted load, without reading any rows.

        The load's name stays in the commit log, so a late retry cannot restore its rows. Rollback is idempotent. It is
        rejected if the load replaced existing rows, or if any of its files has been compacted or replaced.
        """
        rollback_name = f"withdrawal of {self._name}"
        for change in self._log.open_changes():
            if change.name == self._name and not self.is_finished():
                self._log.abandon(change)
            elif change.name in (self._name, rollback_name):
                self._log.finish(change)
        if self.is_finished() and not self._log.is_committed(rollback_name):
            self._carry_out(
                self._log.begin(rollback_name, uuid.uuid4().hex, *self._stored_files())
            )

    def resume(self) -> bool:
        """Complete an attempt that was interrupted after staging, and return whether the load is committed."""
        for change in self._log.open_changes():
            if change.name == self._name:
                self._log.finish(change)
        return self.is_finished()

    def was_begun(self) -> bool:
        """Return whether the commit log has a record of this load, in any state."""
        return not self._log.history().filter(col("name") == self._name).isEmpty()

    def is_finished(self) -> bool:
        """Return whether the load has been committed."""
        return self._log.is_committed(self._name)

    def stage(self, df: DataFrame) -> str:
        """Write ``df`` to a hidden directory, partitioned by its date column if present, and return the staging ID."""
        if DATE_COLUMN in df.columns:
            return stage_rows(df, self._table)
        staging_id = uuid.uuid4().hex
        set_aside(df, staging_path(self._table, staging_id))
        return staging_id

    def publish(self, staging_id: str, replace: bool = False) -> None:
        """Atomically commit staged rows, overwriting their date partitions if ``replace`` is set."""
        partitions = list_date_partitions(
            self._spark, staging_path(self._table, staging_id)
        )
        if replace:
            old_files = sorted(self._log.visible_files(partitions))
            self._carry_out(
                self._log.begin(
                    self._name, staging_id, partitions, old_files, whole_folders=True
                )
            )
        else:
            self._carry_out(
                self._log.begin(self._name, staging_id, partitions or ["."])
            )

    def _carry_out(self, change: Change) -> None:
        if not self._log.finish(change):
            raise RuntimeError(
                f"{change.name} met another change of its dates; let that finish and run it again"
            )

    def _stored_files(self) -> tuple[list[str], list[str]]:
        """Return the directories and files of a committed append, provided they still contain all of its rows."""
        change, *other_changes = self._log.completed(self._name)
        if change.replaced:
            raise ValueError(
                f"{self._name} replaced earlier rows; replace its dates again instead"
            )
        files = change.added_among(self._log.visible_files(change.folders))
        if other_changes or len(files) != change.n_files:
            raise ValueError(
                f"the rows of {self._name} can no longer be told apart; replace its dates instead"
            )
        return change.folders, sorted(files)
