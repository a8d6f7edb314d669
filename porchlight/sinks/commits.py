"""Atomic multi-file commits for Parquet tables.

A change is written to a hidden staging directory and a log record is opened for it. Its files are then moved into the
table under a common prefix, and a single marker file commits it. Finally, the replaced files are moved out and the
record is closed. While the record is open, readers skip the new files before the commit and the old files after it,
so a writer can safely fail at any point. A table with no open records can be read as plain Parquet.

Two changes can never replace the same file. Each opens its own record before reading the others, so at least one of
them detects the conflict and aborts.

Files are never deleted. Replaced and abandoned files are kept in the table's ``_replaced`` directory.
"""

from __future__ import annotations

import hashlib
import json
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    array_size,
    col,
    concat,
    lit,
    substring_index,
    when,
)

from porchlight import storage
from porchlight.functions.arrays import typed_literal

_RECORD_SCHEMA = (
    "name string, folders array<string>, n_files int, replaced array<string>"
)
# File name suffix for a closed record whose change was never committed.
_ABANDONED = "-abandoned"


@dataclass(frozen=True)
class Change:
    """A change that adds ``n_files`` files from a ``staged`` write to ``folders`` and removes the ``replaced`` files.

    With ``whole_folders``, the replaced files must be exactly the files visible in those folders at commit time.
    """

    name: str
    staged: str
    folders: list[str]
    n_files: int
    replaced: list[str]
    whole_folders: bool = False

    @property
    def key(self) -> str:
        """The ID used to name the change's log record and commit marker, and to prefix its data files."""
        return _key(self.name)

    def added_among(self, files: set[str]) -> set[str]:
        """Return the subset of ``files`` added by this change."""
        key = self.key
        return {file for file in files if file.rpartition("/")[2].startswith(key)}


def staging_path(table: str, staging_id: str) -> str:
    """Return the staging directory for a write, which is hidden from the table's readers."""
    return f"{table}/_staged/{staging_id}"


class CommitLog:
    """The commit log of one table. Changes may run concurrently, but each supports only one writer at a time."""

    def __init__(self, spark: SparkSession, table: str):
        self._spark = spark
        self._table = table
        self._log = f"{table}/_changes"

    def read(self, scan_table: Callable[[], DataFrame]) -> DataFrame:
        """Filter the DataFrame returned by ``scan_table`` to a consistent snapshot of committed rows."""
        while True:
            version, df = self._version(), scan_table()
            for change in self.open_changes() if version else []:
                df = df.filter(~self._hides(change))
            if self._version() == version:
                return df

    def is_committed(self, name: str) -> bool:
        """Return whether a change with this name has ever been committed."""
        return storage.exists(self._spark, f"{self._log}/committed/{_key(name)}")

    def open_changes(self) -> list[Change]:
        """Return the changes that are in progress or were interrupted."""
        return self._records("open")

    def completed(self, name: str) -> list[Change]:
        """Return the committed and closed changes with this name."""
        return self._records("closed", _key(name))

    def history(self) -> DataFrame:
        """Return every change with its ``state`` (``pending``, ``committed`` or ``abandoned``) and file counts.

        ``is_open`` flags changes that are in progress or were interrupted.
        """
        log_dirs = [f"{self._log}/{state}" for state in ("open", "closed")]
        existing_dirs = [
            log_dir for log_dir in log_dirs if storage.exists(self._spark, log_dir)
        ]
        pending_keys = [
            change.key
            for change in self.open_changes()
            if not self.is_committed(change.name)
        ]
        file_name = col("_metadata.file_name")
        state = when(file_name.endswith(_ABANDONED), "abandoned").when(
            file_name.isin(pending_keys), "pending"
        )
        return self._spark.read.json(existing_dirs, _RECORD_SCHEMA).select(
            "name",
            state.otherwise("committed").alias("state"),
            substring_index("_metadata.file_path", "/", -2)
            .startswith("open/")
            .alias("is_open"),
            col("_metadata.file_modification_time").alias("opened_at"),
            "folders",
            col("n_files").alias("n_files_added"),
            array_size("replaced").alias("n_files_replaced"),
        )

    def visible_files(self, folders: Sequence[str]) -> set[str]:
        """Return a consistent snapshot of the files visible to readers in ``folders``."""
        while True:
            version = self._version()
            files = self._files(self._table, folders)
            for change in self.open_changes():
                files -= (
                    set(change.replaced)
                    if self.is_committed(change.name)
                    else change.added_among(files)
                )
            if self._version() == version:
                return files

    def contested_files(self) -> set[str]:
        """Return the files that more than one open change intends to replace."""
        claim_counts = Counter(
            file for change in self.open_changes() for file in change.replaced
        )
        return {file for file, n_claims in claim_counts.items() if n_claims > 1}

    def begin(
        self,
        name: str,
        staged: str,
        folders: Sequence[str],
        replaced: Sequence[str] = (),
        whole_folders: bool = False,
    ) -> Change:
        """Open a log record for a change whose new files are fully staged."""
        n_files = len(self._files(staging_path(self._table, staged), folders))
        change = Change(
            name, staged, list(folders), n_files, list(replaced), whole_folders
        )
        draft_path = f"drafts/{change.key}-{staged}"
        storage.write_text(
            self._spark, f"{self._log}/{draft_path}", json.dumps(asdict(change))
        )
        storage.rename(self._spark, self._log, {draft_path: f"open/{change.key}"})
        return change

    def finish(self, change: Change, conflicts: set[str] | None = None) -> bool:
        """Run the remaining steps of an open change and return whether it was committed.

        The change is abandoned if any of its old or new files is missing (e.g. a load overwrote one of its partitions)
        or is in ``conflicts``, a result of ``contested_files`` from any time after the change was opened.
        """
        if not self.is_committed(change.name):
            self._publish(change)
            if self._is_overtaken(
                change, self.contested_files() if conflicts is None else conflicts
            ):
                self.abandon(change)
                return False
            self._commit(change)
        stale_files = (
            self._files(self._table, change.folders).intersection(change.replaced)
            if change.replaced
            else []
        )
        self._close(change, sorted(stale_files))
        return True

    def abandon(self, change: Change) -> None:
        """Roll back an open, uncommitted change."""
        if self.is_committed(change.name):
            raise ValueError(f"{change.name} has taken effect")
        self._close(
            change,
            sorted(change.added_among(self._files(self._table, change.folders))),
            _ABANDONED,
        )

    def _is_overtaken(self, change: Change, conflicts: set[str]) -> bool:
        """Return whether a concurrent write conflicts with this change.

        Other changes move their old files out before closing their records, so list files after reading the records.
        """
        files = self._files(self._table, change.folders)
        if len(change.added_among(files)) != change.n_files or not (
            files - conflicts
        ).issuperset(change.replaced):
            return True
        return change.whole_folders and self.visible_files(change.folders) != set(
            change.replaced
        )

    def _records(self, state: str, prefix: str = "") -> list[Change]:
        log_dir = f"{self._log}/{state}"
        names = [
            name
            for name in storage.list_child_names(self._spark, log_dir)
            if not name.endswith(_ABANDONED)
        ]
        records = (
            storage.read_text(self._spark, f"{log_dir}/{name}")
            for name in names
            if name.startswith(prefix)
        )
        return [Change(**json.loads(record)) for record in records if record]

    def _publish(self, change: Change) -> None:
        files = self._files(staging_path(self._table, change.staged), change.folders)
        renames = {
            f"_staged/{change.staged}/{file}": file.replace("/", f"/{change.key}-")
            for file in sorted(files)
        }
        storage.rename(self._spark, self._table, renames)

    def _commit(self, change: Change) -> None:
        storage.create_marker(self._spark, f"{self._log}/committed/{change.key}")

    def _close(
        self, change: Change, files_to_archive: Sequence[str], suffix: str = ""
    ) -> None:
        storage.move_paths(
            self._spark,
            self._table,
            f"{self._table}/_replaced/{change.staged}",
            files_to_archive,
        )
        storage.rename(
            self._spark,
            self._log,
            {f"open/{change.key}": f"closed/{change.key}-{change.staged}{suffix}"},
        )

    def _hides(self, change: Change) -> Column:
        """Build a predicate matching the files that readers must skip while this change is open.

        Spark applies file name predicates to its file listing, so pruned files are never opened.
        """
        if self.is_committed(change.name):
            top_level_path = concat(lit("./"), "_metadata.file_name")
            file_path = (
                top_level_path
                if change.folders == ["."]
                else substring_index("_metadata.file_path", "/", -2)
            )
            return array_contains(
                typed_literal(change.replaced, "array<string>"), file_path
            )
        return col("_metadata.file_name").startswith(change.key)

    def _version(self) -> tuple[int, ...]:
        """Return a log version that changes on every commit or close, or ``()`` if the table is not a directory."""
        if not storage.is_folder(self._spark, self._table):
            return ()
        return tuple(
            storage.count_children(self._spark, f"{self._log}/{state}")
            for state in ("committed", "closed")
        )

    def _files(self, root: str, folders: Sequence[str]) -> set[str]:
        files_by_folder = {
            folder: storage.list_data_files(self._spark, f"{root}/{folder}")
            for folder in folders
        }
        return {
            f"{folder}/{name}"
            for folder, names in files_by_folder.items()
            for name in names
        }


def _key(name: str) -> str:
    return hashlib.sha256(name.encode()).hexdigest()[:32]
