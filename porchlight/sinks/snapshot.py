"""Snapshot tables that are overwritten atomically, so readers never see a partial write."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from porchlight import storage


class SnapshotTable:
    """A table with one Parquet directory per version, each committed by a marker in ``_published``.

    An interrupted write leaves the previous version current, and a new version may be derived from the current one.
    Only one writer may run at a time. Old versions and their markers remain until storage retention rules remove them.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return self._current() is not None

    def read(self) -> DataFrame:
        """Read the current version."""
        if (version := self._current()) is None:
            raise FileNotFoundError(f"nothing is published at {self._path}")
        return self._read(version)

    def replace(
        self, df: DataFrame, validate: Callable[[DataFrame], None] | None = None
    ) -> None:
        """Overwrite the table with ``df``. ``validate`` receives the written data and may raise to abort the commit."""
        version = self._write(df, self._next_version())
        if validate:
            validate(self._read(version))
        self._publish(version)

    def _next_version(self) -> str:
        last_number = int((self._current() or "v0").partition("-")[0][1:])
        return f"v{last_number + 1:09d}-{uuid.uuid4().hex}"

    def _publish(self, version: str) -> None:
        storage.create_marker(self._spark, f"{self._path}/_published/{version}")

    def _current(self) -> str | None:
        return max(
            storage.list_child_names(self._spark, f"{self._path}/_published"),
            default=None,
        )

    def _write(self, df: DataFrame, version: str) -> str:
        """Write a version and return its full name."""
        df.write.parquet(f"{self._path}/{version}")
        return version

    def _read(self, version: str) -> DataFrame:
        return self._spark.read.parquet(f"{self._path}/{version}")
