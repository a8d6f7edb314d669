"""The feed's five Parquet tables, read in batch or streaming mode with explicit schemas."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from itertools import islice

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from porchlight import storage
from porchlight.sinks.commits import CommitLog
from porchlight.site import FIELD_NAMES, INTEGER_NAMES

# Spark's minimum split size, regardless of how expensive the compressed data is to process.
_MIN_SPLIT_BYTES = 4 << 20
# Minimum amount of compressed HTML, JSON or mail that justifies a separate task.
_MIN_TASK_BYTES = 128 << 10


@dataclass(frozen=True)
class Table:
    """A table's name and schema. Tables that are expensive to decode list repartition keys in ``spread_by``."""

    name: str
    schema: str
    spread_by: tuple[str, ...] = ()

    def path(self, data_dir: str) -> str:
        """Return this table's path under ``data_dir``, which may be a single file or a folder."""
        return f"{data_dir.rstrip('/')}/{self.name}.parquet"

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the committed rows at ``path``. Missing columns raise an error instead of being read as nulls."""
        self._require_columns(spark, path)
        return self._spread(
            CommitLog(spark, path).read(
                lambda: spark.read.schema(self.schema).parquet(path)
            ),
            path,
        )

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read this table from ``data_dir``."""
        return self.read(spark, self.path(data_dir))

    def stream(
        self, spark: SparkSession, path: str, max_batch_bytes: int = 100 << 30
    ) -> DataFrame:
        """Read the table at ``path`` as a file stream, splitting any backlog into batches of ``max_batch_bytes``."""
        self._require_columns(spark, path)
        reader = spark.readStream.schema(self.schema).option(
            "maxBytesPerTrigger", max_batch_bytes
        )
        # The file source requires a folder or a glob, so a single file is passed as a glob that matches only that file.
        source = f"{path[:-1]}[{path[-1]}]" if storage.is_file(spark, path) else path
        return self._spread(reader.parquet(source), path)

    def check(self, spark: SparkSession, path: str) -> None:
        """Raise ``ValueError`` unless the files at ``path`` have every declared column with the expected type.

        Extra columns are allowed because some loads also store lineage columns.
        """
        actual = set(spark.read.parquet(path).dtypes)
        expected = {
            (field.name, field.dataType.simpleString())
            for field in StructType.fromDDL(self.schema)
        }
        if not expected <= actual:
            raise ValueError(
                f"{path} is no {self.name} table: lacks {sorted(expected - actual)}, has {sorted(actual - expected)}"
            )

    def _require_columns(self, spark: SparkSession, path: str) -> None:
        try:
            actual_columns = {name.lower() for name in spark.read.parquet(path).columns}
        except AnalysisException as error:
            if (
                error.getCondition() == "UNABLE_TO_INFER_SCHEMA"
            ):  # No data files, so there is nothing to validate.
                return
            raise
        if missing := [
            name
            for name in StructType.fromDDL(self.schema).names
            if name not in actual_columns
        ]:
            raise ValueError(
                f"{path} is no {self.name} table: it lacks {', '.join(missing)}"
            )

    def _spread(self, df: DataFrame, path: str) -> DataFrame:
        """Repartition a small table whose scan would leave many cores idle. Larger tables are never shuffled."""
        if not self.spread_by:
            return df
        n_cores = df.sparkSession.sparkContext.defaultParallelism
        file_sizes = list(
            islice(storage.iter_file_sizes(df.sparkSession, path), n_cores)
        )
        n_splits = sum(math.ceil(size / _MIN_SPLIT_BYTES) for size in file_sizes)
        n_tasks = min(n_cores, sum(file_sizes) // _MIN_TASK_BYTES)
        return (
            df.repartition(n_tasks, *self.spread_by) if n_tasks > 1.5 * n_splits else df
        )


HISTORY_COLUMNS = ("ingest_date", *FIELD_NAMES)
_FIELD_SCHEMA = ", ".join(
    f"{name} {'bigint' if name in INTEGER_NAMES else 'string'}" for name in FIELD_NAMES
)

REPORT_PAGES = Table(
    "report_pages",
    "page_id bigint, run_id bigint, fetched_at timestamp, url string, html string",
    spread_by=("page_id",),
)
PORTAL_PAGES = Table(
    "portal_pages",
    "run_id bigint, fetched_at timestamp, url string, html string",
    spread_by=("run_id",),
)
MAILBOX_PAGES = Table(
    "mailbox_pages",
    "scan_id bigint, mailbox string, page_no int, page_token string, listed_at timestamp, response string",
    spread_by=("scan_id", "page_no"),
)
RAW_MESSAGES = Table(
    "raw_messages",
    "id string, mailbox string, received_at timestamp, label_ids array<string>, snippet string, raw string",
    spread_by=("mailbox", "id"),
)
LISTING_HISTORY = Table("listing_history", f"ingest_date date, {_FIELD_SCHEMA}")
# The same table with repartition keys, for jobs that process every column of every row.
REPARTITIONED_HISTORY = replace(LISTING_HISTORY, spread_by=("ingest_date", "ml_num"))
# Schema of the listings written by the stream and the file load, prefixed with the source page and entry index.
SOURCED_LISTINGS_SCHEMA = f"page_id bigint, listing_idx int, {LISTING_HISTORY.schema}"
