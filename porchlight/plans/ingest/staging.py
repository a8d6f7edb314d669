"""Loads the staging table, which holds only the current batch in the warehouse's all-string format."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count

from porchlight.functions.dates import utc_midnight
from porchlight.operators.columns import as_array, array_to_select_exprs
from porchlight.plans.ingest.load import to_storage_format
from porchlight.sinks.snapshot import SnapshotTable
from porchlight.site import FIELD_NAMES


def to_staging_format(listings: DataFrame) -> DataFrame:
    """Convert ``ingest_date`` to ``partition_time`` and every listing field to a string with quotes stripped."""
    return listings.select(
        utc_midnight("ingest_date").alias("partition_time"),
        to_storage_format(as_array(FIELD_NAMES)).alias("texts"),
    ).selectExpr("partition_time", *array_to_select_exprs("texts", FIELD_NAMES))


def reload_staging(listings: DataFrame, staging: SnapshotTable) -> None:
    """Overwrite the staging table with ``listings``, aborting if the stored and input row counts differ."""
    observation = Observation()

    def verify_row_count(stored: DataFrame) -> None:
        n_stored = stored.count()
        n_expected = observation.get["n_rows"]
        if n_stored != n_expected:
            raise RuntimeError(f"staging stored {n_stored} of {n_expected} rows")

    staging.replace(
        to_staging_format(listings).observe(observation, count("*").alias("n_rows")),
        verify_row_count,
    )
