"""Imports a dump of an all-string warehouse table into the typed listing table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, coalesce, col, count, when, xxhash64

from porchlight.functions.json_objects import parse_object
from porchlight.functions.text import first_match
from porchlight.operators.columns import with_computed
from porchlight.sinks.commits import staging_path
from porchlight.sinks.folders import create_compressed_writer, read_committed_rows
from porchlight.sinks.named_loads import NamedLoad
from porchlight.site import FIELD_NAMES, INTEGER_NAMES
from porchlight.sources.tables import HISTORY_COLUMNS, LISTING_HISTORY
from porchlight.workspace import scratch_folder

# Maps column names to JSON keys in the dump. The warehouse spells one column name with a capital letter.
DUMP_FIELD_MAP = {
    name: "sub_Style" if name == "sub_style" else name
    for name in ("partition_time", *FIELD_NAMES)
}
DUMP_SCHEMA = ", ".join(f"{json_key} string" for json_key in DUMP_FIELD_MAP.values())


def import_dump(
    spark: SparkSession,
    folder: str,
    target: str,
    quarantine: str,
    name: str | None = None,
) -> None:
    """Append the plain or gzipped JSON lines in ``folder`` to the listing table, and malformed ones to ``quarantine``.

    Strings are stored unchanged and missing fields become null. Rows are published atomically after verifying that
    the stored and rejected counts add up to the input line count. The import is idempotent: a rerun completes an
    interrupted import and is a no-op for a completed one. Imports are identified by ``name``, which defaults to a
    fingerprint of the files.
    """
    name = name or _dump_fingerprint(spark, folder)
    load = NamedLoad(spark, target, name)
    if load.resume():
        return
    parsed = parse_dump(spark.read.text(folder, recursiveFileLookup=True))
    # Parse once and persist as Parquet. A checkpoint would use as much space as the uncompressed dump.
    with scratch_folder(spark, "dump-lines") as temp_dir:
        create_compressed_writer(parsed).parquet(temp_dir)
        lines = read_committed_rows(spark, temp_dir, parsed.schema)
        n_read, n_rejected = lines.select(count("*"), count("reason")).first()
        staged = load.stage(lines.filter("reason IS NULL").selectExpr(*HISTORY_COLUMNS))
        n_stored = read_committed_rows(
            spark, staging_path(target, staged), LISTING_HISTORY.schema
        ).count()
        if n_stored + n_rejected != n_read:
            raise RuntimeError(
                f"of {n_read} lines, {n_stored} were stored and {n_rejected} rejected"
            )
        NamedLoad(spark, quarantine, name).append(
            lines.filter("reason IS NOT NULL").select("reason", "line")
        )
    load.publish(staged)


def parse_dump(lines: DataFrame) -> DataFrame:
    """Parse each ``value`` into a listing row. Invalid rows carry the raw ``line`` and a rejection ``reason``."""
    row_type = f"struct<{', '.join(f'{name}: string' for name in DUMP_FIELD_MAP)}>"
    parsed = with_computed(
        lines, "row", parse_object(col("value"), DUMP_SCHEMA).cast(row_type)
    )
    day = first_match(
        col("partition_time"), r"\A([0-9]{4}-[0-9]{2}-[0-9]{2}) 00:00:00 UTC\z"
    ).try_cast("date")
    typed = parsed.select(
        "value", col("row").isNotNull().alias("is_object"), "row.*"
    ).withColumns(
        {
            "ingest_date": day,
            **{name: _parse_bigint(col(name)) for name in INTEGER_NAMES},
        }
    )
    errors = [
        when(col(name).isNull(), f"bad_{name}")
        for name in ("ingest_date", *INTEGER_NAMES)
    ]
    validated = typed.withColumn(
        "reason", when(col("is_object"), coalesce(*errors)).otherwise("not_an_object")
    )
    return validated.selectExpr(
        *HISTORY_COLUMNS, "reason", "IF(reason IS NULL, NULL, value) AS line"
    )


def _dump_fingerprint(spark: SparkSession, folder: str) -> str:
    """Build a load name by hashing each file's path, size and modification time, without opening any file."""
    files = spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
    return f"dump {files.select(bit_xor(xxhash64('path', 'length', 'modificationTime'))).first()[0]}"


def _parse_bigint(text: Column) -> Column:
    return first_match(text, r"\A([+-]?[0-9]+)\z").try_cast("bigint")
