"""Prepares a corpus for training: language filter, quality filter, near-duplicate removal and packing.

Each stage takes a session, the previous stage's output, and the data directory. All stages but the last are filters
that return input rows unchanged, including any extra columns. Empty input produces empty output.
"""

from __future__ import annotations

import argparse
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from porchlight import storage
from porchlight.llm import corpus
from porchlight.llm.language import fit_languages
from porchlight.llm.near_duplicates import MatchingConfig, drop_near_duplicates
from porchlight.llm.quality import document_statistics, fit_quality
from porchlight.llm.queries import packing_manifest
from porchlight.llm.tasks import shuffle_cleanup
from porchlight.session import build_session, temporary_settings
from porchlight.sinks.snapshot import SnapshotTable
from porchlight.workspace import new_temp_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents written in one of the languages in the ``lang`` column.

    Drops texts with no clear best-matching language or too few known words, and texts that are null, empty or contain
    no letters. Drops all documents if no language can be learned.
    """
    model = fit_languages(docs.filter(~corpus.is_held_out()))
    return docs.filter(model.accepts("text", corpus.MIN_LANGUAGE_SCORE))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and keep all documents that meet the score threshold.

    Texts are scored without truncation. Null text is scored as empty, and duplicate rows are kept or dropped together.
    If there are no labels, all documents are kept.
    """
    statistics = document_statistics("text").alias("statistics")
    model = fit_quality(
        corpus.training_examples(
            docs, statistics, corpus.LABELS.load(spark, sf_dir), "quality"
        )
    )
    return docs.filter(model.score_text("text") >= corpus.MIN_QUALITY_SCORE)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, including identical rows, keeping one row with the lowest id per group.

    Texts are compared without truncation. Null and empty texts form one group, and null ids sort last within a group.
    """
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence. Null text is treated as empty."""
    return packing_manifest(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_classifier", keep_good_quality),
    ("near_dedup", keep_one_per_group),
    ("best_fit_packing", pack_sequences),
]


def prepare(spark: SparkSession, sf_dir: str, folder: str) -> dict[str, DataFrame]:
    """Run all stages on the documents in ``sf_dir`` and return the results keyed by stage name.

    Each result is written as a Parquet table in ``folder`` and read back. An interrupted run resumes after its last
    completed stage. Raises ``ValueError`` if ``folder`` was initialized with different input files or settings.
    """
    _write_or_validate_manifest(spark, folder, _build_run_manifest(spark, sf_dir))
    docs = corpus.DOCUMENTS.load(spark, sf_dir)
    results = {}
    resuming = True
    for name, stage in STAGES:
        table = SnapshotTable(spark, f"{folder}/{name}")
        resuming = resuming and table.exists()
        if not resuming:
            stage_df = stage(spark, docs, sf_dir)
            with shuffle_cleanup(spark), temporary_settings(
                spark, {"spark.sql.parquet.compression.codec": "zstd"}
            ):
                table.replace(stage_df)
        docs = results[name] = table.read()
    return results


def _build_run_manifest(spark: SparkSession, sf_dir: str) -> dict[str, object]:
    """Describe the run's inputs and settings. Files are fingerprinted by path, size and mtime to avoid reading them."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files = reader.load(
        [table.path(sf_dir) for table in (corpus.DOCUMENTS, corpus.LABELS)]
    )
    return {
        "input files": list(
            files.selectExpr(
                "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
            ).first()
        ),
        "stages": [name for name, _ in STAGES],
        "thresholds": [corpus.MIN_LANGUAGE_SCORE, corpus.MIN_QUALITY_SCORE],
        "matching": repr(MatchingConfig()),
        "packing": [
            corpus.PACKING_TOKENIZER_FILE,
            corpus.SEQUENCE_TOKENS,
            corpus.END_OF_DOCUMENT_ID,
        ],
    }


def _write_or_validate_manifest(
    spark: SparkSession, folder: str, recipe: dict[str, object]
) -> None:
    """Write the run manifest if the directory has none; otherwise check that it matches the stored one."""
    if not (stored := storage.read_text(spark, f"{folder}/_recipe.json")):
        storage.write_text(spark, f"{folder}/_recipe.json", json.dumps(recipe))
    elif changed_keys := [
        key for key, value in json.loads(stored).items() if recipe.get(key) != value
    ]:
        raise ValueError(
            f"{folder} was begun with other {' and '.join(changed_keys)}; name a new folder"
        )


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline in a new temporary directory on shared storage and return the packing manifest."""
    *_, manifest = prepare(spark, sf_dir, new_temp_path(spark, "pipeline")).values()
    return manifest


def main(argv: Sequence[str] | None = None) -> None:
    """Prepare a corpus from the command line and print each stage's output row count."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "folder", help="where the stages' results are kept; name it again to resume"
    )
    parser.add_argument("output", help="a new Parquet folder for the packing manifest")
    args = parser.parse_args(argv)
    results = prepare(build_session(), args.data_dir, args.folder)
    *_, manifest = results.values()
    manifest.write.parquet(args.output)
    for name, df in results.items():
        print(f"{name}: {df.count()} rows")


if __name__ == "__main__":
    main()
