"""Corpus table definitions, the holdout split, and preprocessing settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, crc32, lit

from porchlight.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
    spread_by=("doc_id",),
)
LABELS = Table("labels", "doc_id bigint, quality int, toxic int")
EMBEDDINGS = Table("embeddings", "vec_id bigint, embedding array<float>")
CONVERSATIONS = Table(
    "conversations", "conv_id bigint, turn bigint, role string, text string"
)

PIECE_MODEL_FILE = "piece_bpe_32k.model"
PACKING_TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT_ID = 0

MIN_LANGUAGE_SCORE = 0.5
MIN_QUALITY_SCORE = 0.3
MIN_TOXIC_SCORE = 0.5


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder`` (default: $TOKENIZER_DIR). Executors do not need the file."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def is_held_out() -> Column:
    """Check whether a document is in the 20% holdout set excluded from training. Null ids are always held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(True))


def training_examples(
    df: DataFrame, features: Column | str, labels_df: DataFrame, label: str
) -> DataFrame:
    """Return the ``features`` and ``label`` of each labelled row outside the holdout set."""
    train_labels_df = (
        labels_df.filter(~is_held_out())
        .select("doc_id", col(label).alias("label"))
        .dropna()
        .distinct()
    )
    return (
        df.filter(~is_held_out())
        .select("doc_id", features)
        .join(train_labels_df, "doc_id")
        .drop("doc_id")
    )
