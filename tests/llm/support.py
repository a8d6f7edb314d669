"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random

from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t \xa0",
    "12 + 34 = 46!",
    "  Two  spaces,\ttabs\r\nand ends.  ",
    "Ünïcödé e\u0301 ΟΔΟΣ İß 漢字のテスト 🙂🙂 \x00 \u2581 \ufffd",
    "<s> </s> <|endoftext|> <0x41> it's",
    "-" * 700 + " " * 600 + "a" * 1500,
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "score statistics label tag word ids key row digest block piece length offset sequence_id class_id part rank n cell"
).split()


def generate_text(
    seed: int,
    n_words: int,
    syllables: str = "th er on an re he in ed nd ha at en es of or nt",
) -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    words = [
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return " ".join(
        word + rng.choices(["", ",", ".", ".\n"], [30, 2, 2, 1])[0] for word in words
    )


def documents(spark, texts, ids=None):
    """Create a DataFrame of ``doc_id`` and ``text``. IDs default to a sequence starting at 0."""
    return spark.createDataFrame(
        list(zip(ids or range(len(texts)), texts)), "doc_id bigint, text string"
    ).coalesce(3)


def with_conflicting_columns(df):
    return df.withColumns(
        {
            name: lit("other")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def values(df, column) -> list:
    """Collect a column's values, ordered by ``doc_id``."""
    return [
        value
        for _, value in sorted(
            df.select("doc_id", column).collect(), key=lambda row: row[0]
        )
    ]
