"""Packs many short string columns into a single value to reduce shuffle and sort size.

A Spark row stores an eight-byte offset and length for each string and pads its content to a multiple of eight bytes.
This doubles the size of a listing row, and the offsets compress poorly. A packed string has one byte of overhead.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    decode,
    encode,
    greatest,
    is_valid_utf8,
    lit,
    split,
    transform,
    when,
)
from pyspark.sql.types import StringType, StructField

from porchlight.functions.arrays import bind
from porchlight.functions.text import substitute

# Using the three lowest code points preserves sort order: null sorts before '', and a prefix before any longer string.
_NULL, _END, _ESCAPE = "\x00", "\x01", "\x02"
_ESCAPE_SEQUENCES = {_ESCAPE: f"{_ESCAPE}2", _END: f"{_ESCAPE}1", _NULL: f"{_ESCAPE}0"}
# With fewer adjacent string columns than this, the savings do not justify the copy.
_MIN_RUN_LENGTH = 4
_LARGE_COLUMN_KEY = "bulky"


def mark_large_column(df: DataFrame, name: str) -> DataFrame:
    """Flag a column in which a single value can take up much of a task's memory.

    Unpacking copies each row twice, so ``TextPacking`` skips packing when such a column is present.
    """
    return df.withMetadata(name, {_LARGE_COLUMN_KEY: True})


def pack_texts(texts: Column) -> Column:
    """Encode an array of arbitrary nullable strings as one string, preserving equality and sort order."""

    def escape(text: Column) -> Column:
        for char, escaped in _ESCAPE_SEQUENCES.items():
            text = substitute(text, char, escaped)
        return text

    def join_items(items: Column) -> Column:
        needs_escaping = bind(
            array_join(items, ""),
            lambda joined: greatest(*map(joined.contains, _ESCAPE_SEQUENCES)),
        )
        return array_join(
            when(needs_escaping, transform(items, escape)).otherwise(items), _END, _NULL
        )

    return concat(bind(texts, join_items), lit(_END))


def unpack_texts(packed: Column, n_texts: int) -> Column:
    """Decode the output of ``pack_texts`` into the original array of ``n_texts`` strings, byte for byte."""

    def decode_item(item: Column) -> Column:
        text = item
        for char, escaped in reversed(_ESCAPE_SEQUENCES.items()):
            text = substitute(text, escaped, char)
        return when(item.contains(_ESCAPE), text).when(item != _NULL, item)

    # ``split`` replaces invalid UTF-8 bytes, so split such values as ISO-8859-1 (one character per byte).
    latin1_items = split(decode(packed.cast("binary"), "ISO-8859-1"), _END)
    raw_items = transform(
        latin1_items, lambda item: encode(item, "ISO-8859-1").cast("string")
    )
    items = F.slice(
        when(is_valid_utf8(packed), split(packed, _END)).otherwise(raw_items),
        1,
        n_texts,
    )
    return when(
        packed.contains(_NULL) | packed.contains(_ESCAPE), transform(items, decode_item)
    ).otherwise(items)


class TextPacking:
    """Replaces each run of adjacent string ``fields`` with one packed column, preserving row equality and sort order."""

    def __init__(self, fields: Iterable[StructField]):
        fields = list(fields)
        has_large_column = any(
            field.metadata.get(_LARGE_COLUMN_KEY) for field in fields
        )
        self._runs: dict[str, list[str]] = {}
        self._names: list[str] = []
        for is_string, run in groupby(
            fields, lambda field: field.dataType == StringType()
        ):
            names = [field.name for field in run]
            if is_string and len(names) >= _MIN_RUN_LENGTH and not has_large_column:
                self._names.append(f"_texts_{len(self._runs)}")
                self._runs[self._names[-1]] = names
            else:
                self._names += names

    def columns(self) -> list[Column]:
        """Return the column expressions that select the fields in packed form."""
        arrays = {
            name: F.expr(f"array({', '.join(map(_quote_identifier, run))})")
            for name, run in self._runs.items()
        }
        packed = {name: pack_texts(texts).alias(name) for name, texts in arrays.items()}
        return [packed.get(name, col(_quote_identifier(name))) for name in self._names]

    def unpack(self, df: DataFrame) -> DataFrame:
        """Expand each packed column into its original string columns, leaving other columns unchanged."""
        if not self._runs:
            return df

        def build_select_exprs(name: str) -> list[str]:
            exprs = [
                f"{name}[{index}] AS {_quote_identifier(field)}"
                for index, field in enumerate(self._runs.get(name, []))
            ]
            return exprs or [_quote_identifier(name)]

        arrays_df = df.withColumns(
            {
                name: unpack_texts(col(name), len(run))
                for name, run in self._runs.items()
            }
        )
        return arrays_df.selectExpr(
            *(expr for name in df.columns for expr in build_select_exprs(name))
        )


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"
