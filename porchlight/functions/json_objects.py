"""Strict parsing of JSON objects."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, concat, from_json, lit, when

_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_object(text: Column, schema: str) -> Column:
    """Parse the fields declared in ``schema``. Returns null unless the text is exactly one JSON object.

    ``from_json`` keeps partial results and ignores trailing text, so the text is wrapped in an array and followed by a
    sentinel. The sentinel parses as the second element only if exactly one complete value precedes it.
    """
    items = from_json(concat(lit("["), text, lit(',"end"]')), "array<string>", _STRICT)
    is_single_object = text.rlike(r"\A\s*\{") & (
        F.slice(items, 2, 2) == array(lit("end"))
    )
    return when(is_single_object, from_json(text, schema, _STRICT))
