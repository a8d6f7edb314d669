"""Helpers for array expressions."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_size, from_json, get, lit, transform


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark does no subexpression elimination in array lambdas."""
    return transform(array(value), lambda bound: func(bound))[0]


def typed_literal(value: list | dict, data_type: str) -> Column:
    """Convert a nested Python value to a single literal of the given SQL type."""
    return from_json(lit(json.dumps(value)), data_type)


def first_where(items: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the first element matching ``predicate``, or null if none matches."""
    return get(F.filter(items, predicate), 0)


def count_where(items: Column, predicate: Callable[[Column], Column]) -> Column:
    """Count the elements matching ``predicate``. Returns null for a null array."""
    return array_size(F.filter(items, predicate))
