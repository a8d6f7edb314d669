"""Query registry. A query is a function that takes a session and a data directory and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

QUERY_MODULES = (
    "porchlight.plans.listings.queries",
    "porchlight.plans.listings.steps",
    "porchlight.plans.ingest.queries",
    "porchlight.plans.ingest.steps",
    "porchlight.plans.mail.queries",
    "porchlight.plans.mail.steps",
    "porchlight.plans.history.queries",
    "porchlight.plans.market.queries",
    "porchlight.plans.models.queries",
    "porchlight.streaming.queries",
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(
            import_module(module), inspect.isfunction
        )
        if function.__module__ == module and not name.startswith("_")
    }
