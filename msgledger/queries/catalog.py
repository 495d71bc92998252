"""Discover the built-in queries and index them by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from msgledger.queries import (
    clusters,
    features,
    formats,
    ledger,
    messages,
    scoring,
    streams,
    summaries,
    sync,
    training,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    formats,
    messages,
    features,
    training,
    scoring,
    clusters,
    sync,
    ledger,
    summaries,
    streams,
)


def discover_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
