"""Discover the built-in queries and index them by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.queries import (
    controls,
    detail,
    insights,
    ledger,
    ledger_steps,
    load_steps,
    loan_steps,
    loans,
    marts,
    operations,
    reports,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    *(detail, marts, reports, loans, controls, ledger, operations, streams, insights),
    *(load_steps, ledger_steps, loan_steps),
)


def discover_queries() -> dict[str, Query]:
    """Return the query modules' public functions that take ``(spark, folder)``, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "folder"]
    }
