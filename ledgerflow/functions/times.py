"""TIMESTAMP_NTZ helpers that are independent of the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr


def timestamp(value: datetime) -> Column:
    """Convert a datetime to a TIMESTAMP_NTZ literal."""
    return expr(f"TIMESTAMP_NTZ'{value.isoformat()}'")


def epoch_micros(column: str) -> Column:
    """Return microseconds since 1970-01-01, with no time zone conversion."""
    seconds = f"CAST({column} - TIMESTAMP_NTZ'1970-01-01 00:00:00' AS decimal(18,6))"
    return expr(f"bigint({seconds} * 1000000)")
