"""Validity interval helpers for versioned rows. Both interval bounds are always inclusive."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import explode, expr, sequence

from ledgerflow.periods import Period
from ledgerflow.schemas import Versioning

MAX_DATE = "DATE'9999-12-31'"


def valid_on(versioning: Versioning, day: date) -> Column:
    """Return true for dimension rows valid on ``day``. Rows with a null end date never match."""
    return Period.day(day).overlaps(versioning.start, versioning.end)


def valid_during(versioning: Versioning, period: Period) -> Column:
    """Return true for dimension rows whose validity interval overlaps ``period``."""
    return period.overlaps(versioning.start, versioning.end)


def effective_on(versioning: Versioning, day: date) -> Column:
    """Return true for loan source rows effective on ``day``. A null end date is open-ended."""
    start, end = versioning.start, versioning.end
    return expr(f"{start} <= DATE'{day}' AND ({end} >= DATE'{day}' OR {end} IS NULL)")


def coalesce_end_date(end: str) -> Column:
    """Replace a null (open-ended) end date with ``MAX_DATE``."""
    return expr(f"coalesce({end}, {MAX_DATE})")


def explode_date_range(start: Column | str, end: Column | str) -> Column:
    """Generate one row per day from ``start`` to ``end``. Requires ``start <= end``."""
    return explode(sequence(start, end))
