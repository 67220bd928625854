"""Daily exchange rate lookups and rate coverage checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from ledgerflow.functions.accounts import is_rouble
from ledgerflow.functions.validity import explode_date_range
from ledgerflow.operators.intervals import merge_adjacent
from ledgerflow.operators.joins import look_up, union_all
from ledgerflow.operators.skew import HotKeys
from ledgerflow.operators.versions import expand_versions_by_day
from ledgerflow.periods import Period
from ledgerflow.plans.accounts import join_account_version
from ledgerflow.schemas import RATE, RATES
from ledgerflow.sources.layers import DetailLayer

DEFAULT_RATE = f"CAST(1 AS {RATE})"


def get_daily_rates(rates: DataFrame, period: Period) -> DataFrame:
    """Return the nullable ``quoted_rate`` for each currency and day that has a rate version."""
    daily_rates = expand_versions_by_day(
        rates, RATES.versioning, period, ["reduced_cource"]
    )
    return daily_rates.selectExpr(
        "currency_rk",
        "on_date",
        "reduced_cource AS quoted_rate",
        "true AS has_rate_version",
    )


def with_currency_rate(
    facts: DataFrame, rates: DataFrame, period: Period, day: str = "on_date"
) -> DataFrame:
    """Add the daily ``quoted_rate`` for ``currency_rk``, and a ``rate`` that defaults to 1."""
    daily_rates = get_daily_rates(rates, period).withColumnRenamed("on_date", day)
    return look_up(facts, daily_rates, ["currency_rk", day]).selectExpr(
        "*", f"coalesce(quoted_rate, {DEFAULT_RATE}) AS rate"
    )


def with_account_rate(
    facts: DataFrame,
    detail: DetailLayer,
    period: Period,
    columns: Sequence[str] = (),
    day: str = "on_date",
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Add the daily rate for ``account_rk``, and ``columns`` from the effective account version."""
    enriched = join_account_version(
        facts, detail.accounts, period, ["currency_rk", *columns], day, hot_keys
    )
    return with_currency_rate(enriched, detail.rates, period, day)


def find_days_with_changed_rates(
    old_rates: DataFrame, new_rates: DataFrame, period: Period
) -> DataFrame:
    """Find the (``on_date``, ``currency_rk``) pairs whose applied rate differs between tables."""

    def get_aliased_rates(rates: DataFrame, alias: str) -> DataFrame:
        return get_daily_rates(rates, period).withColumnRenamed("quoted_rate", alias)

    return (
        get_aliased_rates(old_rates, "old")
        .join(get_aliased_rates(new_rates, "new"), ["currency_rk", "on_date"], "full")
        .filter(f"coalesce(old, {DEFAULT_RATE}) != coalesce(new, {DEFAULT_RATE})")
        .select("on_date", "currency_rk")
    )


def find_rate_coverage_gaps(detail: DetailLayer, period: Period) -> DataFrame:
    """Find date ranges where a foreign currency in use has no rate, with the last known rate."""
    foreign_currencies = (
        detail.accounts.filter(~is_rouble()).select("currency_rk").distinct()
    )
    covered_days = get_daily_rates(detail.rates, period).filter(
        "quoted_rate IS NOT NULL"
    )
    uncovered_days = (
        foreign_currencies.withColumn(
            "on_date", explode_date_range(lit(period.first), lit(period.last))
        )
        .join(covered_days, ["currency_rk", "on_date"], "left_anti")
        .selectExpr("currency_rk", "on_date AS valid_from", "on_date AS valid_to")
    )
    quotes = detail.rates.selectExpr(
        "currency_rk", "data_actual_date AS valid_from", "reduced_cource"
    )
    # Quotes have a null valid_to, so they sort before a gap that starts on the same day.
    window_spec = "PARTITION BY currency_rk ORDER BY valid_from, valid_to NULLS FIRST"
    return (
        union_all([merge_adjacent(uncovered_days, ["currency_rk"]), quotes])
        .selectExpr(
            "currency_rk",
            "valid_from AS gap_from",
            "valid_to AS gap_to",
            "datediff(valid_to, valid_from) + 1 AS gap_days",
            f"last(reduced_cource) IGNORE NULLS OVER ({window_spec}) AS last_known_rate",
        )
        .filter("gap_to IS NOT NULL")
    )
