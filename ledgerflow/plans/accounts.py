"""Lookups, snapshots and data quality checks for the account dimension and ledger dictionary."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ledgerflow.functions.accounts import (
    currency_class,
    direction,
    is_rouble,
    ledger_account,
)
from ledgerflow.operators import versions
from ledgerflow.operators.intervals import merge_adjacent
from ledgerflow.operators.joins import broadcast_if_small, union_all
from ledgerflow.operators.skew import HotKeys
from ledgerflow.periods import Period
from ledgerflow.schemas import ACCOUNTS, CURRENCIES, LEDGER, RATES
from ledgerflow.sources.layers import DetailLayer


def with_derived_account_columns(accounts: DataFrame) -> DataFrame:
    """Add ``ledger_account``, ``direction`` and ``is_rouble`` to account versions."""
    return accounts.withColumns(
        {
            "ledger_account": ledger_account(),
            "direction": direction(),
            "is_rouble": is_rouble(),
        }
    )


def build_account_timeline(
    accounts: DataFrame, period: Period, columns: Sequence[str]
) -> DataFrame:
    """Build each account's disjoint intervals in a period, with stored or derived ``columns``."""
    return versions.build_timeline(
        with_derived_account_columns(accounts), ACCOUNTS.versioning, columns, period
    )


def join_account_version(
    facts: DataFrame,
    accounts: DataFrame,
    period: Period,
    columns: Sequence[str],
    date_column: str = "on_date",
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Add ``columns`` from the account version effective on each fact's date.

    Fact dates must fall within ``period``. Pass ``hot_keys`` unless the facts are already
    aggregated by account and day.
    """
    intervals = build_account_timeline(accounts, period, columns)
    joined = versions.join_timeline(
        facts, intervals, "account_rk", date_column, hot_keys
    )
    return joined.drop("valid_from", "valid_to")


def get_ledger_entries(ledger: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ledger dictionary rows with the join key cast to an unpadded string, as in accounts."""
    return ledger.selectExpr(
        "CAST(ledger_account AS string) AS ledger_account", *columns
    )


def join_ledger_dictionary(
    df: DataFrame, ledger: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add ``columns`` from the ledger account's latest dictionary row, regardless of validity."""
    latest = versions.get_latest_versions(
        ledger.select(*LEDGER.key, *columns), LEDGER.versioning
    )
    return df.join(
        broadcast_if_small(get_ledger_entries(latest, columns)),
        "ledger_account",
        "left",
    )


def build_account_snapshot(detail: DetailLayer, day: date) -> DataFrame:
    """Return the accounts valid on ``day``, enriched with currency and ledger attributes."""
    accounts = versions.get_versions_as_of(detail.accounts, ACCOUNTS.versioning, day)
    currencies = versions.get_versions_as_of(
        detail.currencies, CURRENCIES.versioning, day
    )
    currency_codes = broadcast_if_small(
        currencies.select("currency_rk", "code_iso_char")
    )
    enriched = with_derived_account_columns(accounts).join(
        currency_codes, "currency_rk", "left"
    )
    return join_ledger_dictionary(
        enriched, detail.ledger, ["chapter", "ledger_account_name"]
    ).select(
        "account_rk",
        "account_number",
        "char_type",
        "currency_code",
        currency_class().alias("currency_class"),
        "code_iso_char",
        "ledger_account",
        "chapter",
        "ledger_account_name",
    )


def compact_history(accounts: DataFrame) -> DataFrame:
    """Resolve overlaps in each account's history and merge adjacent, identical versions."""
    tracked_columns = ["account_number", "char_type", "currency_rk", "currency_code"]
    intervals = versions.build_timeline(accounts, ACCOUNTS.versioning, tracked_columns)
    merged = merge_adjacent(intervals, ["account_rk", *tracked_columns])
    return merged.select("account_rk", "valid_from", "valid_to", *tracked_columns)


_ACCOUNT_RULES = {
    "bad_number": r"account_number NOT RLIKE r'\A[0-9]{20}\z'",
    "unknown_side": "direction = 0",
    "reversed_validity": "data_actual_end_date < data_actual_date",
    "unknown_ledger": "in_ledger IS NULL",
    "side_mismatch": "characteristic != char_type",
    "unknown_currency": "codes IS NULL",
    "code_mismatch": "size(codes) > 0 AND NOT array_contains(codes, currency_code)",
}


def find_rule_violations(detail: DetailLayer) -> DataFrame:
    """Validate accounts against the reference data, returning one row per version and failed rule."""
    currency_codes = detail.currencies.groupBy("currency_rk").agg(
        expr("collect_set(currency_code) AS codes")
    )
    ledger = detail.ledger.selectExpr("*", "true AS in_ledger")
    accounts = join_ledger_dictionary(
        with_derived_account_columns(detail.accounts),
        ledger,
        ["in_ledger", "characteristic"],
    )
    accounts = accounts.join(broadcast_if_small(currency_codes), "currency_rk", "left")
    violation_exprs = ", ".join(
        f"IF({condition}, '{rule}', NULL)" for rule, condition in _ACCOUNT_RULES.items()
    )
    return accounts.selectExpr(
        "account_rk", "data_actual_date", f"explode(array({violation_exprs})) AS rule"
    ).filter("rule IS NOT NULL")


def find_dimension_overlaps(detail: DetailLayer) -> DataFrame:
    """Find pairs of versions that overlap by at least one day in each of the four dimensions."""
    dimensions = (
        (ACCOUNTS, detail.accounts),
        (CURRENCIES, detail.currencies),
        (RATES, detail.rates),
        (LEDGER, detail.ledger),
    )
    return union_all(
        versions.find_overlapping_versions(df, table.versioning).selectExpr(
            f"'{table.name}' AS table_name",
            "*",
            "datediff(overlap_end, second_start) + 1 AS overlap_days",
        )
        for table, df in dimensions
    )
