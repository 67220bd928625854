"""Accounting and treasury queries over accounts, postings, turnover and balances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.plans import accounts, balance_reports, postings, statements, turnover
from ledgerflow.queries.context import JANUARY, QUARTER, YEAR_END, read_detail


def account_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Return the accounts valid at the end of January, with currency and ledger attributes."""
    return accounts.build_account_snapshot(read_detail(spark, folder), JANUARY.last)


def posting_legs_in_roubles(spark: SparkSession, folder: str) -> DataFrame:
    """Convert both legs of each posting to roubles, using that day's account version and rate."""
    return postings.convert_legs_to_roubles(read_detail(spark, folder))


def account_statement(spark: SparkSession, folder: str) -> DataFrame:
    """Build each account's statement since year end, with the running balance after each leg."""
    return statements.build_account_statements(read_detail(spark, folder), YEAR_END)


def ledger_correspondence(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate monthly turnover for each pair of debit and credit ledger accounts."""
    return statements.compute_ledger_correspondence(read_detail(spark, folder))


def top_accounts_by_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten accounts by rouble turnover per month and ledger account."""
    return turnover.get_top_accounts(read_detail(spark, folder))


def rolling_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each account's trailing 7-day and 30-day rouble turnover on its active days."""
    detail = read_detail(spark, folder)
    daily_turnover = turnover.compute_daily_turnover(
        detail, postings.get_posting_period(detail.postings)
    )
    return turnover.compute_rolling_turnover(daily_turnover)


def average_daily_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each account's average, minimum and maximum rouble balance per month of the quarter."""
    return balance_reports.compute_monthly_averages(read_detail(spark, folder), QUARTER)


def fx_revaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Compare book and market values of the quarter's month-end foreign currency balances."""
    return balance_reports.revalue_foreign_balances(read_detail(spark, folder), QUARTER)


def currency_position(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the open position in each currency for every day of the quarter."""
    return balance_reports.compute_currency_positions(
        read_detail(spark, folder), QUARTER
    )


def negative_balance_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Find each account's periods of consecutive days with a negative balance in the quarter."""
    return balance_reports.find_negative_balance_periods(
        read_detail(spark, folder), QUARTER
    )
