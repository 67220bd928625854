"""One query per step from postings to the trial balance, for tracing a figure's lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from ledgerflow.functions import accounts as account_functions
from ledgerflow.functions.money import (
    convert_amount,
    zero_if_null,
    round_to_kopecks,
    total,
)
from ledgerflow.functions.validity import valid_during, valid_on
from ledgerflow.operators.intervals import explode_to_days
from ledgerflow.operators.keys import count_row_occurrences
from ledgerflow.periods import Period
from ledgerflow.plans import accounts, balances, rates, trial_balance, turnover
from ledgerflow.plans.postings import explode_legs, get_posting_period
from ledgerflow.queries.context import JANUARY, QUARTER, read_detail, read_table
from ledgerflow.schemas import ACCOUNTS, POSTINGS
from ledgerflow.sources.layers import DetailLayer

# Postings


def date_slice(spark: SparkSession, folder: str) -> DataFrame:
    """Return the postings used to build January's marts."""
    return read_table(spark, folder, POSTINGS).filter(JANUARY.holds("oper_date"))


def order_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Count postings per business day, ordered by date."""
    posting_dates = read_table(spark, folder, POSTINGS).select("oper_date")
    return count_row_occurrences(posting_dates, "postings").orderBy("oper_date")


def report_period(spark: SparkSession, folder: str) -> DataFrame:
    """Return the reporting period (the previous calendar month) for each business day."""
    return order_by_date(spark, folder).selectExpr(
        "oper_date AS report_date",
        "trunc(add_months(oper_date, -1), 'month') AS from_date",
        "last_day(add_months(oper_date, -1)) AS to_date",
    )


def limit_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 100 postings by debit amount."""
    postings = read_table(spark, folder, POSTINGS)
    return postings.orderBy(desc("debit_amount"), *postings.columns).limit(100)


# Accounts and rates


def valid_on_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return all account versions valid at the end of January, including overlapping ones."""
    return read_table(spark, folder, ACCOUNTS).filter(
        valid_on(ACCOUNTS.versioning, JANUARY.last)
    )


def period_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Return all account versions that overlap January, the candidates for its report."""
    return read_table(spark, folder, ACCOUNTS).filter(
        valid_during(ACCOUNTS.versioning, JANUARY)
    )


def date_spine(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per account and valid day in January, with its asset or liability side."""
    versions = read_table(spark, folder, ACCOUNTS)
    return explode_to_days(
        accounts.build_account_timeline(versions, JANUARY, ["char_type"])
    )


def currency_class(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each account version as rouble or foreign currency for the report."""
    class_column = account_functions.currency_class().alias("currency_class")
    return read_table(spark, folder, ACCOUNTS).select(
        *ACCOUNTS.key, "currency_code", class_column
    )


def string_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Count account versions per ledger account (the account number prefix)."""
    versions = accounts.with_derived_account_columns(
        read_table(spark, folder, ACCOUNTS)
    )
    return count_row_occurrences(versions.select("ledger_account"), "versions")


def ledger_prefix_join(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account version with the chapter and name of its ledger account."""
    detail = read_detail(spark, folder)
    ledger_columns = ["chapter", "ledger_account_name"]
    joined = accounts.join_ledger_dictionary(
        accounts.with_derived_account_columns(detail.accounts),
        detail.ledger,
        ledger_columns,
    )
    return joined.select(*ACCOUNTS.key, "ledger_account", *ledger_columns)


def point_in_time_join(spark: SparkSession, folder: str) -> DataFrame:
    """Join each source balance to its account's number, side and currency code as of that date."""
    detail = read_detail(spark, folder)
    period = Period.spanning(detail.balances, "on_date")
    account_columns = ["account_number", "char_type", "currency_code"]
    return accounts.join_account_version(
        detail.balances, detail.accounts, period, account_columns
    )


def fx_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Return each source balance with that day's exchange rate and its rouble value."""
    rouble_balances = _get_rouble_balances(read_detail(spark, folder))
    return rouble_balances.select(
        "on_date", "account_rk", "balance_out", "rate", "balance_out_rub"
    )


def null_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Return the source balances with a null amount or rate, defaulted to 0 and 1 respectively."""
    rouble_balances = _get_rouble_balances(read_detail(spark, folder))
    return rouble_balances.filter("balance_out IS NULL OR quoted_rate IS NULL").select(
        "on_date",
        "account_rk",
        zero_if_null("balance_out").alias("balance_out"),
        "rate",
    )


def round_money(spark: SparkSession, folder: str) -> DataFrame:
    """Return each source balance in roubles, both exact and rounded to kopecks as in the report."""
    return _get_rouble_balances(read_detail(spark, folder)).select(
        "on_date",
        "account_rk",
        "balance_out_rub",
        round_to_kopecks("balance_out_rub").alias("rounded"),
    )


def day_offset(spark: SparkSession, folder: str) -> DataFrame:
    """Return each closing source balance as the next day's opening balance."""
    return read_detail(spark, folder).balances.selectExpr(
        "date_add(on_date, 1) AS on_date", "account_rk", "balance_out AS balance_in"
    )


# Turnover and balances


def full_outer_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's daily credit and debit totals, with 0 for a side without postings."""
    return turnover.compute_native_turnover(read_table(spark, folder, POSTINGS))


def nonzero_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily totals kept in the turnover mart: those with a non-zero credit or debit."""
    return turnover.drop_zero_turnover(full_outer_merge(spark, folder))


def grouped_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Sum posting amounts per account and side across all dates, in the account's currency."""
    legs_by_side = explode_legs(read_table(spark, folder, POSTINGS)).groupBy(
        "account_rk", "side"
    )
    return legs_by_side.agg(total("amount").alias("amount"))


def rate_weighted_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Sum each account's rouble credits and debits across all dates, rounding only the totals."""
    detail = read_detail(spark, folder)
    daily_turnover = turnover.compute_native_turnover(detail.postings)
    period = get_posting_period(detail.postings)
    sums = (
        total(f"{side} * rate").alias(f"{side}_rub")
        for side in ("credit_amount", "debet_amount")
    )
    return (
        rates.with_account_rate(daily_turnover, detail, period)
        .groupBy("account_rk")
        .agg(*sums)
    )


def signed_movement(spark: SparkSession, folder: str) -> DataFrame:
    """Return the signed balance change for each turnover row of a valid account."""
    detail = read_detail(spark, folder)
    period = get_posting_period(detail.postings)
    carry_intervals = balances.build_carry_intervals(detail.accounts, period)
    movements = balances.build_turnover_movements(
        carry_intervals, turnover.compute_daily_turnover(detail, period)
    )
    change_columns = (
        zero_if_null(name).alias(name) for name in ("change", "change_rub")
    )
    return movements.select("on_date", "account_rk", "direction", *change_columns)


def running_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each account's balance on its valid days in the quarter, without stored marts."""
    intervals = balances.build_intervals_from_detail(
        read_detail(spark, folder), QUARTER
    )
    return explode_to_days(intervals).select(
        "on_date", "account_rk", "balance_out", "balance_out_rub"
    )


# Trial balance


def boundary_snapshot_join(spark: SparkSession, folder: str) -> DataFrame:
    """Return the opening and closing rouble balances of each account in January's report."""
    return _get_january_accounts(spark, folder).select(
        "account_rk", "balance_in", "balance_out"
    )


def date_range_join(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rouble turnover of each account in January's report."""
    return _get_january_accounts(spark, folder).select(
        "account_rk", "turn_deb", "turn_cre"
    )


def conditional_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Return the twelve unrounded totals for each row of January's report."""
    return trial_balance.sum_by_currency_class(_get_january_accounts(spark, folder))


def _get_rouble_balances(detail: DetailLayer) -> DataFrame:
    period = Period.spanning(detail.balances, "on_date")
    balances_with_rate = rates.with_account_rate(
        detail.balances.drop("currency_rk"), detail, period
    )
    return balances_with_rate.withColumn(
        "balance_out_rub", convert_amount("balance_out")
    )


def _get_january_accounts(spark: SparkSession, folder: str) -> DataFrame:
    detail = read_detail(spark, folder)
    measures = trial_balance.compute_measures_from_detail(detail, JANUARY)
    return trial_balance.get_reported_accounts(measures, detail.accounts, JANUARY)
