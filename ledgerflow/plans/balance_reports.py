"""Daily balance reports, computed from constant-balance intervals rather than daily rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from ledgerflow.functions.money import convert_amount, to_money, total
from ledgerflow.functions.validity import explode_date_range
from ledgerflow.operators.intervals import (
    merge_adjacent,
    explode_to_given_days,
    explode_to_days,
)
from ledgerflow.operators.joins import union_all
from ledgerflow.operators.versions import expand_versions_by_day
from ledgerflow.periods import Period
from ledgerflow.plans.balances import (
    compute_closing_balances,
    build_intervals_from_detail,
    get_opening_balances,
)
from ledgerflow.plans.rates import with_currency_rate
from ledgerflow.plans.turnover import compute_daily_turnover
from ledgerflow.schemas import CURRENCIES
from ledgerflow.sources.layers import DetailLayer


def reconcile_balances(detail: DetailLayer, period: Period) -> DataFrame:
    """Reconcile rolled-forward balances with the source snapshot for the period's last day."""
    opening = get_opening_balances(detail, period.eve)
    turnover = compute_daily_turnover(detail, period)
    mart_balances = compute_closing_balances(
        detail.accounts, opening, turnover, period
    ).selectExpr("account_rk", "balance_out AS mart_balance")
    source_balances = detail.balances.filter(
        Period.day(period.last).holds("on_date")
    ).selectExpr("account_rk", "balance_out AS source_balance", "true AS in_source")
    return mart_balances.join(source_balances, "account_rk", "full").select(
        "account_rk",
        "mart_balance",
        "source_balance",
        to_money("source_balance - mart_balance").alias("difference"),
        expr("""
            CASE
              WHEN mart_balance IS NULL THEN 'only_in_source'
              WHEN in_source IS NULL THEN 'only_in_mart'
              WHEN source_balance IS NULL THEN 'source_null'
              WHEN source_balance = mart_balance THEN 'match'
              ELSE 'differs'
            END AS status"""),
    )


def compute_monthly_averages(detail: DetailLayer, period: Period) -> DataFrame:
    """Compute the average, minimum and maximum rouble balance per account and month.

    The average is over all days of the month, so days without a balance count as 0.
    """
    monthly_intervals = build_intervals_from_detail(detail, period).selectExpr(
        "*",
        "explode(sequence(trunc(valid_from, 'month'), valid_to, INTERVAL 1 MONTH)) AS month_start",
    )
    day_count_expr = "datediff(least(valid_to, last_day(month_start)), greatest(valid_from, month_start)) + 1"
    return (
        monthly_intervals.selectExpr("*", f"tinyint({day_count_expr}) AS days")
        .groupBy("month_start", "account_rk")
        .agg(
            expr("int(sum(days)) AS days_valid"),
            expr(
                "double(sum(balance_out_rub * days)) / day(last_day(month_start))"
                " AS average_balance_rub"
            ),
            expr("min(balance_out_rub) AS lowest_balance_rub"),
            expr("max(balance_out_rub) AS highest_balance_rub"),
        )
    )


def revalue_foreign_balances(detail: DetailLayer, period: Period) -> DataFrame:
    """Revalue foreign currency balances at each month-end rate and compare with book value.

    Missing rates stay null, because defaulting to 1 would produce a large, spurious revaluation.
    """
    intervals = build_intervals_from_detail(detail, period, "currency_rk", "is_rouble")
    foreign_balances = explode_to_given_days(
        intervals.filter("NOT is_rouble"), period.month_ends()
    )
    with_rates = with_currency_rate(foreign_balances, detail.rates, period)
    return with_rates.withColumn(
        "market_rub", convert_amount("balance_out", "quoted_rate")
    ).select(
        "on_date",
        "account_rk",
        "currency_rk",
        "balance_out",
        expr("balance_out_rub AS book_rub"),
        expr("quoted_rate AS rate"),
        "market_rub",
        to_money("market_rub - balance_out_rub").alias("revaluation_rub"),
    )


def compute_currency_positions(detail: DetailLayer, period: Period) -> DataFrame:
    """Compute the daily net position (assets minus liabilities) per currency, in that currency."""
    # Pre-aggregate intervals with the same bounds so that fewer rows are exploded into days.
    interval_totals = (
        build_intervals_from_detail(detail, period, "currency_rk")
        .groupBy("currency_rk", "valid_from", "valid_to")
        .agg(
            expr("count(*) AS accounts"),
            total("balance_out", where="direction = 1").alias("assets"),
            total("balance_out", where="direction = -1").alias("liabilities"),
        )
    )
    positions = (
        explode_to_days(interval_totals)
        .groupBy("on_date", "currency_rk")
        .agg(
            expr("sum(accounts) AS accounts"),
            total("assets").alias("assets"),
            total("liabilities").alias("liabilities"),
        )
    )
    currency_codes = expand_versions_by_day(
        detail.currencies, CURRENCIES.versioning, period, ["code_iso_char"]
    )
    return positions.join(currency_codes, ["on_date", "currency_rk"], "left").select(
        "on_date",
        "currency_rk",
        "code_iso_char",
        "accounts",
        "assets",
        "liabilities",
        to_money("assets - liabilities").alias("net_position"),
    )


def find_negative_balance_periods(detail: DetailLayer, period: Period) -> DataFrame:
    """Find each run of consecutive days with a negative balance, along with its minimum balance."""
    negative_intervals = build_intervals_from_detail(detail, period).filter(
        "balance_out < 0"
    )
    negative_periods = merge_adjacent(
        negative_intervals,
        ["account_rk"],
        expr("min(struct(balance_out, valid_from)) AS lowest"),
    )
    return negative_periods.selectExpr(
        "account_rk",
        "valid_from AS first_day",
        "valid_to AS last_day",
        "datediff(valid_to, valid_from) + 1 AS days",
        "lowest.balance_out AS lowest_balance",
        "lowest.valid_from AS lowest_on",
        f"valid_to = DATE'{period.last}' AS ongoing",
    )


def compute_control_totals(
    turnover: DataFrame, balances: DataFrame, period: Period
) -> DataFrame:
    """Compute daily row counts and rouble totals for both marts, including days with no data."""
    date_spine = turnover.sparkSession.range(1).select(
        explode_date_range(lit(period.first), lit(period.last)).alias("on_date")
    )
    combined = union_all(
        [
            date_spine,
            turnover.withColumnRenamed("account_rk", "moved_account"),
            balances.withColumnRenamed("account_rk", "valid_account"),
        ]
    )
    return (
        combined.filter(period.holds("on_date"))
        .groupBy("on_date")
        .agg(
            expr("count(moved_account) AS turnover_rows"),
            total("credit_amount_rub").alias("credit_rub"),
            total("debet_amount_rub").alias("debit_rub"),
            expr("count(valid_account) AS balance_rows"),
            total("balance_out_rub").alias("balance_rub"),
        )
    )
