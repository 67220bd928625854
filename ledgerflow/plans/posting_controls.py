"""Posting controls: missing accounts and rates, unbalanced legs, duplicates and reversals."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ledgerflow.functions.accounts import ledger_account
from ledgerflow.functions.money import to_money, total
from ledgerflow.operators.joins import salted_join, materialize_unless_small
from ledgerflow.operators.keys import find_duplicate_keys
from ledgerflow.operators.sampling import stratified_sample
from ledgerflow.operators.sequences import OrderedPartitions, with_row_id
from ledgerflow.operators.skew import HotKeys
from ledgerflow.operators.versions import get_versions_as_of
from ledgerflow.plans.accounts import join_account_version
from ledgerflow.plans.postings import (
    explode_legs,
    get_posting_period,
    join_posting_rates,
)
from ledgerflow.plans.rates import with_account_rate
from ledgerflow.plans.turnover import compute_native_turnover
from ledgerflow.schemas import ACCOUNTS, POSTINGS
from ledgerflow.sources.layers import DetailLayer
from ledgerflow.sources.scratch import materialize

_BOOKING_KEY = (
    "oper_date",
    "credit_account_rk",
    "debit_account_rk",
    "credit_amount",
    "debit_amount",
)


def summarize_defaulted_rates(detail: DetailLayer) -> DataFrame:
    """Summarize legs whose rate defaulted to 1, by day and cause, excluding known rouble legs."""
    daily_totals = (
        explode_legs(detail.postings)
        .groupBy("oper_date", "account_rk")
        .agg(expr("count(*) AS legs"), total("abs(amount)").alias("amount"))
    )
    period = get_posting_period(detail.postings)
    known_accounts = detail.accounts.selectExpr(
        "account_rk", "true AS is_known"
    ).distinct()
    cause_expr = """
        CASE
          WHEN is_known IS NULL THEN 'unknown_account'
          WHEN currency_rk IS NULL THEN 'account_not_valid'
          WHEN has_rate_version IS NULL THEN 'no_rate'
          ELSE 'null_rate'
        END AS cause"""
    return (
        with_account_rate(daily_totals, detail, period, ["is_rouble"], day="oper_date")
        .filter("quoted_rate IS NULL AND is_rouble IS NOT TRUE")
        .join(known_accounts, "account_rk", "left")
        .groupBy("oper_date", expr(cause_expr))
        .agg(
            expr("sum(legs) AS legs"),
            expr("count(*) AS accounts"),
            total("amount").alias("amount"),
        )
    )


def find_unmatched_accounts(detail: DetailLayer) -> DataFrame:
    """Find accounts posted to on days with no effective version. Balances omit this turnover."""
    period = get_posting_period(detail.postings)
    daily_turnover = join_account_version(
        compute_native_turnover(detail.postings), detail.accounts, period, ["direction"]
    )
    account_lifetimes = detail.accounts.groupBy("account_rk").agg(
        expr("min(data_actual_date) AS opened"),
        expr("max(data_actual_end_date) AS closed"),
    )
    kind_expr = """
        CASE
          WHEN opened IS NULL THEN 'unknown'
          WHEN on_date < opened THEN 'before_opening'
          WHEN on_date > closed THEN 'after_closing'
          ELSE 'in_gap'
        END AS kind"""
    return (
        daily_turnover.filter("direction IS NULL")
        .join(account_lifetimes, "account_rk", "left")
        .groupBy("account_rk", expr(kind_expr))
        .agg(
            expr("sum(legs) AS legs"),
            expr("min(on_date) AS first_date"),
            expr("max(on_date) AS last_date"),
            total("credit_amount").alias("credit_amount"),
            total("debet_amount").alias("debit_amount"),
        )
    )


def check_double_entry(detail: DetailLayer, tolerance: int = 1) -> DataFrame:
    """Total daily rouble credits and debits, and count postings unbalanced beyond ``tolerance``."""
    # The exact products have precision 38. Dropping one unused digit leaves room to subtract them
    # without losing scale.
    rouble_amounts = join_posting_rates(detail).selectExpr(
        "oper_date",
        "CAST(credit_amount * credit_rate AS decimal(37,16)) AS credit",
        "CAST(debit_amount * debit_rate AS decimal(37,16)) AS debit",
    )
    daily_totals = rouble_amounts.groupBy("oper_date").agg(
        expr("count(*) AS postings"),
        expr("count_if(credit IS NULL OR debit IS NULL) AS incomplete"),
        expr(f"count_if(abs(debit - credit) > {tolerance}) AS unbalanced"),
        total("credit").alias("credit_rub"),
        total("debit").alias("debit_rub"),
    )
    return daily_totals.withColumn("difference", to_money("debit_rub - credit_rub"))


def find_duplicate_postings(postings: DataFrame) -> DataFrame:
    """Find duplicate postings, with their delivery count and first and last arrival times."""
    return find_duplicate_keys(
        postings,
        _BOOKING_KEY,
        expr("count(DISTINCT received_at) AS deliveries"),
        expr("min(received_at) AS first_received_at"),
        expr("max(received_at) AS last_received_at"),
    ).withColumnRenamed("row_count", "copies")


def match_reversals(postings: DataFrame) -> DataFrame:
    """Match each reversal to the earliest unreversed original posted no later than it, if any.

    This is FIFO matching per account pair and absolute amounts, implemented with running counts.
    A reversal is unmatched exactly when it takes the excess of reversals over originals to a new
    running maximum. Otherwise, the nth matched reversal is paired with the nth original.
    """
    match_keys = ["credit_account_rk", "debit_account_rk", "credit_size", "debit_size"]
    same_sign_postings = postings.filter(
        "(credit_amount > 0 AND debit_amount > 0) OR (credit_amount < 0 AND debit_amount < 0)"
    ).selectExpr(
        "*",
        "abs(credit_amount) AS credit_size",
        "abs(debit_amount) AS debit_size",
        "credit_amount < 0 AS is_reversal",
    )
    hot_keys = HotKeys(same_sign_postings, match_keys)
    reversal_keys = materialize_unless_small(
        same_sign_postings.filter("is_reversal").select(*match_keys).distinct()
    )
    candidates = salted_join(
        with_row_id(same_sign_postings),
        reversal_keys,
        match_keys,
        "left_semi",
        hot_keys,
    )
    order_cols = ["oper_date", "received_at", "is_reversal", "row_id"]
    running_counts = OrderedPartitions.of(
        materialize(candidates), match_keys, order_cols, hot_keys
    ).with_running(
        {
            "reversals": ("sum", "int(is_reversal)"),
            "originals": ("sum", "int(NOT is_reversal)"),
        }
    )
    originals = running_counts.rows.filter("NOT is_reversal").selectExpr(
        *match_keys,
        "originals AS ticket",
        "oper_date AS original_oper_date",
        "received_at AS original_received_at",
    )
    max_excess_agg = {"record": ("max", "reversals - originals")}
    reversals = (
        running_counts.with_running(max_excess_agg, include_current=False)
        .rows.filter("is_reversal")
        .selectExpr("*", "reversals - greatest(record, 0) AS served")
        # Give each unmatched reversal a distinct negative join key that matches no original.
        .selectExpr("*", "IF(served <= originals, served, -reversals) AS ticket")
    )
    return reversals.join(originals, [*match_keys, "ticket"], "left").select(
        *POSTINGS.columns, "original_oper_date", "original_received_at"
    )


def find_dormant_accounts(
    detail: DetailLayer, as_of: date, idle_days: int = 30
) -> DataFrame:
    """Find open accounts inactive for at least ``idle_days``, with their latest source balance."""
    accounts = detail.accounts.select(
        *ACCOUNTS.key, "data_actual_end_date", "account_number"
    )
    last_activity = (
        explode_legs(detail.postings.filter(f"oper_date <= DATE'{as_of}'"))
        .filter("amount != 0")
        .groupBy("account_rk")
        .agg(expr("max(oper_date) AS last_moved"))
    )
    latest_balances = (
        detail.balances.filter(f"on_date <= DATE'{as_of}' AND balance_out IS NOT NULL")
        .groupBy("account_rk")
        .agg(
            expr("max(on_date) AS balance_date"),
            expr("max_by(balance_out, on_date) AS balance_out"),
        )
    )
    return (
        get_versions_as_of(accounts, ACCOUNTS.versioning, as_of)
        .select("account_rk", ledger_account().alias("ledger_account"))
        .join(last_activity, "account_rk", "left")
        .selectExpr("*", f"datediff(DATE'{as_of}', last_moved) AS idle_days")
        .filter(f"last_moved IS NULL OR idle_days >= {idle_days}")
        .join(latest_balances, "account_rk", "left")
    )


def draw_audit_sample(
    postings: DataFrame, per_day: int = 25, seed: int = 0
) -> DataFrame:
    """Draw a reproducible sample stratified by business day, with each day's posting count."""
    sample = stratified_sample(postings, "oper_date", per_day, seed)
    return sample.withColumnRenamed("stratum_rows", "day_postings")
