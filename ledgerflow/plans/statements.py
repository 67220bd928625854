"""Accounting reports built from postings: account statements and ledger correspondence."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ledgerflow.functions.money import zero_if_null, total
from ledgerflow.operators.joins import union_all
from ledgerflow.operators.sequences import OrderedPartitions, with_row_id
from ledgerflow.plans.accounts import join_account_version
from ledgerflow.plans.postings import (
    find_hot_accounts,
    explode_legs,
    get_posting_period,
    join_posting_rates,
)
from ledgerflow.sources.layers import DetailLayer

_STATEMENT_LINE_COLUMNS = ("oper_date", "received_at", "is_debit", "counterparty_rk")


def build_account_statements(detail: DetailLayer, opening_date: date) -> DataFrame:
    """Return every leg after ``opening_date`` with its per-account line number and running balance.

    The running balance starts from the source balance on that date and is never reset. A leg with
    no valid account version on its date, or with an unknown account side, leaves it unchanged.
    """
    postings = detail.postings.filter(f"oper_date > DATE'{opening_date}'")
    period = get_posting_period(postings)
    hot_accounts = find_hot_accounts(postings)
    legs = explode_legs(with_row_id(postings))
    legs_with_direction = join_account_version(
        legs, detail.accounts, period, ["direction"], "oper_date", hot_accounts
    )
    lines = legs_with_direction.selectExpr("*", "NOT is_credit AS is_debit").selectExpr(
        "account_rk",
        *_STATEMENT_LINE_COLUMNS,
        "amount IS NULL AS lacks_amount",
        "amount",
        "row_id",
        "IF(is_debit, direction, -direction) AS effect",
    )
    # The opening balance has a null date, so it sorts before the account's first line.
    opening_balances = detail.balances.filter(
        f"on_date = DATE'{opening_date}'"
    ).selectExpr("account_rk", "balance_out AS amount", "1 AS effect")
    order_by = [*_STATEMENT_LINE_COLUMNS, "lacks_amount", "amount", "row_id"]
    statements = OrderedPartitions.of(
        union_all([lines, opening_balances]), ["account_rk"], order_by, hot_accounts
    ).with_running(
        {
            "line_no": ("sum", "int(row_id IS NOT NULL)"),
            "balance": (
                "sum",
                "CASE effect WHEN 1 THEN amount WHEN -1 THEN -amount END",
            ),
        }
    )
    return statements.rows.filter("row_id IS NOT NULL").select(
        "account_rk",
        "line_no",
        "oper_date",
        "received_at",
        expr("IF(is_debit, 'debit', 'credit') AS side"),
        "counterparty_rk",
        "amount",
        zero_if_null("balance").alias("running_balance"),
    )


def compute_ledger_correspondence(detail: DetailLayer) -> DataFrame:
    """Aggregate postings by month and by pair of debit and credit ledger accounts."""
    return (
        join_posting_rates(detail, ["ledger_account"])
        .groupBy(
            expr("trunc(oper_date, 'month') AS month_start"),
            expr("debit_ledger_account AS debit_ledger"),
            expr("credit_ledger_account AS credit_ledger"),
        )
        .agg(
            expr("count(*) AS postings"),
            total("debit_amount * debit_rate").alias("debit_rub"),
            total("credit_amount * credit_rate").alias("credit_rub"),
        )
    )
