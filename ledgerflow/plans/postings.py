"""Split postings into legs and enrich them with point-in-time account attributes and rates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ledgerflow.functions.money import convert_amount
from ledgerflow.operators.skew import HotKeys
from ledgerflow.periods import Period
from ledgerflow.plans.rates import with_account_rate
from ledgerflow.sources.layers import DetailLayer

SIDES = ("credit", "debit")


def get_posting_period(postings: DataFrame) -> Period:
    """Return the period from the first to the last business day in the postings."""
    return Period.spanning(postings, "oper_date")


def find_hot_accounts(postings: DataFrame) -> HotKeys:
    """Find skewed accounts with too many legs for one task, such as the bank's own accounts."""
    return HotKeys(explode_legs(postings), ["account_rk"])


def explode_legs(postings: DataFrame) -> DataFrame:
    """Explode each posting into two legs with side, account, counterparty and amount (one scan)."""
    legs = postings.selectExpr("*", "explode(array(true, false)) AS is_credit")
    return legs.selectExpr(
        "* EXCEPT (credit_account_rk, debit_account_rk, credit_amount, debit_amount)",
        "IF(is_credit, 'credit', 'debit') AS side",
        "IF(is_credit, credit_account_rk, debit_account_rk) AS account_rk",
        "IF(is_credit, debit_account_rk, credit_account_rk) AS counterparty_rk",
        "IF(is_credit, credit_amount, debit_amount) AS amount",
    )


def convert_legs_to_roubles(detail: DetailLayer) -> DataFrame:
    """Convert each leg to roubles using the account version and rate on its posting date."""
    period = get_posting_period(detail.postings)
    hot_keys = find_hot_accounts(detail.postings)
    account_cols = ["ledger_account", "currency_code"]
    enriched = with_account_rate(
        explode_legs(detail.postings),
        detail,
        period,
        account_cols,
        "oper_date",
        hot_keys,
    )
    return enriched.select(
        "oper_date",
        "side",
        "account_rk",
        "counterparty_rk",
        *account_cols,
        "amount",
        "rate",
        expr("quoted_rate IS NULL AS rate_defaulted"),
        convert_amount("amount").alias("amount_rub"),
    )


def join_posting_rates(
    detail: DetailLayer, columns: Sequence[str] = (), sides: Sequence[str] = SIDES
) -> DataFrame:
    """Add each side's rate and account ``columns``, prefixed by side (e.g. ``credit_rate``)."""
    postings = detail.postings
    period = get_posting_period(postings)
    hot_keys = find_hot_accounts(postings)
    for side in sides:
        legs = postings.selectExpr("*", f"{side}_account_rk AS account_rk")
        postings = with_account_rate(
            legs, detail, period, columns, "oper_date", hot_keys
        ).selectExpr(
            *postings.columns,
            *(f"{name} AS {side}_{name}" for name in ("rate", *columns)),
        )
    return postings
