"""Exact decimal arithmetic for monetary amounts.

Amounts are decimals, so sums do not depend on partitioning. Casting to a smaller scale rounds
half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from ledgerflow.schemas import MONEY


def to_money(amount: str) -> Column:
    """Cast a column or SQL expression to the ``MONEY`` type, rounding to 8 decimal places."""
    return expr(f"CAST({amount} AS {MONEY})")


def zero_if_null(amount: str) -> Column:
    """Cast an amount to the ``MONEY`` type, replacing null with 0."""
    return to_money(f"coalesce({amount}, 0)")


def total(amount: str, where: str | None = None) -> Column:
    """Sum an amount over the rows matching ``where``, returning 0 instead of null."""
    return zero_if_null(
        f"sum({amount}) FILTER (WHERE {where})" if where else f"sum({amount})"
    )


def convert_amount(amount: str, rate: str = "rate") -> Column:
    """Multiply an amount by a rate, rounding the product once to 8 decimal places.

    The amount is cast to ``MONEY`` first. With a wider decimal, such as a sum, the product would
    exceed 38 digits of precision and Spark would silently reduce its scale.
    """
    return to_money(f"CAST({amount} AS {MONEY}) * {rate}")


def round_to_kopecks(amount: str) -> Column:
    """Round an amount to 2 decimal places, keeping the ``MONEY`` type."""
    return to_money(f"round({amount}, 2)")
