"""Column expressions derived from an account's number, side and currency code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, substring, when

# Account side codes are Cyrillic (U+0410 and U+041F). The identical-looking Latin A is not valid.
ASSET = "А"
LIABILITY = "П"

# Legacy and current numeric currency codes for the rouble.
ROUBLE_CODES = ("810", "643")

LEDGER_ACCOUNT_LENGTH = 5


def ledger_account(account_number: str = "account_number") -> Column:
    """Extract the ledger account prefix from an account number."""
    return substring(account_number, 1, LEDGER_ACCOUNT_LENGTH)


def is_rouble(currency_code: str = "currency_code") -> Column:
    """Return true for a rouble currency code. All other codes are foreign currencies."""
    return col(currency_code).isin(*ROUBLE_CODES)


def currency_class(currency_code: str = "currency_code") -> Column:
    """Return the trial balance currency class: 'rub' for roubles, 'val' for foreign currency."""
    return when(is_rouble(currency_code), "rub").otherwise("val")


def direction(side: str = "char_type") -> Column:
    """Return the sign of a debit: 1 for assets, -1 for liabilities, 0 for an unknown side."""
    return expr(
        f"CASE {side} WHEN '{ASSET}' THEN 1 WHEN '{LIABILITY}' THEN -1 ELSE 0 END"
    )


def signed_movement(debit: str, credit: str) -> Column:
    """Return the net balance change, signed by ``direction``, or null for an unknown side."""
    when_clauses = f"WHEN 1 THEN {debit} - {credit} WHEN -1 THEN {credit} - {debit}"
    return expr(f"CASE direction {when_clauses} END")
