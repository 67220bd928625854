"""Column expressions that check a table's row-level constraints, since Parquet enforces none."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import Column
from pyspark.sql.functions import expr

from ledgerflow.schemas import Field

NULL_VALUE = "null_value"
TOO_LONG = "too_long"
NOT_ALLOWED = "not_allowed"
ROW_RULES = (NULL_VALUE, TOO_LONG, NOT_ALLOWED)
DUPLICATE_KEY = "repeated_key"


def breaks(fields: Iterable[Field], rule: str) -> Column:
    """Return true for rows where any of the fields violates ``rule``."""
    return any_of(
        condition
        for name, _, condition in _iter_constraint_checks(fields)
        if name == rule
    )


def violations(fields: Iterable[Field]) -> Column:
    """Return a row's constraint violations as an array of (``rule``, ``column_name``) structs."""
    check_exprs = (
        f"IF({condition}, struct('{rule}' AS rule, '{column}' AS column_name), NULL)"
        for rule, column, condition in _iter_constraint_checks(fields)
    )
    array_expr = f"CAST(array({', '.join(check_exprs)}) AS array<struct<rule: string, column_name: string>>)"
    return expr(f"array_compact({array_expr})")


def any_of(conditions: Iterable[str]) -> Column:
    """Combine SQL predicates with OR, returning false if there are none."""
    return expr(" OR ".join(f"({condition})" for condition in conditions) or "false")


def _iter_constraint_checks(fields: Iterable[Field]) -> Iterator[tuple[str, str, str]]:
    for field in fields:
        if not field.nullable:
            yield NULL_VALUE, field.name, f"{field.name} IS NULL"
        if field.length is not None:
            yield TOO_LONG, field.name, f"length({field.name}) > {field.length}"
        if field.allowed:
            values = ", ".join(f"'{value}'" for value in field.allowed)
            yield NOT_ALLOWED, field.name, f"{field.name} NOT IN ({values})"
