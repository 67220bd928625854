"""Strict CSV handling: split lines into cells, parse typed values and serialize them.

Spark's CSV reader applies one schema to all files by position and is lenient about malformed
quotes and numbers. Ingestion needs per-file headers, the raw text of each bad line and the exact
rejection reason, so this module parses lines with built-in SQL expressions instead.

All functions take column names or SQL expressions as strings.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr

from ledgerflow.schemas import Field


@dataclass(frozen=True)
class DateFormat:
    """A date format: a regex with three groups and a replacement that puts them in ISO order."""

    name: str
    pattern: str
    as_iso: str


@dataclass(frozen=True)
class Dialect:
    """A CSV dialect: the delimiter and the accepted date and number formats."""

    separator: str
    date_formats: tuple[DateFormat, ...]
    exponents: bool = False


_YEAR_PATTERN = "((?!0000)[0-9]{4})"
_ONE_OR_TWO_DIGITS = "([0-9]{1,2})"
_TWO_DIGITS = "([0-9]{2})"

ISO_DATE = DateFormat(
    "yyyy-MM-dd", f"{_YEAR_PATTERN}-{_TWO_DIGITS}-{_TWO_DIGITS}", "$1-$2-$3"
)

EXTRACT_DIALECT = Dialect(
    ";",
    (
        DateFormat(
            "d.M.yyyy",
            f"{_ONE_OR_TWO_DIGITS}[.]{_ONE_OR_TWO_DIGITS}[.]{_YEAR_PATTERN}",
            "$3-$2-$1",
        ),
        DateFormat(
            "d-M-yyyy",
            f"{_ONE_OR_TWO_DIGITS}-{_ONE_OR_TWO_DIGITS}-{_YEAR_PATTERN}",
            "$3-$2-$1",
        ),
        DateFormat(
            "M/d/yyyy",
            f"{_ONE_OR_TWO_DIGITS}/{_ONE_OR_TWO_DIGITS}/{_YEAR_PATTERN}",
            "$3-$1-$2",
        ),
        ISO_DATE,
        DateFormat(
            "yyyyMMdd", f"{_YEAR_PATTERN}{_TWO_DIGITS}{_TWO_DIGITS}", "$1-$2-$3"
        ),
    ),
)
REPORT_DIALECT = Dialect(",", (ISO_DATE,), exponents=True)

# Possessive quantifiers never backtrack, so long cells match in linear time without stack growth.
QUOTED_CELL_PATTERN = '"[^"]*+(?:""[^"]*+)*+"'


def split_cells(line: str, dialect: Dialect) -> Column:
    """Split a line into an array of unquoted cells, or return null if its quoting is malformed.

    A cell may be enclosed in double quotes, with embedded quotes escaped by doubling.
    """
    separator = dialect.separator
    cell_pattern = f'({QUOTED_CELL_PATTERN}|[^"{separator}]*+)[{separator}]'
    terminated_line = f"concat({line}, '{separator}')"
    return expr(f"""
        CASE
          WHEN NOT contains({line}, '"') THEN split({line}, '[{separator}]')
          WHEN {_full_match_sql(terminated_line, f"(?:{cell_pattern})++")} THEN transform(
            regexp_extract_all({terminated_line}, '{cell_pattern}'),
            text -> IF(startswith(text, '"'),
                       replace(substring(text, 2, length(text) - 2), '""', '"'),
                       text))
        END""")


def parse_value(cell: str, sql_type: str, dialect: Dialect) -> Column:
    """Parse a cell as ``sql_type``, returning null if it is malformed or overflows the type.

    Dates and numbers are trimmed before parsing. Strings are never trimmed.
    """
    return expr(_parse_sql(cell, sql_type, dialect))


def parse_values(cells: Iterable[str], sql_type: str, dialect: Dialect) -> Column:
    """Parse cells of the same type into an array, sharing one parser to keep the plan small."""
    parse_expr = _parse_sql("cell", sql_type, dialect)
    return expr(f"transform(array({', '.join(cells)}), cell -> {parse_expr})")


def detect_date_format(cell: str, dialect: Dialect) -> Column:
    """Return the name of the date format a cell matches, even if the date itself is invalid."""
    text = f"trim({cell})"
    cases = (
        f"WHEN {_full_match_sql(text, f.pattern)} THEN '{f.name}'"
        for f in dialect.date_formats
    )
    return expr(f"CASE {' '.join(cases)} END")


def format_cell(field: Field, dialect: Dialect) -> Column:
    """Serialize a column as a CSV cell, writing null as empty and quoting only when required."""
    name = field.name
    if field.type == "string":
        quoted = f"""concat('"', replace({name}, '"', '""'), '"')"""
        text = f"""IF({name} RLIKE '["\\r\\n{dialect.separator}]', {quoted}, {name})"""
    elif field.type.startswith("decimal"):
        # Unlike a cast, this formats zero as 0E-8 regardless of the session's ANSI mode.
        text = f"format_string('%s', {name})"
    else:
        text = f"CAST({name} AS string)"
    return expr(f"IF({name} IS NULL, '', {text})")


def _parse_sql(cell: str, sql_type: str, dialect: Dialect) -> str:
    if sql_type == "string":
        return cell
    text = f"trim({cell})"
    if sql_type == "date":
        normalized = _iso_date_sql(text, dialect)
    elif sql_type.startswith("decimal"):
        normalized = _decimal_sql(text, dialect)
    else:
        normalized = f"IF({_full_match_sql(text, '-?[0-9]++')}, {text}, NULL)"
    return f"try_cast({normalized} AS {sql_type})"


def _full_match_sql(text: str, pattern: str) -> str:
    return rf"{text} RLIKE r'\A{pattern}\z'"


def _iso_date_sql(text: str, dialect: Dialect) -> str:
    cases = (
        f"WHEN {_full_match_sql(text, f.pattern)} THEN regexp_replace({text}, '{f.pattern}', '{f.as_iso}')"
        for f in dialect.date_formats
    )
    return f"CASE {' '.join(cases)} END"


def _decimal_sql(text: str, dialect: Dialect) -> str:
    plain_regex = "-?[0-9]++(?:[.][0-9]++)?"
    if not dialect.exponents:
        return f"IF({_full_match_sql(text, plain_regex)}, {text}, NULL)"
    # Handle extreme exponents before casting, because a cast would expand them digit by digit.
    zero_regex = (
        f"(?:-?0++(?:[.]0++)?[eE][-+]?[0-9]++|{plain_regex}[eE]-0*+[0-9]{{6,}})"
    )
    bounded_regex = f"{plain_regex}(?:[eE][-+]?0*[0-9]{{1,5}})?"
    return f"IF({_full_match_sql(text, zero_regex)}, '0', IF({_full_match_sql(text, bounded_regex)}, {text}, NULL))"
