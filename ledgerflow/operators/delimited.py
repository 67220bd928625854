"""Parse lines of delimited files into typed columns, using each file's own header.

Input DataFrames have the columns ``file_id``, ``line_no`` and ``line_text``. Line 1 of each file
is the header; all other non-empty lines are data lines.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from itertools import groupby
from operator import attrgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, explode, expr, when

from ledgerflow.functions.cells import Dialect, parse_value, parse_values, split_cells
from ledgerflow.functions.constraints import any_of
from ledgerflow.operators.joins import salted_join
from ledgerflow.schemas import Field

IS_DATA_LINE = "line_no != 1 AND line_text != ''"

# Above this many fields of one type, parse in a loop: unrolled code takes seconds to compile.
_MAX_UNROLLED_FIELDS = 4


def headers(lines_df: DataFrame, dialect: Dialect) -> DataFrame:
    """Parse line 1 of each file into header ``names``, or null if its quoting is malformed."""
    headers_df = lines_df.filter("line_no = 1").withColumn(
        "names", split_cells("line_text", dialect)
    )
    return headers_df.drop("line_no", "line_text")


def header_array_sql(names: Iterable[str]) -> str:
    """Build a SQL array literal of header names to compare with a file's ``names``."""
    quoted_names = ", ".join(f"'{name}'" for name in names)
    return f"array({quoted_names})"


def resolve_file_layouts(
    headers_df: DataFrame, header_names: Iterable[str], is_usable: Column
) -> DataFrame:
    """Return each file's ``is_usable`` flag, column count and the positions of ``header_names``.

    A duplicate header name resolves to its first occurrence.
    """
    positions = ", ".join(
        f"int(array_position(names, '{name}')) - 1" for name in header_names
    )
    return headers_df.filter("names IS NOT NULL").select(
        "file_id",
        is_usable.alias("is_usable"),
        expr("size(names) AS width"),
        expr(f"array({positions}) AS positions"),
    )


def extract_cells(
    lines_df: DataFrame, layouts_df: DataFrame, columns: Iterable[str], dialect: Dialect
) -> DataFrame:
    """Split data lines into cells named by ``columns``, which must follow the layout's order.

    ``<column>_text`` holds the raw cell (null if empty), and ``<column>_absent`` is true if the
    file has no such header. ``bad_header`` and ``bad_cell_count`` flag unreadable lines.
    The join is salted so that a large file stays distributed across tasks.
    """
    split_df = salted_join(
        lines_df.filter(IS_DATA_LINE), layouts_df, ["file_id"], "left"
    )
    split_df = split_df.withColumn("cells", split_cells("line_text", dialect))
    cell_exprs = []
    for index, column in enumerate(columns):
        cell_exprs.append(
            f"nullif(get(cells, positions[{index}]), '') AS {column}_text"
        )
        cell_exprs.append(f"positions[{index}] < 0 AS {column}_absent")
    return split_df.selectExpr(
        *lines_df.columns,
        "is_usable IS NOT TRUE AS bad_header",
        "(cells IS NOT NULL AND size(cells) = width) IS NOT TRUE AS bad_cell_count",
        *cell_exprs,
    )


def parse_cells(
    cells_df: DataFrame, fields: Iterable[Field], dialect: Dialect
) -> DataFrame:
    """Add a typed column named after each field, with null where the cell fails to parse."""
    parsed_cols = {}
    for sql_type, group in groupby(
        sorted(fields, key=attrgetter("type")), attrgetter("type")
    ):
        text_cols = {field.name: f"{field.name}_text" for field in group}
        if sql_type == "string" or len(text_cols) <= _MAX_UNROLLED_FIELDS:
            parsed_cols |= {
                name: parse_value(text_col, sql_type, dialect)
                for name, text_col in text_cols.items()
            }
        else:
            array_col = f"{min(text_cols)}_and_alike"
            cells_df = cells_df.withColumn(
                array_col, parse_values(text_cols.values(), sql_type, dialect)
            )
            parsed_cols |= {
                name: expr(f"{array_col}[{index}]")
                for index, name in enumerate(text_cols)
            }
    return cells_df.withColumns(parsed_cols)


def has_parse_error(fields: Iterable[Field]) -> Column:
    """Return a condition that is true if any field has a non-empty cell that failed to parse."""
    return any_of(
        f"{field.name}_text IS NOT NULL AND {field.name} IS NULL" for field in fields
    )


def with_reject_reason(df: DataFrame, reject_rules: Mapping[str, Column]) -> DataFrame:
    """Add a ``reason`` column with the name of the first matching rule, or null if none match."""
    reason = coalesce(
        *(when(condition, name) for name, condition in reject_rules.items())
    )
    # The generator blocks predicate pushdown. Otherwise a later filter on the reason would be
    # pushed below the parsing and split the line again for every cell it tests.
    return df.withColumn("reason", explode(array(reason)))
