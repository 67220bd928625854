"""Serialize trial balances to CSV and validate CSV files before import."""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, expr, struct, translate

from ledgerflow.functions.cells import REPORT_DIALECT, format_cell
from ledgerflow.functions.constraints import NULL_VALUE, TOO_LONG, breaks
from ledgerflow.operators import delimited
from ledgerflow.operators.claims import resolve_claims_in_order
from ledgerflow.operators.joins import union_all, semi_join, without_match
from ledgerflow.schemas import FAILED, REPORT, SUCCESS
from ledgerflow.sources.scratch import materialize

HEADER_LINE = REPORT_DIALECT.separator.join(REPORT.columns)

# File-level reject reasons in priority order. The first one found anywhere in a file is reported.
_REJECT_REASONS = delimited.header_array_sql(
    [
        "bad_encoding",
        "bad_header",
        "cell_count",
        "bad_value",
        "null_value",
        "repeated_key",
    ]
)


def format_csv_line() -> Column:
    """Format a report row as a CSV line."""
    cells = (format_cell(field, REPORT_DIALECT) for field in REPORT.fields)
    return concat_ws(REPORT_DIALECT.separator, *cells)


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse and validate CSV lines, setting a reject ``reason`` on the invalid ones.

    Returns one typed row per data line (``is_data``) and one row per file header. Headers are
    matched to columns regardless of case and order, and missing columns are null.
    """
    known_columns_sql = delimited.header_array_sql(REPORT.columns)
    lowercase_line = translate("line_text", ascii_uppercase, ascii_lowercase)
    layouts = delimited.resolve_file_layouts(
        delimited.headers(
            lines.withColumn("line_text", lowercase_line), REPORT_DIALECT
        ),
        REPORT.columns,
        is_usable=expr(
            f"size(array_intersect(names, {known_columns_sql})) = size(names)"
        ),
    )
    cells = delimited.extract_cells(lines, layouts, REPORT.columns, REPORT_DIALECT)
    reject_conditions = {
        "bad_header": col("bad_header"),
        "cell_count": col("bad_cell_count"),
        "bad_value": delimited.has_parse_error(REPORT.fields)
        | breaks(REPORT.fields, TOO_LONG),
        "null_value": breaks(REPORT.fields, NULL_VALUE),
    }
    parsed = delimited.parse_cells(cells, REPORT.fields, REPORT_DIALECT)
    data_rows = delimited.with_reject_reason(parsed, reject_conditions)
    files = lines.groupBy("file_id").agg(
        expr("every(is_valid_utf8(line_text)) AS is_utf8")
    )
    file_reason_sql = (
        "IF(is_utf8, IF(is_usable, NULL, 'bad_header'), 'bad_encoding') AS reason"
    )
    return union_all(
        [
            data_rows.selectExpr(
                "file_id", "true AS is_data", "reason", *REPORT.columns
            ),
            files.join(layouts, "file_id", "left").selectExpr(
                "file_id", "false AS is_data", file_reason_sql
            ),
        ]
    )


def decide_file_imports(
    validated_lines: DataFrame,
    key_columns: Sequence[str],
    existing_rows: DataFrame | None = None,
) -> DataFrame:
    """Return the import status and reject reason of each file, assuming they are imported in order.

    Each file is imported atomically, so the keys of a rejected file do not block later files.
    """
    first_reason = expr(
        f"min_by(reason, array_position({_REJECT_REASONS}, reason)) AS fault"
    )
    files = materialize(
        validated_lines.groupBy("file_id", "is_data", *key_columns)
        .agg(expr("count_if(is_data) AS data_lines"), first_reason)
        .selectExpr(
            "*", "coalesce(fault, IF(data_lines > 1, 'repeated_key', NULL)) AS reason"
        )
        .groupBy("file_id")
        .agg(expr("sum(data_lines) AS data_lines"), first_reason)
    )
    row_key = struct(*key_columns).alias("row_key")
    keys = validated_lines.filter("is_data").select("file_id", row_key)
    candidates = files.filter("fault IS NULL")
    if existing_rows is not None:
        conflicting_keys = semi_join(keys, existing_rows.select(row_key), "row_key")
        candidates = materialize(without_match(candidates, conflicting_keys, "file_id"))
    accepted = resolve_claims_in_order(
        semi_join(keys, candidates, "file_id"), "file_id", "row_key"
    )
    flagged_files = files.join(
        accepted.selectExpr("file_id", "true AS admitted"), "file_id", "left"
    )
    reason_sql = "coalesce(fault, IF(admitted OR data_lines = 0, NULL, 'key_exists'))"
    return flagged_files.selectExpr("*", f"{reason_sql} AS reason").selectExpr(
        "file_id",
        f"IF(reason IS NULL, '{SUCCESS}', '{FAILED}') AS status",
        "reason",
        "data_lines",
        "IF(reason IS NULL, data_lines, 0) AS rows_imported",
    )


def get_imported_rows(
    validated_lines: DataFrame, file_statuses: DataFrame
) -> DataFrame:
    """Return the report rows of the files accepted for import."""
    accepted_files = file_statuses.filter(f"status = '{SUCCESS}'")
    return semi_join(
        validated_lines.filter("is_data"), accepted_files, "file_id"
    ).selectExpr(*REPORT.columns)
