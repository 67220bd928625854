"""Validate the encoding of delivered files before they are parsed as text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, is_valid_utf8, lit

from ledgerflow.operators.sequences import with_row_id
from ledgerflow.schemas import FAILED, REPORT_LINES, SUCCESS
from ledgerflow.sources.deliveries import FILE_NAME_EXPRS, Inbox
from ledgerflow.sources.scratch import materialize
from ledgerflow.sources.warehouse import Warehouse


def check_encodings(warehouse: Warehouse, folder: str) -> DataFrame:
    """Check that every CSV file in a folder is valid UTF-8, and log the result for each file.

    Returns ``file_name``, ``feed``, ``file_id``, ``line_count``, ``bad_lines``, ``first_bad_line``
    and ``status``. Empty files pass, and non-CSV entries are logged as skipped.
    """
    with warehouse.audit.run("check_encodings", folder) as run:
        inbox = Inbox.at(warehouse.spark, folder, REPORT_LINES)
        empty_files = {
            name for name, reason in inbox.skipped.items() if reason == "empty"
        }
        warehouse.audit.record_skipped(
            {n: inbox.skipped[n] for n in inbox.skipped.keys() - empty_files}
        )
        file_names = lit(sorted(inbox.files.keys() | empty_files)).cast("array<string>")
        files_df = warehouse.spark.tvf.explode(file_names).toDF("file_name")
        results_df = materialize(
            files_df.join(_count_lines(inbox.text()), "file_name", "left").selectExpr(
                "file_name",
                *FILE_NAME_EXPRS,
                "coalesce(line_count, 0) AS line_count",
                "coalesce(bad_lines, 0) AS bad_lines",
                "first_bad_line",
                f"IF(first_bad_line IS NULL, '{SUCCESS}', '{FAILED}') AS status",
            )
        )
        audit_df = results_df.selectExpr(
            "status",
            "line_count AS rows_processed",
            "concat('line ', first_bad_line, ' is not UTF-8') AS error_message",
            "file_name AS note",
        )
        warehouse.audit.record_outcomes("check_file_encoding", audit_df)
        run.rows = len(inbox.files) + len(empty_files)
    return results_df


def _count_lines(text_df: DataFrame) -> DataFrame:
    """Count total and invalid lines per file, and find the first invalid line number.

    Pre-aggregates within each input split so that no lines are materialized or shuffled.
    """
    lines_df = with_row_id(text_df).withColumn("is_bad", ~is_valid_utf8("line_text"))
    split_counts_df = lines_df.groupBy("file_name", "split_start").agg(
        expr("count(*) AS lines"),
        expr("count_if(is_bad) AS bad_lines"),
        expr("max(row_id) - min(row_id) FILTER (WHERE is_bad) AS lines_after_bad"),
    )
    running_total = (
        "sum(lines) OVER (PARTITION BY file_name ORDER BY split_start) AS lines_so_far"
    )
    return (
        split_counts_df.selectExpr("*", running_total)
        .groupBy("file_name")
        .agg(
            expr("sum(lines) AS line_count"),
            expr("sum(bad_lines) AS bad_lines"),
            expr("min(lines_so_far - lines_after_bad) AS first_bad_line"),
        )
    )
