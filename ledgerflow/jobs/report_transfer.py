"""Jobs to export the trial balance to CSV and import those files into a copy of its table."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import date_format, desc, lit

from ledgerflow.plans import report_files
from ledgerflow.schemas import REPORT, REPORT_COPY, REPORT_LINES, Table
from ledgerflow.sources.audit import utc_now
from ledgerflow.sources.deliveries import Inbox, read_export
from ledgerflow.sources.locations import Location
from ledgerflow.sources.scratch import materialize, materialize_counted
from ledgerflow.sources.warehouse import Warehouse

LINE_END = "\r\n"

# Import target for the warehouse's own reports, where a ledger account may have one row per side.
REPORT_COPY_BY_SIDE = replace(REPORT_COPY, key=REPORT.key)


class ImportRejectedError(ValueError):
    """Raised when an export is rejected. None of its rows are imported."""

    def __init__(self, path: str, reason: str) -> None:
        super().__init__(f"{path} was refused: {reason}")
        self.reason = reason


def export_report(
    warehouse: Warehouse,
    output_folder: str | None = None,
    run_time: datetime | None = None,
) -> str:
    """Write the stored report to a new folder named after the run time, and return its path.

    The folder contains one UTF-8 file per month, each with a header, and becomes visible only when
    complete. It is created in ``output_folder`` (default: the warehouse's ``exports`` folder).
    """
    export_name = f"{REPORT.name}_export_{run_time or utc_now():%Y%m%d_%H%M%S}"
    parent_dir = Location.of(
        warehouse.spark, output_folder or str(warehouse.root / "exports")
    )
    with warehouse.audit.run("export_report", export_name) as run:
        if not warehouse.table(REPORT).exists():
            raise FileNotFoundError(f"{REPORT.name} has not been filled")
        work_dir = parent_dir.new_work_folder("_export")
        run.rows = _write_monthly_files(
            warehouse.read(REPORT), work_dir / "parts", work_dir / export_name
        )
        (work_dir / export_name).move_to(parent_dir / export_name)
        work_dir.discard()
    return str(parent_dir / export_name)


def import_reports(
    warehouse: Warehouse, path: str, table_def: Table = REPORT_COPY
) -> DataFrame:
    """Import a report file, or a folder of files in delivery order. Each file is atomic.

    Returns one result row per file. The results are also written to the audit log.
    """
    with warehouse.audit.run("import_reports", path) as run:
        inbox = Inbox.at(warehouse.spark, path, REPORT_LINES)
        warehouse.audit.record_skipped(inbox.skipped)
        validated_df = report_files.validate_lines(inbox.lines())
        results_df, run.rows = _append_valid_files(warehouse, validated_df, table_def)
        audit_df = results_df.selectExpr(
            "status",
            "rows_imported AS rows_processed",
            "reason AS error_message",
            "concat('file ', file_id) AS note",
        )
        warehouse.audit.record_outcomes("import_report_file", audit_df)
    return results_df


def import_export(
    warehouse: Warehouse, path: str, table_def: Table = REPORT_COPY_BY_SIDE
) -> int:
    """Import all months of an export atomically, or raise :class:`ImportRejectedError`."""
    with warehouse.audit.run("import_export", path) as run:
        validated_df = report_files.validate_lines(read_export(warehouse.spark, path))
        single_file_df = validated_df.withColumn("file_id", lit(0))
        results_df, run.rows = _append_valid_files(warehouse, single_file_df, table_def)
        if rejection := results_df.filter("reason IS NOT NULL").first():
            raise ImportRejectedError(path, rejection.reason)
    return run.rows


def _append_valid_files(
    warehouse: Warehouse, validated_df: DataFrame, table_def: Table
) -> tuple[DataFrame, int]:
    table = warehouse.table(table_def)
    validated_df = materialize(validated_df)
    existing_df = table.read() if table.exists() else None
    results_df = materialize(
        report_files.decide_file_imports(validated_df, table_def.key, existing_df)
    )
    imported_df = report_files.get_imported_rows(validated_df, results_df)
    return results_df, table.append(imported_df, keys_are_unique=True)


def _write_monthly_files(
    report_df: DataFrame, parts_dir: Location, target_dir: Location
) -> int:
    """Write one CSV file per month and return the row count.

    Uses the text writer because Spark's CSV writer would alter line breaks inside fields.
    """
    lines_df, row_count = materialize_counted(
        report_df.select(
            date_format("from_date", "yyyy-MM").alias("month"),
            lit(False).alias("is_header"),
            report_files.format_csv_line().alias("line"),
        )
    )
    if not row_count:
        (target_dir / "empty.csv").write_text(report_files.HEADER_LINE + LINE_END)
        return 0
    headers_df = lines_df.select(
        "month", lit(True), lit(report_files.HEADER_LINE)
    ).distinct()
    (
        lines_df.union(headers_df)
        .repartition("month")
        .sortWithinPartitions("month", desc("is_header"))
        .drop("is_header")
        .write.partitionBy("month")
        .text(str(parts_dir), compression="none", lineSep=LINE_END)
    )
    for folder in parts_dir.names():
        if folder.startswith("month="):
            (part_file,) = (parts_dir / folder).names()
            file_name = f"{folder.removeprefix('month=')}.csv"
            (parts_dir / folder / part_file).without_checksum().move_to(
                target_dir / file_name
            )
    return row_count
