"""Queries for the trial balance, its validation, CSV export and import, and month-end close."""

from __future__ import annotations

from collections.abc import Iterable
from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.jobs import restatements
from ledgerflow.jobs.daily_marts import backfill
from ledgerflow.jobs.detail_load import LoadAbortedError, MissingFeedError
from ledgerflow.jobs.month_end import close_month
from ledgerflow.jobs.report import fill_report
from ledgerflow.jobs.report_transfer import (
    ImportRejectedError,
    export_report,
    import_export,
    import_reports,
)
from ledgerflow.periods import Period
from ledgerflow.plans import report_files
from ledgerflow.plans import trial_balance as plans
from ledgerflow.queries.context import (
    FEBRUARY,
    JANUARY,
    QUARTER,
    read_detail,
    create_scratch_warehouse,
)
from ledgerflow.queries.detail import copy_source_tables
from ledgerflow.schemas import DETAIL_TABLES, RATES, REPORT, REPORT_COPY
from ledgerflow.sources.deliveries import read_export, read_reports
from ledgerflow.sources.scratch import materialize
from ledgerflow.sources.warehouse import Warehouse

# Each report covers the month before its report date, so the last date reruns February.
QUARTER_REPORT_DATES = (
    date(2018, 2, 1),
    date(2018, 3, 15),
    date(2018, 4, 1),
    date(2018, 3, 1),
)


def trial_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Build January's trial balance from the stored turnover and balance marts."""
    return _build_warehouse_with_january_report(spark, folder).read(REPORT)


def trial_balance_legacy(spark: SparkSession, folder: str) -> DataFrame:
    """Build January's trial balance with the legacy logic, for comparison during a migration."""
    detail = read_detail(spark, folder)
    return plans.build_legacy_trial_balance(
        plans.compute_measures_from_detail(detail, JANUARY), detail, JANUARY
    )


def trial_balance_overstatement(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how much the legacy system overstates January's totals per ledger account."""
    detail = read_detail(spark, folder)
    measures_df = materialize(plans.compute_measures_from_detail(detail, JANUARY))
    return plans.compute_legacy_overstatement(measures_df, detail, JANUARY)


def trial_balance_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Return the report table after running three monthly reports and rerunning one."""
    return _build_warehouse_with_reports(
        spark, folder, QUARTER, QUARTER_REPORT_DATES
    ).read(REPORT)


def trial_balance_continuity(spark: SparkSession, folder: str) -> DataFrame:
    """Find ledger accounts whose stored opening balance differs from the prior month's close."""
    warehouse = _build_warehouse_with_reports(
        spark, folder, QUARTER, QUARTER_REPORT_DATES[:-1]
    )
    return plans.find_continuity_breaks(warehouse.read(REPORT), QUARTER)


def rate_correction_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Return the quarter's balances and report amounts restated by any delivered rates."""
    warehouse = _build_warehouse_with_reports(
        spark, folder, QUARTER, QUARTER_REPORT_DATES[:-1]
    )
    copy_source_tables(warehouse, folder, [RATES])
    with suppress(MissingFeedError):
        restatements.correct_rates(warehouse, read_detail(spark, folder), folder)
    return restatements.get_restated_amounts(warehouse)


def trial_balance_rollforward(spark: SparkSession, folder: str) -> DataFrame:
    """Find the accounts that fail the roll-forward check of January's trial balance."""
    detail = read_detail(spark, folder)
    measures_df = plans.compute_measures_from_detail(detail, JANUARY)
    return plans.find_rollforward_breaks(measures_df, detail.accounts, JANUARY)


def ledger_hierarchy_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Return January's trial balance with subtotals at every level of the chart of accounts."""
    detail = read_detail(spark, folder)
    report_df = plans.build_trial_balance(
        plans.compute_measures_from_detail(detail, JANUARY), detail, JANUARY
    )
    return plans.roll_up_hierarchy(report_df, detail.ledger)


def trial_balance_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export January's trial balance and read back the lines of the file."""
    warehouse = _build_warehouse_with_january_report(spark, folder)
    lines_df = read_export(spark, export_report(warehouse))
    return lines_df.selectExpr("line_text", "line_no = 1 AS is_header")


def trial_balance_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return the report copy after importing January's export, with a repeat import rejected."""
    warehouse = _build_warehouse_with_january_report(spark, folder)
    export = export_report(warehouse)
    import_export(warehouse, export)
    try:
        import_export(warehouse, export)
    except ImportRejectedError as exc:
        if exc.reason != "key_exists":
            raise
    return warehouse.read(REPORT_COPY)


def trial_balance_import(spark: SparkSession, folder: str) -> DataFrame:
    """Import pending report files into an empty copy of the report table and return it."""
    warehouse = create_scratch_warehouse(spark)
    import_reports(warehouse, folder)
    return warehouse.read(REPORT_COPY)


def report_import_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether each pending report file would be imported, with any rejection reason."""
    validated_df = materialize(report_files.validate_lines(read_reports(spark, folder)))
    return report_files.decide_file_imports(validated_df, REPORT_COPY.key)


def month_end_close(spark: SparkSession, folder: str) -> DataFrame:
    """Return January's report after a full close on the delivery; empty if a feed is missing."""
    warehouse = create_scratch_warehouse(spark)
    copy_source_tables(warehouse, folder, DETAIL_TABLES)
    try:
        close_month(warehouse, folder, JANUARY.first)
    except LoadAbortedError as exc:
        if not exc.is_missing_feed:
            raise
    return warehouse.read(REPORT)


def _build_warehouse_with_january_report(spark: SparkSession, folder: str) -> Warehouse:
    return _build_warehouse_with_reports(spark, folder, JANUARY, [FEBRUARY.first])


def _build_warehouse_with_reports(
    spark: SparkSession, folder: str, period: Period, report_dates: Iterable[date]
) -> Warehouse:
    warehouse = create_scratch_warehouse(spark)
    detail = read_detail(spark, folder)
    backfill(warehouse, detail, period)
    for report_date in report_dates:
        fill_report(warehouse, detail, report_date)
    return warehouse
