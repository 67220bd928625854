"""Queries for the loan-holiday mart, source reconciliation and repayment holiday reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ledgerflow.jobs import loan_mart
from ledgerflow.operators.joins import union_all
from ledgerflow.periods import Period
from ledgerflow.plans import loans as plans
from ledgerflow.queries.context import (
    QUARTER,
    YEAR_END,
    read_loans,
    create_scratch_warehouse,
)
from ledgerflow.schemas import LOAN_MART
from ledgerflow.session import run_concurrently
from ledgerflow.sources.scratch import materialize
from ledgerflow.sources.warehouse import Warehouse

EXPOSURE_PERIOD = Period(date(2017, 1, 1), QUARTER.last)


def loan_holiday_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the mart as of quarter end and return the stored rows."""
    warehouse = create_scratch_warehouse(spark)
    loan_mart.refresh_loan_mart(warehouse, read_loans(spark, folder), QUARTER.last)
    return read_stored_mart(warehouse)


def loan_mart_rebuild_swap(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows in the year-end mart, the quarter-end candidate and the mart after the swap."""
    warehouse = create_scratch_warehouse(spark)
    loans = read_loans(spark, folder)
    run_concurrently(
        spark,
        [
            lambda: loan_mart.refresh_loan_mart(warehouse, loans, YEAR_END),
            lambda: loan_mart.build_candidate(warehouse, loans, QUARTER.last),
        ],
    )
    counts_df = materialize(loan_mart.compare_sizes(warehouse))
    loan_mart.promote_candidate(warehouse)
    return counts_df.withColumn(
        "live_count", warehouse.read(LOAN_MART).selectExpr("count(*)").scalar()
    )


def stored_loan_mart_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check the stored year-end mart for staleness at quarter end, before and after a refresh."""
    warehouse = create_scratch_warehouse(spark)
    loans = read_loans(spark, folder)
    results = []
    for stage, refresh_date in {"before": YEAR_END, "after": QUARTER.last}.items():
        loan_mart.refresh_loan_mart(warehouse, loans, refresh_date)
        staleness_df = loan_mart.check_loan_mart(warehouse, loans, QUARTER.last)
        results.append(staleness_df.selectExpr(f"'{stage}' AS stage", "*"))
    return union_all(results)


def loan_history_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps in the loan source histories that leave a deal or product out of the mart."""
    return plans.find_history_gaps(read_loans(spark, folder))


def loan_source_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows in the three loan sources and the quarter-end mart."""
    return plans.count_source_rows(read_loans(spark, folder), QUARTER.last)


def loan_orphan_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count deal rows without a holiday and holiday rows without a deal."""
    return plans.count_orphans(read_loans(spark, folder))


def holidays_missing_from_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first 100 holiday rows whose deal is not in the year-end mart."""
    loans = read_loans(spark, folder)
    return plans.find_missing_holidays(
        plans.current(loans, YEAR_END).deals, loans.holidays
    )


def loan_mart_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-deal differences between the year-end and quarter-end marts."""
    return plans.diff_mart_between_dates(
        read_loans(spark, folder), YEAR_END, QUARTER.last
    )


def loan_holiday_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mart's full history as validity periods."""
    return plans.build_mart_history(read_loans(spark, folder))


def loan_holiday_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Count and sum deals on a repayment holiday per product and month end since January 2017."""
    return plans.compute_holiday_exposure(read_loans(spark, folder), EXPOSURE_PERIOD)


def loan_holiday_overruns(spark: SparkSession, folder: str) -> DataFrame:
    """Find deals whose holidays exceeded their last allowed date as of quarter end."""
    return plans.find_holiday_overruns(read_loans(spark, folder), QUARTER.last)


def loan_source_repeated_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate and conflicting loan source versions, which cause join fan-out in the mart."""
    return plans.find_duplicate_versions(read_loans(spark, folder))


def read_stored_mart(warehouse: Warehouse) -> DataFrame:
    """Read the mart with its end date as a string, since 9999-12-31 overflows pandas timestamps."""
    return warehouse.read(LOAN_MART).withColumn(
        "effective_to_date", expr("string(effective_to_date)")
    )
