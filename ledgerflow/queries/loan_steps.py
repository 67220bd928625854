"""Queries that expose the individual steps of building and validating the loan mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.jobs.loan_mart import refresh_loan_mart
from ledgerflow.operators import joins
from ledgerflow.plans import loans as plans
from ledgerflow.queries.context import (
    QUARTER,
    YEAR_END,
    read_loans,
    create_scratch_warehouse,
)
from ledgerflow.queries.loans import read_stored_mart
from ledgerflow.schemas import LOAD_LOG, LOAN_MART


def valid_open_ended(spark: SparkSession, folder: str) -> DataFrame:
    """Return the deal rows effective at quarter end, including open-ended ones."""
    return plans.current(read_loans(spark, folder), QUARTER.last).deals


def project_rename(spark: SparkSession, folder: str) -> DataFrame:
    """Return current deals with the mart's column names and an as-of date column."""
    return valid_open_ended(spark, folder).selectExpr(
        f"DATE'{QUARTER.last}' AS as_of",
        "deal_rk",
        "deal_num AS deal_number",
        "deal_sum",
    )


def left_equi_join(spark: SparkSession, folder: str) -> DataFrame:
    """Left join current deals to their current holiday types and product names."""
    mart_df = plans.build_holiday_mart(read_loans(spark, folder), QUARTER.last)
    return mart_df.select(
        "deal_rk", "loan_holiday_type_cd", "product_rk", "product_name"
    )


def validity_intersection(spark: SparkSession, folder: str) -> DataFrame:
    """Return the overlap of the deal, holiday and product validity periods for each mart row."""
    mart_df = plans.build_holiday_mart(read_loans(spark, folder), QUARTER.last)
    return mart_df.selectExpr(
        "deal_rk",
        "effective_from_date",
        "string(effective_to_date) AS effective_to_date",
    )


def anti_join(spark: SparkSession, folder: str) -> DataFrame:
    """Return the holiday rows whose deal key is null or has no matching deal."""
    loans = read_loans(spark, folder)
    return joins.without_match(loans.holidays, loans.deals, "deal_rk")


def null_aware_anti_join(spark: SparkSession, folder: str) -> DataFrame:
    """Return all holiday rows whose deal is not in the year-end mart (SQL NOT IN semantics)."""
    loans = read_loans(spark, folder)
    return joins.not_in(loans.holidays, plans.current(loans, YEAR_END).deals, "deal_rk")


def union_all(spark: SparkSession, folder: str) -> DataFrame:
    """Return the unmatched deal and holiday rows in the orphan report, labelled by issue."""
    loans = read_loans(spark, folder)
    orphan_checks = (
        (plans.DEALS_WITHOUT_HOLIDAYS, loans.deals, loans.holidays),
        (plans.HOLIDAYS_WITHOUT_DEALS, loans.holidays, loans.deals),
    )
    return joins.union_all(
        joins.without_match(left_df, right_df, "deal_rk").selectExpr(
            f"'{issue}' AS issue", "deal_rk", "effective_from_date"
        )
        for issue, left_df, right_df in orphan_checks
    )


def create_table_as(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot the holidays effective at quarter end into a new table and read it back."""
    holidays_df = plans.current(read_loans(spark, folder), QUARTER.last).holidays
    return (
        create_scratch_warehouse(spark)
        .create_table("current_holidays", holidays_df)
        .read()
    )


def append_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Append the year-end and then the quarter-end mart to one table and read it back."""
    warehouse = create_scratch_warehouse(spark)
    loans = read_loans(spark, folder)
    for as_of in (YEAR_END, QUARTER.last):
        warehouse.table(LOAN_MART).append(plans.build_holiday_mart(loans, as_of))
    return read_stored_mart(warehouse)


def rows_loaded(spark: SparkSession, folder: str) -> DataFrame:
    """Return the load log, without timestamps, after year-end and quarter-end refreshes."""
    warehouse = create_scratch_warehouse(spark)
    loans = read_loans(spark, folder)
    for as_of in (YEAR_END, QUARTER.last):
        refresh_loan_mart(warehouse, loans, as_of)
    return warehouse.read(LOAD_LOG).drop("load_date")
