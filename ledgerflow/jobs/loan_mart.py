"""Jobs to refresh the loan-holiday mart and to rebuild it in a separate candidate table."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from ledgerflow.functions.times import timestamp
from ledgerflow.plans.loans import build_holiday_mart, measure_mart_staleness
from ledgerflow.schemas import LOAD_LOG, LOAN_MART
from ledgerflow.sources.audit import utc_now
from ledgerflow.sources.layers import LoanSources
from ledgerflow.sources.scratch import materialize_with_metric
from ledgerflow.sources.warehouse import Warehouse

CANDIDATE_MART = replace(LOAN_MART, name=f"{LOAN_MART.name}_candidate")


def refresh_loan_mart(
    warehouse: Warehouse, loans: LoanSources, as_of: date | None = None
) -> int:
    """Overwrite the mart with the snapshot for ``as_of`` (default: today) and log the load."""
    as_of = as_of or date.today()
    with warehouse.audit.run("refresh_loan_mart", str(as_of)) as run:
        run.rows = warehouse.table(LOAN_MART).replace(build_holiday_mart(loans, as_of))
        log_entry = warehouse.spark.range(0, 1, 1, 1).select(
            lit(LOAN_MART.name).alias("table_name"),
            timestamp(utc_now()).alias("load_date"),
            lit(run.rows).alias("records_loaded"),
        )
        warehouse.table(LOAD_LOG).append(log_entry)
    return run.rows


def check_loan_mart(
    warehouse: Warehouse, loans: LoanSources, as_of: date | None = None
) -> DataFrame:
    """Compare the mart with its sources for ``as_of`` (default: today) without modifying either."""
    as_of = as_of or date.today()
    with warehouse.audit.run("check_loan_mart", str(as_of)) as run:
        staleness_df, (run.rows, is_stale) = materialize_with_metric(
            measure_mart_staleness(warehouse.read(LOAN_MART), loans, as_of),
            expr("max((mart_rows, stale))"),
        )
        run.note = f"{as_of}: {'stale' if is_stale else 'current'}"
    return staleness_df


def build_candidate(
    warehouse: Warehouse, loans: LoanSources, as_of: date | None = None
) -> int:
    """Write the mart for ``as_of`` to a candidate table, for validation before promotion."""
    as_of = as_of or date.today()
    with warehouse.audit.run("build_loan_mart_candidate", str(as_of)) as run:
        run.rows = warehouse.table(CANDIDATE_MART).replace(
            build_holiday_mart(loans, as_of)
        )
    return run.rows


def compare_sizes(warehouse: Warehouse) -> DataFrame:
    """Return the live (``old_count``) and candidate (``new_count``) row counts as a single row."""
    old_count = warehouse.read(LOAN_MART).selectExpr("count(*)").scalar()
    new_count = warehouse.read(CANDIDATE_MART).selectExpr("count(*) AS new_count")
    return new_count.select(old_count.alias("old_count"), "new_count")


def promote_candidate(warehouse: Warehouse) -> None:
    """Swap in the candidate and retire the old mart. An interrupted swap loses neither table."""
    with warehouse.audit.run("swap_loan_mart"):
        candidate = warehouse.table(CANDIDATE_MART)
        if not candidate.exists():
            raise FileNotFoundError(f"there is no {CANDIDATE_MART.name} to swap in")
        warehouse.table(LOAN_MART).take_over(candidate)
