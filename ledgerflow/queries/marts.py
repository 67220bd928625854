"""Queries that load, resume and restate the daily turnover and balance marts."""

from __future__ import annotations

from contextlib import suppress
from dataclasses import replace
from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerflow.functions.times import timestamp
from ledgerflow.jobs import daily_marts, restatements
from ledgerflow.jobs.detail_load import MissingFeedError
from ledgerflow.periods import Period
from ledgerflow.plans.balance_reports import compute_control_totals
from ledgerflow.plans.extracts import POSTING_FEED
from ledgerflow.queries.context import (
    FEBRUARY,
    JANUARY,
    QUARTER,
    YEAR_END,
    read_detail,
    create_scratch_warehouse,
)
from ledgerflow.queries.detail import load_into_copy
from ledgerflow.schemas import BALANCE_MART, RATES, TURNOVER_MART, TURNOVER_RESTATEMENT
from ledgerflow.session import run_concurrently

RECOMPUTED_PERIOD = Period(date(2018, 1, 15), date(2018, 2, 14))
DAY_OF_STOP = Period.day(date(2018, 2, 15))
JANUARY_CUT_OFF = datetime.combine(FEBRUARY.first, time.min)


def opening_balance_seed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the balance mart seeded with the source's year-end balances."""
    warehouse = create_scratch_warehouse(spark)
    daily_marts.seed_balances(warehouse, read_detail(spark, folder), YEAR_END)
    return warehouse.read(BALANCE_MART)


def daily_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Return the turnover mart populated for every day that has postings."""
    warehouse = create_scratch_warehouse(spark)
    daily_marts.fill_turnover(warehouse, read_detail(spark, folder))
    return warehouse.read(TURNOVER_MART)


def daily_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the balances added to the seeded mart by the first nightly run of the year."""
    warehouse = create_scratch_warehouse(spark)
    daily_marts.backfill(
        warehouse, read_detail(spark, folder), Period.day(JANUARY.first)
    )
    return warehouse.table(BALANCE_MART).read([JANUARY.first])


def mart_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Return the balance mart seeded at year end and backfilled through January."""
    warehouse = create_scratch_warehouse(spark)
    daily_marts.backfill(warehouse, read_detail(spark, folder), JANUARY)
    return warehouse.read(BALANCE_MART)


def mart_backfill_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Resume a quarter's backfill interrupted between marts and return daily control totals."""
    warehouse = create_scratch_warehouse(spark)
    detail = read_detail(spark, folder)
    with suppress(InterruptedError), warehouse.audit.run("backfill", str(QUARTER)):
        daily_marts.backfill(warehouse, detail, Period(QUARTER.first, DAY_OF_STOP.eve))
        daily_marts.fill_turnover(warehouse, detail, DAY_OF_STOP)
        raise InterruptedError("recovery drill: stopped between the two marts")
    daily_marts.resume_backfill(warehouse, detail, QUARTER)
    return compute_control_totals(
        warehouse.read(TURNOVER_MART), warehouse.read(BALANCE_MART), QUARTER
    )


def turnover_period_replace(spark: SparkSession, folder: str) -> DataFrame:
    """Return the turnover mart after recomputing one period from the reloaded postings."""
    warehouse = create_scratch_warehouse(spark)
    detail = read_detail(spark, folder)
    daily_marts.fill_turnover(warehouse, detail)
    reloaded_detail = replace(
        detail, postings=load_into_copy(warehouse, folder, POSTING_FEED)
    )
    daily_marts.fill_turnover(warehouse, reloaded_detail, RECOMPUTED_PERIOD)
    return warehouse.read(TURNOVER_MART)


def late_posting_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Return the January balances restated by postings that arrived after month end."""
    warehouse = create_scratch_warehouse(spark)
    detail = read_detail(spark, folder)
    on_time_df = detail.postings.filter(col("received_at") < timestamp(JANUARY_CUT_OFF))
    daily_marts.backfill(warehouse, replace(detail, postings=on_time_df), JANUARY)
    return restatements.restate_late_postings(
        warehouse, detail, JANUARY, JANUARY_CUT_OFF
    )


def rate_correction_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Return the turnover rows whose rouble amounts are restated by any delivered rates."""
    warehouse = create_scratch_warehouse(spark)
    detail = read_detail(spark, folder)
    run_concurrently(
        spark,
        [
            lambda: daily_marts.fill_turnover(warehouse, detail),
            lambda: warehouse.table(RATES).replace(detail.rates),
        ],
    )
    with suppress(MissingFeedError):
        restatements.correct_rates(warehouse, detail, folder)
    return warehouse.read(TURNOVER_RESTATEMENT)
