"""Queries that replay a source table's history through a streaming job and return its output."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_date

from ledgerflow.functions.times import epoch_micros
from ledgerflow.queries.context import QUARTER, read_table, create_scratch_warehouse
from ledgerflow.queries.loans import read_stored_mart
from ledgerflow.schemas import (
    BALANCES,
    ETL_LOGS,
    EXTRACT_LINES,
    HOLIDAYS,
    POSTINGS,
    BALANCES_WITH_LINEAGE,
    TURNOVER_MART,
)
from ledgerflow.sources.deliveries import read_extracts
from ledgerflow.sources.layers import SourceFolder
from ledgerflow.streaming import postings as posting_jobs
from ledgerflow.streaming.balance_files import keep_source_balances_current
from ledgerflow.streaming.batches import StreamingJob, replay
from ledgerflow.streaming.loan_holidays import keep_loan_mart_current
from ledgerflow.streaming.run_alerts import RunAlertMonitor


def stream_daily_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Build the turnover mart incrementally from the posting stream."""
    warehouse = create_scratch_warehouse(spark)
    source = SourceFolder(spark, folder)
    job = partial(posting_jobs.keep_turnover_current, warehouse, source)
    _replay_in_arrival_order(source.read(POSTINGS), job)
    return warehouse.read(TURNOVER_MART)


def stream_account_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each account's quarter-end balance incrementally from the posting stream."""
    warehouse = create_scratch_warehouse(spark)
    source = SourceFolder(spark, folder)
    job = partial(posting_jobs.keep_balances_current, warehouse, source, QUARTER)
    _replay_in_arrival_order(source.read(POSTINGS), job)
    return warehouse.read(posting_jobs.CURRENT_BALANCES)


def stream_posting_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Return posting counts, maximum delay and earliest operation date per arrival hour."""
    warehouse = create_scratch_warehouse(spark)
    job = partial(posting_jobs.track_arrivals, warehouse)
    _replay_in_arrival_order(read_table(spark, folder, POSTINGS), job)
    return warehouse.read(posting_jobs.POSTING_ARRIVALS)


def stream_balance_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the balance files in reverse delivery order and return the source balances."""
    warehouse = create_scratch_warehouse(spark)
    warehouse.table(BALANCES).replace(read_table(spark, folder, BALANCES))
    balance_lines = read_extracts(spark, folder).filter(col("feed") == BALANCES.name)
    job = partial(keep_source_balances_current, warehouse)
    replay(balance_lines, EXTRACT_LINES, -col("file_id"), job)
    return warehouse.read(BALANCES_WITH_LINEAGE)


def stream_run_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return alerts for jobs that did not report success within an hour of starting."""
    monitor = RunAlertMonitor(create_scratch_warehouse(spark))
    replay(
        read_table(spark, folder, ETL_LOGS),
        ETL_LOGS,
        epoch_micros("start_time"),
        monitor.watch,
    )
    monitor.finish()
    return monitor.current()


def stream_loan_holiday_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Build the quarter-end loan-holiday mart incrementally from the loan-holiday stream."""
    warehouse = create_scratch_warehouse(spark)
    source = SourceFolder(spark, folder)
    job = partial(keep_loan_mart_current, warehouse, source, QUARTER.last)
    replay(source.read(HOLIDAYS), HOLIDAYS, unix_date("effective_from_date"), job)
    return read_stored_mart(warehouse)


def _replay_in_arrival_order(postings: DataFrame, job: StreamingJob) -> None:
    replay(postings, POSTINGS, epoch_micros("received_at"), job)
