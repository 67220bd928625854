"""Queries that monitor the branches' nightly jobs using the ETL log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.plans import job_runs
from ledgerflow.queries.context import read_table
from ledgerflow.schemas import ETL_LOGS


def run_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per job run with its start time, end time and status."""
    return job_runs.runs(read_table(spark, folder, ETL_LOGS))


def load_audit_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate run counts by status, rows loaded and maximum duration per day and job."""
    return job_runs.summarize_daily_runs(read_table(spark, folder, ETL_LOGS))


def load_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Find periods of consecutive failed or unfinished runs per job, with their recovery times."""
    return job_runs.find_outages(read_table(spark, folder, ETL_LOGS))


def load_volume_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Find successful loads with under half or over twice the job's rolling median row count."""
    return job_runs.find_volume_anomalies(read_table(spark, folder, ETL_LOGS))
