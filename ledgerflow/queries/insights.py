"""Payment graph analytics, approximate aggregates and ML models over postings and loans."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.models.account_segments import segment_accounts
from ledgerflow.models.holiday_take_up import score_newer_deals
from ledgerflow.models.posting_anomalies import score_postings
from ledgerflow.models.turnover_forecast import forecast_debit_turnover
from ledgerflow.periods import Period
from ledgerflow.plans import estimates, payment_flows
from ledgerflow.queries.context import (
    FEBRUARY,
    JANUARY,
    MARCH,
    read_detail,
    read_loans,
    read_table,
)
from ledgerflow.schemas import POSTINGS

NEWER_DEALS_FROM = date(2017, 7, 1)


def account_flow_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find the payment graph's connected components to expose groups that pay only each other."""
    return payment_flows.find_account_components(read_table(spark, folder, POSTINGS))


def account_flow_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each account's PageRank in the payment graph."""
    return payment_flows.compute_account_page_rank(read_table(spark, folder, POSTINGS))


def funds_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Find the accounts reachable by funds paid out of unregistered accounts."""
    detail = read_detail(spark, folder)
    return payment_flows.trace_unregistered_funds(detail.postings, detail.accounts)


def approx_active_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the daily and monthly number of active accounts per ledger account."""
    return estimates.estimate_active_accounts(read_detail(spark, folder))


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate payment amount quantiles per month and currency."""
    return estimates.estimate_amount_quantiles(read_detail(spark, folder))


def approx_busiest_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Find the most frequent debit and credit accounts, with approximate posting counts."""
    return estimates.estimate_frequent_accounts(read_table(spark, folder, POSTINGS))


def holiday_take_up_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train on deals before July 2017 and predict repayment holiday probability for later ones."""
    return score_newer_deals(read_loans(spark, folder), NEWER_DEALS_FROM)


def account_activity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster active accounts into eight segments of similar activity."""
    return segment_accounts(read_detail(spark, folder))


def ledger_turnover_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast March's daily debit turnover per ledger account from January and February."""
    training_period = Period(JANUARY.first, FEBRUARY.last)
    return forecast_debit_turnover(read_detail(spark, folder), training_period, MARCH)


def posting_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute an anomaly score for each posting from its amount, counterparty and weekday."""
    return score_postings(read_detail(spark, folder))
