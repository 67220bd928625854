"""Data-quality controls on the dimensions and the postings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators.joins import union_all
from ledgerflow.periods import Period
from ledgerflow.plans import accounts, balance_reports, posting_controls, rates
from ledgerflow.plans.profiles import profile_columns
from ledgerflow.queries.context import (
    JANUARY,
    QUARTER,
    YEAR_END,
    read_detail,
    read_table,
)
from ledgerflow.schemas import ACCOUNTS, DETAIL_TABLES, LOAN_TABLES, POSTINGS


def source_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every detail and loan column: nulls, distinct values, range and max text length."""
    tables = (*DETAIL_TABLES, *LOAN_TABLES)
    return union_all(
        profile_columns(read_table(spark, folder, table), table) for table in tables
    )


def version_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of overlapping dimension versions, which make point-in-time lookups ambiguous."""
    return accounts.find_dimension_overlaps(read_detail(spark, folder))


def account_history_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the account history by resolving overlaps and merging adjacent identical versions."""
    return accounts.compact_history(read_table(spark, folder, ACCOUNTS))


def account_rule_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Find account versions whose number, side, currency or validity would distort the marts."""
    return accounts.find_rule_violations(read_detail(spark, folder))


def rate_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find date ranges from year end to quarter end in which a foreign currency has no rate."""
    return rates.find_rate_coverage_gaps(
        read_detail(spark, folder), Period(YEAR_END, QUARTER.last)
    )


def default_rate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize, per day and cause, legs whose rate defaulted to 1 due to a missing account or rate."""
    return posting_controls.summarize_defaulted_rates(read_detail(spark, folder))


def unknown_posting_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Find accounts that were unknown or had no valid version when they were posted to."""
    return posting_controls.find_unmatched_accounts(read_detail(spark, folder))


def balance_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile January's rolled-forward closing balances with the source system's."""
    return balance_reports.reconcile_balances(read_detail(spark, folder), JANUARY)


def double_entry_check(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the rouble amounts of the debit and credit legs for each day."""
    return posting_controls.check_double_entry(read_detail(spark, folder))


def duplicate_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate postings, which are counted more than once downstream."""
    return posting_controls.find_duplicate_postings(read_table(spark, folder, POSTINGS))


def posting_reversal_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Match each reversal to the posting it cancels, if any."""
    return posting_controls.match_reversals(read_table(spark, folder, POSTINGS))


def dormant_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Find accounts that were open at quarter end but had no activity for 30 days."""
    return posting_controls.find_dormant_accounts(
        read_detail(spark, folder), QUARTER.last
    )


def posting_audit_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a reproducible random sample of 25 postings per business day."""
    return posting_controls.draw_audit_sample(read_table(spark, folder, POSTINGS))
