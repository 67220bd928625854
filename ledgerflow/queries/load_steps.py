"""Queries that expose individual file ingestion and table storage steps for debugging a load."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, lit

from ledgerflow.functions.constraints import violations
from ledgerflow.jobs.daily_marts import backfill
from ledgerflow.jobs.detail_load import copy_tables
from ledgerflow.operators import joins
from ledgerflow.operators.keys import find_duplicate_keys
from ledgerflow.plans import extracts, report_files
from ledgerflow.queries.context import (
    JANUARY,
    read_delivery,
    read_detail,
    read_table,
    create_scratch_warehouse,
)
from ledgerflow.schemas import BALANCES, DETAIL_TABLES, ETL_LOGS, REPORT
from ledgerflow.sources.deliveries import read_reports
from ledgerflow.sources.layers import SourceFolder

LOAD_TIME = datetime(2018, 2, 1, 6)


def conform_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return accepted posting lines mapped to the table schema, regardless of file headers."""
    return extracts.accepted(read_delivery(spark, folder).check(extracts.POSTING_FEED))


def typed_casts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each delivered balance line with its parsed values and rejection reason, if any."""
    return (
        read_delivery(spark, folder)
        .check(extracts.BALANCE_FEED)
        .drop("feed", "line_text")
    )


def blank_to_null(spark: SparkSession, folder: str) -> DataFrame:
    """Return valid lines from pending report files, with empty cells parsed as null, not 0."""
    validated_df = report_files.validate_lines(read_reports(spark, folder))
    return validated_df.filter("is_data AND reason IS NULL").select(
        "file_id", *REPORT.columns
    )


def row_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """List column violations in the job log and in lines rejected by null or length checks."""
    delivery = read_delivery(spark, folder)
    feed_violations = (
        delivery.check(feed)
        .filter("reason IN ('null_value', 'too_long')")
        .select("feed", "file_id", "line_no", inline(violations(feed.fields.values())))
        for feed in extracts.FEEDS
    )
    log_violations = read_table(spark, folder, ETL_LOGS).select(
        lit(ETL_LOGS.name).alias("feed"),
        col("log_id").alias("line_no"),
        inline(violations(ETL_LOGS.fields)),
    )
    return joins.union_all([*feed_violations, log_violations])


def key_uniqueness(spark: SparkSession, folder: str) -> DataFrame:
    """Return the duplicate keys each keyed table would have if the delivery were appended."""
    delivery = read_delivery(spark, folder)

    def find_key_violations(feed: extracts.Feed) -> DataFrame:
        dfs = [
            read_table(spark, folder, feed.table),
            extracts.accepted(delivery.check(feed)),
        ]
        duplicates_df = find_duplicate_keys(joins.union_all(dfs), feed.table.key)
        return duplicates_df.selectExpr(*feed.labelled_key, "row_count")

    return joins.union_all(
        find_key_violations(feed) for feed in extracts.FEEDS if feed.table.key
    )


def run_stamp(spark: SparkSession, folder: str) -> DataFrame:
    """Return the delivered postings with a load timestamp of 06:00 on 1 February."""
    validated_df = read_delivery(spark, folder).check(extracts.POSTING_FEED)
    return extracts.build_table_rows(validated_df, extracts.POSTING_FEED, LOAD_TIME)


def table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the source balances into a scratch warehouse and read them back."""
    warehouse = create_scratch_warehouse(spark)
    copy_tables(warehouse, SourceFolder(spark, folder), [BALANCES])
    return warehouse.read(BALANCES)


def global_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows in each table of the detail layer."""
    return joins.union_all(
        read_table(spark, folder, table).selectExpr(
            f"'{table.name}' AS table_name", "count(*) AS row_count"
        )
        for table in DETAIL_TABLES
    )


def load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill January's marts and return the audit log without IDs or timestamps."""
    warehouse = create_scratch_warehouse(spark)
    backfill(warehouse, read_detail(spark, folder), JANUARY)
    audit_df = warehouse.audit.read()
    return audit_df.select("process_name", "status", "rows_processed", "error_message")
