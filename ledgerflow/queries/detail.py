"""Queries that validate a delivery of extracts and load it into copies of the detail tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ledgerflow.functions.money import total
from ledgerflow.jobs.detail_load import (
    LoadAbortedError,
    TableLoadResult,
    copy_tables,
    load_delivery,
    load_detail_layer,
)
from ledgerflow.jobs.maintenance import maintain_table
from ledgerflow.periods import collect_distinct_days
from ledgerflow.plans import delivery_checks, extracts
from ledgerflow.plans.extracts import Delivery, Feed
from ledgerflow.queries.context import (
    create_literal_df,
    read_delivery,
    read_table,
    create_scratch_warehouse,
)
from ledgerflow.schemas import DETAIL_TABLES, POSTINGS, QUARANTINE, SUCCESS, Table
from ledgerflow.session import run_concurrently
from ledgerflow.sources.layers import SourceFolder
from ledgerflow.sources.scratch import materialize
from ledgerflow.sources.warehouse import Warehouse


def detail_layer_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load all six feeds and return each table's load status and row counts."""
    warehouse = create_scratch_warehouse(spark)
    counts_before = copy_source_tables(warehouse, folder, DETAIL_TABLES)
    results = _load_allowing_missing_feed(lambda: load_detail_layer(warehouse, folder))
    results_with_counts = zip(
        results, counts_before, _count_stored_rows(warehouse), strict=True
    )
    summary_rows = [
        (position, result.feed.name, result.feed.write_mode, result.status)
        + (rows_before, result.rows_accepted, result.rows_rejected, rows_after)
        for position, (result, rows_before, rows_after) in enumerate(
            results_with_counts, start=1
        )
    ]
    return create_literal_df(
        spark,
        summary_rows,
        "position int, table_name string, write_mode string, status string, "
        "rows_before bigint, rows_accepted bigint, rows_rejected bigint, rows_after bigint",
    )


def detail_load_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Load without the account feed, retry with it, and return each table's state per attempt."""
    warehouse = create_scratch_warehouse(spark)
    copy_source_tables(warehouse, folder, DETAIL_TABLES)
    full_delivery = read_delivery(spark, folder)
    partial_delivery = Delivery(
        full_delivery.lines.filter(f"feed != '{extracts.ACCOUNT_FEED.name}'")
    )
    status_rows = []
    for attempt, delivery in enumerate((partial_delivery, full_delivery), start=1):
        results = _load_allowing_missing_feed(
            partial(load_delivery, warehouse, delivery)
        )
        for result, row_count in zip(
            results, _count_stored_rows(warehouse), strict=True
        ):
            status_rows.append(
                (attempt, result.feed.name, result.status == SUCCESS, row_count)
            )
    return create_literal_df(
        spark,
        status_rows,
        "attempt int, table_name string, loaded boolean, rows_stored bigint",
    )


def balance_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the delivered balance snapshots and return the resulting table."""
    return _load_into_scratch_warehouse(spark, folder, extracts.BALANCE_FEED)


def posting_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite the postings from the delivery and return them without the load timestamp."""
    return _load_into_scratch_warehouse(spark, folder, extracts.POSTING_FEED).drop(
        "received_at"
    )


def account_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the delivered account versions and return the resulting table."""
    return _load_into_scratch_warehouse(spark, folder, extracts.ACCOUNT_FEED)


def currency_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the delivered currency versions and return the resulting table."""
    return _load_into_scratch_warehouse(spark, folder, extracts.CURRENCY_FEED)


def exchange_rate_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the delivered exchange rates and return the resulting table."""
    return _load_into_scratch_warehouse(spark, folder, extracts.RATE_FEED)


def ledger_dictionary_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite the ledger dictionary from the delivery and return the resulting table."""
    return _load_into_scratch_warehouse(spark, folder, extracts.LEDGER_FEED)


def extract_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the invalid lines of all feeds and return them with their rejection reasons."""
    quarantine = create_scratch_warehouse(spark).table(QUARANTINE)
    quarantine.replace(delivery_checks.get_rejected_lines(read_delivery(spark, folder)))
    return quarantine.read()


def extract_header_check(spark: SparkSession, folder: str) -> DataFrame:
    """Report each delivered file's missing and unknown headers to detect schema drift."""
    return delivery_checks.check_headers(read_delivery(spark, folder))


def extract_date_normalization(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct raw date string in the delivery with its format and parsed date."""
    return delivery_checks.profile_date_formats(read_delivery(spark, folder))


def extract_repeated_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the duplicate keys in the delivery and the line that deduplication keeps for each."""
    return delivery_checks.find_duplicate_delivery_keys(read_delivery(spark, folder))


def upsert_change_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each delivered key as insert, update or unchanged, without loading it."""
    return delivery_checks.preview_upsert(
        read_delivery(spark, folder), SourceFolder(spark, folder)
    )


def posting_reload_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Count the postings a reload would remove and add per business day, as a dry run."""
    postings = read_table(spark, folder, POSTINGS)
    return delivery_checks.preview_reload(read_delivery(spark, folder), postings)


def posting_table_maintenance(spark: SparkSession, folder: str) -> DataFrame:
    """Append postings in monthly batches, run maintenance, and return daily totals and file counts."""
    warehouse = create_scratch_warehouse(spark)
    table = warehouse.table(POSTINGS)
    month = expr("trunc(date(received_at), 'month')")
    postings = read_table(spark, folder, POSTINGS).withColumn("month", month)
    for month_start in collect_distinct_days(postings, "month"):
        table.append(postings.filter(month == month_start))
    files_before = materialize(table.file_counts())
    maintain_table(warehouse, POSTINGS, retention=timedelta(0))
    sums = (total(name).alias(name) for name in ("credit_amount", "debit_amount"))
    daily_stats = (
        table.read().groupBy("oper_date").agg(expr("count(*) AS postings"), *sums)
    )
    for name, counts in {
        "files_before": files_before,
        "files_after": table.file_counts(),
    }.items():
        daily_stats = daily_stats.join(
            counts.selectExpr("part AS oper_date", f"files AS {name}"), "oper_date"
        )
    return daily_stats


def copy_source_tables(
    warehouse: Warehouse, folder: str, tables: Iterable[Table]
) -> list[int]:
    """Copy source tables, assuming their keys are already unique, and return their row counts."""
    source = SourceFolder(warehouse.spark, folder)
    return copy_tables(warehouse, source, tables, keys_are_unique=True)


def load_into_copy(warehouse: Warehouse, folder: str, feed: Feed) -> DataFrame:
    """Copy a feed's table from the source folder, load the feed into it and read it back."""
    copy_source_tables(warehouse, folder, [feed.table])
    _load_allowing_missing_feed(lambda: load_detail_layer(warehouse, folder, [feed]))
    return warehouse.read(feed.table)


def _load_into_scratch_warehouse(
    spark: SparkSession, folder: str, feed: Feed
) -> DataFrame:
    return load_into_copy(create_scratch_warehouse(spark), folder, feed)


def _load_allowing_missing_feed(
    load_fn: Callable[[], list[TableLoadResult]],
) -> list[TableLoadResult]:
    """Run a load and return its results even if a feed is missing. Other failures propagate."""
    try:
        return load_fn()
    except LoadAbortedError as error:
        if not error.is_missing_feed:
            raise
        return error.tables


def _count_stored_rows(warehouse: Warehouse) -> list[int]:
    return run_concurrently(
        warehouse.spark, (warehouse.read(table).count for table in DETAIL_TABLES)
    )
