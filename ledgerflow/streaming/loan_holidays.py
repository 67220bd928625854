"""Streaming job that incrementally updates the loan holiday mart."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from ledgerflow.functions.validity import effective_on
from ledgerflow.operators.joins import semi_join
from ledgerflow.plans.loans import build_holiday_mart
from ledgerflow.schemas import DEALS, HOLIDAYS, LOAN_MART, PRODUCTS
from ledgerflow.sources.layers import LoanSources, TableSource
from ledgerflow.sources.scratch import materialize
from ledgerflow.sources.warehouse import Warehouse
from ledgerflow.streaming.batches import get_input_files, for_each_batch

ARRIVED_HOLIDAYS = replace(HOLIDAYS, name="loan_holiday_arrived")


def keep_loan_mart_current(
    warehouse: Warehouse, source: TableSource, as_of: date, holidays: DataFrame
) -> DataStreamWriter:
    """Recompute the mart rows of deals with a holiday row effective on ``as_of`` in each batch.

    Incoming rows are stored exactly once, so a deal's mart rows reflect all of its holidays
    regardless of batch boundaries. The mart is fully rebuilt from the stored rows on startup and
    whenever the deal or product files in ``source`` change.
    """
    holidays_table, mart = warehouse.table(ARRIVED_HOLIDAYS), warehouse.table(LOAN_MART)
    last_input_files: set[str] | None = None

    def read_sources_and_rebuild_if_stale() -> LoanSources:
        nonlocal last_input_files
        loans = LoanSources(
            source.read(DEALS), holidays_table.read(), source.read(PRODUCTS)
        )
        input_files = get_input_files(loans.deals, loans.products)
        if input_files != last_input_files:
            mart.replace(build_holiday_mart(loans, as_of))
            last_input_files = input_files
        return loans

    def process_batch(batch_df: DataFrame, batch_id: int) -> int:
        idempotency_key = f"holidays-{batch_id}"
        if not holidays_table.has_receipt(idempotency_key):
            holidays_table.append(batch_df, idempotency_key)
        loans = read_sources_and_rebuild_if_stale()
        affected_keys = materialize(batch_df.select("deal_rk").distinct())
        affected_loans = LoanSources(
            materialize(semi_join(loans.deals, affected_keys, "deal_rk")),
            materialize(semi_join(loans.holidays, affected_keys, "deal_rk")),
            loans.products,
        )
        return mart.stage_changes(
            affected_keys, build_holiday_mart(affected_loans, as_of)
        ).publish()

    read_sources_and_rebuild_if_stale()
    effective_holidays = holidays.filter(effective_on(HOLIDAYS.versioning, as_of))
    return for_each_batch(
        warehouse, "stream_loan_mart", effective_holidays, process_batch
    )
