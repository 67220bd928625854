"""Streaming jobs over postings. Late-arriving postings are never dropped."""

from __future__ import annotations

from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, expr, window
from pyspark.sql.streaming import DataStreamWriter

from ledgerflow.operators.joins import union_all
from ledgerflow.operators.keys import upsert
from ledgerflow.periods import Period
from ledgerflow.plans import balances as balance_plans
from ledgerflow.plans.turnover import merge_turnover, compute_native_turnover
from ledgerflow.schemas import MONEY, TURNOVER_MART, Field, Table
from ledgerflow.sources.layers import DetailLayer, TableSource
from ledgerflow.sources.scratch import materialize, materialize_with_metric
from ledgerflow.sources.warehouse import StagedWrite, StoredTable, Warehouse
from ledgerflow.streaming.batches import get_input_files, for_each_batch

CURRENT_BALANCES = Table(
    "dm_current_balance",
    (
        Field("account_rk", "bigint", nullable=False),
        Field("balance_out", MONEY),
        Field("balance_out_rub", MONEY),
    ),
    key=("account_rk",),
)

POSTING_ARRIVALS = Table(
    "dm_posting_arrivals",
    (
        Field("window_start", "timestamp_ntz", nullable=False),
        Field("postings", "bigint"),
        Field("late_postings", "bigint"),
        Field("max_delay_days", "int"),
        Field("earliest_oper_date", "date"),
    ),
    key=("window_start",),
)


class _TurnoverChange(NamedTuple):
    """Account versions affected by a batch, with the previous and staged turnover rows."""

    accounts: DataFrame
    old: DataFrame
    staged: StagedWrite


def keep_turnover_current(
    warehouse: Warehouse, source: TableSource, postings: DataFrame
) -> DataStreamWriter:
    """Merge each batch of postings into the turnover mart, using accounts and rates in ``source``.

    The mart itself holds the running totals, so no state store grows with accounts and days. Each
    batch writes only the affected rows, with an idempotency key to prevent double counting.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> int:
        mart = warehouse.table(TURNOVER_MART)
        idempotency_key = f"turnover-{batch_id}"
        if mart.has_receipt(idempotency_key):
            return 0
        return _stage_turnover_change(mart, source, batch_df).staged.publish(
            idempotency_key
        )

    return for_each_batch(warehouse, "stream_turnover", postings, process_batch)


def keep_balances_current(
    warehouse: Warehouse, source: TableSource, period: Period, postings: DataFrame
) -> DataStreamWriter:
    """Incrementally update each account's closing balance for ``period`` and turnover for all days.

    Rouble turnover is rounded per day, so each batch adjusts balances by the difference between
    the new and old turnover rows. All balances are recomputed on startup, since the period may
    have changed, and whenever the account, rate or opening balance files change. This job also
    writes the turnover mart, so run it instead of :func:`keep_turnover_current`.
    """
    last_input_files: set[str] | None = None

    def rebuild_if_stale() -> None:
        nonlocal last_input_files
        detail = DetailLayer.read(source, Period.day(period.eve))
        input_files = get_input_files(detail.accounts, detail.rates, detail.balances)
        if input_files != last_input_files:
            opening = balance_plans.get_opening_balances(detail, period.eve)
            turnover = warehouse.read(TURNOVER_MART, period)
            closing = balance_plans.compute_closing_balances(
                detail.accounts, opening, turnover, period
            )
            warehouse.table(CURRENT_BALANCES).replace(closing, keys_are_unique=True)
            last_input_files = input_files

    def process_batch(batch_df: DataFrame, batch_id: int) -> int:
        rebuild_if_stale()
        idempotency_key = f"balances-{batch_id}"
        mart = warehouse.table(TURNOVER_MART)
        balances = warehouse.table(CURRENT_BALANCES)
        if mart.has_receipt(idempotency_key):
            return 0
        change = _stage_turnover_change(mart, source, batch_df)
        # Publish balances first: after a crash between writes, they are rebuilt from the old turnover.
        affected_balances = balances.read_keys(
            change.accounts.select("account_rk").distinct()
        )
        balances.stage_changes(
            None, _apply_turnover_change(affected_balances, change, period)
        ).publish()
        return change.staged.publish(idempotency_key)

    rebuild_if_stale()
    return for_each_batch(warehouse, "stream_balances", postings, process_batch)


def track_arrivals(warehouse: Warehouse, postings: DataFrame) -> DataStreamWriter:
    """Aggregate posting counts, lateness and the earliest operation date per hour of arrival.

    No watermark is set because late rows must not be dropped; the state is one small row per hour.
    Each shuffle partition has its own state store, so run this job with few shuffle partitions.
    """
    delay_expr = "datediff(CAST(received_at AS date), oper_date)"
    hourly_stats = (
        postings.groupBy(window("received_at", "1 hour"))
        .agg(
            expr("count(*) AS postings"),
            expr(f"count_if({delay_expr} > 0) AS late_postings"),
            expr(f"max({delay_expr}) AS max_delay_days"),
            expr("min(oper_date) AS earliest_oper_date"),
        )
        .selectExpr("window.start AS window_start", "* EXCEPT (window)")
    )

    def process_batch(batch_df: DataFrame, _: int) -> int:
        table = warehouse.table(POSTING_ARRIVALS)
        merged_stats = upsert(table.read(), materialize(batch_df), POSTING_ARRIVALS.key)
        return table.replace(merged_stats, keys_are_unique=True)

    return for_each_batch(
        warehouse, "stream_arrivals", hourly_stats, process_batch
    ).outputMode("update")


def _stage_turnover_change(
    mart: StoredTable, source: TableSource, postings: DataFrame
) -> _TurnoverChange:
    """Stage a batch's turnover changes. Lookups are materialized because later steps reuse them."""
    batch_turnover, days = materialize_with_metric(
        compute_native_turnover(postings), collect_set("on_date")
    )
    period = Period.around(days)
    keys = batch_turnover.select(*TURNOVER_MART.key)
    detail = DetailLayer.read(source, Period.day(period.last))
    account_keys = keys.select("account_rk").distinct()
    accounts = materialize(
        detail.accounts.join(account_keys, "account_rk", "left_semi")
    )
    old_turnover = materialize(mart.read_keys(keys, days))
    new_turnover = merge_turnover(
        old_turnover, batch_turnover, replace(detail, accounts=accounts), period
    )
    # Postings can cancel out an existing row, so its key is deleted. New keys need no delete.
    staged = mart.stage_changes(
        old_turnover.select(*TURNOVER_MART.key), new_turnover
    ).covering(days)
    return _TurnoverChange(accounts, old_turnover, staged)


def _apply_turnover_change(
    balances: DataFrame, change: _TurnoverChange, period: Period
) -> DataFrame:
    amount_columns = (
        name for name in TURNOVER_MART.columns if name not in TURNOVER_MART.key
    )
    reversals = change.old.withColumns({name: -col(name) for name in amount_columns})
    carry_intervals = balance_plans.get_final_carry_intervals(change.accounts, period)
    new_turnover = change.staged.changed_rows()
    movements = [
        balances.toDF("account_rk", "change", "change_rub"),
        balance_plans.build_turnover_movements(
            carry_intervals, reversals.unionByName(new_turnover)
        ),
    ]
    return balance_plans.sum_movements(union_all(movements))
