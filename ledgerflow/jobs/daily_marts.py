"""Jobs that build the turnover and balance marts. Each overwrites only the days it processes."""

from __future__ import annotations

from datetime import date

from ledgerflow.operators.skew import spread_over
from ledgerflow.periods import Period, group_consecutive_days
from ledgerflow.plans.balances import compute_daily_balances, get_opening_balances
from ledgerflow.plans.postings import get_posting_period
from ledgerflow.plans.turnover import (
    compute_turnover_task_count,
    prepare_turnover_for_write,
)
from ledgerflow.schemas import BALANCE_MART, TURNOVER_MART
from ledgerflow.session import run_concurrently
from ledgerflow.sources.layers import DetailLayer
from ledgerflow.sources.scratch import scratch_scope
from ledgerflow.sources.warehouse import Warehouse


def seed_balances(warehouse: Warehouse, detail: DetailLayer, day: date) -> int:
    """Write the source system's balances for ``day`` to the balance mart as opening balances."""
    with warehouse.audit.run("seed_balances", str(day)) as run:
        balances = get_opening_balances(detail, day)
        run.rows = warehouse.table(BALANCE_MART).replace(
            balances, [day], keys_are_unique=True
        )
    return run.rows


def fill_turnover(
    warehouse: Warehouse, detail: DetailLayer, period: Period | None = None
) -> int:
    """Recompute turnover for a period (default: the whole mart), clearing days that have none."""
    with warehouse.audit.run("fill_turnover", str(period or "all days")) as run:
        target_period = period or get_posting_period(detail.postings)
        num_tasks = compute_turnover_task_count(detail, target_period)
        days = period.days() if period else None
        turnover = prepare_turnover_for_write(detail, target_period, num_tasks)
        mart = warehouse.table(TURNOVER_MART)
        with spread_over(warehouse.spark, num_tasks):
            staged = mart.stage(turnover, days, keys_are_unique=True, gather=False)
        # A full refresh also covers empty days between postings, but only in months with postings.
        months = {Period.month_of(day) for day in target_period.in_use or ()}
        interior_days = (
            d
            for month in months
            for d in month.days()
            if target_period.first < d < target_period.last
        )
        run.rows = staged.covering(() if period else interior_days).publish()
    return run.rows


def fill_balances(warehouse: Warehouse, detail: DetailLayer, period: Period) -> int:
    """Compute a period's daily balances by rolling the prior day's balances forward.

    The prior day's balances and the period's turnover must already be stored.
    """
    with warehouse.audit.run("fill_balances", str(period)) as run, scratch_scope():
        balance_mart = warehouse.table(BALANCE_MART)
        turnover_mart = warehouse.table(TURNOVER_MART)
        balance_mart.require_days([period.eve])
        turnover_mart.require_days(period.days())
        opening_df = balance_mart.read([period.eve])
        turnover_df = turnover_mart.read(period.days())
        balances_df = compute_daily_balances(
            detail.accounts, opening_df, turnover_df, period
        )
        run.rows = balance_mart.stage(
            balances_df, period.days(), keys_are_unique=True, gather=False
        ).publish()
    return run.rows


def backfill(
    warehouse: Warehouse, detail: DetailLayer, period: Period, reseed: bool = False
) -> int:
    """Backfill both marts for a period in one pass each and return the balance row count.

    The day before the period is seeded from the source if the mart has no balances before the
    period, or if ``reseed`` is set.
    """
    steps = [lambda: fill_turnover(warehouse, detail, period)]
    if reseed or _needs_seed(period, warehouse.table(BALANCE_MART).days()):
        steps.append(lambda: seed_balances(warehouse, detail, period.eve))
    run_concurrently(warehouse.spark, steps)
    return fill_balances(warehouse, detail, period)


def resume_backfill(
    warehouse: Warehouse, detail: DetailLayer, period: Period
) -> Period | None:
    """Resume an interrupted backfill, inferring progress from the stored days alone.

    Turnover is computed only for missing days. Balances are recomputed from the first day missing
    from either mart. Returns the recomputed balance period, or None if all days were complete.
    """
    with warehouse.audit.run("resume_backfill", str(period)) as run:
        turnover_days = warehouse.table(TURNOVER_MART).days()
        balance_days = warehouse.table(BALANCE_MART).days()
        if _needs_seed(period, balance_days):
            seed_balances(warehouse, detail, period.eve)
        days = set(period.days())
        for gap in group_consecutive_days(days - turnover_days):
            fill_turnover(warehouse, detail, gap)
        incomplete_days = days - (turnover_days & balance_days)
        remaining = (
            Period(min(incomplete_days), period.last) if incomplete_days else None
        )
        run.rows = fill_balances(warehouse, detail, remaining) if remaining else 0
    return remaining


def _needs_seed(period: Period, stored_days: set[date]) -> bool:
    """Return whether no balances are stored before the period.

    Raises if the stored balances leave a gap before the period, because seeding after a gap would
    silently reset every balance.
    """
    last_stored = max((day for day in stored_days if day <= period.eve), default=None)
    if last_stored not in (None, period.eve):
        raise ValueError(
            f"balances end on {last_stored}: fill or seed {period.eve} first"
        )
    return last_stored is None
