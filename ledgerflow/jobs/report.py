"""Job to build the monthly trial balance from the stored marts."""

from __future__ import annotations

from datetime import date

from ledgerflow.periods import Period
from ledgerflow.plans.trial_balance import (
    compute_account_measures,
    find_mixed_side_accounts,
    build_trial_balance,
)
from ledgerflow.schemas import BALANCE_MART, MIXED_SIDES, REPORT, TURNOVER_MART
from ledgerflow.sources.layers import DetailLayer
from ledgerflow.sources.warehouse import Warehouse


def fill_report(warehouse: Warehouse, detail: DetailLayer, report_date: date) -> int:
    """Overwrite the report for the calendar month before ``report_date`` and return its row count.

    A ledger account whose accounts are on different sides produces multiple rows. Such ledger
    accounts are written to a separate table and counted in the audit log. Raises an error if the
    marts are not populated for the month.
    """
    month = Period.month_before(report_date)
    with warehouse.audit.run("fill_report", str(month)) as run:
        balances = warehouse.table(BALANCE_MART)
        turnover = warehouse.table(TURNOVER_MART)
        boundary_days = [month.eve, month.last]
        days = month.days()
        balances.require_days(boundary_days)
        turnover.require_days(days)
        measures_df = compute_account_measures(
            balances.read(boundary_days), turnover.read(days), month
        )
        report_df = build_trial_balance(measures_df, detail, month)
        staged_report = warehouse.table(REPORT).stage(
            report_df, [month.first], keys_are_unique=True
        )
        mixed_df = find_mixed_side_accounts(staged_report.read())
        mixed_count = warehouse.table(MIXED_SIDES).replace(
            mixed_df, [month.first], keys_are_unique=True
        )
        run.rows = staged_report.publish()
        run.note = f"{month}: {mixed_count} ledger accounts with several sides, see {MIXED_SIDES.name}"
    return run.rows
