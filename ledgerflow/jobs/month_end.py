"""Month-end close pipeline, from loading source extracts to exporting the trial balance."""

from __future__ import annotations

from datetime import date

from ledgerflow.jobs.daily_marts import backfill
from ledgerflow.jobs.detail_load import load_detail_layer
from ledgerflow.jobs.report import fill_report
from ledgerflow.jobs.report_transfer import export_report
from ledgerflow.periods import ONE_DAY, Period
from ledgerflow.schemas import BALANCE_MART
from ledgerflow.sources.layers import DetailLayer
from ledgerflow.sources.warehouse import Warehouse


def close_month(
    warehouse: Warehouse,
    input_folder: str,
    day_in_month: date,
    export_folder: str | None = None,
) -> str:
    """Load extracts, backfill the month's marts, build and export its report, and return the path.

    If a stage fails, the later stages do not run. Every stage is idempotent, so a rerun completes
    the close. The first month in the warehouse takes its opening balances from the source; later
    months use the balances rolled forward in the mart.
    """
    month = Period.month_of(day_in_month)
    with warehouse.audit.run("close_month", str(month)) as run:
        load_detail_layer(warehouse, input_folder)
        detail = DetailLayer.read(warehouse, month)
        is_first_month = all(
            day >= month.eve for day in warehouse.table(BALANCE_MART).days()
        )
        backfill(warehouse, detail, month, reseed=is_first_month)
        run.rows = fill_report(warehouse, detail, month.last + ONE_DAY)
        return export_report(warehouse, export_folder)
