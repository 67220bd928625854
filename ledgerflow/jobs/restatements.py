"""Jobs to restate stored marts and reports after their inputs change, and log the differences.

All writes are staged, and the change logs are saved, before any restated data is published. Each
change log stays in its table until the next restatement overwrites it.
"""

from __future__ import annotations

from contextlib import AbstractContextManager
from dataclasses import dataclass, field, replace
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ledgerflow.functions.times import timestamp
from ledgerflow.jobs.detail_load import open_delivery, stage_feed
from ledgerflow.operators.joins import union_all, semi_join
from ledgerflow.operators.key_filter import KeyBloomFilter
from ledgerflow.operators.skew import spread_over, compute_task_count
from ledgerflow.periods import (
    ONE_DAY,
    Period,
    collect_distinct_days,
    group_consecutive_days,
)
from ledgerflow.plans.balances import (
    changed_balances,
    compute_daily_balances,
    get_opening_balances,
)
from ledgerflow.plans.extracts import RATE_FEED
from ledgerflow.plans.rates import find_days_with_changed_rates
from ledgerflow.plans.trial_balance import (
    compute_account_measures,
    find_changed_amounts,
    build_trial_balance,
)
from ledgerflow.plans.turnover import (
    reconvert_turnover,
    filter_changed_turnover,
    compute_daily_turnover,
)
from ledgerflow.schemas import (
    BALANCE_MART,
    BALANCE_RESTATEMENT,
    QUARANTINE,
    RATES,
    REPORT,
    REPORT_RESTATEMENT,
    TURNOVER_MART,
    TURNOVER_RESTATEMENT,
    Table,
)
from ledgerflow.session import run_concurrently
from ledgerflow.sources.layers import DetailLayer
from ledgerflow.sources.scratch import materialize, scratch_scope
from ledgerflow.sources.warehouse import StagedWrite, Warehouse

_LISTS = (TURNOVER_RESTATEMENT, BALANCE_RESTATEMENT, REPORT_RESTATEMENT)
_RESTATED_PER_TASK = 1_000_000


def restate_late_postings(
    warehouse: Warehouse, detail: DetailLayer, period: Period, received_since: datetime
) -> DataFrame:
    """Restate an already loaded period to include late-arriving postings.

    Turnover is recomputed only for days with late postings. Stored balances and reports are
    recomputed from the earliest such day. Returns the changed balances with old and new values.
    """
    note = f"{period} since {received_since}"
    with warehouse.audit.run("restate_late_postings", note) as run, scratch_scope():
        is_late = period.holds("oper_date") & (
            col("received_at") >= timestamp(received_since)
        )
        late_df = detail.postings.filter(is_late)
        restatement = _Restatement(warehouse, detail)
        if days := collect_distinct_days(late_df, "oper_date"):
            postings = detail.postings.filter(col("oper_date").isin(days))
            restatement.stage(
                compute_daily_turnover(replace(detail, postings=postings), period), days
            )
        run.rows = restatement.publish(f"postings-{_compute_fingerprint(late_df)}")
    return warehouse.read(BALANCE_RESTATEMENT)


def correct_rates(
    warehouse: Warehouse, detail: DetailLayer, input_folder: str
) -> DataFrame:
    """Upsert delivered exchange rates, and restate seed balances, marts and reports.

    The marts' native-currency amounts are reused, so only the accounts and ledger are read from
    ``detail``. The accounts must match those used to build the marts, because rows of accounts that
    never had a corrected currency are copied unchanged. The rates are published last. The job is
    idempotent: a retry after a failure at any point produces the same tables and change logs.
    Returns the changed turnover rows; see also :func:`get_restated_amounts`.
    """
    rates = warehouse.table(RATES)
    mart = warehouse.table(TURNOVER_MART)
    with warehouse.audit.run(f"load_{RATES.name}") as run, scratch_scope():
        delivery = open_delivery(warehouse, input_folder, [RATE_FEED])
        staged_rates = stage_feed(
            delivery, RATE_FEED, rates, warehouse.table(QUARANTINE)
        )
        old_rates = rates.read()
        new_rates = staged_rates.rows.read()
        old_hash = _compute_fingerprint(old_rates)
        new_hash = _compute_fingerprint(new_rates)
        already_applied = old_hash == new_hash and warehouse.table(
            _LISTS[0]
        ).receipt().endswith(new_hash)
        if not already_applied:
            with warehouse.audit.run("restate_marts") as restate_run:
                restatement = _Restatement(
                    warehouse, replace(detail, rates=new_rates), values_seeds=True
                )
                stored_days = mart.days() | warehouse.table(BALANCE_MART).days()
                rate_changes = find_days_with_changed_rates(
                    old_rates, new_rates, Period.around(stored_days)
                )
                if days := sorted(
                    stored_days.intersection(
                        collect_distinct_days(rate_changes, "on_date")
                    )
                ):
                    # Derive these from the rates: an earlier attempt may have restated the turnover.
                    affected_accounts = semi_join(
                        detail.accounts, rate_changes, "currency_rk"
                    )
                    restatement.only = KeyBloomFilter(affected_accounts, "account_rk")
                    turnover, accounts = map(
                        restatement.concerned, (mart.read(days), detail.accounts)
                    )
                    reconverted_df = reconvert_turnover(
                        turnover, accounts, old_rates, new_rates, Period.around(days)
                    )
                    restatement.lists[TURNOVER_RESTATEMENT] = filter_changed_turnover(
                        reconverted_df
                    )
                    restatement.stage(reconverted_df, days)
                restate_run.rows = restatement.publish(f"rates-{old_hash}-{new_hash}")
        staged_rates.publish(run)
    return warehouse.read(TURNOVER_RESTATEMENT)


def get_restated_amounts(warehouse: Warehouse) -> DataFrame:
    """Return the old and new rouble balances and report amounts changed by the last restatement."""
    balances = warehouse.read(BALANCE_RESTATEMENT).selectExpr(
        "'balance' AS level",
        "on_date",
        "account_rk",
        "string(NULL) AS ledger_account",
        "string(NULL) AS characteristic",
        "'balance_out_rub' AS measure",
        "old_balance_out_rub AS old_value",
        "new_balance_out_rub AS new_value",
    )
    reports = warehouse.read(REPORT_RESTATEMENT).selectExpr(
        "'report' AS level", "from_date AS on_date", "* EXCEPT (from_date)"
    )
    return union_all([balances.filter("old_value IS DISTINCT FROM new_value"), reports])


@dataclass
class _Restatement:
    """Stages and publishes restated turnover and its downstream balances, reports and change logs.

    If ``only`` is set, just the accounts matching that filter are recomputed and compared. Rows of
    other accounts are copied unchanged from the existing files to the new ones.
    """

    warehouse: Warehouse
    detail: DetailLayer
    values_seeds: bool = False
    only: KeyBloomFilter | None = None
    writes: list[StagedWrite] = field(default_factory=list)
    lists: dict[Table, DataFrame] = field(default_factory=dict)

    def concerned(self, df: DataFrame) -> DataFrame:
        """Filter rows to the accounts being recomputed."""
        return self.only.accepted(df) if self.only else df

    def stage(self, new_turnover: DataFrame, days: list[date]) -> None:
        """Stage the turnover for the changed days, then all stored downstream data."""
        rebalanced_df = new_turnover.select(*TURNOVER_MART.columns).hint(
            "rebalance", "on_date"
        )
        turnover = self._stage_mart(TURNOVER_MART, rebalanced_df, days)
        mart = self.warehouse.table(BALANCE_MART)
        # Each contiguous date range starts with a seed balance, which turnover does not affect.
        spans = group_consecutive_days(mart.days())
        seed_days = {span.first for span in spans}
        trigger_days = set(days) if self.values_seeds else set(days) - seed_days
        affected_periods = [
            Period(min(overlap), span.last)
            for span in spans
            if (overlap := trigger_days & set(span.days()))
        ]
        if not affected_periods:
            return
        balance_days = {day for period in affected_periods for day in period.days()}
        balances_df = union_all(
            self._balances(turnover, period, period.first in seed_days)
            for period in affected_periods
        )
        balances = self._stage_mart(BALANCE_MART, balances_df, sorted(balance_days))
        old_df, new_df = map(self.concerned, (mart.read(balance_days), balances.read()))
        self.lists[BALANCE_RESTATEMENT] = changed_balances(old_df, new_df)

        reported_months = map(Period.month_of, self.warehouse.table(REPORT).days())
        if months := [month for month in reported_months if month.last in balance_days]:
            self._stage_reports(turnover, balances, months)

    def publish(self, idempotency_key: str) -> int:
        """Write the change logs not yet saved under this key, then publish all staged writes.

        A retry may find some tables already restated, so its own change logs would be incomplete.
        """

        def write_change_log(table_def: Table) -> None:
            table = self.warehouse.table(table_def)
            if not table.has_receipt(idempotency_key):
                changes_df = self.lists.get(table_def, table.read(()))
                table.stage(changes_df, keys_are_unique=True).publish(idempotency_key)

        with self._sized_for(
            max((write.row_count for write in self.writes), default=0)
        ):
            run_concurrently(
                self.warehouse.spark,
                (partial(write_change_log, table) for table in _LISTS),
            )
        return sum(write.publish() for write in self.writes)

    def _balances(
        self, turnover: StagedWrite, period: Period, begins_with_seed: bool
    ) -> DataFrame:
        accounts = self.concerned(self.detail.accounts)

        def roll_forward(opening_df: DataFrame, days: Period) -> DataFrame:
            turnover_df = self.concerned(turnover.preview(days.days()))
            return compute_daily_balances(accounts, opening_df, turnover_df, days)

        mart = self.warehouse.table(BALANCE_MART)
        if not begins_with_seed:
            return roll_forward(self.concerned(mart.read([period.eve])), period)
        native_balances = self.concerned(mart.read([period.first])).drop(
            "balance_out_rub"
        )
        seed_detail = replace(self.detail, accounts=accounts, balances=native_balances)
        seed_df = materialize(get_opening_balances(seed_detail, period.first))
        if period.first == period.last:
            return seed_df
        return seed_df.unionByName(
            roll_forward(seed_df, Period(period.first + ONE_DAY, period.last))
        )

    def _stage_reports(
        self, turnover: StagedWrite, balances: StagedWrite, months: list[Period]
    ) -> None:
        def build_report(month: Period) -> DataFrame:
            balances_df = balances.preview([month.eve, month.last])
            turnover_df = turnover.preview(month.days())
            return build_trial_balance(
                compute_account_measures(balances_df, turnover_df, month),
                self.detail,
                month,
            )

        month_starts = [month.first for month in months]
        staged_reports = self._stage(
            REPORT, union_all(map(build_report, months)), month_starts
        )
        existing_df = self.warehouse.table(REPORT).read(month_starts)
        self.lists[REPORT_RESTATEMENT] = find_changed_amounts(
            existing_df, staged_reports.read()
        )

    def _stage_mart(self, mart: Table, df: DataFrame, days: list[date]) -> StagedWrite:
        if self.only:
            df = df.unionByName(
                self.only.rejected(self.warehouse.table(mart).read(days))
            )
        # A mart has at most one row per account per day. Use that bound to avoid counting the mart.
        with self._sized_for(self.detail.accounts.count() * len(days)):
            return self._stage(mart, df, days, gather=False)

    def _sized_for(self, row_count: int) -> AbstractContextManager[None]:
        spark = self.warehouse.spark
        return spread_over(
            spark, compute_task_count(spark, row_count, _RESTATED_PER_TASK)
        )

    def _stage(
        self, table_def: Table, df: DataFrame, days: list[date], gather: bool = True
    ) -> StagedWrite:
        table = self.warehouse.table(table_def)
        self.writes.append(table.stage(df, days, keys_are_unique=True, gather=gather))
        return self.writes[-1]


def _compute_fingerprint(df: DataFrame) -> str:
    """Return an order-independent hash of the rows, used to detect a rerun on the same input."""
    (hash_sum,) = df.selectExpr("sum(CAST(xxhash64(*) AS decimal(38,0)))").first()
    return f"{int(hash_sum or 0) % 2**64:016x}"
