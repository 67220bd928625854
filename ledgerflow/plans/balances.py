"""Daily balances, rolled forward from opening balances and turnover.

An account has a balance on every day it is valid: the previous calendar day's balance, plus debit
minus credit for an asset, or plus credit minus debit for a liability. The balance resets to 0 after
a day with no valid version, and stays 0 while the account side is unknown. Rouble balances roll
forward from the rouble turnover and are never revalued.

Although the rule is recursive, it is computed as one running sum per account. An account has at
most one turnover row per day, so the window size is bounded by the length of the period.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ledgerflow.functions.accounts import signed_movement
from ledgerflow.functions.money import convert_amount, zero_if_null, total
from ledgerflow.operators.intervals import explode_to_days
from ledgerflow.operators.joins import join_on
from ledgerflow.operators.skew import compute_task_count, compute_write_task_count
from ledgerflow.operators.versions import join_timeline
from ledgerflow.periods import Period
from ledgerflow.plans.accounts import build_account_timeline
from ledgerflow.plans.rates import with_account_rate
from ledgerflow.plans.turnover import compute_daily_turnover
from ledgerflow.schemas import BALANCE_MART
from ledgerflow.sources.layers import DetailLayer
from ledgerflow.sources.scratch import materialize_with_metric

_WRITTEN_PER_TASK = 500_000
_COMPARED_PER_TASK = 200_000
_STRETCHES_PER_TASK = 250_000


def get_opening_balances(detail: DetailLayer, day: date) -> DataFrame:
    """Return the source balances for ``day``, converted at each account's rate for that day."""
    period = Period.day(day)
    snapshot = detail.balances.filter(period.holds("on_date")).drop("currency_rk")
    with_rates = with_account_rate(snapshot, detail, period)
    return with_rates.select(
        *snapshot.columns, convert_amount("balance_out").alias("balance_out_rub")
    )


def build_carry_intervals(
    accounts: DataFrame, period: Period, columns: Sequence[str] = ()
) -> DataFrame:
    """Build account intervals with ``carried_since``, the date the running balance last restarted."""
    window_spec = "PARTITION BY account_rk ORDER BY valid_from"
    is_continuation = f"direction != 0 AND lag(valid_to) OVER ({window_spec}) = date_sub(valid_from, 1)"
    return (
        build_account_timeline(accounts, period, ["direction", *columns])
        .selectExpr("*", f"IF({is_continuation}, NULL, valid_from) AS restart")
        .selectExpr(
            "* EXCEPT (restart)", f"max(restart) OVER ({window_spec}) AS carried_since"
        )
    )


def get_final_carry_intervals(accounts: DataFrame, period: Period) -> DataFrame:
    """Return the intervals whose movements carry forward to the period's last day."""
    final_restart = f"max(IF(valid_to = DATE'{period.last}', carried_since, NULL))"
    return (
        build_carry_intervals(accounts, period)
        .selectExpr(
            "*", f"{final_restart} OVER (PARTITION BY account_rk) AS final_restart"
        )
        .filter("carried_since = final_restart")
        .drop("final_restart")
    )


def build_opening_movements(
    intervals: DataFrame, opening: DataFrame, period: Period
) -> DataFrame:
    """Build a movement at each interval's start: the opening balance on the first day, else null."""
    is_opening = f"valid_from = DATE'{period.first}' AND direction != 0"
    # Joining by column name would reshuffle both repartitioned sides up to the session's partition count.
    return join_on(
        intervals, opening.drop("on_date"), ["account_rk"], "left"
    ).selectExpr(
        *intervals.columns,
        "valid_from AS on_date",
        "false AS is_turnover",
        f"IF({is_opening}, balance_out, NULL) AS change",
        f"IF({is_opening}, balance_out_rub, NULL) AS change_rub",
    )


def with_balance_changes(turnover: DataFrame, intervals: DataFrame) -> DataFrame:
    """Add the matching interval and balance ``change`` to each turnover row; null if unmatched."""
    return join_timeline(turnover, intervals, "account_rk", "on_date").withColumns(
        {
            "change": signed_movement("debet_amount", "credit_amount"),
            "change_rub": signed_movement("debet_amount_rub", "credit_amount_rub"),
        }
    )


def build_turnover_movements(intervals: DataFrame, turnover: DataFrame) -> DataFrame:
    """Build a movement for each turnover row that falls within an interval."""
    return (
        with_balance_changes(turnover, intervals)
        .filter("valid_from IS NOT NULL")
        .selectExpr(
            *intervals.columns, "on_date", "true AS is_turnover", "change", "change_rub"
        )
    )


def build_movements(
    intervals: DataFrame, opening: DataFrame, turnover: DataFrame, period: Period
) -> DataFrame:
    """Union the opening and turnover movements for the given intervals."""
    opening_movements = build_opening_movements(intervals, opening, period)
    return opening_movements.unionByName(build_turnover_movements(intervals, turnover))


def sum_movements(movements: DataFrame) -> DataFrame:
    """Sum movements into one balance per account."""
    return movements.groupBy("account_rk").agg(
        total("change").alias("balance_out"),
        total("change_rub").alias("balance_out_rub"),
    )


def build_balance_intervals(
    accounts: DataFrame,
    opening: DataFrame,
    turnover: DataFrame,
    period: Period,
    columns: Sequence[str] = (),
) -> DataFrame:
    """Build the intervals of a period in which an account's balance and version are constant.

    ``opening`` contains the balances for the day before the period. The output scales with the
    number of movements rather than accounts times days. It includes ``direction`` and any
    additional ``columns`` from the account version.
    """
    movements = build_movements(
        build_carry_intervals(accounts, period, columns), opening, turnover, period
    )
    return _compute_running_balances(movements, columns)


def compute_daily_balances(
    accounts: DataFrame, opening: DataFrame, turnover: DataFrame, period: Period
) -> DataFrame:
    """Compute the balance mart rows for a period from its opening balances and turnover.

    Inputs are repartitioned by account, with the partition count sized for the daily output. The
    daily rows, which far outnumber the movements, can then be written without another shuffle.
    """
    size_metric = expr("(count(*), nvl(sum(datediff(valid_to, valid_from) + 1), 0))")
    carry_intervals, (interval_count, row_count) = materialize_with_metric(
        build_carry_intervals(accounts, period), size_metric
    )
    num_partitions = max(
        compute_task_count(
            carry_intervals.sparkSession, interval_count, _STRETCHES_PER_TASK
        ),
        compute_write_task_count(
            carry_intervals.sparkSession,
            row_count,
            _WRITTEN_PER_TASK,
            len(period.days()),
        ),
    )
    # Only debit minus credit affects a balance, so netting first halves the amount columns shuffled.
    net_turnover = turnover.selectExpr(
        *BALANCE_MART.key,
        "debet_amount - credit_amount AS debet_amount",
        "debet_amount_rub - credit_amount_rub AS debet_amount_rub",
    )
    carry_intervals, opening, net_turnover = (
        df.repartition(num_partitions, "account_rk")
        for df in (carry_intervals, opening, net_turnover)
    )
    net_turnover = net_turnover.selectExpr(
        "*", "0 AS credit_amount", "0 AS credit_amount_rub"
    )
    # Each partition has few enough intervals for a shuffle hash join, avoiding the sorts in both joins.
    balance_intervals = _compute_running_balances(
        build_movements(
            carry_intervals.hint("shuffle_hash"), opening, net_turnover, period
        )
    )
    return explode_to_days(balance_intervals).select(*BALANCE_MART.columns)


def compute_closing_balances(
    accounts: DataFrame, opening: DataFrame, turnover: DataFrame, period: Period
) -> DataFrame:
    """Compute balance mart rows for the period's last day only, using a sum instead of a window."""
    movements = build_movements(
        get_final_carry_intervals(accounts, period), opening, turnover, period
    )
    return sum_movements(movements).selectExpr(f"DATE'{period.last}' AS on_date", "*")


def build_intervals_from_detail(
    detail: DetailLayer, period: Period, *columns: str
) -> DataFrame:
    """Build a period's balance intervals directly from the detail layer, without reading marts."""
    opening = get_opening_balances(detail, period.eve)
    turnover = compute_daily_turnover(detail, period)
    return build_balance_intervals(detail.accounts, opening, turnover, period, columns)


def changed_balances(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the dates and accounts whose balances differ between two snapshots of the mart.

    Rows are sorted by account within each partition, so repeated balances compress well.
    Partitions are kept small because a task buffers its rows in both the partial and the final
    aggregation, and again in the sort.
    """
    num_partitions = compute_task_count(
        new.sparkSession, new.count(), _COMPARED_PER_TASK
    )
    combined = old.selectExpr("*", "false AS is_new").unionByName(
        new.selectExpr("*", "true AS is_new")
    )
    balance_aggs = (
        expr(f"max(IF({condition}, {name}, NULL)) AS {prefix}_{name}")
        for prefix, condition in (("old", "NOT is_new"), ("new", "is_new"))
        for name in ("balance_out", "balance_out_rub")
    )
    return (
        combined.repartition(num_partitions, "account_rk")
        .groupBy(*BALANCE_MART.key)
        .agg(*balance_aggs)
        .filter(
            "old_balance_out IS DISTINCT FROM new_balance_out"
            " OR old_balance_out_rub IS DISTINCT FROM new_balance_out_rub"
        )
        .sortWithinPartitions("account_rk", "on_date")
    )


def _compute_running_balances(
    movements: DataFrame, columns: Sequence[str] = ()
) -> DataFrame:
    window_spec = "PARTITION BY account_rk, carried_since ORDER BY on_date, is_turnover"
    running_window = f"{window_spec} ROWS UNBOUNDED PRECEDING"
    return movements.select(
        "account_rk",
        expr("on_date AS valid_from"),
        expr(
            f"least(valid_to, date_sub(lead(on_date) OVER ({window_spec}), 1)) AS valid_to"
        ),
        zero_if_null(f"sum(change) OVER ({running_window})").alias("balance_out"),
        zero_if_null(f"sum(change_rub) OVER ({running_window})").alias(
            "balance_out_rub"
        ),
        "direction",
        *columns,
    ).filter("valid_from <= valid_to")
