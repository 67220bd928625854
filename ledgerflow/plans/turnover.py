"""Aggregate postings into daily credit and debit turnover per account."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ledgerflow.functions.money import convert_amount, to_money, total
from ledgerflow.operators.skew import compute_task_count, compute_write_task_count
from ledgerflow.periods import Period
from ledgerflow.plans.accounts import join_account_version
from ledgerflow.plans.postings import explode_legs, get_posting_period
from ledgerflow.plans.rates import with_account_rate, with_currency_rate
from ledgerflow.schemas import TURNOVER_MART
from ledgerflow.sources.layers import DetailLayer

_POSTINGS_PER_TASK = 1_000_000
_VERSIONS_PER_TASK = 250_000


def compute_native_turnover(postings: DataFrame) -> DataFrame:
    """Count ``legs`` and sum credits and debits per day and account, in the account's currency.

    Rates depend only on the account and the day, so the aggregation runs before any lookup. This
    avoids join skew: even the busiest account is reduced to one row per day.
    """
    return (
        explode_legs(postings)
        .groupBy(expr("oper_date AS on_date"), "account_rk")
        .agg(
            expr("count(*) AS legs"),
            total("amount", where="is_credit").alias("credit_amount"),
            total("amount", where="NOT is_credit").alias("debet_amount"),
        )
    )


def drop_zero_turnover(turnover: DataFrame) -> DataFrame:
    """Drop rows whose credit and debit amounts are both 0, e.g. when postings cancel out."""
    return turnover.filter("credit_amount != 0 OR debet_amount != 0")


def convert_turnover_to_roubles(
    native_turnover: DataFrame, detail: DetailLayer, period: Period, *columns: str
) -> DataFrame:
    """Add the ``rate``, rouble amounts and requested account columns to non-zero native turnover."""
    return _with_rouble_amounts(
        with_account_rate(drop_zero_turnover(native_turnover), detail, period, columns)
    )


def compute_daily_turnover(
    detail: DetailLayer, period: Period, *columns: str
) -> DataFrame:
    """Compute a period's turnover mart rows, plus ``columns`` from each day's account version."""
    native_turnover = compute_native_turnover(
        detail.postings.filter(period.holds("oper_date"))
    )
    return convert_turnover_to_roubles(
        native_turnover, detail, period, *columns
    ).select(*TURNOVER_MART.columns, *columns)


def compute_turnover_task_count(detail: DetailLayer, period: Period) -> int:
    """Return the number of tasks needed for a period's postings and the account versions."""
    postings = detail.postings.filter(period.holds("oper_date"))
    spark = postings.sparkSession
    num_days = len(period.in_use or period.days())
    return max(
        compute_write_task_count(spark, postings.count(), _POSTINGS_PER_TASK, num_days),
        compute_task_count(spark, detail.accounts.count(), _VERSIONS_PER_TASK),
    )


def prepare_turnover_for_write(
    detail: DetailLayer, period: Period, tasks: int
) -> DataFrame:
    """Return :func:`compute_daily_turnover` rows, partitioned to write without another shuffle."""
    postings = detail.postings.filter(period.holds("oper_date"))
    native_turnover = compute_native_turnover(postings).repartition(tasks, "account_rk")
    # Each partition's versions fit in a hash table, so turnover is sorted only for the write.
    accounts = detail.accounts.repartition(tasks, "account_rk").hint("shuffle_hash")
    copartitioned_detail = replace(detail, accounts=accounts)
    return convert_turnover_to_roubles(
        native_turnover, copartitioned_detail, period
    ).select(*TURNOVER_MART.columns)


def merge_turnover(
    existing_turnover: DataFrame,
    new_turnover: DataFrame,
    detail: DetailLayer,
    period: Period,
) -> DataFrame:
    """Add the native turnover of new postings to the existing turnover rows.

    The merged totals are reconverted, so rounding does not depend on how postings were batched.
    """
    native_columns = ["on_date", "account_rk", "credit_amount", "debet_amount"]
    native_turnover = (
        existing_turnover.select(*native_columns)
        .unionByName(new_turnover.select(*native_columns))
        .groupBy("on_date", "account_rk")
        .agg(*(total(name).alias(name) for name in ("credit_amount", "debet_amount")))
    )
    return convert_turnover_to_roubles(native_turnover, detail, period).select(
        *TURNOVER_MART.columns
    )


def reconvert_turnover(
    turnover: DataFrame,
    accounts: DataFrame,
    old_rates: DataFrame,
    rates: DataFrame,
    period: Period,
) -> DataFrame:
    """Reconvert turnover at ``rates``, keeping the old rate and rouble amounts for comparison."""
    with_currency = join_account_version(turnover, accounts, period, ["currency_rk"])
    with_old_values = with_currency_rate(with_currency, old_rates, period).selectExpr(
        *with_currency.columns,
        "rate AS old_rate",
        "credit_amount_rub AS old_credit_rub",
        "debet_amount_rub AS old_debit_rub",
    )
    return _with_rouble_amounts(with_currency_rate(with_old_values, rates, period))


def filter_changed_turnover(reconverted: DataFrame) -> DataFrame:
    """Keep the rows from :func:`reconvert_turnover` whose rouble amounts changed."""
    renamed = reconverted.withColumnsRenamed(
        {
            "rate": "new_rate",
            "credit_amount_rub": "new_credit_rub",
            "debet_amount_rub": "new_debit_rub",
        }
    )
    return renamed.filter(
        "old_credit_rub != new_credit_rub OR old_debit_rub != new_debit_rub"
    )


def get_top_accounts(detail: DetailLayer, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` accounts by rouble turnover for each month and ledger account."""
    group_columns = ["month_start", "ledger_account"]
    monthly_turnover = (
        compute_daily_turnover(
            detail, get_posting_period(detail.postings), "ledger_account"
        )
        .filter("ledger_account IS NOT NULL")
        .groupBy(
            expr("trunc(on_date, 'month') AS month_start"),
            "ledger_account",
            "account_rk",
        )
        .agg(total("credit_amount_rub + debet_amount_rub").alias("turnover_rub"))
    )
    # Join the totals instead of computing them in the window. With a rank-only window, Spark keeps
    # each task's top N rows before the shuffle, so a huge ledger account never lands in one task.
    ledger_totals = monthly_turnover.groupBy(*group_columns).agg(
        total("turnover_rub").alias("ledger_turnover_rub")
    )
    window_spec = f"PARTITION BY {', '.join(group_columns)} ORDER BY turnover_rub DESC, account_rk"
    return (
        monthly_turnover.selectExpr(
            "*", f"row_number() OVER ({window_spec}) AS position"
        )
        .filter(f"position <= {top_n}")
        .join(ledger_totals, group_columns)
        .select(
            *group_columns,
            "position",
            "account_rk",
            "turnover_rub",
            "ledger_turnover_rub",
        )
    )


def compute_rolling_turnover(turnover: DataFrame) -> DataFrame:
    """Compute the account's rolling 7- and 30-calendar-day rouble sums for each turnover row."""
    window_spec = "PARTITION BY account_rk ORDER BY day_number"

    def rolling_total_sql(aggregate: str, days: int) -> str:
        """Subtract two running totals, because Spark recomputes a sliding frame for every row."""
        lagged_frame = f"RANGE BETWEEN UNBOUNDED PRECEDING AND {days} PRECEDING"
        return f"{aggregate} OVER ({window_spec}) - nvl({aggregate} OVER ({window_spec} {lagged_frame}), 0)"

    return turnover.selectExpr("*", "unix_date(on_date) AS day_number").select(
        "on_date",
        "account_rk",
        *(
            to_money(rolling_total_sql(f"sum({amount})", days)).alias(f"{side}_{days}d")
            for days in (7, 30)
            for side, amount in (
                ("credit", "credit_amount_rub"),
                ("debit", "debet_amount_rub"),
            )
        ),
        expr(f"int({rolling_total_sql('count(*)', 30)}) AS active_days_30d"),
        expr(
            f"day_number - lag(day_number) OVER ({window_spec}) AS days_since_previous"
        ),
    )


def _with_rouble_amounts(turnover_with_rate: DataFrame) -> DataFrame:
    amount_columns = ("credit_amount", "debet_amount")
    return turnover_with_rate.withColumns(
        {f"{amount}_rub": convert_amount(amount) for amount in amount_columns}
    )
