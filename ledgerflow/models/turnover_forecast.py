"""Forecast each ledger account's daily debit turnover in roubles.

The forecast is the ledger account's level multiplied by a bank-wide weekday seasonality profile.
Monday to Friday share one level, while Saturday and Sunday each have their own. Levels and profile
use medians, since a few very large payments would skew a mean away from a typical day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from ledgerflow.functions.money import zero_if_null, total
from ledgerflow.functions.validity import explode_date_range
from ledgerflow.periods import Period
from ledgerflow.plans.turnover import compute_daily_turnover
from ledgerflow.sources.layers import DetailLayer
from ledgerflow.sources.scratch import materialize


def forecast_debit_turnover(
    detail: DetailLayer, training: Period, horizon: Period
) -> DataFrame:
    """Return forecast and actual turnover per horizon day for ledger accounts seen in training."""
    series = _build_daily_series(
        detail, training, Period(training.first, horizon.last)
    ).selectExpr(
        "*", "weekday(on_date) AS weekday", "greatest(weekday(on_date), 4) AS day_type"
    )
    history = series.filter(training.holds("on_date"))
    weekday_profile = (
        history.groupBy("ledger_account", "weekday")
        .agg(expr("median(double(actual_rub)) AS typical"))
        .groupBy("weekday")
        .agg(expr("sum(abs(typical)) AS weight"))
    )
    levels = (
        history.join(weekday_profile, "weekday")
        .groupBy("ledger_account", "day_type")
        .agg(expr("median(try_divide(double(actual_rub), weight)) AS level"))
    )
    return (
        series.filter(horizon.holds("on_date"))
        .join(weekday_profile, "weekday", "left")
        .join(levels, ["ledger_account", "day_type"], "left")
        .selectExpr(
            "ledger_account",
            "on_date",
            "actual_rub",
            "coalesce(level * weight, 0) AS forecast_rub",
        )
    )


def _build_daily_series(
    detail: DetailLayer, training: Period, full_period: Period
) -> DataFrame:
    """Return zero-filled daily debit turnover for ledger accounts active in the training period."""
    daily_turnover = materialize(
        compute_daily_turnover(detail, full_period, "ledger_account")
        .filter("ledger_account IS NOT NULL")
        .groupBy("ledger_account", "on_date")
        .agg(total("debet_amount_rub").alias("actual_rub"))
    )
    training_accounts = (
        daily_turnover.filter(training.holds("on_date"))
        .select("ledger_account")
        .distinct()
    )
    return (
        training_accounts.withColumn(
            "on_date", explode_date_range(lit(full_period.first), lit(full_period.last))
        )
        .join(daily_turnover, ["ledger_account", "on_date"], "left")
        .withColumn("actual_rub", zero_if_null("actual_rub"))
    )
