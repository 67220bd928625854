"""Anomaly scores for postings, relative to the history of the debited account.

Three distributions are estimated per debited account: payment amount, counterparty and weekday.
Each yields a surprisal, the negative log probability of an outcome at least as unusual, and the
score is their sum. A new counterparty therefore scores low for an account that often pays new ones.
Amount and weekday estimates are leave-one-out, so that a posting cannot mask its own anomaly, and
are smoothed with a bank-wide prior, so that low-activity accounts are not scored on too little data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ledgerflow.functions.money import convert_amount
from ledgerflow.operators.joins import salted_join
from ledgerflow.operators.keys import count_row_occurrences
from ledgerflow.operators.skew import HotKeys
from ledgerflow.plans.postings import join_posting_rates
from ledgerflow.schemas import POSTINGS
from ledgerflow.sources.layers import DetailLayer
from ledgerflow.sources.scratch import materialize

# Weight of the bank-wide prior in each account's profile, as a pseudo-count of postings.
_PRIOR_POSTINGS = 2

# Variance floor for log amounts: allows about a 10% spread even if the amount never varies.
_MIN_VARIANCE = 0.01

_WEEKDAYS = range(7)
_PAYER_KEY = ("debit_account_rk",)
_PAIR_KEY = ("debit_account_rk", "credit_account_rk")


def score_postings(detail: DetailLayer) -> DataFrame:
    """Return postings with their rouble amount, three surprisals, ``score`` and ``main_reason``."""
    payments = materialize(_build_payment_features(detail))
    pair_counts = materialize(
        count_row_occurrences(payments.select(*_PAIR_KEY), "times_paid")
    )
    hot_payers, hot_pairs = (
        HotKeys(pair_counts, key, "times_paid") for key in (_PAYER_KEY, _PAIR_KEY)
    )
    enriched = salted_join(
        payments, _build_payer_profiles(payments), _PAYER_KEY, hot=hot_payers
    )
    enriched = _with_amount_surprisal(enriched).selectExpr(
        *POSTINGS.columns,
        "debit_amount_rub",
        "amount_surprise",
        "weekday_surprises[weekday] AS timing_surprise",
    )
    surprisals = salted_join(
        enriched,
        _compute_partner_surprisal(pair_counts, hot_payers),
        _PAIR_KEY,
        hot=hot_pairs,
    )
    return surprisals.selectExpr(
        *POSTINGS.columns,
        "debit_amount_rub",
        "amount_surprise",
        "partner_surprise",
        "timing_surprise",
        "amount_surprise + partner_surprise + timing_surprise AS score",
        """CASE greatest(amount_surprise, partner_surprise, timing_surprise)
             WHEN amount_surprise THEN 'amount'
             WHEN partner_surprise THEN 'partner'
             ELSE 'timing'
           END AS main_reason""",
    )


def _build_payment_features(detail: DetailLayer) -> DataFrame:
    """Return postings with their weekday and log amount (``size``, null for zero amounts)."""
    with_rates = join_posting_rates(detail, sides=["debit"])
    return with_rates.withColumn(
        "debit_amount_rub", convert_amount("debit_amount", "debit_rate")
    ).selectExpr(
        *POSTINGS.columns,
        "debit_amount_rub",
        "log1p(abs(double(nullif(debit_amount_rub, 0)))) AS size",
        "weekday(oper_date) AS weekday",
    )


def _build_payer_profiles(payments: DataFrame) -> DataFrame:
    """Return per-payer log-amount moments and weekday surprisals, smoothed with the bank prior."""
    weekday_counts_sql = ", ".join(f"count_if(weekday = {day})" for day in _WEEKDAYS)
    payer_stats = materialize(
        payments.groupBy(*_PAYER_KEY).agg(
            expr("count(*) AS payments"),
            expr("count(size) AS sized"),
            expr("sum(size) AS size_sum"),
            expr("sum(size * size) AS square_sum"),
            expr(f"array({weekday_counts_sql}) AS weekdays"),
        )
    )
    weekday_shares_sql = ", ".join(
        f"sum(weekdays[{day}]) / sum(payments)" for day in _WEEKDAYS
    )
    bank_prior = payer_stats.selectExpr(f"""struct(
        try_divide(sum(size_sum), sum(sized)) AS size,
        try_divide(sum(square_sum), sum(sized)) AS square,
        array({weekday_shares_sql}) AS weekdays)""")
    smoothed = payer_stats.withColumn("bank", bank_prior.scalar()).selectExpr(
        *_PAYER_KEY,
        f"payments + {_PRIOR_POSTINGS} AS payments",
        f"sized + {_PRIOR_POSTINGS} AS sized",
        f"size_sum + {_PRIOR_POSTINGS} * bank.size AS size_sum",
        f"square_sum + {_PRIOR_POSTINGS} * bank.square AS square_sum",
        f"zip_with(weekdays, bank.weekdays, (n, p) -> n + {_PRIOR_POSTINGS} * p) AS weights",
    )
    # Leave-one-out: remove the posting from its weekday, then sum all weekdays at least as rare.
    tail_weight_sql = "aggregate(weights, own - 1, (sum, other) -> sum + IF(other <= own - 1, other, 0))"
    surprisal_sql = f"greatest(ln(try_divide(payments - 1, {tail_weight_sql})), 0)"
    return smoothed.selectExpr(
        "*", f"transform(weights, own -> {surprisal_sql}) AS weekday_surprises"
    )


def _with_amount_surprisal(df: DataFrame) -> DataFrame:
    """Add ``amount_surprise``, modelling log amounts as logistic for heavier-than-normal tails."""
    return df.selectExpr(
        "*",
        "(size_sum - size) / (sized - 1) AS usual",
        "(square_sum - size * size) / (sized - 1) - usual * usual AS variance",
        f"abs(size - usual) * pi() / sqrt(3 * greatest(variance, {_MIN_VARIANCE})) AS distance",
        "coalesce(ln((1 + exp(distance)) / 2), 0) AS amount_surprise",
    )


def _compute_partner_surprisal(
    pair_counts: DataFrame, hot_payers: HotKeys
) -> DataFrame:
    """Return, per pair, the surprisal of the payer paying a counterparty at least this rare."""
    payer_window = "PARTITION BY debit_account_rk"
    surprisal_by_frequency = (
        pair_counts.groupBy(*_PAYER_KEY, "times_paid")
        .agg(expr("sum(times_paid) AS payments"))
        .selectExpr(
            *_PAYER_KEY,
            "times_paid",
            f"ln(sum(payments) OVER ({payer_window})"
            f" / sum(payments) OVER ({payer_window} ORDER BY times_paid)) AS partner_surprise",
        )
    )
    return salted_join(
        pair_counts, surprisal_by_frequency, [*_PAYER_KEY, "times_paid"], hot=hot_payers
    )
