"""Account segmentation with k-means on posting frequency, counterparty count and mean amount."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, lit, log1p

from ledgerflow.plans.postings import explode_legs, get_posting_period
from ledgerflow.plans.rates import with_account_rate
from ledgerflow.sources.layers import DetailLayer
from ledgerflow.sources.scratch import materialize

_FEATURE_COLUMNS = ("credit_legs", "debit_legs", "counterparties", "mean_amount_rub")


def compute_account_activity(detail: DetailLayer) -> DataFrame:
    """Return per-account leg counts by side, distinct counterparty count and mean rouble amount."""
    legs = explode_legs(detail.postings)
    daily_activity = legs.groupBy("oper_date", "account_rk").agg(
        expr("count_if(is_credit) AS credits"),
        expr("count_if(NOT is_credit) AS debits"),
        expr("count(amount) AS amounts"),
        expr("double(sum(abs(amount))) AS volume"),
    )
    account_stats = (
        with_account_rate(
            daily_activity, detail, get_posting_period(detail.postings), day="oper_date"
        )
        .groupBy("account_rk")
        .agg(
            expr("sum(credits) AS credit_legs"),
            expr("sum(debits) AS debit_legs"),
            expr(
                "coalesce(try_divide(sum(volume * rate), sum(amounts)), 0) AS mean_amount_rub"
            ),
        )
    )
    counterparty_counts = legs.groupBy("account_rk").agg(
        expr("count(DISTINCT counterparty_rk) AS counterparties")
    )
    return account_stats.join(counterparty_counts, "account_rk").select(
        "account_rk", *_FEATURE_COLUMNS
    )


def segment_accounts(
    detail: DetailLayer, n_segments: int = 8, seed: int = 0
) -> DataFrame:
    """Return each account's activity and ``cluster``, fitted on standardised log features."""
    activity = materialize(compute_account_activity(detail))
    feature_stats = activity.selectExpr(
        *(
            f"struct(avg(log1p({name})), stddev_pop(log1p({name})))"
            for name in _FEATURE_COLUMNS
        )
    ).first()
    # Drop zero-variance features, since they cannot separate accounts.
    features = [
        (log1p(name) - mean) / stddev
        for name, (mean, stddev) in zip(_FEATURE_COLUMNS, feature_stats, strict=True)
        if stddev and stddev > 1e-12
    ]
    if not features:
        return activity.withColumn("cluster", lit(0))
    features_df = activity.withColumn("features", array_to_vector(array(*features)))
    model = KMeans(
        k=n_segments, seed=seed, maxIter=40, tol=0.01, predictionCol="cluster"
    ).fit(features_df)
    return model.transform(features_df).drop("features")
