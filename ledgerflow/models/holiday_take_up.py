"""Predict repayment holiday take-up with logistic regression on deal attributes."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    exp,
    expr,
    greatest,
    least,
    lit,
    unwrap_udt,
    zip_with,
)

from ledgerflow.sources.layers import LoanSources
from ledgerflow.sources.scratch import materialize

# Precision of the Gaussian (L2) prior on each weight. Shrinks rare categories towards the mean.
_PRIOR_PRECISION = 10.0
_NUM_HASHED_FEATURES = 1024

# Clipping the logit keeps every probability strictly between 0 and 1.
_LOGIT_BOUND = 15.0


def build_deal_examples(loans: LoanSources) -> DataFrame:
    """Return one row per deal with its features, earliest start date and ``took_holiday`` label."""
    deals = (
        loans.deals.filter("deal_rk IS NOT NULL")
        .groupBy("deal_rk")
        .agg(
            expr("min(deal_start_date) AS started"),
            expr("ln(1 + abs(max(deal_sum))) * sign(max(deal_sum)) AS size"),
            expr("max(upper(trim(deal_type_cd))) AS deal_type"),
            expr("string(max(product_rk)) AS product"),
            expr("string(max(department_rk)) AS department"),
        )
    )
    positive_labels = loans.holidays.selectExpr(
        "deal_rk", "true AS took_holiday"
    ).distinct()
    return deals.join(positive_labels, "deal_rk", "left").fillna(False, "took_holiday")


def score_newer_deals(loans: LoanSources, holdout_start: date) -> DataFrame:
    """Train on deals started before ``holdout_start`` and predict a ``probability`` for later ones.

    Categorical features are hashed, so unseen and null values need no special handling. If the
    training set has only one class, every holdout deal gets the Laplace-smoothed base rate.
    """
    examples = materialize(build_deal_examples(loans))
    is_holdout = f"started >= DATE'{holdout_start}'"
    is_training = f"({is_holdout}) IS NOT TRUE"
    stats_exprs = ["count(*)", "count_if(took_holiday)", "coalesce(avg(size), 0)"]
    n_train, n_positive, mean_size = (
        examples.filter(is_training).selectExpr(*stats_exprs).first()
    )
    if n_positive in (0, n_train):
        base_rate = lit((n_positive + 1) / (n_train + 2)).alias("probability")
        return examples.filter(is_holdout).select("deal_rk", "took_holiday", base_rate)

    hasher = FeatureHasher(
        inputCols=["relative_size", "deal_type", "product", "department"],
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
    )
    relative_size = f"coalesce(size - {mean_size}D, 0) AS relative_size"
    features_df = hasher.transform(
        examples.selectExpr("*", relative_size, "int(took_holiday) AS label")
    )
    estimator = LogisticRegression(
        regParam=_PRIOR_PRECISION / n_train, standardization=False, maxIter=40, tol=1e-4
    )
    model = estimator.fit(features_df.filter(is_training))
    return features_df.filter(is_holdout).select(
        "deal_rk", "took_holiday", _probability_expr(model)
    )


def _probability_expr(model: LogisticRegressionModel) -> Column:
    """Build the predicted probability as a column expression over the sparse ``features`` vector.

    ``model.transform`` would serialise the training summary and its session to the executors,
    which fails in Spark 4.1 once that session has observed a metric.
    """
    weights = ", ".join(
        f"{weight}D" for weight in model.coefficients.toArray().tolist()
    )
    features = unwrap_udt("features")
    terms = zip_with(
        features["indices"],
        features["values"],
        lambda index, value: expr(f"array({weights})")[index] * value,
    )
    logit = aggregate(terms, lit(model.intercept), lambda acc, term: acc + term)
    clipped_logit = least(greatest(logit, lit(-_LOGIT_BOUND)), lit(_LOGIT_BOUND))
    return (1 / (1 + exp(-clipped_logit))).alias("probability")
