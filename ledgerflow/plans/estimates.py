"""Approximate posting statistics from mergeable sketches, whose size does not grow with the data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, hll_sketch_agg

from ledgerflow.functions.constraints import any_of
from ledgerflow.functions.money import to_money
from ledgerflow.operators.joins import broadcast_if_small
from ledgerflow.plans.accounts import join_account_version
from ledgerflow.plans.postings import (
    find_hot_accounts,
    explode_legs,
    get_posting_period,
)
from ledgerflow.plans.turnover import compute_native_turnover
from ledgerflow.schemas import MONEY
from ledgerflow.sources.layers import DetailLayer
from ledgerflow.sources.scratch import materialize

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Amounts below this have at most 15 digits, so the quantile sketch's doubles lose no precision.
_MAX_EXACT_DOUBLE_AMOUNT = 10_000_000

# Use a two-level tree aggregation so that no single task merges the sketches from all partitions.
_TREE_AGG_BRANCH_EXPR = "spark_partition_id() DIV 256 AS branch"


def estimate_active_accounts(detail: DetailLayer, precision: int = 14) -> DataFrame:
    """Return approximate distinct accounts and exact leg counts per ledger account, by day and month.

    Monthly estimates union the daily HyperLogLog sketches, which have 2 ** ``precision`` buckets.
    """
    period = get_posting_period(detail.postings)
    daily_sketches = (
        join_account_version(
            compute_native_turnover(detail.postings),
            detail.accounts,
            period,
            ["ledger_account"],
        )
        .groupBy("on_date", "ledger_account")
        .agg(
            expr("sum(legs) AS legs"),
            hll_sketch_agg("account_rk", precision).alias("sketch"),
        )
    )
    grains_expr = "stack(2, 'day', on_date, 'month', trunc(on_date, 'month')) AS (grain, period_start)"
    return (
        daily_sketches.selectExpr("*", grains_expr)
        .groupBy("grain", "period_start", "ledger_account")
        .agg(
            expr("sum(legs) AS legs"),
            expr("hll_sketch_estimate(hll_union_agg(sketch)) AS accounts"),
        )
    )


def estimate_amount_quantiles(
    detail: DetailLayer, sketch_size: int = 16_384
) -> DataFrame:
    """Estimate p50, p90 and p99 of debit amounts per month and currency using KLL sketches.

    Each quantile is an amount present in the data, with a rank error below about 3 / ``sketch_size``.
    """
    debits = detail.postings.filter("debit_amount IS NOT NULL").selectExpr(
        "oper_date", "debit_account_rk AS account_rk", "debit_amount AS amount"
    )
    period = get_posting_period(detail.postings)
    hot_keys = find_hot_accounts(detail.postings)
    debits = join_account_version(
        debits, detail.accounts, period, ["currency_code"], "oper_date", hot_keys
    )
    amounts = debits.selectExpr(
        "struct(trunc(oper_date, 'month') AS month_start, currency_code) AS category",
        "amount",
    )
    sketches = (
        amounts.selectExpr("*", _TREE_AGG_BRANCH_EXPR)
        .groupBy("category", "branch")
        .agg(
            expr("count(*) AS postings"),
            expr(f"kll_sketch_agg_double(double(amount), {sketch_size}) AS sketch"),
        )
        .groupBy("category")
        .agg(
            expr("sum(postings) AS postings"),
            expr(f"kll_merge_agg_double(sketch, {sketch_size}) AS sketch"),
        )
    )
    quantile_exprs = (
        f"kll_sketch_get_quantile_double(sketch, {probability}D) AS {name}"
        for name, probability in _QUANTILES.items()
    )
    estimates = materialize(
        sketches.selectExpr("category", "postings", *quantile_exprs)
    )
    return _restore_decimal_amounts(estimates, amounts).select(
        "category.*", "postings", *_QUANTILES
    )


def estimate_frequent_accounts(
    postings: DataFrame, min_share: float = 0.0015
) -> DataFrame:
    """Find accounts with roughly ``min_share`` or more of the debit or credit postings, in one scan.

    The frequent-items sketches track enough accounts to keep the count error within a fifth of
    that threshold. Only the sketches are shuffled.
    """
    max_items_tracked = int(15 / min_share)
    top_k = int(2 / min_share)
    partial_sketches = (
        explode_legs(postings)
        .selectExpr("side", "account_rk", _TREE_AGG_BRANCH_EXPR)
        .groupBy("side", "branch")
        .agg(
            expr("count(*) AS postings"),
            expr(f"approx_top_k_accumulate(account_rk, {max_items_tracked}) AS sketch"),
        )
    )
    merged_sketches = partial_sketches.groupBy("side").agg(
        expr("sum(postings) AS total_postings"),
        expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
    )
    return (
        merged_sketches.selectExpr(
            "side", "total_postings", f"inline(approx_top_k_estimate(sketch, {top_k}))"
        )
        .filter(f"count >= {min_share} * total_postings")
        .selectExpr("side", "item AS account_rk", "count AS postings", "total_postings")
    )


def _restore_decimal_amounts(estimates: DataFrame, amounts: DataFrame) -> DataFrame:
    """Convert quantiles to decimals, looking up large values that may have lost precision."""
    candidates = estimates.withColumn("amount", to_money("NULL"))
    is_large = any_of(
        f"abs({name}) >= {_MAX_EXACT_DOUBLE_AMOUNT}" for name in _QUANTILES
    )
    if not estimates.filter(is_large).isEmpty():
        large_amounts = amounts.filter(
            f"amount >= {_MAX_EXACT_DOUBLE_AMOUNT} OR amount <= -{_MAX_EXACT_DOUBLE_AMOUNT}"
        )
        candidates = candidates.unionByName(
            large_amounts.join(broadcast_if_small(estimates), "category")
        )

    def restore_quantile(name: str) -> Column:
        matched_amount = expr(f"min(amount) FILTER (WHERE double(amount) = {name})")
        return coalesce(matched_amount, F.min(name).try_cast(MONEY)).alias(name)

    return candidates.groupBy("category", "postings").agg(
        *map(restore_quantile, _QUANTILES)
    )
