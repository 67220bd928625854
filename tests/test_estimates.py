"""Tests that sketches stay within their error bounds and that audit sampling is unbiased."""

from bisect import bisect_left, bisect_right
from collections import Counter
from dataclasses import replace
from decimal import Decimal
from math import sqrt

import pytest

from ledgerflow.operators.sampling import stratified_sample
from ledgerflow.plans.estimates import estimate_amount_quantiles
from ledgerflow.plans.posting_controls import draw_audit_sample
from ledgerflow.queries import controls, insights
from ledgerflow.queries.context import read_table
from ledgerflow.queries.shared_sql import POSTING_LEGS, join_account_version
from ledgerflow.schemas import POSTINGS
from tests.helpers import to_multiset, run_sql

LEGS_WITH_ACCOUNTS = join_account_version(POSTING_LEGS, "oper_date")


@pytest.fixture(params=["larger_folder", "awkward_folder", "empty_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_active_accounts_within_tolerance(spark, folder):
    exact = run_sql(
        folder,
        f"""SELECT grain, date_trunc(grain, oper_date)::DATE, ledger_account, count(*),
                   count(DISTINCT account_rk)
            FROM {LEGS_WITH_ACCOUNTS}, (VALUES ('day'), ('month')) AS grains(grain) GROUP BY ALL""",
    )
    expected = {row[:-1]: row[-1] for row in to_multiset(exact)}
    estimated = {
        row[:-1]: row[-1]
        for row in to_multiset(insights.approx_active_accounts(spark, folder))
    }
    assert estimated == pytest.approx(expected, rel=0.05, abs=1)


def test_quantiles_are_observed_amounts_within_rank_tolerance(spark, folder):
    exact = run_sql(
        folder,
        f"""SELECT date_trunc('month', oper_date)::DATE AS month, currency_code AS code,
                   list(amount ORDER BY amount) AS amounts
            FROM {LEGS_WITH_ACCOUNTS} WHERE side = 'debit' AND amount IS NOT NULL GROUP BY ALL""",
    )
    groups = {(row["month"], row["code"]): row["amounts"] for row in exact.to_pylist()}
    for row in insights.approx_amount_quantiles(spark, folder).collect():
        amounts = groups.pop((row.month_start, row.currency_code))
        assert row.postings == len(amounts)
        for estimate, quantile in ((row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)):
            min_rank = bisect_left(amounts, estimate) + 1
            max_rank = bisect_right(amounts, estimate)
            tolerance = 0.001 * len(amounts) + 1
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * len(amounts) <= max_rank + tolerance
            )
    assert not groups


def test_quantiles_stay_accurate_beyond_sketch_capacity_across_partitions(spark, bank):
    row_count = 600_000
    postings = spark.range(0, row_count, 1, 300).selectExpr(
        "DATE'2020-01-02' AS oper_date",
        "1L AS credit_account_rk",
        "1L AS debit_account_rk",
        "NULL AS credit_amount",
        f"CAST(id * 7919 % {row_count} + 0.00000001 AS decimal(23,8)) AS debit_amount",
    )
    (row,) = estimate_amount_quantiles(replace(bank, postings=postings)).collect()
    assert row.postings == row_count
    for estimate, quantile in ((row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)):
        assert estimate % 1 == Decimal("0.00000001")
        assert abs(float(estimate) - quantile * row_count) <= 0.001 * row_count


def test_approx_busiest_accounts_within_tolerance(spark, folder):
    exact_counts = to_multiset(
        run_sql(folder, f"SELECT side, account_rk FROM {POSTING_LEGS}")
    )
    total_postings = exact_counts.total() // 2
    rows = insights.approx_busiest_accounts(spark, folder).collect()
    heavy_hitters = {
        key for key, count in exact_counts.items() if count >= 0.002 * total_postings
    }
    assert heavy_hitters <= {row[:2] for row in rows}
    for row in rows:
        assert row.total_postings == total_postings
        assert exact_counts[row[:2]] >= 0.001 * total_postings
        assert abs(row.postings - exact_counts[row[:2]]) <= 0.001 * total_postings


def test_busiest_accounts_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    # Account -1 has a third of the postings, -2 has 0.2% and -3 a little under 0.1%.
    account_expr = "IF(id % 3 = 0, -1, IF(id % 498 = 1, -2, IF(id % 1002 = 2, -3, id)))"
    postings = spark.range(600_000).selectExpr(
        f"{account_expr} AS credit_account_rk", "id AS debit_account_rk"
    )
    postings.write.parquet(f"{tmp_path}/{POSTINGS.name}.parquet")
    rows = insights.approx_busiest_accounts(spark, str(tmp_path)).collect()
    expected = {("credit", -1): 200_000, ("credit", -2): 1_205}
    assert {row[:2]: row.postings for row in rows} == pytest.approx(expected, abs=600)


def test_audit_sample_draws_up_to_25_postings_per_day_regardless_of_partitioning(
    spark, folder
):
    postings = read_table(spark, folder, POSTINGS)
    sample = controls.posting_audit_sample(spark, folder).toArrow()
    daily_counts = to_multiset(postings.select("oper_date"))
    assert to_multiset(sample.select(["oper_date", "day_postings"])) == Counter(
        {(day, count): min(count, 25) for (day,), count in daily_counts.items()}
    )
    assert to_multiset(sample.select(POSTINGS.columns)) <= to_multiset(postings)
    assert to_multiset(
        draw_audit_sample(postings.repartition(5, "credit_amount"))
    ) == to_multiset(sample)


def test_stratified_sample_is_uniform_over_rows_including_duplicates(spark):
    num_strata = 3000
    sample_size = 3
    value_counts = {None: 1, 1: 1, 2: 2, 3: 6}
    values = ", ".join(
        str(value or "NULL") for value in Counter(value_counts).elements()
    )
    df = spark.range(num_strata).selectExpr("id", f"explode(array({values})) AS value")
    sampled = to_multiset(
        stratified_sample(df, "id", sample_size, buckets=2).select("value")
    )
    for value, count in value_counts.items():
        expected = num_strata * sample_size * count / 10
        assert abs(sampled[value,] - expected) < 4 * sqrt(expected)
