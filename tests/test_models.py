"""Tests for the models against simple baselines on held-out data, and on degenerate inputs."""

from dataclasses import replace
from datetime import date, timedelta
from math import isfinite

import numpy as np
import pandas as pd
import pytest

from ledgerflow.models.holiday_take_up import score_newer_deals
from ledgerflow.models.turnover_forecast import forecast_debit_turnover
from ledgerflow.periods import Period
from ledgerflow.queries import insights
from ledgerflow.queries.context import (
    FEBRUARY,
    JANUARY,
    MARCH,
    read_detail,
    read_loans,
    read_table,
)
from ledgerflow.queries.shared_sql import (
    POSTING_LEGS,
    CONVERTED_TURNOVER,
    join_account_and_rate,
)
from ledgerflow.schemas import POSTINGS
from tests.helpers import to_multiset, run_sql, write_source_folder

DEAL_FEATURES_SQL = """
    SELECT deal_rk, coalesce(max(deal_sum), -1)::DOUBLE AS deal_sum,
           coalesce(min(deal_start_date) >= DATE '2017-07-01', false) AS held_out,
           EXISTS (FROM loan_holiday AS h WHERE h.deal_rk = d.deal_rk) AS label
    FROM deal_info AS d WHERE deal_rk IS NOT NULL GROUP BY deal_rk"""

ACCOUNT_ACTIVITY_SQL = f"""
    SELECT account_rk, count(*) FILTER (side = 'credit'), count(*) FILTER (side = 'debit'),
           count(DISTINCT counterparty_rk), coalesce(avg(abs(amount)::DOUBLE * rate), 0)
    FROM {join_account_and_rate(POSTING_LEGS, "oper_date")} GROUP BY ALL ORDER BY ALL"""


def area_under_curve(labels, scores):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def log_loss(labels, probabilities):
    return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()


def test_take_up_model_beats_baselines_on_held_out_deals(spark, larger_folder):
    deals = run_sql(larger_folder, DEAL_FEATURES_SQL).to_pandas()
    scored = (
        insights.holiday_take_up_model(spark, larger_folder).toPandas().merge(deals)
    )
    assert sorted(scored.deal_rk) == sorted(deals.deal_rk[deals.held_out])
    assert scored.took_holiday.equals(scored.label)
    baseline_auc = area_under_curve(scored.label, scored.deal_sum)
    assert area_under_curve(scored.label, scored.probability) > baseline_auc - 0.01
    baseline_loss = log_loss(scored.label, deals.label[~deals.held_out].mean())
    assert log_loss(scored.label, scored.probability) < 0.95 * baseline_loss


def test_take_up_model_has_no_label_leakage(spark, sample_folder):
    loans = read_loans(spark, sample_folder)
    scored = score_newer_deals(loans, insights.NEWER_DEALS_FROM).drop("took_holiday")
    masked_loans = replace(
        loans, holidays=loans.holidays.join(scored, "deal_rk", "left_anti")
    )
    rescored = score_newer_deals(masked_loans, insights.NEWER_DEALS_FROM).drop(
        "took_holiday"
    )
    assert dict(rescored.collect()) == pytest.approx(dict(scored.collect()))


@pytest.mark.parametrize("tables", ["awkward_folder", "empty_folder"])
def test_take_up_model_handles_little_or_no_training_data(spark, request, tables):
    folder = request.getfixturevalue(tables)
    rows = insights.holiday_take_up_model(spark, folder).collect()
    assert (
        len(rows)
        == run_sql(folder, f"FROM ({DEAL_FEATURES_SQL}) WHERE held_out").num_rows
    )
    assert all(0 < row.probability < 1 for row in rows)


@pytest.mark.parametrize("tables", ["larger_folder", "awkward_folder"])
def test_clusters_are_compact_and_features_match_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    result = (
        insights.account_activity_clusters(spark, folder)
        .orderBy("account_rk")
        .toPandas()
    )
    clusters = result.pop("cluster")
    np.testing.assert_allclose(
        result, run_sql(folder, ACCOUNT_ACTIVITY_SQL).to_pandas(), rtol=1e-9
    )

    features = np.log1p(result.drop(columns="account_rk"))
    features = (features - features.mean()) / features.std(ddof=0).clip(lower=1e-9)
    centroids = features.groupby(clusters).mean()
    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_distances = distances[
        np.arange(len(clusters)), centroids.index.get_indexer(clusters)
    ]
    assert set(clusters) <= set(range(8))
    assert assigned_distances.sum() <= 0.35 * (features.to_numpy() ** 2).sum()
    assert (assigned_distances == distances.min(axis=1)).mean() >= 0.95


@pytest.mark.parametrize(
    "postings", [[], [("2018-01-01", 1, 1, None, None, "2018-01-01")]]
)
def test_models_handle_empty_postings_and_null_amounts(spark, tmp_path, postings):
    folder = write_source_folder(tmp_path, {POSTINGS: postings})
    clusters = insights.account_activity_clusters(spark, folder).collect()
    assert clusters == [(1, 1, 1, 1, 0.0, 0)] * len(postings)
    assert insights.ledger_turnover_forecast(spark, folder).isEmpty()
    scores = [
        row.score for row in insights.posting_anomaly_scores(spark, folder).collect()
    ]
    assert scores == [0] * len(postings)


def test_forecast_beats_weekday_mean_baseline(spark, larger_folder):
    daily = run_sql(
        larger_folder,
        f"""SELECT ledger_account, on_date, sum(debet_amount_rub)::DOUBLE AS value
            FROM {CONVERTED_TURNOVER} WHERE ledger_account IS NOT NULL GROUP BY ALL""",
    ).to_pandas(date_as_object=False)
    series = daily.pivot(index="on_date", columns="ledger_account", values="value")
    training = series.reindex(pd.date_range(JANUARY.first, FEBRUARY.last)).dropna(
        axis=1, how="all"
    )
    actual = series.reindex(pd.date_range(MARCH.first, MARCH.last))[
        training.columns
    ].fillna(0)
    baseline = (
        training.fillna(0)
        .groupby(training.index.weekday)
        .mean()
        .loc[actual.index.weekday]
    )

    result = insights.ledger_turnover_forecast(spark, larger_folder).toPandas()
    result = result.pivot(index="on_date", columns="ledger_account").astype(float)
    np.testing.assert_allclose(result.actual_rub, actual)
    error = np.abs(result.forecast_rub.to_numpy() - actual.to_numpy()).sum()
    assert error < np.abs(baseline.to_numpy() - actual.to_numpy()).sum()


def test_forecast_ignores_postings_after_training_period(spark, awkward_folder):
    detail = read_detail(spark, awkward_folder)
    training = Period(JANUARY.first, date(2018, 1, 2))
    truncated_detail = replace(
        detail, postings=detail.postings.where(training.holds("oper_date"))
    )
    full_forecast, truncated_forecast = (
        {
            row[:2]: row.forecast_rub
            for row in forecast_debit_turnover(layer, training, MARCH).collect()
        }
        for layer in (detail, truncated_detail)
    )
    assert any(full_forecast.values())
    assert truncated_forecast == pytest.approx(full_forecast)


def test_injected_anomalies_score_highest_with_expected_reasons(spark, tmp_path):
    # Synthetic payers that each pay one counterparty about the same amount every Monday.
    mondays = [date(2018, 1, 1) + timedelta(weeks=week) for week in range(40)]
    normal_postings = [
        (day, 100 + payer, payer, 1, payer * (100 + week % 7), day)
        for payer in range(1, 6)
        for week, day in enumerate(mondays)
    ]
    # Payer 9 never pays anyone twice, so new counterparties are not anomalous for it.
    normal_postings += [
        (mondays[0], 1000 + i, 9, 1, 300, mondays[0]) for i in range(5000)
    ]
    anomalies = [
        (mondays[3], 101, 1, 1, 900_000, mondays[3]),
        (mondays[4], 999, 2, 1, 206, mondays[4]),
        (date(2018, 1, 7), 103, 3, 1, 309, mondays[1]),
    ]
    scored = insights.posting_anomaly_scores(
        spark, write_source_folder(tmp_path, {POSTINGS: normal_postings + anomalies})
    )
    top = (
        scored.orderBy("score", ascending=False)
        .select("debit_account_rk", "main_reason")
        .take(3)
    )
    assert dict(top) == {1: "amount", 2: "partner", 3: "timing"}


def test_every_posting_gets_a_finite_score(spark, awkward_folder):
    scored = insights.posting_anomaly_scores(spark, awkward_folder).toArrow()
    assert to_multiset(scored.select(POSTINGS.columns)) == to_multiset(
        read_table(spark, awkward_folder, POSTINGS)
    )
    assert all(isfinite(score) and score >= 0 for score in scored["score"].to_pylist())
