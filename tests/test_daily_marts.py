"""Tests for the daily mart jobs on the example bank: output values and partitions written."""

import re
from collections import Counter
from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from ledgerflow.jobs import daily_marts, restatements
from ledgerflow.jobs.report import fill_report
from ledgerflow.operators.skew import compute_task_count
from ledgerflow.periods import Period
from ledgerflow.plans import balances, turnover
from ledgerflow.schemas import BALANCE_MART, POSTINGS, RATES, REPORT, TURNOVER_MART
from ledgerflow.sources.warehouse import StagedWrite, StoredTable, Warehouse
from tests.example_bank import JANUARY
from tests.helpers import (
    read_audit_trail,
    to_multiset,
    list_data_files,
    make_df,
    write_files,
)

FIRST, SECOND, THIRD, FOURTH, FIFTH = JANUARY.days()[:5]
FIVE_DAYS = Period(FIRST, FIFTH)
CLOSING_BALANCES = Counter([(1, 15, 15), (2, 12, 725), (3, 535, 535), (4, 7, 7)])


def read_balances_on(warehouse, day):
    return to_multiset(warehouse.table(BALANCE_MART).read([day]).drop("on_date"))


def list_mart_files(warehouse):
    return list_data_files(warehouse, TURNOVER_MART) | list_data_files(
        warehouse, BALANCE_MART
    )


@pytest.fixture
def write_plans(monkeypatch):
    """Capture the physical plan of each StoredTable write, in call order."""
    original_write, plans = StoredTable._write, []

    def capture_plan_and_write(df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        original_write(df, *args)

    monkeypatch.setattr(StoredTable, "_write", staticmethod(capture_plan_and_write))
    return plans


def test_backfill_matches_hand_calculated_values(warehouse, bank):
    assert daily_marts.backfill(warehouse, bank, FIVE_DAYS) == 20
    assert read_balances_on(warehouse, JANUARY.eve) == Counter(
        [(1, 100, 100), (2, 10, 600), (3, 500, 500), (4, 7, 7), (9, 1, 1)]
    )
    assert to_multiset(warehouse.read(TURNOVER_MART)) == Counter(
        [
            (FIRST, 1, 0, 0, 40, 40),
            (FIRST, 3, 40, 40, 0, 0),
            (SECOND, 1, 125, 125, 0, 0),
            (SECOND, 2, 0, 0, 2, 125),
            (SECOND, 3, 0, 0, 5, 5),
            (SECOND, 9, 5, 5, 0, 0),
        ]
    )
    assert read_balances_on(warehouse, FIFTH) == CLOSING_BALANCES
    assert read_audit_trail(warehouse, "fill_turnover") == [
        ("STARTED", None, None),
        ("SUCCESS", 6, None),
    ]


def test_daily_reruns_match_single_backfill(warehouse, bank):
    daily_marts.backfill(warehouse, bank, FIVE_DAYS)
    expected = to_multiset(warehouse.read(BALANCE_MART))
    daily_marts.seed_balances(warehouse, bank, JANUARY.eve)
    for day in (FIRST, SECOND):
        daily_marts.backfill(warehouse, bank, Period.day(day))
    assert to_multiset(warehouse.read(BALANCE_MART)) == expected


def test_backfill_raises_on_skipped_day_instead_of_reseeding(warehouse, bank):
    daily_marts.seed_balances(warehouse, bank, JANUARY.eve)
    with pytest.raises(ValueError, match="fill or seed 2020-01-01"):
        daily_marts.backfill(warehouse, bank, Period.day(SECOND))


def test_resumed_backfill_does_not_rewrite_completed_partitions(warehouse, bank):
    daily_marts.backfill(warehouse, bank, Period.day(FIRST))
    failing_df = bank.accounts.withColumn(
        "char_type", raise_error("lost").cast("string")
    )
    with pytest.raises(PySparkException, match="lost"):
        daily_marts.backfill(
            warehouse, replace(bank, accounts=failing_df), Period(SECOND, THIRD)
        )
    assert THIRD in warehouse.table(TURNOVER_MART).days()
    completed_files = list_mart_files(warehouse)

    assert daily_marts.resume_backfill(warehouse, bank, FIVE_DAYS) == Period(
        SECOND, FIFTH
    )
    assert completed_files <= list_mart_files(warehouse)
    assert read_balances_on(warehouse, FIFTH) == CLOSING_BALANCES
    statuses = [
        status for status, _, _ in read_audit_trail(warehouse, "fill_balances")[1::2]
    ]
    assert statuses == ["SUCCESS", "FAILED", "SUCCESS"]
    assert daily_marts.resume_backfill(warehouse, bank, FIVE_DAYS) is None


def test_late_postings_restate_from_posting_date_through_latest_partition(
    warehouse, bank
):
    on_time_bank = replace(
        bank, postings=bank.postings.filter("credit_account_rk != 9")
    )
    daily_marts.backfill(warehouse, on_time_bank, Period(FIRST, THIRD))
    unaffected_files = {
        path for path in list_mart_files(warehouse) if str(FIRST) in path
    }

    def restate(since):
        return to_multiset(
            restatements.restate_late_postings(
                warehouse, bank, Period.day(SECOND), since
            )
        )

    expected_changes = Counter((day, 3, 540, 535, 540, 535) for day in (SECOND, THIRD))
    assert restate(datetime(2020, 2, 1)) == expected_changes
    assert unaffected_files <= list_mart_files(warehouse)
    assert read_balances_on(warehouse, THIRD) == CLOSING_BALANCES
    assert not restate(datetime(2020, 3, 1))


def test_rate_correction_restates_only_affected_partitions(warehouse, bank, tmp_path):
    warehouse.table(RATES).replace(bank.rates)
    daily_marts.backfill(warehouse, bank, Period(FIRST, THIRD))
    unaffected_files = {
        path for path in list_mart_files(warehouse) if str(FIRST) in path
    }
    lines = [
        "DATA_ACTUAL_DATE;DATA_ACTUAL_END_DATE;CURRENCY_RK;REDUCED_COURCE",
        "2.1.2020;9.1.2020;2;70",
    ]
    folder = write_files(tmp_path / "in", {"md_exchange_rate_d.csv": lines})

    changes_df = restatements.correct_rates(warehouse, bank, folder)
    assert to_multiset(changes_df) == Counter([(SECOND, 2, 62.5, 70, 0, 0, 125, 140)])
    assert (SECOND, 2, 0, 0, 2, 140) in to_multiset(warehouse.read(TURNOVER_MART))
    assert warehouse.read(TURNOVER_MART).count() == 6
    assert (2, 12, 740) in read_balances_on(warehouse, THIRD)
    assert unaffected_files <= list_mart_files(warehouse)
    assert to_multiset(warehouse.read(RATES).select("reduced_cource")) == Counter(
        [(60,), (70,)]
    )


def test_daily_balances_are_written_without_shuffle_after_explode(
    warehouse, bank, as_if_large, monkeypatch, capsys
):
    original_write = StoredTable._write

    def explain_and_write(df, *args):
        df.explain()
        original_write(df, *args)

    daily_marts.seed_balances(warehouse, bank, JANUARY.eve)
    daily_marts.fill_turnover(warehouse, bank, FIVE_DAYS)
    monkeypatch.setattr(StoredTable, "_write", staticmethod(explain_and_write))
    daily_marts.fill_balances(warehouse, bank, FIVE_DAYS)
    plan_after_explode, _ = capsys.readouterr().out.split(
        "Generate explode(sequence(valid_from"
    )
    assert "Exchange" not in plan_after_explode
    assert read_balances_on(warehouse, FIFTH) == CLOSING_BALANCES


def test_balances_keep_partition_count_when_session_has_more_shuffle_partitions(
    spark, warehouse, bank, as_if_large, configure, monkeypatch, write_plans
):
    configure({"spark.sql.shuffle.partitions": "40"})
    monkeypatch.setattr(balances, "_STRETCHES_PER_TASK", 2)
    task_count = compute_task_count(spark, bank.accounts.count(), 2)
    daily_marts.backfill(warehouse, bank, FIVE_DAYS)
    assert set(re.findall(r"hashpartitioning\(.*?(\d+)\),", write_plans[-1])) == {
        str(task_count)
    }
    assert read_balances_on(warehouse, FIFTH) == CLOSING_BALANCES


def test_turnover_scales_aggregation_partitions_and_avoids_sort_merge_join(
    warehouse, bank, configure, monkeypatch, write_plans
):
    configure(
        {
            "spark.sql.shuffle.partitions": "1",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    monkeypatch.setattr(turnover, "_POSTINGS_PER_TASK", 1)
    monkeypatch.setattr("ledgerflow.operators.skew._ROWS_PER_DAILY_FILE", 0)
    assert daily_marts.fill_turnover(warehouse, bank, FIVE_DAYS) == 6
    (task_count,) = re.findall(
        r"hashpartitioning\(oper_date.*?(\d+)\),", write_plans[-1]
    )
    assert int(task_count) >= bank.postings.count()
    assert "SortMergeJoin" not in write_plans[-1]


def test_mart_plans_handle_null_keys_null_amounts_and_duplicates(
    spark, bank, as_if_large
):
    null_key_df = make_df(
        spark, POSTINGS, [(FIRST, None, 2, 3, None, "2020-01-01 10:00")] * 2
    )
    accounts_df = bank.accounts.filter("account_rk < 4").replace(3, None, "account_rk")
    dirty_bank = replace(
        bank,
        postings=bank.postings.union(null_key_df),
        accounts=accounts_df.union(accounts_df),
    )
    period = Period.day(FIRST)
    turnover_df = turnover.prepare_turnover_for_write(dirty_bank, period, tasks=3)
    assert to_multiset(turnover_df) == Counter(
        [(FIRST, 1, 0, 0, 40, 40), (FIRST, 3, 40, 40, 0, 0), (FIRST, None, 6, 6, 0, 0)]
    )
    opening_rows = [(period.eve, 1, 100, 100)] * 2 + [
        (period.eve, 2, None, None),
        (period.eve, None, 5, 5),
    ]
    balances_df = balances.compute_daily_balances(
        dirty_bank.accounts,
        make_df(spark, BALANCE_MART, opening_rows),
        turnover_df,
        period,
    )
    assert to_multiset(balances_df.drop("on_date")) == Counter(
        [(1, 240, 240), (2, 0, 0), (None, 0, 0)]
    )


def test_rate_correction_compares_only_affected_accounts_and_matches_full_rebuild(
    spark, warehouse, bank, tmp_path, monkeypatch
):
    original_compare = restatements.changed_balances
    compared_accounts = set()

    def record_accounts_and_compare(old, new):
        compared_accounts.update(to_multiset(old.union(new).select("account_rk")))
        return original_compare(old, new)

    monkeypatch.setattr(restatements, "changed_balances", record_accounts_and_compare)
    warehouse.table(RATES).replace(bank.rates)
    daily_marts.backfill(warehouse, bank, FIVE_DAYS)
    lines = [
        "DATA_ACTUAL_DATE;DATA_ACTUAL_END_DATE;CURRENCY_RK;REDUCED_COURCE",
        "31.12.2019;1.1.2020;2;61",
        "2.1.2020;9.1.2020;2;",
    ]
    folder = write_files(tmp_path / "in", {"md_exchange_rate_d.csv": lines})
    restatements.correct_rates(warehouse, bank, folder)
    assert compared_accounts == {(2,), (4,)}

    rebuilt_warehouse = Warehouse(spark, str(tmp_path / "fresh"))
    daily_marts.backfill(
        rebuilt_warehouse, replace(bank, rates=warehouse.read(RATES)), FIVE_DAYS
    )
    for mart in (TURNOVER_MART, BALANCE_MART):
        assert to_multiset(warehouse.read(mart)) == to_multiset(
            rebuilt_warehouse.read(mart)
        )


def test_rate_correction_scales_shuffle_partitions_beyond_session_setting(
    warehouse, bank, tmp_path, configure, monkeypatch, write_plans
):
    warehouse.table(RATES).replace(bank.rates)
    daily_marts.backfill(warehouse, bank, FIVE_DAYS)
    lines = [
        "DATA_ACTUAL_DATE;DATA_ACTUAL_END_DATE;CURRENCY_RK;REDUCED_COURCE",
        "2.1.2020;9.1.2020;2;70",
    ]
    folder = write_files(tmp_path / "in", {"md_exchange_rate_d.csv": lines})
    configure(
        {
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    monkeypatch.setattr(restatements, "_RESTATED_PER_TASK", 1)
    write_plans.clear()

    changes_df = restatements.correct_rates(warehouse, bank, folder)
    assert to_multiset(changes_df) == Counter([(SECOND, 2, 62.5, 70, 0, 0, 125, 140)])
    shuffle_pattern = (
        r"hashpartitioning\((?:account_rk|on_date)#\w+, (\d+)\), (?:ENSURE|REBALANCE)"
    )
    assert min(map(int, re.findall(shuffle_pattern, "".join(write_plans)))) >= 4 * 4


def test_changed_balances_is_independent_of_partition_count(spark, monkeypatch):
    old = [
        (FIRST, None, 1, 1),
        (FIRST, 1, 1, None),
        (FIRST, 3, 3, 3),
        *[(FIRST, 2, 2, 2)] * 2,
    ]
    new = [(FIRST, None, 1, 5), (FIRST, 1, 1, None), *[(FIRST, 2, 2, None)] * 2]
    old, new = (make_df(spark, BALANCE_MART, rows) for rows in (old, new))
    for rows_per_task in (1, 100):
        monkeypatch.setattr(balances, "_COMPARED_PER_TASK", rows_per_task)
        assert to_multiset(
            balances.changed_balances(old, new).drop("on_date")
        ) == Counter([(None, 1, 1, 1, 5), (2, 2, 2, 2, None), (3, 3, 3, None, None)])
    assert balances.changed_balances(old.limit(0), new.limit(0)).isEmpty()


def test_rate_correction_recovers_from_repeated_interruptions_without_data_loss(
    warehouse, bank, tmp_path, monkeypatch
):
    warehouse.table(RATES).replace(bank.rates)
    daily_marts.backfill(warehouse, bank, JANUARY)
    fill_report(warehouse, bank, date(2020, 2, 1))
    lines = [
        "DATA_ACTUAL_DATE;DATA_ACTUAL_END_DATE;CURRENCY_RK;REDUCED_COURCE",
        "31.12.2019;1.1.2020;2;61",
        "2.1.2020;9.1.2020;2;70",
    ]
    folder = write_files(tmp_path / "in", {"md_exchange_rate_d.csv": lines})
    original_publish = StagedWrite.publish
    failure_points = [TURNOVER_MART, BALANCE_MART, RATES]

    def publish_then_interrupt(staged_write, receipt=None):
        row_count = original_publish(staged_write, receipt)
        if failure_points and staged_write.table.definition == failure_points[0]:
            raise InterruptedError(failure_points.pop(0).name)
        return row_count

    monkeypatch.setattr(StagedWrite, "publish", publish_then_interrupt)
    while failure_points:
        with pytest.raises(InterruptedError):
            restatements.correct_rates(warehouse, bank, folder)

    changes_df = restatements.correct_rates(warehouse, bank, folder)
    assert to_multiset(changes_df) == Counter([(SECOND, 2, 62.5, 70, 0, 0, 125, 140)])
    amounts = to_multiset(
        restatements.get_restated_amounts(warehouse).drop("level", "characteristic")
    )
    assert amounts.total() == 32 + 3 * 4
    assert (JANUARY.eve, 2, None, "balance_out_rub", 600, 610) in amounts
    assert (FIRST, None, "10001", "r_balance_out_total", 740, 765) in amounts
    assert (2, 12, 750) in read_balances_on(warehouse, JANUARY.last)
    assert (
        warehouse.read(REPORT)
        .filter("ledger_account = '10001'")
        .first()
        .balance_out_val
        == 750
    )


def test_balances_and_report_fail_on_missing_upstream_partitions(warehouse, bank):
    daily_marts.backfill(warehouse, bank, Period(FIRST, THIRD))
    with pytest.raises(ValueError, match="turnover_f is not filled"):
        daily_marts.fill_balances(warehouse, bank, Period.day(FOURTH))
    with pytest.raises(ValueError, match="balance_f is not filled"):
        daily_marts.fill_balances(warehouse, bank, Period.day(FIFTH))
    with pytest.raises(ValueError, match="not filled"):
        fill_report(warehouse, bank, date(2020, 2, 1))
    assert read_audit_trail(warehouse, "fill_report")[-1][0] == "FAILED"
    assert not warehouse.table(REPORT).exists()
