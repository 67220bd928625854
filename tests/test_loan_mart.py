"""Tests for the loan-holiday mart's refresh, table swap and history."""

import re
from collections import Counter
from dataclasses import replace
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from ledgerflow.jobs import loan_mart
from ledgerflow.operators import keys
from ledgerflow.plans.loans import (
    build_holiday_mart,
    diff_mart_between_dates,
    build_mart_history,
)
from ledgerflow.queries.context import read_loans
from ledgerflow.schemas import DEALS, LOAD_LOG, LOAN_MART
from ledgerflow.sources.locations import Location
from tests.helpers import to_multiset, write_source_folder

EARLIER = date(2018, 1, 1)
LATER = date(2018, 3, 31)


@pytest.fixture
def loans(spark, awkward_folder):
    return read_loans(spark, awkward_folder)


def test_refresh_defaults_to_today_and_preserves_rows_on_failure(warehouse, loans):
    row_count = loan_mart.refresh_loan_mart(warehouse, loans)
    failing_deals = loans.deals.withColumn(
        "deal_name", raise_error("lost").cast("string")
    )
    with pytest.raises(PySparkException, match="lost"):
        loan_mart.refresh_loan_mart(
            warehouse, replace(loans, deals=failing_deals), EARLIER
        )
    assert to_multiset(warehouse.read(LOAN_MART)) == to_multiset(
        build_holiday_mart(loans, date.today())
    )
    (entry,) = warehouse.read(LOAD_LOG).collect()
    assert (entry.table_name, entry.records_loaded) == ("loan_holiday_info", row_count)


def test_interrupted_swap_is_rolled_forward(warehouse, loans, monkeypatch):
    old_count = loan_mart.refresh_loan_mart(warehouse, loans, EARLIER)
    new_count = loan_mart.build_candidate(warehouse, loans, LATER)
    assert loan_mart.compare_sizes(warehouse).collect() == [(old_count, new_count)]
    original_move_to = Location.move_to

    def fail_on_move_to_live_path(source, target):
        if str(target) == f"{warehouse.root}/{LOAN_MART.name}":
            raise InterruptedError
        original_move_to(source, target)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "move_to", fail_on_move_to_live_path)
        loan_mart.promote_candidate(warehouse)
    assert to_multiset(warehouse.read(LOAN_MART)) == to_multiset(
        build_holiday_mart(loans, LATER)
    )
    with pytest.raises(FileNotFoundError):
        loan_mart.promote_candidate(warehouse)


@pytest.mark.parametrize("day", [EARLIER, date(2018, 1, 15), LATER, date.max])
def test_history_as_of_date_matches_mart_snapshot(loans, day):
    valid_versions = build_mart_history(loans).filter(
        f"valid_from <= '{day}' AND (valid_to < '{day}') IS NOT TRUE"
    )
    snapshot = valid_versions.drop("valid_from", "valid_to")
    assert to_multiset(snapshot) == to_multiset(
        build_holiday_mart(loans, day).select(*snapshot.columns)
    )


@pytest.mark.parametrize("deal_count", [200, 800])
def test_diff_partitions_scale_with_deal_count(
    spark, tmp_path, monkeypatch, capsys, deal_count
):
    monkeypatch.setattr(keys, "_COMPARED_CELLS_PER_TASK", 500, raising=False)
    deals = [
        (deal, *[None] * 9, EARLIER, None if deal % 2 else EARLIER)
        for deal in range(deal_count)
    ]
    sources = read_loans(spark, write_source_folder(tmp_path, {DEALS: deals}))
    diff_df = diff_mart_between_dates(sources, EARLIER, LATER)
    diff_df.explain("formatted")
    plan = capsys.readouterr().out
    (num_partitions,) = re.findall(
        r"hashpartitioning\(.*deal_number.*, (\d+)\), ", plan
    )
    assert deal_count * len(LOAN_MART.columns) / int(num_partitions) <= 500
    assert to_multiset(diff_df) == Counter(
        (n, "removed", 1, 0, 1, 0) for n in range(0, deal_count, 2)
    )
