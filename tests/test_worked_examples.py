"""Tests of business rules against hand-computed results on synthetic data, without reference SQL."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from ledgerflow import schemas
from ledgerflow.functions.accounts import ASSET
from ledgerflow.plans.extracts import FEEDS
from ledgerflow.queries import (
    controls,
    detail,
    ledger,
    ledger_steps,
    load_steps,
    loans,
    operations,
)
from tests.helpers import assert_tables_equal, run_sql, write_source_folder


def jan(day):
    return date(2018, 1, day)


def noon(day):
    return datetime(2018, 1, day, 12)


def make_posting(day, amount, credit=1, debit=2):
    return jan(day), credit, debit, amount, amount, noon(day)


def deal(deal_rk, valid_from, valid_to=None, amount=100, product_rk=1):
    return (
        deal_rk,
        None,
        None,
        amount,
        None,
        None,
        None,
        product_rk,
        None,
        None,
        valid_from,
        valid_to,
    )


def holiday(
    deal_rk, valid_from, valid_to=None, begins=None, planned_end=None, actual_end=None
):
    return (
        deal_rk,
        None,
        begins,
        planned_end,
        actual_end,
        None,
        None,
        valid_from,
        valid_to,
    )


@pytest.fixture
def run(spark, tmp_path):
    """Run a query against a mapping of tables to input rows and collect the result."""
    return lambda query, tables: query(
        spark, write_source_folder(tmp_path, tables)
    ).collect()


def test_feeds_match_source_data_contract():
    validity_headers = "DATA_ACTUAL_DATE DATA_ACTUAL_END_DATE"
    account_headers = "ACCOUNT_RK ACCOUNT_NUMBER CHAR_TYPE CURRENCY_RK CURRENCY_CODE"
    assert [(f.name, f.write_mode, " ".join(f.required_headers)) for f in FEEDS] == [
        ("ft_balance_f", "upsert", "ON_DATE ACCOUNT_RK"),
        ("ft_posting_f", "reload", "OPER_DATE CREDIT_ACCOUNT_RK DEBET_ACCOUNT_RK"),
        ("md_account_d", "upsert", f"{validity_headers} {account_headers}"),
        ("md_currency_d", "upsert", f"CURRENCY_RK {validity_headers} CURRENCY_CODE"),
        (
            "md_exchange_rate_d",
            "upsert",
            f"{validity_headers} CURRENCY_RK REDUCED_COURCE",
        ),
        ("md_ledger_account_s", "reload", "LEDGER_ACCOUNT START_DATE END_DATE"),
    ]
    assert [
        (f.table.key, [c.length for c in f.table.fields if c.length]) for f in FEEDS
    ] == [
        (("on_date", "account_rk"), []),
        ((), []),
        (("data_actual_date", "account_rk"), [20, 1, 3]),
        (("currency_rk", "data_actual_date"), [3, 3]),
        (("data_actual_date", "currency_rk"), [3]),
        (
            ("ledger_account", "start_date"),
            [1, 16, 22, 21, 47, 153, 1, 5, 1, 1, 1, 1, 1, 1, 1],
        ),
    ]
    assert [name for f in FEEDS for name in f.zero_if_absent] == [
        "credit_amount",
        "debit_amount",
    ]


def test_business_days_are_sorted_by_date(run):
    postings = [make_posting(day, 1) for day in (9, 2, 30, 2, 17, 5, 11)]
    daily_counts = run(ledger_steps.order_by_date, {schemas.POSTINGS: postings})
    assert daily_counts == [(jan(2), 2), *((jan(day), 1) for day in (5, 9, 11, 17, 30))]


def test_reversal_matches_earliest_unmatched_original(run):
    originals = [
        make_posting(2, 10),
        make_posting(3, 10),
        make_posting(3, 11),
        make_posting(3, 10, credit=2, debit=1),
    ]
    reversals = [make_posting(day, -10) for day in (1, 4, 5, 6)]
    matches = run(
        controls.posting_reversal_matching, {schemas.POSTINGS: originals + reversals}
    )
    assert sorted((row.oper_date.day, row.original_oper_date) for row in matches) == [
        (1, None),
        (4, jan(2)),
        (5, jan(3)),
        (6, None),
    ]


def test_outage_ends_when_same_process_succeeds(run):
    runs = [
        ("a", "FAILED"),
        ("b", "SUCCESS"),
        ("a", "FAILED"),
        ("a", "SUCCESS"),
        ("a", "FAILED"),
    ]
    log_rows = [
        (n, process, noon(n), noon(n), status, None, f"error {n}")
        for n, (process, status) in enumerate(runs, start=1)
    ]
    assert sorted(run(operations.load_outages, {schemas.ETL_LOGS: log_rows})) == [
        (1, "a", noon(1), 2, 2, "error 3", noon(4)),
        (5, "a", noon(5), 1, 1, "error 5", None),
    ]


def test_unknown_status_violates_row_constraint(run):
    log_rows = [
        (1, "a", noon(1), None, "success", None, None),
        (2, "a", noon(1), *[None] * 4),
    ]
    violations = run(load_steps.row_constraints, {schemas.ETL_LOGS: log_rows})
    assert violations == [("etl_logs", None, 1, "not_allowed", "status")]


def test_zero_balance_ends_negative_balance_period(run):
    tables = {
        schemas.ACCOUNTS: [("2017-01-01", "2050-12-31", 1, "10001", ASSET, 1, "643")],
        schemas.BALANCES: [("2017-12-31", 1, 1, 5)],
        schemas.POSTINGS: [
            make_posting(3, 8),
            make_posting(5, 4),
            make_posting(8, 7, 2, 1),
            make_posting(9, 1),
        ],
    }
    assert sorted(run(ledger.negative_balance_spells, tables)) == [
        (1, jan(3), jan(7), 5, -7, jan(5), False),
        (1, jan(9), date(2018, 3, 31), 82, -1, jan(9), True),
    ]


def test_null_rates_and_null_end_dates_cause_coverage_gaps(run):
    tables = {
        schemas.ACCOUNTS: [("2017-01-01", "2050-12-31", 1, "10001", ASSET, 2, "840")],
        schemas.RATES: [
            ("2017-12-01", "2018-03-20", 2, 60, None),
            (jan(10), jan(11), 2, None, None),
            ("2018-03-21", None, 2, 61, None),
        ],
    }
    assert sorted(run(controls.rate_coverage_gaps, tables)) == [
        (2, jan(10), jan(11), 2, 60),
        (2, date(2018, 3, 21), date(2018, 3, 31), 11, 61),
    ]


def test_exposure_deduplicates_deals_and_uses_actual_holiday_end_date(run):
    shortened_holiday = holiday(
        1, jan(1), None, jan(1), "2019-01-01", actual_end="2018-03-01"
    )
    overlapping_versions = deal(1, "2018-02-01"), deal(1, "2018-02-02", amount=70)
    tables = {
        schemas.DEALS: [*overlapping_versions, deal(2, "2018-02-01")],
        schemas.HOLIDAYS: [
            shortened_holiday,
            shortened_holiday,
            holiday(2, jan(1), begins="2018-03-31"),
        ],
    }
    assert sorted(run(loans.loan_holiday_exposure, tables)) == [
        (date(2018, 2, 28), 1, 2, 170, 1, 70),
        (date(2018, 3, 31), 1, 2, 170, 1, 100),
    ]


def test_loan_history_gaps_detects_all_gap_types(run):
    tables = {
        schemas.DEALS: [
            deal(1, jan(1), jan(4)),
            deal(1, jan(5), jan(9)),
            *[deal(1, jan(20))] * 2,
        ],
        schemas.HOLIDAYS: [
            holiday(1, jan(8), jan(12)),
            holiday(2, jan(3)),
            holiday(None, jan(3)),
        ],
        schemas.PRODUCTS: [(1, "loan", jan(7), jan(25))],
    }
    assert sorted(run(loans.loan_history_gaps, tables)) == [
        (1, "deal_missing", jan(10), jan(19)),
        (1, "deal_without_product", jan(1), jan(6)),
        (1, "deal_without_product", jan(26), None),
        (1, "holiday_without_deal", jan(10), jan(12)),
        (2, "holiday_without_deal", jan(3), None),
    ]


@pytest.mark.parametrize("tables", ["sample_folder", "awkward_folder", "empty_folder"])
def test_column_profiles_match_python_reference(request, spark, tables):
    def format_value(value):
        formats = {"datetime": "%Y-%m-%d %H:%M:%S.%f", "Decimal": ".8f"}
        formatted = format(value, formats.get(type(value).__name__, ""))
        return formatted.lower() if isinstance(value, bool) else formatted

    folder = request.getfixturevalue(tables)
    profiles = controls.source_column_profile(spark, folder).collect()
    assert len(profiles) == 80
    for (
        table,
        column,
        row_count,
        null_count,
        distinct_count,
        *min_max,
        max_length,
    ) in profiles:
        values = pq.read_table(f"{folder}/{table}.parquet")[column].to_pylist()
        distinct_values = set(values) - {None}
        assert (row_count, null_count) == (len(values), values.count(None))
        assert distinct_count == pytest.approx(len(distinct_values), rel=0.03)
        assert min_max == [
            format_value(agg(distinct_values)) if distinct_values else None
            for agg in (min, max)
        ]
        assert max_length == max(
            (len(v) for v in distinct_values if isinstance(v, str)), default=None
        )


def test_maintenance_preserves_postings_and_compacts_to_one_file_per_partition(
    spark, sample_folder
):
    partition_stats = detail.posting_table_maintenance(spark, sample_folder).toArrow()
    expected_sql = """
        SELECT oper_date, count(*) AS postings,
               coalesce(sum(COLUMNS('_amount')), 0)::DECIMAL(23,8)
        FROM ft_posting_f GROUP BY oper_date"""
    assert_tables_equal(
        partition_stats.select(range(4)), run_sql(sample_folder, expected_sql)
    )
    assert (
        set(partition_stats["files_after"].to_pylist())
        == {1}
        < set(partition_stats["files_before"].to_pylist())
    )
