"""The monthly trial balance (form 101): balances and turnover per ledger account and side.

All amounts are in roubles. An amount is null when no account has a value for it; the form
distinguishes this from zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from ledgerflow.functions.accounts import LIABILITY
from ledgerflow.functions.money import to_money, zero_if_null, round_to_kopecks, total
from ledgerflow.functions.validity import valid_during
from ledgerflow.operators.joins import union_all
from ledgerflow.operators.keys import find_duplicate_keys
from ledgerflow.operators.versions import get_latest_versions
from ledgerflow.periods import Period
from ledgerflow.plans.accounts import (
    with_derived_account_columns,
    get_ledger_entries,
    join_ledger_dictionary,
)
from ledgerflow.plans.balances import (
    get_final_carry_intervals,
    get_opening_balances,
    build_opening_movements,
    with_balance_changes,
)
from ledgerflow.plans.turnover import compute_daily_turnover
from ledgerflow.schemas import (
    ACCOUNTS,
    REPORT,
    REPORT_AMOUNTS,
    REPORT_CLASSES,
    REPORT_MEASURES,
)
from ledgerflow.sources.layers import DetailLayer

_REPORT_ROW_KEY = ("ledger_account", "characteristic")
_TURNOVER_COLUMNS = (
    "account_rk",
    "on_date",
    "debet_amount_rub AS turn_deb",
    "credit_amount_rub AS turn_cre",
)


def compute_account_measures(
    balances: DataFrame, turnover: DataFrame, month: Period
) -> DataFrame:
    """Compute each account's four monthly measures and ``turnover_days`` from the two marts.

    The marts are unioned and aggregated once instead of joined three times. This also avoids
    join fan-out, which would duplicate a balance for every day with turnover.
    """
    opening_balances = balances.filter(Period.day(month.eve).holds("on_date"))
    closing_balances = balances.filter(Period.day(month.last).holds("on_date"))
    month_turnover = turnover.filter(month.holds("on_date"))
    return _aggregate_per_account(
        opening_balances.selectExpr("account_rk", "balance_out_rub AS balance_in"),
        closing_balances.selectExpr("account_rk", "balance_out_rub AS balance_out"),
        month_turnover.selectExpr(*_TURNOVER_COLUMNS),
    )


def compute_measures_from_detail(detail: DetailLayer, month: Period) -> DataFrame:
    """Compute a month's account measures from the detail layer, without stored marts.

    The month must open with a source balance snapshot. The closing balance is a sum of movements,
    so it is computed in the same aggregation as the turnover.
    """
    opening_balances = get_opening_balances(detail, month.eve)
    carry_intervals = get_final_carry_intervals(detail.accounts, month)
    opening_movements = build_opening_movements(
        carry_intervals, opening_balances, month
    )
    daily_movements = with_balance_changes(
        compute_daily_turnover(detail, month), carry_intervals
    )
    return _aggregate_per_account(
        opening_balances.selectExpr("account_rk", "balance_out_rub AS balance_in"),
        opening_movements.selectExpr(
            "account_rk", "coalesce(change_rub, 0) AS balance_out"
        ),
        daily_movements.selectExpr(*_TURNOVER_COLUMNS, "change_rub AS balance_out"),
    )


def get_reported_accounts(
    account_measures: DataFrame, accounts: DataFrame, month: Period
) -> DataFrame:
    """Return each account's latest version valid in the month, joined to its measures."""
    latest_versions = get_latest_versions(
        _get_versions_in_month(accounts, month), ACCOUNTS.versioning
    )
    return latest_versions.join(account_measures, "account_rk", "left")


def sum_by_currency_class(accounts: DataFrame) -> DataFrame:
    """Sum the measures per ledger account and side for rouble, foreign-currency and all accounts.

    An account outside a class contributes 0 to it, so a class can be 0 while the total is null.
    """
    aggregations = []
    for measure in REPORT_MEASURES:
        aggregations += [
            to_money(f"sum(IF(is_rouble, {measure}, 0))").alias(f"{measure}_rub"),
            to_money(f"sum(IF(is_rouble, 0, {measure}))").alias(f"{measure}_val"),
            to_money(f"sum({measure})").alias(f"{measure}_total"),
        ]
    return accounts.groupBy(*_REPORT_ROW_KEY).agg(*aggregations)


def build_trial_balance(
    account_measures: DataFrame, detail: DetailLayer, month: Period
) -> DataFrame:
    """Build a month's trial balance from its account measures."""
    ledger_totals = sum_by_currency_class(
        get_reported_accounts(account_measures, detail.accounts, month)
    )
    return _format_report(
        join_ledger_dictionary(ledger_totals, detail.ledger, ["chapter"]), month
    )


def build_legacy_trial_balance(
    account_measures: DataFrame, detail: DetailLayer, month: Period
) -> DataFrame:
    """Reproduce the legacy report's join fan-out, for comparison during a migration.

    The legacy report joins before aggregating, so every amount is counted once per account version
    and per dictionary row, and balances also once per day with turnover. The duplication is
    applied through multipliers, so the full fan-out is never generated.
    """
    inflated_measures = account_measures.withColumns(
        {
            measure: to_money(f"{measure} * tinyint(greatest(turnover_days, 1))")
            for measure in ("balance_in", "balance_out")
        }
    )
    version_measures = _get_versions_in_month(detail.accounts, month).join(
        inflated_measures, "account_rk", "left"
    )
    ledger_totals = (
        sum_by_currency_class(version_measures)
        .join(get_ledger_entries(detail.ledger, ["chapter"]), "ledger_account", "left")
        .groupBy("chapter", *_REPORT_ROW_KEY)
        .agg(*(expr(f"sum({amount}) AS {amount}") for amount in REPORT_AMOUNTS))
    )
    return _format_report(ledger_totals, month)


def compute_legacy_overstatement(
    account_measures: DataFrame, detail: DetailLayer, month: Period
) -> DataFrame:
    """Return the ledger accounts with wrong legacy totals, with the correct totals and the excess."""
    correct_report = build_trial_balance(account_measures, detail, month).withColumn(
        "is_true", lit(True)
    )
    legacy_report = build_legacy_trial_balance(
        account_measures, detail, month
    ).withColumn("is_true", lit(False))
    aggregations = []
    for measure in REPORT_MEASURES:
        amount = f"{measure}_total"
        aggregations.append(total(amount, where="is_true").alias(measure))
        aggregations.append(
            total(f"IF(is_true, -{amount}, {amount})").alias(f"{measure}_excess")
        )
    has_mismatch = " OR ".join(f"{measure}_excess != 0" for measure in REPORT_MEASURES)
    return (
        correct_report.unionByName(legacy_report)
        .groupBy(*_REPORT_ROW_KEY)
        .agg(*aggregations)
        .filter(has_mismatch)
    )


def find_mixed_side_accounts(report: DataFrame) -> DataFrame:
    """Find ledger accounts with multiple rows in a month because their accounts' sides differ."""
    sides = expr("array_join(sort_array(collect_set(characteristic)), ',') AS sides")
    return find_duplicate_keys(report, ["from_date", "ledger_account"], sides).drop(
        "row_count"
    )


def find_changed_amounts(old_report: DataFrame, new_report: DataFrame) -> DataFrame:
    """Diff two reports, returning ``old_value`` and ``new_value`` for each changed ``measure``."""
    amount_columns = [
        name for amount in REPORT_AMOUNTS for name in (amount, f"r_{amount}")
    ]
    combined = old_report.selectExpr("*", "true AS is_old").unionByName(
        new_report.selectExpr("*", "false AS is_old")
    )
    return (
        combined.unpivot([*REPORT.key, "is_old"], amount_columns, "measure", "value")
        .groupBy(*REPORT.key, "measure")
        .agg(
            expr("max(value) FILTER (WHERE is_old) AS old_value"),
            expr("max(value) FILTER (WHERE NOT is_old) AS new_value"),
        )
        .filter("old_value IS DISTINCT FROM new_value")
    )


def find_continuity_breaks(reports: DataFrame, period: Period) -> DataFrame:
    """Find opening balances in a period that differ from the previous month's closing balances.

    The period's first month is not checked. A row present in only one of two consecutive months
    counts as 0 in the other, and its ``kind`` is ``appeared`` or ``vanished``.
    """

    def unpivot_classes_sql(measure: str, alias: str) -> str:
        stack_args = ", ".join(
            f"'{currency_class}', {measure}_{currency_class}"
            for currency_class in REPORT_CLASSES
        )
        return (
            f"stack({len(REPORT_CLASSES)}, {stack_args}) AS (currency_class, {alias})"
        )

    closing_balances = reports.selectExpr(
        "add_months(from_date, 1) AS from_date",
        *_REPORT_ROW_KEY,
        unpivot_classes_sql("balance_out", "previous_closing"),
        "'vanished' AS kind",
    )
    opening_balances = reports.selectExpr(
        "from_date",
        *_REPORT_ROW_KEY,
        unpivot_classes_sql("balance_in", "opening"),
        "'appeared' AS kind",
    )
    return (
        union_all([closing_balances, opening_balances])
        .filter(period.holds("from_date") & period.holds("add_months(from_date, -1)"))
        .groupBy("from_date", *_REPORT_ROW_KEY, "currency_class")
        .agg(
            expr("max(previous_closing) AS previous_closing"),
            expr("max(opening) AS opening"),
            total("coalesce(opening, -previous_closing)").alias("difference"),
            expr("IF(count(*) = 1, max(kind), 'differs') AS kind"),
        )
        .filter("difference != 0")
    )


def find_rollforward_breaks(
    account_measures: DataFrame, accounts: DataFrame, month: Period
) -> DataFrame:
    """Find accounts whose opening balance plus net turnover differs from their closing balance."""
    reported_accounts = get_reported_accounts(account_measures, accounts, month).select(
        "account_rk",
        *_REPORT_ROW_KEY,
        *(zero_if_null(measure).alias(measure) for measure in REPORT_MEASURES),
    )
    net_turnover_sql = (
        f"IF(characteristic = '{LIABILITY}', turn_cre - turn_deb, turn_deb - turn_cre)"
    )
    return (
        reported_accounts.withColumn(
            "expected_out", to_money(f"balance_in + {net_turnover_sql}")
        )
        .withColumn("difference", to_money("balance_out - expected_out"))
        .filter("difference != 0")
    )


def roll_up_hierarchy(report: DataFrame, ledger: DataFrame) -> DataFrame:
    """Roll up a month's report per side by first-order account, section, chapter and grand total."""
    hierarchy = ["chapter", "section_number", "ledger1_account"]
    group_columns = ["characteristic", *hierarchy]
    level_sql = """
        CASE
          WHEN grouping(chapter) = 1 THEN 'total'
          WHEN grouping(section_number) = 1 THEN 'chapter'
          WHEN grouping(ledger1_account) = 1 THEN 'section'
          ELSE 'ledger1'
        END AS level"""
    return (
        join_ledger_dictionary(report.drop("chapter"), ledger, hierarchy)
        .groupingSets(
            [group_columns[: depth + 1] for depth in range(len(group_columns))],
            *group_columns,
        )
        .agg(
            expr(level_sql),
            expr("count(*) AS ledger_accounts"),
            *(total(f"{measure}_total").alias(measure) for measure in REPORT_MEASURES),
        )
        .select("level", *group_columns, "ledger_accounts", *REPORT_MEASURES)
    )


def _aggregate_per_account(*dfs: DataFrame) -> DataFrame:
    aggregations = (
        to_money(f"sum({measure})").alias(measure) for measure in REPORT_MEASURES
    )
    turnover_days = expr("count(on_date) AS turnover_days")
    return union_all(dfs).groupBy("account_rk").agg(turnover_days, *aggregations)


def _get_versions_in_month(accounts: DataFrame, month: Period) -> DataFrame:
    return with_derived_account_columns(
        accounts.filter(valid_during(ACCOUNTS.versioning, month))
    ).selectExpr(
        *ACCOUNTS.key, "ledger_account", "char_type AS characteristic", "is_rouble"
    )


def _format_report(ledger_totals: DataFrame, month: Period) -> DataFrame:
    columns = {"from_date": lit(month.first), "to_date": lit(month.last)}
    for amount in REPORT_AMOUNTS:
        columns |= {amount: to_money(amount), f"r_{amount}": round_to_kopecks(amount)}
    return ledger_totals.withColumns(columns).selectExpr(*REPORT.columns)
