"""The loan-holiday mart and its data quality checks and reports.

The loan sources have no primary keys. Duplicate and overlapping rows are all kept, and fan out
in the mart's joins.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, expr

from ledgerflow.functions.money import total
from ledgerflow.functions.validity import MAX_DATE, coalesce_end_date, effective_on
from ledgerflow.operators.intervals import (
    temporal_left_join,
    merge_adjacent,
    explode_to_given_days,
)
from ledgerflow.operators.joins import (
    many_to_many_left_join,
    not_in,
    union_all,
    without_match,
)
from ledgerflow.operators.keys import (
    count_row_differences,
    get_latest_per_key,
    count_row_occurrences,
)
from ledgerflow.operators.skew import HotKeys, is_below_broadcast_threshold
from ledgerflow.periods import Period
from ledgerflow.schemas import DEALS, HOLIDAYS, LOAN_MART, PRODUCTS
from ledgerflow.sources.layers import LoanSources

# Orphan report labels: "deals without holidays" and "holidays without deals".
DEALS_WITHOUT_HOLIDAYS = "Сделки без каникул"
HOLIDAYS_WITHOUT_DEALS = "Каникулы без сделок"


def current(loans: LoanSources, as_of: date) -> LoanSources:
    """Filter each source to the rows effective on ``as_of``."""
    return LoanSources(
        loans.deals.filter(effective_on(DEALS.versioning, as_of)),
        loans.holidays.filter(effective_on(HOLIDAYS.versioning, as_of)),
        loans.products.filter(effective_on(PRODUCTS.versioning, as_of)),
    )


def build_holiday_mart(loans: LoanSources, as_of: date) -> DataFrame:
    """Join current deals to current holidays and products, intersecting their validity periods."""
    return _join_sources(current(loans, as_of)).selectExpr(*LOAN_MART.columns)


def count_mart_rows(loans: LoanSources, as_of: date) -> DataFrame:
    """Compute the mart's expected ``row_count`` on ``as_of`` from the join keys alone."""
    snapshot = current(loans, as_of)
    holiday_counts = count_row_occurrences(
        snapshot.holidays.select("deal_rk"), "holidays"
    )
    product_counts = count_row_occurrences(
        snapshot.products.select("product_rk"), "products"
    )
    return (
        count_row_occurrences(snapshot.deals.select("deal_rk", "product_rk"), "deals")
        .join(holiday_counts, "deal_rk", "left")
        .groupBy("product_rk")
        .agg(expr("sum(deals * coalesce(holidays, 1)) AS combinations"))
        .join(product_counts, "product_rk", "left")
        .selectExpr(
            "coalesce(sum(combinations * coalesce(products, 1)), 0) AS row_count"
        )
    )


def count_source_rows(loans: LoanSources, as_of: date) -> DataFrame:
    """Return a single row with the row counts of the three sources and the resulting mart."""
    sources = {
        "deal": loans.deals,
        "holiday": loans.holidays,
        "product": loans.products,
    }
    counts = (
        df.selectExpr("count(*)").scalar().alias(f"{name}_count")
        for name, df in sources.items()
    )
    return count_mart_rows(loans, as_of).select(*counts, expr("row_count AS dm_count"))


def count_orphans(loans: LoanSources) -> DataFrame:
    """Count deal rows with no matching holiday row and vice versa, ignoring effective dates."""
    tagged = union_all(
        [
            loans.deals.selectExpr("deal_rk", "true AS is_deal"),
            loans.holidays.selectExpr("deal_rk", "false AS is_deal"),
        ]
    )
    counts_per_deal = tagged.groupBy("deal_rk").agg(
        expr("count_if(is_deal) AS deals"), expr("count_if(NOT is_deal) AS holidays")
    )
    orphan_counts = counts_per_deal.selectExpr(
        "coalesce(sum(deals) FILTER (WHERE holidays = 0 OR deal_rk IS NULL), 0) AS deals",
        "coalesce(sum(holidays) FILTER (WHERE deals = 0 OR deal_rk IS NULL), 0) AS holidays",
    )
    stack_args = (
        f"'{DEALS_WITHOUT_HOLIDAYS}', deals, '{HOLIDAYS_WITHOUT_DEALS}', holidays"
    )
    return orphan_counts.selectExpr(f"stack(2, {stack_args}) AS (issue, count)")


def find_missing_holidays(
    mart: DataFrame, holidays: DataFrame, limit: int = 100
) -> DataFrame:
    """Return the first ``limit`` holiday rows whose deal is not in the mart.

    Nulls follow SQL ``NOT IN`` semantics. Rows are sorted by all columns.
    """
    missing = not_in(holidays, mart, "deal_rk")
    return missing.orderBy(*map(asc_nulls_last, missing.columns)).limit(limit)


def diff_mart_between_dates(
    loans: LoanSources, old_as_of: date, new_as_of: date
) -> DataFrame:
    """Count mart rows removed and added per deal between two as-of dates, including duplicates."""
    copies_expr = "deal_copies * coalesce(holiday_copies, 1) * coalesce(product_copies, 1) AS copies"
    snapshots = current(loans, old_as_of), current(loans, new_as_of)
    old_mart, new_mart = (
        _join_sources(snapshot, count_copies=True).selectExpr(
            *LOAN_MART.columns, copies_expr
        )
        for snapshot in snapshots
    )
    deal_keys = (
        df.select("deal_rk")
        for snapshot in snapshots
        for df in (snapshot.deals, snapshot.holidays)
    )
    diff_per_deal = count_row_differences(
        old_mart, new_mart, "deal_rk", union_all(deal_keys).count()
    )
    return diff_per_deal.filter("rows_removed > 0 OR rows_added > 0").selectExpr(
        "deal_rk",
        "CASE WHEN old_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'removed' ELSE 'changed' END"
        " AS change",
        "* EXCEPT (deal_rk)",
    )


def measure_mart_staleness(
    stored_mart: DataFrame, loans: LoanSources, as_of: date
) -> DataFrame:
    """Return a single row comparing the stored mart with a fresh build, including duplicates."""
    fresh_mart = build_holiday_mart(loans, as_of).selectExpr("*", "0 AS is_stored")
    tagged = stored_mart.selectExpr("*", "1 AS is_stored").unionByName(fresh_mart)
    row_counts = tagged.groupBy(*LOAN_MART.columns).agg(
        expr("sum(is_stored) AS stored"), expr("sum(1 - is_stored) AS fresh")
    )
    current_deals = current(loans, as_of).deals.filter("deal_rk IS NOT NULL")
    missing_dfs = {
        "missing_deals": without_match(current_deals, stored_mart, "deal_rk"),
        "missing_holidays": not_in(loans.holidays, stored_mart, "deal_rk"),
    }
    totals = row_counts.selectExpr(
        "coalesce(sum(stored), 0) AS mart_rows",
        f"coalesce(sum(IF(effective_to_date < DATE'{as_of}', stored, 0)), 0) AS expired_rows",
        "coalesce(sum(greatest(fresh - stored, 0)), 0) AS missing_rows",
        "coalesce(sum(greatest(stored - fresh, 0)), 0) AS surplus_rows",
    )
    return totals.select(
        "mart_rows",
        "expired_rows",
        *(
            df.selectExpr("count(*)").scalar().alias(name)
            for name, df in missing_dfs.items()
        ),
        "missing_rows",
        "surplus_rows",
        expr("missing_rows > 0 OR surplus_rows > 0 AS stale"),
    )


def find_history_gaps(loans: LoanSources) -> DataFrame:
    """Find the periods in which a deal has no effective deal row or product row.

    Uses a sweep line: each row increments a counter on its first day and decrements it after its
    last. Running sums over a deal's distinct dates give the active row counts without a self-join.
    """
    deals = _to_intervals(loans.deals, "deal_rk", "product_rk").dropna(subset="deal_rk")
    holidays = _to_intervals(loans.holidays, "deal_rk", "1 AS holidays").dropna(
        subset="deal_rk"
    )
    products = _to_intervals(
        loans.products, "product_rk", "true AS has_product"
    ).distinct()
    segments = temporal_left_join(
        deals, products, "product_rk", HotKeys(deals, ["product_rk"])
    )
    segments = segments.selectExpr(
        "*", "1 AS deals", "int(has_product IS NULL) AS orphans"
    )
    counter_cols = ("deals", "holidays", "orphans")
    window_spec = "PARTITION BY deal_rk ORDER BY day"
    active_counts = (
        union_all([segments, holidays])
        .selectExpr(
            "*", "stack(2, valid_from, 1, date_add(valid_to, 1), -1) AS (day, sign)"
        )
        .groupBy("deal_rk", "day")
        .agg(
            *(
                expr(f"sum(sign * coalesce({name}, 0)) AS {name}")
                for name in counter_cols
            )
        )
        .selectExpr(
            "deal_rk",
            "day AS valid_from",
            f"date_sub(lead(day) OVER ({window_spec}), 1) AS valid_to",
            f"bool_or(deals > 0) OVER ({window_spec}) AS had_deal",
            "day < max(IF(deals > 0, day, NULL)) OVER (PARTITION BY deal_rk) AS has_deal_later",
            *(f"sum({name}) OVER ({window_spec}) AS {name}" for name in counter_cols),
        )
    )
    kind_expr = """explode(array_compact(array(
        IF(deals = 0 AND had_deal AND has_deal_later, 'deal_missing', NULL),
        IF(deals = 0 AND holidays > 0, 'holiday_without_deal', NULL),
        IF(orphans > 0, 'deal_without_product', NULL)))) AS kind"""
    gaps = active_counts.selectExpr("deal_rk", kind_expr, "valid_from", "valid_to")
    return merge_adjacent(gaps, ["deal_rk", "kind"]).selectExpr(
        "deal_rk",
        "kind",
        "valid_from AS gap_from",
        f"nullif(valid_to, {MAX_DATE}) AS gap_to",
    )


def build_mart_history(loans: LoanSources) -> DataFrame:
    """Build the full mart history as validity periods. Open-ended ones have a null ``valid_to``."""
    holiday_cols = (
        "loan_holiday_type_cd",
        "loan_holiday_start_date",
        "loan_holiday_finish_flg",
    )
    deals = _to_intervals(loans.deals, "deal_rk", "client_rk", "product_rk", "deal_sum")
    holidays = _to_intervals(loans.holidays, "deal_rk", *holiday_cols)
    products = _to_intervals(loans.products, "product_rk", "product_name")
    history = deals
    for right_df, join_key in ((products, "product_rk"), (holidays, "deal_rk")):
        history = temporal_left_join(
            history, right_df, join_key, HotKeys(deals, [join_key])
        )
    return history.selectExpr(
        "deal_rk",
        "valid_from",
        f"nullif(valid_to, {MAX_DATE}) AS valid_to",
        "client_rk",
        "product_rk",
        "product_name",
        "deal_sum",
        *holiday_cols,
    )


def compute_holiday_exposure(loans: LoanSources, period: Period) -> DataFrame:
    """Aggregate deal counts and amounts per month end and product, overall and on holiday.

    Each deal is deduplicated to its effective row with the latest start date. Ties are broken by
    the highest ``deal_sum``, then the highest ``product_rk``.
    """
    month_ends = period.month_ends()
    deal_versions = _to_intervals(
        loans.deals, "deal_rk", "effective_from_date", "deal_sum", "product_rk"
    )
    deals = get_latest_per_key(
        explode_to_given_days(deal_versions.filter("deal_rk IS NOT NULL"), month_ends),
        ["deal_rk", "on_date"],
        ["effective_from_date", "deal_sum", "product_rk"],
    )
    finish_expr = (
        "coalesce(loan_holiday_fact_finish_date, loan_holiday_finish_date) AS finish"
    )
    holidays = _to_intervals(
        loans.holidays, "deal_rk", "loan_holiday_start_date", finish_expr
    )
    deals_on_holiday = (
        explode_to_given_days(holidays, month_ends)
        .filter(
            "loan_holiday_start_date <= on_date AND (finish >= on_date OR finish IS NULL)"
        )
        .selectExpr("deal_rk", "on_date", "true AS on_holiday")
        .distinct()
    )
    return (
        deals.join(deals_on_holiday, ["deal_rk", "on_date"], "left")
        .groupBy("on_date", "product_rk")
        .agg(
            expr("count(*) AS deals"),
            total("deal_sum").alias("deal_sum"),
            expr("count(on_holiday) AS holiday_deals"),
            total("deal_sum", where="on_holiday").alias("holiday_sum"),
        )
    )


def find_holiday_overruns(loans: LoanSources, as_of: date) -> DataFrame:
    """Find deals with a finished or ongoing holiday that ran past its last allowed date."""
    snapshot = current(loans, as_of)
    end_date_expr = f"coalesce(loan_holiday_fact_finish_date, DATE'{as_of}')"
    days_over_expr = (
        f"datediff({end_date_expr}, loan_holiday_last_possible_date) AS days_over"
    )
    overruns = (
        snapshot.holidays.selectExpr("*", days_over_expr)
        .filter("deal_rk IS NOT NULL AND days_over > 0")
        .distinct()
        .groupBy("deal_rk")
        .agg(
            expr("count(*) AS overruns"),
            expr("max(days_over) AS max_days_over"),
            expr("bool_or(loan_holiday_fact_finish_date IS NULL) AS still_running"),
        )
    )
    deal_amounts = snapshot.deals.groupBy("deal_rk").agg(
        expr("max(deal_sum) AS deal_sum")
    )
    return overruns.join(deal_amounts, "deal_rk", "left")


def find_duplicate_versions(loans: LoanSources) -> DataFrame:
    """Find ids with multiple rows per start date, classified as exact duplicates or conflicts."""
    sources = (
        (DEALS, loans.deals),
        (HOLIDAYS, loans.holidays),
        (PRODUCTS, loans.products),
    )
    distinct_rows = union_all(
        count_row_occurrences(df).selectExpr(
            f"'{table.name}' AS table_name",
            f"{table.versioning.id} AS key_id",
            "effective_from_date",
            "copies",
        )
        for table, df in sources
    )
    return (
        distinct_rows.groupBy("table_name", "key_id", "effective_from_date")
        .agg(expr("sum(copies) AS row_count"), expr("count(*) AS distinct_rows"))
        .filter("row_count > 1")
        .selectExpr("*", "IF(distinct_rows = 1, 'repeat', 'conflict') AS kind")
    )


def _join_sources(snapshot: LoanSources, count_copies: bool = False) -> DataFrame:
    """Join the sources, optionally collapsing duplicate rows into a ``<source>_copies`` count."""

    def prepare_source(df: DataFrame, name: str) -> DataFrame:
        df = count_row_occurrences(df, f"{name}_copies") if count_copies else df
        return df.withColumnsRenamed(
            {"effective_from_date": f"{name}_from", "effective_to_date": f"{name}_to"}
        )

    def join_source(
        mart: DataFrame, df: DataFrame, name: str, join_key: str
    ) -> DataFrame:
        if is_below_broadcast_threshold(df):
            return mart.join(prepare_source(df, name), join_key, "left")
        left_hot_keys = HotKeys(snapshot.deals, [join_key])
        right_hot_keys = HotKeys(df, [join_key])
        return many_to_many_left_join(
            mart, prepare_source(df, name), [join_key], left_hot_keys, right_hot_keys
        )

    with_holidays = join_source(
        prepare_source(snapshot.deals, "deal"), snapshot.holidays, "holiday", "deal_rk"
    )
    return join_source(
        with_holidays, snapshot.products, "product", "product_rk"
    ).selectExpr(
        "*",
        "deal_num AS deal_number",
        "greatest(deal_from, holiday_from, product_from) AS effective_from_date",
        f"least(deal_to, holiday_to, product_to, {MAX_DATE}) AS effective_to_date",
    )


def _to_intervals(df: DataFrame, *columns: str) -> DataFrame:
    intervals = df.withColumn("valid_to", coalesce_end_date("effective_to_date"))
    intervals = intervals.selectExpr(
        *columns, "effective_from_date AS valid_from", "valid_to"
    )
    return intervals.filter("valid_from <= valid_to")
