"""DuckDB equivalents of the loan queries."""

from __future__ import annotations

from ledgerflow.plans.loans import DEALS_WITHOUT_HOLIDAYS, HOLIDAYS_WITHOUT_DEALS
from ledgerflow.queries.shared_sql import changed_rows, total

YEAR_END = "DATE '2017-12-31'"
QUARTER_END = "DATE '2018-03-31'"
END_OF_TIME = "DATE '9999-12-31'"


def effective_on_sql(alias: str, as_of: str) -> str:
    """Return a SQL predicate that checks whether a loan source row is effective on a date."""
    return f"{alias}.effective_from_date <= {as_of} AND ({alias}.effective_to_date < {as_of}) IS NOT TRUE"


def loan_mart_sql(as_of: str) -> str:
    """Return the SQL for the loan-holiday mart as of the given date."""
    start_cols = "deal.effective_from_date, holiday.effective_from_date, product.effective_from_date"
    end_cols = (
        "deal.effective_to_date, holiday.effective_to_date, product.effective_to_date"
    )
    return f"""
        SELECT deal.deal_rk, list_max([{start_cols}]) AS effective_from_date,
               list_min([{end_cols}, {END_OF_TIME}])::VARCHAR AS effective_to_date,
               agreement_rk, client_rk, department_rk, deal.product_rk, product_name, deal_type_cd,
               deal_start_date, deal_name, deal_num AS deal_number, deal_sum,
               COLUMNS('^loan_holiday_')
        FROM deal_info AS deal
        LEFT JOIN loan_holiday AS holiday
            ON holiday.deal_rk = deal.deal_rk AND {effective_on_sql("holiday", as_of)}
        LEFT JOIN loan_product AS product
            ON product.product_rk = deal.product_rk AND {effective_on_sql("product", as_of)}
        WHERE {effective_on_sql("deal", as_of)}"""


LOAN_HOLIDAY_MART = loan_mart_sql(QUARTER_END)

LOAN_MART_REBUILD_SWAP = f"""
    SELECT (SELECT count(*) FROM ({loan_mart_sql(YEAR_END)})) AS old_count,
           count(*) AS new_count, count(*) AS live_count
    FROM ({LOAN_HOLIDAY_MART})"""

LOAN_SOURCE_COUNTS = f"""
    SELECT count(*) FILTER (source = 'deal') AS deal_count,
           count(*) FILTER (source = 'holiday') AS holiday_count,
           count(*) FILTER (source = 'product') AS product_count,
           count(*) FILTER (source = 'mart') AS dm_count
    FROM (SELECT 'deal' AS source FROM deal_info
          UNION ALL SELECT 'holiday' FROM loan_holiday
          UNION ALL SELECT 'product' FROM loan_product
          UNION ALL SELECT 'mart' FROM ({LOAN_HOLIDAY_MART}))"""

LOAN_ORPHAN_REPORT = f"""
    SELECT '{DEALS_WITHOUT_HOLIDAYS}' AS issue, count(*) AS count
    FROM deal_info ANTI JOIN loan_holiday USING (deal_rk)
    UNION ALL
    SELECT '{HOLIDAYS_WITHOUT_DEALS}', count(*)
    FROM loan_holiday ANTI JOIN deal_info USING (deal_rk)"""

HOLIDAYS_NOT_IN_MART = f"""
    SELECT * FROM loan_holiday AS missing
    WHERE missing.deal_rk <> ALL (SELECT deal_rk FROM ({loan_mart_sql(YEAR_END)}))"""

HOLIDAYS_MISSING_FROM_MART = f"{HOLIDAYS_NOT_IN_MART} ORDER BY ALL NULLS LAST LIMIT 100"

LOAN_MART_DIFF = f"""
    WITH was AS ({loan_mart_sql(YEAR_END)}), now AS ({LOAN_HOLIDAY_MART}),
    counts AS ({changed_rows("deal_rk")})
    SELECT deal_rk, if(old_rows = 0, 'added', if(new_rows = 0, 'removed', 'changed')) AS change,
           * EXCLUDE (deal_rk)
    FROM counts WHERE rows_removed + rows_added > 0"""

LOAN_HOLIDAY_HISTORY = f"""
    WITH deals AS MATERIALIZED (
        SELECT row_number() OVER () AS deal_row, *,
               coalesce(effective_to_date, {END_OF_TIME}) AS last_day
        FROM deal_info WHERE effective_from_date <= last_day),
    changes AS (
        SELECT deal_rk, product_rk, unnest([effective_from_date, effective_to_date + 1]) AS day
        FROM (FROM loan_holiday UNION ALL BY NAME FROM loan_product)
        WHERE effective_from_date <= coalesce(effective_to_date, {END_OF_TIME})),
    starts AS (
        SELECT deal_row, effective_from_date AS day FROM deals
        UNION SELECT deal_row, day FROM deals JOIN changes USING (deal_rk)
        UNION SELECT deal_row, day FROM deals JOIN changes USING (product_rk)),
    periods AS (
        SELECT deals.*, day AS valid_from,
               coalesce(lead(day) OVER (PARTITION BY deal_row ORDER BY day) - 1, last_day)
                   AS valid_to
        FROM deals JOIN starts USING (deal_row) WHERE day BETWEEN effective_from_date AND last_day)
    SELECT periods.deal_rk, valid_from, nullif(valid_to, {END_OF_TIME}) AS valid_to, client_rk,
           periods.product_rk, product_name, deal_sum,
           loan_holiday_type_cd, loan_holiday_start_date, loan_holiday_finish_flg
    FROM periods
    LEFT JOIN loan_holiday AS h ON h.deal_rk = periods.deal_rk AND {effective_on_sql("h", "valid_from")}
    LEFT JOIN loan_product AS p ON p.product_rk = periods.product_rk
        AND {effective_on_sql("p", "valid_from")}"""

LOAN_HOLIDAY_EXPOSURE = f"""
    WITH deals AS (
        SELECT last_day(month) AS on_date, deal_rk, product_rk, deal_sum
        FROM generate_series(DATE '2017-01-01', DATE '2018-03-01', INTERVAL 1 MONTH) AS m(month)
        JOIN deal_info AS d ON {effective_on_sql("d", "last_day(month)")} AND deal_rk IS NOT NULL
        QUALIFY 1 = row_number() OVER (
            PARTITION BY month, deal_rk
            ORDER BY effective_from_date DESC, deal_sum DESC NULLS LAST,
                product_rk DESC NULLS LAST)),
    marked AS (
        SELECT *, EXISTS (
            FROM loan_holiday AS h
            WHERE h.deal_rk = deals.deal_rk AND {effective_on_sql("h", "on_date")}
              AND on_date BETWEEN loan_holiday_start_date
                  AND coalesce(loan_holiday_fact_finish_date, loan_holiday_finish_date, on_date)
        ) AS on_holiday FROM deals)
    SELECT on_date, product_rk, count(*) AS deals, {total("marked.deal_sum")} AS deal_sum,
           count(*) FILTER (on_holiday) AS holiday_deals,
           {total("if(on_holiday, marked.deal_sum, 0)")} AS holiday_sum
    FROM marked GROUP BY ALL"""

LOAN_HOLIDAY_OVERRUNS = f"""
    SELECT deal_rk, count(*) AS overruns, max(days_over)::INTEGER AS max_days_over,
           count(loan_holiday_fact_finish_date) < count(*) AS still_running,
           (SELECT max(deal_sum) FROM deal_info AS d
            WHERE d.deal_rk = late.deal_rk AND {effective_on_sql("d", QUARTER_END)}) AS deal_sum
    FROM (SELECT DISTINCT *, coalesce(loan_holiday_fact_finish_date, {QUARTER_END})
                             - loan_holiday_last_possible_date AS days_over
          FROM loan_holiday AS h WHERE {effective_on_sql("h", QUARTER_END)}) AS late
    WHERE deal_rk IS NOT NULL AND days_over > 0 GROUP BY deal_rk"""

LOAN_SOURCE_REPEATED_KEYS = " UNION ALL ".join(
    f"""(
        SELECT '{table}' AS table_name, {key} AS key_id, effective_from_date, count(*) AS row_count,
               count(DISTINCT whole_row) AS distinct_rows,
               if(distinct_rows = 1, 'repeat', 'conflict') AS kind
        FROM {table} AS whole_row GROUP BY {key}, effective_from_date HAVING count(*) > 1)"""
    for table, key in (
        ("deal_info", "deal_rk"),
        ("loan_holiday", "deal_rk"),
        ("loan_product", "product_rk"),
    )
)


def _mart_staleness_sql(stage: str, refresh_date: str) -> str:
    return f"""(
        WITH held AS ({loan_mart_sql(refresh_date)}), fresh AS ({LOAN_HOLIDAY_MART})
        SELECT '{stage}' AS stage, count(*) AS mart_rows,
               count(*) FILTER (effective_to_date::DATE < {QUARTER_END}) AS expired_rows,
               (SELECT count(*) FROM deal_info AS deal ANTI JOIN held USING (deal_rk)
                WHERE deal.deal_rk IS NOT NULL AND {effective_on_sql("deal", QUARTER_END)})
                   AS missing_deals,
               (SELECT count(*) FROM loan_holiday AS holiday
                WHERE holiday.deal_rk <> ALL (SELECT deal_rk FROM held)) AS missing_holidays,
               (SELECT count(*) FROM (FROM fresh EXCEPT ALL FROM held)) AS missing_rows,
               (SELECT count(*) FROM (FROM held EXCEPT ALL FROM fresh)) AS surplus_rows
        FROM held)"""


STORED_LOAN_MART_CHECK = f"""
    SELECT *, missing_rows + surplus_rows > 0 AS stale
    FROM ({_mart_staleness_sql("before", YEAR_END)} UNION ALL {_mart_staleness_sql("after", QUARTER_END)})"""

# Evaluate each deal at every validity boundary, since those are the dates its state can change.
LOAN_HISTORY_GAPS = f"""
    WITH deals AS (FROM deal_info AS deal WHERE {effective_on_sql("deal", "deal.effective_from_date")}),
    days AS (
        SELECT DISTINCT deal_rk, unnest([effective_from_date, effective_to_date + 1]) AS day
        FROM (FROM deals UNION ALL BY NAME FROM loan_holiday UNION ALL BY NAME
              SELECT deal_rk, p.* FROM deals JOIN loan_product AS p USING (product_rk))),
    states AS (
        SELECT *,
            EXISTS (FROM deals AS d WHERE d.deal_rk = days.deal_rk AND {effective_on_sql("d", "day")})
                AS has_deal,
            (SELECT min(effective_from_date) < day AND max(effective_from_date) > day
             FROM deals AS d WHERE d.deal_rk = days.deal_rk) IS TRUE AS is_between,
            EXISTS (FROM loan_holiday AS h
                    WHERE h.deal_rk = days.deal_rk AND {effective_on_sql("h", "day")}) AS has_holiday,
            EXISTS (FROM deals AS d WHERE d.deal_rk = days.deal_rk AND {effective_on_sql("d", "day")}
                    AND NOT EXISTS (FROM loan_product AS p
                                    WHERE p.product_rk = d.product_rk AND {effective_on_sql("p", "day")}))
                AS lacks_product
        FROM days WHERE day <= {END_OF_TIME}),
    switches AS (
        SELECT deal_rk, kind, day, is_gap
        FROM states, (VALUES ('deal_missing', is_between AND NOT has_deal),
                             ('holiday_without_deal', has_holiday AND NOT has_deal),
                             ('deal_without_product', lacks_product)) AS kinds(kind, is_gap)
        QUALIFY is_gap IS DISTINCT FROM lag(is_gap) OVER (PARTITION BY deal_rk, kind ORDER BY day))
    SELECT deal_rk, kind, day AS gap_from,
           lead(day) OVER (PARTITION BY deal_rk, kind ORDER BY day) - 1 AS gap_to
    FROM switches QUALIFY is_gap"""
