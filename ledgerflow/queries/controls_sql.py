"""DuckDB equivalents of the data-quality controls."""

from ledgerflow.queries.shared_sql import (
    LATEST_LEDGER,
    POSTING_LEGS,
    IN_ROUBLE_CODES,
    CONVERTED_POSTINGS,
    balance_mart_sql,
    days,
    cast_money,
    total,
    join_exchange_rate,
    join_account_and_rate,
    join_account_version,
)
from ledgerflow.schemas import ACCOUNTS, CURRENCIES, LEDGER, RATES

_DIMENSION_VERSIONS = " UNION ALL ".join(
    f"""SELECT '{table.name}' AS table_name, {table.versioning.id} AS key_id,
               {table.versioning.start} AS first_day, {table.versioning.end} AS last_day
        FROM {table.name}""" for table in (ACCOUNTS, CURRENCIES, RATES, LEDGER)
)

VERSION_OVERLAPS = f"""
    WITH versions AS (FROM ({_DIMENSION_VERSIONS}) WHERE first_day <= last_day)
    SELECT table_name, key_id, a.first_day AS first_start, b.first_day AS second_start,
           least(a.last_day, b.last_day) AS overlap_end,
           (overlap_end - second_start + 1)::INTEGER AS overlap_days
    FROM versions AS a JOIN versions AS b USING (table_name, key_id)
    WHERE a.first_day < b.first_day AND b.first_day <= a.last_day"""

_VERSION_BOUNDARIES = """(
    SELECT DISTINCT account_rk, unnest([data_actual_date, data_actual_end_date + 1]) AS day
    FROM md_account_d)"""

ACCOUNT_HISTORY_COMPACTION = f"""
    WITH changes AS (
        SELECT *, (account_number, char_type, currency_rk, currency_code) AS state
        FROM {join_account_version(_VERSION_BOUNDARIES, "day")}
        QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY account_rk ORDER BY day))
    SELECT account_rk, day AS valid_from,
           lead(day) OVER (PARTITION BY account_rk ORDER BY day) - 1 AS valid_to,
           account_number, char_type, currency_rk, currency_code
    FROM changes QUALIFY account_number IS NOT NULL"""

ACCOUNT_RULE_VIOLATIONS = f"""
    SELECT * FROM (
        SELECT account_rk, data_actual_date, unnest([
            if(regexp_full_match(account_number, '[0-9]{{20}}'), NULL, 'bad_number'),
            if(char_type IN ('А', 'П'), NULL, 'unknown_side'),
            if(data_actual_end_date < data_actual_date, 'reversed_validity', NULL),
            if(ledger_account IS NULL, 'unknown_ledger', NULL),
            if(characteristic <> char_type, 'side_mismatch', NULL),
            if(codes IS NULL, 'unknown_currency', NULL),
            if(len(codes) > 0 AND currency_code NOT IN codes, 'code_mismatch', NULL)]) AS rule
        FROM md_account_d
        LEFT JOIN {LATEST_LEDGER} ON ledger_account = left(account_number, 5)
        LEFT JOIN (SELECT currency_rk, list_distinct(list(currency_code)) AS codes
                   FROM md_currency_d GROUP BY currency_rk) USING (currency_rk))
    WHERE rule IS NOT NULL"""

_CURRENCY_DAYS = f"""(
    FROM (SELECT DISTINCT currency_rk FROM md_account_d WHERE currency_code NOT {IN_ROUBLE_CODES}),
         {days("2017-12-31", "2018-03-31")})"""

RATE_COVERAGE_GAPS = f"""
    WITH uncovered AS (
        SELECT *,
            on_date - (row_number() OVER (PARTITION BY currency_rk ORDER BY on_date))::INT AS run
        FROM {join_exchange_rate(_CURRENCY_DAYS, "on_date")} WHERE quoted IS NULL)
    SELECT *, (SELECT arg_max(reduced_cource, data_actual_date) FROM md_exchange_rate_d AS r
               WHERE r.currency_rk = gap.currency_rk AND data_actual_date <= gap_from
                 AND reduced_cource IS NOT NULL) AS last_known_rate
    FROM (SELECT currency_rk, min(on_date) AS gap_from, max(on_date) AS gap_to,
                 count(*)::INTEGER AS gap_days
          FROM uncovered GROUP BY currency_rk, run) AS gap"""

DEFAULT_RATE_REPORT = f"""
    SELECT oper_date, cause, count(*) AS legs, count(DISTINCT account_rk) AS accounts,
           {total("abs(amount)")} AS amount
    FROM (SELECT *, CASE
              WHEN account_rk NOT IN (SELECT account_rk FROM md_account_d) THEN 'unknown_account'
              WHEN account_number IS NULL THEN 'account_not_valid'
              WHEN currency_code {IN_ROUBLE_CODES} THEN NULL
              WHEN quoted_from IS NULL THEN 'no_rate'
              WHEN quoted IS NULL THEN 'null_rate' END AS cause
          FROM {join_account_and_rate(POSTING_LEGS, "oper_date")})
    WHERE cause IS NOT NULL GROUP BY oper_date, cause"""

UNKNOWN_POSTING_ACCOUNTS = f"""
    SELECT account_rk,
           CASE WHEN opened IS NULL THEN 'unknown' WHEN oper_date < opened THEN 'before_opening'
                WHEN oper_date > closed THEN 'after_closing' ELSE 'in_gap' END AS kind,
           count(*) AS legs, min(oper_date) AS first_date, max(oper_date) AS last_date,
           {total("if(side = 'credit', amount, 0)")} AS credit_amount,
           {total("if(side = 'debit', amount, 0)")} AS debit_amount
    FROM {join_account_version(POSTING_LEGS, "oper_date")}
    LEFT JOIN (SELECT account_rk,
                      min(data_actual_date) AS opened, max(data_actual_end_date) AS closed
               FROM md_account_d GROUP BY account_rk) USING (account_rk)
    WHERE account_number IS NULL GROUP BY ALL"""

BALANCE_RECONCILIATION = f"""
    SELECT account_rk, mart.balance_out AS mart_balance, source.balance_out AS source_balance,
           {cast_money("source_balance - mart_balance")} AS difference,
           CASE WHEN mart.on_date IS NULL THEN 'only_in_source'
                WHEN source.on_date IS NULL THEN 'only_in_mart'
                WHEN source_balance IS NULL THEN 'source_null'
                WHEN difference = 0 THEN 'match' ELSE 'differs' END AS status
    FROM (FROM {balance_mart_sql("2018-01-31")} WHERE on_date = DATE '2018-01-31') AS mart
    FULL JOIN (FROM ft_balance_f WHERE on_date = DATE '2018-01-31') AS source USING (account_rk)"""

DOUBLE_ENTRY_CHECK = f"""
    SELECT oper_date, count(*) AS postings,
           count(*) FILTER (credit IS NULL OR debit IS NULL) AS incomplete,
           count(*) FILTER (abs(credit - debit) > 1) AS unbalanced,
           {total("credit")} AS credit_rub, {total("debit")} AS debit_rub,
           {cast_money("debit_rub - credit_rub")} AS difference
    FROM {CONVERTED_POSTINGS} GROUP BY oper_date"""

DUPLICATE_POSTINGS = """
    SELECT * EXCLUDE (received_at), count(*) AS copies, count(DISTINCT received_at) AS deliveries,
           min(received_at) AS first_received_at, max(received_at) AS last_received_at
    FROM ft_posting_f GROUP BY ALL HAVING count(*) > 1"""

# FIFO matching: process each queue's reversals in order, tracking how many originals are matched.
POSTING_REVERSAL_MATCHING = """
    WITH RECURSIVE
    queued AS MATERIALIZED (
        SELECT *, row_number() OVER (
                   PARTITION BY queue, credit_amount ORDER BY oper_date, received_at) AS turn
        FROM (SELECT *, concat_ws('/', credit_account_rk, debit_account_rk,
                                  abs(credit_amount), abs(debit_amount)) AS queue
              FROM ft_posting_f WHERE sign(credit_amount) * sign(debit_amount) = 1)),
    reversals AS (FROM queued WHERE credit_amount < 0),
    originals AS (FROM queued WHERE credit_amount > 0),
    served AS (
        SELECT DISTINCT queue, 0::BIGINT AS turn, 0::BIGINT AS used,
               NULL::DATE AS original_oper_date, NULL::TIMESTAMP AS original_received_at
        FROM reversals
        UNION ALL
        SELECT r.queue, r.turn, coalesce(o.turn, used), o.oper_date, o.received_at
        FROM served JOIN reversals AS r ON r.queue = served.queue AND r.turn = served.turn + 1
        LEFT JOIN originals AS o ON o.queue = r.queue AND o.turn = used + 1
            AND (o.oper_date, o.received_at) <= (r.oper_date, r.received_at))
    SELECT * EXCLUDE (queue, turn, used) FROM reversals JOIN served USING (queue, turn)"""

_ACCOUNTS = "(SELECT DISTINCT account_rk, DATE '2018-03-31' AS as_of FROM md_account_d)"

DORMANT_ACCOUNTS = f"""
    SELECT account_rk, ledger_account, last_moved, (as_of - last_moved)::INTEGER AS idle_days,
           on_date AS balance_date, balance_out
    FROM {join_account_version(_ACCOUNTS, "as_of")}
    LEFT JOIN (SELECT account_rk, max(oper_date) AS last_moved FROM {POSTING_LEGS}
               WHERE amount <> 0 AND oper_date <= DATE '2018-03-31' GROUP BY ALL) USING (account_rk)
    LEFT JOIN (SELECT DISTINCT ON (account_rk) account_rk, on_date, balance_out FROM ft_balance_f
               WHERE balance_out IS NOT NULL AND on_date <= DATE '2018-03-31'
               ORDER BY on_date DESC) USING (account_rk)
    WHERE account_number IS NOT NULL AND (idle_days < 30) IS NOT TRUE"""
