"""DuckDB equivalents of the daily mart queries."""

from ledgerflow.queries.detail_sql import EXCHANGE_RATE_UPSERT, POSTING_RELOAD
from ledgerflow.queries.shared_sql import (
    CONVERTED_TURNOVER,
    OPENING_BALANCES,
    balance_mart_sql,
    days,
    total,
    override_tables,
)

RELOADED_POSTINGS = f"SELECT *, NULL::TIMESTAMP AS received_at FROM ({POSTING_RELOAD})"

OPENING_BALANCE_SEED = f"SELECT * FROM {OPENING_BALANCES}"

DAILY_TURNOVER = f"""
    SELECT on_date, account_rk, credit_amount, credit_amount_rub, debet_amount, debet_amount_rub
    FROM {CONVERTED_TURNOVER}"""

DAILY_BALANCE = (
    f"SELECT * FROM {balance_mart_sql('2018-01-01')} WHERE on_date = DATE '2018-01-01'"
)

MART_BACKFILL = f"SELECT * FROM {balance_mart_sql('2018-01-31')}"

MART_BACKFILL_RESUME = f"""
    SELECT * FROM (
        SELECT on_date, count(account_rk) AS turnover_rows,
               {total("credit_amount_rub")} AS credit_rub, {total("debet_amount_rub")} AS debit_rub
        FROM {days("2018-01-01", "2018-03-31")} LEFT JOIN {CONVERTED_TURNOVER} USING (on_date)
        GROUP BY on_date)
    JOIN (
        SELECT on_date, count(account_rk) AS balance_rows, {total("balance_out_rub")} AS balance_rub
        FROM {days("2018-01-01", "2018-03-31")}
        LEFT JOIN {balance_mart_sql("2018-03-31")} USING (on_date)
        GROUP BY on_date) USING (on_date)"""

TURNOVER_PERIOD_REPLACE = f"""
    SELECT * FROM ({DAILY_TURNOVER})
    WHERE on_date NOT BETWEEN DATE '2018-01-15' AND DATE '2018-02-14'
    UNION ALL
    SELECT * FROM ({override_tables(DAILY_TURNOVER, ft_posting_f=RELOADED_POSTINGS)})
    WHERE on_date BETWEEN DATE '2018-01-15' AND DATE '2018-02-14'"""

_ON_TIME_POSTINGS = "FROM ft_posting_f WHERE received_at < TIMESTAMP '2018-02-01'"

LATE_POSTING_RESTATEMENT = f"""
    SELECT on_date, account_rk,
           was.balance_out AS old_balance_out, now.balance_out AS new_balance_out,
           was.balance_out_rub AS old_balance_out_rub, now.balance_out_rub AS new_balance_out_rub
    FROM ({override_tables(MART_BACKFILL, ft_posting_f=_ON_TIME_POSTINGS)}) AS was
    JOIN ({MART_BACKFILL}) AS now USING (on_date, account_rk)
    WHERE was.balance_out <> now.balance_out OR was.balance_out_rub <> now.balance_out_rub"""

RATE_CORRECTION_RESTATEMENT = f"""
    SELECT on_date, account_rk, was.rate AS old_rate, now.rate AS new_rate,
           was.credit_amount_rub AS old_credit_rub, now.credit_amount_rub AS new_credit_rub,
           was.debet_amount_rub AS old_debit_rub, now.debet_amount_rub AS new_debit_rub
    FROM {CONVERTED_TURNOVER} AS was
    JOIN ({override_tables(f"FROM {CONVERTED_TURNOVER}", md_exchange_rate_d=EXCHANGE_RATE_UPSERT)}) AS now
        USING (on_date, account_rk)
    WHERE old_credit_rub <> new_credit_rub OR old_debit_rub <> new_debit_rub"""
