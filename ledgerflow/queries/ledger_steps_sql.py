"""DuckDB equivalents of the steps from postings to the trial balance."""

from ledgerflow.queries.reports_sql import TRIAL_BALANCE, reported_accounts_sql
from ledgerflow.queries.shared_sql import (
    LATEST_LEDGER,
    POSTING_LEGS,
    CONVERTED_TURNOVER,
    IN_ROUBLE_CODES,
    balance_mart_sql,
    days,
    cast_money,
    multiply_exact,
    total,
    join_account_and_rate,
)
from ledgerflow.schemas import REPORT_AMOUNTS

_IN_JANUARY = "BETWEEN DATE '2018-01-01' AND DATE '2018-01-31'"
_BALANCES = join_account_and_rate(
    "(SELECT * RENAME (currency_rk AS own_currency) FROM ft_balance_f)", "on_date"
)

DATE_SLICE = f"SELECT * FROM ft_posting_f WHERE oper_date {_IN_JANUARY}"

ORDER_BY_DATE = (
    "SELECT oper_date, count(*) AS postings FROM ft_posting_f GROUP BY ALL ORDER BY ALL"
)

REPORT_PERIOD = """
    SELECT report_date, date_trunc('month', to_date)::DATE AS from_date, to_date
    FROM (SELECT DISTINCT oper_date AS report_date, oper_date - day(oper_date)::INT AS to_date
          FROM ft_posting_f)"""

LIMIT_ROWS = """
    SELECT * FROM ft_posting_f
    ORDER BY debit_amount DESC NULLS LAST, COLUMNS(*) NULLS FIRST LIMIT 100"""

VALID_ON_DATE = """
    SELECT * FROM md_account_d
    WHERE DATE '2018-01-31' BETWEEN data_actual_date AND data_actual_end_date"""

PERIOD_OVERLAP = """
    SELECT * FROM md_account_d
    WHERE data_actual_date < DATE '2018-02-01' AND data_actual_end_date > DATE '2017-12-31'"""

DATE_SPINE = f"""
    SELECT account_rk, arg_max(char_type, data_actual_date) AS char_type, on_date
    FROM md_account_d JOIN {days("2018-01-01", "2018-01-31")}
        ON on_date BETWEEN data_actual_date AND data_actual_end_date
    GROUP BY ALL"""

CURRENCY_CLASS = f"""
    SELECT data_actual_date, account_rk, currency_code,
           if(currency_code {IN_ROUBLE_CODES}, 'rub', 'val') AS currency_class
    FROM md_account_d"""

STRING_PREFIX = """
    SELECT left(account_number, 5) AS ledger_account, count(*) AS versions
    FROM md_account_d GROUP BY ALL"""

LEDGER_PREFIX_JOIN = f"""
    SELECT data_actual_date, account_rk, ledger_account, chapter, ledger_account_name
    FROM (SELECT *, left(account_number, 5) AS ledger_account FROM md_account_d)
    LEFT JOIN {LATEST_LEDGER} USING (ledger_account)"""

POINT_IN_TIME_JOIN = f"""
    SELECT on_date, account_rk, own_currency AS currency_rk, balance_out,
           account_number, char_type, currency_code
    FROM {_BALANCES}"""

FX_CONVERSION = f"""
    SELECT on_date, account_rk, balance_out, rate, {cast_money(multiply_exact("balance_out"))} AS balance_out_rub
    FROM {_BALANCES}"""

NULL_DEFAULTS = f"""
    SELECT on_date, account_rk, coalesce(balance_out, 0) AS balance_out, rate
    FROM {_BALANCES} WHERE balance_out IS NULL OR quoted IS NULL"""

ROUND_MONEY = f"""
    SELECT on_date, account_rk, balance_out_rub, {cast_money("round(balance_out_rub, 2)")} AS rounded
    FROM ({FX_CONVERSION})"""

DAY_OFFSET = """
    SELECT on_date + 1 AS on_date, account_rk, balance_out AS balance_in FROM ft_balance_f"""

FULL_OUTER_MERGE = f"""
    SELECT oper_date AS on_date, account_rk, count(*) AS legs,
           {total("if(side = 'credit', amount, 0)")} AS credit_amount,
           {total("if(side = 'debit', amount, 0)")} AS debet_amount
    FROM {POSTING_LEGS} GROUP BY ALL"""

NONZERO_ACTIVITY = f"""
    SELECT * FROM ({FULL_OUTER_MERGE}) WHERE (credit_amount, debet_amount) <> (0, 0)"""

GROUPED_SUM = f"SELECT account_rk, side, {total('amount')} AS amount FROM {POSTING_LEGS} GROUP BY ALL"

RATE_WEIGHTED_SUM = f"""
    SELECT account_rk, {total(multiply_exact("if(side = 'credit', amount, 0)"))} AS credit_amount_rub,
           {total(multiply_exact("if(side = 'debit', amount, 0)"))} AS debet_amount_rub
    FROM {join_account_and_rate(POSTING_LEGS, "oper_date")} GROUP BY ALL"""

SIGNED_MOVEMENT = f"""
    SELECT on_date, account_rk, (char_type = 'А')::INT - (char_type = 'П')::INT AS direction,
           {cast_money("direction * (debet_amount - credit_amount)")} AS change,
           {cast_money("direction * (debet_amount_rub - credit_amount_rub)")} AS change_rub
    FROM {CONVERTED_TURNOVER} WHERE char_type IS NOT NULL"""

RUNNING_BALANCE = (
    f"SELECT * FROM {balance_mart_sql('2018-03-31')} WHERE on_date >= DATE '2018-01-01'"
)

_JANUARY_ACCOUNTS = reported_accounts_sql("2018-01-31")

BOUNDARY_SNAPSHOT_JOIN = (
    f"SELECT account_rk, balance_in, balance_out FROM {_JANUARY_ACCOUNTS}"
)

DATE_RANGE_JOIN = f"""
    SELECT account_rk, {cast_money("turn_deb")} AS turn_deb, {cast_money("turn_cre")} AS turn_cre
    FROM {_JANUARY_ACCOUNTS}"""

CONDITIONAL_SUM = f"""
    SELECT ledger_account, characteristic, {", ".join(REPORT_AMOUNTS)} FROM ({TRIAL_BALANCE})"""
