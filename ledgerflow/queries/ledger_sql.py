"""DuckDB equivalents of the account, posting, turnover and balance queries."""

from ledgerflow.queries.shared_sql import (
    LATEST_LEDGER,
    POSTING_LEGS,
    CONVERTED_TURNOVER,
    IN_ROUBLE_CODES,
    CONVERTED_POSTINGS,
    balance_mart_sql,
    iso_code_sql,
    cast_money,
    multiply_exact,
    total,
    join_account_and_rate,
    join_account_version,
)

_QUARTER_BALANCES = (
    f"(FROM {balance_mart_sql('2018-03-31')} WHERE on_date >= DATE '2018-01-01')"
)
_ACCOUNTS = "(SELECT DISTINCT account_rk, DATE '2018-01-31' AS day FROM md_account_d)"

ACCOUNT_SNAPSHOT = f"""
    SELECT account_rk, account_number, char_type, currency_code,
           if(currency_code {IN_ROUBLE_CODES}, 'rub', 'val') AS currency_class,
           {iso_code_sql("account.currency_rk", "day")} AS code_iso_char,
           ledger_account, chapter, ledger_account_name
    FROM {join_account_version(_ACCOUNTS, "day")} AS account
    LEFT JOIN {LATEST_LEDGER} USING (ledger_account)
    WHERE account_number IS NOT NULL"""

POSTING_LEGS_IN_ROUBLES = f"""
    SELECT oper_date, side, account_rk, counterparty_rk, ledger_account, currency_code, amount,
           rate, quoted IS NULL AS rate_defaulted, {cast_money(multiply_exact("amount"))} AS amount_rub
    FROM {join_account_and_rate(POSTING_LEGS, "oper_date")}"""

_SIGNED_AMOUNT = """
    amount * CASE char_type || side WHEN 'Аdebit' THEN 1 WHEN 'Аcredit' THEN -1
                                    WHEN 'Пdebit' THEN -1 WHEN 'Пcredit' THEN 1 END"""

ACCOUNT_STATEMENT = f"""
    SELECT account_rk, count(*) OVER so_far AS line_no, oper_date, received_at, side,
           counterparty_rk, amount,
           {cast_money(f"coalesce(opening, 0) + coalesce(sum({_SIGNED_AMOUNT}) OVER so_far, 0)")}
               AS running_balance
    FROM {join_account_version(POSTING_LEGS, "oper_date")}
    LEFT JOIN (SELECT account_rk, balance_out AS opening FROM ft_balance_f
               WHERE on_date = DATE '2017-12-31') USING (account_rk)
    WHERE oper_date > DATE '2017-12-31'
    WINDOW so_far AS (
        PARTITION BY account_rk
        ORDER BY oper_date, received_at, side, counterparty_rk, amount NULLS LAST
        ROWS UNBOUNDED PRECEDING)"""

LEDGER_CORRESPONDENCE = f"""
    SELECT date_trunc('month', oper_date)::DATE AS month_start, debit_ledger, credit_ledger,
           count(*) AS postings, {total("debit")} AS debit_rub, {total("credit")} AS credit_rub
    FROM {CONVERTED_POSTINGS} GROUP BY ALL"""

TOP_ACCOUNTS_BY_TURNOVER = f"""
    SELECT month_start, ledger_account,
           (row_number() OVER (ledger ORDER BY turnover_rub DESC, account_rk))::INTEGER AS position,
           account_rk, turnover_rub, {cast_money("sum(turnover_rub) OVER ledger")} AS ledger_turnover_rub
    FROM (SELECT date_trunc('month', on_date)::DATE AS month_start, ledger_account, account_rk,
                 {total("credit_amount_rub + debet_amount_rub")} AS turnover_rub
          FROM {CONVERTED_TURNOVER} WHERE ledger_account IS NOT NULL GROUP BY ALL)
    WINDOW ledger AS (PARTITION BY month_start, ledger_account)
    QUALIFY position <= 10"""

ROLLING_TURNOVER = f"""
    SELECT on_date, account_rk,
           {cast_money("sum(credit_amount_rub) OVER week")} AS credit_7d,
           {cast_money("sum(debet_amount_rub) OVER week")} AS debit_7d,
           {cast_money("sum(credit_amount_rub) OVER month")} AS credit_30d,
           {cast_money("sum(debet_amount_rub) OVER month")} AS debit_30d,
           (count(*) OVER month)::INTEGER AS active_days_30d,
           (on_date - lag(on_date) OVER account)::INTEGER AS days_since_previous
    FROM {CONVERTED_TURNOVER}
    WINDOW account AS (PARTITION BY account_rk ORDER BY on_date),
           week AS (account RANGE INTERVAL 6 DAYS PRECEDING),
           month AS (account RANGE INTERVAL 29 DAYS PRECEDING)"""

AVERAGE_DAILY_BALANCE = f"""
    SELECT date_trunc('month', on_date)::DATE AS month_start, account_rk,
           count(*)::INTEGER AS days_valid,
           sum(balance_out_rub)::VARCHAR::DOUBLE / day(last_day(min(on_date)))
               AS average_balance_rub,
           min(balance_out_rub) AS lowest_balance_rub, max(balance_out_rub) AS highest_balance_rub
    FROM {_QUARTER_BALANCES} GROUP BY ALL"""

_MONTH_END_BALANCES = f"(FROM {_QUARTER_BALANCES} WHERE on_date = last_day(on_date))"

FX_REVALUATION = f"""
    SELECT on_date, account_rk, currency_rk, balance_out, balance_out_rub AS book_rub,
           quoted AS rate,
           {cast_money(multiply_exact("balance_out", "quoted"))} AS market_rub,
           {cast_money("market_rub - book_rub")} AS revaluation_rub
    FROM {join_account_and_rate(_MONTH_END_BALANCES, "on_date")} WHERE currency_code NOT {IN_ROUBLE_CODES}"""

CURRENCY_POSITION = f"""
    SELECT on_date, currency_rk, {iso_code_sql("sums.currency_rk", "on_date")} AS code_iso_char,
           accounts, assets, liabilities, {cast_money("assets - liabilities")} AS net_position
    FROM (SELECT on_date, currency_rk, count(*) AS accounts,
                 {total("if(char_type = 'А', balance_out, 0)")} AS assets,
                 {total("if(char_type = 'П', balance_out, 0)")} AS liabilities
          FROM {join_account_version(_QUARTER_BALANCES, "on_date")} GROUP BY ALL) AS sums"""

NEGATIVE_BALANCE_SPELLS = f"""
    SELECT account_rk, min(on_date) AS first_day, max(on_date) AS last_day,
           count(*)::INTEGER AS days,
           min(balance_out) AS lowest_balance,
           first(on_date ORDER BY balance_out, on_date) AS lowest_on,
           max(on_date) = DATE '2018-03-31' AS ongoing
    FROM (
        SELECT *,
            on_date - (row_number() OVER (PARTITION BY account_rk ORDER BY on_date))::INT AS run
        FROM {_QUARTER_BALANCES} WHERE balance_out < 0)
    GROUP BY account_rk, run"""
