"""SQL fragments shared by the DuckDB equivalents of several queries.

They implement each rule in its simplest form, independently of the Spark plans: versions are
looked up row by row, and balances are rolled forward one day at a time.
"""

from __future__ import annotations

from ledgerflow.schemas import Field

IN_ROUBLE_CODES = "IN ('810', '643')"

POSTING_LEGS = """(
    SELECT oper_date, received_at, 'credit' AS side, credit_account_rk AS account_rk,
           debit_account_rk AS counterparty_rk, credit_amount AS amount
    FROM ft_posting_f
    UNION ALL
    SELECT oper_date, received_at, 'debit', debit_account_rk, credit_account_rk, debit_amount
    FROM ft_posting_f)"""

LATEST_LEDGER = """(
    SELECT * REPLACE (ledger_account::VARCHAR AS ledger_account) FROM md_ledger_account_s
    QUALIFY start_date = max(start_date) OVER (PARTITION BY ledger_account))"""


def cast_money(amount: str) -> str:
    """Round a SQL expression and cast it to the money type."""
    return f"round({amount}, 8)::DECIMAL(23,8)"


def total(amount: str) -> str:
    """Sum a SQL expression and cast it to the money type, defaulting to 0."""
    return cast_money(f"coalesce(sum({amount}), 0)")


def multiply_exact(amount: str, rate: str = "rate") -> str:
    """Multiply an amount by a rate without losing precision."""
    return f"({amount})::DECIMAL(23,8) * {rate}"


def days(start_date: str, end_date: str) -> str:
    """Build a date spine (``on_date``) between two ISO dates, inclusive."""
    series = f"generate_series(DATE '{start_date}', DATE '{end_date}', INTERVAL 1 DAY)"
    return f"(SELECT day::DATE AS on_date FROM {series} AS calendar(day))"


def join_account_version(
    facts: str, date_col: str, accounts: str = "md_account_d"
) -> str:
    """Left join each fact to the account version effective on ``date_col``."""
    return f"""(
        SELECT fact.*, version.* FROM {facts} AS fact
        LEFT JOIN LATERAL (
            SELECT account_number, left(account_number, 5) AS ledger_account, char_type,
                   currency_rk, currency_code
            FROM {accounts} AS a
            WHERE a.account_rk = fact.account_rk
              AND fact.{date_col} BETWEEN a.data_actual_date AND a.data_actual_end_date
            ORDER BY a.data_actual_date DESC LIMIT 1) AS version ON true)"""


def join_exchange_rate(
    facts: str, date_col: str, rates: str = "md_exchange_rate_d"
) -> str:
    """Left join each fact to its exchange rate as of ``date_col``; ``rate`` defaults to 1."""
    return f"""(
        SELECT fact.*, quote.*, coalesce(quoted, 1)::DECIMAL(14,8) AS rate FROM {facts} AS fact
        LEFT JOIN LATERAL (
            SELECT reduced_cource AS quoted, data_actual_date AS quoted_from FROM {rates} AS r
            WHERE r.currency_rk = fact.currency_rk
              AND fact.{date_col} BETWEEN r.data_actual_date AND r.data_actual_end_date
            ORDER BY r.data_actual_date DESC LIMIT 1) AS quote ON true)"""


def join_account_and_rate(facts: str, date_col: str) -> str:
    """Left join each fact to its account version and exchange rate as of ``date_col``."""
    return join_exchange_rate(join_account_version(facts, date_col), date_col)


def iso_code_sql(currency_key: str, as_of_date: str) -> str:
    """Build a subquery that looks up a currency's ISO alphabetic code as of a date."""
    return f"""(
        SELECT code_iso_char FROM md_currency_d AS c
        WHERE c.currency_rk = {currency_key}
          AND {as_of_date} BETWEEN c.data_actual_date AND c.data_actual_end_date
        ORDER BY c.data_actual_date DESC LIMIT 1)"""


def changed_rows(key: str) -> str:
    """Diff the tables ``was`` and ``now``, counting old, new, removed and added rows per key."""
    return f"""
        SELECT {key}, count(*) FILTER (kind = 'old') AS old_rows,
               count(*) FILTER (kind = 'new') AS new_rows,
               count(*) FILTER (kind = 'removed') AS rows_removed,
               count(*) FILTER (kind = 'added') AS rows_added
        FROM (SELECT {key}, 'old' AS kind FROM was UNION ALL SELECT {key}, 'new' FROM now
              UNION ALL SELECT {key}, 'removed' FROM (FROM was EXCEPT ALL FROM now)
              UNION ALL SELECT {key}, 'added' FROM (FROM now EXCEPT ALL FROM was))
        GROUP BY {key}"""


def override_tables(query: str, **overrides: str) -> str:
    """Wrap a query in CTEs that replace each named table with the result of the given SQL."""
    data_ctes = ", ".join(
        f"new_{name} AS MATERIALIZED ({sql})" for name, sql in overrides.items()
    )
    alias_ctes = ", ".join(f"{name} AS (FROM new_{name})" for name in overrides)
    return f"WITH {data_ctes} FROM (WITH {alias_ctes} FROM ({query}))"


_NATIVE_TURNOVER = f"""(
    SELECT oper_date AS on_date, account_rk,
           {total("if(side = 'credit', amount, NULL)")} AS credit_amount,
           {total("if(side = 'debit', amount, NULL)")} AS debet_amount
    FROM {POSTING_LEGS} GROUP BY ALL HAVING credit_amount <> 0 OR debet_amount <> 0)"""

CONVERTED_TURNOVER = f"""(
    SELECT *, {cast_money(multiply_exact("credit_amount"))} AS credit_amount_rub,
           {cast_money(multiply_exact("debet_amount"))} AS debet_amount_rub
    FROM {join_account_and_rate(_NATIVE_TURNOVER, "on_date")})"""

_NUMBERED_LEGS = """(
    SELECT posting, oper_date, unnest([true, false]) AS is_credit,
           unnest([credit_account_rk, debit_account_rk]) AS account_rk,
           unnest([credit_amount, debit_amount]) AS amount
    FROM (SELECT row_number() OVER () AS posting, * FROM ft_posting_f))"""

CONVERTED_POSTINGS = f"""(
    SELECT oper_date,
           max({multiply_exact("amount")}) FILTER (is_credit) AS credit,
           max({multiply_exact("amount")}) FILTER (NOT is_credit) AS debit,
           max(ledger_account) FILTER (is_credit) AS credit_ledger,
           max(ledger_account) FILTER (NOT is_credit) AS debit_ledger
    FROM {join_account_and_rate(_NUMBERED_LEGS, "oper_date")} GROUP BY posting, oper_date)"""

_YEAR_END_SNAPSHOT = "(SELECT * EXCLUDE (currency_rk) FROM ft_balance_f WHERE on_date = DATE '2017-12-31')"

OPENING_BALANCES = f"""(
    SELECT on_date, account_rk, balance_out, {cast_money(multiply_exact("balance_out"))} AS balance_out_rub
    FROM {join_account_and_rate(_YEAR_END_SNAPSHOT, "on_date")})"""


def balance_mart_sql(end_date: str) -> str:
    """Build the balance mart SQL, rolling opening balances forward daily through ``end_date``."""

    def closing_balance_sql(suffix: str) -> str:
        previous = f"coalesce(before.balance_out{suffix}, 0)"
        net = f"coalesce(moved.debet_amount{suffix} - moved.credit_amount{suffix}, 0)"
        cases = f"WHEN 'А' THEN {previous} + {net} WHEN 'П' THEN {previous} - {net}"
        return cast_money(f"CASE today.side {cases} ELSE 0 END")

    # A sentinel row with a null account on each day keeps the recursion going over empty days.
    return f"""(
        WITH RECURSIVE
        moved AS MATERIALIZED (FROM {CONVERTED_TURNOVER}),
        open_accounts AS MATERIALIZED (
            SELECT on_date, account_rk, arg_max(char_type, data_actual_date) AS side
            FROM {days("2018-01-01", end_date)}
            JOIN md_account_d ON on_date BETWEEN data_actual_date AND data_actual_end_date
            GROUP BY ALL
            UNION ALL SELECT on_date, NULL, NULL FROM {days("2018-01-01", end_date)}),
        rolled AS (
            FROM (FROM {OPENING_BALANCES} UNION ALL SELECT DATE '2017-12-31', NULL, NULL, NULL)
            UNION ALL
            SELECT today.on_date, today.account_rk, {closing_balance_sql("")}, {closing_balance_sql("_rub")}
            FROM open_accounts AS today
            LEFT JOIN rolled AS before ON before.account_rk = today.account_rk
            LEFT JOIN moved ON moved.account_rk = today.account_rk AND moved.on_date = today.on_date
            WHERE today.on_date = (SELECT max(on_date) + 1 FROM rolled))
        FROM rolled WHERE account_rk IS NOT NULL)"""


def cells(line: str, separator: str) -> str:
    """Build SQL that splits a delimited line into cells, or is null if its quoting is malformed."""
    cell_pattern = f'("(?:[^"]|"")*"|[^"{separator}]*){separator}'
    return f"""
        CASE WHEN regexp_full_match({line} || '{separator}', '(?:{cell_pattern})+') THEN list_transform(
            regexp_extract_all({line} || '{separator}', '{cell_pattern}', 1),
            lambda c: if(c LIKE '"%', replace(c[2:-2], '""', '"'), c)) END"""


def parse_number_sql(text: str, field: Field, exponent: str = "") -> str:
    """Build SQL that parses a cell as the field's numeric type, or is null if it is invalid."""
    fraction = f"([.][0-9]+)?{exponent}" if field.type.startswith("decimal") else ""
    is_number = f"regexp_full_match({text}, ' *-?[0-9]+{fraction} *')"
    return f"if({is_number}, try_cast(trim({text}, ' ') AS {field.type}), NULL)"
