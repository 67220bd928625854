"""DuckDB equivalents of the trial balance queries."""

from __future__ import annotations

from ledgerflow.plans.extracts import FEEDS
from ledgerflow.queries.detail_sql import EXCHANGE_RATE_UPSERT, loaded
from ledgerflow.queries.marts_sql import RELOADED_POSTINGS
from ledgerflow.queries.shared_sql import (
    LATEST_LEDGER,
    CONVERTED_TURNOVER,
    IN_ROUBLE_CODES,
    balance_mart_sql,
    cells,
    cast_money,
    parse_number_sql,
    total,
    override_tables,
)
from ledgerflow.schemas import REPORT, REPORT_MEASURES, Field


def _versions_with_balances_sql(end_date: str) -> str:
    """Build SQL for account versions with monthly opening and closing balances to ``end_date``."""
    return f"""(
        WITH mart AS MATERIALIZED (FROM {balance_mart_sql(end_date)})
        SELECT from_date, to_date, a.account_rk, data_actual_date, currency_code,
               left(account_number, 5) AS ledger_account, char_type AS characteristic,
               opening.balance_out_rub AS balance_in, closing.balance_out_rub AS balance_out
        FROM (SELECT month::DATE AS from_date, last_day(month) AS to_date
              FROM generate_series(DATE '2018-01-01', DATE '{end_date}', INTERVAL 1 MONTH)
                  AS m(month))
        JOIN md_account_d AS a ON data_actual_date <= to_date AND data_actual_end_date >= from_date
        LEFT JOIN mart AS opening
            ON (opening.account_rk, opening.on_date) = (a.account_rk, from_date - 1)
        LEFT JOIN mart AS closing
            ON (closing.account_rk, closing.on_date) = (a.account_rk, to_date))"""


def reported_accounts_sql(end_date: str) -> str:
    """Build SQL for the four report measures, one row per account and month to ``end_date``."""
    return f"""(
        SELECT * FROM {_versions_with_balances_sql(end_date)}
        LEFT JOIN (SELECT date_trunc('month', on_date)::DATE AS from_date, account_rk,
                          sum(debet_amount_rub) AS turn_deb, sum(credit_amount_rub) AS turn_cre
                   FROM {CONVERTED_TURNOVER} GROUP BY ALL) USING (from_date, account_rk)
        QUALIFY data_actual_date = max(data_actual_date)
            OVER (PARTITION BY from_date, account_rk))"""


def _report_sql(source_sql: str) -> str:
    currency_filters = {
        "rub": f"currency_code {IN_ROUBLE_CODES}",
        "val": f"currency_code NOT {IN_ROUBLE_CODES}",
        "total": "true",
    }
    amounts = []
    for measure in REPORT_MEASURES:
        for currency_class, condition in currency_filters.items():
            amount = f"sum(if({condition}, {measure}, 0))"
            amounts.append(f"{cast_money(amount)} AS {measure}_{currency_class}")
            amounts.append(
                f"{cast_money(f'round({amount}, 2)')} AS r_{measure}_{currency_class}"
            )
    return f"""
        SELECT from_date, to_date, chapter, ledger_account, characteristic, {", ".join(amounts)}
        FROM {source_sql} GROUP BY ALL"""


_CHAPTER_JOIN = f"""
    LEFT JOIN (SELECT ledger_account, chapter FROM {LATEST_LEDGER}) USING (ledger_account)"""

TRIAL_BALANCE = _report_sql(f"{reported_accounts_sql('2018-01-31')} {_CHAPTER_JOIN}")

TRIAL_BALANCE_QUARTER = _report_sql(
    f"{reported_accounts_sql('2018-03-31')} {_CHAPTER_JOIN}"
)

TRIAL_BALANCE_CONTINUITY = f"""
    WITH amounts AS (
        SELECT from_date, to_date, ledger_account, characteristic, classes.*
        FROM ({TRIAL_BALANCE_QUARTER}),
             (VALUES ('rub', balance_in_rub, balance_out_rub),
                     ('val', balance_in_val, balance_out_val),
                     ('total', balance_in_total, balance_out_total))
                 AS classes(currency_class, opens, closes))
    SELECT from_date, ledger_account, characteristic, currency_class,
           earlier.closes AS previous_closing, later.opens AS opening,
           {cast_money("coalesce(opening, 0) - coalesce(previous_closing, 0)")} AS difference,
           CASE WHEN earlier.to_date IS NULL THEN 'appeared'
                WHEN later.to_date IS NULL THEN 'vanished' ELSE 'differs' END AS kind
    FROM (SELECT * REPLACE (to_date + 1 AS from_date) FROM amounts) AS earlier
    FULL JOIN amounts AS later USING (from_date, ledger_account, characteristic, currency_class)
    WHERE month(from_date) IN (2, 3) AND difference <> 0"""

_STORED_AMOUNTS = f"""
    SELECT 'balance' AS level, on_date, account_rk, NULL::VARCHAR AS ledger_account,
           NULL::VARCHAR AS characteristic, 'balance_out_rub' AS measure, balance_out_rub AS amount
    FROM {balance_mart_sql("2018-03-31")}
    UNION ALL
    SELECT 'report', from_date, NULL, ledger_account, characteristic, measure, amount
    FROM ({TRIAL_BALANCE_QUARTER})
    UNPIVOT INCLUDE NULLS (amount FOR measure IN (COLUMNS('_(rub|val|total)$')))"""

RATE_CORRECTION_BALANCES = f"""
    SELECT * EXCLUDE (amount, is_new), max(amount) FILTER (NOT is_new) AS old_value,
           max(amount) FILTER (is_new) AS new_value
    FROM (SELECT *, false AS is_new FROM ({_STORED_AMOUNTS})
          UNION ALL
          SELECT *, true
          FROM ({override_tables(_STORED_AMOUNTS, md_exchange_rate_d=EXCHANGE_RATE_UPSERT)}))
    GROUP BY ALL HAVING old_value IS DISTINCT FROM new_value"""

TRIAL_BALANCE_LEGACY = _report_sql(f"""
    {_versions_with_balances_sql("2018-01-31")}
    LEFT JOIN (SELECT ledger_account::VARCHAR AS ledger_account, chapter FROM md_ledger_account_s)
        USING (ledger_account)
    LEFT JOIN (SELECT account_rk, debet_amount_rub AS turn_deb, credit_amount_rub AS turn_cre
               FROM {CONVERTED_TURNOVER} WHERE on_date BETWEEN DATE '2018-01-01' AND DATE '2018-01-31')
        USING (account_rk)""")

_OVERSTATEMENT_COLUMNS = ", ".join(
    f"{cast_money(f'coalesce(first(report.{m}_total), 0)')} AS {m}, "
    f"{cast_money(f'coalesce(sum(legacy.{m}_total), 0) - {m}')} AS {m}_excess"
    for m in REPORT_MEASURES
)

TRIAL_BALANCE_OVERSTATEMENT = f"""
    SELECT ledger_account, characteristic, {_OVERSTATEMENT_COLUMNS}
    FROM ({TRIAL_BALANCE}) AS report
    FULL JOIN ({TRIAL_BALANCE_LEGACY}) AS legacy USING (ledger_account, characteristic)
    GROUP BY ledger_account, characteristic
    HAVING {" OR ".join(f"{measure}_excess <> 0" for measure in REPORT_MEASURES)}"""

TRIAL_BALANCE_ROLLFORWARD = f"""
    SELECT *,
           {cast_money("balance_in + if(characteristic = 'П', -1, 1) * (turn_deb - turn_cre)")}
               AS expected_out,
           {cast_money("balance_out - expected_out")} AS difference
    FROM (SELECT account_rk, ledger_account, characteristic,
                 {", ".join(cast_money(f"coalesce({m}, 0)") + f" AS {m}" for m in REPORT_MEASURES)}
          FROM {reported_accounts_sql("2018-01-31")})
    WHERE difference <> 0"""

LEDGER_HIERARCHY_ROLLUP = f"""
    SELECT level, report.characteristic, if(depth >= 1, ledger.chapter, NULL) AS chapter,
           if(depth >= 2, section_number, NULL) AS section_number,
           if(depth >= 3, ledger1_account, NULL) AS ledger1_account, count(*) AS ledger_accounts,
           {", ".join(total(f"{m}_total") + f" AS {m}" for m in REPORT_MEASURES)}
    FROM ({TRIAL_BALANCE}) AS report LEFT JOIN {LATEST_LEDGER} AS ledger USING (ledger_account),
         (VALUES ('total', 0), ('chapter', 1), ('section', 2), ('ledger1', 3))
             AS levels(level, depth)
    GROUP BY ALL"""

_LOADED_TABLES = {feed.name: loaded(feed) for feed in FEEDS} | {
    "ft_posting_f": RELOADED_POSTINGS
}

MONTH_END_CLOSE = f"""
    SELECT * FROM ({override_tables(TRIAL_BALANCE, **_LOADED_TABLES)})
    WHERE (SELECT list_has_all(list(DISTINCT feed), {list(_LOADED_TABLES)}) FROM extract_lines)"""


def _format_cell_sql(field: Field) -> str:
    name = field.name
    text = f"{name}::VARCHAR"
    if field.type == "string":
        quoted = f"""'"' || replace({name}, '"', '""') || '"'"""
        text = rf"""if(regexp_matches({name}, '[,"\r\n]'), {quoted}, {name})"""
    elif field.type != "date":
        unscaled = f"(abs({name}) * 100000000)::HUGEINT"
        sign = f"if({name} < 0, '-', '')"
        text = f"""CASE WHEN {unscaled} < 10 THEN concat({sign}, {unscaled}, 'E-8')
                        WHEN {unscaled} < 100
                            THEN concat({sign}, {unscaled} // 10, '.', {unscaled} % 10, 'E-7')
                        ELSE {text} END"""
    return f"coalesce({text}, '')"


TRIAL_BALANCE_EXPORT = f"""
    SELECT '{",".join(REPORT.columns)}' AS line_text, true AS is_header
    UNION ALL
    SELECT concat_ws(',', {", ".join(map(_format_cell_sql, REPORT.fields))}), false
    FROM ({TRIAL_BALANCE})"""

TRIAL_BALANCE_ROUND_TRIP = f"""
    SELECT * REPLACE (nullif(chapter, '') AS chapter, nullif(characteristic, '') AS characteristic)
    FROM ({TRIAL_BALANCE})"""


def _raw_cell_sql(field: Field) -> str:
    return f"nullif(cells[list_position(names, '{field.name}')], '')"


def _parse_cell_sql(field: Field) -> str:
    text = _raw_cell_sql(field)
    if field.type == "string":
        return f"if(length({text}) <= {field.length}, {text}, NULL)"
    if field.type == "date":
        is_date = rf"regexp_full_match({text}, ' *\d{{4}}-\d\d-\d\d *') AND trim({text}) >= '0001'"
        return f"if({is_date}, try_cast({text} AS DATE), NULL)"
    return parse_number_sql(text, field, exponent="([eE][-+]?[0-9]+)?")


_HAS_INVALID_VALUE = " OR ".join(
    f"({_raw_cell_sql(f)} IS NOT NULL AND {f.name} IS NULL)" for f in REPORT.fields
)

# Validate files sequentially in a recursive CTE that accumulates the keys imported so far.
_FILE_VALIDATION_CTES = f"""
    WITH RECURSIVE
    headers AS (
        SELECT file_id, first({cells("lower(line_text)", ",")}) FILTER (line_no = 1) AS names
        FROM report_lines GROUP BY file_id),
    typed AS MATERIALIZED (
        SELECT file_id, line_no, cells,
               {", ".join(f"{_parse_cell_sql(f)} AS {f.name}" for f in REPORT.fields)}
        FROM (SELECT *, {cells("line_text", ",")} AS cells FROM report_lines)
        JOIN headers USING (file_id)
        WHERE line_no <> 1 AND line_text <> ''),
    files AS MATERIALIZED (
        SELECT file_id, row_number() OVER (ORDER BY file_id) AS turn, count(line_no) AS data_lines,
               coalesce(list(from_date || ledger_account) FILTER (line_no IS NOT NULL), []) AS keys,
               CASE WHEN names IS NULL OR NOT list_has_all({REPORT.columns}, names)
                         OR list_unique(names) < len(names) THEN 'bad_header'
                    WHEN data_lines = 0 THEN NULL
                    WHEN bool_or(len(cells) IS DISTINCT FROM len(names)) THEN 'cell_count'
                    WHEN bool_or({_HAS_INVALID_VALUE}) THEN 'bad_value'
                    WHEN count(from_date || ledger_account || to_date) < data_lines
                        THEN 'null_value'
                    WHEN count(DISTINCT (from_date, ledger_account)) < data_lines
                        THEN 'repeated_key'
               END AS fault
        FROM headers LEFT JOIN typed USING (file_id) GROUP BY file_id, names),
    judged AS (
        SELECT 0::BIGINT AS turn, NULL::VARCHAR AS reason, []::VARCHAR[] AS taken
        UNION ALL
        SELECT files.turn,
               coalesce(fault, if(list_has_any(taken, keys), 'key_exists', NULL)) AS verdict,
               if(verdict IS NULL, taken || keys, taken)
        FROM judged JOIN files ON files.turn = judged.turn + 1)"""

REPORT_IMPORT_VERDICTS = f"""{_FILE_VALIDATION_CTES}
    SELECT file_id, if(reason IS NULL, 'SUCCESS', 'FAILED') AS status, reason, data_lines,
           if(reason IS NULL, data_lines, 0) AS rows_imported
    FROM files JOIN judged USING (turn)"""

TRIAL_BALANCE_IMPORT = f"""{_FILE_VALIDATION_CTES}
    SELECT {", ".join(REPORT.columns)}
    FROM typed JOIN files USING (file_id) JOIN judged USING (turn) WHERE reason IS NULL"""

VALID_REPORT_LINES = f"""{_FILE_VALIDATION_CTES}
    SELECT file_id, {", ".join(REPORT.columns)}
    FROM typed JOIN headers USING (file_id) JOIN files USING (file_id)
    WHERE fault IS DISTINCT FROM 'bad_header' AND len(cells) = len(names) AND NOT ({_HAS_INVALID_VALUE})
      AND from_date || ledger_account || to_date IS NOT NULL"""
