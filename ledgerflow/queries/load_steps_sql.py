"""DuckDB equivalents of the file ingestion and table storage step queries."""

from ledgerflow.plans.extracts import BALANCE_FEED, FEEDS, POSTING_FEED, Feed
from ledgerflow.queries.detail_sql import validated_lines_sql
from ledgerflow.queries.marts_sql import (
    DAILY_TURNOVER,
    MART_BACKFILL,
    OPENING_BALANCE_SEED,
)
from ledgerflow.queries.reports_sql import VALID_REPORT_LINES
from ledgerflow.schemas import BALANCES

CONFORM_COLUMNS = f"""
    SELECT file_id, line_no, {", ".join(field.name for field in POSTING_FEED.fields.values())}
    FROM {validated_lines_sql(POSTING_FEED)} WHERE reason IS NULL"""

TYPED_CASTS = f"""
    SELECT file_id, line_no, reason, {", ".join(BALANCES.columns)}
    FROM {validated_lines_sql(BALANCE_FEED)}"""

BLANK_TO_NULL = VALID_REPORT_LINES


def _constraint_violations_sql(feed: Feed) -> str:
    fields = feed.fields.values()
    checks = [
        f"('null_value', '{f.name}', {f.name} IS NULL)"
        for f in fields
        if not f.nullable
    ]
    checks += [
        f"('too_long', '{f.name}', length({f.name}) > {f.length})"
        for f in fields
        if f.length
    ]
    return f"""
        SELECT feed, file_id, line_no, rule, column_name
        FROM {validated_lines_sql(feed)},
            (VALUES {", ".join(checks)}) AS checks(rule, column_name, broken)
        WHERE broken AND reason IN ('null_value', 'too_long')"""


_LOG_CONSTRAINT_VIOLATIONS = """
    SELECT 'etl_logs', NULL, log_id, rule, column_name
    FROM etl_logs, (VALUES
        ('null_value', 'log_id', log_id IS NULL),
        ('null_value', 'process_name', process_name IS NULL),
        ('null_value', 'start_time', start_time IS NULL),
        ('too_long', 'process_name', length(process_name) > 100),
        ('too_long', 'status', length(status) > 20),
        ('not_allowed', 'status', status NOT IN ('STARTED', 'SUCCESS', 'FAILED'))
    ) AS checks(rule, column_name, broken)
    WHERE broken"""

ROW_CONSTRAINTS = " UNION ALL ".join(
    [*map(_constraint_violations_sql, FEEDS), _LOG_CONSTRAINT_VIOLATIONS]
)

KEY_UNIQUENESS = " UNION ALL ".join(
    f"""SELECT {", ".join(feed.labelled_key)}, count(*) AS row_count
        FROM (FROM {feed.name} UNION ALL BY NAME FROM {validated_lines_sql(feed)} WHERE reason IS NULL)
        GROUP BY key_id, key_date HAVING count(*) > 1"""
    for feed in FEEDS
    if feed.table.key
)

RUN_STAMP = f"""
    SELECT * EXCLUDE (file_id, line_no), TIMESTAMP '2018-02-01 06:00:00' AS received_at
    FROM ({CONFORM_COLUMNS})"""

TABLE_SCAN = "SELECT * FROM ft_balance_f"

GLOBAL_COUNT = " UNION ALL ".join(
    f"SELECT '{feed.name}' AS table_name, count(*) AS row_count FROM {feed.name}"
    for feed in FEEDS
)

LOAD_AUDIT = f"""
    SELECT process_name, status, if(status = 'SUCCESS', written, NULL) AS rows_processed,
           NULL::VARCHAR AS error_message
    FROM (SELECT 'seed_balances' AS process_name, count(*) AS written FROM ({OPENING_BALANCE_SEED})
          UNION ALL
          SELECT 'fill_turnover', count(*) FROM ({DAILY_TURNOVER})
          WHERE on_date BETWEEN DATE '2018-01-01' AND DATE '2018-01-31'
          UNION ALL
          SELECT 'fill_balances', count(*) FROM ({MART_BACKFILL}) WHERE year(on_date) = 2018),
         (VALUES ('STARTED'), ('SUCCESS')) AS entries(status)"""
