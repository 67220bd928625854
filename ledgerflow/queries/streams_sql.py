"""DuckDB equivalents of the streaming jobs' output after all input has been processed."""

from ledgerflow.plans.extracts import BALANCE_FEED
from ledgerflow.queries.detail_sql import validated_lines_sql
from ledgerflow.queries.loans_sql import LOAN_HOLIDAY_MART
from ledgerflow.queries.marts_sql import DAILY_TURNOVER
from ledgerflow.queries.shared_sql import balance_mart_sql

STREAM_DAILY_TURNOVER = DAILY_TURNOVER

STREAM_LOAN_HOLIDAY_MART = LOAN_HOLIDAY_MART

STREAM_ACCOUNT_BALANCES = f"""
    SELECT * EXCLUDE (on_date) FROM {balance_mart_sql("2018-03-31")}
    WHERE on_date = DATE '2018-03-31'"""

STREAM_POSTING_ARRIVALS = """
    SELECT date_trunc('hour', received_at) AS window_start, count(*) AS postings,
           count(*) FILTER (received_at::DATE > oper_date) AS late_postings,
           max(received_at::DATE - oper_date)::INTEGER AS max_delay_days,
           min(oper_date) AS earliest_oper_date
    FROM ft_posting_f GROUP BY ALL"""

STREAM_BALANCE_UPSERT = f"""
    SELECT DISTINCT ON (on_date, account_rk) on_date, account_rk, currency_rk, balance_out,
           file_id AS source_file_id, line_no AS source_line_no
    FROM (FROM {validated_lines_sql(BALANCE_FEED)} WHERE reason IS NULL
          UNION ALL BY NAME FROM ft_balance_f)
    ORDER BY file_id DESC NULLS LAST, line_no DESC"""

STREAM_RUN_ALERTS = """
    SELECT start.log_id, start.process_name, start.start_time,
           start.start_time + INTERVAL 1 HOUR AS deadline,
           if(bool_or(outcome.status = 'FAILED'), 'failed', 'silent') AS alert
    FROM etl_logs AS start
    LEFT JOIN etl_logs AS outcome ON outcome.process_name = start.process_name
        AND outcome.start_time BETWEEN start.start_time AND start.start_time + INTERVAL 1 HOUR
    WHERE start.status = 'STARTED'
    GROUP BY ALL HAVING bool_or(outcome.status = 'SUCCESS') IS NOT TRUE"""
