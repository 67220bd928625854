"""DuckDB equivalents of the job monitoring queries."""

RUN_STATUS = """
    WITH paired AS (
        SELECT *, lead(entry) OVER process AS following,
               coalesce(status = 'STARTED' AND lead(status) OVER process IN ('SUCCESS', 'FAILED')
                        AND lead(end_time) OVER process IS NULL, false) AS opens,
               entry
        FROM etl_logs AS entry WINDOW process AS (PARTITION BY process_name ORDER BY log_id)),
    runs AS (
        SELECT log_id, process_name, start_time, if(opens, following, entry) AS outcome,
               if(opens, following.start_time, end_time) AS ended
        FROM paired
        QUALIFY NOT lag(opens, 1, false) OVER (PARTITION BY process_name ORDER BY log_id))
    SELECT log_id, process_name, start_time, ended AS end_time, outcome.status AS status,
           outcome.rows_processed::BIGINT AS rows_processed,
           epoch_us(ended) - epoch_us(start_time) AS duration_us,
           if(outcome.status = 'FAILED', left(outcome.error_message, 255), NULL) AS error_message
    FROM runs"""

LOAD_AUDIT_DAILY = f"""
    SELECT start_time::DATE AS run_date, split_part(process_name, '/', 1) AS job, count(*) AS runs,
           count(*) FILTER (status = 'SUCCESS') AS succeeded,
           count(*) FILTER (status = 'FAILED') AS failed, runs - succeeded - failed AS unfinished,
           coalesce(sum(rows_processed) FILTER (status = 'SUCCESS'), 0)::BIGINT AS rows_loaded,
           max(duration_us) AS max_duration_us
    FROM ({RUN_STATUS}) GROUP BY run_date, job"""

LOAD_OUTAGES = f"""
    WITH all_runs AS ({RUN_STATUS})
    SELECT min(bad.log_id) AS first_log_id, bad.process_name,
           arg_min(bad.start_time, bad.log_id) AS began_at, count(*) AS runs,
           count(*) FILTER (bad.status = 'FAILED') AS failed_runs,
           last(bad.error_message ORDER BY bad.log_id) FILTER (bad.status = 'FAILED') AS last_error,
           good.start_time AS recovered_at
    FROM (FROM all_runs WHERE status IS DISTINCT FROM 'SUCCESS') AS bad
    ASOF LEFT JOIN (FROM all_runs WHERE status = 'SUCCESS') AS good
        ON bad.process_name = good.process_name AND bad.log_id < good.log_id
    GROUP BY bad.process_name, good.log_id, good.start_time"""

LOAD_VOLUME_ANOMALIES = """
    SELECT *, CASE WHEN 2 * rows_processed < usual_rows THEN 'low'
                   WHEN rows_processed > 2 * usual_rows THEN 'high' END AS kind
    FROM (SELECT log_id, process_name, start_time, rows_processed::BIGINT AS rows_processed,
                 (median(rows_processed) OVER recent)::BIGINT AS usual_rows
          FROM etl_logs WHERE status = 'SUCCESS' AND rows_processed IS NOT NULL
          WINDOW recent AS (
              PARTITION BY process_name ORDER BY log_id ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
          QUALIFY count(*) OVER recent = 7)
    WHERE kind IS NOT NULL"""
