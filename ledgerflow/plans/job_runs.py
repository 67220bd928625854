"""Job log analysis: run outcomes, daily summaries, outages, volume anomalies and alerts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ledgerflow.functions.times import epoch_micros
from ledgerflow.operators.joins import salted_join
from ledgerflow.operators.keys import get_latest_per_key
from ledgerflow.operators.sequences import OrderedPartitions
from ledgerflow.schemas import FAILED, STARTED, SUCCESS

MAX_ERROR_LENGTH = 255


def runs(log: DataFrame) -> DataFrame:
    """Return one row per run, with its start time, end time and status.

    Some jobs update a single log entry in place. Others write a STARTED entry followed by an
    outcome entry with no end time; if the two are consecutive within a process, they form one run.
    """
    return _get_runs(log).drop("earlier_successes")


def summarize_daily_runs(log: DataFrame) -> DataFrame:
    """Aggregate runs, outcomes, loaded rows and max duration per day and job, across branches."""
    return (
        runs(log)
        .groupBy(
            expr("CAST(start_time AS date) AS run_date"),
            expr("substring_index(process_name, '/', 1) AS job"),
        )
        .agg(
            expr("count(*) AS runs"),
            expr(f"count_if(status = '{SUCCESS}') AS succeeded"),
            expr(f"count_if(status = '{FAILED}') AS failed"),
            expr(
                f"count(*) - count_if(status IN ('{SUCCESS}', '{FAILED}')) AS unfinished"
            ),
            expr(
                f"sum(IF(status = '{SUCCESS}', coalesce(rows_processed, 0), 0)) AS rows_loaded"
            ),
            expr("max(duration_us) AS max_duration_us"),
        )
    )


def find_outages(log: DataFrame) -> DataFrame:
    """Find each streak of consecutive unsuccessful runs per process, with its recovery time."""
    unsuccessful_filter = f"FILTER (WHERE status IS DISTINCT FROM '{SUCCESS}')"
    failed_filter = f"FILTER (WHERE status = '{FAILED}')"
    streaks = _get_runs(log).groupBy("process_name", "earlier_successes")
    return (
        streaks.agg(
            expr(f"min(log_id) {unsuccessful_filter} AS first_log_id"),
            expr(f"min_by(start_time, log_id) {unsuccessful_filter} AS began_at"),
            expr(f"count(*) {unsuccessful_filter} AS runs"),
            expr(f"count(*) {failed_filter} AS failed_runs"),
            expr(f"max_by(error_message, log_id) {failed_filter} AS last_error"),
            expr(
                f"max(start_time) FILTER (WHERE status = '{SUCCESS}') AS recovered_at"
            ),
        )
        .filter("runs > 0")
        .selectExpr("first_log_id", "* EXCEPT (first_log_id, earlier_successes)")
    )


def find_volume_anomalies(
    log: DataFrame, window_size: int = 7, factor: int = 2
) -> DataFrame:
    """Find successful runs whose row count is off the rolling median by more than ``factor``.

    The median covers the previous ``window_size`` successful runs of the same process.
    """
    loads = log.filter(
        f"status = '{SUCCESS}' AND rows_processed IS NOT NULL"
    ).selectExpr(
        "log_id",
        "process_name",
        "start_time",
        "bigint(rows_processed) AS rows_processed",
    )
    ordered_loads = OrderedPartitions.of(loads, ["process_name"], ["log_id"])
    return (
        ordered_loads.with_preceding("recent", "rows_processed", window_size)
        .rows.filter(f"size(recent) = {window_size}")
        .selectExpr(
            *loads.columns, f"sort_array(recent)[{window_size // 2}] AS usual_rows"
        )
        .selectExpr(
            "*",
            f"""CASE
                  WHEN {factor} * rows_processed < usual_rows THEN 'low'
                  WHEN rows_processed > {factor} * usual_rows THEN 'high'
                END AS kind""",
        )
        .filter("kind IS NOT NULL")
    )


def check_run_deadlines(log: DataFrame, timeout: timedelta) -> DataFrame:
    """Return each STARTED entry with its ``deadline`` and ``alert`` (null if it succeeded in time).

    Entries are bucketed into time slots of length ``timeout``. A run has a timely outcome if the
    last one in its own slot is at or after the start, or the first one in the next slot is at or
    before the deadline. Starts therefore join to these two aggregates, avoiding a range join
    against individual outcomes.
    """
    timeout_us = timeout // timedelta(microseconds=1)
    bucketed = log.withColumn("at", epoch_micros("start_time")).selectExpr(
        "*", f"(at - pmod(at, {timeout_us})) DIV {timeout_us} AS slot"
    )
    bound_exprs = (
        expr(
            f"{agg_func}(at) FILTER (WHERE status = '{status}' AND ahead = {offset}) AS {prefix}_{status}"
        )
        for status in (SUCCESS, FAILED)
        for prefix, agg_func, offset in (("last", "max", 0), ("next", "min", 1))
    )
    outcomes = (
        bucketed.filter(f"status IN ('{SUCCESS}', '{FAILED}')")
        .selectExpr("*", "explode(array(0, 1)) AS ahead")
        .groupBy("process_name", expr("slot - ahead AS slot"))
        .agg(*bound_exprs)
    )

    def reported_in_time(status: str) -> str:
        return f"last_{status} >= at OR next_{status} <= at + {timeout_us}"

    starts = bucketed.filter(f"status = '{STARTED}'")
    return salted_join(starts, outcomes, ["process_name", "slot"], "left").selectExpr(
        "log_id",
        "process_name",
        "start_time",
        f"start_time + make_dt_interval(0, 0, 0, {timeout.total_seconds()}) AS deadline",
        f"""CASE
              WHEN {reported_in_time(SUCCESS)} THEN NULL
              WHEN {reported_in_time(FAILED)} THEN 'failed'
              ELSE 'silent'
            END AS alert""",
    )


def _get_runs(log: DataFrame) -> DataFrame:
    entries = log.selectExpr(
        "log_id",
        "process_name",
        "start_time",
        "end_time",
        "status",
        "bigint(rows_processed) AS rows_processed",
        f"IF(status = '{FAILED}', left(error_message, {MAX_ERROR_LENGTH}), NULL) AS error_message",
    )
    ordered_entries = OrderedPartitions.of(
        entries, ["process_name"], ["log_id"]
    ).with_running(
        {
            "previous": ("max", "struct(log_id, status, start_time)"),
            "earlier_successes": ("sum", f"IF(status = '{SUCCESS}', 1, NULL)"),
        },
        include_current=False,
    )
    is_outcome = f"status IN ('{SUCCESS}', '{FAILED}') AND end_time IS NULL"
    closes_run = f"previous.status = '{STARTED}' AND {is_outcome}"
    # An outcome inherits the id and start time of its STARTED entry, which deduplication drops.
    run_entries = ordered_entries.rows.selectExpr(
        f"IF({closes_run}, previous.log_id, log_id) AS log_id",
        "process_name",
        f"IF({closes_run}, previous.start_time, start_time) AS start_time",
        f"IF({closes_run}, start_time, end_time) AS end_time",
        "status",
        "rows_processed",
        "error_message",
        "earlier_successes",
        "log_id AS entry_id",
    )
    duration = epoch_micros("end_time") - epoch_micros("start_time")
    return get_latest_per_key(run_entries, ["log_id"], ["entry_id"]).select(
        "log_id",
        "process_name",
        "start_time",
        "end_time",
        "status",
        "rows_processed",
        duration.alias("duration_us"),
        "error_message",
        "earlier_successes",
    )
