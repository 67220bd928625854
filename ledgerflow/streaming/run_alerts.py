"""Alerts for job runs that do not report success by their deadline."""

from __future__ import annotations

import time
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from ledgerflow.operators.keys import get_latest_per_key, upsert
from ledgerflow.periods import ONE_DAY, collect_distinct_days
from ledgerflow.plans.job_runs import check_run_deadlines
from ledgerflow.schemas import ETL_LOGS, Field, Table
from ledgerflow.sources.scratch import materialize
from ledgerflow.sources.warehouse import Warehouse
from ledgerflow.streaming.batches import for_each_batch

_RUN_START_FIELDS = tuple(
    ETL_LOGS.field(name) for name in ("log_id", "process_name", "start_time")
)

SEEN_ENTRIES = Table(
    "run_alert_entries",
    (
        *_RUN_START_FIELDS,
        Field("status", "string"),
        Field("log_date", "date", nullable=False),
    ),
    key=("log_id",),
    partition_by="log_date",
)

ALERTS = Table(
    "run_alerts",
    (
        *_RUN_START_FIELDS,
        Field("deadline", "timestamp_ntz"),
        Field("alert", "string"),
        Field("revision", "bigint"),
    ),
    key=("log_id", "revision"),
)


@dataclass(frozen=True)
class RunAlertMonitor:
    """Monitors a job log and appends each alert once to the alerts table.

    A run is evaluated as soon as the log's event time passes its deadline. Late entries are never
    dropped: if one changes an earlier result, a correction with a higher ``revision`` is appended.
    A correction with a null ``alert`` retracts the alert.
    """

    warehouse: Warehouse
    patience: timedelta = timedelta(hours=1)

    def watch(self, log_stream: DataFrame) -> DataStreamWriter:
        """Return a stream writer that checks log entries for missed deadlines."""
        entries = log_stream.selectExpr("*", "CAST(start_time AS date) AS log_date")
        entries = entries.select(*SEEN_ENTRIES.columns)
        return for_each_batch(self.warehouse, "stream_run_alerts", entries, self._apply)

    def finish(self) -> int:
        """Evaluate runs whose deadlines are still pending. Call only after the log has ended."""
        stored_days = self.warehouse.table(SEEN_ENTRIES).days()
        if not stored_days:
            return 0
        first_day = self._first_day_affected_by(max(stored_days))
        return self._record(
            check_run_deadlines(self._seen_since(first_day), self.patience), first_day
        )

    def current(self) -> DataFrame:
        """Return the latest revision of each alert, excluding retracted alerts."""
        latest = get_latest_per_key(
            self.warehouse.read(ALERTS), ["log_id", "start_time"], ["revision"]
        )
        return latest.filter("alert IS NOT NULL").drop("revision")

    def _apply(self, batch_df: DataFrame, _: int) -> int:
        days = collect_distinct_days(batch_df, "log_date")
        if not days:
            return 0
        entries_table = self.warehouse.table(SEEN_ENTRIES)
        first_day = self._first_day_affected_by(
            min(days[0], max(entries_table.days(), default=days[0]))
        )
        entries = materialize(
            upsert(self._seen_since(first_day), batch_df, SEEN_ENTRIES.key)
        )
        max_event_time = entries.selectExpr("max(start_time)").scalar()
        due_runs = check_run_deadlines(entries, self.patience).filter(
            col("deadline") < max_event_time
        )
        # Write the entries last so that a retried batch re-evaluates the same days.
        alert_count = self._record(due_runs, first_day)
        entries_table.replace(entries.filter(col("log_date").isin(days)), days)
        return alert_count

    def _first_day_affected_by(self, day: date) -> date:
        return day - ONE_DAY * (self.patience.days + 1)

    def _seen_since(self, first_day: date) -> DataFrame:
        entries_table = self.warehouse.table(SEEN_ENTRIES)
        return entries_table.read(
            [day for day in entries_table.days() if day >= first_day]
        )

    def _record(self, checked_runs: DataFrame, first_day: date) -> int:
        active_alerts = self.current().filter(
            f"start_time >= TIMESTAMP_NTZ'{first_day} 00:00:00'"
        )
        changed_alerts = (
            checked_runs.join(
                active_alerts.selectExpr("log_id", "alert AS standing"),
                "log_id",
                "left",
            )
            .filter("alert IS DISTINCT FROM standing")
            .withColumn("revision", lit(time.time_ns()))
        )
        return self.warehouse.table(ALERTS).append(changed_alerts)
