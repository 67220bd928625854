"""The audit log: an append-only record of every job's start and outcome."""

from __future__ import annotations

import json
import logging
import time
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, monotonically_increasing_id

from ledgerflow.schemas import FAILED, STARTED, SUCCESS
from ledgerflow.sources.locations import Location

logger = logging.getLogger(__name__)

# Same columns as the bank branches' job log, so the same plans can analyse both, plus run_id to
# correlate a run's entries and a free-text note.
ENTRY_SCHEMA = (
    "log_id bigint, process_name string, start_time timestamp_ntz, end_time timestamp_ntz, "
    "status string, rows_processed bigint, error_message string, run_id string, note string"
)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching all stored timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


@dataclass
class Run:
    """Metadata that a job sets while running, to be logged with its outcome."""

    rows: int | None = None
    note: str | None = None


class AuditLog:
    """An audit log stored as a folder of JSON entries.

    Each entry is one small file, written without a Spark job, so failures are recorded even when
    no executors are available. Errors writing the log never fail the audited job.
    """

    def __init__(self, spark: SparkSession, folder: Location) -> None:
        self._spark = spark
        self._folder = folder

    @contextmanager
    def run(self, process_name: str, note: str | None = None) -> Iterator[Run]:
        """Log the start of a run, then its success with the row count or failure with the error."""
        run = Run(note=note)
        run_fields = {"process_name": process_name, "run_id": uuid4().hex}
        self._append(**run_fields, status=STARTED, note=note)
        try:
            yield run
        except BaseException as error:
            message = f"{type(error).__name__}: {error}"
            self._append(
                **run_fields, status=FAILED, error_message=message, note=run.note
            )
            raise
        self._append(
            **run_fields, status=SUCCESS, rows_processed=run.rows, note=run.note
        )

    def record_skipped(self, files: Mapping[str, str]) -> None:
        """Log skipped files, given a mapping of file name to skip reason."""
        if files:
            note = "; ".join(
                f"{name}: {reason}" for name, reason in sorted(files.items())
            )
            self._append("skip_files", run_id=uuid4().hex, status=SUCCESS, note=note)

    def record_outcomes(self, process_name: str, outcomes: DataFrame) -> None:
        """Log a batch of completed items, one entry per row.

        ``outcomes`` has the columns status, rows_processed, error_message and note.
        """
        entries = outcomes.withColumns(
            {
                "log_id": monotonically_increasing_id() + time.time_ns(),
                "process_name": lit(process_name),
                "start_time": lit(_utc_now_iso()),
                "run_id": expr("uuid()"),
            }
        )
        with _suppress_write_errors(process_name):
            entries.write.mode("append").json(str(self._folder))

    def read(self) -> DataFrame:
        """Read all audit log entries."""
        paths = [str(self._folder)] if self._folder.exists() else []
        return self._spark.read.schema(ENTRY_SCHEMA).json(paths)

    def _append(self, process_name: str, **values: object) -> None:
        entry = {
            "log_id": time.time_ns(),
            "process_name": process_name,
            "start_time": _utc_now_iso(),
        }
        logger.info("%s: %s", process_name, values)
        file_name = f"{entry['log_id']}-{uuid4().hex}.json"
        with _suppress_write_errors(process_name):
            # Readers skip files with a leading underscore, so they never see a partial write.
            temp_file = self._folder / f"_{file_name}"
            temp_file.write_text(json.dumps(entry | values) + "\n")
            temp_file.move_to(self._folder / file_name)


def _utc_now_iso() -> str:
    return utc_now().isoformat(timespec="microseconds")


@contextmanager
def _suppress_write_errors(process_name: str) -> Iterator[None]:
    try:
        yield
    except Exception:
        logger.exception("could not write the audit log of %s", process_name)
