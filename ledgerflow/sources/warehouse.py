"""A warehouse of plain Parquet tables with crash-safe writes.

Spark's built-in overwrite modes either delete a table before the new rows are written, or keep
stale partitions that receive no new rows. To avoid this, every write is staged, validated and then
published by renaming:

    <root>/<table>/             the live table, readable by any Parquet reader
    <root>/<table>/_changes/    small change sets, visible only to this module until compacted
    <root>/_staging/            writes in progress
    <root>/_publishing/         committed writes waiting to be moved into a table
    <root>/_retired/<table>/    replaced files, kept for rollback until they expire

A write is committed once it reaches ``_publishing``: if the job stops there, the next job that
opens the table completes it. Concurrent writers to the same table are not supported.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date, timedelta
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    create_map,
    expr,
    input_file_name,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from ledgerflow.functions.constraints import DUPLICATE_KEY, ROW_RULES, breaks
from ledgerflow.operators.joins import union_all
from ledgerflow.operators.keys import count_key_conflicts
from ledgerflow.periods import Period
from ledgerflow.schemas import Field, Table
from ledgerflow.sources.audit import AuditLog, utc_now
from ledgerflow.sources.locations import RUN_ID, Location, WorkFolder
from ledgerflow.sources.scratch import NO_SUCCESS_MARKER

RETENTION = timedelta(hours=1)

# Number of pending change sets that triggers compaction into the base table.
MAX_CHANGE_SETS = 64

_CHANGES, _RECEIPT = "_changes", "_receipt"
_TIMESTAMP_FORMAT = "%Y%m%d_%H%M%S_%f"
_WRITE_OPTIONS = {
    "mapreduce.output.basename": f"part-{RUN_ID}",
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    **NO_SUCCESS_MARKER,
}


class ConstraintError(ValueError):
    """Raised when an entire write is rejected. ``violations`` counts the failing rows per rule."""

    def __init__(
        self, table: Table, input_row_count: int, violations: dict[str, int]
    ) -> None:
        summary = ", ".join(
            f"{rule} in {count}" for rule, count in violations.items() if count
        )
        super().__init__(f"{table.name} refused {input_row_count} rows: {summary}")
        self.rows_offered = input_row_count
        self.violations = violations


class Warehouse:
    """The tables under one root folder, and the audit log of the jobs that write them.

    Replaced files are kept for the ``retention`` period; see :meth:`StoredTable.expire`.
    """

    def __init__(
        self, spark: SparkSession, root: str, retention: timedelta = RETENTION
    ) -> None:
        self.spark = spark
        self.root = Location.of(spark, root)
        self.retention = retention
        self.audit = AuditLog(spark, self.root / "audit_log")

    def table(self, definition: Table) -> StoredTable:
        """Open a table, first completing any interrupted publish."""
        table = StoredTable(self.spark, self.root, definition)
        table.finish_publishing()
        return table

    def read(self, definition: Table, period: Period | None = None) -> DataFrame:
        """Read a table, or a period of a daily table. A table that does not exist reads as empty."""
        return self.table(definition).read(period.days() if period else None)

    def create_table(self, name: str, df: DataFrame) -> StoredTable:
        """Create a new table from a DataFrame's schema and rows."""
        table = self.table(Table(name, tuple(Field(*column) for column in df.dtypes)))
        if table.exists():
            raise FileExistsError(f"the table {name} exists")
        table.replace(df)
        return table

    def expire(self) -> None:
        """Apply the retention policy to the replaced files of all tables."""
        for name in (self.root / "_retired").names():
            _expire_retired_files(self.root / f"_retired/{name}", self.retention)


class StoredTable:
    """A table stored in a warehouse.

    Rows are cast to the table's schema on write, and constraint violations raise
    :class:`ConstraintError`. Row-level rules are checked during the write. Checking uniqueness takes
    an extra pass over the key columns; pass ``keys_are_unique`` to skip it if the plan guarantees it.
    """

    def __init__(self, spark: SparkSession, root: Location, definition: Table) -> None:
        self.definition = definition
        self._spark = spark
        self._root = root
        self._live = root / definition.name
        self._incoming_table = root / f"_publishing/{definition.name}.table"
        self._incoming_parts = root / f"_publishing/{definition.name}.parts"
        self._incoming_files = root / f"_publishing/{definition.name}.files"

    def exists(self) -> bool:
        """Return whether the table has been written."""
        return self._live.exists()

    def read(self, partitions: Collection[object] | None = None) -> DataFrame:
        """Read the table. Pass ``partitions`` to read only those and avoid listing the others.

        The result references the current files, so consume it before they are replaced.
        """
        base_df = self._scan(self._live, partitions)
        if not self._change_sets() or (partitions is not None and not partitions):
            return base_df
        changes_df = self._changes()
        key = list(self.definition.key or self.definition.changed_by)
        if partitions:
            changes_df = changes_df.filter(
                col(self.definition.partition_by).isin(list(partitions))
            )
        unchanged_df = base_df.join(changes_df, key, "left_anti")
        return unchanged_df.select(base_df.columns).union(
            _get_latest_changes(changes_df, key).select(base_df.columns)
        )

    def read_keys(
        self, keys_df: DataFrame, partitions: Collection[object] | None = None
    ) -> DataFrame:
        """Read the current rows for the given distinct keys, scanning the table and keys once."""
        key = keys_df.columns
        columns = self.definition.columns
        if not self._change_sets():
            return self.read(partitions).join(keys_df, key).select(*columns)
        base_df = self._scan(self._live, partitions)
        changes_df = self._changes()
        if partitions is not None:
            changes_df = changes_df.filter(
                col(self.definition.partition_by).isin(list(partitions))
            )
        versions_df = base_df.selectExpr(
            "*", "true AS is_row", "-1 AS change_no"
        ).unionByName(changes_df)
        # A semi join would be pushed down to both sides of the union and scan the keys twice.
        return _get_latest_changes(versions_df.join(keys_df, key), key).select(*columns)

    def days(self) -> set[date]:
        """Return the partition dates of a date-partitioned table, including empty partitions."""
        return set(map(date.fromisoformat, self._partitions_in(self._live)))

    def require_days(self, days: Iterable[date]) -> None:
        """Raise if any day's partition is missing, since it would silently read as empty."""
        if missing := sorted(set(days) - self.days()):
            raise ValueError(
                f"{self.definition.name} is not filled for {len(missing)} days from {missing[0]}"
            )

    def receipt(self) -> str:
        """Return the latest published receipt (idempotency key), or an empty string if none."""
        return "".join((self._live / _RECEIPT).names())

    def has_receipt(self, receipt: str) -> bool:
        """Return whether ``receipt`` matches the latest published receipt."""
        return self.receipt() == receipt

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[object] | None = None,
        keys_are_unique: bool = False,
    ) -> int:
        """Overwrite the whole table or selected partitions, and return the number of rows written."""
        return self.stage(df, partitions, keys_are_unique).publish()

    def clear(self) -> int:
        """Truncate the table."""
        return self.replace(self.read(partitions=()))

    def append(
        self, df: DataFrame, receipt: str | None = None, keys_are_unique: bool = False
    ) -> int:
        """Append all rows or none, creating the table if needed. Existing files are not rewritten."""
        with self._staging() as folder:
            df = self._gathered(df)
            row_count = self._write_checked(
                df, folder, keys_are_unique, beside_stored=True
            )
        if row_count or receipt or not self.exists():
            return StagedWrite(self, folder, self._incoming_files, row_count).publish(
                receipt
            )
        folder.discard()
        return 0

    def stage(
        self,
        df: DataFrame,
        partitions: Collection[object] | None = None,
        keys_are_unique: bool = False,
        gather: bool = True,
    ) -> StagedWrite:
        """Write rows to a staging folder, leaving the live table unchanged until they are published.

        Without ``partitions``, publishing overwrites the whole table. Otherwise it overwrites the
        partitions present in the data and clears any listed partitions that receive no rows.

        Rows are rebalanced by the partition column. Set ``gather=False`` to skip this shuffle if tasks
        are already sized for writing; each task then writes a file to every partition it has rows for.
        """
        if gather and (partitions is None or len(partitions) > 1):
            df = self._gathered(df)
        with self._staging() as folder:
            row_count = self._write_checked(df, folder, keys_are_unique)
        if partitions is None:
            return StagedWrite(self, folder, self._incoming_table, row_count)
        return StagedWrite(self, folder, self._incoming_parts, row_count).covering(
            partitions
        )

    def stage_changes(
        self, keys_df: DataFrame | None, upserts_df: DataFrame
    ) -> StagedWrite:
        """Stage a change set in which ``upserts_df`` replaces all stored rows with matching keys.

        Keys in ``keys_df`` with no new row are deleted. Only the changes are written, regardless of
        table size.
        """
        with self._staging() as folder:
            change_set = folder / f"{_CHANGES}/change_no={len(self._change_sets())}"
            observed_df, observation = self._counted(upserts_df)
            flagged_df = observed_df.selectExpr("*", "true AS is_row")
            self._write(
                flagged_df if keys_df is None else union_all([flagged_df, keys_df]),
                change_set,
            )
            key_conflicts = 0
            if self.definition.key:
                written_df = self._changes(folder).filter("is_row")
                key_conflicts = count_key_conflicts(
                    written_df, None, self.definition.key
                )
            row_count = self._verdict(observation.get, key_conflicts)
        return StagedWrite(self, folder, self._incoming_files, row_count)

    def fold_changes(self) -> None:
        """Compact pending changes into their partitions, making them visible to any Parquet reader."""
        if not self._change_sets():
            return
        partition_col = self.definition.partition_by
        partitions = None
        if partition_col:
            partitions = [
                value
                for (value,) in self._changes()
                .select(partition_col)
                .distinct()
                .collect()
            ]
        staged = self.stage(self.read(partitions), partitions, keys_are_unique=True)
        (staged.folder / _CHANGES).make_folder()
        staged.publish(self.receipt())

    def file_counts(self) -> DataFrame:
        """Return ``row_count`` and the number of data ``files`` per ``part`` (null if unpartitioned)."""
        df = self._scan(self._live, None).withColumn("file", input_file_name())
        partition_expr = expr(
            f"{self.definition.partition_by or 'string(NULL)'} AS part"
        )
        per_file_df = df.groupBy(partition_expr, "file").count()
        return per_file_df.groupBy("part").agg(
            expr("sum(count) AS row_count"), expr("count(*) AS files")
        )

    def merge_files(self, rows_per_file: int) -> int:
        """Compact partitions with too many small files, and return the number of rows rewritten."""
        self.fold_changes()
        counts_df = self.file_counts().withColumn(
            "needed", ceil(col("row_count") / rows_per_file)
        )
        target_counts = dict(
            counts_df.filter("files > needed").select("part", "needed").collect()
        )
        if not target_counts:
            return 0
        if partition_col := self.definition.partition_by:
            file_count_map = create_map(
                *(lit(item) for pair in target_counts.items() for item in pair)
            )
            row_hash = xxhash64(spark_partition_id(), *self.definition.columns)
            salt = pmod(row_hash, file_count_map[col(partition_col)])
            df = self.read(target_counts).repartition(partition_col, salt)
            destination = self._incoming_parts
        else:
            df = self.read().repartition(target_counts[None])
            destination = self._incoming_table
        with self._staging() as folder:
            row_count = self._write_checked(df, folder, keys_are_unique=True)
        return StagedWrite(self, folder, destination, row_count).publish(self.receipt())

    def expire(self, retention: timedelta) -> list[Location]:
        """Delete files written by this process that were replaced at least ``retention`` ago.

        Files from other runs are never deleted. Returns the expired folders that still contain any.
        """
        return _expire_retired_files(
            self._root / f"_retired/{self.definition.name}", retention
        )

    def take_over(self, replacement: StoredTable) -> None:
        """Replace this table by renaming another table with the same layout. No data is copied."""
        replacement._live.move_to(self._incoming_table)
        self.finish_publishing()

    def finish_publishing(self) -> None:
        """Move a committed write into the live table. Safe to retry after a failure at any point."""
        if self._incoming_table.exists():
            if self._live.exists():
                self._live.move_to(self._new_retired_folder())
            self._incoming_table.move_to(self._live)
        for incoming in (self._incoming_parts, self._incoming_files):
            if incoming.exists():
                self._move_in(incoming)

    def _move_in(self, incoming: Location) -> None:
        if not self._live.exists():
            incoming.move_to(self._live)
            return
        retired = self._new_retired_folder()
        existing_names = set(self._live.names())
        for name in incoming.names():
            source = incoming / name
            target = self._live / name
            if (
                name in existing_names
                and incoming is self._incoming_files
                and name != _RECEIPT
            ):
                for new_name in set(source.names()) - set(target.names()):
                    (source / new_name).move_to(target / new_name)
                continue
            if name in existing_names:
                target.move_to(retired / name)
            source.move_to(target)
        incoming.move_to(retired / "_published")

    def _new_retired_folder(self) -> Location:
        name = f"{utc_now():{_TIMESTAMP_FORMAT}}-{RUN_ID}-{uuid4().hex[:8]}"
        return self._root / f"_retired/{self.definition.name}/{name}"

    def _partition_name(self, value: object) -> str:
        return f"{self.definition.partition_by}={value}"

    def _partitions_in(self, folder: Location) -> list[str]:
        prefix = self._partition_name("")
        return [
            name.removeprefix(prefix)
            for name in folder.names()
            if name.startswith(prefix)
        ]

    def _change_sets(self) -> list[str]:
        return (self._live / _CHANGES).names()

    def _changes(self, folder: Location | None = None) -> DataFrame:
        """Read the upserts (``is_row``) and tombstones from ``folder``, or from the live table."""
        base_path = (folder or self._live) / _CHANGES
        reader = self._spark.read.schema(
            f"{self.definition.ddl}, is_row boolean, change_no int"
        )
        paths = (f"{base_path}/{name}" for name in base_path.names())
        return reader.option("basePath", str(base_path)).parquet(*paths)

    @contextmanager
    def _staging(self) -> Iterator[WorkFolder]:
        folder = (self._root / "_staging").new_work_folder(self.definition.name)
        try:
            yield folder
        except Exception:
            folder.discard()
            raise

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition column to avoid small files. Large partitions are split."""
        partition_col = self.definition.partition_by
        return df.hint("rebalance", partition_col) if partition_col else df

    def _counted(self, df: DataFrame) -> tuple[DataFrame, Observation]:
        """Cast to the table schema, and observe the row count and rule violations during the write."""
        fields = self.definition.fields
        observation = Observation()
        df = df.selectExpr(*(f"CAST({f.name} AS {f.type}) AS {f.name}" for f in fields))
        violation_counts = (
            count_if(breaks(fields, rule)).alias(rule) for rule in ROW_RULES
        )
        return (
            df.observe(observation, expr("count(*) AS row_count"), *violation_counts),
            observation,
        )

    def _write_checked(
        self,
        df: DataFrame,
        folder: Location,
        keys_are_unique: bool,
        beside_stored: bool = False,
    ) -> int:
        partition_col = self.definition.partition_by
        key = self.definition.key
        df, observation = self._counted(df)
        self._write(df, folder, *filter(None, [partition_col]))
        metrics, key_conflicts = observation.get, 0
        if key and metrics["row_count"] and not keys_are_unique:
            partitions_to_check = (
                self._partitions_in(folder) if partition_col in key else None
            )
            existing_df = self.read(partitions_to_check) if beside_stored else None
            key_conflicts = count_key_conflicts(
                self._scan(folder, None), existing_df, key
            )
        return self._verdict(metrics, key_conflicts)

    def _verdict(self, metrics: dict[str, int], key_conflicts: int) -> int:
        violations = {rule: metrics[rule] for rule in ROW_RULES} | {
            DUPLICATE_KEY: key_conflicts
        }
        if any(violations.values()):
            raise ConstraintError(self.definition, metrics["row_count"], violations)
        return metrics["row_count"]

    @staticmethod
    def _write(df: DataFrame, folder: Location, *partition_cols: str) -> None:
        df.write.mode("append").options(**_WRITE_OPTIONS).partitionBy(
            *partition_cols
        ).parquet(str(folder))

    def _scan(self, folder: Location, partitions: Iterable[object] | None) -> DataFrame:
        base_path = str(folder)
        if partitions is None:
            paths = [base_path] if folder.exists() else []
        else:
            partition_names = {self._partition_name(value) for value in partitions}
            paths = [
                f"{base_path}/{name}"
                for name in folder.names()
                if name in partition_names
            ]
        if not paths:
            null_exprs = (
                f"CAST(NULL AS {f.type}) AS {f.name}" for f in self.definition.fields
            )
            return self._spark.range(0).selectExpr(*null_exprs)
        reader = self._spark.read.schema(self.definition.ddl).option(
            "basePath", base_path
        )
        return reader.parquet(*paths).selectExpr(*self.definition.columns)


@dataclass(frozen=True)
class StagedWrite:
    """A fully staged write that can be inspected, then published or abandoned."""

    table: StoredTable
    folder: WorkFolder
    destination: Location
    row_count: int

    def read(self) -> DataFrame:
        """Read the staged rows. The result is only valid until they are published."""
        return self.table._scan(self.folder, None)

    def changed_rows(self) -> DataFrame:
        """Read the upserts in a staged change set. The result is only valid until it is published."""
        upserts_df = self.table._changes(self.folder).filter("is_row")
        return upserts_df.select(*self.table.definition.columns)

    def preview(self, partitions: Iterable[object]) -> DataFrame:
        """Return the given table partitions as they will appear after this write is published."""
        requested = set(map(str, partitions))
        staged = set(self.table._partitions_in(self.folder))
        return self.table._scan(self.folder, requested).union(
            self.table.read(requested - staged)
        )

    def covering(self, partitions: Iterable[object]) -> StagedWrite:
        """Mark the given partitions as written, even if they are empty."""
        partition_names = {self.table._partition_name(value) for value in partitions}
        for name in partition_names - set(self.folder.names()):
            (self.folder / f"{name}/_{RUN_ID}").write_text("")
        return self

    def publish(self, receipt: str | None = None) -> int:
        """Commit the staged rows to the live table and return the row count.

        ``receipt`` is an idempotency key committed together with the rows, so that redelivery of
        the same input can be detected with :meth:`StoredTable.has_receipt`.
        """
        table = self.table
        if (
            self.destination is not table._incoming_table
            and not (self.folder / _CHANGES).exists()
        ):
            # Pending changes are older than these rows, and must not be applied on top of them.
            table.fold_changes()
        if receipt:
            (self.folder / f"{_RECEIPT}/{receipt}/{RUN_ID}").write_text("")
        self.folder.move_to(self.destination)
        table.finish_publishing()
        if len(table._change_sets()) >= MAX_CHANGE_SETS:
            table.fold_changes()
        return self.row_count


def _get_latest_changes(changes_df: DataFrame, key: list[str]) -> DataFrame:
    is_latest = col("change_no") == F.max("change_no").over(Window.partitionBy(key))
    return changes_df.withColumn("is_latest", is_latest).filter("is_latest AND is_row")


def _expire_retired_files(retired: Location, retention: timedelta) -> list[Location]:
    cutoff = f"{utc_now() - retention:{_TIMESTAMP_FORMAT}}"
    expired = (
        retired / name for name in retired.names() if name.partition("-")[0] <= cutoff
    )
    return [
        folder
        for folder in expired
        if not (RUN_ID in folder.name and folder.discard_own_files())
    ]
