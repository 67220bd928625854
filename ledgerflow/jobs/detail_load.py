"""Jobs that load delivered extracts into the detail layer."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial
from itertools import takewhile

from ledgerflow.operators.keys import upsert
from ledgerflow.plans.extracts import (
    FEEDS,
    RELOAD,
    ValidatedFeed,
    Delivery,
    Feed,
    validate_feed,
    rejected,
    build_table_rows,
)
from ledgerflow.schemas import EXTRACT_LINES, FAILED, QUARANTINE, SUCCESS, Table
from ledgerflow.session import in_background, run_concurrently
from ledgerflow.sources.audit import Run, utc_now
from ledgerflow.sources.deliveries import DeliveryError, Inbox, read_extract_file
from ledgerflow.sources.layers import TableSource
from ledgerflow.sources.scratch import scratch_scope
from ledgerflow.sources.warehouse import StagedWrite, StoredTable, Warehouse

SKIPPED = "SKIPPED"


@dataclass(frozen=True)
class TableLoadResult:
    """The result of loading one table. Counts are input data lines, including superseded ones."""

    feed: Feed
    status: str
    rows_accepted: int = 0
    rows_rejected: int = 0

    def __str__(self) -> str:
        counts = f"{self.rows_accepted} lines accepted, {self.rows_rejected} rejected"
        return f"{self.feed.name}: {counts}"


class MissingFeedError(FileNotFoundError):
    """Raised when a delivery contains no file for a feed."""


class LoadAbortedError(RuntimeError):
    """Raised when a table fails to load. ``tables`` lists the loaded, failed and skipped tables."""

    def __init__(self, results: list[TableLoadResult], cause: Exception) -> None:
        failed = next(result for result in results if result.status == FAILED)
        super().__init__(f"the load stopped at {failed.feed.name}: {cause}")
        self.tables = results
        self.is_missing_feed = isinstance(cause, MissingFeedError)


@dataclass(frozen=True)
class StagedFeed:
    """A validated feed whose table rows and rejected lines are staged but not yet published."""

    feed: Feed
    line_count: int
    rows: StagedWrite
    rejects: StagedWrite

    def publish(self, run: Run) -> TableLoadResult:
        """Publish the staged writes and record the line counts on the audit run."""
        rows_rejected = self.rejects.publish()
        self.rows.publish()
        run.rows, run.note = (
            self.line_count - rows_rejected,
            f"{rows_rejected} lines rejected",
        )
        return TableLoadResult(self.feed, SUCCESS, run.rows, rows_rejected)


def load_detail_layer(
    warehouse: Warehouse, input_folder: str, feeds: Sequence[Feed] = FEEDS
) -> list[TableLoadResult]:
    """Load the extracts in a folder into the warehouse; see :func:`load_delivery`."""
    with warehouse.audit.run("load_detail_layer", input_folder) as run, scratch_scope():
        results = load_delivery(
            warehouse, open_delivery(warehouse, input_folder, feeds), feeds
        )
        run.rows = sum(result.rows_accepted for result in results)
    return results


def open_delivery(
    warehouse: Warehouse, input_folder: str, feeds: Sequence[Feed]
) -> Delivery:
    """Read the extracts for the given feeds from a folder, logging all other files as skipped."""
    inbox = Inbox.at(warehouse.spark, input_folder, EXTRACT_LINES)
    inbox = inbox.for_feeds([feed.name for feed in feeds])
    warehouse.audit.record_skipped(inbox.skipped)
    return Delivery(inbox.lines())


def load_file(warehouse: Warehouse, path: str, table_name: str) -> TableLoadResult:
    """Load a single file with any name into a detail table, using that table's load rules.

    Raises without modifying the table if the file is missing, is not UTF-8 or lacks a required
    header.
    """
    with warehouse.audit.run(f"load_{table_name}", path) as run, scratch_scope():
        feed = {feed.name: feed for feed in FEEDS}[table_name]
        delivery = Delivery(read_extract_file(warehouse.spark, path, feed.name))
        header_names = [
            name for header in delivery.headers.take(1) for name in header.names or ()
        ]
        if missing := [
            name for name in feed.required_headers if name not in header_names
        ]:
            raise DeliveryError(f"{path} lacks the headers {', '.join(missing)}")
        table = warehouse.table(feed.stored_table)
        return stage_feed(delivery, feed, table, warehouse.table(QUARANTINE)).publish(
            run
        )


def load_delivery(
    warehouse: Warehouse, delivery: Delivery, feeds: Sequence[Feed] = FEEDS
) -> list[TableLoadResult]:
    """Upsert or fully reload each feed's table, and overwrite the feed's quarantined lines.

    Feeds are staged concurrently but published in order. The first failed or missing feed raises
    :class:`LoadAbortedError`, leaving its table and all later tables unchanged. The load is
    idempotent, so an aborted load can be resumed by rerunning it.
    """
    quarantine = warehouse.table(QUARANTINE)
    # Feeds after a missing one would never be published, so skip staging them.
    attempted_feeds = feeds[: len(list(takewhile(delivery.has, feeds))) + 1]
    steps = [
        partial(
            stage_feed, delivery, feed, warehouse.table(feed.stored_table), quarantine
        )
        for feed in attempted_feeds
    ]
    results: list[TableLoadResult] = []
    with ExitStack() as stack:
        # Each table's audit run starts before staging and ends when the table is published.
        run_stacks = [stack.enter_context(ExitStack()) for _ in attempted_feeds]
        runs = [
            run_stack.enter_context(warehouse.audit.run(f"load_{feed.name}"))
            for feed, run_stack in zip(attempted_feeds, run_stacks, strict=True)
        ]
        futures = stack.enter_context(in_background(warehouse.spark, steps))
        for feed, future, run, run_stack in zip(
            attempted_feeds, futures, runs, run_stacks, strict=True
        ):
            try:
                with run_stack:
                    results.append(future.result().publish(run))
            except Exception as error:
                results.append(TableLoadResult(feed, FAILED))
                results += [
                    TableLoadResult(skipped_feed, SKIPPED)
                    for skipped_feed in feeds[len(results) :]
                ]
                raise LoadAbortedError(results, error) from error
    return results


def stage_feed(
    delivery: Delivery, feed: Feed, table: StoredTable, quarantine: StoredTable
) -> StagedFeed:
    """Validate a feed once, then stage the writes to its table and to the quarantine."""
    if not delivery.has(feed):
        raise MissingFeedError(f"no file of the feed {feed.name} was delivered")
    validated = validate_feed(delivery, feed)
    if undecodable := validated.undecodable_files:
        raise DeliveryError(
            f"the {feed.name} files numbered {undecodable} are not UTF-8"
        )
    rejected_df = rejected(validated.lines).hint("rebalance")
    staged_rows, staged_rejects = run_concurrently(
        rejected_df.sparkSession,
        [
            lambda: _stage_rows(validated, feed, table),
            lambda: quarantine.stage(rejected_df, [feed.name], keys_are_unique=True),
        ],
    )
    return StagedFeed(feed, validated.line_count, staged_rows, staged_rejects)


def copy_tables(
    warehouse: Warehouse,
    source: TableSource,
    tables: Iterable[Table],
    keys_are_unique: bool = False,
) -> list[int]:
    """Initialize a warehouse by copying existing tables, and return each table's row count."""

    def copy_table(table: Table) -> int:
        return warehouse.table(table).replace(source.read(table), None, keys_are_unique)

    return run_concurrently(
        warehouse.spark, (partial(copy_table, table) for table in tables)
    )


def _stage_rows(
    validated: ValidatedFeed, feed: Feed, table: StoredTable
) -> StagedWrite:
    incoming_df = build_table_rows(validated.lines, feed, utc_now())
    if feed.write_mode == RELOAD:
        return table.stage(incoming_df, keys_are_unique=True)
    # For a partitioned table, read and rewrite only the delivered date partitions.
    days = validated.accepted_days
    return table.stage(
        upsert(table.read(days), incoming_df, feed.table.key),
        days,
        keys_are_unique=True,
    )
