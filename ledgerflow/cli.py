"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from ledgerflow import schemas
from ledgerflow.jobs import (
    daily_marts,
    detail_load,
    encoding_check,
    loan_mart,
    maintenance,
    month_end,
    report,
    report_transfer,
    restatements,
)
from ledgerflow.periods import ONE_DAY, Period
from ledgerflow.plans import job_runs
from ledgerflow.plans.extracts import FEEDS
from ledgerflow.queries.catalog import discover_queries
from ledgerflow.session import build_session
from ledgerflow.sources.layers import DetailLayer, LoanSources, SourceFolder
from ledgerflow.sources.warehouse import RETENTION, Warehouse
from ledgerflow.streaming import balance_files, loan_holidays, postings, run_alerts
from ledgerflow.streaming.batches import read_parquet_stream

Handler = Callable[[Warehouse, Namespace], object]

STREAM_NAMES = (
    "turnover",
    "balances",
    "arrivals",
    "balance-files",
    "run-alerts",
    "loan-mart",
)

PREVIEW_ROWS = 50

_FEED_NAMES = [feed.name for feed in FEEDS]
_TABLES = {
    table.name: table
    for table in (
        *schemas.DETAIL_TABLES,
        *schemas.LOAN_TABLES,
        *(
            schemas.TURNOVER_MART,
            schemas.BALANCE_MART,
            schemas.LOAN_MART,
            schemas.LOAD_LOG,
        ),
        *(
            schemas.REPORT,
            schemas.REPORT_COPY,
            schemas.QUARANTINE,
            balance_files.STREAM_QUARANTINE,
        ),
        *(postings.CURRENT_BALANCES, loan_holidays.ARRIVED_HOLIDAYS, run_alerts.ALERTS),
    )
}

_ARGUMENTS = {
    "file": {"help": "one ';'-separated file of any name"},
    "feed": {"choices": _FEED_NAMES},
    "table": {"choices": sorted(_TABLES), "metavar": "table"},
    "--feed": {
        "choices": _FEED_NAMES,
        "action": "append",
        "help": "load only this; repeatable",
    },
    "--retention": {
        "type": lambda hours: timedelta(hours=float(hours)),
        "default": RETENTION,
        "help": "hours for which replaced files are kept",
    },
    "source": {"help": "a folder of <table>.parquet files"},
    "input": {"help": "the folder with the delivered files"},
    "day": {"type": date.fromisoformat, "help": "a date such as 2018-01-31"},
    "first": {"type": date.fromisoformat, "help": "the first day"},
    "last": {
        "type": date.fromisoformat,
        "nargs": "?",
        "help": "the last day, if not the first",
    },
    "job": {"choices": STREAM_NAMES},
    "--since": {
        "type": datetime.fromisoformat,
        "required": True,
        "help": "time of the last fill",
    },
    "--as-of": {"type": date.fromisoformat, "help": "by default today"},
    "--opening": {
        "type": date.fromisoformat,
        "help": "the day of the opening source balances",
    },
    "--output": {
        "help": "the folder for exports, or a new one for all rows of a result"
    },
    "--resume": {
        "action": "store_true",
        "help": "keep the days that are already finished",
    },
    "--once": {
        "action": "store_true",
        "help": "stop when the waiting files are processed",
    },
}

_COMMANDS: dict[str, tuple[Handler, Sequence[str]]] = {}
_FAILURE_CONDITIONS: dict[str, str | None] = {}
_IS_FAILED = f"status = '{schemas.FAILED}'"


def _register_command(
    name: str, *arguments: str, fails_if: str | None = None
) -> Callable[[Handler], Handler]:
    """Register a subcommand that takes the warehouse root followed by the given arguments.

    The command exits with an error if any result row matches the SQL predicate ``fails_if``.
    """

    def decorator(handler: Handler) -> Handler:
        _COMMANDS[name], _FAILURE_CONDITIONS[name] = (handler, arguments), fails_if
        return handler

    return decorator


@_register_command("init", "source")
def _init_warehouse(warehouse: Warehouse, args: Namespace) -> str:
    """Initialize a warehouse from the detail and loan tables found in a folder."""
    source = SourceFolder(warehouse.spark, args.source)
    tables = (*schemas.DETAIL_TABLES, *schemas.LOAN_TABLES)
    return f"{sum(detail_load.copy_tables(warehouse, source, filter(source.has, tables)))} rows"


@_register_command("check-files", "input", "--output", fails_if=_IS_FAILED)
def _check_files(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Check that every delivered file is UTF-8."""
    return encoding_check.check_encodings(warehouse, args.input).orderBy(
        "status", "file_name"
    )


@_register_command("load", "input", "--feed")
def _load_feeds(warehouse: Warehouse, args: Namespace) -> str:
    """Load all six CSV feeds, or a subset, into the detail layer."""
    feeds = [feed for feed in FEEDS if feed.name in (args.feed or _FEED_NAMES)]
    return "\n".join(
        map(str, detail_load.load_detail_layer(warehouse, args.input, feeds))
    )


@_register_command("load-file", "file", "feed")
def _load_file(warehouse: Warehouse, args: Namespace) -> str:
    """Load a single file into a detail table."""
    return str(detail_load.load_file(warehouse, args.file, args.feed))


@_register_command("seed", "day")
def _seed_balances(warehouse: Warehouse, args: Namespace) -> str:
    """Seed the balance mart with the source balances for a date."""
    detail = DetailLayer.read(warehouse, Period.day(args.day))
    return f"{daily_marts.seed_balances(warehouse, detail, args.day)} rows"


@_register_command("turnover", "first", "last")
def _build_turnover(warehouse: Warehouse, args: Namespace) -> str:
    """Build the turnover mart for a day or a period."""
    detail, period = _read_detail_for_period(warehouse, args)
    return f"{daily_marts.fill_turnover(warehouse, detail, period)} rows"


@_register_command("balances", "first", "last")
def _balances(warehouse: Warehouse, args: Namespace) -> str:
    """Roll the balance mart forward through a day or a period."""
    detail, period = _read_detail_for_period(warehouse, args)
    return f"{daily_marts.fill_balances(warehouse, detail, period)} rows"


@_register_command("backfill", "first", "last", "--resume")
def _backfill(warehouse: Warehouse, args: Namespace) -> str:
    """Backfill both daily marts for a period, seeding opening balances if none precede it."""
    detail, period = _read_detail_for_period(warehouse, args)
    if args.resume:
        return f"filled {daily_marts.resume_backfill(warehouse, detail, period) or 'nothing'}"
    return f"{daily_marts.backfill(warehouse, detail, period)} balance rows"


@_register_command("restate", "first", "last", "--since", "--output")
def _restate(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Restate a previously built period to include late-arriving postings."""
    detail, period = _read_detail_for_period(warehouse, args)
    return restatements.restate_late_postings(warehouse, detail, period, args.since)


@_register_command("correct-rates", "input", "--output")
def _correct_rates(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Load corrected exchange rates and restate the affected days in the marts and reports."""
    detail = DetailLayer.read(warehouse, Period.day(date.today()))
    return restatements.correct_rates(warehouse, detail, args.input)


@_register_command("report", "day")
def _build_report(warehouse: Warehouse, args: Namespace) -> str:
    """Build the trial balance for the month before the given date."""
    detail = DetailLayer.read(warehouse, Period.month_before(args.day))
    return f"{report.fill_report(warehouse, detail, args.day)} rows"


@_register_command("export", "--output")
def _export(warehouse: Warehouse, args: Namespace) -> str:
    """Export the stored trial balances to CSV."""
    return report_transfer.export_report(warehouse, args.output)


@_register_command("import", "input", "--output", fails_if=_IS_FAILED)
def _import_reports(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Import report files into the report copy table, atomically per file."""
    return report_transfer.import_reports(warehouse, args.input).orderBy(
        "status", "file_id"
    )


@_register_command("import-export", "input")
def _import_export(warehouse: Warehouse, args: Namespace) -> str:
    """Atomically import all months of an export into the report copy table."""
    return f"{report_transfer.import_export(warehouse, args.input)} rows"


@_register_command("close", "input", "day", "--output")
def _close_month(warehouse: Warehouse, args: Namespace) -> str:
    """Close the month containing the given date: load, build the marts, report and export."""
    return month_end.close_month(warehouse, args.input, args.day, args.output)


@_register_command("loan-refresh", "--as-of")
def _refresh_loan_mart(warehouse: Warehouse, args: Namespace) -> str:
    """Refresh the loan-holiday mart."""
    return f"{loan_mart.refresh_loan_mart(warehouse, LoanSources.read(warehouse), args.as_of)} rows"


@_register_command("loan-candidate", "--as-of")
def _build_loan_candidate(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Build a candidate loan-holiday mart and compare its size with the live mart."""
    loan_mart.build_candidate(warehouse, LoanSources.read(warehouse), args.as_of)
    return loan_mart.compare_sizes(warehouse)


@_register_command("loan-swap")
def _swap_loan_mart(warehouse: Warehouse, _: Namespace) -> str:
    """Promote the candidate loan-holiday mart to live."""
    loan_mart.promote_candidate(warehouse)
    return "swapped"


@_register_command("loan-check", "--as-of", "--output", fails_if="stale")
def _check_loan_mart(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Compare the stored loan-holiday mart with its sources, and fail if it is stale."""
    return loan_mart.check_loan_mart(warehouse, LoanSources.read(warehouse), args.as_of)


@_register_command("maintain", "table", "--retention")
def _maintain(warehouse: Warehouse, args: Namespace) -> str:
    """Compact a table's change sets and small files, and list replaced files past retention."""
    result = maintenance.maintain_table(warehouse, _TABLES[args.table], args.retention)
    expired = (f"expired: {folder}" for folder in result.left_to_delete)
    return "\n".join([f"{result.rows_rewritten} rows rewritten", *expired])


@_register_command("runs", "--output")
def _show_runs(warehouse: Warehouse, _: Namespace) -> DataFrame:
    """Show the latest runs in the warehouse's audit log."""
    return job_runs.runs(warehouse.audit.read()).orderBy("log_id", ascending=False)


@_register_command(
    "stream", "job", "input", "--as-of", "--opening", "--once", "--retention"
)
def _run_stream(warehouse: Warehouse, args: Namespace) -> str:
    """Run a streaming job that updates a table as files land in a folder."""
    trigger = {"availableNow": True} if args.once else {"processingTime": "1 minute"}
    _build_stream_writer(warehouse, args).trigger(**trigger).start().awaitTermination()
    return "stopped"


def _build_stream_writer(warehouse: Warehouse, args: Namespace) -> DataStreamWriter:
    spark = warehouse.spark
    as_of = args.as_of or date.today()
    if args.job == "balance-files":
        file_stream = balance_files.read_extract_stream(spark, args.input)
        return balance_files.keep_source_balances_current(warehouse, file_stream)
    if args.job == "run-alerts":
        log_stream = read_parquet_stream(spark, args.input, schemas.ETL_LOGS)
        return run_alerts.RunAlertMonitor(warehouse).watch(log_stream)
    if args.job == "loan-mart":
        holiday_stream = read_parquet_stream(spark, args.input, schemas.HOLIDAYS)
        return loan_holidays.keep_loan_mart_current(
            warehouse, warehouse, as_of, holiday_stream
        )

    posting_stream = read_parquet_stream(spark, args.input, schemas.POSTINGS)
    if args.job == "arrivals":
        return postings.track_arrivals(warehouse, posting_stream)
    if args.job == "turnover":
        return postings.keep_turnover_current(warehouse, warehouse, posting_stream)
    if not (args.opening and args.as_of):
        raise SystemExit("the balances stream needs --opening and --as-of")
    period = Period(args.opening + ONE_DAY, args.as_of)
    return postings.keep_balances_current(warehouse, warehouse, period, posting_stream)


def _read_detail_for_period(
    warehouse: Warehouse, args: Namespace
) -> tuple[DetailLayer, Period]:
    period = Period(args.first, args.last or args.first)
    return DetailLayer.read(warehouse, period), period


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="ledgerflow", description="A bank's ledger warehouse."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument("warehouse", help="the warehouse's root folder")
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    subparsers.add_parser("queries", help="List the ready-made queries.")
    query_parser = subparsers.add_parser(
        "query", help="Run a ready-made query on a folder of tables."
    )
    query_parser.add_argument("name", choices=discover_queries(), metavar="name")
    query_parser.add_argument("source", **_ARGUMENTS["source"])
    query_parser.add_argument(
        "--output", help="a new folder to write the result to, as Parquet"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print its result."""
    args = build_parser().parse_args(argv)
    result = _run_command(args)
    if not isinstance(result, DataFrame):
        print(result)
    elif output := getattr(args, "output", None):
        result.write.parquet(output)
        print(output)
    else:
        result.show(PREVIEW_ROWS, truncate=False)
    if (condition := _FAILURE_CONDITIONS.get(args.command)) and (
        count := result.filter(condition).count()
    ):
        raise SystemExit(f"{count} with {condition}")


def _run_command(args: Namespace) -> object:
    if args.command == "queries":
        return "\n".join(
            f"{name}: {query.__doc__}" for name, query in discover_queries().items()
        )
    spark = build_session(args.master)
    if args.command == "query":
        return discover_queries()[args.name](spark, args.source)
    handler, _ = _COMMANDS[args.command]
    return handler(
        Warehouse(spark, args.warehouse, getattr(args, "retention", RETENTION)), args
    )
