"""Parse and validate the source system's CSV extracts for the detail layer."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, is_valid_utf8

from ledgerflow import schemas
from ledgerflow.functions.cells import EXTRACT_DIALECT
from ledgerflow.functions.constraints import NULL_VALUE, TOO_LONG, breaks
from ledgerflow.functions.times import timestamp
from ledgerflow.operators import delimited
from ledgerflow.operators.keys import get_latest_per_key
from ledgerflow.operators.skew import is_below_broadcast_threshold
from ledgerflow.schemas import Field, Table
from ledgerflow.sources.scratch import materialize_with_metric

UPSERT, RELOAD = "upsert", "reload"
BAD_ENCODING = "bad_encoding"


@dataclass(frozen=True)
class Feed:
    """File layout and load configuration for one detail table.

    Headers are the upper-case column names, unless overridden in ``renamed``. Headers are required
    for non-nullable columns, date columns and those in ``also_required``. A missing optional column
    defaults to null, or to 0 if it is in ``zero_if_absent``. The ``stamped`` column is not read
    from the files but set to the load timestamp. If set, ``traced`` is the stored schema, with
    lineage columns that identify each row's source line.
    """

    table: Table
    write_mode: str
    renamed: Mapping[str, str] = field(default_factory=dict)
    also_required: tuple[str, ...] = ()
    zero_if_absent: tuple[str, ...] = ()
    stamped: str | None = None
    traced: Table | None = None

    @property
    def stored_table(self) -> Table:
        """The target table, including any lineage columns that a load must preserve."""
        return self.traced or self.table

    @property
    def name(self) -> str:
        """The feed name, which is the same as the table name."""
        return self.table.name

    @property
    def fields(self) -> dict[str, Field]:
        """The fields read from the source files, keyed by header."""
        source_fields = (f for f in self.table.fields if f.name != self.stamped)
        return {self.renamed.get(f.name, f.name.upper()): f for f in source_fields}

    @property
    def required_headers(self) -> list[str]:
        """The headers that a file must contain to be loaded."""
        return [
            header
            for header, f in self.fields.items()
            if not f.nullable or f.type == "date" or f.name in self.also_required
        ]

    @property
    def labelled_key(self) -> list[str]:
        """SQL expressions for the feed name and key (one id, one date), with common aliases."""
        key_id, key_date = sorted(
            self.table.key, key=lambda c: self.table.field(c).type == "date"
        )
        return [
            f"'{self.name}' AS feed",
            f"{key_id} AS key_id",
            f"{key_date} AS key_date",
        ]


BALANCE_FEED = Feed(schemas.BALANCES, UPSERT, traced=schemas.BALANCES_WITH_LINEAGE)
POSTING_FEED = Feed(
    schemas.POSTINGS,
    RELOAD,
    renamed={"debit_account_rk": "DEBET_ACCOUNT_RK", "debit_amount": "DEBET_AMOUNT"},
    zero_if_absent=("credit_amount", "debit_amount"),
    stamped="received_at",
)
ACCOUNT_FEED = Feed(schemas.ACCOUNTS, UPSERT)
CURRENCY_FEED = Feed(schemas.CURRENCIES, UPSERT, also_required=("currency_code",))
RATE_FEED = Feed(schemas.RATES, UPSERT, also_required=("reduced_cource",))
LEDGER_FEED = Feed(schemas.LEDGER, RELOAD)

# Listed in load order.
FEEDS = (
    BALANCE_FEED,
    POSTING_FEED,
    ACCOUNT_FEED,
    CURRENCY_FEED,
    RATE_FEED,
    LEDGER_FEED,
)

DELIVERY_ORDER = ("file_id", "line_no")


class Delivery:
    """The raw lines of a batch of delivered files. Lines from unknown feeds are ignored.

    File headers are materialized once so that Spark knows their actual size and, if they are
    small, broadcasts them instead of shuffling the lines.
    """

    def __init__(self, lines: DataFrame) -> None:
        self.lines = lines.filter(col("feed").isin([feed.name for feed in FEEDS]))
        flagged_lines = self.lines.withColumn("is_utf8", is_valid_utf8("line_text"))
        headers, (self._feeds_with_headers, self._undecodable) = (
            materialize_with_metric(
                delimited.headers(flagged_lines, EXTRACT_DIALECT),
                expr(
                    "(collect_set(feed), collect_set(IF(is_utf8, NULL, (feed, file_id))))"
                ),
            )
        )
        self.headers = headers.drop("is_utf8")

    def undecodable_headers(self, feed: Feed) -> set[int]:
        """Return the ids of the feed's files whose header is not valid UTF-8."""
        return {file_id for name, file_id in self._undecodable if name == feed.name}

    def has(self, feed: Feed) -> bool:
        """Return whether the delivery contains any lines for the feed."""
        return (
            feed.name in self._feeds_with_headers
            or not _filter_by_feed(self.lines, feed).isEmpty()
        )

    def cells(self, feed: Feed) -> DataFrame:
        """Split the feed's data lines into a raw text value for each column."""
        required_sql = delimited.header_array_sql(feed.required_headers)
        has_required_headers = expr(f"size(array_except({required_sql}, names)) = 0")
        layouts = delimited.resolve_file_layouts(
            _filter_by_feed(self.headers, feed), feed.fields, has_required_headers
        )
        columns = [f.name for f in feed.fields.values()]
        lines = _filter_by_feed(self.lines, feed)
        if not feed.table.key and is_below_broadcast_threshold(lines):
            # Spark would read this small input in one task. Rebalance it, since parsing costs far
            # more than the shuffle.
            lines = lines.hint("rebalance", "line_no")
        return delimited.extract_cells(lines, layouts, columns, EXTRACT_DIALECT)

    def check(self, feed: Feed) -> DataFrame:
        """Parse the feed into typed rows. Invalid rows get a ``reason`` and keep their raw text."""
        fields = list(feed.fields.values())
        parsed = delimited.parse_cells(self.cells(feed), fields, EXTRACT_DIALECT)
        reject_conditions = {
            BAD_ENCODING: ~is_valid_utf8("line_text"),
            "missing_header": col("bad_header"),
            "cell_count": col("bad_cell_count"),
            "bad_date": delimited.has_parse_error(
                f for f in fields if f.type == "date"
            ),
            "bad_number": delimited.has_parse_error(
                f for f in fields if f.type not in ("date", "string")
            ),
            NULL_VALUE: breaks(fields, NULL_VALUE),
            TOO_LONG: breaks(fields, TOO_LONG),
        }
        default_exprs = {
            name: f"IF({name}_absent, 0, {name}) AS {name}"
            for name in feed.zero_if_absent
        }
        return delimited.with_reject_reason(parsed, reject_conditions).selectExpr(
            "feed",
            *DELIVERY_ORDER,
            "reason",
            "IF(reason IS NULL, NULL, line_text) AS line_text",
            *(default_exprs.get(f.name, f.name) for f in fields),
        )


class ValidatedFeed(NamedTuple):
    """A feed's validated lines in a scratch table, with metrics collected during the write."""

    lines: DataFrame
    line_count: int
    accepted_days: list[date] | None
    undecodable_files: list[int]


def validate_feed(delivery: Delivery, feed: Feed) -> ValidatedFeed:
    """Validate a feed in one pass, collecting accepted dates if its table is date-partitioned."""
    partition_col = feed.table.partition_by
    lines, (line_count, accepted_days, undecodable_files) = materialize_with_metric(
        delivery.check(feed),
        expr(f"""(
            count(*),
            sort_array(collect_set(IF(reason IS NULL, {partition_col or "date(NULL)"}, NULL))),
            collect_set(IF(reason = '{BAD_ENCODING}', file_id, NULL)))"""),
    )
    undecodable_files = sorted(
        delivery.undecodable_headers(feed).union(undecodable_files)
    )
    return ValidatedFeed(
        lines, line_count, accepted_days if partition_col else None, undecodable_files
    )


def accepted(validated_df: DataFrame) -> DataFrame:
    """Return the rows that passed validation, with their file id and line number."""
    return validated_df.filter("reason IS NULL").drop("feed", "reason", "line_text")


def rejected(validated_df: DataFrame) -> DataFrame:
    """Return the rows that failed validation, in the quarantine schema."""
    return validated_df.filter("reason IS NOT NULL").select(*schemas.QUARANTINE.columns)


def deduplicate_accepted_rows(validated_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the latest accepted row per key, or all accepted rows if the table has no key."""
    df = accepted(validated_df)
    return (
        get_latest_per_key(df, feed.table.key, DELIVERY_ORDER) if feed.table.key else df
    )


def build_table_rows(
    validated_df: DataFrame, feed: Feed, load_time: datetime
) -> DataFrame:
    """Return deduplicated rows in the target schema, with the load timestamp if configured."""
    lineage_renames = {name: f"source_{name}" for name in DELIVERY_ORDER}
    df = deduplicate_accepted_rows(validated_df, feed).withColumnsRenamed(
        lineage_renames
    )
    if feed.stamped:
        df = df.withColumn(feed.stamped, timestamp(load_time))
    return df.selectExpr(*feed.stored_table.columns)


def _filter_by_feed(df: DataFrame, feed: Feed) -> DataFrame:
    return df.filter(f"feed = '{feed.name}'")
