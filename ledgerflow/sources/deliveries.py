"""Read delivered CSV files into a DataFrame of numbered lines.

``file_id`` is the sequence number or timestamp at the end of the file name, or 0 if there is
neither. Higher IDs indicate later deliveries. Timestamps are zero-padded to second precision, so
``ft_balance_f_20180201_0930.csv`` has the ID 20180201093000 and sorts before
``ft_balance_f_2018-02-02.csv``. An extract's ``feed`` is the rest of its name. File name matching
is case-insensitive.
"""

from __future__ import annotations

import re
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    expr,
    lit,
    posexplode,
    regexp_extract_all,
    validate_utf8,
)
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from ledgerflow.functions.cells import QUOTED_CELL_PATTERN
from ledgerflow.operators.joins import broadcast_if_small
from ledgerflow.operators.sequences import with_row_id
from ledgerflow.schemas import DETAIL_TABLES, EXTRACT_LINES, REPORT_LINES, Table
from ledgerflow.sources.layers import SourceFolder
from ledgerflow.sources.locations import Location
from ledgerflow.sources.scratch import materialize

_TIMESTAMP_PATTERN = "(?:19|20)[0-9]{2}(?:(?:[-_T]?[0-9]{2}){2,5}|-[0-9]{2})"
_FILE_NAME_PATTERN = f"(?i)^(.*?)[-_]?(?:({_TIMESTAMP_PATTERN})|([0-9]{{1,18}}))?[.]csv(?:[.]gz|[.]bz2)?$"
_FEED_NAMES = tuple(table.name for table in DETAIL_TABLES)

# SQL expressions that parse ``feed`` and ``file_id`` from ``file_name``.
FILE_NAME_EXPRS = (
    f"lower(regexp_extract(file_name, '{_FILE_NAME_PATTERN}', 1)) AS feed",
    f"""bigint(rpad(translate(regexp_extract(file_name, '{_FILE_NAME_PATTERN}', 2), '-_Tt', ''), 14, '0'))
        + bigint(concat('0', regexp_extract(file_name, '{_FILE_NAME_PATTERN}', 3))) AS file_id""",
)


class DeliveryError(ValueError):
    """Raised when a delivery is invalid and cannot be loaded."""


@dataclass(frozen=True)
class Inbox:
    """The input at a path for a ``table`` of lines: CSV ``files`` or a Parquet archive.

    ``skipped`` maps the name of every other entry to the reason it was skipped.
    """

    spark: SparkSession
    location: Location
    table: Table
    files: dict[str, Location]
    skipped: dict[str, str]

    @classmethod
    def at(cls, spark: SparkSession, path: str, table: Table) -> Inbox:
        """Discover the input files at a path, which may be a folder or a single file.

        Raises :class:`DeliveryError` if an archive would shadow CSV files, or if a feed's file is
        misnamed, since reloading the feed without that file would lose its rows.
        """
        location = Location.of(spark, path)
        if not location.exists():
            raise FileNotFoundError(f"there is nothing at {path}")
        archive = f"{table.name}.parquet"
        sizes = location.file_sizes()
        names = location.names()
        if table == EXTRACT_LINES and (misnamed := list(filter(is_misnamed, names))):
            raise DeliveryError(
                f"not named <feed>[_<number or time>].csv: {', '.join(misnamed)}"
            )
        skip_reasons = {
            n: _get_skip_reason(n, sizes.get(n)) for n in names if n != archive
        }
        csv_names = [name for name, reason in skip_reasons.items() if not reason]
        if csv_names and archive in names:
            raise DeliveryError(
                f"{path} holds both {archive} and CSV files such as {csv_names[0]}"
            )
        files = {
            name: location / name if location.is_folder() else location
            for name in csv_names
        }
        return cls(
            spark,
            location,
            table,
            files,
            {n: reason for n, reason in skip_reasons.items() if reason},
        )

    def for_feeds(self, feeds: Collection[str]) -> Inbox:
        """Return an inbox filtered to the given feeds, with all other files marked as skipped."""
        files = {
            name: file
            for name, file in self.files.items()
            if parse_feed_name(name) in feeds
        }
        excluded = dict.fromkeys(
            self.files.keys() - files.keys(), "not of a feed to load"
        )
        return Inbox(
            self.spark, self.location, self.table, files, self.skipped | excluded
        )

    def text(self) -> DataFrame:
        """Read the raw lines of the files with :func:`scan_text`."""
        return scan_text(
            self.spark.read, [file.literal for file in self.files.values()]
        )

    def lines(self) -> DataFrame:
        """Read numbered lines from the archive if it exists, otherwise from the CSV files."""
        archive = SourceFolder(self.spark, str(self.location))
        if archive.has(self.table):
            return archive.read(self.table)
        file_key = [name for name in ("feed", "file_id") if name in self.table.columns]
        return add_line_numbers(self.text(), file_key).select(*self.table.columns)


def parse_feed_name(file_name: str) -> str | None:
    """Return the feed name from a CSV file name, or None for any other file."""
    match = re.match(_FILE_NAME_PATTERN, file_name)
    return match[1].lower() if match else None


def is_misnamed(file_name: str) -> bool:
    """Return whether a name has a feed prefix but matches neither a feed file nor a Parquet table."""
    name = file_name.lower()
    return (
        name.startswith(_FEED_NAMES)
        and parse_feed_name(name) not in _FEED_NAMES
        and not name.endswith(".parquet")
    )


def read_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Read extract lines from a folder containing CSV files or an archive of their lines."""
    return Inbox.at(spark, folder, EXTRACT_LINES).lines()


def read_extract_file(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """Read a single file as an extract of the given feed, regardless of its name."""
    file = Location.of(spark, path)
    if not file.exists() or file.is_folder():
        raise FileNotFoundError(f"there is no file {path}")
    text_df = scan_text(spark.read, file.literal).withColumn("feed", lit(feed))
    return add_line_numbers(text_df, ["file_id"]).select(*EXTRACT_LINES.columns)


def read_reports(spark: SparkSession, path: str) -> DataFrame:
    """Read report lines from a single file, or from a folder of report files or archived lines."""
    return Inbox.at(spark, path, REPORT_LINES).lines()


def read_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines of an exported report, preserving line breaks inside quoted fields.

    This requires reading each file whole, which is safe because a file holds one month's report.
    The read fails if a file is not valid UTF-8.
    """
    paths = [
        file.literal for file in Inbox.at(spark, folder, REPORT_LINES).files.values()
    ]
    files_df = scan_text(spark.read.option("wholetext", True), paths)
    files_df = files_df.withColumn("line_text", validate_utf8("line_text"))
    line_pattern = rf'(?!\z)((?:{QUOTED_CELL_PATTERN}|[^"\r\n]++|")*+)(?:\r\n?|\n|\z)'
    lines_df = files_df.select(
        "file_id", posexplode(regexp_extract_all("line_text", lit(line_pattern)))
    )
    return lines_df.selectExpr(
        "file_id", "bigint(pos + 1) AS line_no", "col AS line_text"
    )


def scan_text(
    reader: DataFrameReader | DataStreamReader, paths: str | list[str]
) -> DataFrame:
    """Read raw lines byte for byte, with metadata on each line's source file and input split."""
    text_df = reader.format("text").load(paths)
    return text_df.selectExpr(
        "_metadata.file_name",
        "_metadata.file_block_start AS split_start",
        "value AS line_text",
    ).selectExpr(*FILE_NAME_EXPRS, "*")


def add_line_numbers(text_df: DataFrame, file_key: list[str]) -> DataFrame:
    """Add a ``line_no`` per ``file_key`` without shuffling each file into a single partition.

    Lines are numbered within each input split as it is read, then offset by the line counts of
    the preceding splits in the same file.
    """
    indexed_df = materialize(with_row_id(text_df))
    splits_df = indexed_df.groupBy(*file_key, "split_start").agg(
        expr("count(*) AS lines"),
        expr("min(row_id) AS first_id"),
        expr("min(file_name) AS one_name"),
        expr("max(file_name) AS other_name"),
    )
    lines_before = f"sum(lines) OVER (PARTITION BY {', '.join(file_key)} ORDER BY split_start) - lines"
    duplicate_id_error = (
        "raise_error(concat(one_name, ' and ', other_name, ' end in the same number'))"
    )
    offset_expr = f"IF(one_name = other_name, {lines_before} + 1 - first_id, {duplicate_id_error}) AS shift"
    offsets_df = materialize(
        splits_df.selectExpr(*file_key, "split_start", offset_expr)
    )
    joined_df = indexed_df.join(
        broadcast_if_small(offsets_df), [*file_key, "split_start"]
    )
    return joined_df.selectExpr(*text_df.columns, "row_id + shift AS line_no")


def _get_skip_reason(file_name: str, size: int | None) -> str | None:
    if file_name.startswith((".", "_")):
        return "hidden"
    if size is None or parse_feed_name(file_name) is None:
        return "not a CSV file"
    return None if size else "empty"
