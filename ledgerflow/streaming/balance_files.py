"""Streaming ingestion of balance extracts, with support for out-of-order files."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, make_valid_utf8
from pyspark.sql.streaming import DataStreamWriter

from ledgerflow.operators.keys import get_latest_per_key
from ledgerflow.plans.extracts import (
    BAD_ENCODING,
    BALANCE_FEED,
    DELIVERY_ORDER,
    Delivery,
    accepted,
    validate_feed,
    rejected,
)
from ledgerflow.schemas import (
    BALANCES,
    EXTRACT_LINES,
    QUARANTINE,
    BALANCES_WITH_LINEAGE,
)
from ledgerflow.sources.deliveries import is_misnamed, add_line_numbers, scan_text
from ledgerflow.sources.warehouse import Warehouse
from ledgerflow.streaming.batches import for_each_batch

_LINEAGE_COLUMNS = {name: f"source_{name}" for name in DELIVERY_ORDER}

# No unique key, because a corrected file may be redelivered with the same file ID.
STREAM_QUARANTINE = replace(
    QUARANTINE, name="extract_stream_quarantine", key=(), partition_by=None
)


def read_extract_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files arriving in a folder as a stream of text lines."""
    return scan_text(spark.readStream, folder)


def keep_source_balances_current(
    warehouse: Warehouse, files: DataFrame
) -> DataStreamWriter:
    """Upsert incoming balance files, and quarantine each invalid line exactly once.

    ``files`` must be a stream of whole files, from :func:`read_extract_stream` or as numbered lines.
    Each stored row tracks its source file and line, so a late-arriving file never overwrites newer
    data. Bad files do not fail the stream: a file with invalid UTF-8 is quarantined in full, and one
    whose name does not match the balance feed is logged as skipped.
    """

    def extract_balance_lines(text_df: DataFrame) -> DataFrame:
        is_balance_feed = col("feed") == BALANCE_FEED.name
        skipped_files = (
            text_df.filter(~is_balance_feed).select("file_name").distinct().collect()
        )
        warehouse.audit.record_skipped(
            {
                name: "misnamed" if is_misnamed(name) else "not a balance file"
                for (name,) in skipped_files
            }
        )
        return add_line_numbers(text_df.filter(is_balance_feed), ["file_id"]).select(
            *EXTRACT_LINES.columns
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> int:
        lines_df = (
            batch_df
            if "line_no" in batch_df.columns
            else extract_balance_lines(batch_df)
        )
        validated_df, _, days, undecodable_file_ids = validate_feed(
            Delivery(lines_df), BALANCE_FEED
        )
        has_bad_encoding = col("file_id").isin(undecodable_file_ids)
        bad_encoding_df = lines_df.filter(has_bad_encoding).withColumns(
            {"reason": lit(BAD_ENCODING), "line_text": make_valid_utf8("line_text")}
        )
        validated_df = validated_df.filter(~has_bad_encoding)
        quarantine = warehouse.table(STREAM_QUARANTINE)
        receipt = f"balance-files-{batch_id}"
        if not quarantine.has_receipt(receipt):
            quarantine.append(
                rejected(validated_df).unionByName(bad_encoding_df), receipt
            )
        table = warehouse.table(BALANCES_WITH_LINEAGE)
        incoming_df = accepted(validated_df).withColumnsRenamed(_LINEAGE_COLUMNS)
        combined_df = table.read(days).unionByName(incoming_df)
        latest_df = get_latest_per_key(
            combined_df, BALANCES.key, list(_LINEAGE_COLUMNS.values())
        )
        return table.replace(latest_df, days, keys_are_unique=True)

    return for_each_batch(warehouse, "stream_balance_files", files, process_batch)
