"""Data quality checks and dry-run load previews for a delivery of extracts."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_remove,
    expr,
    isnotnull,
    sort_array,
    when,
)

from ledgerflow.functions.cells import EXTRACT_DIALECT, detect_date_format, parse_value
from ledgerflow.operators import delimited
from ledgerflow.operators.joins import union_all
from ledgerflow.operators.keys import (
    count_row_differences,
    find_duplicate_keys,
    count_row_occurrences,
)
from ledgerflow.plans.extracts import (
    DELIVERY_ORDER,
    FEEDS,
    POSTING_FEED,
    UPSERT,
    Delivery,
    Feed,
    accepted,
    rejected,
    deduplicate_accepted_rows,
)
from ledgerflow.sources.layers import TableSource


def get_rejected_lines(delivery: Delivery) -> DataFrame:
    """Return the rejected lines from all feeds, each with its first matching rejection reason."""
    return union_all(rejected(delivery.check(feed)) for feed in FEEDS)


def check_headers(delivery: Delivery) -> DataFrame:
    """Report the missing and unknown headers in each file."""
    line_counts = delivery.lines.groupBy("feed", "file_id").agg(
        expr(f"count_if({delimited.IS_DATA_LINE}) AS data_lines")
    )
    actual_headers = expr("coalesce(names, array())")
    required_headers = _build_array_by_feed(
        {feed.name: feed.required_headers for feed in FEEDS}
    )
    known_headers = _build_array_by_feed({feed.name: feed.fields for feed in FEEDS})

    def format_difference(headers: Column, excluded: Column) -> Column:
        return array_join(sort_array(array_except(headers, excluded)), ",")

    return line_counts.join(delivery.headers, ["feed", "file_id"], "left").select(
        "feed",
        "file_id",
        format_difference(required_headers, actual_headers).alias("missing_required"),
        format_difference(
            array_except(known_headers, required_headers), actual_headers
        ).alias("absent_optional"),
        format_difference(array_remove(actual_headers, ""), known_headers).alias(
            "unknown_headers"
        ),
        (format_difference(required_headers, actual_headers) == "").alias("loadable"),
        "data_lines",
    )


def profile_date_formats(delivery: Delivery) -> DataFrame:
    """Return each date column's distinct raw values with their count, format and parsed date."""

    def unpivot_date_columns(feed: Feed) -> DataFrame:
        stack_pairs = [
            f"'{header}', {f.name}_text"
            for header, f in feed.fields.items()
            if f.type == "date"
        ]
        well_formed_rows = delivery.cells(feed).filter("NOT bad_cell_count")
        return well_formed_rows.selectExpr(
            "feed",
            f"stack({len(stack_pairs)}, {', '.join(stack_pairs)}) AS (header, raw_text)",
        )

    value_counts = (
        union_all(unpivot_date_columns(feed) for feed in FEEDS)
        .filter("raw_text IS NOT NULL")
        .groupBy("feed", "header", "raw_text")
        .agg(expr("count(*) AS cells"))
        .withColumn("parsed_date", parse_value("raw_text", "date", EXTRACT_DIALECT))
    )
    date_format = when(
        isnotnull("parsed_date"), detect_date_format("raw_text", EXTRACT_DIALECT)
    )
    return value_counts.select(
        "feed",
        "header",
        "raw_text",
        date_format.alias("date_format"),
        "parsed_date",
        "cells",
    )


def find_duplicate_delivery_keys(delivery: Delivery) -> DataFrame:
    """Find duplicate keys in accepted lines, with their distinct row count and the line retained."""

    def select_keyed_lines(feed: Feed) -> DataFrame:
        values_expr = (
            f"to_json(struct({', '.join(_get_value_columns(feed))})) AS row_values"
        )
        return accepted(delivery.check(feed)).selectExpr(
            *feed.labelled_key, *DELIVERY_ORDER, values_expr
        )

    duplicates = find_duplicate_keys(
        union_all(select_keyed_lines(feed) for feed in FEEDS if feed.table.key),
        ["feed", "key_id", "key_date"],
        expr("count(DISTINCT file_id) AS file_count"),
        expr("count(DISTINCT row_values) AS distinct_rows"),
        expr("max(struct(file_id, line_no)) AS winner"),
    )
    return duplicates.selectExpr(
        "feed",
        "key_id",
        "key_date",
        "row_count AS line_count",
        "file_count",
        "distinct_rows",
        "winner.file_id AS winning_file_id",
        "winner.line_no AS winning_line_no",
    )


def preview_upsert(delivery: Delivery, tables: TableSource) -> DataFrame:
    """Report whether an upsert would insert each delivered key, update it or leave it unchanged."""

    def preview_feed(feed: Feed) -> DataFrame:
        key_columns = list(feed.table.key)
        value_columns = _get_value_columns(feed)
        existing = tables.read(feed.table).selectExpr(
            *key_columns, f"struct({', '.join(value_columns)}) AS old"
        )
        change_exprs = ", ".join(
            f"IF({name} <=> old.{name}, NULL, '{name}')" for name in value_columns
        )
        joined = deduplicate_accepted_rows(delivery.check(feed), feed).join(
            existing, key_columns, "left"
        )
        return joined.selectExpr(
            *feed.labelled_key,
            "old IS NULL AS is_new",
            f"concat_ws(',', {change_exprs}) AS changes",
        )

    return union_all(
        preview_feed(feed) for feed in FEEDS if feed.write_mode == UPSERT
    ).selectExpr(
        "feed",
        "key_id",
        "key_date",
        "CASE WHEN is_new THEN 'insert' WHEN changes != '' THEN 'update' ELSE 'unchanged' END"
        " AS action",
        "IF(is_new, NULL, nullif(changes, '')) AS changed_columns",
    )


def preview_reload(delivery: Delivery, postings: DataFrame) -> DataFrame:
    """Count the postings that a full reload would remove and add for each business day.

    A reload overwrites the whole table, so any day missing from the delivery is deleted entirely.
    """
    posting_columns = [f.name for f in POSTING_FEED.fields.values()]
    incoming = (
        accepted(delivery.check(POSTING_FEED))
        if delivery.has(POSTING_FEED)
        else postings
    )
    old_counts, new_counts = (
        count_row_occurrences(df.select(*posting_columns))
        for df in (postings, incoming)
    )
    return count_row_differences(
        old_counts, new_counts, "oper_date", postings.count() + delivery.lines.count()
    )


def _get_value_columns(feed: Feed) -> list[str]:
    return [name for name in feed.table.columns if name not in feed.table.key]


def _build_array_by_feed(headers_by_feed: Mapping[str, Iterable[str]]) -> Column:
    when_clauses = " ".join(
        f"WHEN '{feed}' THEN {delimited.header_array_sql(headers)}"
        for feed, headers in headers_by_feed.items()
    )
    return expr(f"CASE feed {when_clauses} END")
