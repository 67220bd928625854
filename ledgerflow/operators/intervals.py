"""Operators on rows with a validity interval from ``valid_from`` to ``valid_to``, inclusive."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr

from ledgerflow.functions.validity import explode_date_range
from ledgerflow.operators.joins import (
    fits_broadcast,
    many_to_many_left_join,
    salted_join,
)
from ledgerflow.operators.skew import HotKeys, is_below_broadcast_threshold


def explode_to_days(intervals_df: DataFrame) -> DataFrame:
    """Explode each interval into one row per day (``on_date``)."""
    daily_df = intervals_df.withColumn(
        "on_date", explode_date_range("valid_from", "valid_to")
    )
    return daily_df.drop("valid_from", "valid_to")


def explode_to_given_days(intervals_df: DataFrame, days: Sequence[date]) -> DataFrame:
    """Explode each interval into one row (``on_date``) for each of the ``days`` it contains.

    Intended for a short list of days.
    """
    date_literals = ", ".join(f"DATE'{day}'" for day in days)
    return (
        intervals_df.selectExpr(
            "*", f"explode(CAST(array({date_literals}) AS array<date>)) AS on_date"
        )
        .filter("on_date >= valid_from AND on_date <= valid_to")
        .drop("valid_from", "valid_to")
    )


def merge_adjacent(
    intervals_df: DataFrame, group_cols: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Merge contiguous, non-overlapping intervals that have the same values in ``group_cols``.

    ``aggregates`` are computed over the input intervals that make up each merged interval.
    """
    window_spec = f"PARTITION BY {', '.join(group_cols)} ORDER BY valid_from"
    # Gaps and islands: the cumulative number of skipped days changes only at a gap.
    days_skipped = expr(
        f"unix_date(valid_to) - sum(datediff(valid_to, valid_from) + 1) OVER ({window_spec})"
    )
    return (
        intervals_df.withColumn("days_skipped", days_skipped)
        .groupBy(*group_cols, "days_skipped")
        .agg(
            expr("min(valid_from) AS valid_from"),
            expr("max(valid_to) AS valid_to"),
            *aggregates,
        )
        .drop("days_skipped")
    )


def temporal_left_join(
    left: DataFrame, right: DataFrame, key: str, hot_left: HotKeys
) -> DataFrame:
    """Left join on ``key``, matching rows for the days on which both are valid.

    A left row is split wherever a right row with the same key starts or ends. Both sides are split
    at the same boundaries and equi-joined on key and segment (``piece``), so non-overlapping rows
    are never compared. A key's boundaries are distinct dates, which limits their number.
    """
    boundaries_df = (
        right.filter(f"{key} IS NOT NULL")
        .selectExpr(key, "explode(array(valid_from, date_add(valid_to, 1))) AS cut")
        .groupBy(key)
        .agg(expr("sort_array(collect_set(cut)) AS cuts"))
    )
    hot_right = HotKeys(right, [key])
    left_segments = _split_intervals(
        salted_join(left, boundaries_df, [key], "left", hot_left)
    )
    # Right rows start and end on boundaries, so they always cover whole segments.
    segment_range = "array_position(cuts, valid_from), array_position(cuts, date_add(valid_to, 1)) - 1"
    right_segments = salted_join(
        right, boundaries_df, [key], "inner", hot_right
    ).selectExpr(
        "* EXCEPT (cuts, valid_from, valid_to)",
        f"explode(sequence({segment_range})) AS piece",
    )
    join_key = [key, "piece"]
    if is_below_broadcast_threshold(right) and fits_broadcast(right_segments):
        joined_df = left_segments.join(broadcast(right_segments), join_key, "left")
    else:
        # Spark's size estimate ignores the rows added by explode, so prevent an auto-broadcast.
        hinted_right = right_segments.hint("merge")
        joined_df = many_to_many_left_join(
            left_segments, hinted_right, join_key, hot_left, hot_right
        )
    return joined_df.drop("piece")


def _split_intervals(intervals_df: DataFrame) -> DataFrame:
    """Split intervals at the dates in ``cuts``. Segment n lies between boundaries n and n + 1."""
    other_cols = [
        name
        for name in intervals_df.columns
        if name not in ("cuts", "valid_from", "valid_to")
    ]
    boundaries = "coalesce(cuts, array())"
    bounds_df = intervals_df.selectExpr(
        *other_cols,
        "valid_to",
        f"size(filter({boundaries}, cut -> cut <= valid_from)) AS first_piece",
        f"filter({boundaries}, cut -> cut > valid_from AND cut <= valid_to) AS next_start",
        "array_prepend(next_start, valid_from) AS start",
    )
    segments_df = bounds_df.selectExpr(
        "*", "posexplode(arrays_zip(start, next_start)) AS (step, bounds)"
    )
    return segments_df.selectExpr(
        *other_cols,
        "bigint(first_piece + step) AS piece",
        "bounds.start AS valid_from",
        "coalesce(date_sub(bounds.next_start, 1), valid_to) AS valid_to",
    )
