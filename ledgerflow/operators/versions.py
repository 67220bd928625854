"""Lookups on versioned (SCD Type 2) dimensions whose validity intervals may overlap.

The effective version of an id on a given day is the valid row with the latest start date. Overlaps
are resolved on the dimension side, so a lookup never duplicates fact rows. Versions are unique by
id and start date, so an id has at most one version starting on each calendar day.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, from_json, greatest, least, lit

from ledgerflow.functions.validity import explode_date_range, valid_during, valid_on
from ledgerflow.operators.joins import join_on, salted_join
from ledgerflow.operators.keys import get_latest_per_key
from ledgerflow.operators.skew import HotKeys
from ledgerflow.periods import Period, group_consecutive_days
from ledgerflow.schemas import Versioning


def get_latest_versions(versions: DataFrame, versioning: Versioning) -> DataFrame:
    """Return the row with the latest start date for each id, regardless of validity."""
    return get_latest_per_key(versions, [versioning.id], [versioning.start])


def get_versions_as_of(
    versions: DataFrame, versioning: Versioning, day: date
) -> DataFrame:
    """Return the effective version of each id that is valid on ``day``."""
    return get_latest_versions(versions.filter(valid_on(versioning, day)), versioning)


def expand_versions_by_day(
    versions: DataFrame, versioning: Versioning, period: Period, columns: Sequence[str]
) -> DataFrame:
    """Return one row per id and day (``on_date``) with ``columns`` from the effective version.

    This suits lookup tables with few ids and many versions, such as exchange rates: a lookup
    becomes an equi-join instead of a range join over an id's full history. Only days in ``period``
    are returned, further restricted to ``period.in_use`` if it is set.
    """
    date_ranges = group_consecutive_days(period.in_use) if period.in_use else [period]
    ranges_json = json.dumps(
        [{"first": str(r.first), "last": str(r.last)} for r in date_ranges]
    )
    overlapping_ranges = F.filter(
        from_json(lit(ranges_json), "array<struct<first: date, last: date>>"),
        lambda r: (r["first"] <= col("valid_to")) & (r["last"] >= col("valid_from")),
    )
    on_date = explode_date_range(
        greatest("valid_from", "run.first"), least("valid_to", "run.last")
    )
    daily_versions = (
        _clip_to_period(versions, versioning, period)
        .withColumn("run", explode(overlapping_ranges))
        .select(versioning.id, on_date.alias("on_date"), versioning.start, *columns)
    )
    return daily_versions.groupBy(versioning.id, "on_date").agg(
        *(expr(f"max_by({name}, {versioning.start}) AS {name}") for name in columns)
    )


def build_timeline(
    versions: DataFrame,
    versioning: Versioning,
    columns: Sequence[str],
    period: Period | None = None,
) -> DataFrame:
    """Flatten each id's history into disjoint ``valid_from``/``valid_to`` intervals with ``columns``.

    The history is split at every version boundary. Two binary searches find the effective version
    of each segment: forwards to the last version that has started, then backwards past those that
    have expired. ``reach`` is a sparse table where ``reach[k][i]`` is the latest end date among the
    2^k versions up to index i. This takes O(n log n) for n versions, however they are nested.

    If ``period`` is given, the intervals are clipped to it, and an id has at most one per day.
    """
    state_expr = f"struct({', '.join(columns)}) AS state"
    version_expr = f"struct({versioning.start}, valid_from, valid_to, {state_expr})"
    histories = (
        _clip_to_period(versions, versioning, period)
        .groupBy(versioning.id)
        .agg(expr(f"sort_array(collect_list({version_expr})) AS versions"))
    )
    levels = "sequence(length(bin(size(versions))) - 1, 0, -1)"
    boundaries = """sort_array(array_union(
        versions.valid_from, transform(versions, v -> date_add(v.valid_to, 1))))"""
    last_started_index = f"""aggregate({levels}, 0,
        (i, k) -> IF(get(versions, i + (1 << k)).valid_from <= cut, i + (1 << k), i))"""
    effective_index = f"""aggregate({levels}, {last_started_index},
        (i, k) -> IF(get(reach[k], i) < cut, i - (1 << k), i))"""
    multi_version_expr = f"""aggregate(
        reverse({levels}),
        array(versions.valid_to),
        (reach, k) -> array_append(
            reach, transform(reach[k], (own, i) -> greatest(own, get(reach[k], i - (1 << k))))),
        reach -> zip_with({boundaries}, slice({boundaries}, 2, 2 * size(versions)), (cut, next_cut) -> struct(
            cut AS valid_from, date_sub(next_cut, 1) AS valid_to,
            get(versions, {effective_index}).state AS state)))"""
    single_version_expr = (
        "array(struct(versions[0].valid_from, versions[0].valid_to, versions[0].state))"
    )
    segments_expr = (
        f"inline(IF(size(versions) = 1, {single_version_expr}, {multi_version_expr}))"
    )
    return (
        histories.selectExpr(versioning.id, segments_expr)
        .filter("state IS NOT NULL")
        .select(versioning.id, "valid_from", "valid_to", "state.*")
    )


def join_timeline(
    facts: DataFrame,
    intervals: DataFrame,
    key: str,
    date_column: str,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Left join each fact to the timeline interval that contains its date.

    Facts with one row per key and day cannot be skewed. Otherwise, pass ``hot_keys`` for salting.
    """
    range_condition = f"{date_column} >= valid_from AND {date_column} <= valid_to"
    if hot_keys is None:
        return join_on(facts, intervals, [key], "left", range_condition)
    return salted_join(facts, intervals, [key], "left", hot_keys, range_condition)


def find_overlapping_versions(versions: DataFrame, versioning: Versioning) -> DataFrame:
    """Find pairs of versions of the same id that overlap by at least one day.

    Returns ``key_id``, ``first_start``, ``second_start`` and ``overlap_end`` (inclusive).
    Versions are ranked by start date, so those starting within another version have consecutive
    ranks. Only these are paired, which keeps the work proportional to the output size.
    """
    intervals = _clip_to_period(versions, versioning, None).selectExpr(
        f"{versioning.id} AS key_id", "valid_from", "valid_to"
    )
    endpoints = intervals.selectExpr(
        "*", "posexplode(array(valid_from, valid_to)) AS (is_end, day)"
    )
    running_window = Window.partitionBy("key_id").orderBy("day", "is_end")
    ranked = (
        endpoints.withColumn(
            "started", expr("count_if(is_end = 0)").over(running_window)
        )
        .groupBy("key_id", "valid_from", "valid_to")
        .agg(expr("min(started) AS number"), expr("max(started) AS last_inside"))
    )
    earlier_versions = ranked.filter("last_inside > number").selectExpr(
        "key_id",
        "valid_from AS first_start",
        "valid_to AS first_end",
        "explode(sequence(number + 1, last_inside)) AS number",
    )
    # Force a sort-merge join: Spark's size estimate ignores exploded rows and could broadcast them.
    return (
        earlier_versions.hint("merge")
        .join(ranked, ["key_id", "number"])
        .selectExpr(
            "key_id",
            "first_start",
            "valid_from AS second_start",
            "least(first_end, valid_to) AS overlap_end",
        )
    )


def _clip_to_period(
    versions: DataFrame, versioning: Versioning, period: Period | None
) -> DataFrame:
    """Return the versions valid at any point in ``period``, with their validity clipped to it."""
    start, end = versioning.start, versioning.end
    versions = versions.filter(f"{start} <= {end}")
    if period:
        versions = versions.filter(valid_during(versioning, period))
        start = f"greatest({start}, DATE'{period.first}')"
        end = f"least({end}, DATE'{period.last}')"
    return versions.selectExpr("*", f"{start} AS valid_from", f"{end} AS valid_to")
