"""Primary-key semantics for tables that cannot enforce a key themselves."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from ledgerflow.operators.skew import compute_task_count

_COMPARED_CELLS_PER_TASK = 2_500_000


def get_latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row that sorts last by ``order_by``. Nulls sort first.

    Uses an aggregate instead of a window so that hot keys are reduced before the shuffle.
    """
    non_key_cols = ", ".join(name for name in df.columns if name not in key)
    last_row = expr(
        f"max_by(struct({non_key_cols}), struct({', '.join(order_by)})) AS last_row"
    )
    output_cols = (name if name in key else f"last_row.{name}" for name in df.columns)
    return df.groupBy(*key).agg(last_row).selectExpr(*output_cols)


def upsert(
    existing_df: DataFrame, updates_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Merge ``updates_df`` into ``existing_df``, replacing matching keys and inserting new ones."""
    return existing_df.join(
        updates_df.select(*key), list(key), "left_anti"
    ).unionByName(updates_df)


def find_duplicate_keys(
    df: DataFrame, key: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return duplicate keys with their ``row_count`` and ``aggregates``. Nulls compare as equal."""
    counts_df = df.groupBy(*key).agg(expr("count(*) AS row_count"), *aggregates)
    return counts_df.filter("row_count > 1")


def count_key_conflicts(
    incoming_df: DataFrame, existing_df: DataFrame | None, key: Sequence[str]
) -> int:
    """Count the incoming rows that share a key with another incoming or existing row.

    Keys that contain a null are ignored.
    """
    keys_df = incoming_df.selectExpr(*key, "true AS is_offered")
    if existing_df is not None:
        keys_df = keys_df.union(existing_df.selectExpr(*key, "false"))
    duplicates_df = find_duplicate_keys(
        keys_df.dropna(), key, expr("count_if(is_offered) AS offered")
    )
    return duplicates_df.selectExpr("coalesce(sum(offered), 0)").first()[0]


def count_row_occurrences(df: DataFrame, name: str = "copies") -> DataFrame:
    """Return the distinct rows with their occurrence count in the column ``name``."""
    return df.groupBy(*df.columns).agg(expr(f"count(*) AS {name}"))


def count_row_differences(
    old_df: DataFrame, new_df: DataFrame, group_col: str, row_count: int
) -> DataFrame:
    """Count the old, new, removed and added rows per ``group_col`` value, including duplicates.

    Both DataFrames must have the same columns, including each row's occurrence count in ``copies``.
    A task holds its distinct rows in memory, so the task count scales with ``row_count``, the
    approximate number of rows in both inputs.
    """
    columns = [name for name in old_df.columns if name != "copies"]
    union_df = old_df.selectExpr(*columns, "copies AS old", "0 AS new").unionByName(
        new_df.selectExpr(*columns, "0 AS old", "copies AS new")
    )
    num_tasks = compute_task_count(
        union_df.sparkSession,
        row_count,
        _COMPARED_CELLS_PER_TASK // len(union_df.columns),
    )
    union_df = union_df.repartition(num_tasks, *columns)
    counts_df = union_df.groupBy(*columns).agg(
        expr("sum(old) AS old"), expr("sum(new) AS new")
    )
    return counts_df.groupBy(group_col).agg(
        expr("sum(old) AS old_rows"),
        expr("sum(new) AS new_rows"),
        expr("sum(greatest(old - new, 0)) AS rows_removed"),
        expr("sum(greatest(new - old, 0)) AS rows_added"),
    )
