"""Deterministic stratified sampling that depends only on row values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ledgerflow.operators.joins import broadcast_if_small
from ledgerflow.operators.keys import count_row_occurrences
from ledgerflow.sources.scratch import materialize


def stratified_sample(
    df: DataFrame, stratum_col: str, size: int, seed: int = 0, buckets: int = 4096
) -> DataFrame:
    """Sample ``size`` rows per stratum without replacement, or all rows of a smaller stratum.

    Uses systematic sampling: rows are ordered by a hash of their values and selected at even
    intervals from a random start, so every row, including each duplicate, is equally likely.
    The full table is never shuffled: one scan counts the rows per hash bucket, and a second keeps
    only the buckets that contain a sampled position. ``stratum_rows`` is the exact stratum size.
    """
    hashed_df = df.selectExpr("*", f"xxhash64({seed}, {', '.join(df.columns)}) AS lot")
    hashed_df = hashed_df.selectExpr("*", f"pmod(lot, {buckets}) AS bucket")
    positions_df = broadcast_if_small(
        materialize(_compute_sample_positions(hashed_df, stratum_col, size, seed))
    )
    candidates_df = count_row_occurrences(
        hashed_df.join(positions_df, [stratum_col, "bucket"], "left_semi")
    )
    bucket_window = (
        f"PARTITION BY {stratum_col}, bucket ORDER BY lot, {', '.join(df.columns)}"
    )
    return (
        candidates_df.selectExpr("*", f"sum(copies) OVER ({bucket_window}) AS through")
        .join(positions_df, [stratum_col, "bucket"])
        .filter("place >= through - copies AND place < through")
        .select(*df.columns, "stratum_rows")
    )


def _compute_sample_positions(
    hashed_df: DataFrame, stratum_col: str, size: int, seed: int
) -> DataFrame:
    """Return each draw's stratum, bucket and zero-based position (``place``) within the bucket.

    Draw n selects row number (start + n * stratum_rows) DIV draws of its stratum.
    """

    def draws_before_sql(row_number: str) -> str:
        return f"(({row_number}) * draws - start + stratum_rows - 1) DIV stratum_rows"

    return (
        count_row_occurrences(hashed_df.select(stratum_col, "bucket"), "held")
        .selectExpr(
            "*",
            f"sum(held) OVER (PARTITION BY {stratum_col} ORDER BY bucket) - held AS before",
            f"sum(held) OVER (PARTITION BY {stratum_col}) AS stratum_rows",
        )
        .selectExpr(
            "*",
            f"least({size}, stratum_rows) AS draws",
            f"pmod(xxhash64('start', {seed}, {stratum_col}), stratum_rows) AS start",
            f"{draws_before_sql('before')} AS first_draw",
            f"{draws_before_sql('before + held')} - 1 AS last_draw",
        )
        .filter("first_draw <= last_draw")
        .selectExpr("*", "explode(sequence(first_draw, last_draw)) AS draw")
        .withColumn("place", expr("(start + draw * stratum_rows) DIV draws - before"))
        .select(stratum_col, "bucket", "place", "stratum_rows")
    )
