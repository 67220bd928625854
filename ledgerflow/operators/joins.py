"""Join and union helpers that handle data skew and broadcast sizing at scale."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from ledgerflow.operators.skew import HotKeys, is_below_broadcast_threshold
from ledgerflow.sources.scratch import materialize

MAX_BROADCAST_ROWS = 500_000
MAX_BROADCAST_BYTES = 64 * 2**20


def fits_broadcast(df: DataFrame) -> bool:
    """Measure a flat-schema DataFrame and return whether it is within the broadcast limits."""
    var_length_cols = [
        name for name, dtype in df.dtypes if dtype in ("string", "binary")
    ]
    length_exprs = (f"nvl(octet_length({name}), 0)" for name in var_length_cols)
    row_size_expr = " + ".join([f"{16 * len(df.columns)}L", *length_exprs])
    row_count, size_bytes = df.selectExpr(
        "count(*)", f"nvl(sum({row_size_expr}), 0)"
    ).first()
    return row_count <= MAX_BROADCAST_ROWS and size_bytes <= MAX_BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast a flat-schema DataFrame if it is small enough; otherwise its join shuffles.

    Spark broadcasts automatically when its size estimate is within the threshold. The estimate can
    be far too high (e.g. for a few days of a long history), so above it the data is measured.
    """
    return (
        broadcast(df)
        if not is_below_broadcast_threshold(df) and fits_broadcast(df)
        else df
    )


def materialize_unless_small(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame unless it is known to be small, so joins use its actual size.

    Spark estimates a filtered or aggregated DataFrame to be as large as its input.
    """
    return df if is_below_broadcast_threshold(df) else materialize(df)


def join_on(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str, where: str = "true"
) -> DataFrame:
    """Equi-join with an additional SQL condition, dropping the right side's key columns."""
    key_aliases = {name: f"right_{name}" for name in key}
    condition = " AND ".join(
        [*(f"{name} = {alias}" for name, alias in key_aliases.items()), where]
    )
    joined_df = left.join(right.withColumnsRenamed(key_aliases), expr(condition), how)
    return joined_df.drop(*key_aliases.values())


def salted_join(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
    where: str = "true",
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting the hot keys of ``facts_df``.

    Spark broadcasts a small lookup table, which avoids shuffling the facts. Otherwise the fact rows
    of each hot key are spread across shards and its lookup rows are replicated to every shard. Pass
    ``hot`` to reuse hot keys detected at an earlier, cheaper stage of the facts.
    """
    if is_below_broadcast_threshold(lookup_df):
        return join_on(facts_df, lookup_df, key, how, where)
    hot = HotKeys(facts_df, key) if hot is None else hot
    return _sharded_join(facts_df, lookup_df, key, how, hot, where)


def look_up(facts_df: DataFrame, lookup_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Left join a flat-schema lookup table, broadcasting it if it fits and salting otherwise."""
    if is_below_broadcast_threshold(lookup_df) or fits_broadcast(lookup_df):
        return join_on(facts_df, broadcast(lookup_df), key, "left")
    return salted_join(facts_df, lookup_df, key, "left")


def many_to_many_left_join(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    hot_left: HotKeys,
    hot_right: HotKeys,
) -> DataFrame:
    """Left join two large DataFrames, either of which may have hot keys.

    Left rows cannot be replicated across shards, because every unmatched replica would appear in
    the output. Instead, the right side's hot keys are inner joined with the sides swapped, and
    their unmatched left rows are added with an anti join.
    """
    hot_right = hot_right.apart_from(hot_left)
    if not hot_right:
        return _sharded_join(left, right, key, "left", hot_left)
    is_hot = hot_right.condition
    hot_keys_df = right.filter(is_hot).select(*key).distinct()
    return union_all(
        [
            _sharded_join(
                left.filter(~is_hot), right.filter(~is_hot), key, "left", hot_left
            ),
            _sharded_join(
                right.filter(is_hot), left.filter(is_hot), key, "inner", hot_right
            ),
            _sharded_join(left.filter(is_hot), hot_keys_df, key, "left_anti", hot_left),
        ]
    )


def semi_join(df: DataFrame, other_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key exists in ``other_df``."""
    return salted_join(df, other_df.select(key).distinct(), [key], "left_semi")


def without_match(df: DataFrame, other_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key is not in ``other_df`` (anti join). Null keys never match."""
    return salted_join(df, other_df.select(key).distinct(), [key], "left_anti")


def not_in(df: DataFrame, other_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key is not in ``other_df``, with SQL NOT IN null semantics.

    Rows with a null key are dropped unless ``other_df`` is empty, and a null key in ``other_df``
    drops all rows. Spark's own NOT IN broadcasts ``other_df`` regardless of size; this uses a
    regular anti join and one scalar subquery.
    """
    key_stats = other_df.selectExpr(
        f"struct(count(*) = 0 AS is_empty, count({key}) = count(*) AS is_complete)"
    ).scalar()
    comparable_df = df.filter(
        key_stats["is_empty"] | (key_stats["is_complete"] & col(key).isNotNull())
    )
    return without_match(comparable_df, other_df, key)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _sharded_join(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    how: str,
    hot: HotKeys,
    where: str = "true",
) -> DataFrame:
    if not hot:
        return join_on(facts_df, lookup_df, key, how, where)
    # Hashing the partition ID spreads even exact duplicates and is stable across task retries.
    salt_expr = (
        f"int(pmod(xxhash64(spark_partition_id(), *), {hot.shard_count})) AS shard"
    )
    replicate_expr = f"explode(sequence(0, {hot.shard_count} - 1)) AS shard"
    salted_dfs = facts_df.selectExpr("*", salt_expr), lookup_df.selectExpr(
        "*", replicate_expr
    )
    return join_on(*salted_dfs, [*key, "shard"], how, where).drop("shard")
