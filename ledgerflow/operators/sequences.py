"""Skew-tolerant window functions for partitions that may be too large for one task.

A standard window sends all rows of a key to one task, which fails when one account or process
makes up a large share of a table. Here the rows of such hot keys are range-partitioned into evenly
sized blocks. Each block is prefixed with a few carry rows that summarize the earlier blocks of its
key, so a standard window per key and block gives the exact result. Every other key is a single
block and costs no more than in a standard window.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id, spark_partition_id

from ledgerflow.operators.joins import union_all
from ledgerflow.operators.skew import HotKeys
from ledgerflow.sources.scratch import materialize


@dataclass(frozen=True)
class OrderedPartitions:
    """Rows partitioned by ``key`` and ordered by ``order``.

    ``long`` holds the rows of hot keys, split into blocks, and ``short`` holds all other rows.
    """

    key: Sequence[str]
    order: Sequence[str]
    short: DataFrame
    long: DataFrame | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: Sequence[str],
        order: Sequence[str],
        hot: HotKeys | None = None,
    ) -> OrderedPartitions:
        """Partition rows by key in ascending order, nulls first. ``order`` must be unique per key.

        The ``hot`` keys, detected from ``df`` by default, are split into blocks. Range boundaries
        are sampled, so the blocks are materialized to keep them stable across reads and retries.
        """
        hot = HotKeys(df, key) if hot is None else hot
        if not hot:
            return cls(key, order, df)
        partitioned_df = df.filter(hot.condition).repartitionByRange(*key, *order)
        blocks_df = materialize(
            partitioned_df.withColumn("block", spark_partition_id())
        )
        return cls(key, order, df.filter(~hot.condition), blocks_df)

    @property
    def rows(self) -> DataFrame:
        """All rows, including the columns added so far."""
        return (
            self.short
            if self.long is None
            else self.short.unionByName(self.long.drop("block"))
        )

    def with_running(
        self, aggregates: Mapping[str, tuple[str, str]], include_current: bool = True
    ) -> OrderedPartitions:
        """Add running aggregates, given as name: ('sum', 'min' or 'max', SQL expression)."""
        agg_exprs = {name: f"{func}({name})" for name, (func, _) in aggregates.items()}

        def build_carry_rows(blocks_df: DataFrame) -> DataFrame:
            key_window = _build_window_spec(self.key, ["block"])
            block_aggs_df = blocks_df.groupBy(*self.key, "block").agg(
                *(F.expr(f"{agg} AS {name}") for name, agg in agg_exprs.items())
            )
            return block_aggs_df.selectExpr(
                *self.key,
                f"lead(block) OVER ({key_window}) AS block",
                *(
                    f"{agg} OVER ({key_window}) AS {name}"
                    for name, agg in agg_exprs.items()
                ),
            )

        value_exprs = {name: expr for name, (_, expr) in aggregates.items()}
        frame = f"UNBOUNDED PRECEDING AND {'CURRENT ROW' if include_current else '1 PRECEDING'}"
        return self._with_windows(value_exprs, agg_exprs, frame, build_carry_rows)

    def with_preceding(
        self, name: str, value_expr: str, count: int
    ) -> OrderedPartitions:
        """Add an array of a non-null expression's values from up to ``count`` preceding rows."""

        def build_carry_rows(blocks_df: DataFrame) -> DataFrame:
            desc_window = _build_window_spec(
                [*self.key, "block"], [f"{column} DESC" for column in self.order]
            )
            key_window = _build_window_spec(self.key, self.order)
            return (
                blocks_df.selectExpr("*", f"row_number() OVER ({desc_window}) AS place")
                .filter(f"place <= {count}")
                .selectExpr(
                    *self.key,
                    "place",
                    f"lead(block) OVER ({key_window}) AS block",
                    f"collect_list(struct({', '.join(self.order)}, {name}))"
                    f" OVER ({key_window} ROWS {count - 1} PRECEDING) AS latest",
                )
                .filter("place = 1")
                .selectExpr(*self.key, "block", "inline(latest)")
            )

        frame = f"{count} PRECEDING AND 1 PRECEDING"
        return self._with_windows(
            {name: value_expr}, {name: f"collect_list({name})"}, frame, build_carry_rows
        )

    def _with_windows(
        self,
        value_exprs: Mapping[str, str],
        agg_exprs: Mapping[str, str],
        frame: str,
        build_carry_rows: Callable[[DataFrame], DataFrame],
    ) -> OrderedPartitions:
        """Add each value as a column, then replace it with its aggregate over the window frame."""
        value_cols = {name: F.expr(expr) for name, expr in value_exprs.items()}

        def apply_window(df: DataFrame, window_spec: str) -> DataFrame:
            over_clause = f"OVER ({window_spec} ROWS BETWEEN {frame})"
            return df.withColumns(
                {
                    name: F.expr(f"{agg} {over_clause}")
                    for name, agg in agg_exprs.items()
                }
            )

        short_df = apply_window(
            self.short.withColumns(value_cols), _build_window_spec(self.key, self.order)
        )
        if self.long is None:
            return replace(self, short=short_df)
        blocks_df = self.long.withColumns(value_cols)
        carry_df = build_carry_rows(blocks_df).filter("block IS NOT NULL")
        union_df = union_all([blocks_df.selectExpr("*", "true AS is_own"), carry_df])
        long_df = apply_window(
            union_df,
            _build_window_spec(
                [*self.key, "block"], ["is_own NULLS FIRST", *self.order]
            ),
        )
        return replace(
            self, short=short_df, long=long_df.filter("is_own").drop("is_own")
        )


def with_row_id(df: DataFrame) -> DataFrame:
    """Add a unique ``row_id`` as a tiebreaker for duplicate rows.

    Call this before any shuffle, because only scan order is stable across task retries.
    """
    return df.withColumn("row_id", monotonically_increasing_id())


def _build_window_spec(partition_by: Sequence[str], order_by: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(partition_by)} ORDER BY {', '.join(order_by)}"
