"""Hot key detection and task sizing for skewed data.

Adaptive query execution (AQE) also splits skewed join partitions, but is not sufficient on its
own. It measures compressed bytes, which can hide a million duplicates of one row; it does not apply
when the other side is already partitioned by the join key; and it does not handle windows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from copy import copy
from functools import cached_property
from math import ceil
from threading import RLock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

# Keys are counted per hash bucket to limit the data collected on the driver.
_BUCKETS_PER_PARTITION = 8

# Split hot keys into more shards than strictly needed, since shards hash to random partitions.
_SHARDS_PER_PARTITION = 4

# Large tables are sampled, with a full scan as fallback if an overestimated table size leaves too
# few rows in the sample.
_SAMPLE_BYTES = 2**30
_MIN_SAMPLE_FRACTION = 0.001
_MIN_SAMPLE_ROWS_PER_PARTITION = 100

_ROWS_PER_DAILY_FILE = 10_000

# AQE coalesces partitions by compressed size, but amounts are several times larger in memory.
_COALESCED_PARTITION_BYTES = 16 * 2**20

_session_conf_lock = RLock()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before AQE coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def compute_task_count(spark: SparkSession, row_count: int, rows_per_task: int) -> int:
    """Return the task count for ``rows_per_task``, increased by up to 8x to use idle cores.

    AQE can coalesce the partitions of an aggregate or window but never splits them. With the
    session's fixed partition count, memory per task would therefore grow with the input.
    """
    min_tasks = row_count / rows_per_task
    return max(
        ceil(min_tasks),
        min(ceil(8 * min_tasks), spark.sparkContext.defaultParallelism),
        1,
    )


def compute_write_task_count(
    spark: SparkSession, row_count: int, rows_per_task: int, num_days: int
) -> int:
    """Like :func:`compute_task_count`, but raise the rows per task to avoid small daily files."""
    return compute_task_count(
        spark, row_count, max(rows_per_task, num_days * _ROWS_PER_DAILY_FILE)
    )


@contextmanager
def spread_over(spark: SparkSession, tasks: int) -> Iterator[None]:
    """Temporarily use at least ``tasks`` scan and shuffle partitions, coalescing only small ones.

    This sizes the tasks on both sides of an aggregate's own shuffle. A repartition could only do so
    by losing the partial aggregation that shrinks hot keys. The settings are session-wide, so they
    also affect concurrent queries, and a lock allows only one thread in this context at a time.
    """
    min_splits_key = "spark.sql.files.minPartitionNum"
    partitions_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    advisory_size_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    conf = spark.conf
    num_cores = spark.sparkContext.defaultParallelism
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    with _session_conf_lock:
        original_conf = {
            name: conf.get(name, None)
            for name in (min_splits_key, partitions_key, advisory_size_key)
        }
        try:
            conf.set(
                min_splits_key,
                max(tasks, int(original_conf[min_splits_key] or num_cores)),
            )
            conf.set(partitions_key, max(tasks, get_shuffle_partitions(spark)))
            conf.set(
                advisory_size_key,
                min(
                    _COALESCED_PARTITION_BYTES, parse_bytes(conf.get(advisory_size_key))
                ),
            )
            yield
        finally:
            for name, value in original_conf.items():
                if value is None:
                    conf.unset(name)
                else:
                    conf.set(name, value)


def is_below_broadcast_threshold(df: DataFrame) -> bool:
    """Return whether Spark's size estimate is within the session's auto-broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _estimate_size_bytes(df) <= threshold


class HotKeys:
    """The keys with more rows than an average shuffle partition. Falsy if there are none.

    Keys are counted lazily from the key columns, and counting is skipped for small tables. The
    result can be approximate, since it only affects partitioning and never query results. The
    expressions apply to any table with the same key columns. For pre-aggregated input, pass the
    name of the row count column as ``weight_col``.
    """

    def __init__(
        self, df: DataFrame, key: Sequence[str], weight_col: str | None = None
    ) -> None:
        self._rows = df
        self._weight = weight_col
        self._partitions = get_shuffle_partitions(df.sparkSession)
        num_buckets = self._partitions * _BUCKETS_PER_PARTITION
        # Cast the key, because equal values only hash equally if their types match across tables.
        dtypes = dict(df.dtypes)
        typed_key = ", ".join(f"try_cast({name} AS {dtypes[name]})" for name in key)
        self._hash = f"xxhash64({typed_key})"
        self._bucket = f"pmod({self._hash}, {num_buckets})"

    def __bool__(self) -> bool:
        return bool(self._shards)

    def apart_from(self, other: HotKeys) -> HotKeys:
        """Return these hot keys, identified by full hash if any bucket is hot in both tables."""
        if not (self and self._shards.keys() & other._shards.keys()):
            return self
        refined = copy(self)
        refined._bucket = self._hash
        sizes_df = refined._sizes_in(self._rows.filter(self.condition))
        avg_partition_rows = self._rows.agg(self._size).first()[0] / self._partitions
        heavy_hitters = sizes_df.filter(col("size") > avg_partition_rows / 2).collect()
        refined._shards = {
            key: ceil(_SHARDS_PER_PARTITION * n / avg_partition_rows)
            for key, n in heavy_hitters
        }
        return refined

    @property
    def condition(self) -> Column:
        """A condition that is true for rows with a hot key."""
        return expr(self._is_hot)

    @property
    def shard_count(self) -> str:
        """A SQL expression for the shard count of a row's key, which is 1 unless the key is hot."""
        map_entries = ", ".join(
            f"{bucket}L, {shards}" for bucket, shards in self._shards.items()
        )
        return f"IF({self._is_hot}, map({map_entries})[{self._bucket}], 1)"

    @property
    def _is_hot(self) -> str:
        return f"{self._bucket} IN ({', '.join(map(str, self._shards))})"

    @cached_property
    def _shards(self) -> dict[int, int]:
        if not self._weight and is_below_broadcast_threshold(self._rows):
            return {}
        bucket_sizes = self._bucket_sizes()
        avg_partition_rows = sum(bucket_sizes.values()) / self._partitions
        return {
            bucket: ceil(
                _SHARDS_PER_PARTITION * bucket_sizes[bucket] / avg_partition_rows
            )
            for bucket in sorted(bucket_sizes, key=bucket_sizes.get, reverse=True)
            if bucket_sizes[bucket] > avg_partition_rows
        }

    @property
    def _size(self) -> Column:
        return expr(f"sum({self._weight or 1}) AS size")

    def _sizes_in(self, df: DataFrame) -> DataFrame:
        return df.groupBy(expr(self._bucket)).agg(self._size)

    def _bucket_sizes(self) -> dict[int, int]:
        fraction = max(
            _SAMPLE_BYTES / max(_estimate_size_bytes(self._rows), 1),
            _MIN_SAMPLE_FRACTION,
        )
        if fraction < 1:
            sampled_sizes = dict(
                self._sizes_in(self._rows.sample(fraction, seed=0)).collect()
            )
            if (
                sum(sampled_sizes.values())
                >= _MIN_SAMPLE_ROWS_PER_PARTITION * self._partitions
            ):
                return sampled_sizes
        return dict(self._sizes_in(self._rows).collect())


def _estimate_size_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
