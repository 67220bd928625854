"""Spark session setup for the CLI and helpers for running independent actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# AQE sizes shuffle partitions and splits join partitions skewed by high-volume accounts, even at
# the cost of an extra shuffle. Jobs repeat many small plans, so the codegen cache is enlarged and
# Python call-site capture is disabled. A few megabytes may span a hundred daily partitions, so
# small outputs are still written by all cores, but their files are listed without a Spark job.
SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("ledgerflow").config(
        map=SETTINGS | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def in_background(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> Iterator[list[Future[T]]]:
    """Submit independent Spark actions concurrently so small ones don't queue behind large ones.

    They inherit the caller's job group, tags and scratch scope. Exiting blocks until all finish.
    """
    with ThreadPoolExecutor() as pool:
        yield [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with in_background(spark, actions) as futures:
        return [future.result() for future in futures]
