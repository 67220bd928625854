"""Spark session helpers for corpus operators: Python worker setup and DataFrame materialization."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import Any
from uuid import uuid4
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

import ledgerflow
from ledgerflow.operators.skew import get_shuffle_partitions
from ledgerflow.sources.scratch import (
    materialize,
    scratch_folder,
    create_session_folder,
)

# Rows can be several megabytes, so use small row groups and check their size from the first row.
WIDE_ROW_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(16 * 2**20),
    "parquet.page.size.row.check.min": "1",
}

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_prepared_contexts: WeakSet[SparkContext] = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the Python workers and cap the Arrow batch size if not already set."""
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, "8m")
    if spark.sparkContext not in _prepared_contexts:
        archive = create_session_folder(spark, "code") / f"ledgerflow-{uuid4().hex}.zip"
        archive.write_bytes(_zip_library())
        spark.sparkContext.addPyFile(archive.uri)
        _prepared_contexts.add(spark.sparkContext)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily have Spark clean up each write's shuffle files as soon as the write completes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def store(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared scratch folder so that it survives executor loss."""
    with freeing_shuffles(df.sparkSession):
        return materialize(df, **WIDE_ROW_OPTIONS)


def materialize_with_metric(
    df: DataFrame, metric_expr: str = "count(*)"
) -> tuple[DataFrame, Any]:
    """Materialize a DataFrame and compute a SQL aggregate over it in the same pass."""
    observation = Observation()
    materialized_df = store(df.observe(observation, expr(metric_expr).alias("value")))
    return materialized_df, observation.get["value"]


def materialize_bucketed(df: DataFrame, key: str) -> DataFrame:
    """Materialize a DataFrame bucketed by ``key``, so joins on it shuffle only the other side."""
    spark = df.sparkSession
    table_name = f"ledgerflow_scratch_{uuid4().hex}"
    writer = df.write.format("parquet").bucketBy(get_shuffle_partitions(spark), key)
    with freeing_shuffles(spark):
        writer.saveAsTable(
            table_name, path=str(scratch_folder(spark, "buckets")), **WIDE_ROW_OPTIONS
        )
    bucketed_df = spark.table(table_name)
    # Safe to drop: the bucket spec is already resolved, and an external table keeps its files.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


def _zip_library() -> bytes:
    package_dir = Path(ledgerflow.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()
