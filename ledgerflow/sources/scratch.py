"""Store intermediate results in the shared checkpoint folder so they survive executor loss."""

from __future__ import annotations

import tempfile
import warnings
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from ledgerflow.sources.locations import Location, WorkFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
NO_SUCCESS_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

_scoped_folders: ContextVar[list[WorkFolder]] = ContextVar("scratch folders")
_table_folders: WeakKeyDictionary[DataFrame, WorkFolder] = WeakKeyDictionary()


def create_session_folder(spark: SparkSession, purpose: str) -> WorkFolder:
    """Create a folder shared by all executors, deleted when Spark exits."""
    return Location.of(spark, _get_shared_folder(spark)).new_work_folder(purpose)


def scratch_folder(spark: SparkSession, purpose: str) -> WorkFolder:
    """Create a folder shared by all executors, deleted when its scope ends or Spark exits."""
    folder = create_session_folder(spark, purpose)
    _scoped_folders.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Clean up the block's scratch folders on exit so they don't accumulate in long-running jobs."""
    folders: list[WorkFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.discard()


def materialize(rows: DataFrame, **options: str) -> DataFrame:
    """Write a DataFrame to a scratch table with the given Parquet ``options`` and read it back.

    This truncates the lineage, makes non-deterministic results stable, and gives the planner
    accurate size statistics.
    """
    spark = rows.sparkSession
    folder = scratch_folder(spark, "table")
    rows.write.mode("append").options(**NO_SUCCESS_MARKER, **options).parquet(
        str(folder)
    )
    materialized_df = spark.read.schema(rows.schema).parquet(str(folder))
    _table_folders[materialized_df] = folder
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete scratch tables returned by :func:`materialize`. They must not be read afterwards."""
    for df in dfs:
        _table_folders.pop(df).discard()


def materialize_with_metric(rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Materialize rows and compute an aggregate metric in the same pass."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, metric.alias("value")))
    return materialized_df, observation.get["value"]


def materialize_counted(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize rows and count them in the same pass."""
    return materialize_with_metric(rows, count("*"))


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        if folder.startswith("file:") and not sc.master.startswith("local"):
            warnings.warn(
                f"{folder} must be mounted on every machine of the cluster",
                stacklevel=1,
            )
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerflow-"))
    return sc.getCheckpointDir()
