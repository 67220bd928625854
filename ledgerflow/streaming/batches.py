"""Shared streaming utilities: file sources, checkpointing, and replaying a table as a stream.

Every job takes a stream and returns a ``DataStreamWriter``; the caller sets a trigger and starts
it. Spark may reprocess the last micro-batch after a restart, so each job must be idempotent.
Jobs re-read their lookup tables for every batch, because concurrent loads may update them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, percentile_approx, when
from pyspark.sql.streaming import DataStreamWriter

from ledgerflow.schemas import Table
from ledgerflow.sources.scratch import scratch_folder, scratch_scope
from ledgerflow.sources.warehouse import Warehouse

StreamingJob = Callable[[DataFrame], DataStreamWriter]


def read_parquet_stream(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Stream Parquet files from a folder and its subfolders using the table's schema."""
    reader = spark.readStream.schema(table.ddl).option("recursiveFileLookup", True)
    return reader.parquet(folder)


def for_each_batch(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    apply: Callable[[DataFrame, int], int],
) -> DataStreamWriter:
    """Build a writer that processes and audits each micro-batch, checkpointing to the warehouse.

    After each batch, replaced files past the warehouse's retention period are cleaned up.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with warehouse.audit.run(name, f"batch {batch_id}") as run, scratch_scope():
            run.rows = apply(batch_df, batch_id)
            warehouse.expire()

    checkpoint_path = str(warehouse.root / f"_checkpoints/{name}")
    return stream.writeStream.option(
        "checkpointLocation", checkpoint_path
    ).foreachBatch(process_batch)


def get_input_files(*dfs: DataFrame) -> set[str]:
    """Return the DataFrames' input files. The set changes whenever a source table is written."""
    return {file for df in dfs for file in df.inputFiles()}


def replay(
    df: DataFrame,
    table: Table,
    arrival_order: Column,
    job: StreamingJob,
    num_batches: int = 3,
) -> None:
    """Replay a table's history through a streaming job, blocking until it is fully processed.

    Rows are split into batches of similar size by the numeric ``arrival_order``, nulls first.
    Rows with equal values share a batch. Each batch is a folder delivered with a single rename.
    """
    spark = df.sparkSession
    quantiles = [batch_no / num_batches for batch_no in range(1, num_batches + 1)]
    (upper_bounds,) = df.select(
        percentile_approx(arrival_order, quantiles, accuracy=100)
    ).first()
    batch_expr = lit(0)
    for batch_no, bound in enumerate((upper_bounds or [])[:-1], start=1):
        batch_expr = when(arrival_order > bound, batch_no).otherwise(batch_expr)

    folder = scratch_folder(spark, "replay")
    staging = folder / "waiting"
    inbox = folder / "inbox"
    df.withColumn("batch", batch_expr).write.partitionBy("batch").parquet(str(staging))
    inbox.make_folder()
    query = job(read_parquet_stream(spark, str(inbox), table)).start()
    try:
        for batch_no in range(num_batches):
            if (staging / f"batch={batch_no}").exists():
                (staging / f"batch={batch_no}").move_to(inbox / str(batch_no))
                query.processAllAvailable()
    finally:
        query.stop()
