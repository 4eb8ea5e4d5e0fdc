"""Monthly play counts kept current while the play log arrives as a stream.

Re-delivered plays are dropped by Structured Streaming's keyed deduplication
on ``listen_id`` (state in the state store, partitioned by key); late plays
simply update the month of their own ``listen_time``, since the aggregate has
no watermark and so never closes a month. Each micro-batch publishes the whole
(small: one row per month) result as a new snapshot; readers take the newest
complete snapshot, so the table always holds current counts. The checkpoint
makes a restart resume exactly where the last committed batch ended.

The deduplication state grows with the number of distinct plays. It must: a
re-delivery may arrive at any distance, and counts are exact. On a cluster use
the RocksDB state store provider so that state lives on local disk with
incremental checkpoints.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tessera.plans.music import monthly_listens


def table_stream(spark: SparkSession, path: str, schema: StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table, a single file or a folder of files, read as an unbounded stream.

    New files dropped into a folder are picked up by later batches.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    head, _, name = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{head}/{name[:-1]}[{name[-1]}]")  # a pattern matches files and folders alike


def _snapshot_writer(sink: str):
    def write(batch: DataFrame, epoch: int) -> None:
        (batch.withColumn("_epoch", F.lit(epoch).cast("bigint"))
         .withColumn("_write", F.lit(uuid.uuid4().hex))
         .coalesce(1).write.mode("errorifexists").parquet(f"{sink}/epoch={epoch:012d}_{uuid.uuid4().hex}"))
    return write


def start_monthly_listens(stream: DataFrame, sink: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Start the streaming aggregate; every batch writes a full snapshot under ``sink``."""
    counts = monthly_listens(stream)
    writer = (counts.writeStream.outputMode("complete").foreachBatch(_snapshot_writer(sink))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_snapshot(spark: SparkSession, sink: str) -> DataFrame:
    """The newest complete snapshot of a snapshot sink (one write of the latest epoch)."""
    snaps = spark.read.parquet(sink)
    latest = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    heads = (snaps.select("_epoch", "_write").distinct()
             .withColumn("_max", F.max("_epoch").over(latest))
             .where(F.col("_epoch") == F.col("_max"))
             .agg(F.min("_write").alias("_write")))
    return snaps.join(F.broadcast(heads), "_write").drop("_epoch", "_write", "epoch")


def current_monthly_listens(spark: SparkSession, sink: str) -> DataFrame:
    return current_snapshot(spark, sink).select("year_month", "total_listens")
