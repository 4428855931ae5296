"""Run micro-batch jobs over a Parquet file stream, and replay stored tables as streams."""

import uuid
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shelfcast.scratch import scratch_scope
from shelfcast.session import TARGET_PARTITION_BYTES, use_small_partitions
from shelfcast.sources import folders
from shelfcast.sources.stored_table import COMPRESSION

# Limits the micro-batch size when catching up after a long outage.
MAX_FILES_PER_DELIVERY = 10_000
# A task reads at least one row group, so replayed tables are written as small files.
ROWS_PER_FILE = 250_000


class StreamJob(Protocol):
    """A streaming job that maintains tables under ``root`` from input rows matching ``schema``."""

    spark: SparkSession
    root: str
    schema: StructType

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply row-level transformations. They run in the streaming plan, where they are pushed down to the scan."""

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one prepared micro-batch. After a failure, Spark retries the call with the same rows."""

    def result(self) -> DataFrame:
        """Return the stored table as of the latest micro-batch."""


def start(
    job: StreamJob, input_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start ``job`` on the unprocessed files in ``input_dir``, resuming from its checkpoint.

    Without a trigger ``interval`` (such as "5 minutes"), the query stops once all available files are processed.
    """
    stream_df = (
        job.spark.readStream.schema(job.schema)
        .option("maxFilesPerTrigger", MAX_FILES_PER_DELIVERY)
        .parquet(input_dir)
    )
    trigger = {"processingTime": interval} if interval else {"availableNow": True}

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        estimated_bytes = batch_df.rdd.getNumPartitions() * TARGET_PARTITION_BYTES
        with scratch_scope(job.spark), use_small_partitions(
            job.spark, estimated_bytes
        ), use_small_partitions(batch_df.sparkSession, estimated_bytes):
            job.apply(batch_df, batch_id)

    writer = (
        job.prepare(stream_df)
        .writeStream.foreachBatch(process_batch)
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", f"{job.root}/_checkpoint").start()


def run_stream(job: StreamJob, input_dir: str, interval: str | None = None) -> None:
    """Start ``job`` and await termination, applying ``use_small_partitions`` to the source scans as well."""
    with use_small_partitions(job.spark):
        start(job, input_dir, interval).awaitTermination()


def _remove_replay_files(spark: SparkSession, batch_dir: str) -> None:
    fs, hadoop_path = folders.resolve_hadoop_path(spark, batch_dir)
    fs.delete(hadoop_path, True)


def replay(
    job: StreamJob, df: DataFrame, sequence_column: str, deliveries: int = 3
) -> None:
    """Backfill ``job`` from ``df``, batched by equal-width ranges of the non-null integer ``sequence_column``.

    The stream is stopped after each batch and resumed for the next, as it would be under a scheduler.
    Each batch is selected with a range filter to avoid a sort, and its files are deleted once committed.
    """
    min_seq, max_seq = df.agg(
        zeroifnull(F.min(sequence_column)), zeroifnull(F.max(sequence_column))
    ).first()
    stride = (max_seq - min_seq) // deliveries + 1
    run_id = uuid.uuid4().hex
    staging_dir = f"{job.root}/_waiting-{run_id}"
    input_dir = f"{job.root}/replayed"
    for batch_index, lower_bound in enumerate(range(min_seq, max_seq + 1, stride)):
        batch_df = df.filter(
            col(sequence_column).between(
                lower_bound, min(lower_bound + stride - 1, max_seq)
            )
        )
        # Always process the first batch, even if empty, so that the job's tables are created.
        if not batch_index or not batch_df.isEmpty():
            batch_df.write.option("maxRecordsPerFile", ROWS_PER_FILE).parquet(
                staging_dir, compression=COMPRESSION
            )
            folders.move_dir(
                job.spark,
                staging_dir,
                batch_dir := f"{input_dir}/{run_id}-{batch_index}",
            )
            run_stream(job, f"{input_dir}/*")
            _remove_replay_files(job.spark, batch_dir)
