"""Restartable streaming jobs with exactly-once output.

A job's folder contains its checkpoint and its result table. To resume a job, recreate it with the
same folder and start it.
"""

import threading
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from workferry.session import session_setting
from workferry.sources.paths import Location
from workferry.sources.stored import MergeOnReadTable, StoredTable

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# Number of previous result snapshots to retain for queries that are still reading them.
_RETAINED_VERSIONS = 2
_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamJob:
    """A configured streaming query and a function that reads its current result.

    The number of state store partitions is fixed on the job's first start, and each one is
    committed in every micro-batch. ``num_partitions`` sets that number, overriding the session's
    shuffle partitions.
    """

    spark: SparkSession
    writer: DataStreamWriter
    result: Callable[[], DataFrame]

    def start(
        self, interval: str = "1 minute", num_partitions: int | None = None
    ) -> StreamingQuery:
        """Start the query and trigger one micro-batch per interval until it is stopped."""
        return self._start(self.writer.trigger(processingTime=interval), num_partitions)

    def catch_up(self, num_partitions: int | None = None) -> None:
        """Process all available data, then stop."""
        self._start(
            self.writer.trigger(availableNow=True), num_partitions
        ).awaitTermination()

    def _start(
        self, writer: DataStreamWriter, num_partitions: int | None
    ) -> StreamingQuery:
        # A query copies the session config on start, so the setting can be restored immediately.
        with _START_LOCK:
            shuffle_partitions = str(
                num_partitions or self.spark.conf.get(SHUFFLE_PARTITIONS)
            )
            with session_setting(self.spark, SHUFFLE_PARTITIONS, shuffle_partitions):
                return writer.start()


def read_landing_stream(
    spark: SparkSession, folder: Location, schema: StructType, max_files: int = 10_000
) -> DataFrame:
    """Stream Parquet files from a folder and its subfolders, using the given schema."""
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files)
    return reader.parquet(str(folder), recursiveFileLookup=True)


def get_result_folder(job_dir: Location) -> str:
    """Return the path of a job's result table."""
    return f"{job_dir}/result"


def get_result_table(
    spark: SparkSession,
    job_dir: Location,
    fold: Callable[[DataFrame], DataFrame] | None = None,
) -> StoredTable:
    """Return a job's result table, as a :class:`MergeOnReadTable` if ``fold`` is given."""
    if fold:
        return MergeOnReadTable(
            spark, get_result_folder(job_dir), fold, history=_RETAINED_VERSIONS
        )
    return StoredTable(spark, get_result_folder(job_dir), _RETAINED_VERSIONS)


def create_append_job(stream_df: DataFrame, job_dir: Location) -> StreamJob:
    """Create a job that appends a stream to a Parquet table via Spark's transactional file sink."""
    spark = stream_df.sparkSession
    folder = get_result_folder(job_dir)
    writer = (
        _create_stream_writer(stream_df, job_dir)
        .format("parquet")
        .option("path", folder)
    )
    return StreamJob(
        spark, writer, lambda: spark.read.schema(stream_df.schema).parquet(folder)
    )


def create_update_job(
    stream_df: DataFrame,
    job_dir: Location,
    table: StoredTable,
    initial: DataFrame,
    apply: Callable[[DataFrame], object],
    present: Callable[[DataFrame], DataFrame] = lambda df: df,
    output_mode: str = "append",
) -> StreamJob:
    """Create a job that updates a stored table with each micro-batch.

    A new table is initialized with ``initial``, and ``present`` transforms the table on read.
    ``apply`` must commit exactly one write to the table per micro-batch. The commit count then
    shows whether a micro-batch that Spark replays after a restart has already been applied.
    """
    if not table.exists():
        table.replace(initial)

    def apply_idempotently(batch_df: DataFrame, batch_id: int) -> None:
        applied_batches = table.writes() - 1
        if applied_batches == batch_id:
            apply(batch_df)
        elif applied_batches == batch_id + 1:
            # Evaluate the replayed batch anyway, or Spark will not commit its state stores.
            batch_df.write.format("noop").mode("append").save()
        else:
            raise RuntimeError(
                f"{table.folder} holds {applied_batches} batches instead of {batch_id}"
            )

    writer = (
        _create_stream_writer(stream_df, job_dir)
        .outputMode(output_mode)
        .foreachBatch(apply_idempotently)
    )
    return StreamJob(stream_df.sparkSession, writer, lambda: present(table.read()))


def _create_stream_writer(stream_df: DataFrame, job_dir: Location) -> DataStreamWriter:
    return stream_df.writeStream.option("checkpointLocation", f"{job_dir}/checkpoint")
