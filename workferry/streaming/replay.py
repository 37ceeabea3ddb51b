"""Replay static tables through a streaming job to simulate an incremental load with restarts."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.types import StructType

from workferry.concurrency import map_concurrently
from workferry.model import Tables
from workferry.sources.paths import SharedPath, temporary_folder
from workferry.sources.scratch import create_output_folder, get_shared_folder
from workferry.sources.tables import cast_to_schema
from workferry.streaming.jobs import SHUFFLE_PARTITIONS, StreamJob, read_landing_stream

DELIVERY = "delivery"

_BYTES_PER_PARTITION = 16 << 20


def replay_tables(
    spark: SparkSession,
    tables: Tables,
    schemas: Mapping[str, StructType],
    build_job: Callable[[Tables, SharedPath], StreamJob],
    num_deliveries: int = 3,
    after_delivery: Callable[[DataFrame], None] | None = None,
    job_dir: SharedPath | None = None,
) -> DataFrame:
    """Stream every row of ``tables`` through a job and return the job's final result.

    ``build_job`` receives the streams keyed by table name, and ``job_dir`` (a new folder by
    default). Rows are split round-robin into ``num_deliveries`` batches, unless their table assigns
    them with a ``delivery`` column. After each delivery the job processes all available data and
    stops, so the next run resumes from its checkpoint. ``after_delivery`` is called with the job's
    result after each run.
    """
    with temporary_folder(get_shared_folder(spark), "replay") as root:
        staging_dir = root / "waiting"
        landing_dir = root / "landing"

        def prepare_stream(table_name: str) -> DataFrame:
            df = tables[table_name]
            schema = schemas[table_name]
            if DELIVERY not in df.columns:
                df = df.withColumn(
                    DELIVERY, monotonically_increasing_id() % num_deliveries
                )
            df = cast_to_schema(df, schema).select(*schema.names, DELIVERY)
            df.write.parquet(str(staging_dir / table_name), partitionBy=DELIVERY)
            return read_landing_stream(
                spark, (landing_dir / table_name).make_folder(), schema
            )

        streams = dict(zip(tables, map_concurrently(spark, prepare_stream, tables)))
        job = build_job(streams, job_dir or create_output_folder(spark, "stream"))
        num_partitions = _choose_shuffle_partitions(spark, staging_dir.size())
        for delivery in range(num_deliveries):
            for table_name in tables:
                if (
                    partition_dir := staging_dir / table_name / f"{DELIVERY}={delivery}"
                ).exists():
                    partition_dir.move_to(landing_dir / table_name / str(delivery))
            job.catch_up(num_partitions)
            if after_delivery:
                after_delivery(job.result())
    return job.result()


def _choose_shuffle_partitions(spark: SparkSession, stream_bytes: int) -> int:
    """Return a partition count based on data size and core count, capped at the session setting."""
    target_partitions = max(
        stream_bytes // _BYTES_PER_PARTITION, spark.sparkContext.defaultParallelism
    )
    return min(target_partitions, int(spark.conf.get(SHUFFLE_PARTITIONS)))
