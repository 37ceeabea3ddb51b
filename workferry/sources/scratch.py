"""Intermediate tables in the cluster's shared folder, ``spark.checkpoint.dir``.

Lineage is cut by writing Parquet there. That survives the loss of any executor, and it gives the
next plan true sizes and column pruning, which an RDD checkpoint does not.
"""

import logging
import tempfile
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from workferry.session import session_setting
from workferry.sources.paths import OwnedPath, SharedPath

log = logging.getLogger(__name__)

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Without this setting, shuffle files stay on disk until garbage collection triggers their cleanup.
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shared_folder(spark: SparkSession) -> SharedPath:
    """Return the checkpoint folder shared by all executors. It may be unset only in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="workferry-"))
        folder = sc.getCheckpointDir()
    return SharedPath(spark, folder)


def create_output_folder(spark: SparkSession, prefix: str) -> SharedPath:
    """Create a persistent output folder for a job that was not given an output path."""
    folder = OwnedPath(get_shared_folder(spark), prefix).make_folder()
    log.info("writing %s to %s", prefix, folder)
    return folder


@dataclass(frozen=True)
class StagedTable:
    """A materialized intermediate table and the metrics observed while writing it."""

    rows: DataFrame
    metrics: dict[str, Any]
    path: OwnedPath

    def discard(self) -> None:
        """Delete the staged files now instead of at application exit."""
        self.path.remove()


def write_new_table(
    rows: DataFrame, path: SharedPath, partition_by: str | None = None
) -> None:
    """Write a new Parquet table and clean up its shuffle files as soon as the write completes."""
    with session_setting(rows.sparkSession, _SHUFFLE_CLEANUP_SETTING, "true"):
        rows.write.parquet(str(path), partitionBy=partition_by)


def stage(
    rows: DataFrame, partition_by: str | None = None, **metrics: Column
) -> StagedTable:
    """Materialize ``rows`` as Parquet, computing the ``metrics`` aggregates during the write."""
    spark, schema = rows.sparkSession, rows.schema
    path = OwnedPath(get_shared_folder(spark), "staged")
    observation = Observation()
    if metrics:
        rows = rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    write_new_table(rows, path, partition_by)
    path.remove_at_exit()
    staged_df = spark.read.schema(schema).parquet(str(path))
    return StagedTable(staged_df, observation.get if metrics else {}, path)


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Materialize ``rows`` so that multiple queries can read them without recomputation."""
    return stage(rows, partition_by).rows
