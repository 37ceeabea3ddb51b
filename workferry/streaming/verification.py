"""Streaming jobs that verify a target against a static source while the target is being loaded."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, count_if, lit, when

from workferry.functions.columns import content_fields
from workferry.functions.dates import format_month
from workferry.functions.hashing import row_hash
from workferry.model import Tables
from workferry.operators.compare import upsert
from workferry.operators.fingerprints import (
    fingerprint_aggregates,
    hash_table_rows,
    snapshot_tables,
)
from workferry.operators.relations import union_all
from workferry.plans.reconcile.comparison import build_baseline, upsert_post_snapshot
from workferry.sources.paths import Location
from workferry.streaming.distinct import deduplicate_stream
from workferry.streaming.jobs import StreamJob, get_result_table, create_update_job

_PROGRESS_COLUMNS = ("loaded_rows", "loaded_items", "arrived_items")


def reconcile_tables(
    spark: SparkSession, streams: Tables, source_tables: Tables, job_dir: Location
) -> StreamJob:
    """Build a job that compares each target table's row count and digest with its source baseline.

    Streaming state is only a count and a few sums per table. The digests match the batch job's.
    """
    comparison = get_result_table(spark, job_dir)
    fingerprints_df = (
        hash_table_rows(streams)
        .groupBy("table_name")
        .agg(*fingerprint_aggregates("hash"))
    )
    return create_update_job(
        fingerprints_df,
        job_dir,
        comparison,
        initial=build_baseline(snapshot_tables(spark, source_tables)).fillna(
            {"pstmig_cnt": 0}
        ),
        apply=lambda snapshot_df: comparison.replace(
            upsert_post_snapshot(comparison.read(), snapshot_df)
        ),
        present=lambda df: df.withColumn("matches", df.pre_md5.eqNullSafe(df.post_md5)),
        output_mode="update",
    )


def verify_rows(
    target_stream: DataFrame, source_df: DataFrame, job_dir: Location
) -> StreamJob:
    """Build a job that classifies each ID as missing, unexpected, different, repeated or verified.

    For each ID and content hash, the job stores the number of target rows received and whether that
    version is in the source. The source is hashed once, and each micro-batch reads only its own rows.
    """
    content_columns = [field.name for field in content_fields(source_df)]

    def to_version_rows(df: DataFrame, in_source: bool) -> DataFrame:
        tracking_columns = {
            "arrivals": lit(int(not in_source)).cast("long"),
            "in_source": lit(in_source),
        }
        return df.select(
            "id", row_hash(df, content_columns).alias("content")
        ).withColumns(tracking_columns)

    aggregates = F.sum("arrivals").alias("arrivals"), bool_or("in_source").alias(
        "in_source"
    )
    versions_table = get_result_table(
        target_stream.sparkSession,
        job_dir,
        lambda df: df.groupBy("id", "content").agg(*aggregates),
    )

    def merge_batch(batch_df: DataFrame) -> None:
        versions_table.merge(to_version_rows(batch_df, in_source=False))

    def classify_ids(versions_df: DataFrame) -> DataFrame:
        match_count = F.sum(when(col("in_source"), col("arrivals")).otherwise(0))
        verdict = (
            when(col("arrivals") == 0, "missing")
            .when(~col("in_source"), "unexpected")
            .when(col("equal_arrivals") < col("arrivals"), "different")
            .when(col("arrivals") > 1, "repeated")
            .otherwise("verified")
        )
        counts_df = versions_df.groupBy("id").agg(
            *aggregates, match_count.alias("equal_arrivals")
        )
        return counts_df.select(
            "id", "arrivals", "equal_arrivals", verdict.alias("verdict")
        )

    return create_update_job(
        target_stream,
        job_dir,
        versions_table,
        to_version_rows(source_df, in_source=True),
        merge_batch,
        classify_ids,
    )


def track_monthly_progress(
    target_stream: DataFrame, source_df: DataFrame, job_dir: Location
) -> StreamJob:
    """Build a job that counts expected, loaded and outstanding work items per creation month."""
    progress_table = get_result_table(target_stream.sparkSession, job_dir)
    expected_df, loaded_df = (
        df.select("id", _month_column()) for df in (source_df, target_stream)
    )
    # An ID's first arrival counts toward its source month, even if the target row's month differs.
    streams_by_metric = {
        "loaded_rows": loaded_df,
        "loaded_items": deduplicate_stream(loaded_df),
        "arrived_items": deduplicate_stream(loaded_df.select("id")).join(
            expected_df, "id"
        ),
    }
    events_df = union_all(
        df.withColumn("kind", lit(metric)) for metric, df in streams_by_metric.items()
    )
    totals_df = events_df.groupBy("month").agg(
        *(count_if(col("kind") == metric).alias(metric) for metric in _PROGRESS_COLUMNS)
    )

    def upsert_batch(batch_df: DataFrame) -> None:
        updated_df = upsert(
            progress_table.read(),
            batch_df,
            "month",
            {name: name for name in _PROGRESS_COLUMNS},
        )
        progress_table.replace(updated_df.fillna(0))

    def with_outstanding_items(progress_df: DataFrame) -> DataFrame:
        outstanding = col("expected_items") - col("arrived_items")
        return progress_df.withColumn("outstanding_items", outstanding).drop(
            "arrived_items"
        )

    initial_df = expected_df.groupBy("month").agg(
        count("*").alias("expected_items"),
        *(lit(0).cast("long").alias(name) for name in _PROGRESS_COLUMNS),
    )
    return create_update_job(
        totals_df,
        job_dir,
        progress_table,
        initial_df,
        upsert_batch,
        with_outstanding_items,
        "update",
    )


def _month_column() -> Column:
    return coalesce(format_month("estimation_start"), lit("unknown")).alias("month")
