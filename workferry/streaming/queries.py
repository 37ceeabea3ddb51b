"""Streaming queries that replay Parquet tables, restarting the job after each delivery of rows."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from workferry.functions.records import row_md5
from workferry.model import (
    CHANGE_FEED_SCHEMA,
    FEED_TABLES,
    ITEM_TABLES,
    MIGRATED_SCHEMAS,
    NUMBERED_TABLES,
    SCHEMAS,
)
from workferry.operators.chunking import SMALL_MAX_ROWS
from workferry.operators.relations import union_per_table
from workferry.sources.scratch import create_output_folder
from workferry.sources.tables import (
    read_migrated,
    read_source_and_migrated_tables,
    read_tables,
)
from workferry.streaming import export, live, verification
from workferry.streaming.replay import replay_tables

ALLOWED_LAG = datetime.timedelta(minutes=5)


def stream_item_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append export rows as work items arrive and return the full export."""
    tables = read_tables(spark, data_dir)
    return replay_tables(
        spark,
        {"work_item": tables["work_item"]},
        SCHEMAS,
        lambda streams, job_dir: export.export_items(
            streams["work_item"], tables, job_dir
        ),
    )


def stream_mission_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each mission's item count, key range and number of 400-row files as articles arrive."""
    tables = read_tables(spark, data_dir, ITEM_TABLES)
    return replay_tables(
        spark,
        {"article": tables["article"]},
        SCHEMAS,
        lambda streams, job_dir: export.track_mission_sizes(
            streams["article"], tables, job_dir, SMALL_MAX_ROWS
        ),
    )


def stream_link_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each work item's link lists as links arrive."""
    tables = read_tables(spark, data_dir, ["liaison", "work_item"])
    return replay_tables(
        spark,
        {"liaison": tables["liaison"]},
        SCHEMAS,
        lambda streams, job_dir: export.maintain_link_lists(
            streams["liaison"], tables["work_item"], job_dir
        ),
    )


def stream_item_article_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join migrated work items to their articles, emitting each item once both have arrived."""
    return replay_tables(
        spark,
        read_migrated(spark, data_dir, NUMBERED_TABLES),
        MIGRATED_SCHEMAS,
        lambda streams, job_dir: export.join_items_with_articles(
            streams["work_item"], streams["article"], job_dir
        ),
    )


def stream_table_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each table incrementally, so its result is ready as soon as its load finishes."""
    source_tables, migrated_tables = read_source_and_migrated_tables(spark, data_dir)
    return replay_tables(
        spark,
        migrated_tables,
        MIGRATED_SCHEMAS,
        lambda streams, job_dir: verification.reconcile_tables(
            spark, streams, source_tables, job_dir
        ),
    )


def stream_row_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each article's verification status as migrated articles arrive."""
    source_tables, migrated_tables = read_source_and_migrated_tables(
        spark, data_dir, ["article"]
    )
    return replay_tables(
        spark,
        migrated_tables,
        MIGRATED_SCHEMAS,
        lambda streams, job_dir: verification.verify_rows(
            streams["article"], source_tables["article"], job_dir
        ),
    )


def stream_monthly_load_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track how many of each month's work items have been loaded into the target."""
    source_tables, migrated_tables = read_source_and_migrated_tables(
        spark, data_dir, ["work_item"]
    )
    return replay_tables(
        spark,
        migrated_tables,
        MIGRATED_SCHEMAS,
        lambda streams, job_dir: verification.track_monthly_progress(
            streams["work_item"], source_tables["work_item"], job_dir
        ),
    )


def live_source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the change feeds and classify each differing key as lagging or by mismatch type."""
    tables = read_tables(spark, data_dir)
    return replay_tables(
        spark,
        read_tables(spark, data_dir, FEED_TABLES),
        dict.fromkeys(FEED_TABLES, CHANGE_FEED_SCHEMA),
        lambda feeds, job_dir: live.reconcile_live(
            *feeds.values(), tables, job_dir, ALLOWED_LAG
        ),
    )


def stream_change_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the source change feed to table replicas and return each row's key, MD5 and change ID."""
    tables = read_tables(spark, data_dir)
    job_dir = create_output_folder(spark, "catch-up")
    replay_tables(
        spark,
        read_tables(spark, data_dir, ["source_change"]),
        {"source_change": CHANGE_FEED_SCHEMA},
        lambda feeds, output_dir: live.apply_changes(
            feeds["source_change"], tables, output_dir
        ),
        job_dir=job_dir,
    )
    replicas = live.read_current_copies(spark, job_dir)

    def compute_row_digests(table_name: str) -> DataFrame:
        digest = row_md5(replicas[table_name], SCHEMAS[table_name].names).alias(
            "row_md5"
        )
        return replicas[table_name].select("row_key", digest, "change_id")

    return union_per_table(replicas, compute_row_digests)
