"""Change data capture (CDC) jobs that reconcile and replicate a live source."""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    explode,
    isnotnull,
    lit,
    max_by,
    struct,
    when,
)

from workferry.concurrency import map_concurrently
from workferry.model import SCHEMAS, Tables
from workferry.operators.compare import IS_POST, union_sides, when_side
from workferry.plans.changes import (
    ROW_KEY_COLUMNS,
    last_changes,
    rejection_reason,
    row_key,
    get_table_versions,
    get_change_versions,
)
from workferry.sources.paths import Location
from workferry.sources.scratch import stage
from workferry.sources.stored import MergeOnReadTable, StoredTable
from workferry.sources.tables import cast_to_schema, create_local_df
from workferry.streaming.jobs import StreamJob, get_result_table, create_update_job


def reconcile_live(
    source_feed: DataFrame,
    target_feed: DataFrame,
    tables: Tables,
    job_dir: Location,
    allowed_lag: datetime.timedelta,
    compact_after: int = 16,
) -> StreamJob:
    """Report keys that differ between source and target, given ``tables`` as their initial snapshot.

    A key is ``lagging`` if the target has a version that was current in the source within
    ``allowed_lag`` of the latest commit. Otherwise it is ``missing``, ``unexpected`` or
    ``different``, no matter how often the row changes. The allowed lag must cover both replication
    and change feed latency.

    The stream is stateless: each micro-batch appends only its own changes to the pending changes.
    Compaction runs at least ``compact_after`` micro-batches apart. It moves matching keys from the
    pending changes to the baseline table and prunes obsolete versions of the remaining keys.
    Results do not depend on arrival order.
    """
    spark = source_feed.sparkSession
    changes_df = union_sides(
        get_change_versions(source_feed), get_change_versions(target_feed)
    )
    empty_df = create_local_df(spark, [], changes_df.schema)
    baseline_table = MergeOnReadTable(
        spark, f"{job_dir}/agreed", lambda df: last_changes(df, IS_POST)
    )
    if not baseline_table.exists():
        baseline_table.replace(
            empty_df.unionByName(_build_baseline(tables), allowMissingColumns=True)
        )
    pending_table = get_result_table(spark, job_dir)

    def get_lag_cutoff(df: DataFrame) -> Column:
        return (
            df.unionByName(baseline_table.parts()).agg(F.max("committed_at")).scalar()
            - allowed_lag
        )

    def find_mismatches(df: DataFrame) -> DataFrame:
        baseline_df = baseline_table.parts().join(
            df.select(ROW_KEY_COLUMNS).distinct(), ROW_KEY_COLUMNS, "left_semi"
        )
        return _compute_key_statuses(df.unionByName(baseline_df), get_lag_cutoff(df))

    def process_batch(batch_df: DataFrame) -> None:
        if not pending_table.is_due(compact_after):
            pending_table.append(batch_df)
            return
        staged_changes = stage(pending_table.read().unionByName(batch_df))
        mismatched_keys = stage(
            find_mismatches(staged_changes.rows).select(ROW_KEY_COLUMNS)
        )
        # The merge is idempotent, so it is safe to retry if the job stops between the two writes.
        baseline_table.merge(
            staged_changes.rows.join(mismatched_keys.rows, ROW_KEY_COLUMNS, "left_anti")
        )
        mismatched_df = staged_changes.rows.join(
            mismatched_keys.rows, ROW_KEY_COLUMNS, "left_semi"
        )
        pending_table.replace(
            _prune_history(mismatched_df, get_lag_cutoff(staged_changes.rows))
        )
        staged_changes.discard()
        mismatched_keys.discard()

    return create_update_job(
        changes_df, job_dir, pending_table, empty_df, process_batch, find_mismatches
    )


def apply_changes(feed: DataFrame, tables: Tables, job_dir: Location) -> StreamJob:
    """Bulk-copy the five ``tables`` and apply a change feed; see :func:`read_current_copies`.

    The job's result is the latest change for each changed key, by commit order rather than arrival
    order. Changes that cannot be applied are written to the ``quarantine`` table with a rejection
    reason.
    """
    spark = feed.sparkSession

    def copy_table(name: str) -> None:
        if not (copy := _get_bulk_copy_table(spark, job_dir, name)).exists():
            copy.replace(
                cast_to_schema(tables[name], SCHEMAS[name]).select(SCHEMAS[name].names)
            )

    map_concurrently(spark, copy_table, SCHEMAS)
    result_table = get_result_table(spark, job_dir, last_changes)
    quarantine_table = StoredTable(spark, f"{job_dir}/quarantine")

    def process_batch(batch_df: DataFrame) -> None:
        if quarantine_table.writes() < result_table.writes():
            rejected_df = batch_df.withColumn("reason", rejection_reason()).dropna(
                subset="reason"
            )
            (
                quarantine_table.append
                if quarantine_table.exists()
                else quarantine_table.replace
            )(rejected_df)
        result_table.merge(batch_df.filter(rejection_reason().isNull()))

    return create_update_job(
        feed,
        job_dir,
        result_table,
        create_local_df(spark, [], feed.schema),
        process_batch,
    )


def read_current_copies(spark: SparkSession, job_dir: Location) -> Tables:
    """Read the typed tables maintained by :func:`apply_changes`, with ``row_key`` and ``change_id``.

    A changed key has one row, or none if it was deleted. All other rows come from the bulk copy.
    """
    latest_changes_df = get_result_table(spark, job_dir, last_changes).read()

    def read_current_table(name: str) -> DataFrame:
        changes_df = latest_changes_df.filter(col("table_name") == name)
        upserts_df = changes_df.filter("operation != 'delete'").select("*", "new_row.*")
        upserts_df = upserts_df.withColumn("id", col("row_key"))
        snapshot_df = (
            _get_bulk_copy_table(spark, job_dir, name)
            .read()
            .withColumn("row_key", row_key(name))
        )
        unchanged_df = snapshot_df.join(
            changes_df.select("row_key"), "row_key", "left_anti"
        )
        changed_df = upserts_df.select(*SCHEMAS[name].names, "row_key", "change_id")
        return changed_df.unionByName(unchanged_df, allowMissingColumns=True)

    return {name: read_current_table(name) for name in SCHEMAS}


def _get_bulk_copy_table(
    spark: SparkSession, job_dir: Location, name: str
) -> StoredTable:
    return StoredTable(spark, f"{job_dir}/copies/{name}")


def _build_baseline(tables: Tables) -> DataFrame:
    """Return the initial version of every key for both source and target.

    A key with conflicting link rows gets a sentinel hash that does not match any change.
    """
    min_content = F.min("content")
    conflict_sentinel = struct(
        lit(0).cast("long").alias("high"), lit(0).cast("long").alias("low")
    )
    content = (
        when(min_content == F.max("content"), min_content)
        .otherwise(conflict_sentinel)
        .alias("content")
    )
    versions_df = get_table_versions(tables).groupBy(ROW_KEY_COLUMNS).agg(content)
    return versions_df.withColumn(IS_POST, explode(lit([False, True])))


def _prune_history(history_df: DataFrame, cutoff: Column) -> DataFrame:
    """Keep the latest target version and every source version current at or after ``cutoff``."""
    recent_change_id = when(
        ~col(IS_POST) & (col("committed_at") > cutoff), col("change_id")
    )
    return last_changes(
        history_df.withColumn("recent", recent_change_id), IS_POST, "recent"
    ).drop("recent")


def _compute_key_statuses(history_df: DataFrame, cutoff: Column) -> DataFrame:
    # Seed both sides with a tombstone that sorts first, since the row did not exist initially.
    tombstones_df = history_df.select(
        *ROW_KEY_COLUMNS, explode(lit([False, True])).alias(IS_POST)
    )
    commit_order = struct("committed_at", "change_id")
    history_df = history_df.fillna({"change_id": 0}).unionByName(
        tombstones_df, allowMissingColumns=True
    )
    versions_df = (
        _prune_history(history_df, cutoff)
        .groupBy(*ROW_KEY_COLUMNS, "content")
        .agg(
            F.max(when_side("pre", commit_order)).alias("source"),
            F.max(when_side("post", commit_order)).alias("target"),
        )
    )
    source_content = col("source_content")
    target_content = col("target_content")
    status = (
        when(col("was_current"), "lagging")
        .when(target_content.isNull(), "missing")
        .when(source_content.isNull(), "unexpected")
        .otherwise("different")
    )
    return (
        versions_df.groupBy(ROW_KEY_COLUMNS)
        .agg(
            max_by("content", "source").alias("source_content"),
            max_by("content", "target").alias("target_content"),
            F.max("source.committed_at").alias("source_changed_at"),
            F.max("target.committed_at").alias("target_changed_at"),
            bool_or(isnotnull("source") & isnotnull("target")).alias("was_current"),
        )
        .filter(~source_content.eqNullSafe(target_content))
        .select(
            *ROW_KEY_COLUMNS,
            status.alias("verdict"),
            "source_changed_at",
            "target_changed_at",
        )
    )
