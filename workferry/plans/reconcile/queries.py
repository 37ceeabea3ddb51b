"""Reconciliation queries over a directory of Parquet tables and their migrated ``_post`` copies.

Stateful queries write their state to a new directory under ``spark.checkpoint.dir``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, md5

from workferry.functions.records import row_text
from workferry.model import (
    FEED_TABLES,
    ITEM_TABLES,
    KEYED_TABLES,
    NUMBERED_TABLES,
    TRACKER_TABLES,
)
from workferry.operators.compare import deduplicate_tables
from workferry.plans.reconcile import causes, columns, integrity, owners, ranges, rows
from workferry.plans.reconcile.job import (
    MARKER_ID,
    ReconciliationState,
    read_report,
    reconcile,
)
from workferry.plans.reconcile.lag import build_lag_report
from workferry.sources.catalog import read_catalog_tables, database_of_views
from workferry.sources.paths import SharedPath
from workferry.sources.scratch import create_output_folder
from workferry.sources.stored import StoredTable
from workferry.sources.tables import (
    MIGRATED_SUFFIX,
    read_source_and_migrated_tables,
    read_table,
    read_tables,
)

# Logical-to-physical table name mappings. The migration renames field_value to custom_field.
SCHEMA_BEFORE = {name: name for name in (*TRACKER_TABLES, "field_value")}
SCHEMA_AFTER = {name: name + MIGRATED_SUFFIX for name in TRACKER_TABLES} | {
    "custom_field": "field_value"
}


def reconcile_pre_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ``pre`` phase and return the stored baseline with the log's marker row count."""
    state = ReconciliationState(
        spark, _reconcile_sequentially(spark, data_dir, SCHEMA_BEFORE)
    )
    marker_count = state.log.read().filter(col("id") == MARKER_ID).agg(count("*"))
    return state.comparison.read().select(
        "table_name",
        "premig_cnt",
        "pre_md5",
        marker_count.scalar().alias("marker_rows"),
    )


def reconcile_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both phases and return the written report of mismatched tables."""
    return read_report(
        spark, _reconcile_sequentially(spark, data_dir, SCHEMA_BEFORE, SCHEMA_AFTER)
    )


def row_digest_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store an MD5 per source row, so rows can be compared after the source is decommissioned."""
    digests = rows.compute_row_digests(read_tables(spark, data_dir, KEYED_TABLES))
    return StoredTable(spark, create_output_folder(spark, "row-comparison")).replace(
        digests
    )


def row_digests_all_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize and hash custom field rows, which cover decimal, binary, array and struct types."""
    field_values = read_table(spark, data_dir, "field_value")
    serialized_df = field_values.select("id", row_text(field_values).alias("row_text"))
    return serialized_df.withColumn("row_md5", md5("row_text"))


def row_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the keys that the migration added, removed, duplicated or changed."""
    pre, post = read_source_and_migrated_tables(spark, data_dir, KEYED_TABLES)
    changes = rows.find_changed_keys(rows.compute_row_digests(pre), post)
    return StoredTable(spark, create_output_folder(spark, "row-comparison")).replace(
        changes
    )


def replication_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report replication lag and peak in-flight changes per table and hour."""
    return build_lag_report(*read_tables(spark, data_dir, FEED_TABLES).values())


def link_multiset_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return links whose occurrence count changed during the migration."""
    return rows.multiset_diff(*_read_table_pair(spark, data_dir, "liaison"))


def link_change_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify changed links, separating reversals, type spelling and flag changes from losses."""
    return causes.classify_link_changes(*_read_table_pair(spark, data_dir, "liaison"))


def tolerant_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches per table, separating real mismatches from benign cross-database changes."""
    return rows.count_tolerant_matches(
        spark, *read_source_and_migrated_tables(spark, data_dir)
    )


def renumbered_item_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map work items that appear to be missing to their new ids."""
    return rows.find_renumbered_items(*_read_table_pair(spark, data_dir, "work_item"))


def key_range_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute checksums of both sides per 400-key range to identify the ranges to recopy."""
    return ranges.compute_range_digests(
        *read_source_and_migrated_tables(spark, data_dir, NUMBERED_TABLES)
    )


def recopy_key_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge adjacent mismatched ranges into the key spans to recopy."""
    return ranges.find_recopy_spans(
        *read_source_and_migrated_tables(spark, data_dir, NUMBERED_TABLES)
    )


def digest_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate work item mismatches by comparing progressively smaller key ranges."""
    return ranges.drill_down_mismatches(*_read_table_pair(spark, data_dir, "work_item"))


def lost_key_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group missing rows into runs of adjacent keys, which indicate failed batches."""
    return ranges.find_lost_key_runs(
        *read_source_and_migrated_tables(spark, data_dir, NUMBERED_TABLES)
    )


def cell_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return changed work item cells with their old and new values and the likely cause."""
    return columns.find_changed_cells(*_read_table_pair(spark, data_dir, "work_item"))


def swapped_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find work items with values swapped between two columns, a sign of a bad column mapping."""
    return causes.find_swapped_cells(*_read_table_pair(spark, data_dir, "work_item"))


def column_profile_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare every column's data type and values on both sides without joining on row keys."""
    return columns.profile_columns(
        spark, *read_source_and_migrated_tables(spark, data_dir)
    )


def mission_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each mission's work items were migrated intact."""
    pre, post = read_source_and_migrated_tables(spark, data_dir, ITEM_TABLES)
    return owners.compare_mission_items(pre, deduplicate_tables(post))


def assignee_workload_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the items and hours assigned to each user before and after the migration."""
    pre, post = read_source_and_migrated_tables(
        spark, data_dir, ["work_item", "article", "user_info", "liaison"]
    )
    return owners.compare_user_workloads(pre, deduplicate_tables(post))


def reference_integrity_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count existing and new orphans per foreign key, for review before restoring constraints."""
    return integrity.find_broken_references(
        spark, *read_source_and_migrated_tables(spark, data_dir)
    )


def link_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate and invalid links that would affect the exported lists, per link type."""
    return integrity.audit_link_quality(
        read_tables(spark, data_dir, ["liaison", "article", "user_info"])
    )


def _read_table_pair(spark: SparkSession, data_dir: str, name: str) -> list[DataFrame]:
    return [
        tables[name]
        for tables in read_source_and_migrated_tables(spark, data_dir, [name])
    ]


def _reconcile_sequentially(
    spark: SparkSession, data_dir: str, *schemas: dict[str, str]
) -> SharedPath:
    """Run the job once per schema version and return the directory holding the state and report."""
    output_dir = create_output_folder(spark, "reconciliation")
    ReconciliationState(spark, output_dir).start_log(
        read_table(spark, data_dir, "migration_log")
    )
    for schema in schemas:
        with database_of_views(spark, data_dir, schema) as database:
            reconcile(
                spark,
                lambda: read_catalog_tables(spark, database),
                output_dir,
                output_dir,
            )
    return output_dir
