"""Export and export audit queries over a directory of Parquet tables.

Queries that write files use a new directory under ``spark.checkpoint.dir``. To set the output
location, call the underlying job directly or use the CLI.
"""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workferry.model import ITEM_TABLES
from workferry.operators.chunking import DEFAULT_MAX_ROWS, SMALL_MAX_ROWS
from workferry.operators.compare import deduplicate_tables
from workferry.plans.export import audits
from workferry.plans.export.diff import diff_exports
from workferry.plans.export.refresh import refresh_export
from workferry.plans.export.rows import build_export_rows
from workferry.plans.export.strict import export_by_row_count
from workferry.sources.scratch import create_output_folder
from workferry.sources.tables import read_source_and_migrated_tables, read_tables


def item_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mission and 21 import columns of each live work item, one row per assignee."""
    return build_export_rows(read_tables(spark, data_dir))


def export_strict_row_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write files of at most 400 records and return each record's file and record number."""
    tables = read_tables(spark, data_dir)
    return export_by_row_count(
        tables, create_output_folder(spark, "export"), SMALL_MAX_ROWS
    )


def export_changed_missions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the source tables, then incrementally refresh the files from the migrated tables."""
    source_tables, migrated_tables = read_source_and_migrated_tables(spark, data_dir)
    output_dir = create_output_folder(spark, "export")
    refresh_export(source_tables, output_dir)
    return refresh_export(deduplicate_tables(migrated_tables), output_dir)


def mission_export_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each mission's export row count and why it differs from the item count."""
    return audits.compute_mission_sizes(read_tables(spark, data_dir))


def export_file_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the export at the small and default row limits, showing empty and oversized files."""
    tables = read_tables(spark, data_dir, ITEM_TABLES)
    return audits.build_file_plans(tables, [SMALL_MAX_ROWS, DEFAULT_MAX_ROWS])


def item_link_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the successor, predecessor and association lists of every work item."""
    return audits.build_all_link_lists(
        **read_tables(spark, data_dir, ["work_item", "liaison"])
    )


def export_exclusion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the work items that an export silently excludes, with the reason for each."""
    return audits.find_excluded_items(read_tables(spark, data_dir))


def export_link_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the links in the exported lists and whether an import can restore each one."""
    return audits.recover_exported_links(read_tables(spark, data_dir))


def export_cross_file_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dependencies that cannot be resolved when one file of a 400-row export is imported."""
    return audits.find_cross_file_dependencies(
        read_tables(spark, data_dir), SMALL_MAX_ROWS
    )


def export_oversize_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exported values that exceed the 4000-byte text field limit."""
    return audits.find_oversized_fields(read_tables(spark, data_dir))


def ambiguous_user_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users with duplicate names, which are ambiguous because an import matches by name."""
    tables = read_tables(
        spark, data_dir, ["user_info", "work_item", "article", "liaison"]
    )
    return audits.find_duplicate_user_names(tables)


def export_migration_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return items whose export rows differ after the migration, with the changed columns."""
    source_tables, migrated_tables = read_source_and_migrated_tables(spark, data_dir)
    return diff_exports(source_tables, deduplicate_tables(migrated_tables))
