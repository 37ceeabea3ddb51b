"""Maintenance jobs that run on a folder of Parquet tables.

Input tables are never modified. Results are written to a new folder under ``spark.checkpoint.dir``.
"""

from pyspark.sql import DataFrame, SparkSession

from workferry.concurrency import map_concurrently
from workferry.model import NUMBERED_TABLES
from workferry.operators.relations import union_per_table
from workferry.plans.maintenance.duplicates import remove_duplicates
from workferry.plans.maintenance.purge import PURGED_TABLES, purge_tables
from workferry.plans.maintenance.relink import remap_link_endpoints
from workferry.plans.maintenance.repair import merge_source
from workferry.plans.reconcile.rows import find_renumbered_items
from workferry.sources.scratch import create_output_folder
from workferry.sources.stored import StoredTable
from workferry.sources.tables import (
    MIGRATED_SUFFIX,
    read_source_and_migrated_tables,
    read_tables,
    table_path,
)


def duplicate_key_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the migrated items and articles, and report each duplicate id's resolution."""
    pre, post = read_source_and_migrated_tables(spark, data_dir, NUMBERED_TABLES)
    output_dir = create_output_folder(spark, "cleanup")

    def deduplicate_table(name: str) -> tuple[str, DataFrame]:
        migrated_name = name + MIGRATED_SUFFIX
        paths = (
            table_path(output_dir / subdir, migrated_name)
            for subdir in ("cleaned", "quarantine")
        )
        return migrated_name, remove_duplicates(post[name], pre[name], *paths)

    resolutions = dict(map_concurrently(spark, deduplicate_table, NUMBERED_TABLES))
    return union_per_table(resolutions, resolutions.get)


def migration_repair_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the source articles into a stored copy of the migrated articles."""
    pre, post = read_source_and_migrated_tables(spark, data_dir, ["article"])
    output_dir = create_output_folder(spark, "repair")
    target = StoredTable(spark, output_dir / "article")
    target.replace(post["article"])
    return merge_source(pre["article"], target, output_dir / "changes")


def renumbered_link_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remap the migrated links to the new ids of renumbered items, and count the repairs."""
    tables = read_tables(
        spark, data_dir, ["work_item", "work_item_post", "liaison_post"]
    )
    matches = find_renumbered_items(
        tables["work_item"], tables["work_item_post"], only_unambiguous=True
    )
    repaired_path = table_path(create_output_folder(spark, "relink"), "liaison")
    return remap_link_endpoints(tables["liaison_post"], matches, repaired_path)


def purge_deleted_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the tables into rows to migrate and rows to archive, and return both counts."""
    output_dir = create_output_folder(spark, "purge")
    return purge_tables(
        read_tables(spark, data_dir, PURGED_TABLES),
        output_dir / "kept",
        output_dir / "archive",
    )
