"""Folder report queries over a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from workferry.model import ITEM_TABLES
from workferry.plans.folders import paths, tree
from workferry.sources.tables import read_table, read_tables


def folder_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export path of each folder. A cycle of live task groups fails the job."""
    folders = paths.with_paths(read_table(spark, data_dir, "folder"))
    return folders.select(col("id").alias("folder_id"), "mission_id", "levels", "path")


def folder_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closure table of the exported hierarchy, for selecting whole task groups."""
    return paths.build_folder_closure(read_table(spark, data_dir, "folder"))


def folder_tree_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cycles, missing parents and deleted ancestors that truncate paths or fail exports."""
    return tree.audit_tree(read_table(spark, data_dir, "folder"))


def folder_subtree_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return control totals of items and hours for every subtree."""
    return tree.compute_subtree_totals(read_tables(spark, data_dir, ITEM_TABLES))


def ambiguous_folder_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct folders that an import would merge because it matches them by path."""
    return paths.find_duplicate_paths(read_tables(spark, data_dir, ITEM_TABLES))


def folder_path_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find folders whose export path changed in the migration, directly or through an ancestor."""
    tables = read_tables(spark, data_dir, [*ITEM_TABLES, "folder_post"])
    return paths.find_path_changes(tables, tables["folder_post"])
