"""Build folder paths as they appear in the export.

A live folder's ancestor chain starts with the folder itself and continues while the parent is a
live task group. The tree is traversed once for all folders, not once per item or file.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, size, struct, when

from workferry.concurrency import map_concurrently
from workferry.functions.columns import zero_if_null
from workferry.functions.flags import is_not_deleted, is_set
from workferry.model import TASK_GROUP_PREFIX, Tables
from workferry.operators.compare import prefix_columns, deduplicate_by_key
from workferry.operators.hierarchy import (
    build_ancestor_chains,
    build_ancestor_closure,
    format_chain_path,
)
from workferry.operators.lists import concat_sorted_values
from workferry.operators.relations import filter_live_rows
from workferry.plans.items import count_items_per_folder
from workferry.sources.scratch import materialize


def get_live_folder_nodes(folder: DataFrame) -> DataFrame:
    """Return the live folders, with ``parent`` set only when the parent is a task group."""
    parent = col("parent_folder_id")
    group_parent = when(parent.startswith(TASK_GROUP_PREFIX), parent)
    return filter_live_rows(folder).withColumn("parent", group_parent)


def with_paths(folder: DataFrame, extra_column: str = "mission_id") -> DataFrame:
    """Return ``id``, the given extra column, ``levels`` and ``path`` for every folder.

    Folders that are not live get 0 levels and a null path.
    """
    chains = build_ancestor_chains(
        get_live_folder_nodes(folder), col("title"), keep=[extra_column]
    )
    live = chains.select(
        "id", extra_column, size("chain"), format_chain_path(col("chain"))
    )
    non_live = folder.filter(~is_set(is_not_deleted())).select(
        "id", extra_column, lit(0), lit(None)
    )
    return live.union(non_live).toDF("id", extra_column, "levels", "path")


def build_folder_closure(folder: DataFrame) -> DataFrame:
    """Build a closure table pairing each live folder with itself and each ancestor in its chain."""
    renames = {"id": "folder_id", "title": "ancestor_title"}
    return build_ancestor_closure(
        get_live_folder_nodes(folder), "title"
    ).withColumnsRenamed(renames)


def find_duplicate_paths(tables: Tables) -> DataFrame:
    """Find paths shared by several folders in a mission, with their folder ids and item count."""
    keys = ["mission_id", "path"]
    folders = with_paths(tables["folder"]).select(*keys, col("id").alias("folder_id"))
    folders = folders.dropna(subset=keys)
    totals = (
        folders.join(count_items_per_folder(tables), "folder_id", "left")
        .groupBy(keys)
        .agg(count("*").alias("folder_count"), F.sum("item_count").alias("item_count"))
        .filter(col("folder_count") > 1)
    )
    folder_id_lists = concat_sorted_values(folders, keys, "folder_id", "folder_ids")
    return totals.join(folder_id_lists, keys).select(
        *keys, "folder_count", "folder_ids", *zero_if_null("item_count")
    )


def find_path_changes(tables: Tables, folder_post: DataFrame) -> DataFrame:
    """Find source folders whose path differs after the migration.

    ``own_change`` is true if the folder's own parent, title or deleted flag changed.
    """

    def build_path_snapshot(folder: DataFrame) -> DataFrame:
        own_fields = struct("parent_folder_id", "title", "is_deleted")
        return with_paths(
            folder.withColumn("own", own_fields), "own"
        ).withColumnRenamed("id", "folder_id")

    folder_tables = [tables["folder"], materialize(deduplicate_by_key(folder_post))]
    pre_paths, post_paths = map_concurrently(
        folder_post.sparkSession, build_path_snapshot, folder_tables
    )
    own_change = ~col("pre_own").eqNullSafe(col("post_own"))
    return (
        prefix_columns(pre_paths, "pre", ["folder_id"])
        .join(prefix_columns(post_paths, "post", ["folder_id"]), "folder_id", "left")
        .filter(~col("pre_path").eqNullSafe(col("post_path")))
        .join(count_items_per_folder(tables), "folder_id", "left")
        .select(
            "folder_id",
            "pre_path",
            "post_path",
            own_change.alias("own_change"),
            *zero_if_null("item_count"),
        )
    )
