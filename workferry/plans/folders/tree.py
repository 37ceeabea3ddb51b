"""Audits and totals over the whole folder tree, supporting arbitrary depth and cycles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from workferry.functions.columns import zero_if_null
from workferry.functions.flags import is_set
from workferry.model import Tables
from workferry.operators.hierarchy import compute_subtree_sums, walk_to_root
from workferry.operators.relations import filter_live_rows
from workferry.plans.items import get_live_items
from workferry.sources.scratch import materialize


def to_tree_nodes(folder: DataFrame) -> DataFrame:
    """Convert folders to the node schema expected by the hierarchy operators."""
    return folder.withColumnRenamed("parent_folder_id", "parent")


def audit_tree(folder: DataFrame) -> DataFrame:
    """Traverse each folder's ancestors and report where the traversal ends.

    Also flags folders with a deleted ancestor or a parent in another mission.
    """
    nodes = to_tree_nodes(folder)
    parents = folder.select(
        col("id").alias("parent"), col("mission_id").alias("parent_mission")
    )
    cross_mission_nodes = (
        nodes.join(parents, "parent")
        .filter(col("mission_id") != col("parent_mission"))
        .select("id", lit(True).alias("foreign_parent"))
    )
    return (
        walk_to_root(nodes, is_set("is_deleted"))
        .join(cross_mission_nodes, "id", "left")
        .fillna({"foreign_parent": False})
        .withColumnsRenamed({"id": "folder_id", "below_marked": "under_deleted"})
    )


def compute_subtree_totals(tables: Tables) -> DataFrame:
    """Aggregate folders, live items and hours over each live folder and its descendants."""
    nodes = to_tree_nodes(filter_live_rows(tables["folder"]))
    item_totals = (
        get_live_items(tables)
        .groupBy(col("folder_id").alias("id"))
        .agg(
            count("*").alias("direct_items"),
            F.sum("estimated_hours").alias("estimated_hours"),
            F.sum("required_hours").alias("actual_hours"),
        )
    )
    direct_totals = materialize(nodes.select("id").join(item_totals, "id", "left"))
    measures = direct_totals.withColumns(
        {"folder_count": lit(1), "subtree_items": col("direct_items")}
    )
    sum_columns = ["subtree_items", "estimated_hours", "actual_hours"]
    return (
        compute_subtree_sums(nodes, measures, ["folder_count", *sum_columns])
        .join(direct_totals.select("id", "direct_items"), "id")
        .select(
            col("id").alias("folder_id"),
            "folder_count",
            *zero_if_null("direct_items"),
            *sum_columns
        )
    )
