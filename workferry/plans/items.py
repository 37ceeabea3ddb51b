"""Join work items to their article, folder, mission, creator and assignees.

The narrow article side is joined first, so a hot folder or creator key skews only small rows, in
joins that adaptive query execution can split. The wide work item rows are shuffled once, by id.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from workferry.functions.keys import numeric_key
from workferry.model import ASSIGNMENT, Tables
from workferry.operators.chunking import compute_group_key_stats
from workferry.operators.links import filter_live_links
from workferry.operators.relations import filter_live_rows


def with_mission(
    article: DataFrame, folder: DataFrame, *folder_columns: str
) -> DataFrame:
    """Inner-join articles to folders that have a mission, including deleted folders."""
    folders = folder.filter(col("mission_id").isNotNull())
    return article.join(
        folders.select(col("id").alias("folder_id"), "mission_id", *folder_columns),
        "folder_id",
    )


def with_creator(article: DataFrame, user_info: DataFrame) -> DataFrame:
    """Add the creator's name as ``created_by``, dropping articles with an unknown creator."""
    creators = user_info.select(
        col("id").alias("created_by_id"), col("full_name").alias("created_by")
    )
    return article.join(creators, "created_by_id")


def get_assignees(liaison: DataFrame, user_info: DataFrame) -> DataFrame:
    """Return ``id, user_id, full_name`` per live assignment of a known user, keeping duplicates."""
    links = filter_live_links(liaison, ASSIGNMENT).select(
        col("target_id").alias("id"), col("origin_id").alias("user_id")
    )
    return links.join(
        user_info.select(col("id").alias("user_id"), "full_name"), "user_id"
    )


def get_items_with_mission(
    work_item: DataFrame, article: DataFrame, folder: DataFrame
) -> DataFrame:
    """Join work items to their article and ``mission_id``, without filtering out deleted rows."""
    return work_item.join(with_mission(article, folder), "id")


def get_live_items(tables: Tables) -> DataFrame:
    """Join work items to their live article, regardless of folder or mission."""
    return tables["work_item"].join(filter_live_rows(tables["article"]), "id")


def get_live_mission_items(tables: Tables) -> DataFrame:
    """Return live items that belong to a mission, regardless of creator.

    These items determine how a mission is split into files.
    """
    return get_items_with_mission(
        tables["work_item"], filter_live_rows(tables["article"]), tables["folder"]
    )


def compute_mission_stats(tables: Tables) -> DataFrame:
    """Compute ``item_count, min_key, max_key`` over each mission's live items."""
    return compute_group_key_stats(
        get_live_mission_items(tables), "mission_id", numeric_key("id")
    )


def count_items_per_folder(tables: Tables) -> DataFrame:
    """Return the ``item_count`` of live items per ``folder_id``, excluding subfolders."""
    return (
        get_live_items(tables).groupBy("folder_id").agg(count("*").alias("item_count"))
    )
