"""Compare each mission's items and each user's workload before and after a migration.

Both sides must have unique ids; apply ``deduplicate_tables`` to the migrated tables first.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, coalesce, col, count, count_if, lit, struct

from workferry.functions.columns import content_fields
from workferry.functions.hashing import row_hash
from workferry.model import ASSIGNMENT, PLACEHOLDER_NAME, Tables
from workferry.operators.compare import SIDES, union_sides, when_side
from workferry.operators.links import filter_live_links
from workferry.operators.relations import filter_known_ids
from workferry.plans.items import get_live_items, get_items_with_mission


def compare_mission_items(pre: Tables, post: Tables) -> DataFrame:
    """Count removed, added and changed items per mission, including soft-deleted items."""

    def get_item_hashes(tables: Tables) -> DataFrame:
        def hash_rows(name: str, *extra_cols: str) -> DataFrame:
            columns = [field.name for field in content_fields(pre[name])]
            return tables[name].select(
                "id", *extra_cols, row_hash(tables[name], columns).alias(name)
            )

        items = get_items_with_mission(
            hash_rows("work_item"), hash_rows("article", "folder_id"), tables["folder"]
        )
        return items.select(
            "mission_id", "id", struct("work_item", "article").alias("content")
        )

    pre_hash, post_hash = col("pre"), col("post")
    return (
        union_sides(get_item_hashes(pre), get_item_hashes(post))
        .groupBy("mission_id", "id")
        .agg(*(F.max(when_side(side, col("content"))).alias(side) for side in SIDES))
        .groupBy("mission_id")
        .agg(
            count(pre_hash).alias("pre_items"),
            count(post_hash).alias("post_items"),
            count_if(post_hash.isNull()).alias("left_items"),
            count_if(pre_hash.isNull()).alias("arrived_items"),
            count_if(pre_hash != post_hash).alias("changed_items"),
            bool_and(pre_hash.eqNullSafe(post_hash)).alias("intact"),
        )
    )


def compare_user_workloads(pre: Tables, post: Tables) -> DataFrame:
    """Compare the live items and estimated hours assigned to each non-placeholder user."""
    pre_hours = col("pre")
    post_hours = col("post")
    return (
        union_sides(_get_assigned_hours(pre), _get_assigned_hours(post))
        .groupBy("user_id", "id")
        .agg(*(F.max(when_side(side, col("hours"))).alias(side) for side in SIDES))
        .groupBy("user_id")
        .agg(
            *(count(side).alias(f"{side}_items") for side in SIDES),
            *(F.sum(coalesce(side, lit(0))).alias(f"{side}_hours") for side in SIDES),
            count_if(post_hours.isNull()).alias("lost_items"),
            count_if(pre_hours.isNull()).alias("gained_items"),
        )
    )


def _get_assigned_hours(tables: Tables) -> DataFrame:
    users = tables["user_info"].filter(~col("full_name").eqNullSafe(PLACEHOLDER_NAME))
    links = filter_live_links(tables["liaison"], ASSIGNMENT).select(
        col("origin_id").alias("user_id"), col("target_id").alias("id")
    )
    hours = coalesce("estimated_hours", lit(0)).cast("long").alias("hours")
    assignments = filter_known_ids(links.distinct(), "user_id", users)
    return assignments.join(get_live_items(tables).select("id", hours), "id")
