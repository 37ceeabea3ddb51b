"""Diff of the pre- and post-migration exports, showing the changes visible to users."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, count, lit, struct, when

from workferry.concurrency import map_concurrently
from workferry.functions.columns import zero_if_null
from workferry.functions.hashing import row_hash, rows_digest
from workferry.model import Tables
from workferry.operators.compare import join_sides
from workferry.plans.export.rows import (
    EXPORT_COLUMNS,
    get_assignee_names,
    build_exported_items,
)

_COMPARED_COLUMNS = sorted(name for name in EXPORT_COLUMNS if name != "assignment_id")


def diff_exports(pre: Tables, post: Tables) -> DataFrame:
    """Return items whose export rows differ, with the changed columns.

    Both sides must have unique ids.
    """
    pre_summary, post_summary = map_concurrently(
        pre["work_item"].sparkSession, _summarize_per_item, [pre, post]
    )
    changed_columns = [
        when(~col(f"pre_{name}").eqNullSafe(col(f"post_{name}")), name)
        for name in _COMPARED_COLUMNS
    ]
    change_type = (
        when(col("pre_rows").isNull(), "added")
        .when(col("post_rows").isNull(), "removed")
        .when(col("columns") != "", "changed")
    )
    return (
        join_sides(pre_summary, post_summary, ["assignment_id"])
        .withColumn("columns", concat_ws(",", *changed_columns))
        .select(
            "assignment_id",
            change_type.alias("change"),
            *zero_if_null("pre_rows", "post_rows"),
            when(change_type == "changed", col("columns")).alias("changed_columns"),
        )
        .filter(col("change").isNotNull())
    )


def _summarize_per_item(tables: Tables) -> DataFrame:
    """Return one row per item, with its assignees aggregated into a row count and a name digest."""
    assignee_names = get_assignee_names(tables)
    name_hash = when(
        col("assigned_to").isNotNull(), row_hash(assignee_names, ["assigned_to"])
    )
    assignee_summary = assignee_names.groupBy("id").agg(
        count("*").alias("links"), rows_digest(name_hash).alias("names")
    )
    return (
        build_exported_items(tables)
        .join(assignee_summary, "id", "left")
        .withColumn("rows", coalesce("links", lit(1)))
        .withColumn("assigned_to", struct("rows", "names"))
        .select("assignment_id", "rows", *_COMPARED_COLUMNS)
    )
