"""Repair a migrated table by upserting its source rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, min_by, struct, when

from workferry.functions.columns import column
from workferry.operators.fingerprints import verify_same_rows
from workferry.operators.relations import filter_known_ids
from workferry.sources.paths import Location
from workferry.sources.scratch import materialize
from workferry.sources.stored import StoredTable


def merge_source(
    source: DataFrame, target: StoredTable, changes_dir: Location
) -> DataFrame:
    """Upsert so that the target holds every source row exactly once, keeping target-only ids.

    The change set is written first. The merged table is committed only after verification, so the
    update is atomic. Returns the merged rows with each id's ``action``.
    """
    target_df = target.read()
    source = source.select(*map(column, target_df.columns))
    merge_plan = materialize(_plan_merge(source, target_df))
    changes_df = StoredTable(source.sparkSession, changes_dir).replace(
        merge_plan.filter(col("new_row").isNotNull()).select("new_row.*", "action")
    )

    def verify_merge(merged_df: DataFrame) -> None:
        restored_df = filter_known_ids(merged_df, "id", source).select(
            *map(column, source.columns)
        )
        verify_same_rows(source, restored_df, "merged table")

    unchanged_df = target_df.join(changes_df, "id", "left_anti")
    merged_df = target.replace(
        changes_df.drop("action").unionByName(unchanged_df), check=verify_merge
    )
    return merged_df.join(merge_plan.select("id", "action"), "id")


def _plan_merge(source: DataFrame, target_df: DataFrame) -> DataFrame:
    """Return each id's merge ``action``, with a ``new_row`` where the target must change."""
    row = struct(*map(column, target_df.columns))
    nulls_last_key = struct(
        *(struct(column(name).isNull(), column(name)) for name in target_df.columns)
    )
    target_by_id = target_df.groupBy("id").agg(
        count("*").alias("copies"), min_by(row, nulls_last_key).alias("least")
    )
    source_row = col("original")
    target_count = col("copies")
    target_row = col("least")
    action = (
        when(source_row.isNull(), "post_only")
        .when(target_count.isNull(), "inserted")
        .when((target_count == 1) & (target_row == source_row), "kept")
        .otherwise("replaced")
    )
    new_row = when(action.isin("inserted", "replaced"), source_row).when(
        target_count > 1, target_row
    )
    return (
        source.select("id", row.alias("original"))
        .join(target_by_id, "id", "full")
        .select("id", action.alias("action"), new_row.alias("new_row"))
    )
