"""Referential integrity and link quality checks. Keys are aggregated before the lookup joins."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    when,
)

from workferry.functions.columns import zero_if_null
from workferry.functions.flags import is_not_deleted, is_set
from workferry.model import Tables
from workferry.operators.compare import SIDES, union_sides, count_copies, when_side
from workferry.operators.relations import union_all
from workferry.sources.scratch import materialize
from workferry.sources.tables import create_local_df

# Maps each foreign key, as (table, column), to the tables it may reference.
FOREIGN_KEYS = {
    ("work_item", "id"): ("article",),
    ("article", "folder_id"): ("folder",),
    ("article", "created_by_id"): ("user_info",),
    ("folder", "parent_folder_id"): ("folder",),
    ("liaison", "origin_id"): ("article", "user_info"),
    ("liaison", "target_id"): ("article", "user_info"),
}
_TARGET_BITS = {"article": 1, "folder": 2, "user_info": 4}


def find_broken_references(spark: SparkSession, pre: Tables, post: Tables) -> DataFrame:
    """Count null and orphan rows on each side, and newly orphaned values, per foreign key."""
    target_bitmasks = (
        union_sides(_get_target_ids(pre), _get_target_ids(post))
        .groupBy("value")
        .agg(
            *(
                bit_or(when_side(side, col("bit"))).alias(f"{side}_homes")
                for side in SIDES
            )
        )
    )
    is_null = col("value").isNull()

    def is_orphan(side: str) -> Column:
        matched_bits = coalesce(f"{side}_homes", lit(0)).bitwiseAND(col("allowed"))
        return ~is_null & (col(f"{side}_copies") > 0) & (matched_bits == 0)

    def count_rows(side: str, condition: Column, metric: str) -> Column:
        return F.sum(when(condition, col(f"{side}_copies"))).alias(f"{side}_{metric}")

    counts = (
        count_copies(_get_foreign_key_values(pre), _get_foreign_key_values(post))
        .join(target_bitmasks, "value", "left")
        .groupBy("reference_name")
        .agg(
            *(count_rows(side, is_null, "nulls") for side in SIDES),
            *(count_rows(side, is_orphan(side), "orphans") for side in SIDES),
            count_if(is_orphan("post") & ~is_orphan("pre")).alias("newly_broken"),
        )
    )
    fk_names = create_local_df(
        spark, [(".".join(key),) for key in FOREIGN_KEYS], "reference_name string"
    )
    return fk_names.join(counts, "reference_name", "left").select(
        "reference_name", *zero_if_null(*counts.columns[1:])
    )


def audit_link_quality(tables: Tables) -> DataFrame:
    """Count duplicates, self-links and invalid endpoints among live links, per raw link type."""
    origin = col("origin_id")
    target = col("target_id")
    is_usable = is_not_deleted() & origin.isNotNull() & target.isNotNull()
    # One row per type and unordered endpoint pair. Links that are deleted or missing an endpoint
    # collapse into a single row per type with null endpoints.
    pairs = (
        tables["liaison"]
        .groupBy(
            "liaison_type_name",
            when(is_usable, least(origin, target)).alias("low"),
            when(is_usable, greatest(origin, target)).alias("high"),
        )
        .agg(
            count("*").alias("rows"),
            count_if(is_not_deleted()).alias("live"),
            count_if(is_usable & (origin <= target)).alias("upward"),
            count_if(is_usable & (origin > target)).alias("downward"),
        )
    )
    nodes = materialize(
        tables["article"]
        .select("id", is_set("is_deleted").alias("deleted"))
        .union(tables["user_info"].select("id", lit(False)))
        .groupBy("id")
        .agg(bool_or("deleted").alias("deleted"))
    )
    for endpoint in ("low", "high"):
        pairs = pairs.join(
            nodes.toDF(endpoint, f"{endpoint}_deleted"), endpoint, "left"
        )

    forward_count = col("upward")
    reverse_count = col("downward")
    direction_count = (forward_count > 0).cast("long") + (reverse_count > 0).cast(
        "long"
    )
    low_deleted = col("low_deleted")
    high_deleted = col("high_deleted")

    def count_links(condition: Column) -> Column:
        return F.sum(when(condition, forward_count + reverse_count).otherwise(0))

    return pairs.groupBy("liaison_type_name").agg(
        F.sum("rows").alias("link_rows"),
        F.sum("live").alias("live_rows"),
        F.sum(col("live") - forward_count - reverse_count).alias("null_end_rows"),
        count_links(col("low") == col("high")).alias("self_links"),
        F.sum(forward_count + reverse_count - direction_count).alias("repeated_rows"),
        count_if(direction_count == 2).alias("reciprocal_pairs"),
        count_links(low_deleted.isNull() | high_deleted.isNull()).alias(
            "dangling_rows"
        ),
        count_links(low_deleted | high_deleted).alias("deleted_end_rows"),
    )


def _get_foreign_key_values(tables: Tables) -> DataFrame:
    return union_all(
        tables[table].select(
            lit(f"{table}.{column}").alias("reference_name"),
            lit(sum(_TARGET_BITS[target] for target in targets)).alias("allowed"),
            col(column).alias("value"),
        )
        for (table, column), targets in FOREIGN_KEYS.items()
    )


def _get_target_ids(tables: Tables) -> DataFrame:
    return union_all(
        tables[name].select(col("id").alias("value"), lit(bit).alias("bit"))
        for name, bit in _TARGET_BITS.items()
    )
