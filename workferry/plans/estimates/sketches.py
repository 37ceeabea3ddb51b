"""Distinct counts, quantiles and heavy hitters from mergeable sketches, each in a single scan."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    octet_length,
    percentile_approx,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from workferry.functions.columns import column, content_fields
from workferry.model import Tables
from workferry.operators.compare import IS_POST, SIDES, union_sides, when_side
from workferry.operators.relations import filter_live_rows, union_per_table
from workferry.plans.items import get_items_with_mission
from workferry.sources.tables import create_local_df

# 2^14 registers give a standard error of 0.8%.
_HLL_PRECISION = 14
# The rank error is at most 0.1% of the group size.
_QUANTILE_ACCURACY = 1000
_QUANTILES = {"p50_bytes": 0.5, "p90_bytes": 0.9, "p99_bytes": 0.99}
# Pre-merge per-partition sketches into this many groups, so no single task has to merge them all.
_MERGE_GROUPS = 256
_ITEM_TEXTS = ("description", "planned", "accomplishments", "issues")


def estimate_distinct_counts(
    spark: SparkSession, pre: Tables, post: Tables
) -> DataFrame:
    """Return each side's exact non-null and approximate distinct count per source table and column."""

    def build_sketches(tables: Tables) -> DataFrame:
        return union_per_table(
            tables, lambda name: _build_column_sketches(tables[name])
        )

    keys = ["table_name", "column_name"]
    side_metrics = [
        (side, metric) for metric in ("filled", "distinct") for side in SIDES
    ]
    estimates = (
        union_sides(build_sketches(pre), build_sketches(post))
        .groupBy(*keys, IS_POST)
        .agg(
            F.sum("filled").alias("filled"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct"),
        )
        .groupBy(keys)
        .agg(
            *(
                F.max(when_side(side, col(name))).alias(f"{side}_{name}")
                for side, name in side_metrics
            )
        )
    )
    columns = [
        (name, field.name)
        for name, table in pre.items()
        for field in content_fields(table)
    ]
    all_columns = create_local_df(
        spark, columns, "table_name string, column_name string"
    )
    return all_columns.join(estimates, keys, "left").fillna(0)


def estimate_text_size_quantiles(tables: Tables) -> DataFrame:
    """Return the total, maximum and approximate quantiles of live items' text bytes per mission."""
    # Compute byte lengths before the joins to avoid shuffling the text columns.
    note_sizes = tables["work_item"].select(
        "id", sum(map(_byte_length, _ITEM_TEXTS)).alias("notes")
    )
    title_sizes = filter_live_rows(tables["article"]).select(
        "id", "folder_id", _byte_length("title").alias("title")
    )
    text_bytes = col("notes") + col("title")
    quantiles = percentile_approx(
        text_bytes, list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        get_items_with_mission(note_sizes, title_sizes, tables["folder"])
        .groupBy("mission_id")
        .agg(
            count("*").alias("item_count"),
            F.sum(text_bytes).alias("total_bytes"),
            F.max(text_bytes).alias("max_bytes"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def find_link_heavy_hitters(
    liaison: DataFrame, inverse_support: int = 1000
) -> DataFrame:
    """Return every id that accounts for at least ``1 / inverse_support`` of live link endpoints.

    No id below half that threshold is returned. The frequent-items sketch never undercounts, and
    overcounts by at most ``3.5 * total endpoints / counters``. Using ``10 * inverse_support``
    counters keeps that error below half the threshold.
    """
    num_counters = 10 * inverse_support
    top_k = 2 * inverse_support
    endpoints = filter_live_rows(liaison).select(
        explode(array("origin_id", "target_id")).alias("id")
    )
    return (
        endpoints.dropna()
        .groupBy(_merge_group())
        .agg(
            call_function("approx_top_k_accumulate", "id", lit(num_counters)).alias(
                "sketch"
            ),
            count("*").alias("ends"),
        )
        # Unlike a global aggregate, grouping by a constant returns no row for empty input.
        .groupBy(lit("all"))
        .agg(
            call_function("approx_top_k_combine", "sketch", lit(num_counters)).alias(
                "sketch"
            ),
            F.sum("ends").alias("total_ends"),
        )
        .select(
            inline(call_function("approx_top_k_estimate", "sketch", lit(top_k))),
            "total_ends",
        )
        .toDF("node_id", "estimated_degree", "total_ends")
        .filter(col("estimated_degree") * inverse_support >= col("total_ends"))
    )


def _build_column_sketches(table: DataFrame) -> DataFrame:
    def summarize_column(name: str) -> Column:
        # Hash the values first, because the HLL sketch supports few types and ignores empty strings.
        hashed = when(column(name).isNotNull(), xxhash64(column(name)))
        return struct(
            lit(name).alias("column_name"),
            count(column(name)).alias("filled"),
            hll_sketch_agg(hashed, _HLL_PRECISION).alias("sketch"),
        )

    summaries = array(
        *(summarize_column(field.name) for field in content_fields(table))
    )
    return (
        table.groupBy(_merge_group()).agg(summaries.alias("all")).select(inline("all"))
    )


def _merge_group() -> Column:
    return (spark_partition_id() % _MERGE_GROUPS).alias("merge_group")


def _byte_length(name: str) -> Column:
    return coalesce(octet_length(name), lit(0)).cast("long")
