"""Ordering and scheduling from live dependencies. Edges point from predecessor to successor."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    greatest,
    isnull,
    lit,
    struct,
    when,
)

from workferry.functions.columns import zero_if_null
from workferry.functions.dates import weekdays_between
from workferry.functions.flags import is_set
from workferry.functions.keys import integer_divide
from workferry.model import DEPENDENCY
from workferry.operators.graphs import Graph, build_graph
from workferry.operators.links import filter_live_links
from workferry.operators.paths import longest_paths, shortest_paths
from workferry.operators.ranking import with_row_number
from workferry.operators.relations import join_rollups, distinct_ids, anti_join_by_id
from workferry.sources.scratch import materialize


def build_dependency_graph(items: DataFrame, liaison: DataFrame) -> Graph:
    """Build the dependency graph of the given items, without duplicate edges or self-loops."""
    return build_graph(items, filter_live_links(liaison, DEPENDENCY))


def find_date_conflicts(work_item: DataFrame, liaison: DataFrame) -> DataFrame:
    """Return successors that start before their predecessor's end date, with the overlap in days."""
    predecessors = work_item.select(
        col("id").alias("origin_id"),
        col("end_date").cast("date").alias("predecessor_end"),
    )
    successors = work_item.select(
        col("id").alias("target_id"),
        col("start_date").cast("date").alias("successor_start"),
        is_set("include_weekends").alias("works_weekends"),
    )
    overlap_days = datediff("predecessor_end", "successor_start").cast("long")
    overlap_weekdays = weekdays_between("successor_start", "predecessor_end")
    return (
        filter_live_links(liaison, DEPENDENCY)
        .select("origin_id", "target_id")
        .distinct()
        .join(predecessors, "origin_id")
        .join(successors, "target_id")
        .filter((col("origin_id") != col("target_id")) & (overlap_days > 0))
        .select(
            col("origin_id").alias("predecessor_id"),
            col("target_id").alias("successor_id"),
            "predecessor_end",
            "successor_start",
            overlap_days.alias("overlap_days"),
            when(col("works_weekends"), overlap_days)
            .otherwise(overlap_weekdays)
            .alias("overlap_working_days"),
        )
    )


def assign_import_waves(work_item: DataFrame, liaison: DataFrame) -> DataFrame:
    """Assign each item an import wave (topological level), one after its latest predecessor's.

    Items in or downstream of a cycle are marked as blocked and get a null wave.
    """
    graph = build_dependency_graph(work_item.select("id"), liaison)
    waves = longest_paths(graph.edges.withColumn("weight", lit(1)))
    predecessor_counts = (
        graph.edges.groupBy("dst").count().toDF("node", "predecessor_count")
    )
    wave = when(col("predecessor_count").isNull(), 0).otherwise(col("distance"))
    return join_rollups(graph.nodes, "node", predecessor_counts, waves).select(
        col("id").alias("assignment_id"),
        *zero_if_null("predecessor_count"),
        wave.isNull().alias("blocked"),
        wave.cast("int").alias("wave"),
    )


def compute_critical_path(work_item: DataFrame, liaison: DataFrame) -> DataFrame:
    """Compute each item's earliest start and finish and the longest path through it.

    All values are in estimated hours. Items in or downstream of a cycle cannot be scheduled and
    are excluded.
    """
    hours = greatest("estimated_hours", lit(0)).cast("long")
    graph = build_dependency_graph(
        work_item.select("id", hours.alias("hours")), liaison
    )
    forward_edges = graph.edges.join(
        graph.nodes.selectExpr("node AS src", "hours AS weight"), "src"
    )
    earliest_starts = longest_paths(materialize(forward_edges)).withColumn(
        "blocked", isnull("distance")
    )
    start = coalesce("distance", lit(0))
    schedule = materialize(
        graph.nodes.join(earliest_starts, "node", "left")
        .filter(~is_set("blocked"))
        .withColumns({"start": start, "finish": start + col("hours")})
    )

    reversed_edges = graph.edges.selectExpr("dst AS src", "src AS dst")
    backward_edges = reversed_edges.join(
        schedule.selectExpr("node AS src", "hours AS weight"), "src"
    )
    downstream_hours = longest_paths(materialize(backward_edges)).toDF(
        "node", "hours_after"
    )
    latest_finish_first = struct(-col("finish"), "id")
    driving_predecessors = (
        graph.edges.join(schedule.selectExpr("node AS src", "id", "finish"), "src")
        .groupBy(col("dst").alias("node"))
        .agg(F.min(latest_finish_first)["id"].alias("driving_predecessor"))
    )
    return join_rollups(
        schedule, "node", driving_predecessors, downstream_hours
    ).select(
        col("id").alias("assignment_id"),
        col("start").alias("earliest_start"),
        col("finish").alias("earliest_finish"),
        "driving_predecessor",
        (col("finish") + coalesce("hours_after", lit(0))).alias("chain_hours"),
    )


def compute_loss_impact(
    work_item: DataFrame, work_item_post: DataFrame, liaison: DataFrame
) -> DataFrame:
    """Return migrated items downstream of a lost item, with the nearest lost id and hop count."""
    graph = build_dependency_graph(work_item.select("id"), liaison)
    lost_items = anti_join_by_id(graph.nodes, distinct_ids(work_item_post))
    lost_items = with_row_number(
        lost_items.withColumn("group", lit("lost")), "group", ["id"]
    )
    # Encode distance as hops * hop_weight + the lost item's rank by id, so the minimum breaks ties.
    hop_weight = lost_items.count() + 1
    start_nodes = lost_items.selectExpr("node", "position AS distance")
    return (
        shortest_paths(graph.edges.withColumn("weight", lit(hop_weight)), start_nodes)
        .filter(col("distance") > hop_weight)
        .withColumn("position", col("distance") % hop_weight)
        .join(lost_items.selectExpr("position", "id AS nearest_lost_id"), "position")
        .join(graph.nodes, "node")
        .select(
            col("id").alias("assignment_id"),
            integer_divide("distance", hop_weight).cast("int").alias("hops"),
            "nearest_lost_id",
        )
    )
