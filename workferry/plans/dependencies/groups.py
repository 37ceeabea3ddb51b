"""Connected components of linked work items and missions, each identified by its smallest id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode

from workferry.functions.columns import zero_if_null
from workferry.model import ASSOCIATION, DEPENDENCY, Tables
from workferry.operators.components import (
    connected_components,
    find_cycle_edges,
    with_group_totals,
)
from workferry.operators.graphs import build_graph
from workferry.operators.links import filter_live_links, symmetrize_edges
from workferry.plans.dependencies.schedule import build_dependency_graph
from workferry.plans.items import get_live_mission_items
from workferry.sources.scratch import materialize


def find_cycle_groups(work_item: DataFrame, liaison: DataFrame) -> DataFrame:
    """Return items in dependency cycles, with item and link counts per strongly connected component."""
    graph = build_dependency_graph(work_item.select("id"), liaison)
    cycle_nodes = (
        find_cycle_edges(graph).groupBy(col("src").alias("node"), "component").count()
    )
    return with_group_totals(
        cycle_nodes.join(graph.nodes, "node"),
        group_items=count("*"),
        group_links=F.sum("count"),
    ).select(col("id").alias("assignment_id"), "group_id", "group_items", "group_links")


def find_association_groups(work_item: DataFrame, liaison: DataFrame) -> DataFrame:
    """Return each item's connected component and neighbour count in the association graph."""
    graph = build_graph(
        work_item.select("id"), filter_live_links(liaison, ASSOCIATION), directed=False
    )
    endpoints = graph.edges.select(explode(array("src", "dst")).alias("node"))
    return (
        with_group_totals(connected_components(graph), group_items=count("*"))
        .join(
            endpoints.groupBy("node").agg(count("*").alias("neighbours")),
            "node",
            "left",
        )
        .withColumnRenamed("id", "assignment_id")
        .select("assignment_id", "group_id", "group_items", *zero_if_null("neighbours"))
    )


def find_mission_groups(tables: Tables) -> DataFrame:
    """Return each active mission's connected component, using links between live items as edges."""
    items = materialize(get_live_mission_items(tables).select("id", "mission_id"))
    cross_mission_edges = materialize(
        filter_live_links(tables["liaison"], DEPENDENCY, ASSOCIATION)
        .join(items.toDF("origin_id", "origin_mission"), "origin_id")
        .join(items.toDF("target_id", "target_mission"), "target_id")
        .filter(col("origin_mission") != col("target_mission"))
        .groupBy("origin_mission", "target_mission")
        .count()
        .toDF("origin_id", "target_id", "links")
    )
    link_counts = (
        symmetrize_edges(cross_mission_edges)
        .groupBy(col("origin_id").alias("id"))
        .agg(F.sum("links").alias("crossing_links"))
    )
    missions = items.groupBy(col("mission_id").alias("id")).agg(
        count("*").alias("items")
    )
    graph = build_graph(
        missions.join(link_counts, "id", "left"), cross_mission_edges, directed=False
    )
    return with_group_totals(
        connected_components(graph),
        group_missions=count("*"),
        group_items=F.sum("items"),
    ).select(
        col("id").alias("mission_id"),
        "group_id",
        "group_missions",
        "group_items",
        *zero_if_null("crossing_links"),
    )
