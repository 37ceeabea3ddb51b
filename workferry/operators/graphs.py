"""Graphs with numeric node ids.

Using numeric instead of string ids lets every iteration use hash aggregation and code generation.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, least, monotonically_increasing_id

from workferry.sources.scratch import materialize


@dataclass(frozen=True)
class Graph:
    """A graph of ``nodes`` with unique numeric ``node`` ids and distinct ``src, dst`` edges."""

    nodes: DataFrame
    edges: DataFrame


def build_graph(nodes: DataFrame, links: DataFrame, directed: bool = True) -> Graph:
    """Materialize a graph from ``nodes`` keyed by ``id`` and ``origin_id, target_id`` links.

    Each node is assigned a numeric id. Self-loops and links with a null or unknown endpoint are
    dropped. An undirected graph stores each pair of neighbours once.
    """
    indexed_nodes = materialize(nodes.withColumn("node", monotonically_increasing_id()))
    endpoints = col("origin_id"), col("target_id")
    origin, target = (
        endpoints if directed else (least(*endpoints), greatest(*endpoints))
    )
    id_mapping = indexed_nodes.select("id", "node")
    edges = (
        links.filter(endpoints[0] != endpoints[1])
        .select(origin.alias("origin_id"), target.alias("target_id"))
        .distinct()
        .join(id_mapping.toDF("origin_id", "src"), "origin_id")
        .join(id_mapping.toDF("target_id", "dst"), "target_id")
    )
    return Graph(indexed_nodes, materialize(edges.select("src", "dst")))
