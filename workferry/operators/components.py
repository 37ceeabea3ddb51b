"""Connected and strongly connected components.

Both algorithms rank nodes by ``xxhash64``, which is collision-free on longs. A rank therefore
uniquely identifies its node, and the iteration count does not depend on how the ids are ordered.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    shiftright,
    struct,
    when,
    xxhash64,
)

from workferry.operators.graphs import Graph
from workferry.operators.links import symmetrize_edges
from workferry.operators.paths import longest_paths, shortest_paths
from workferry.operators.relations import union_all, filter_known_ids
from workferry.sources.scratch import materialize, stage

# Number of hops along minimum-neighbour pointers before each graph contraction.
_POINTER_JUMPS = 3


def connected_components(graph: Graph) -> DataFrame:
    """Return the graph's nodes with a ``component`` label identifying their connected component.

    Every node merges with its minimum neighbour, as in Boruvka's algorithm, so the graph shrinks
    by a constant factor in each iteration, regardless of its diameter.
    """
    edges = graph.edges.select(
        xxhash64("src").alias("src"), xxhash64("dst").alias("dst")
    )
    leader_maps, has_edges = [], True
    while has_edges:
        leader_maps.append(_find_leaders(edges))
        for endpoint in ("src", "dst"):
            edges = edges.join(
                leader_maps[-1].toDF(endpoint, f"{endpoint}_leader"), endpoint
            )
        leader_cols = "src_leader", "dst_leader"
        pairs = edges.select(
            least(*leader_cols).alias("src"), greatest(*leader_cols).alias("dst")
        )
        contracted = stage(pairs.filter("src != dst").distinct(), edges=count("*"))
        edges = contracted.rows
        has_edges = contracted.metrics["edges"]

    labels = leader_maps.pop()
    while leader_maps:
        labels = _follow_leaders(leader_maps.pop(), labels)
    labelled = _follow_leaders(
        graph.nodes.withColumn("leader", xxhash64("node")), labels
    )
    return materialize(labelled.withColumnRenamed("leader", "component"))


def find_cycle_edges(graph: Graph) -> DataFrame:
    """Return the edges that lie on a cycle, labelled with their strongly connected ``component``.

    Only nodes both downstream and upstream of a cycle are considered. Each gets the minimum rank
    that reaches it and the minimum rank it can reach. If the two are equal, it belongs to that
    node's component. The rest are retried, keeping only edges whose endpoints match on both ranks.
    """
    blocked = longest_paths(_union_with_reversed_graph(graph.edges)).filter(
        col("distance").isNull()
    )
    direction_counts = blocked.groupBy(shiftright("node", 1).alias("id")).count()
    candidates = materialize(direction_counts.filter("count = 2"))
    edges = materialize(
        filter_known_ids(
            filter_known_ids(graph.edges, "src", candidates), "dst", candidates
        )
    )
    cycle_edge_dfs, has_edges = [], True
    while has_edges:
        ranks = materialize(_find_min_reachable_ranks(edges, seed=len(cycle_edge_dfs)))
        is_resolved = col("before") == col("behind")
        matched_edges = stage(
            edges.join(ranks.withColumnRenamed("node", "src"), "src").join(
                ranks.withColumnRenamed("node", "dst"), ["dst", "before", "behind"]
            ),
            undecided=count_if(~is_resolved),
        )
        component = struct(lit(len(cycle_edge_dfs)), "before").alias("component")
        cycle_edge_dfs.append(
            matched_edges.rows.filter(is_resolved).select("src", "dst", component)
        )
        edges = matched_edges.rows.filter(~is_resolved).select("src", "dst")
        has_edges = matched_edges.metrics["undecided"]
    return union_all(cycle_edge_dfs)


def with_group_totals(members: DataFrame, **aggregates: Column) -> DataFrame:
    """Replace ``component`` with its minimum ``id`` as ``group_id``, and add its aggregates."""
    groups = members.groupBy("component").agg(
        F.min("id").alias("group_id"),
        *(expr.alias(name) for name, expr in aggregates.items()),
    )
    return members.join(materialize(groups), "component").drop("component")


def _find_leaders(edges: DataFrame) -> DataFrame:
    """Map each ``rank`` to the ``leader`` node that it merges into."""
    pointers = materialize(
        symmetrize_edges(edges, "src", "dst")
        .groupBy(col("src").alias("rank"))
        .agg(F.min("dst").alias("leader"))
    )
    walks = pointers
    for _ in range(_POINTER_JUMPS):
        walks = _follow_leaders(walks.withColumn("previous", col("leader")), pointers)
    # Every pointer chain ends in a two-node cycle; the smaller node becomes the leader.
    return materialize(
        walks.select("rank", least("leader", "previous").alias("leader"))
    )


def _follow_leaders(df: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace each row's ``leader`` with that node's own leader, if it has one."""
    lookup = leaders.selectExpr("rank AS leader", "leader AS above")
    joined = df.join(lookup, "leader", "left")
    return joined.withColumn("leader", coalesce("above", "leader")).drop("above")


def _union_with_reversed_graph(edges: DataFrame) -> DataFrame:
    """Encode the graph on even node ids and its reverse on odd ids, so one run solves both."""
    endpoint_exprs = (
        f"2 * {name} + CAST(is_reverse AS INT) AS {name}" for name in ("src", "dst")
    )
    return symmetrize_edges(edges, "src", "dst").selectExpr(
        *endpoint_exprs, "0 AS weight"
    )


def _find_min_reachable_ranks(edges: DataFrame, seed: int) -> DataFrame:
    """Return each ``node``'s minimum upstream (``before``) and downstream (``behind``) rank.

    Both include the node's own rank.
    """
    combined_edges = _union_with_reversed_graph(edges)
    original_node = shiftright("node", 1)
    nodes = combined_edges.select(explode(array("src", "dst")).alias("node"))
    min_ranks = shortest_paths(
        combined_edges, nodes.withColumn("distance", xxhash64(lit(seed), original_node))
    )
    is_reverse = col("node") % 2 == 1
    return min_ranks.groupBy(original_node.alias("node")).agg(
        F.max(when(~is_reverse, col("distance"))).alias("before"),
        F.max(when(is_reverse, col("distance"))).alias("behind"),
    )
