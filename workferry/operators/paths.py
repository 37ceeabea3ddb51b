"""Longest and shortest paths over ``src, dst, weight`` edges with non-negative weights.

A node's distance is the maximum or minimum of its *terms*. A term is either a known distance or a
pending ``source`` node's distance plus a weight. Each pass substitutes resolved sources and
bypasses those that depend on a single node themselves (Miller-Reif rake and compress), so long
chains need only a logarithmic number of passes. Before each pass, blocks of neighbouring nodes are
solved locally, which handles deep graphs whose nodes have several sources. The number of terms
never grows, resolved nodes leave the working set, and each pass's output is discarded once the
next one is staged.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    least,
    lit,
    try_add,
    when,
)

from workferry.operators.local_paths import solve_blocks_locally
from workferry.sources.scratch import stage


def longest_paths(edges: DataFrame) -> DataFrame:
    """Return the ``distance`` of the longest path ending at each ``node`` in the edges.

    The distance is null for nodes on or downstream of a cycle.
    """
    terms = _edges_to_terms(edges).withColumn("distance", col("weight"))
    source_nodes = edges.selectExpr("src AS node").distinct()
    nodes = _solve_distances(
        terms.unionByName(source_nodes, allowMissingColumns=True), longest=True
    )
    distance = when(col("sources") == "none", coalesce("distance", lit(0)))
    return nodes.select("node", distance.alias("distance"))


def shortest_paths(edges: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Return each reachable ``node``'s minimum ``distance``, given initial ``node, distance`` rows."""
    initial_terms = start_nodes.select("node", col("distance").cast("long"))
    nodes = _solve_distances(
        _edges_to_terms(edges).unionByName(initial_terms, allowMissingColumns=True),
        longest=False,
    )
    return nodes.select("node", "distance").dropna()


def _edges_to_terms(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "dst AS node", "src AS source", "CAST(weight AS BIGINT) AS weight"
    )


def _solve_distances(terms: DataFrame, longest: bool) -> DataFrame:
    """Return each node's ``distance`` and whether it has none, one or several pending sources."""
    aggregate = _make_aggregate_step(longest)
    propagate = _make_propagate_step(longest)
    retired_paths = []
    last_pass = None
    term_count = None
    is_active = expr("retired IS NOT TRUE")
    while not last_pass or last_pass.metrics["progress"]:
        locally_solved = stage(solve_blocks_locally(terms, longest, term_count))
        if last_pass:
            retired_paths.append(str(stage(last_pass.rows.filter("retired")).path))
            last_pass.discard()
        nodes = aggregate(locally_solved.rows)
        # Keeping ``weight`` lets the summaries and the join below share one aggregation.
        summaries = nodes.selectExpr(
            "node",
            "weight",
            "distance",
            "sources",
            "sources = 'none' AND NOT awaited AS retired",
        )
        pass_output = propagate(locally_solved.rows, nodes).unionByName(
            summaries, allowMissingColumns=True
        )
        last_pass = stage(
            pass_output, progress=count_if("progress"), terms=count_if(is_active)
        )
        locally_solved.discard()
        terms = last_pass.rows.filter(is_active)
        term_count = last_pass.metrics["terms"]
    results = terms.sparkSession.read.schema(last_pass.rows.schema).parquet(
        *retired_paths, str(last_pass.path)
    )
    return results.filter("retired IS NOT NULL")


def _make_aggregate_step(longest: bool) -> Callable[[DataFrame], DataFrame]:
    """Build the first step of a pass: aggregate each node's best distance and pending sources."""
    best_fn = F.max if longest else F.min
    min_source = F.min("source")
    source_cardinality = when(min_source.isNull(), "none").when(
        min_source == F.max("source"), "one"
    )
    agg_exprs = [
        best_fn("distance").alias("distance"),
        source_cardinality.otherwise("several").alias("sources"),
        min_source.alias("next_source"),
        best_fn(when(col("source").isNotNull(), col("weight"))).alias("weight"),
        (count("awaited") > 0).alias("awaited"),
    ]

    def aggregate(terms: DataFrame) -> DataFrame:
        source_nodes = terms.selectExpr("source AS node", "true AS awaited")
        combined = terms.unionByName(source_nodes, allowMissingColumns=True)
        # Grouping by a different key forces a new shuffle for the join, so Spark can split a skewed
        # source. The coalesce only marks the key non-nullable, so the join adds no null filter.
        nodes = (
            combined.filter("node IS NOT NULL")
            .groupBy(expr("~node AS inverse"))
            .agg(*agg_exprs)
        )
        return nodes.withColumn("node", expr("coalesce(~inverse, 0)"))

    return aggregate


def _make_propagate_step(longest: bool) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Build the second step: update pending terms from their sources, bypassing them if possible."""
    best_fn = greatest if longest else least
    keep_source = col("sources") == "several"
    # Weights keep doubling on a cycle; try_add returns null on overflow instead of failing.
    distance = best_fn("distance", try_add("source_distance", "weight"))
    weight = when(keep_source, col("weight")).otherwise(
        try_add("weight", "next_weight")
    )
    source = when(keep_source, col("source")).otherwise(col("next_source"))
    if longest:
        # If no source is resolved, every remaining node depends on a cycle.
        progress = col("sources") == "none"
    else:
        # Drop self-loops, since a shortest path never revisits a node.
        source = when(source != col("node"), source)
        progress = ~distance.eqNullSafe(col("distance"))
    updates = {
        "source": source,
        "weight": weight,
        "distance": distance,
        "progress": progress,
    }
    columns = [expression.alias(name) for name, expression in updates.items()]
    source_renames = {
        "node": "source",
        "distance": "source_distance",
        "weight": "next_weight",
    }

    def propagate(terms: DataFrame, nodes: DataFrame) -> DataFrame:
        source_nodes = nodes.filter("awaited").withColumnsRenamed(source_renames)
        return terms.join(source_nodes, "source").select("node", *columns)

    return propagate
