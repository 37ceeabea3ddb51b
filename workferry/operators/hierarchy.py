"""Trees stored as parent pointers: ``id`` is unique, and ``parent`` may be null or unknown.

All operators use pointer jumping. Each node holds a summary of the ancestors visited so far
(``walk``) and a pointer to the next one (``next``); a pass follows the pointers and appends the
summaries found there. Each pass multiplies the walk length, so the number of passes is logarithmic
in the depth.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    greatest,
    least,
    lit,
    posexplode,
    reverse,
    size,
    sort_array,
    struct,
    when,
)

from workferry.functions.text import join_non_null
from workferry.sources.scratch import StagedTable, materialize, stage

MAX_DEPTH = 100
PATH_SEPARATOR = " > "

# Factor by which each pass multiplies the walk length. Two passes cover a depth of 36.
_GROWTH_FACTOR = 6


class HierarchyTooDeepError(ValueError):
    """Raised when an ancestor chain exceeds the maximum depth, as any cycle does."""


def build_ancestor_chains(
    nodes: DataFrame,
    value: Column,
    max_depth: int = MAX_DEPTH,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return ``id``, the ``keep`` columns, and the ``chain`` of ``value`` from node to root."""
    walks = _init_walks(nodes, array(value), *keep)
    staged = None
    while True:
        too_deep = F.min(when(size("walk") > max_depth, col("id")))
        staged = _stage_next_pass(staged, _extend(walks, concat), too_deep=too_deep)
        walks = staged.rows
        if (invalid_id := staged.metrics["too_deep"]) is not None:
            raise HierarchyTooDeepError(
                f"the chain of {invalid_id} loops or exceeds {max_depth} levels"
            )
        if not staged.metrics["open"]:
            return walks.select("id", *keep, col("walk").alias("chain"))


def build_ancestor_closure(
    nodes: DataFrame, label_col: str, max_depth: int = MAX_DEPTH
) -> DataFrame:
    """Build the closure table ``id, level, ancestor_id, <label_col>, is_top``.

    Level 0 is the node itself.
    """
    chains = build_ancestor_chains(
        nodes, struct(col("id").alias("ancestor_id"), label_col), max_depth
    )
    ancestors = chains.select(
        "id",
        size("chain").alias("levels"),
        posexplode("chain").alias("level", "member"),
    )
    is_top = col("level") == col("levels") - 1
    return ancestors.select("id", "level", "member.*", is_top.alias("is_top"))


def format_chain_path(chain: Column, separator: str = PATH_SEPARATOR) -> Column:
    """Concatenate a chain's labels root first, skipping nulls. Return null if all are null."""
    return join_non_null(reverse(chain), separator)


def build_hierarchy_paths(
    closure: DataFrame, label_col: str, separator: str = PATH_SEPARATOR
) -> DataFrame:
    """Build the ``path`` of each ``id`` in a closure table, whose depth limit bounds group size."""
    chain = sort_array(collect_list(struct("level", label_col)))[label_col]
    return closure.groupBy("id").agg(format_chain_path(chain, separator).alias("path"))


def walk_to_root(nodes: DataFrame, is_marked: Column) -> DataFrame:
    """Resolve each node's topmost ancestor, at any depth and with cycles allowed.

    ``state`` is ``rooted``, ``dangling``, ``in_loop`` or ``below_loop``. ``top_id`` is the last
    node reached, or the cycle's minimum id. ``depth`` is the number of steps to it, or null in or
    below a cycle. ``below_marked`` is true if ``is_marked`` holds for another node on the walk.
    """
    node_id = col("id")
    marked_id = when(is_marked, col("id"))
    initial_summary = _build_walk_summary(
        lit(1).cast("long"),
        node_id,
        col("parent").isNull(),
        node_id,
        marked_id,
        marked_id,
    )
    walks = _init_walks(nodes, initial_summary)
    staged = None
    length = 1
    prev_open_count = None
    while True:
        staged = _stage_next_pass(staged, _extend(walks, _merge_walk_summaries))
        walks = staged.rows
        open_count = staged.metrics["open"]
        length = length * _GROWTH_FACTOR
        # If a pass completes no walk, all open walks lead into cycles. Once the walk length
        # reaches the number of open walks, each has covered its entire cycle.
        if not open_count or prev_open_count == open_count <= length:
            break
        prev_open_count = open_count

    walk = col("walk")
    has_marked_ancestor = (walk["least_marked"] != node_id) | (
        walk["greatest_marked"] != node_id
    )
    below_marked = coalesce(has_marked_ancestor, lit(False)).alias("below_marked")
    acyclic_results = walks.filter(col("next").isNull()).select(
        "id",
        when(walk["is_root"], "rooted").otherwise("dangling").alias("state"),
        walk["top"].alias("top_id"),
        (walk["nodes"] - 1).cast("int").alias("depth"),
        below_marked,
    )
    if not open_count:
        return acyclic_results

    # All open walks have the same length, so their jump targets are exactly the cycle members.
    open_walks = walks.filter(col("next").isNotNull())
    jump_targets = open_walks.select(col("next").alias("id")).distinct()
    cycle_members = materialize(open_walks.join(jump_targets, "id"))
    cyclic_results = (
        open_walks.join(
            cycle_members.select(node_id.alias("next"), walk["least"].alias("top_id")),
            "next",
        )
        .join(cycle_members.select("id", lit("in_loop").alias("state")), "id", "left")
        .select("id", "state", "top_id", below_marked)
        .fillna({"state": "below_loop"})
    )
    return acyclic_results.unionByName(cyclic_results, allowMissingColumns=True)


def compute_subtree_sums(
    nodes: DataFrame, amounts: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Sum ``columns`` over each node and all of its descendants.

    ``amounts`` must have at most one row per ``id``; missing and null amounts count as 0. Every
    node is counted once, even in a cycle, and no closure table is built.
    """
    # All members of a cycle have the same subtree, so reparent them under one representative and
    # reuse its totals.
    cycle_members = walk_to_root(nodes, lit(False)).filter(col("state") == "in_loop")
    cycle_id = col("top_id")
    parent = when(cycle_id.isNull(), col("parent")).when(
        cycle_id != col("id"), cycle_id
    )
    forest = (
        nodes.select("id", "parent")
        .join(cycle_members.select("id", "top_id"), "id", "left")
        .join(amounts, "id", "left")
        .select(
            "id",
            parent.alias("next"),
            coalesce(cycle_id, "id").alias("total_of"),
            *(coalesce(name, lit(0)).cast("long").alias(name) for name in columns),
        )
    )
    staged = _stage_next_pass(None, forest)
    while staged.metrics["open"]:
        staged = _stage_next_pass(staged, _propagate_sums_up(staged.rows, columns))
    totals = staged.rows.select(col("id").alias("total_of"), *columns)
    return (
        staged.rows.select("id", "total_of").join(totals, "total_of").drop("total_of")
    )


def _propagate_sums_up(partial_sums: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add each node's partial sums to every ancestor it jumps to in this pass.

    The input sums must cover the node and its descendants less than one jump below it.
    """
    walks = _extend(partial_sums.withColumn("walk", array("id")), concat)
    contributions = walks.drop("id").select(
        "*", posexplode("walk").alias("jumps", "id")
    )
    is_self = col("jumps") == 0
    return contributions.groupBy("id").agg(
        *(F.max(when(is_self, col(name))).alias(name) for name in ("next", "total_of")),
        *(F.sum(name).alias(name) for name in columns),
    )


def _init_walks(nodes: DataFrame, summary: Column, *keep: str) -> DataFrame:
    return nodes.select("id", *keep, col("parent").alias("next"), summary.alias("walk"))


def _extend(
    walks: DataFrame, merge_fn: Callable[[Column, Column], Column]
) -> DataFrame:
    """Run one pointer-jumping pass over ``id, next, walk``, passing other columns through."""
    ancestors = walks.select(
        *(col(name).alias(f"above_{name}") for name in ("id", "next", "walk"))
    )
    is_open = col("next").isNotNull()
    # Walks that complete during the pass join on their own id to avoid skew on the null key.
    join_condition = coalesce("next", "id") == col("above_id")
    can_extend = is_open & col("above_id").isNotNull()
    walk = col("walk")
    output_cols = [
        *(name for name in walks.columns if name not in ("next", "walk")),
        when(is_open, col("above_next")).alias("next"),
        when(can_extend, merge_fn(walk, col("above_walk")))
        .otherwise(walk)
        .alias("walk"),
    ]
    extended = walks.filter(is_open)
    for _ in range(_GROWTH_FACTOR - 1):
        extended = extended.join(ancestors, join_condition, "left").select(output_cols)
    return extended.unionByName(walks.filter(~is_open))


def _stage_next_pass(
    previous: StagedTable | None, df: DataFrame, **metrics: Column
) -> StagedTable:
    staged = stage(df, open=count("next"), **metrics)
    if previous:
        previous.discard()
    return staged


def _build_walk_summary(*values: Column) -> Column:
    names = ("nodes", "top", "is_root", "least", "least_marked", "greatest_marked")
    return struct(
        *(value.alias(name) for name, value in zip(names, values, strict=True))
    )


def _merge_walk_summaries(lower: Column, upper: Column) -> Column:
    return _build_walk_summary(
        lower["nodes"] + upper["nodes"],
        upper["top"],
        upper["is_root"],
        least(lower["least"], upper["least"]),
        least(lower["least_marked"], upper["least_marked"]),
        greatest(lower["greatest_marked"], upper["greatest_marked"]),
    )
