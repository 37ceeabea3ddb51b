import random

import pytest
from pyspark.sql.functions import col

from tests.support import row_multiset, collect_by_key, make_df
from workferry.operators.hierarchy import (
    HierarchyTooDeepError,
    build_ancestor_chains,
    build_ancestor_closure,
    build_hierarchy_paths,
    compute_subtree_sums,
    walk_to_root,
)


def make_nodes_df(spark, parents):
    return make_df(spark, parents.items(), "id string, parent string")


def make_chain(prefix, length, top=None):
    return {f"{prefix}{n}": f"{prefix}{n - 1}" if n else top for n in range(length)}


def walk_ancestors(parents, node):
    visited = {}
    while node in parents and node not in visited:
        visited[node] = True
        node = parents[node]
    return list(visited), node


@pytest.fixture(scope="module")
def tangle():
    """Return a node-to-parent mapping that covers traversal edge cases.

    It contains deep chains, a long cycle with a long tail, cycles whose length equals a
    pointer-jumping step, and random parent pointers.
    """
    rng = random.Random(3)
    parents = (
        make_chain("deep", 400) | make_chain("cut", 7, top="gone") | {"self": "self"}
    )
    parents |= make_chain("ring", 250, top="ring249") | make_chain(
        "tail", 300, top="ring17"
    )
    parents |= make_chain("six", 6, top="six5") | make_chain("pair", 2, top="pair1")
    candidate_parents = [f"r{n}" for n in range(90)] + [None] * 10
    return parents | {f"r{n}": rng.choice(candidate_parents) for n in range(80)}


def test_path_skips_null_titles_and_keeps_empty_titles(spark):
    rows = [
        ("a", None, "Top"),
        ("b", "a", None),
        ("c", "b", ""),
        ("d", "c", "x"),
        ("e", "z", None),
    ]
    closure_df = build_ancestor_closure(
        make_df(spark, rows, "id string, parent string, title string"), "title"
    )
    expected = {"a": "Top", "b": "Top", "c": "Top > ", "d": "Top >  > x", "e": None}
    assert collect_by_key(build_hierarchy_paths(closure_df, "title")) == expected


def test_ancestor_chain_allows_exactly_100_nodes(spark):
    parents = make_chain("n", 100)
    chains = collect_by_key(
        build_ancestor_chains(make_nodes_df(spark, parents), col("id"))
    )
    assert chains == {node: walk_ancestors(parents, node)[0] for node in parents}


@pytest.mark.parametrize(
    "parents", [make_chain("n", 101), {"a": "a"}, make_chain("n", 3, top="n2")]
)
def test_ancestor_chain_raises_on_excess_depth_or_cycle(spark, parents):
    with pytest.raises(HierarchyTooDeepError):
        build_ancestor_chains(make_nodes_df(spark, parents), col("id"))


def test_walk_to_root_matches_sequential_traversal(spark, tangle):
    def compute_expected(node):
        path, stop_node = walk_ancestors(tangle, node)
        has_marked_ancestor = any(ancestor in marked_ids for ancestor in path[1:])
        if stop_node in tangle:
            state = "in_loop" if stop_node == node else "below_loop"
            return state, min(path[path.index(stop_node) :]), None, has_marked_ancestor
        return (
            "dangling" if stop_node else "rooted",
            path[-1],
            len(path) - 1,
            has_marked_ancestor,
        )

    marked_ids = ["deep200", "self", "six2", "ring100", "r3"]
    actual_df = walk_to_root(make_nodes_df(spark, tangle), col("id").isin(marked_ids))
    assert collect_by_key(actual_df) == {
        node: compute_expected(node) for node in tangle
    }


def test_subtree_sums_count_every_node_once(spark, tangle):
    amounts = {node: n - 50 for n, node in enumerate(tangle) if n % 3}
    expected = dict.fromkeys(tangle, 0)
    for node, amount in amounts.items():
        for ancestor in walk_ancestors(tangle, node)[0]:
            expected[ancestor] += amount

    amounts_df = make_df(
        spark, [*amounts.items(), ("gone", 5), (None, 5)], "id string, amount int"
    )
    assert row_multiset(
        compute_subtree_sums(make_nodes_df(spark, tangle), amounts_df, ["amount"])
    ) == row_multiset(expected.items())
