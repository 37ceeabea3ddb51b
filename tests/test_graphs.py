import random
from collections import defaultdict

import pytest

from tests.support import collect_by_key, make_df
from workferry.operators import local_paths, paths
from workferry.operators.components import connected_components, find_cycle_edges
from workferry.operators.graphs import build_graph
from workferry.sources.scratch import stage


def make_weighted_edges(spark, edges):
    return make_df(spark, edges, "src long, dst long, weight long")


def make_graph(spark, num_nodes, links, directed):
    nodes_df = make_df(spark, [(n,) for n in range(num_nodes)], "id long")
    return build_graph(
        nodes_df, make_df(spark, links, "origin_id long, target_id long"), directed
    )


def find_reachable(links, start):
    visited, frontier = set(), {start}
    while frontier:
        frontier = {dst for src, dst in links if src in frontier} - visited
        visited |= frontier
    return visited


def group_by_label(labels):
    groups = defaultdict(set)
    for node, label in labels:
        groups[label].add(node)
    return {frozenset(group) for group in groups.values()}


def random_edges(seed, num_nodes=60):
    rng = random.Random(seed)
    sources = [rng.randrange(num_nodes) for _ in range(num_nodes * 3 // 2)]
    return [
        (n, (n + rng.choice([-3, -1, 1, 1, 2, 5])) % num_nodes, rng.randrange(9))
        for n in sources
    ]


@pytest.fixture(params=["one block", "many blocks"])
def blocks(request, monkeypatch):
    """Return a function that configures the solver to use one or about eight edge partitions."""

    def configure_partitions(edges):
        if request.param == "many blocks":
            request.getfixturevalue("many_tasks")
            monkeypatch.setattr(local_paths, "_PARTITION_TERMS", len(edges) // 5)

    return configure_partitions


@pytest.fixture
def passes(monkeypatch):
    """Record the table staged by each pass of the path solver."""
    staged_tables = []

    def stage_spy(*args, **metrics):
        table = stage(*args, **metrics)
        staged_tables.extend([table] if metrics else [])
        return table

    monkeypatch.setattr(paths, "stage", stage_spy)
    return staged_tables


@pytest.mark.parametrize("seed", [1, 2])
def test_longest_paths_match_bellman_ford(spark, seed, blocks):
    edges = random_edges(seed)
    blocks(edges)
    links = [edge[:2] for edge in edges]
    expected = {node: 0 for link in links for node in link}
    for _ in expected:
        for src, dst, weight in edges:
            expected[dst] = max(expected[dst], expected[src] + weight)
    for node in expected:
        if node in (reachable := find_reachable(links, node)):
            expected.update(dict.fromkeys(reachable))
    assert (
        collect_by_key(paths.longest_paths(make_weighted_edges(spark, edges)))
        == expected
    )


@pytest.mark.parametrize("seed", [1, 2])
def test_shortest_paths_match_bellman_ford(spark, seed, blocks):
    edges = random_edges(seed)
    initial_distances = {0: 5, 7: 0, 20: -3, 21: 90, 45: 1, 999: 4}
    blocks(edges)
    expected = dict(initial_distances)
    for _ in edges:
        for src, dst, weight in edges:
            if src in expected:
                expected[dst] = min(expected.get(dst, 10**9), expected[src] + weight)
    sources_df = make_df(spark, initial_distances.items(), "node long, distance long")
    assert (
        collect_by_key(
            paths.shortest_paths(make_weighted_edges(spark, edges), sources_df)
        )
        == expected
    )


def test_long_diamond_chain_converges_in_few_passes(spark, passes):
    diamond_edges = [(0, 1, 1), (0, 2, 2), (1, 3, 1), (2, 3, 1)]
    edges = [
        (offset + a, offset + b, weight)
        for offset in range(0, 3000, 3)
        for a, b, weight in diamond_edges
    ]
    assert collect_by_key(paths.longest_paths(make_weighted_edges(spark, edges))) == {
        n: n for n in range(3001)
    }
    assert len(passes) <= 15


def test_deep_cross_linked_graph_converges_in_few_passes_and_cleans_up_staging(
    spark, passes, blocks
):
    edges = [
        (n - offset, n, 1) for n in range(2000) for offset in (1, 2) if n >= offset
    ]
    blocks(edges)
    assert collect_by_key(paths.longest_paths(make_weighted_edges(spark, edges))) == {
        n: n for n in range(2000)
    }
    assert len(passes) <= 20
    assert [table.path.exists() for table in passes] == [False] * (len(passes) - 1) + [
        True
    ]


def test_long_cycle_converges_in_few_passes(spark, passes):
    cycle_df = make_weighted_edges(spark, [(n, (n + 1) % 2000, 1) for n in range(2000)])
    sources_df = make_df(spark, [(0, 0)], "node long, distance long")
    assert collect_by_key(paths.shortest_paths(cycle_df, sources_df)) == {
        n: n for n in range(2000)
    }
    assert len(passes) <= 15


def test_connected_components_of_long_path_star_and_isolated_nodes(spark):
    links = [(n, n + 1) for n in range(1499)] + [(1500, n) for n in range(1500, 2000)]
    links += [
        (2001, 2000),
        (2000, 2001),
        (2002, 9999),
        (2003, 9999),
        (None, 2004),
        (2005, None),
    ]
    components_df = connected_components(make_graph(spark, 2006, links, directed=False))
    expected = [
        range(1500),
        range(1500, 2000),
        [2000, 2001],
        *([n] for n in range(2002, 2006)),
    ]
    assert group_by_label(components_df.select("id", "component").collect()) == set(
        map(frozenset, expected)
    )


def test_cycle_edges_are_those_whose_target_reaches_their_source(spark):
    links = [edge[:2] for edge in random_edges(4)]
    # Add a long cycle and a node that connects it to another cycle without belonging to either.
    links += [(60 + n, 60 + (n + 1) % 100) for n in range(100)]
    links += [(70, 160), (160, 161), (161, 162), (162, 161), (163, 163)]
    graph = make_graph(spark, 164, links, directed=True)
    id_by_node = collect_by_key(graph.nodes.select("node", "id"))
    actual = [
        ((id_by_node[e.src], id_by_node[e.dst]), e.component)
        for e in find_cycle_edges(graph).collect()
    ]

    reachable = {node: find_reachable(links, node) for node in range(164)}
    expected = [
        ((a, b), frozenset(reachable[a]))
        for a, b in set(links)
        if a != b and a in reachable[b]
    ]
    assert len(actual) == len(expected)
    assert group_by_label(actual) == group_by_label(expected)
