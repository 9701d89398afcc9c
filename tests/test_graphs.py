"""Compare distributed graph algorithms with sequential reference implementations."""

import random
from collections import defaultdict

import pytest

from chartfold.operators import graphs
from chartfold.sources.tables import create_local_table
from tests.support import to_sorted_tuples


@pytest.fixture(scope="module")
def successors():
    """Build a successor map: a long chain, a long cycle with a tail of lower IDs, a star and a random graph."""
    rng = random.Random(0)
    chain = rng.sample(range(1000, 1700), 700)
    cycle = rng.sample(range(5000, 5090), 90)
    return {
        **dict(zip(chain, chain[1:])),
        **dict(zip(cycle, cycle[1:] + cycle[:1])),
        **{node: node + 1 for node in range(-40, 0)},
        0: cycle[3],
        **dict.fromkeys(range(6001, 6400), 6000),
        **{
            node: 7000 + (node + rng.randrange(1, 200)) % 200
            for node in range(7000, 7200)
        },
    }


@pytest.fixture(scope="module")
def edges(successors):
    alternating_edges = [
        (node, node + step) for node in range(8000, 8010, 2) for step in (-1, 1)
    ]
    return [
        *successors.items(),
        *alternating_edges,
        (1100, 7003),
        (9000, 9000),
        (9001, None),
        (6001, 6000),
    ]


@pytest.fixture
def passes(monkeypatch):
    """Record the label of each DataFrame that a graph algorithm materializes."""
    labels, materialize = [], graphs.materialize
    monkeypatch.setattr(
        graphs,
        "materialize",
        lambda df, label: labels.append(label) or materialize(df, label),
    )
    return labels


def search(edges, sources):
    """Map each reachable node to (distance, nearest source) using BFS, breaking ties by lowest source ID."""
    neighbours = defaultdict(set)
    for a, b in edges:
        if b is not None:
            neighbours[a].add(b)
            neighbours[b].add(a)
    visited = frontier = {source: (0, source) for source in sources}
    while frontier:
        candidates = sorted(
            ((dist + 1, source), other)
            for node, (dist, source) in frontier.items()
            for other in neighbours[node]
        )
        frontier = {
            other: candidate
            for candidate, other in reversed(candidates)
            if other not in visited
        }
        visited = visited | frontier
    return visited


def test_finds_roots_of_chains_and_cycles(spark, successors, passes):
    def find_root(node):
        path = {node: 0}
        while node in successors and successors[node] not in path:
            node = successors[node]
            path[node] = len(path)
        root = min(list(path)[path[successors[node]] :]) if node in successors else node
        return root, path[root], node in successors

    roots_df = graphs.find_roots(
        create_local_table(
            spark, list(successors.items()), "node bigint, successor bigint"
        )
    )
    assert to_sorted_tuples(roots_df) == sorted(
        (node, *find_root(node)) for node in successors
    )
    assert len(passes) < 30


def test_connected_components(spark, edges, passes):
    components = defaultdict(set)
    for node, component in graphs.connected_components(
        create_local_table(spark, edges, "a bigint, b bigint")
    ).collect():
        components[component].add(node)
    assert all(
        nodes == set(search(edges, [component]))
        for component, nodes in components.items()
    )
    assert set().union(*components.values()) == {
        node for edge in edges for node in edge
    } - {9000, 9001, None}
    assert len(passes) < 30


def test_finds_nearest_marked_nodes(spark, edges, passes):
    marked = [1001, 5001, 5002, 6007, 6003, 7999, 9000, 12345]
    nearest_df = graphs.find_nearest_marked_nodes(
        create_local_table(spark, edges, "a bigint, b bigint"),
        create_local_table(spark, [(node,) for node in marked * 2], "node bigint"),
    )
    expected = sorted((node, *result) for node, result in search(edges, marked).items())
    assert to_sorted_tuples(nearest_df) == expected
    assert len(passes) < 60 < max(distance for _, distance, _ in expected)


@pytest.mark.parametrize("legs", [0, 2], ids=["path", "caterpillar"])
def test_alternating_edge_directions_converge_in_few_iterations(spark, passes, legs):
    edges = [(node, node + 1)[:: (-1) ** node] for node in range(1000)]
    edges += [
        (node + 2000 * leg, node + 2000 * (leg + 1))
        for node in range(1000)
        for leg in range(legs)
    ]
    nearest_df = graphs.find_nearest_marked_nodes(
        create_local_table(spark, edges, "a bigint, b bigint"),
        spark.range(1).toDF("node"),
    )
    assert to_sorted_tuples(nearest_df) == sorted(
        (node, *result) for node, result in search(edges, [0]).items()
    )
    assert passes.count("leaving") < 25


def test_distances_in_random_graph_that_does_not_contract(spark):
    rng = random.Random(1)
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(900)]
    nearest_df = graphs.find_nearest_marked_nodes(
        create_local_table(spark, edges, "a bigint, b bigint"),
        spark.range(3).toDF("node"),
    )
    assert to_sorted_tuples(nearest_df) == sorted(
        (node, *result) for node, result in search(edges, range(3)).items()
    )
