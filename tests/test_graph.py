"""Test graph traversals against brute-force results, combining many small random graphs into one large graph."""

import random
from collections import defaultdict, deque

import pytest

from sightline.operators import graph
from tests.support import assert_rows

EDGES_SCHEMA = "node bigint, parent bigint"


@pytest.fixture(scope="module")
def parents():
    """Map nodes to parents: small forests with cycles and unknown parents, plus chains and cycles near pass lengths."""
    rng = random.Random(7)
    parent_by_node = {}
    for base in range(0, 3000, 20):
        size = rng.randint(1, 12)
        parent_by_node |= {
            base + n: rng.choice([None, *range(base, base + size + 1)])
            for n in range(size)
        }
    for length in (3, 4, 5, 15, 16, 17, 70):
        for shape_index, last_parent in enumerate((None, -1, "ring")):
            base = 10_000 * length + 1000 * shape_index
            parent_by_node |= {base + n: base + n + 1 for n in range(length - 1)}
            parent_by_node[base + length - 1] = (
                base if last_parent == "ring" else last_parent
            )
    return parent_by_node


@pytest.fixture(scope="module")
def edges():
    rng = random.Random(11)
    edge_set = {(10_000 + n, 10_001 + n, None) for n in range(33)}
    for base in range(0, 2000, 20):
        nodes = range(base, base + rng.randint(2, 10))
        for _ in range(rng.randint(1, 14)):
            pair = (
                rng.choices(nodes, k=2)
                if rng.random() < 0.15
                else sorted(rng.sample(nodes, 2))
            )
            edge_set.add((*pair, rng.choice([None, None, "x", "y"])))
    return sorted(edge_set, key=str)


def walk_ancestors(parents, node):
    path = [node]
    while parents[path[-1]] in parents and parents[path[-1]] not in path:
        path.append(parents[path[-1]])
    return path, parents[path[-1]]


def test_ancestor_paths(spark, parents):
    expected = []
    for node in parents:
        path, next_node = walk_ancestors(parents, node)
        expected.append(
            (
                node,
                path,
                None if next_node in parents else next_node,
                next_node in path,
                next_node == node,
            )
        )

    assert_rows(
        graph.ancestor_paths(
            spark.createDataFrame(list(parents.items()), EDGES_SCHEMA)
        ),
        expected,
    )


def test_find_tops(spark, parents):
    walks = {node: walk_ancestors(parents, node) for node in parents}
    expected = [
        (node, path[-1], len(path) - 1)
        for node, (path, next_node) in walks.items()
        if next_node not in path
    ]

    assert_rows(
        graph.find_tops(spark.createDataFrame(list(parents.items()), EDGES_SCHEMA)),
        expected,
    )


@pytest.mark.parametrize("length", [4, 16, 5000])
def test_find_tops_handles_long_chain_ending_at_unknown_parent(spark, length):
    chain_df = spark.range(length).selectExpr("id AS node", "id - 1 AS parent")

    assert_rows(graph.find_tops(chain_df), [(node, 0, node) for node in range(length)])


def test_transitive_closure_propagates_first_non_null_value_along_each_path(
    spark, edges
):
    outgoing = defaultdict(list)
    for node, parent, flag in edges:
        outgoing[node].append((parent, flag))
    expected = []
    for start in list(outgoing):
        distances = dict.fromkeys(outgoing[start], 1)
        queue = deque(distances)
        while queue:
            node, flag = state = queue.popleft()
            for parent, edge_flag in outgoing[node]:
                if (parent, flag or edge_flag) not in distances:
                    distances[parent, flag or edge_flag] = distances[state] + 1
                    queue.append((parent, flag or edge_flag))
        expected += [(start, *state, distance) for state, distance in distances.items()]

    closure_df = graph.transitive_closure(
        spark.createDataFrame(edges, f"{EDGES_SCHEMA}, flag string"), inherited="flag"
    )

    assert_rows(closure_df, expected)


def test_longest_paths_to_roots(spark, edges):
    parent_sets = {node: set() for edge in edges for node in edge[:2]}
    for node, parent, _ in edges:
        parent_sets[node].add(parent)
    depths = {}
    while ready := [
        node
        for node in parent_sets
        if node not in depths and parent_sets[node] <= depths.keys()
    ]:
        depths |= {
            node: max((depths[parent] + 1 for parent in parent_sets[node]), default=0)
            for node in ready
        }
    roots_df = spark.createDataFrame(
        [(node,) for node in parent_sets if not parent_sets[node]], "node bigint"
    )

    depths_df = graph.longest_paths_to_roots(
        roots_df, spark.createDataFrame([edge[:2] for edge in edges], EDGES_SCHEMA)
    )

    assert len(depths) < len(parent_sets)
    assert_rows(depths_df, depths.items())


def test_empty_graph(spark):
    empty_df = spark.createDataFrame([], EDGES_SCHEMA)

    for traverse in (graph.ancestor_paths, graph.find_tops, graph.transitive_closure):
        assert traverse(empty_df).isEmpty()
    assert graph.longest_paths_to_roots(empty_df.select("node"), empty_df).isEmpty()
