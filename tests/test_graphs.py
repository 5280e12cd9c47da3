"""Tests for the iterative graph operators."""

import random
from collections import defaultdict

import pytest
from hostmetrics.operators.graphs import connected_components, follow_chains
from hostmetrics.session import SLICE_ROWS_CONF, configured
from tests.support import at, make_table, values


@pytest.mark.parametrize("edges_per_task", [1_000_000, 150])
def test_connected_components_on_path_star_and_random_graphs(spark, edges_per_task):
    rng = random.Random(0)
    path = rng.sample(range(1000), 1000)
    edges = list(zip(path, path[1:])) + [(leaf, 2000) for leaf in range(1000, 1700)]
    edges += [
        (rng.randrange(3000, 3900), rng.randrange(3000, 3900)) for _ in range(450)
    ]
    with configured(spark, {SLICE_ROWS_CONF: edges_per_task}):
        labels = values(
            connected_components(make_table(spark, edges, "a long, b long")),
            "node",
            "component",
        )
    expected_components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = expected_components[a] | expected_components[b]
        expected_components.update(dict.fromkeys(merged, merged))
    actual_components = defaultdict(set)
    for node, component in labels:
        actual_components[component].add(node)
    assert len(labels) == len(expected_components)
    assert all(
        nodes == expected_components[component]
        for component, nodes in actual_components.items()
    )


def test_follow_chains_matches_sequential_traversal(spark):
    rng = random.Random(1)
    successors = {
        (key, n): n + rng.randrange(1, 9)
        for key, size in enumerate([1, 9, 120])
        for n in range(1, size + 1)
    }
    rows = [
        (key, n, target if (key, target) in successors else None)
        for (key, n), target in successors.items()
    ]
    expected = []
    for key in range(3):
        position = 1
        while (key, position) in successors:
            expected.append((key, position))
            position = successors[key, position]
    chains_df = follow_chains(
        make_table(spark, rows, "key int, position long, next_position long"), ["key"]
    )
    assert sorted(values(chains_df, "key", "position")) == expected
