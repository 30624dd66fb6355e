import random
from collections import defaultdict

import pytest

from martsmith.operators.graphs import connected_components, find_roots
from tests.support import make_df, to_row_multiset


def reference_connected_components(edges: list[tuple]) -> set[frozenset]:
    component_by_node: dict = {}
    for a, b in edges:
        if a != b:
            merged = frozenset(
                component_by_node.get(a, {a}) | component_by_node.get(b, {b})
            )
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def test_connected_components_match_reference_for_chain_star_and_random_edges(spark):
    rng = random.Random(3)
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(1000, n) for n in range(1001, 1100)]
        + [(5000, 5000), (1, 0)]
    )
    edges += [
        (rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(120)
    ]
    nodes_by_component = defaultdict(list)
    for node, component in connected_components(
        make_df(spark, "a long, b long", edges)
    ).collect():
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, reference_connected_components(edges))
    )


def test_connected_components_ignore_self_loops(spark):
    assert (
        connected_components(
            make_df(spark, "a string, b string", [("x", "x")])
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    "parents",
    [
        {},
        {1: 2, 2: 1},
        {n: n - 1 for n in range(1, 600)}
        | {700: 700, 701: 700}
        | {n: 800 + (n + 1) % 7 for n in range(800, 820)},
    ],
    ids=["none", "only a loop", "long chain and loops"],
)
def test_find_roots_matches_reference_traversal(spark, parents):
    def traverse_to_root(start: int) -> tuple:
        node, depth = start, 0
        while node in parents and depth <= len(parents):
            node, depth = parents[node], depth + 1
        return (start, None, None) if node in parents else (start, node, depth)

    roots_df = find_roots(
        make_df(spark, "node long, parent long", list(parents.items()))
    )
    assert to_row_multiset(roots_df) == dict.fromkeys(map(traverse_to_root, parents), 1)
