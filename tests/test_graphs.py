"""Compare the graph operators with naive reference implementations on edge-case graphs."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest

from offermart.operators.graphs import find_roots, connected_components, subtree_totals
from tests.support import collect_sorted_rows


def shuffled_range(count, seed):
    return Random(seed).sample(range(count), count)


def chain(nodes, end=None):
    return dict(zip(nodes, [*nodes[1:], end], strict=True))


_TAIL = shuffled_range(90, 2)
_RNG = Random(4)

# Each graph is a node-to-parent mapping, with node IDs scoped by the graph's name.
FORESTS = {
    "deep chain": chain(shuffled_range(150, 1)),
    "star": {0: None} | dict.fromkeys(range(1, 60), 0),
    "lone root": {-5: None},
}
CYCLIC_GRAPHS = {
    "self loop": {1: 1, 0: 1},
    "loop whose length is a power of two": chain(list(range(32)), end=0),
    "long tail with the smallest ids": chain(list(range(70)), end=67),
    "long loop with a tail": chain(_TAIL, end=_TAIL[20]),
    "random": {node: _RNG.choice([None, *range(120)]) for node in range(120)},
}


def walk_ancestors(parents, node):
    """Return the ancestor path starting at `node` and the cycle entry node, or None if acyclic."""
    path = []
    while node is not None and node not in path:
        path.append(node)
        node = parents[node]
    return path, node


def make_nodes_df(spark, graphs):
    rows = [
        (name, *edge, 1, edge[0])
        for name, parents in graphs.items()
        for edge in parents.items()
    ]
    return spark.createDataFrame(
        rows, "shape string, node long, parent long, size long, ids long"
    )


def test_find_roots_returns_roots_and_depths_and_detects_cycles(spark):
    graphs, expected = FORESTS | CYCLIC_GRAPHS, []
    for name, parents in graphs.items():
        for node in parents:
            path, cycle_entry = walk_ancestors(parents, node)
            if cycle_entry is None:
                expected.append((name, node, path[-1], len(path) - 1))
            else:
                expected.append(
                    (name, node, min(path[path.index(cycle_entry) :]), None)
                )
    assert collect_sorted_rows(
        find_roots(make_nodes_df(spark, graphs), ["shape"])
    ) == sorted(expected)


@pytest.mark.parametrize(
    "shapes",
    [FORESTS, CYCLIC_GRAPHS, {"star": FORESTS["star"], "pair": {1: 2, 2: 1}}],
    ids=["forests", "loops", "shallow"],
)
def test_subtree_totals_count_every_descendant_once(spark, shapes):
    sizes, id_sums = Counter(), Counter()
    for name, parents in shapes.items():
        for node in parents:
            for ancestor in walk_ancestors(parents, node)[0]:
                sizes[name, ancestor] += 1
                id_sums[name, ancestor] += node
    totals_df = subtree_totals(make_nodes_df(spark, shapes), ["shape"], ["size", "ids"])
    assert collect_sorted_rows(totals_df) == sorted(
        (*key, sizes[key], id_sums[key]) for key in sizes
    )


def test_connected_components_are_labelled_with_min_node_id(spark):
    rng, path = Random(7), shuffled_range(100, 6)
    graphs = {
        "path": list(zip(path, path[1:], strict=False)),
        "star around the largest": [(99, leaf) for leaf in range(50)],
        "sparse": [(rng.randrange(150), rng.randrange(150)) for _ in range(90)],
        "alone": [(3, 3), (3, 3)],
    }
    expected = []
    for name, edges in graphs.items():
        components = {node: {node} for edge in edges for node in edge}
        for src, dst in edges:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
        expected += [
            (name, node, min(component)) for node, component in components.items()
        ]
    rows = [(name, *edge) for name, edges in graphs.items() for edge in edges]
    edges_df = spark.createDataFrame(rows, "shape string, one long, other long")
    assert collect_sorted_rows(connected_components(edges_df, ["shape"])) == sorted(
        expected
    )
