from __future__ import annotations

import random
from itertools import pairwise

from tests.support import collect_rows
from tillhouse.operators.components import connected_components


def test_components_match_brute_force(cluster_like):
    rng = random.Random(0)
    chain_edges = pairwise(rng.sample(range(300), 300))
    star_edges = [(1_999, leaf) for leaf in range(1_000, 1_200)]
    random_edges = [
        (rng.randrange(2_000, 2_300), rng.randrange(2_000, 2_300)) for _ in range(200)
    ]
    edges = [*chain_edges, *star_edges, *star_edges, *random_edges, (5_000, 5_000)]

    component_by_node = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(component))
        for node, component in component_by_node.items()
        if node != min(component)
    )

    assert (
        sorted(
            collect_rows(
                connected_components(
                    cluster_like.createDataFrame(edges, "a int, b int")
                )
            )
        )
        == expected
    )
