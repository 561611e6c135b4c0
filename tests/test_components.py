"""Connected components against a plain search of the graph."""

from __future__ import annotations

import random

import pytest

from starmart.operators.components import connected_components


def _components(links):
    component = {node: node for link in links for node in link}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(component[a], component[b])
            changed |= component[a] != least or component[b] != least
            component[a] = component[b] = least
    return component


rng = random.Random(3)


@pytest.mark.parametrize("links", [
    [],
    [(5, 5)],
    [(1, 2), (1, 3), (3, 1), (1, 2), (7, 4), (1, 1)],             # stars, with links repeated
    [(i, i + 1) for i in range(40)],                              # a chain
    [(100, i) for i in range(50)] + [(50, 200), (200, 201)],      # a node with many links
    [(rng.randrange(300), rng.randrange(300)) for _ in range(200)],
])
def test_components_equal_a_plain_search(spark, links):
    found = connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert len(found) == len({r.node for r in found})
    assert {r.node: r.component for r in found} == _components(links)
