"""Connected components against a walk over the links."""

from __future__ import annotations

import random

from exposurekit.operators.graph import connected_components


def test_long_chains_and_random_links_reach_their_smallest_node(spark):
    rng = random.Random(1)
    chain = list(range(1500))
    rng.shuffle(chain)
    links = list(zip(chain, chain[1:]))
    links += [(2000 + rng.randrange(60), 2000 + rng.randrange(60)) for _ in range(30)] + [(5000, 5000), (None, 1)]
    around: dict[int, set[int]] = {}
    for a, b in links:
        if a is not None:
            around.setdefault(a, set()).add(b)
            around.setdefault(b, set()).add(a)
    want: dict[int, int] = {}
    for start in sorted(around):
        todo = [start]
        while todo:
            node = todo.pop()
            if node not in want:
                want[node] = start
                todo += around[node]
    edges = spark.createDataFrame(links, "a int, b int")
    assert {r.node: r.component for r in connected_components(edges, "a", "b").collect()} == want
