import random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from chicane.llm.components import EDGE_SCHEMA, UnionFind, connected_components
from chicane.llm.scratch import temporary_tables
from tests.support import create_df


def brute_force_roots(edges):
    """Map each node in ``edges`` to the smallest node in its connected component."""
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), max_size=30))
def test_union_find_matches_brute_force(edges):
    union_find = UnionFind(20)
    union_find.link(*np.array(edges, np.int64).reshape(-1, 2).T)
    roots = {
        row["node"]: row["other"]
        for row in union_find.spanning_links(np.arange(20)).to_pylist()
    }
    assert roots == {
        n: root for n, root in brute_force_roots(edges).items() if n != root
    }


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    chain = rng.sample(range(-100, 100), 60)
    edges = [*zip(chain, chain[1:]), *((500, n) for n in range(400, 600))]
    edges += [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(120)
    ]

    with temporary_tables() as materialize:
        actual = connected_components(
            create_df(spark, EDGE_SCHEMA, edges), materialize
        ).collect()

    assert sorted(actual) == sorted(
        item for item in brute_force_roots(edges).items() if item[0] != item[1]
    )
