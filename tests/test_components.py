"""Connected components and identity stitching against a union-find."""

from __future__ import annotations

import random

from tidemark.operators.components import connected_components
from tidemark.plans.audience import identity_components
from tidemark.sinks.scratch import Scratch


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, v in edges:
        a, b = find(u), find(v)
        parent[max(a, b)] = min(a, b)
    return {x: find(x) for x in parent}


def labels(spark, edges):
    with Scratch(spark, "test") as scratch:
        df = connected_components(spark.createDataFrame(edges, "u long, v long"), scratch)
        return {row.node: row.label for row in df.collect()}


def test_long_chain_star_and_random_graph(spark):
    rng = random.Random(5)
    order = list(range(5000))
    rng.shuffle(order)
    chain = list(zip(order, order[1:]))
    star = [(10_000, 10_001 + i) for i in range(500)]
    loose = [(20_000 + rng.randrange(400), 20_000 + rng.randrange(400)) for _ in range(220)]
    edges = chain + star + loose + [(30_000, 30_000)]
    assert labels(spark, edges) == union_find(edges)


def test_null_ends_and_no_edges(spark):
    assert labels(spark, [(1, None), (None, 2), (4, 3), (4, 3)]) == {3: 3, 4: 3}
    assert labels(spark, []) == {}


def test_people_linked_through_a_chain_of_logins(spark):
    # Visitor i shares login i with visitor i + 1; one visitor never signs in.
    rows = [(f"v{i:03d}", f"c{i}") for i in range(150)]
    rows += [(f"v{i + 1:03d}", f"c{i}") for i in range(149)]
    rows += [("w", None), (None, "c1"), ("v000", None)]
    people = {
        r.user_pseudo_id: (r.person_id, r.user_ids, r.visitors)
        for r in identity_components(
            spark.createDataFrame(rows, "user_pseudo_id string, user_id string")
        ).collect()
    }
    assert people.pop("w") == ("w", 0, 1)
    assert set(people.values()) == {("v000", 150, 150)}
    assert len(people) == 150
