"""Connected components and vertex numbering against union-find on graphs built here."""

from __future__ import annotations

import random

from profilelink.operators.graph import connected_components, graph_index


def union_find(edges, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = {}
    for n in nodes:
        comp.setdefault(find(n), []).append(n)
    return {n: min(members) for members in comp.values() for n in members}


def run(spark, edges, nodes):
    e = spark.createDataFrame(edges or [("x", "x")], "src string, dst string")
    v = spark.createDataFrame([(n,) for n in nodes], "id string")
    return {r.id: r.component for r in connected_components(e, v).collect()}


def test_chain_and_singletons(spark):
    edges = [("1", "2"), ("2", "3"), ("4", "5")]
    got = run(spark, edges, ["1", "2", "3", "4", "5", "6"])
    assert got == {"1": "1", "2": "1", "3": "1", "4": "4", "5": "4", "6": "6"}


def test_long_chain(spark):
    nodes = [f"n{i:04d}" for i in range(300)]
    order = nodes[:]
    random.Random(1).shuffle(order)
    edges = list(zip(order, order[1:]))
    got = run(spark, edges, nodes)
    assert set(got.values()) == {"n0000"}


def test_hub(spark):
    nodes = ["hub"] + [f"leaf{i:05d}" for i in range(10000)]
    edges = [("hub", n) for n in nodes[1:]]
    got = run(spark, edges, nodes)
    assert set(got.values()) == {"hub"} and len(got) == 10001


def test_random_graphs_equal_union_find(spark):
    rnd = random.Random(5)
    nodes = [f"v{i:03d}" for i in range(400)]
    edges = [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(300)]
    assert run(spark, edges, nodes) == union_find(edges, nodes)


def test_graph_index_is_dense_and_consistent(spark):
    links = spark.createDataFrame([("a", "b"), ("b", "c"), ("d", "e")], "entity1 string, entity2 string")
    vertices, edges = graph_index(links)
    ids = sorted(r.vid for r in vertices.collect())
    assert ids == list(range(5))
    seen = {}
    for r in edges.collect():
        for e, v in ((r.entity1, r.src), (r.entity2, r.dst)):
            assert seen.setdefault(e, v) == v
