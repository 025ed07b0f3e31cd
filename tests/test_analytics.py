"""Sketches, pair statistics and graph algorithms against exact or brute-force versions."""

from __future__ import annotations

import numpy as np
import pytest
from tracklake.jobs.reports import silver
from tracklake.operators import graph


def union_find(nodes, edges):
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
    return {n: find(n) for n in nodes}


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_components_equal_union_find_over_exact_edges(spark, request, tables):
    s = silver(spark, request.getfixturevalue(tables))
    credits = graph.credit_sets(s)
    nodes = [r.node for r in graph.artist_nodes(credits).collect()]
    edges = [(r.src, r.dst) for r in graph.co_credit_edges(credits).collect()]
    comp = union_find(nodes, edges)
    sizes = {}
    for n, c in comp.items():
        sizes[c] = sizes.get(c, 0) + 1
    got = {r.id_artist: (r.component, r.component_size) for r in graph.artist_components(s).collect()}
    assert got == {n: (c, sizes[c]) for n, c in comp.items()}


def test_components_converge_on_a_long_path(spark):
    # A made-up path graph of 64 nodes plus an isolated node.
    names = [f"a{i:03d}" for i in range(64)]
    nodes = spark.createDataFrame([(n,) for n in names + ["z"]], "node string")
    edges = spark.createDataFrame(list(zip(names[::-1][1:], names[::-1][:-1])), "src string, dst string")
    got = {r.node: r.label for r in graph.connected_components(nodes, edges).collect()}
    assert got == {**{n: "a000" for n in names}, "z": "z"}


def numpy_pagerank(nodes, edges, d=0.85, tol=1e-12):
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    adj = [[] for _ in range(n)]
    for a, b in edges:
        adj[idx[a]].append(idx[b])
        adj[idx[b]].append(idx[a])
    r = np.full(n, 1.0 / n)
    while True:
        new = np.full(n, (1 - d) / n)
        dangling = sum(r[i] for i in range(n) if not adj[i])
        new += d * dangling / n
        for i in range(n):
            for j in adj[i]:
                new[j] += d * r[i] / len(adj[i])
        if np.abs(new - r).max() <= tol:
            return {nodes[i]: new[i] for i in range(n)}
        r = new


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_pagerank_equals_power_iteration(spark, request, tables):
    s = silver(spark, request.getfixturevalue(tables))
    credits = graph.credit_sets(s)
    nodes = sorted(r.node for r in graph.artist_nodes(credits).collect())
    edges = [(r.src, r.dst) for r in graph.co_credit_edges(credits).collect()]
    want = numpy_pagerank(nodes, edges)
    got = {r.id_artist: r.rank for r in graph.artist_pagerank(s).collect()}
    assert got.keys() == want.keys()
    assert abs(sum(got.values()) - 1.0) < 1e-9
    assert max(abs(got[k] - want[k]) for k in want) < 1e-8


def test_pagerank_with_isolated_nodes_on_made_up_graph(spark):
    # A made-up star, a triangle and two isolated nodes.
    nodes = ["h", "s1", "s2", "s3", "t1", "t2", "t3", "i1", "i2"]
    edges = [("h", "s1"), ("h", "s2"), ("h", "s3"), ("t1", "t2"), ("t2", "t3"), ("t1", "t3")]
    want = numpy_pagerank(nodes, edges)
    got = {r.node: r.rank for r in graph.pagerank(
        spark.createDataFrame([(n,) for n in nodes], "node string"),
        spark.createDataFrame(edges, "src string, dst string")).collect()}
    assert max(abs(got[k] - want[k]) for k in want) < 1e-8
