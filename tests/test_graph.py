"""Graph traversals against a brute-force breadth-first search in Python."""

from __future__ import annotations

import random
from collections import defaultdict, deque

import pytest

from auditline.operators import graph
from auditline.sources.tables import read_table

EDGE_SCHEMA = "downstream_urn STRING, upstream_urn STRING"


def _bfs(adjacency, start):
    dist, queue = {}, deque([(start, 0)])
    seen_start = False
    while queue:
        node, d = queue.popleft()
        for nxt in adjacency.get(node, ()):
            if nxt == start and not seen_start:
                dist[start] = d + 1
                seen_start = True
            if nxt != start and nxt not in dist:
                dist[nxt] = d + 1
                queue.append((nxt, d + 1))
    return dist


def _closure(pairs):
    adjacency = defaultdict(set)
    for down, up in pairs:
        adjacency[down].add(up)
    nodes = {n for p in pairs for n in p}
    return {(n, a, d) for n in nodes for a, d in _bfs(adjacency, n).items()}


def _random_edges(seed, nodes=12, edges=25):
    rng = random.Random(seed)
    return sorted({(f"n{rng.randrange(nodes)}", f"n{rng.randrange(nodes)}") for _ in range(edges)})


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_upstream_closure_matches_brute_force(spark, seed):
    pairs = _random_edges(seed)
    got = {tuple(r) for r in graph.upstream_closure(spark.createDataFrame(pairs, EDGE_SCHEMA)).collect()}
    assert got == _closure(pairs)


@pytest.mark.parametrize("seed", [4, 5])
def test_cycles_match_brute_force(spark, seed):
    pairs = _random_edges(seed)
    want = {(n, d) for n, a, d in _closure(pairs) if n == a}
    got = {tuple(r) for r in graph.cycles(spark.createDataFrame(pairs, EDGE_SCHEMA)).collect()}
    assert got == want


@pytest.mark.parametrize("seed", [6, 7])
def test_downstream_impact_matches_brute_force(spark, seed):
    pairs = _random_edges(seed)
    reverse = defaultdict(set)
    for down, up in pairs:
        reverse[up].add(down)
    want = set(_bfs(reverse, "n0").items())
    roots = spark.createDataFrame([("n0",)], "urn STRING")
    got = {tuple(r) for r in graph.reachable_from(spark.createDataFrame(pairs, EDGE_SCHEMA), roots).collect()}
    assert got == want


def test_closure_of_stored_graph_matches_brute_force(spark, sf001):
    edges = read_table(spark, sf001, "edge_store")
    pairs = {tuple(r) for r in edges.collect()}
    got = {tuple(r) for r in graph.upstream_closure(edges).collect()}
    assert got == _closure(pairs)


def test_cycle_search_leaves_out_the_acyclic_part(spark):
    pairs = {("a", "b"), ("b", "c"), ("c", "a"), ("c", "d"), ("d", "e"), ("x", "a"), ("s", "s"), ("s", "e")}
    rows = graph.cycles(spark.createDataFrame(sorted(pairs), EDGE_SCHEMA)).collect()
    assert {tuple(r) for r in rows} == {("a", 3), ("b", 3), ("c", 3), ("s", 1)}


@pytest.mark.parametrize("traversal", [graph.upstream_closure, graph.cycles])
def test_no_step_collects_pairs_for_a_broadcast(spark, monkeypatch, traversal):
    plans, written = [], graph._written

    def recorded(df, path):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return written(df, path)

    monkeypatch.setattr(graph, "_written", recorded)
    ring = [(f"n{i}", f"n{(i + 1) % 30}") for i in range(30)] + [("n3", "n20"), ("n9", "n2")]
    got = {tuple(r) for r in traversal(spark.createDataFrame(ring, EDGE_SCHEMA)).collect()}
    closure = _closure(ring)
    assert got == (closure if traversal is graph.upstream_closure else {(n, d) for n, a, d in closure if n == a})
    steps = plans[1:]  # the first holds single edges
    assert steps and not any("BroadcastExchange" in plan for plan in steps)


def test_missing_names_end_paths(spark):
    pairs = [("a", "b"), ("b", None), (None, "c"), ("c", "d")]
    got = {tuple(r) for r in graph.upstream_closure(spark.createDataFrame(pairs, EDGE_SCHEMA)).collect()}
    assert got == {("a", "b", 1), ("a", None, 2), ("b", None, 1), (None, "c", 1), (None, "d", 2), ("c", "d", 1)}
