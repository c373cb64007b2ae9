"""PageRank and graph reports against brute-force versions."""

import numpy as np
import pytest

from trawl.operators import graph
from trawl.session import materialize


def _pagerank_numpy(nodes, edges, d=0.85, iters=10):
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    edges = {(s, t) for s, t in edges if s != t and s in idx and t in idx}
    out = np.zeros(n)
    for s, _ in edges:
        out[idx[s]] += 1
    r = np.full(n, 1.0 / n)
    for _ in range(iters):
        contrib = np.zeros(n)
        for s, t in edges:
            contrib[idx[t]] += r[idx[s]] / out[idx[s]]
        dangling = r[out == 0].sum()
        r = (1 - d) / n + d * (contrib + dangling / n)
    return dict(zip(nodes, r))


def _run(spark, nodes, edges, **kw):
    ndf = spark.createDataFrame([(x,) for x in nodes], "id string")
    edf = spark.createDataFrame(edges or [], "src string, dst string")
    ranks, steps = graph.pagerank(ndf, edf, **kw)
    return {r.id: r.authority for r in ranks.collect()}, steps


def test_two_node_cycle(spark):
    got, _ = _run(spark, ["a", "b"], [("a", "b"), ("b", "a")])
    assert got == pytest.approx({"a": 0.5, "b": 0.5})


def test_no_edges_gives_uniform(spark):
    got, _ = _run(spark, ["a", "b", "c", "d"], [])
    assert got == pytest.approx({k: 0.25 for k in "abcd"})


def test_matches_brute_force_on_a_random_graph(spark):
    rng = np.random.default_rng(7)
    nodes = [f"n{i}" for i in range(40)]
    edges = [(nodes[a], nodes[b]) for a, b in rng.integers(0, 40, size=(120, 2))]
    edges += [("n1", "n1"), ("n2", "outside")]
    got, steps = _run(spark, nodes, edges)
    want = _pagerank_numpy(nodes, edges)
    assert steps == 10
    assert sum(got.values()) == pytest.approx(1.0)
    for k in nodes:
        assert got[k] == pytest.approx(want[k], rel=1e-9)


def test_until_converged_reaches_the_fixed_point(spark):
    nodes = [f"n{i}" for i in range(12)]
    edges = [(nodes[i], nodes[(i * 5 + 1) % 12]) for i in range(12)] + [("n0", "n3")]
    got, steps = _run(spark, nodes, edges, iterations=200, tol=1e-10)
    want = _pagerank_numpy(nodes, edges, iters=400)
    assert steps < 200
    for k in nodes:
        assert got[k] == pytest.approx(want[k], rel=1e-6)


def test_degrees_sum_to_edge_count(spark):
    edges = spark.createDataFrame([("a", "b"), ("a", "c"), ("b", "b"), ("c", "a")],
                                  "src string, dst string")
    deg = graph.link_degrees(edges).collect()
    assert sum(r.out_degree for r in deg) == 4 and sum(r.in_degree for r in deg) == 4
    assert {r.url: (r.out_degree, r.in_degree) for r in deg}["b"] == (1, 2)


def test_plans_do_not_grow_with_the_steps(spark, monkeypatch):
    sizes = []

    def noted(df):
        sizes.append(len(df._jdf.queryExecution().toString()))
        return materialize(df)

    monkeypatch.setattr(graph, "materialize", noted)
    _run(spark, ["a", "b", "c"], [("a", "b"), ("b", "c"), ("c", "a")], iterations=6)
    assert max(sizes) < 200_000, sizes
