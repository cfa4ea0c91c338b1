"""Approximate and statistical queries, checked against exact or brute-force versions."""

from __future__ import annotations

import math

import numpy as np
import pytest
from cairn.jobs.inputs import TripTables
from cairn.operators.graph import weighted_pagerank
from cairn.operators.sampling import bernoulli_sample


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return TripTables(spark, sf001)


def test_bernoulli_rate_on_built_rows(spark):
    df = spark.range(200000).withColumnRenamed("id", "k")
    k = bernoulli_sample(df, ["k"], 0.1, seed=3).count()
    assert abs(k - 20000) <= 4 * math.sqrt(200000 * 0.1 * 0.9)


def _numpy_pagerank(edges, d=0.85):
    ids = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    ix = {n: i for i, n in enumerate(ids)}
    n = len(ids)
    w = np.zeros((n, n))
    for a, b, c in edges:
        w[ix[a], ix[b]] += c
    out = w.sum(1)
    r = np.full(n, 1 / n)
    for _ in range(2000):
        nz = out > 0
        c = (r[nz, None] * w[nz] / out[nz, None]).sum(0)
        r = (1 - d) / n + d * (c + r[~nz].sum() / n)
    return {k: r[ix[k]] for k in ids}


def test_pagerank_matches_power_iteration(spark):
    # A small built graph with a self-loop and a node without out-edges.
    edges = [(1, 2, 3), (2, 1, 1), (2, 3, 2), (3, 3, 1), (1, 4, 5), (3, 1, 2)]
    df = spark.createDataFrame(edges, "src int, dst int, weight long")
    got = {r.node: r.rank for r in weighted_pagerank(df).collect()}
    want = _numpy_pagerank(edges)
    assert set(got) == set(want)
    for k in want:
        assert abs(got[k] - want[k]) < 1e-9
    assert abs(sum(got.values()) - 1) < 1e-12


def test_pagerank_raises_when_it_has_not_settled(spark):
    edges = spark.createDataFrame([(1, 2, 3), (2, 1, 1), (2, 3, 2), (3, 1, 2)], "src int, dst int, weight long")
    with pytest.raises(RuntimeError, match="still change"):
        weighted_pagerank(edges, max_iter=2, check_every=2)
