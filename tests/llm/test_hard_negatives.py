"""Hard negatives against brute force with exact integers, on vectors made up for these tests."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cairn.llm.hard_negatives import choose_primes, exact_scores, mine_hard_negatives, residues

SCHEMA = "vec_id long, embedding array<double>, label int, score string"


@pytest.fixture(autouse=True)
def shared_folder(spark, tmp_path):
    before = spark.conf.get("spark.checkpoint.dir", None)
    if before is None:
        spark.conf.set("spark.checkpoint.dir", str(tmp_path))
    yield
    if before is None:
        spark.conf.unset("spark.checkpoint.dir")


def brute_force(rows: list[tuple], is_anchor) -> set[tuple]:
    usable = [(i, [math.floor(256 * x) for x in v], label) for i, v, label, _ in rows if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for anchor, vector, label in usable:
        if not is_anchor(anchor):
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, other) for i, v, other in usable)
        for minus, positive, _ in [s for s in scored if s[2] == label and s[1] != anchor][:5]:
            inside = [(i, -m) for m, i, other in scored if other != label and -30 * minus <= -100 * m <= -90 * minus][:10]
            out |= {(anchor, positive, rank, i, -minus, s) for rank, (i, s) in enumerate(inside, 1)}
    return out


def test_scores_are_exact():
    rng = np.random.default_rng(1)
    for width, size in ((3, 10), (64, 2**8), (64, 2**26), (700, 2**24)):
        a, b = (rng.integers(-size, size, (20, width)) for _ in range(2))
        bound = float(max((a.astype(float) ** 2).sum(1).max(), (b.astype(float) ** 2).sum(1).max()))
        primes = choose_primes(width, bound)
        got = exact_scores(residues(a.astype(float), primes), residues(b.astype(float), primes), primes)
        assert (got == a @ b.T).all()


def test_negatives_of_every_anchor(spark):
    rng = random.Random(3)
    middles = [[rng.gauss(0, 0.2) for _ in range(8)] for _ in range(6)]
    rows = []
    for i in range(900):
        middle = middles[i % 6]
        rows.append((i, [x + rng.gauss(0, 0.05) for x in middle], (i + i % 5 // 4) % 3, "clash"))
    same = rows[10][1]
    rows += [(1000 + i, same, i % 2, None) for i in range(300)]
    odd = [None, [None] * 8, [math.nan] * 8, [math.inf] * 8, [], [0.5]]
    rows += [(2000 + 10 * i, v, 1, None) for i, v in enumerate(odd)] + [(3000, same, None, None), (None, same, 1, None)]
    got = [tuple(r) for r in mine_hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(5), F.col("vec_id") % 10 == 0).collect()]
    want = brute_force(rows, lambda i: i % 10 == 0)
    assert len(got) == len(want) > 1000 and set(got) == want


def test_without_anchors_or_rows(spark):
    rows = spark.createDataFrame([(1, [1.0], 1, ""), (2, [1.0], 2, "")], SCHEMA)
    assert mine_hard_negatives(rows, F.col("vec_id") == 9).count() == 0
    assert mine_hard_negatives(rows.limit(0), F.col("vec_id") == 1).count() == 0
    with pytest.raises(ValueError):
        mine_hard_negatives(spark.createDataFrame([(1, [1e9], 1, "")], SCHEMA), F.col("vec_id") == 1)
