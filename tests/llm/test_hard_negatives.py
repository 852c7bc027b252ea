"""Vectors and labels are made up for these tests."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskframe.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, row string, cell string"


def table(n=600, size=8, seed=2):
    """Clusters of vectors with some exact copies, and rows that take no part."""
    r = np.random.default_rng(seed)
    centres = r.normal(size=(12, size))
    points = centres[r.integers(0, 12, n)] + r.normal(size=(n, size)) * r.choice([0.02, 0.5], (n, 1))
    points[1::17] = points[::17][:len(points[1::17])]
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    rows = [(k, p.tolist(), int(r.integers(0, 3)), "x", "y") for k, p in enumerate(points)]
    odd = [None, [], [0.5], [math.nan] + [0.0] * (size - 1), [math.inf] * size, [None] * size]
    rows += [(1000 * (k + 1), v, 1, None, None) for k, v in enumerate(odd)]
    return rows + [(7000, rows[0][1], None, None, None), (None, rows[0][1], 1, None, None)]


def plain_mining(rows, size, every, k=5):
    rows = [(i, [math.floor(256 * x) for x in v], y) for i, v, y, *_ in rows
            if i is not None and v and len(v) == size and y is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for a, (i, v, y) in enumerate(rows):
        if i % every:
            continue
        scored = sorted((-sum(p * q for p, q in zip(v, w)), j, z) for b, (j, w, z) in enumerate(rows) if b != a)
        for ps, p, _ in [s for s in scored if s[2] == y][:k]:
            fits = [(-s, j) for s, j, z in scored if z != y and 80 * -ps <= 100 * -s <= 100 * -ps][:k]
            out += [(i, p, rank + 1, j, -ps, s) for rank, (s, j) in enumerate(fits)]
    return sorted(out)


@pytest.mark.parametrize("shard_rows, block", [(20_000, 10_000), (70, 9)])
def test_mining_equals_scoring_every_pair(spark, monkeypatch, shard_rows, block):
    monkeypatch.setattr(hard_negatives, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", block)
    rows = table()
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = hard_negatives.mine_hard_negatives(df, F.col("vec_id") % 20 == 0).collect()
    want = plain_mining(rows, 8, 20)
    assert sorted(map(tuple, got)) == want and len(want) > 100


def test_search_stops_early_and_stays_exact():
    r = np.random.default_rng(4)
    points = np.round(np.repeat(r.normal(size=(40, 6)) * 100, 25, 0) + r.normal(size=(1000, 6)))
    halves = [hard_negatives.fit_codebook(p) for p in (points[:, :3], points[:, 3:])]
    index = hard_negatives.MultiIndex(points, np.zeros(1000, int), halves)
    seen = []
    for q in range(0, 1000, 50):
        bounds = [b[0] for b in index.bounds(points[q:q + 1])]
        rows, scores = index.search(points[q], bounds, lambda x: seen.append(len(x)) or x == 0, np.array([[-np.inf, np.inf]]), 5)
        assert sorted(-scores) == sorted(-(points @ points[q]))[:5]
    assert sum(seen) < 20 * 1000 / 2


def test_shards_hold_all_cells_within_the_limit():
    plan, n = hard_negatives.shard_plan([(0, 5), (1, 5), (2, 25), (3, 4), (4, 7)], 10)
    assert plan == [(0, 0, 1), (1, 0, 1), (2, 1, 3), (3, 4, 1), (4, 5, 1)] and n == 6
    assert hard_negatives.shard_plan([], 10) == ([], 0)


def test_nothing_to_mine(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.mine_hard_negatives(empty, F.lit(True)).count() == 0
    one = spark.createDataFrame(table(1), SCHEMA)
    assert hard_negatives.mine_hard_negatives(one, F.lit(None).cast("boolean")).count() == 0
