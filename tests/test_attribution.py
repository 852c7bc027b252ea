import itertools
import math
import os
import tempfile

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors

from riskframe.operators import attribution


@pytest.fixture(scope="module")
def tiny_model(spark):
    rng = np.random.default_rng(1)
    x = rng.integers(0, 4, size=(120, 3)).astype(float)
    y = ((x[:, 0] + rng.normal(0, 1, 120)) > 1.5).astype(float)
    w = np.where(y > 0, 2.0, 1.0)
    df = spark.createDataFrame(
        [(f"r{i}", Vectors.dense(r), float(t), float(wi)) for i, (r, t, wi) in enumerate(zip(x, y, w))],
        ["id", "features", "label", "w"],
    )
    model = GBTClassifier(maxIter=4, maxDepth=2, weightCol="w", seed=3).fit(df)
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "model")
    model.write().save(path)
    return model, path, df


def _tree_value(nodes, tree_id, xrow):
    t = nodes[nodes.treeID == tree_id].set_index("id")
    node = 0
    while t.loc[node, "left"] >= 0:
        f, thr = int(t.loc[node, "feature"]), t.loc[node, "threshold"]
        node = int(t.loc[node, "left"] if xrow[f] <= thr else t.loc[node, "right"])
    return t.loc[node, "value"]


def _expected_given(nodes, tree_id, xrow, known):
    """E[tree | features in ``known`` fixed] under the cover distribution (path-dependent)."""
    t = nodes[nodes.treeID == tree_id].set_index("id")

    def rec(node):
        if t.loc[node, "left"] < 0:
            return t.loc[node, "value"]
        f, thr = int(t.loc[node, "feature"]), t.loc[node, "threshold"]
        left, right = int(t.loc[node, "left"]), int(t.loc[node, "right"])
        if f in known:
            return rec(left if xrow[f] <= thr else right)
        c = t.loc[node, "cover"]
        return (t.loc[left, "cover"] * rec(left) + t.loc[right, "cover"] * rec(right)) / c

    return rec(0)


def test_additive_and_equal_to_brute_force(spark, tiny_model):
    model, path, df = tiny_model
    nodes = attribution.read_tree_nodes(spark, path)
    leaves, base = attribution.leaf_table(nodes, model.treeWeights)
    rows = model.transform(df).select("id", vector_to_array("features").alias("x"), vector_to_array("rawPrediction")[1].alias("m"))
    got = attribution.tree_attributions(rows, "x", "id", ["a", "b", "c"], leaves, base).toPandas()
    local = rows.toPandas()
    for _, r in local.iterrows():
        phi = got[got.id == r["id"]].set_index("feature")["contribution"]
        assert base + phi.sum() == pytest.approx(2 * r["m"], abs=1e-6)
    # Brute-force Shapley values over all subsets for a few rows.
    p = 3
    for _, r in local.head(5).iterrows():
        phi = got[got.id == r["id"]].set_index("feature")["contribution"]
        for i, name in enumerate(["a", "b", "c"]):
            total = 0.0
            others = [j for j in range(p) if j != i]
            for k in range(p):
                for s in itertools.combinations(others, k):
                    wgt = math.factorial(k) * math.factorial(p - k - 1) / math.factorial(p)
                    gain = 0.0
                    for tid, tw in enumerate(model.treeWeights):
                        gain += 2 * tw * (
                            _expected_given(nodes, tid, r["x"], set(s) | {i}) - _expected_given(nodes, tid, r["x"], set(s))
                        )
                    total += wgt * gain
            assert phi[name] == pytest.approx(total, abs=1e-9)


def test_unused_feature_gets_zero(spark, tiny_model):
    model, path, df = tiny_model
    nodes = attribution.read_tree_nodes(spark, path)
    used = set(nodes.loc[nodes.left >= 0, "feature"].astype(int))
    leaves, base = attribution.leaf_table(nodes, model.treeWeights)
    x = np.array([[1.0, 2.0, 3.0], [0.0, 0.0, 0.0]])
    phi = attribution.explain_matrix(x, leaves)
    for f in range(3):
        if f not in used:
            assert np.all(phi[:, f] == 0)


def test_linear_attribution_sums_to_margin_gap(spark):
    df = spark.createDataFrame([("a", [1.0, 2.0]), ("b", [3.0, -1.0])], "id string, x array<double>")
    w, means = [0.5, -2.0], [2.0, 0.5]
    out = attribution.linear_attributions(df, "x", "id", ["u", "v"], w, means)
    got = {r["id"]: 0.0 for r in out.collect()}
    for r in out.collect():
        got[r["id"]] += r["contribution"]
    assert got["a"] == pytest.approx(0.5 * (1 - 2) - 2.0 * (2 - 0.5))
    assert got["b"] == pytest.approx(0.5 * (3 - 2) - 2.0 * (-1 - 0.5))


@pytest.mark.parametrize("cells", [4096, 12])
def test_tabulated_leaves_explain_like_single_ones(monkeypatch, cells):
    monkeypatch.setattr(attribution, "MAX_CELLS", cells)
    rng = np.random.default_rng(5)
    leaves = []
    for _ in range(80):
        features = np.sort(rng.choice(5, rng.integers(0, 5), replace=False))
        conds = [[(float(t), bool(rng.integers(2))) for t in rng.integers(0, 4, rng.integers(1, 3))] for _ in features]
        leaves.append({"value": rng.normal(), "features": features, "z": rng.random(len(features)), "conds": conds})
    x = rng.integers(-1, 6, (300, 6)) / 1.0  # many values are thresholds themselves
    tables = attribution.LeafTables(leaves)
    assert bool(tables.direct) == (cells == 12)
    assert 0 < len(tables.tables) < 80 - len(tables.direct)
    np.testing.assert_allclose(tables.explain(x), attribution.explain_matrix(x, leaves), atol=1e-12)
