import pickle

import numpy as np
import pytest

from riskframe.operators import encoding, tree_search
from riskframe.operators.training import Trial
from riskframe.plans import models, store
from pyspark.sql import functions as F

# Two numbers of four and three intervals, and a category of three levels with its place for unseen ones.
SLOTS = tree_search.Slots(
    column=np.array([0] * 4 + [1] * 3 + [2] * 4),
    low=np.array([0] * 4 + [4] * 3 + [7, 8, 9, 10]),
    inputs=np.array([0] * 4 + [1] * 3 + [2, 3, 4, 4]),
)


def _rows(n, seed=0):
    rng = np.random.default_rng(seed)
    return np.stack([rng.integers(0, 4, n), 4 + rng.integers(0, 3, n), 7 + rng.integers(0, 3, n)], 1), rng


def _goes_left(codes, slot):
    if slot < 7:
        first = 0 if slot < 4 else 4
        return (codes[:, SLOTS.column[slot]] >= first) & (codes[:, SLOTS.column[slot]] <= slot)
    return codes[:, 2] == slot


@pytest.mark.parametrize("seed", range(5))
def test_first_split_is_the_best_of_all(seed):
    codes, rng = _rows(60, seed)
    g, h = rng.normal(size=60), rng.random(60) + 0.1
    tree = tree_search.grow(codes, SLOTS, (g, h), 2.0, 1, 1.0, rng)
    gains = {}
    for slot in range(11):
        left = _goes_left(codes, slot)
        if h[left].sum() >= 2 and h[~left].sum() >= 2:
            gains[slot] = sum(g[s].sum() ** 2 / (h[s].sum() + 1) for s in (left, ~left)) - g.sum() ** 2 / (h.sum() + 1)
    best = max(gains, key=gains.get)
    assert tree["gain"][0] == pytest.approx(gains[best], rel=1e-5)
    left = _goes_left(codes, best)
    found = tree_search.predict(tree, np.zeros(1, np.int64), codes, SLOTS)
    for side in (left, ~left):
        assert found[side] == pytest.approx(-g[side].sum() / (h[side].sum() + 1), rel=1e-5)


def test_leaves_hold_the_mean_of_their_rows_and_enough_of_them():
    codes, rng = _rows(400)
    y = rng.random(400)
    one = np.ones(400)
    tree = tree_search.grow(codes, SLOTS, (-y, one), 5, 20, 1e-9, rng)
    found = tree_search.predict(tree, np.zeros(1, np.int64), codes, SLOTS)
    values, place, sizes = np.unique(found, return_inverse=True, return_counts=True)
    assert len(values) > 10 and sizes.min() >= 5
    assert values == pytest.approx(np.bincount(place, y) / sizes, rel=1e-5)


def test_budget_bounds_the_leaves():
    codes, rng = _rows(400)
    tree = tree_search.grow(codes, SLOTS, (rng.normal(size=400), np.ones(400)), 1, -1, 1.0, rng, leaves=7)
    assert (tree["child"] == 0).sum() == 7


@pytest.mark.parametrize("family, params", [
    ("forest", {"n_estimators": 60, "max_depth": 6, "min_samples_leaf": 2, "max_features": 0.5}),
    ("boosted", {"n_estimators": 60, "max_depth": 3, "learning_rate": 0.2, "subsample": 0.8, "colsample": 1.0, "min_child_weight": 1}),
    ("leaf_budget", {"n_estimators": 60, "num_leaves": 15, "learning_rate": 0.2, "subsample": 0.8, "colsample": 1.0}),
])
def test_models_learn_what_no_single_split_shows(family, params):
    codes, _ = _rows(1000)
    seen, _ = _rows(300, 1)
    truth = [(x[:, 0] >= 2) ^ (x[:, 2] == 8) for x in (codes, seen)]
    nodes, roots = tree_search.fit(codes, truth[0], SLOTS, Trial(family, 0, params), 1.0, 7)
    score = tree_search.predict(nodes, roots, seen, SLOTS)
    assert score[truth[1]].min() > score[~truth[1]].max()
    weights = tree_search.importances(nodes, SLOTS)
    assert weights.sum() == pytest.approx(1) and set(np.argsort(-weights)[:2]) == {0, 3}


def test_no_rows_or_one_class_give_a_constant_score():
    codes, _ = _rows(30)
    for family, params in (("forest", {"n_estimators": 3, "max_depth": 3, "min_samples_leaf": 1, "max_features": "sqrt"}),
                           ("boosted", {"n_estimators": 3, "max_depth": 3, "learning_rate": 0.1, "subsample": 1.0, "colsample": 1.0})):
        for n in (0, 30):
            nodes, roots = tree_search.fit(codes[:n], np.zeros(n, bool), SLOTS, Trial(family, 0, params), 1.0, 7)
            found = tree_search.predict(nodes, roots, codes, SLOTS)
            assert np.isfinite(found).all()
            if family == "forest" or not n:
                assert len(set(found)) == 1


def test_slots_agree_with_the_encoded_inputs(spark, data_dir):
    rows = models.stored_rows(spark, data_dir)
    encoder = encoding.FeatureEncoder.fit(rows.where("split = 'train'"))
    bins = tree_search.Binning(encoder, rows.where("split = 'train'"))
    slots = bins.slots()
    assert slots.inputs.max() + 1 == len(encoder.input_names)
    n = len(bins.edges)
    for row in rows.select(bins.codes().alias("codes"), F.array(*encoder.encoded_columns()).alias("x")).collect():
        codes = np.array(row["codes"])
        assert (slots.column[codes] == np.arange(len(codes))).all()
        for i, edges in enumerate(bins.edges):
            assert codes[i] - slots.low[codes[i]] == np.searchsorted(edges, row["x"][i])
        on = {i for i, v in enumerate(row["x"]) if i >= n and v}
        assert on <= set(slots.inputs[codes[n:]])


def test_search_over_trees(spark, data_root, monkeypatch):
    small = {"forest": {"n_estimators": 10, "max_depth": 4, "min_samples_leaf": 2, "max_features": "sqrt"},
             "boosted": {"n_estimators": 10, "max_depth": 2, "learning_rate": 0.2, "subsample": 0.9, "colsample": 0.9, "min_child_weight": 1}}
    monkeypatch.setattr(models.training, "draw_params", lambda family, rng: small[family] | {"draw": rng.random()})
    folder = f"{data_root}/sf0.001"
    _, path = store.versioned(spark, "test-search", "trees")
    found, _ = models.run_search(spark, folder, path, n_trials=2, families=tuple(small))
    rows = found.collect()
    assert sorted((r["family"], r["trial"]) for r in rows) == [(f, t) for f in sorted(small) for t in (0, 1)]
    for r in rows:
        assert len(r["fold_scores"]) == 5 and 0 < r["test_average_precision"] <= 1
        known = [s for s in r["fold_scores"] if s is not None]
        assert r["cv_average_precision"] == pytest.approx(sum(known) / len(known))
    for family in small:
        best, = (r for r in rows if r["family"] == family and r["best"])
        assert best["cv_average_precision"] == max(r["cv_average_precision"] for r in rows if r["family"] == family)
    again, _ = models.run_search(spark, folder, path, n_trials=2, families=tuple(small))
    assert sorted(again.collect()) == sorted(rows)


def test_only_the_smaller_child_of_a_split_is_summed(monkeypatch):
    codes, rng = _rows(4000)
    summed, left_sums = [], tree_search._left_sums

    def noted(*args):
        summed.append((len(args[4]), args[6]))
        return left_sums(*args)

    monkeypatch.setattr(tree_search, "_left_sums", noted)
    g = rng.normal(size=4000) + (codes[:, 0] == 3) + 2 * (codes[:, 2] == 8)
    tree = tree_search.grow(codes, SLOTS, (g, np.ones(4000)), 1, 4, 1.0, rng)
    assert len(tree) > 15 and summed[0] == (4000, 1)
    assert all(rows <= 2000 for rows, _ in summed[1:])


def test_joined_columns_give_the_sums_of_single_ones():
    codes, rng = _rows(500)
    x, at = rng.integers(0, 9, 500).astype(float), rng.integers(0, 3, 500)
    found = tree_search._left_sums(tree_search.joint_codes(codes, SLOTS), codes, SLOTS, [x], np.arange(500), at, 3)[0]
    for node in range(3):
        for slot in range(11):
            assert found[node, slot] == x[(at == node) & _goes_left(codes, slot)].sum()


def test_shared_rows_need_no_package_on_the_executors(spark, monkeypatch):
    sent, share = [], spark.sparkContext.broadcast
    monkeypatch.setattr(spark.sparkContext, "broadcast", lambda value: sent.append(pickle.dumps(value)) or share(value))
    train = spark.createDataFrame([("a", 0, True, [0, 4, 8]), ("b", 1, False, [1, 5, 9])], "nct_id string, rank long, label boolean, codes array<short>")
    params = {"n_estimators": 2, "max_depth": 2, "min_samples_leaf": 1, "max_features": "sqrt"}
    assert tree_search.fit_models(train, SLOTS, [(Trial("forest", 0, params), 2)], 2, 1.0).count() == 1
    assert sent and not any(b"riskframe" in value for value in sent)
