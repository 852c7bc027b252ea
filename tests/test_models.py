"""Model jobs with a small boosted bundle: scoring laws, explanations and stream scoring."""

import json
import math

import pytest
from pyspark.sql import functions as F

from riskframe import config
from riskframe.functions import jsonfeat
from riskframe.plans import models, store

SMALL = {"n_estimators": 12, "max_depth": 3, "learning_rate": 0.1, "subsample": 0.8, "colsample": 0.8, "min_child_weight": 1}


@pytest.fixture(scope="module")
def small_bundle(spark, data_root):
    d = f"{data_root}/sf0.001"
    _, path = store.versioned(spark, "test-bundles", "small")
    bundle, metrics = models.fit_bundle(spark, d, path, params=SMALL)
    return d, bundle, metrics


def test_fit_metrics_laws(small_bundle):
    _, _, metrics = small_bundle
    rows = {r["split"]: r for r in metrics.collect()}
    assert set(rows) == {"train", "calib", "test"}
    for r in rows.values():
        for c in ("prevalence", "average_precision_raw", "roc_auc", "ece_raw"):
            assert r[c] is None or 0.0 <= r[c] <= 1.0


def test_score_table_record_laws(spark, small_bundle):
    d, bundle, _ = small_bundle
    rows = models.score_table(spark, d, bundle=bundle).collect()
    assert len(rows) == len({r["nct_id"] for r in rows})
    for r in rows:
        assert 0.001 <= r["proba"] <= 0.999
        assert r["threshold_decision"] == ("high_risk" if r["proba"] >= bundle.threshold else "low_risk")
        band = r["uncertainty_band"]
        assert 0.0 <= band["low"] <= band["high"] <= 1.0
        top = r["top_shap"]
        assert len(top) <= 5
        mags = [abs(t["shap_contribution"]) for t in top]
        assert mags == sorted(mags, reverse=True)
        assert r["plain_english_summary"].startswith("Estimated chance")
        assert r["coverage_guarantee"]["type"] == "marginal"


def test_tree_attribution_sums_to_log_odds(spark, small_bundle):
    d, bundle, _ = small_bundle
    attrs = models.tree_attribution(spark, d, bundle=bundle).groupBy("nct_id").agg(
        F.sum("contribution").alias("s"), F.first("base_value").alias("b")
    )
    raw = bundle.score(models._rows_for_scoring(spark, d, ("test",)), keep=["nct_id"]).select("nct_id", "raw")
    for r in attrs.join(raw, "nct_id").collect():
        raw_p = min(max(r["raw"], 1e-15), 1 - 1e-15)
        assert r["b"] + r["s"] == pytest.approx(math.log(raw_p / (1 - raw_p)), abs=1e-6)


def test_global_attribution_ranks(spark, small_bundle):
    d, bundle, _ = small_bundle
    rows = models.global_attribution(spark, d, bundle=bundle).orderBy("rank").collect()
    vals = [r["mean_abs"] for r in rows]
    assert vals == sorted(vals, reverse=True)
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))


def _hash(spark, text):
    return spark.createDataFrame([(text,)], "f string").select(jsonfeat.fingerprint(F.col("f"))).collect()[0][0]


def test_search_resumes_from_saved_fits(spark, data_root):
    import time

    d = f"{data_root}/sf0.001"
    _, task_dir = store.versioned(spark, "test-search", "logistic")
    t0 = time.time()
    first, _ = models.run_search(spark, d, task_dir, n_trials=2, families=("logistic",), parallelism=4)
    first_rows = sorted(first.drop("model_path").collect())
    t1 = time.time()
    again, _ = models.run_search(spark, d, task_dir, n_trials=2, families=("logistic",), parallelism=4)
    assert sorted(again.drop("model_path").collect()) == first_rows
    assert time.time() - t1 <= (t1 - t0) + 5
    assert sum(r["best"] for r in first_rows) == 1
    for r in first_rows:
        folds = [x for x in r["fold_scores"] if x is not None]
        assert r["cv_average_precision"] == pytest.approx(sum(folds) / len(folds))
        assert json.loads(r["params"])["C"] > 0


def test_fold_rates_take_one_pass(spark):
    labels = [i % 3 == 0 or i > 9 for i in range(13)]
    ranked = spark.createDataFrame(list(enumerate(labels)), "rank int, label boolean")
    bounds = models._fold_bounds(13)
    tracker, group = spark.sparkContext.statusTracker(), "fold-rates"
    spark.sparkContext.setJobGroup(group, group)
    found = models._fold_rates(ranked, bounds)
    jobs = tracker.getJobIdsForGroup(group)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert found == [sum(labels[lo:lo + m]) / m for lo, m in bounds]
    assert 0 < len(jobs) < len(bounds)
    assert models._fold_rates(ranked, models._fold_bounds(3)) == []
