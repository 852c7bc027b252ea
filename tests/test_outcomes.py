import numpy as np
import pytest

from riskframe.plans import outcomes as O
from riskframe.plans import outcomes_sql as S
from tests.helpers import assert_same, duck

CASES = [
    ("pr_curve", O.pr_curve, S.PR_CURVE_SQL),
    ("logged_outcome_metrics", O.logged_outcome_metrics, S.LOGGED_OUTCOME_METRICS_SQL),
    ("reliability_table", O.reliability_table, S.RELIABILITY_TABLE_SQL),
    ("calibration_error", O.calibration_error, S.CALIBRATION_ERROR_SQL),
    ("threshold_sweep", O.threshold_sweep, S.THRESHOLD_SWEEP_SQL),
    ("threshold_choice", O.threshold_choice, S.THRESHOLD_CHOICE_SQL),
    ("decision_table", O.decision_table, S.DECISION_TABLE_SQL),
    ("threshold_stability", O.threshold_stability, S.THRESHOLD_STABILITY_SQL),
    ("conformal_quantile", O.conformal_quantile, S.CONFORMAL_QUANTILE_SQL),
    ("conformal_coverage", O.conformal_coverage, S.CONFORMAL_COVERAGE_SQL),
    ("worst_false_negatives", O.worst_false_negatives, S.WORST_FALSE_NEGATIVES_SQL),
    ("confident_examples", O.confident_examples, S.CONFIDENT_EXAMPLES_SQL),
    ("error_themes", O.error_themes, S.ERROR_THEMES_SQL),
    ("calibration_by_month", O.calibration_by_month, S.CALIBRATION_BY_MONTH_SQL),
    ("prediction_drift_context", O.prediction_drift_context, S.PREDICTION_DRIFT_CONTEXT_SQL),
    ("outcomes_by_drift_verdict", O.outcomes_by_drift_verdict, S.OUTCOMES_BY_DRIFT_VERDICT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_dir, name, job, sql):
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def _newton_logistic(x, y, iters=100):
    a, b = 0.0, 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-(a * x + b)))
        g = np.array([np.sum((y - p) * x), np.sum(y - p)])
        w = p * (1 - p)
        h = np.array([[np.sum(w * x * x), np.sum(w * x)], [np.sum(w * x), np.sum(w)]])
        step = np.linalg.solve(h, g)
        a, b = a + step[0], b + step[1]
    return a, b


def test_platt_matches_newton_solution(spark, data_root):
    d = f"{data_root}/sf0.01"
    got = O.platt_calibration(spark, d).collect()[0]
    calib = O.scored_pairs(spark, d).where("period = 'calib'").toPandas()
    a, b = _newton_logistic(calib["score"].to_numpy(), calib["label"].astype(float).to_numpy())
    assert got["a"] == pytest.approx(a, rel=1e-4, abs=1e-5)
    assert got["b"] == pytest.approx(b, rel=1e-4, abs=1e-5)
    assert 0.0 <= got["ece_test"] <= 1.0


def test_calibrator_selection_picks_lowest_calib_error(spark, data_root):
    rows = {r["method"]: r for r in O.calibrator_selection(spark, f"{data_root}/sf0.01").collect()}
    assert set(rows) == {"none", "isotonic", "platt"}
    assert sum(r["chosen"] for r in rows.values()) == 1
    iso, platt = rows["isotonic"], rows["platt"]
    winner = "isotonic" if iso["ece_calib"] <= platt["ece_calib"] else "platt"
    assert rows[winner]["chosen"]
    assert not rows["none"]["chosen"]


def test_bootstrap_is_reproducible_and_ordered(spark, data_root):
    d = f"{data_root}/sf0.01"
    a = O.threshold_bootstrap(spark, d, n_replicates=200, seed=7).collect()[0]
    b = O.threshold_bootstrap(spark, d, n_replicates=200, seed=7).collect()[0]
    assert a == b
    assert a["p025"] <= a["median"] <= a["p975"]
    full = O.threshold_choice(spark, d).where("rule = 'cost_optimal'").collect()[0]["threshold"]
    assert a["full_threshold"] == full


def test_bootstrap_agrees_with_explicit_resampling(spark, data_root):
    d = f"{data_root}/sf0.01"
    ours = O.threshold_bootstrap(spark, d).collect()[0]
    calib = O.scored_pairs(spark, d).where("period = 'calib'").toPandas()
    s, y = calib["score"].to_numpy(), calib["label"].to_numpy().astype(bool)
    grid = np.array([k / 100 for k in range(1, 100)])
    rng = np.random.default_rng(2024)
    optima = []
    for _ in range(1000):
        idx = rng.integers(0, len(s), len(s))
        ss, yy = s[idx], y[idx]
        flagged = ss[None, :] >= grid[:, None]
        fn = ((~flagged) & yy[None, :]).sum(axis=1)
        fp = (flagged & ~yy[None, :]).sum(axis=1)
        optima.append(grid[np.argmin(5 * fn + fp)])
    assert ours["median"] == pytest.approx(np.percentile(optima, 50), abs=0.02)
    assert ours["p025"] == pytest.approx(np.percentile(optima, 2.5), abs=0.02)
