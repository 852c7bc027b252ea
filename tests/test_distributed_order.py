"""Medians, percentiles and time order computed without one task holding a whole column or year."""

import math
import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskframe.operators.features import FrozenMedians
from riskframe.operators.ranking import exact_percentiles
from riskframe.operators.splits import time_rank
from riskframe.plans import models, monitoring


def test_percentiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    groups = {"many": rng.normal(size=501).round(2), "ties": np.repeat([1.0, 4.0], 6), "one": np.array([7.0])}
    rows = [(k, float(v)) for k, values in groups.items() for v in values] + [("none", None), ("one", None)]
    shares = [0.0, 0.1, 0.5, 0.75, 1.0]
    got = {r.k: r for r in exact_percentiles(spark.createDataFrame(rows, "k string, v double"), "k", "v", shares).collect()}
    assert set(got) == set(groups)
    for k, values in groups.items():
        assert got[k].n == len(values)
        assert got[k].percentiles == pytest.approx(np.quantile(values, shares))


def test_medians_of_empty_and_infinite_columns(spark):
    rows = spark.createDataFrame([(None, 1.0, 2), (None, math.inf, 3), (None, 1.0, None)], "a double, b double, c int")
    fitted = FrozenMedians.fit(rows, ["a", "b", "c"])
    assert fitted.values == {"a": None, "b": 1.0, "c": 2.5}
    assert fitted.counts == {"a": 0, "b": 3, "c": 2}
    assert FrozenMedians.fit(rows.limit(0), ["a"]).values == {"a": None}


def test_time_rank_follows_sorting(spark):
    rows = [(y, q, f"NCT{i * 7919 % 100003:08d}") for i, (y, q) in enumerate(
        (y, q) for _ in range(9) for y in (None, 2001, 2002) for q in (None, 1, 4))]
    frame = spark.createDataFrame(rows, "start_year int, start_quarter int, nct_id string")
    got = [tuple(r)[:3] for r in time_rank(frame).orderBy("rank").collect()]
    assert got == sorted(rows, key=lambda r: (r[0] or 0, r[1] or 0, r[2]))


def test_logged_verdict_starts_a_retrain(spark, data_root, monkeypatch):
    folder = f"{data_root}/sf0.001"
    monkeypatch.setattr(models, "fit_bundle", lambda *args: None)  # the fit has tests of its own
    stored = spark.createDataFrame([(4, False, None)], "id int, drifted boolean, created_at timestamp")
    assert models.drift_gated_retrain(spark, folder, verdicts=stored).first().reason == "not_drifted"
    before = monitoring.all_verdicts(spark, folder).agg(F.max("id")).first()[0]
    monitoring.drift_job(spark, folder, run_id=uuid.uuid4().hex)
    verdicts = monitoring.all_verdicts(spark, folder)
    assert verdicts.agg(F.max("id")).first()[0] == before + 1
    row = models.drift_gated_retrain(spark, folder, verdicts=verdicts).first()
    assert row.latest_drift_id == before + 1
    assert row.triggered == verdicts.orderBy(F.desc("id")).first().drifted
    assert row.promoted is False
