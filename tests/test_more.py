"""Further jobs against DuckDB or plain Python: the training-table build, flattened features,
deciles, correlations and windowed stream drift."""

import json
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskframe.plans import monitoring, warehouse
from riskframe.plans import warehouse_sql as WS
from riskframe.sources.tables import Warehouse
from tests.helpers import assert_same, duck


def test_build_training_table_matches_reference_sql(spark, data_dir):
    built = warehouse.build_training_table(spark, data_dir, write=False)
    assert_same(built, duck(data_dir), WS.BUILD_TRAINING_TABLE_SQL)


def test_training_features_flat_matches_python(spark, data_dir):
    got = {r["nct_id"]: r for r in warehouse.training_features_flat(spark, data_dir).collect()}
    types = dict(
        phase=str, allocation=str, masking=str, has_dmc_str=str, sponsor_class=str, condition_bucket=str,
        num_primary_outcomes=float, num_sites=float, sponsor_prior_termination_rate=float, has_results=bool,
        eligibility_criteria_length=int, exclusion_keyword_count=int, sponsor_prior_trial_count=int,
        condition_rarity=int, start_year=int, start_quarter=int,
    )
    for row in Warehouse(spark, data_dir).training_rows.collect():
        if row["split"] not in ("train", "calib", "test"):
            assert row["nct_id"] not in got
            continue
        try:
            obj = json.loads(row["features"]) if row["features"] else None
        except ValueError:
            obj = None
        obj = obj if isinstance(obj, dict) else {}
        out = got[row["nct_id"]]
        for k, t in types.items():
            v = obj.get(k)
            if t is bool:
                want = v if isinstance(v, bool) else None
            elif t is str:
                want = v if isinstance(v, str) else None
            elif isinstance(v, bool) or not isinstance(v, (int, float)):
                want = None
            elif t is int:
                want = int(v) if float(v).is_integer() else None
            else:
                want = float(v)
            assert out[k] == want, (row["nct_id"], k, out[k], want)


def test_deciles_within_rank_tolerance(spark, data_dir):
    rows = monitoring.approx_feature_deciles(spark, data_dir).collect()
    flat = warehouse.training_features_flat(spark, data_dir).toPandas()
    for r in rows:
        vals = np.sort(flat.loc[flat["split"] == r["split"], r["feature"]].dropna().to_numpy(dtype=float))
        n = len(vals)
        assert r["n"] == n
        ranks = np.nonzero(vals == r["value"])[0] + 1
        assert len(ranks) and np.min(np.abs(ranks - r["k"] * n / 10)) <= max(1.0, 0.001 * n) + 1


def test_feature_correlation_matches_numpy(spark, data_dir):
    rows = warehouse.feature_correlation(spark, data_dir).collect()
    built = warehouse.prepare_training_build(spark, data_dir).built.where("split = 'train'").toPandas()
    assert len(rows) == 81
    for r in rows:
        a = built[r["feature_a"]].astype(float)
        b = built[r["feature_b"]].astype(float)
        ok = a.notna() & b.notna()
        if a[ok].std() == 0 or b[ok].std() == 0 or ok.sum() < 2:
            assert r["r"] is None
        else:
            assert r["r"] == pytest.approx(np.corrcoef(a[ok], b[ok])[0, 1], abs=1e-9)
