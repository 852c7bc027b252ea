"""Training-table jobs checked against plain Python over the collected rows."""

import datetime as dt
import json

from pyspark.sql import functions as F

from riskframe.functions import jsonfeat
from riskframe.operators import splits
from riskframe.plans import monitoring, warehouse
from riskframe.sources import training_store
from riskframe.sources.tables import Warehouse


def _loads(text):
    try:
        v = json.loads(text) if text is not None else None
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def test_upsert_keeps_created_at_and_never_deletes(spark, data_dir):
    run_time = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
    merged = {r["nct_id"]: r for r in warehouse.training_table_upsert(spark, data_dir, run_time=run_time, write=False).collect()}
    stored = {r["nct_id"]: r for r in Warehouse(spark, data_dir).training_rows.collect()}
    built = {r["nct_id"]: r for r in warehouse.prepare_training_build(spark, data_dir).built.collect()}
    assert set(merged) == set(stored) | set(built)
    for key, row in merged.items():
        if key in built:
            b = built[key]
            assert row["label"] == b["label"] and row["split"] == b["split"]
            feats = json.loads(row["features"])
            expected = {k: b[k] for k in b.asDict() if k not in ("nct_id", "label", "split")}
            assert feats == expected
            if key in stored:
                assert row["created_at"] == stored[key]["created_at"]
            else:
                assert row["created_at"] == run_time.replace(tzinfo=None)
        else:
            s = stored[key]
            assert (row["features"], row["label"], row["split"], row["created_at"]) == (
                s["features"], s["label"], s["split"], s["created_at"],
            )


def test_diff_matches_python_comparison(spark, data_dir):
    got = {r["nct_id"]: r for r in warehouse.training_table_diff(spark, data_dir).collect()}
    new = {r["nct_id"]: r for r in training_store.pack(warehouse.prepare_training_build(spark, data_dir).built).collect()}
    stored = {r["nct_id"]: r for r in Warehouse(spark, data_dir).training_rows.collect()}
    assert set(got) == set(new) | set(stored)
    for key, r in got.items():
        if key not in stored:
            assert r["status"] == "new" and r["features_changed"] is None
        elif key not in new:
            assert r["status"] == "stored_only" and r["label_changed"] is None
        else:
            fc = _loads(new[key]["features"]) != _loads(stored[key]["features"]) or (
                _loads(stored[key]["features"]) is None and stored[key]["features"] is not None
            )
            lc = new[key]["label"] != stored[key]["label"]
            sc = new[key]["split"] != stored[key]["split"]
            assert (r["features_changed"], r["label_changed"], r["split_changed"]) == (fc, lc, sc), key
            assert r["status"] == ("changed" if fc or lc or sc else "unchanged")


def test_fingerprint_laws(spark):
    # Made-up feature objects: equal up to key order, spacing and number spelling, or not.
    rows = [
        ("a", '{"x": 1.0, "y": "s", "z": null}'),
        ("b", '{"z": null, "y": "s", "x": 1}'),
        ("c", '{ "x" : 1e0 , "y":"s","z":null }'),
        ("d", '{"x": 1.0, "y": "s"}'),
        ("e", '{"x": 2.0, "y": "s", "z": null}'),
        ("f", None),
        ("g", '{"x": 1.0, "y": "s", "z": null'),
    ]
    df = spark.createDataFrame(rows, "nct_id string, features string")
    h = {r["nct_id"]: r["h"] for r in df.select("nct_id", jsonfeat.fingerprint(F.col("features")).alias("h")).collect()}
    assert h["a"] == h["b"] == h["c"]
    assert len({h["a"], h["d"], h["e"]}) == 3
    assert h["f"] is None and h["g"] is None
    assert all(len(v) == 64 for v in h.values() if v)


def test_features_fingerprint_counts(spark, data_dir):
    rows = monitoring.features_fingerprint(spark, data_dir).collect()
    by_hash = {}
    for r in rows:
        if r["features_hash"] is not None:
            by_hash.setdefault(r["features_hash"], []).append(r)
    for same in by_hash.values():
        assert all(r["n_same"] == len(same) for r in same)


def test_random_split_exact_and_stable(spark, data_dir):
    built = warehouse.prepare_training_build(spark, data_dir).built.select("nct_id")
    a = {r["nct_id"]: r["split"] for r in splits.random_split(built, seed=42).collect()}
    b = {r["nct_id"]: r["split"] for r in splits.random_split(built.repartition(3), seed=42).collect()}
    c = {r["nct_id"]: r["split"] for r in splits.random_split(built, seed=7).collect()}
    n = len(a)
    counts = {s: sum(1 for v in a.values() if v == s) for s in ("train", "calib", "test")}
    assert counts["train"] == (6 * n) // 10 and counts["calib"] == (2 * n) // 10
    assert a == b
    if n >= 10:
        assert a != c


def test_ablation_sets_laws(spark, data_dir):
    eng = warehouse.prepare_training_build(spark, data_dir).engineered.select("nct_id", "start_date")
    dates = {r["nct_id"]: r["start_date"] for r in eng.collect()}
    out = splits.ablation_sets(eng).collect()
    sets = {}
    for r in out:
        sets.setdefault(r["set"], set()).add(r["nct_id"])
    lo, hi = dt.date(2020, 1, 1), dt.date(2022, 1, 1)
    assert sets.get("test", set()) == {k for k, d in dates.items() if lo <= d < hi}
    assert sets.get("honest", set()) == {k for k, d in dates.items() if d < lo}
    leaky = sets.get("leaky", set())
    assert len(leaky) == len(sets.get("honest", set()))
    assert all(not (lo <= dates[k] < hi) for k in leaky)
    again = {r["nct_id"] for r in splits.ablation_sets(eng.repartition(5)).collect() if r["set"] == "leaky"}
    assert again == leaky


def test_expanding_folds_match_python(spark, data_dir):
    got = monitoring.expanding_folds(spark, data_dir).collect()
    flat = training_store.flatten(Warehouse(spark, data_dir).training_rows, ("train",)).collect()
    key = lambda r: (r["start_year"] is not None, r["start_year"] or 0, r["start_quarter"] is not None, r["start_quarter"] or 0, r["nct_id"])
    order = [r["nct_id"] for r in sorted(flat, key=key)]
    n, m = len(order), len(order) // 6
    expected = set()
    if m:
        for i in range(5):
            lo = n - (5 - i) * m
            for rank, k in enumerate(order):
                if rank < lo:
                    expected.add((i, k, "train", rank))
                elif rank < lo + m:
                    expected.add((i, k, "validate", rank))
    assert {(r["fold"], r["nct_id"], r["role"], r["rank"]) for r in got} == expected


def test_approximate_quantiles_within_tolerance(spark, data_dir):
    rows = monitoring.prediction_latency_quantiles(spark, data_dir).collect()
    log = Warehouse(spark, data_dir).prediction_log.where("created_at is not null and latency_ms is not null")
    per_day = {}
    for r in log.select(F.to_date("created_at").alias("d"), "latency_ms").collect():
        per_day.setdefault(r["d"], []).append(r["latency_ms"])
    for r in rows:
        vals = sorted(per_day[r["day"]])
        n = len(vals)
        assert r["n"] == n and r["max_ms"] == vals[-1]
        assert r["p50_ms"] <= r["p95_ms"] <= r["p99_ms"] <= r["max_ms"]
        for q, name in ((0.5, "p50_ms"), (0.95, "p95_ms"), (0.99, "p99_ms")):
            ranks = [i + 1 for i, v in enumerate(vals) if v == r[name]]
            target = -(-q * n // 1)
            assert any(abs(k - target) <= max(1, 0.01 * n) for k in ranks)


def test_distinct_inputs_within_five_percent(spark, data_dir):
    rows = monitoring.approx_distinct_inputs_daily(spark, data_dir).collect()
    log = Warehouse(spark, data_dir).prediction_log.where("created_at is not null")
    exact = {r["d"]: r["k"] for r in log.groupBy(F.to_date("created_at").alias("d")).agg(F.count_distinct("features_hash").alias("k")).collect()}
    for r in rows:
        assert abs(r["distinct_inputs"] - exact[r["day"]]) <= 0.05 * exact[r["day"]] + 1e-9


def test_encoded_features_laws(spark, data_dir):
    from riskframe.plans import models

    rows = models.encoded_features(spark, data_dir).collect()
    names = {}
    for r in rows:
        assert r["value"] != 0
        names.setdefault(r["nct_id"], set()).add(r["encoded_name"])
    for feats in names.values():
        for parent in ("phase", "allocation", "masking", "has_dmc_str", "sponsor_class", "condition_bucket"):
            assert sum(1 for f in feats if f.startswith(parent + "=")) <= 1
