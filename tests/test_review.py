"""Feature objects and trials in these tests are made up or read from the given tables."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from riskframe import config
from riskframe.operators.encoding import prepared_rows
from riskframe.plans import cycle, models
from riskframe.sources import training_store
from riskframe.sources.tables import Warehouse

QUICK = {"n_estimators": 8, "max_depth": 3, "learning_rate": 0.3, "subsample": 0.7, "colsample": 0.7, "min_child_weight": 3}


@pytest.fixture(scope="module")
def bundle(spark, data_root, tmp_path_factory):
    return models.fit_bundle(spark, f"{data_root}/sf0.01", str(tmp_path_factory.mktemp("bundle") / "b"), QUICK)[0]


def test_cycle_reads_its_own_stages_and_a_second_run_inserts_nothing(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    run_id = f"test-{dt.datetime.now().timestamp()}"
    first = cycle.refresh_and_retrain(spark, data_dir, force=True, run_id=run_id, params=QUICK).first()
    merged = cycle.merged_table(spark, run_id)
    stored = {r[0] for r in Warehouse(spark, data_dir).training_rows.select("nct_id").collect()}
    assert first.n_merged == merged.count() == len(stored) + first.n_inserted and first.n_inserted > 0
    assert first.retrained and not first.promoted and first.candidate_average_precision is not None
    again = cycle.refresh_and_retrain(spark, data_dir, force=True, run_id=run_id, params=QUICK).first()
    assert again == first and cycle.retrain_log(spark).where(F.col("run_id") == run_id).count() == 1
    second = cycle.refresh_and_retrain(spark, data_dir, stored=merged).first()
    assert second.n_inserted == 0 and second.n_merged == first.n_merged
    assert second.retrained == second.drifted == first.drifted


def test_backtest_models_do_not_see_later_outcomes(spark, data_root, tmp_path):
    import shutil

    data_dir = f"{data_root}/sf0.01"
    before = {r.start_year: r for r in cycle.walk_forward_backtest(spark, data_dir).collect()}
    assert before[2020].average_precision == before[2020].frozen_average_precision
    for name in ("trial_conditions", "conditions", "sponsors", "registry_studies"):
        shutil.copy(f"{data_dir}/{name}.parquet", tmp_path)
    # Trials that ended from 2023 on get the opposite outcome.
    late = F.col("completion_date") >= "2023-01-01"
    status = F.when(late & (F.col("overall_status") == "COMPLETED"), "TERMINATED").when(
        late & (F.col("overall_status") == "TERMINATED"), "COMPLETED").otherwise(F.col("overall_status"))
    Warehouse(spark, data_dir).trials.withColumn("overall_status", status).coalesce(1).write.parquet(f"{tmp_path}/trials.parquet")
    after = {r.start_year: r for r in cycle.walk_forward_backtest(spark, str(tmp_path)).collect()}
    for year in (2020, 2021, 2022, 2023):
        assert (after[year].n_train, after[year].train_positive_rate) == (before[year].n_train, before[year].train_positive_rate)
    assert after[2025].train_positive_rate != before[2025].train_positive_rate


def test_encoded_levels_and_medians_ignore_labels(spark, data_root, tmp_path):
    stored = Warehouse(spark, f"{data_root}/sf0.001").training_rows
    new = json.dumps({"phase": "PHASE9", "num_sites": 7, "condition_bucket": "only here"})
    row = spark.createDataFrame([("X1", new, None, "train")], "nct_id string, features string, label boolean, split string")
    for name, rows in (("a", stored), ("b", stored.withColumn("label", F.lit(None).cast("boolean")))):
        rows.unionByName(row.withColumn("created_at", F.current_timestamp())).write.parquet(f"{tmp_path}/{name}/training_rows.parquet")
    a, b = ({tuple(r) for r in models.encoded_features(spark, f"{tmp_path}/{n}").collect()} for n in "ab")
    assert a == b and {("X1", "phase=PHASE9", 1.0), ("X1", "condition_bucket=only here", 1.0)} <= a
    assert prepared_rows(training_store.flatten(stored, None)).count() == stored.count()
