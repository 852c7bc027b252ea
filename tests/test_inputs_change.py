"""Jobs follow their input: tables of several files, files that arrive later, replaced tables."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from riskframe.plans import models, warehouse


@pytest.fixture
def folder(spark, data_root, tmp_path):
    """A copy of the smallest tables, the streamed ones as folders of part files."""
    source, target = os.path.join(data_root, "sf0.001"), tmp_path / "data"
    target.mkdir()
    for name in ("trials", "trial_conditions", "conditions", "sponsors", "registry_studies", "training_rows"):
        shutil.copyfile(f"{source}/{name}.parquet", target / f"{name}.parquet")
    for name in ("score_requests", "prediction_log"):
        spark.read.parquet(f"{source}/{name}.parquet").repartition(3).write.parquet(str(target / f"{name}.parquet"))
    return str(target)


def test_saved_results_follow_a_replaced_table(spark, folder):
    before = warehouse.build_training_table(spark, folder).count()
    path = f"{folder}/trials.parquet"
    half = spark.read.parquet(path).where(F.pmod(F.xxhash64("nct_id"), F.lit(2)) == 0).toPandas()
    half.to_parquet(path, coerce_timestamps="us")
    after = warehouse.build_training_table(spark, folder).count()
    assert 0 < after < before
    assert warehouse.label_rate_by_period(spark, folder).agg(F.sum("n")).first()[0] == after


def test_second_upsert_keeps_creation_times(spark, folder):
    import datetime as dt

    first = warehouse.training_table_upsert(spark, folder, run_time=dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc))
    times = {r.nct_id: r.created_at for r in first.collect()}
    second = warehouse.training_table_upsert(spark, folder, run_time=dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc))
    assert {r.nct_id: r.created_at for r in second.collect()} == times


def test_unlabelled_rows_are_explained_too(spark, data_root):
    path = os.path.join(data_root, "odd")
    got = models.linear_attribution(spark, path).select("nct_id").distinct().count()
    assert got == spark.read.parquet(f"{path}/training_rows.parquet").where("split = 'test'").select("nct_id").distinct().count()
