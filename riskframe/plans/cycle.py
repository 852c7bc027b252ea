"""The retraining cycle, run on fresh data, and its backtest over past years."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe import config
from riskframe.operators import drift, encoding, features, ranking, training
from riskframe.plans import models, monitoring, store, warehouse
from riskframe.session import materialize, work_path
from riskframe.sources import training_store
from riskframe.sources.tables import Warehouse

FIRST_YEAR = 2020


# ---- scheduled cycle ----------------------------------------------------------------------


def refresh_and_retrain(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date = config.DEFAULT_AS_OF,
    force: bool = False,
    stored: DataFrame | None = None,
    run_id: str | None = None,
    params: dict | None = None,
) -> DataFrame:
    """Rebuild and merge the training rows, check them for drift, fit a candidate when drifted or forced.

    Every stage writes below the folder of this run and the next one reads exactly that, so the
    verdict and the candidate always belong to the rows built here.  A run that stopped is
    resumed by its ``run_id``: finished stages are read, not repeated.  ``stored`` is the table to
    merge into, by default the warehouse's training rows; pass :func:`merged_table` of the last
    run to go on from there.  A candidate is never promoted.
    """
    run_id = run_id or store.new_version()
    folder = work_path(spark, "cycles", run_id)
    stored = Warehouse(spark, data_dir).training_rows if stored is None else stored

    def stage(name: str, build) -> DataFrame:
        path = f"{folder}/{name}"
        if not store.path_has_data(spark, path + "/_SUCCESS"):
            build().write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)

    built = stage("built", lambda: training_store.pack(warehouse.prepare_training_build(spark, data_dir, as_of, refresh=True).built))
    merged = stage("merged", lambda: training_store.merge(built, stored, warehouse.DEFAULT_RUN_TIME))
    changes = stage("changes", lambda: training_store.upsert_report(built, stored)).first()

    def compared() -> DataFrame:
        parts = (drift.long_features(merged.where(F.col("split") == s)) for s in ("train", "test"))
        return drift.feature_drift(drift.statistics(*parts))

    per_feature = stage("drift", compared)
    as_of_time = dt.datetime.combine(as_of, dt.time(), dt.timezone.utc)
    monitoring.append_drift_verdict(spark, data_dir, per_feature, run_id, None, as_of_time)
    found = drift.verdict(per_feature).first()
    n_compared, n_drifted, share, drifted = (
        (found["n_features_compared"], found["n_features_drifted"], found["drift_share"], found["drifted"])
        if found else (0, 0, 0.0, False))

    precision = None
    if drifted or force:
        # A fit that was interrupted left no marker; the next one gets a folder of its own.
        base = f"{folder}/candidate"
        path = store.latest_version(spark, base)
        if not path:
            path = f"{base}/{store.new_version()}"
            models.fit_bundle(spark, data_dir, path, params, table=merged)
        metrics = spark.read.parquet(path + "/metrics").where(F.col("split") == "test").first()
        precision = metrics["average_precision_calibrated"] if metrics else None
        entry = [(run_id, path, "forced" if force else "drifted", precision, False)]
        stage("retrain", lambda: spark.createDataFrame(
            entry, "run_id string, bundle string, reason string, average_precision double, promoted boolean"))
    row = (changes["rows_inserted"], changes["rows_updated"], merged.count(), n_compared, n_drifted, share, drifted,
           drifted or force, precision, False)
    return spark.createDataFrame(
        [row], "n_inserted bigint, n_updated bigint, n_merged bigint, n_features_compared int, n_features_drifted int, "
               "drift_share double, drifted boolean, retrained boolean, candidate_average_precision double, promoted boolean")


def merged_table(spark: SparkSession, run_id: str) -> DataFrame:
    """The training table as the run ``run_id`` left it."""
    return spark.read.parquet(work_path(spark, "cycles", run_id) + "/merged")


def retrain_log(spark: SparkSession) -> DataFrame:
    """One row per candidate that a cycle has fitted."""
    return spark.read.parquet(work_path(spark, "cycles") + "/*/retrain")


# ---- backtest -----------------------------------------------------------------------------


@dataclass
class YearModel:
    """A logistic model with the medians and the vocabulary of its own training rows."""

    medians: features.FrozenMedians
    vocabulary: Sequence[str]
    encoder: encoding.FeatureEncoder
    model: object

    @classmethod
    def fit(cls, train: DataFrame) -> YearModel:
        medians = features.FrozenMedians.fit(train, config.MEDIAN_COLUMNS)
        vocabulary = features.vocabulary_list(features.fit_vocabulary(train))
        rows = features.apply_fitted(train.withColumn("split", F.lit("train")), medians, vocabulary)
        encoder, model, _ = models._fit_logistic(rows, vocabulary=vocabulary)
        return cls(medians, vocabulary, encoder, model)

    def average_precision(self, test: DataFrame) -> float | None:
        rows = features.apply_fitted(test, self.medians, self.vocabulary)
        encoded = self.encoder.transform(rows, training.FEATURES_COL, keep=["label"])
        return ranking.average_precision(training.scored(self.model, encoded, ["label"])).first()["average_precision"]


def walk_forward_backtest(spark: SparkSession, data_dir: str, as_of: dt.date = config.DEFAULT_AS_OF,
                          first_year: int = FIRST_YEAR) -> DataFrame:
    """Per start year: a model of the outcomes known when the year began, beside one that is never retrained.

    A trial trains the model of a year only if it started and its trusted completion date lay
    before that year, so later outcomes change no earlier model.
    """
    raw = warehouse.raw_feature_snapshot(spark, data_dir, as_of)
    known = warehouse.trusted_completion_dates(spark, data_dir).select("nct_id", F.col("trusted_completion_date").alias("known_on"))
    rows = materialize(features.engineer_features(raw).join(known, "nct_id", "left"))
    years = [r[0] for r in rows.where(F.col("start_year") >= first_year).select("start_year").distinct().sort("start_year").collect()]

    def known_before(year: int):
        start = F.lit(dt.date(year, 1, 1))
        return F.coalesce((F.col("start_date") < start) & (F.col("known_on") < start), F.lit(False))

    label = F.col("label")
    aggs = []
    for y in {first_year, *years}:
        for name, part in (("train", known_before(y)), ("test", F.col("start_year") == y)):
            aggs += [F.count_if(part).alias(f"{name}{y}"), F.count_if(part & label).alias(f"{name}_positive{y}")]
    n = rows.agg(*aggs).first()

    def model_of(year: int) -> YearModel | None:
        if not 0 < n[f"train_positive{year}"] < n[f"train{year}"]:
            return None
        return YearModel.fit(rows.where(known_before(year)))

    frozen = model_of(first_year) if years else None

    def judge(year: int):
        def run():
            test = rows.where(F.col("start_year") == year)
            own = frozen if year == first_year else model_of(year)
            scores = [m.average_precision(test) if m and n[f"test_positive{year}"] else None for m in (own, frozen)]
            rates = [n[f"{p}_positive{year}"] / n[f"{p}{year}"] if n[f"{p}{year}"] else None for p in ("train", "test")]
            return year, n[f"train{year}"], rates[0], n[f"test{year}"], rates[1], *scores
        return run

    found = training.run_concurrently([judge(y) for y in years], 4)
    return spark.createDataFrame(
        found, "start_year int, n_train bigint, train_positive_rate double, n_test bigint, test_positive_rate double, "
               "average_precision double, frozen_average_precision double")
