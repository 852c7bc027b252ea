"""Model jobs: encoded inputs, random search over time folds, the champion bundle,
scoring with explanations, attribution summaries, ablations and gated retraining.

Fitted artefacts (search results, best models, the champion bundle) are written below
the shared folder and reused by later jobs, so a model is fitted once per data folder
and parameter set rather than once per report.
"""

from __future__ import annotations

import datetime as dt
import pickle

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe import config
from riskframe.operators import (
    attribution,
    calibration,
    conformal,
    encoding,
    logistic,
    narrative,
    ranking,
    splits,
    thresholds,
    training,
    tree_search,
)
from riskframe.operators.boosted import BoostedTrees
from riskframe.operators.features import condition_bucket, fit_vocabulary, vocabulary_list
from riskframe.operators.scoring import Bundle
from riskframe.plans import store, warehouse
from riskframe.session import checkpoint_dir, digest, materialize, work_path
from riskframe.sources import training_store
from riskframe.sources.tables import Warehouse, data_version

DEFAULT_C = 1.0


# ---- inputs -----------------------------------------------------------------------------


def stored_rows(spark: SparkSession, data_dir: str, labelled: bool = True, table: DataFrame | None = None) -> DataFrame:
    """Stored training rows with a split (and a label, for fits), flattened, categorical nulls 'unknown'."""
    table = Warehouse(spark, data_dir).training_rows if table is None else table
    flat = training_store.flatten(table, None).where(F.col("split").isNotNull())
    return encoding.prepared_rows(flat.where(F.col("label").isNotNull()) if labelled else flat)


def fitted_encoder(rows: DataFrame) -> encoding.FeatureEncoder:
    return encoding.FeatureEncoder.fit(rows.where(F.col("split") == "train"))


def encoded_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-zero encoded model inputs of every stored row: numerics unscaled, one indicator per train level."""
    flat = stored_rows(spark, data_dir, labelled=False)
    train = flat.where(F.col("split") == "train")
    buckets = train.select(config.CONDITION_FEATURE).distinct().collect()  # the vocabulary and two more
    enc = encoding.FeatureEncoder.fit(train, vocabulary=sorted(r[0] for r in buckets))
    entries = F.array(
        *[F.struct(F.lit(n).alias("encoded_name"), c.alias("value")) for n, c in zip(enc.input_names, enc.encoded_columns())]
    )
    return flat.select("nct_id", F.inline(entries)).where(F.col("value") != 0)


# ---- search ------------------------------------------------------------------------------

SEARCH_SCHEMA = (
    "family string, trial int, params string, fold_scores array<double>, cv_average_precision double, "
    "test_average_precision double, best boolean"
)


def _judged_rows(rows: DataFrame, bounds: list[tuple[int, int]]) -> DataFrame:
    """Rows with the ``rank`` of those in train and the ``part`` that judges them: a fold, or the last one for test rows."""
    ranks = splits.time_rank(rows.where(F.col("split") == "train").select("nct_id", "start_year", "start_quarter"))
    part = F.when(F.col("split") == "test", len(bounds))
    for i, (lo, m) in enumerate(bounds):
        part = part.when((F.col("rank") >= lo) & (F.col("rank") < lo + m), i)
    return rows.join(ranks.select("nct_id", "rank"), "nct_id", "left").withColumn("part", part)


def _fold_bounds(n: int, n_folds: int = 5) -> list[tuple[int, int]]:
    m = n // (n_folds + 1)
    return [(n - (n_folds - i) * m, m) for i in range(n_folds)]


def _fold_rates(ranked: DataFrame, bounds: list[tuple[int, int]]) -> list[float]:
    """Positive rate of every validation block with labels, from one pass over the ranked rows."""
    fold = F.coalesce(*[F.when((F.col("rank") >= lo) & (F.col("rank") < lo + m), i) for i, (lo, m) in enumerate(bounds)])
    found = ranked.groupBy(fold.alias("fold")).agg(F.avg(F.col("label").cast("double")).alias("rate"))
    return [r["rate"] for r in sorted(found.where("fold IS NOT NULL AND rate IS NOT NULL").collect())]


SEARCH_PARALLELISM = 24
LINEAR = ("logistic",)
Scores = dict[tuple[str, int, int], float | None]


def _scores(scored_rows: DataFrame, fits: list[tuple[training.Trial, int]]) -> Scores:
    found = {r["fit"]: r["average_precision"] for r in ranking.average_precision(scored_rows, ["fit"]).collect()}
    return {(t.family, t.trial, part): found.get(i) for i, (t, part) in enumerate(fits)}


def _linear_scores(judged: DataFrame, enc: encoding.FeatureEncoder, path: str, trials: list[training.Trial],
                   until: list[int], weights: tuple[float, float]) -> Scores:
    """Average precision of every logistic trial per fold, and on test after a fit to all train rows.

    The coefficients are saved at ``path`` and reused by a rerun.
    """
    spark = judged.sparkSession
    pos_w, total_w = weights
    blocks = logistic.row_blocks(enc, judged, judged.count()).persist()
    fits = [(t, part) for t in trials for part in range(len(until))]
    if not store.path_has_data(spark, path + "/_SUCCESS"):
        problems = [(training.penalty(t.params, total_w), until[part]) for t, part in fits]
        found = logistic.fit(blocks.rdd.map(lambda r: pickle.loads(r["block"])), problems, pos_w)
        spark.createDataFrame(
            [(i, t.family, t.trial, part, row.tolist()) for i, ((t, part), row) in enumerate(zip(fits, found))],
            "fit int, family string, trial int, part int, coefficients array<double>").write.mode("overwrite").parquet(path)
    saved = spark.read.parquet(path).orderBy("fit").collect()
    scores = _scores(logistic.score_rows(blocks, np.array([r["coefficients"] for r in saved]), [part for _, part in fits]), fits)
    blocks.unpersist()
    return scores


def _tree_scores(judged: DataFrame, enc: encoding.FeatureEncoder, path: str, trials: list[training.Trial],
                 until: list[int], pos_w: float, seed: int) -> Scores:
    """Average precision of every tree trial per fold, and on test after a fit to all train rows.

    The fitted models are saved at ``path`` and reused by a rerun.
    """
    spark = judged.sparkSession
    bins = tree_search.Binning(enc, judged.where(F.col("split") == "train"))
    slots = bins.slots()
    binned = materialize(judged.select(
        "nct_id", "rank", "part", F.col("label").cast("boolean").alias("label"), bins.codes().alias("codes")))
    n_train = until[-1]
    fits = [(t, part) for t in sorted(trials, key=training.fit_cost, reverse=True) for part in reversed(range(len(until)))]
    if not store.path_has_data(spark, path + "/_SUCCESS"):
        found = tree_search.fit_models(
            binned.where("rank IS NOT NULL"), slots, [(t, until[part]) for t, part in fits], n_train, pos_w, seed)
        about = spark.createDataFrame([(i, t.family, t.trial, part) for i, (t, part) in enumerate(fits)],
                                      "fit int, family string, trial int, part int")
        found.join(F.broadcast(about), "fit").write.mode("overwrite").parquet(path)
    parts = binned.select("nct_id", "part", "label", "codes").where("part IS NOT NULL")
    return _scores(tree_search.score_rows(spark.read.parquet(path), parts, slots, n_train), fits)


def run_search(
    spark: SparkSession,
    data_dir: str,
    task_dir: str,
    n_trials: int = 8,
    seed: int = 42,
    parallelism: int = SEARCH_PARALLELISM,
    families=training.FAMILIES,
):
    """Fit every trial on every fold and on all train rows; returns the trial table and the encoder.

    Logistic models are fitted together (see ``logistic``), trees side by side, one model per task (see
    ``tree_search``); with a ``parallelism`` above one both kinds run at the same time.  The fitted models
    of a kind are saved below ``task_dir``; a rerun skips finished kinds.
    """
    rows = stored_rows(spark, data_dir).persist()
    enc = fitted_encoder(rows)
    train = rows.where(F.col("split") == "train")
    pos_w, total_w = training.positive_weight(train)
    n_train = train.count()
    bounds = _fold_bounds(n_train)
    judged = _judged_rows(rows, bounds).persist()
    until = [*(lo for lo, _ in bounds), n_train]
    full_part = len(bounds)
    trials = training.plan_trials(families, n_trials, seed)
    linear, trees = ([t for t in trials if (t.family in LINEAR) == own] for own in (True, False))
    tasks = []
    if trees:
        tasks.append(lambda: _tree_scores(judged, enc, task_dir + "/trees", trees, until, pos_w, seed))
    if linear:
        tasks.append(lambda: _linear_scores(judged, enc, task_dir + "/linear", linear, until, (pos_w, total_w)))
    scores = {key: score for found in training.run_concurrently(tasks, parallelism) for key, score in found.items()}
    judged.unpersist()
    rows.unpersist()
    out_rows = []
    for family in families:
        fam = [t for t in trials if t.family == family]
        cvs = {}
        for t in fam:
            vals = [scores[(t.family, t.trial, p)] for p in range(full_part) if scores[(t.family, t.trial, p)] is not None]
            cvs[t.trial] = sum(vals) / len(vals) if vals else None
        best = min(fam, key=lambda t: (-(cvs[t.trial] if cvs[t.trial] is not None else -1.0), t.trial)) if fam else None
        for t in fam:
            out_rows.append(
                (
                    t.family,
                    t.trial,
                    training.params_json(t.params),
                    [scores[(t.family, t.trial, p)] for p in range(full_part)],
                    cvs[t.trial],
                    scores[(t.family, t.trial, full_part)],
                    t is best,
                    task_dir + ("/linear" if t.family in LINEAR else "/trees"),
                )
            )
    return spark.createDataFrame(out_rows, SEARCH_SCHEMA + ", model_path string"), enc


def search_results(
    spark: SparkSession, data_dir: str, n_trials: int = 8, seed: int = 42, refresh: bool = False, families=training.FAMILIES
):
    """``(trial table, result folder)`` of the search for these parameters, run (or resumed) when missing."""
    base = work_path(spark, "search", digest(data_dir, n_trials, seed, families, data_version(spark, data_dir, "training_rows")))
    if refresh:
        base = f"{base}/{store.new_version()}"
    result = base + "/result"
    if not store.path_has_data(spark, result + "/_SUCCESS"):
        table, enc = run_search(spark, data_dir, base + "/tasks", n_trials, seed, families=families)
        spark.createDataFrame([(enc.to_json(),)], "encoder string").write.mode("overwrite").parquet(result + "/encoder")
        table.write.mode("overwrite").parquet(result + "/trials")
        store.mark_complete(spark, result)
    return spark.read.parquet(result + "/trials"), result


def temporal_cv_search(spark: SparkSession, data_dir: str, n_trials: int = 8, seed: int = 42, refresh: bool = False,
                       families=training.FAMILIES) -> DataFrame:
    """Random search per family scored by mean average precision over expanding time folds of train."""
    table, _ = search_results(spark, data_dir, n_trials, seed, refresh, families)
    return table.select("family", "trial", "params", "cv_average_precision", "test_average_precision", "best")


def logistic_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The random search over the regularisation of the logistic model alone."""
    return temporal_cv_search(spark, data_dir, families=LINEAR)


def logistic_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best logistic model of the search beside the majority baseline."""
    return model_leaderboard(spark, data_dir, families=LINEAR)


def logistic_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the best logistic model of the search, largest magnitude first."""
    return model_importance(spark, data_dir, families=LINEAR)


def model_leaderboard(
    spark: SparkSession, data_dir: str, n_trials: int = 8, seed: int = 42, families=training.FAMILIES
) -> DataFrame:
    """Best trial per family beside the majority baseline (test positive rate)."""
    table, _ = search_results(spark, data_dir, n_trials, seed, families=families)
    best = table.where("best").select("family", "trial", "cv_average_precision", "test_average_precision")
    stored = Warehouse(spark, data_dir).training_rows.where(F.col("label").isNotNull())
    test_rate = stored.where(F.col("split") == "test").agg(F.avg(F.col("label").cast("double"))).collect()[0][0]
    rows = stored_rows(spark, data_dir).where(F.col("split") == "train")
    n = rows.count()
    ranked = splits.time_rank(rows.select("nct_id", "label", "start_year", "start_quarter"))
    cv_rates = _fold_rates(ranked, _fold_bounds(n))
    baseline = spark.createDataFrame(
        [("baseline", None, sum(cv_rates) / len(cv_rates) if cv_rates else None, test_rate)],
        "family string, trial int, cv_average_precision double, test_average_precision double",
    )
    out = best.unionByName(baseline)
    return out.withColumn(
        "lift", F.try_divide(F.col("test_average_precision"), F.lit(test_rate).cast("double"))
    )


def model_importance(
    spark: SparkSession, data_dir: str, n_trials: int = 8, seed: int = 42, families=training.FAMILIES
) -> DataFrame:
    """Coefficients or normalised tree importances of each family's best model, largest magnitude first."""
    table, path = search_results(spark, data_dir, n_trials, seed, families=families)
    enc = encoding.FeatureEncoder.from_json(spark.read.parquet(path + "/encoder").collect()[0]["encoder"])
    rows = []
    for best in table.where("best").collect():
        fitted = spark.read.parquet(best["model_path"]).where(
            (F.col("family") == best["family"]) & (F.col("trial") == best["trial"])).orderBy(F.desc("part")).first()
        if best["family"] in LINEAR:
            values = fitted["coefficients"][1:]
        else:
            train = stored_rows(spark, data_dir).where(F.col("split") == "train")
            values = tree_search.importances(
                np.frombuffer(fitted["nodes"], tree_search.NODE), tree_search.Binning(enc, train).slots())
        rows += [(best["family"], name, float(value)) for name, value in zip(enc.input_names, values)]
    df = spark.createDataFrame(rows, "family string, feature string, importance double")
    w = Window.partitionBy("family").orderBy(F.desc(F.abs("importance")), F.asc("feature"))
    return df.select("family", "feature", "importance", F.row_number().over(w).cast("int").alias("rank"))


# ---- champion bundle ----------------------------------------------------------------------


def fit_bundle(spark: SparkSession, data_dir: str, path: str, params: dict | None = None, model_version: int = 1,
               table: DataFrame | None = None):
    """Fit encoder, boosted model, calibrator, threshold and conformal quantile; save them at ``path``.

    ``table`` replaces the stored training table of ``data_dir``.
    """
    params = params or training.CHAMPION_PARAMS
    rows = stored_rows(spark, data_dir, table=table).persist()
    enc = fitted_encoder(rows)
    train = rows.where(F.col("split") == "train")
    pos_w, _ = training.positive_weight(train)
    checkpoint_dir(spark)
    model = BoostedTrees.fit(enc, train, params, pos_w)
    raw = enc.as_array(rows, "x", keep=["nct_id", "label", "split"]).select(
        "nct_id", "label", "split", model.probability("x").alias("raw"))
    iso = calibration.fit_isotonic(raw.where(F.col("split") == "calib"), score="raw")
    scored = calibration.apply_isotonic(iso, raw, "raw", "cal").persist()
    calib = scored.where(F.col("split") == "calib")
    choice = thresholds.choose(thresholds.sweep(calib, score="cal"))
    threshold = choice.where(F.col("rule") == "cost_optimal").collect()
    threshold = float(threshold[0]["threshold"]) if threshold else config.DEFAULT_THRESHOLD
    _, _, q = conformal.conformal_quantile(calib, score="cal")
    cov = conformal.coverage(scored.where(F.col("split") == "test"), q, score="cal").collect()[0]["coverage"]
    bundle = Bundle(enc, model, iso, threshold, q, cov, config.FEATURE_PIPELINE_VERSION, model_version, path)
    bundle.save(spark)
    metrics = _bundle_metrics(scored)
    metrics.write.parquet(path + "/metrics")
    scored.unpersist()
    rows.unpersist()
    store.mark_complete(spark, path)
    return bundle, spark.read.parquet(path + "/metrics")


def _bundle_metrics(scored: DataFrame) -> DataFrame:
    raw_m = ranking.ranking_metrics(scored, ["split"], score="raw").select(
        "split", "n", "prevalence", F.col("average_precision").alias("average_precision_raw"), "roc_auc"
    )
    cal_m = ranking.ranking_metrics(scored, ["split"], score="cal").select(
        "split", F.col("average_precision").alias("average_precision_calibrated")
    )
    ece_raw = calibration.calibration_error(scored, ["split"], score="raw").select("split", F.col("ece").alias("ece_raw"))
    ece_cal = calibration.calibration_error(scored.where(F.col("cal").isNotNull()), ["split"], score="cal").select(
        "split", F.col("ece").alias("ece_calibrated")
    )
    return (
        raw_m.join(cal_m, "split", "left")
        .join(ece_raw, "split", "left")
        .join(ece_cal, "split", "left")
        .select(
            "split", "n", "prevalence", "average_precision_raw", "average_precision_calibrated", "roc_auc", "ece_raw",
            "ece_calibrated",
        )
    )


def champion_bundle(spark: SparkSession, data_dir: str, refresh: bool = False) -> tuple[Bundle, DataFrame]:
    """The newest saved champion bundle for ``data_dir``, fitted and saved first when there is none."""
    parts = ("bundles", "champion", digest(data_dir, data_version(spark, data_dir, "training_rows")))
    base = work_path(spark, *parts)
    found = None if refresh else store.latest_version(spark, base)
    if found:
        return Bundle.load(spark, found), spark.read.parquet(found + "/metrics")
    _, path = store.versioned(spark, *parts)
    return fit_bundle(spark, data_dir, path)


def fit_champion(
    spark: SparkSession,
    data_dir: str,
    refresh: bool = False,
    pinned_train_ap: float | None = None,
    tolerance: float = 1e-6,
) -> DataFrame:
    """Fit (or reuse) the champion bundle and report n, prevalence, ranking and calibration per split.

    With ``pinned_train_ap`` the train-split average precision of the raw scores must match
    it within ``tolerance``, guarding against a silently changed fit.
    """
    _, metrics = champion_bundle(spark, data_dir, refresh)
    if pinned_train_ap is not None:
        got = metrics.where(F.col("split") == "train").select("average_precision_raw").collect()
        value = got[0][0] if got else None
        if value is None or abs(value - pinned_train_ap) > tolerance:
            raise ValueError(f"train average precision {value} differs from the pinned {pinned_train_ap}")
    return metrics


# ---- scoring and explanations --------------------------------------------------------------


def _rows_for_scoring(spark: SparkSession, data_dir: str, splits=None) -> DataFrame:
    flat = training_store.flatten(Warehouse(spark, data_dir).training_rows, splits)
    return encoding.prepared_rows(flat)


def _attributions(bundle: Bundle, scored: DataFrame) -> DataFrame:
    leaves, base = bundle.model.leaves()
    return attribution.tree_attributions(scored, "x", "nct_id", bundle.encoder.input_names, leaves, base)


def tree_attribution(spark: SparkSession, data_dir: str, splits=("test",), bundle: Bundle | None = None) -> DataFrame:
    """Exact tree Shapley values of the champion's uncalibrated log-odds per row and encoded input."""
    bundle = bundle or champion_bundle(spark, data_dir)[0]
    scored = bundle.score(_rows_for_scoring(spark, data_dir, splits), keep=["nct_id"])
    return _attributions(bundle, scored)


def _parents(bundle: Bundle, rolled: bool = True) -> list[str]:
    enc = bundle.encoder
    return [enc.parent_of(n) if rolled else n for n in enc.input_names]


def value_map(bundle: Bundle) -> F.Column:
    """Per row, the displayed value of every reported feature (parents and condition indicators)."""
    enc = bundle.encoder
    pairs = []
    for c in enc.numeric:
        pairs += [F.lit(c), F.col(c).cast("double").cast("string")]
    for c in (*config.BOOLEAN_FEATURES, *config.CATEGORICAL_FEATURES):
        pairs += [F.lit(c), F.col(c).cast("string")]
    for level in enc.levels.get(config.CONDITION_FEATURE, []):
        flag = (F.col(config.CONDITION_FEATURE) == F.lit(level)).cast("int").cast("string")
        pairs += [F.lit(f"{config.CONDITION_FEATURE}={level}"), flag]
    return F.create_map(*pairs)



def score_table(
    spark: SparkSession, data_dir: str, splits=None, top_n: int = 5, bundle: Bundle | None = None
) -> DataFrame:
    """Full prediction record of every stored row: probability, band, coverage, decision, top factors, summary."""
    bundle = bundle or champion_bundle(spark, data_dir)[0]
    return prediction_records(bundle, _rows_for_scoring(spark, data_dir, splits), top_n)


def prediction_records(bundle: Bundle, rows: DataFrame, top_n: int = 5, keep: tuple[str, ...] = ()) -> DataFrame:
    """Full prediction record of every feature row, after its ``keep`` columns.

    Scoring, attribution and the top factors all run inside the row's task: the plan is map-only.
    """
    leaves, _ = bundle.model.leaves()
    shown = [*bundle.encoder.numeric, *config.BOOLEAN_FEATURES, *config.CATEGORICAL_FEATURES, config.CONDITION_FEATURE]
    extra = [c for c in keep if c not in shown]
    scored = bundle.score(rows, keep=["nct_id", *extra, *shown])
    joined = attribution.top_contributors(
        scored, "x", "nct_id", bundle.encoder.input_names, _parents(bundle), leaves, top_n,
        passthrough=["proba", "p", *extra, *shown],
    ).withColumn("_values", value_map(bundle))
    top_shap = F.transform(
        F.coalesce(F.col("top"), F.array().cast("array<struct<feature:string,contribution:double>>")),
        lambda t: F.struct(
            t["feature"].alias("feature"),
            F.element_at(F.col("_values"), t["feature"]).alias("value"),
            t["contribution"].alias("shap_contribution"),
        ),
    )
    decision = bundle.decision(F.col("proba"))
    out = joined.select(
        "nct_id",
        *keep,
        "proba",
        bundle.band(F.col("p")).alias("uncertainty_band"),
        bundle.coverage_struct().alias("coverage_guarantee"),
        decision.alias("threshold_decision"),
        top_shap.alias("top_shap"),
    )
    return out.select(
        "*",
        narrative.risk_summary(F.col("top_shap"), F.col("threshold_decision"), F.col("proba")).alias("plain_english_summary"),
        F.lit(bundle.feature_version).alias("feature_pipeline_version"),
    )


def risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One plain-language sentence per scored stored row."""
    return score_table(spark, data_dir).select("nct_id", "threshold_decision", "proba", "plain_english_summary")


def global_attribution(
    spark: SparkSession, data_dir: str, rolled_up: bool = True, bundle: Bundle | None = None
) -> DataFrame:
    """Mean absolute attribution per feature over the test rows, largest first."""
    bundle = bundle or champion_bundle(spark, data_dir)[0]
    leaves, _ = bundle.model.leaves()
    scored = bundle.score(_rows_for_scoring(spark, data_dir, ("test",)), keep=["nct_id"])
    agg = attribution.mean_abs_attribution(scored, "x", bundle.encoder.input_names, _parents(bundle, rolled_up), leaves)
    # One row per feature: the ranking window runs over that small table.
    rank = F.row_number().over(Window.orderBy(F.desc("mean_abs"), F.asc("feature"))).cast("int")
    return agg.select("feature", "mean_abs", rank.alias("rank"))


def explanation_sign_audit(spark: SparkSession, data_dir: str, bundle: Bundle | None = None) -> DataFrame:
    """Share of high-risk rows whose three strongest factors include one that lowers risk."""
    rows = score_table(spark, data_dir, bundle=bundle).where(F.col("threshold_decision") == "high_risk")
    mixed = F.exists(F.slice("top_shap", 1, 3), lambda c: c["shap_contribution"] <= 0)
    agg = rows.agg(F.count("*").alias("n_high_risk"), F.count_if(mixed).alias("n_mixed"))
    return agg.select(
        F.col("n_high_risk").cast("bigint"),
        F.col("n_mixed").cast("bigint"),
        F.try_divide(F.col("n_mixed").cast("double"), F.col("n_high_risk")).alias("share"),
    )


def collinear_pairs(spark: SparkSession, data_dir: str, cutoff: float = 0.6) -> DataFrame:
    """Strongly correlated numeric pairs, flagged when both rank in the top ten by attribution."""
    corr = warehouse.feature_correlation(spark, data_dir).where(
        (F.col("feature_a") < F.col("feature_b")) & (F.abs(F.col("r")) > cutoff)
    )
    top = [r["feature"] for r in global_attribution(spark, data_dir).where(F.col("rank") <= 10).collect()]
    both = F.col("feature_a").isin(*top) & F.col("feature_b").isin(*top) if top else F.lit(False)
    return corr.select("feature_a", "feature_b", "r", both.alias("both_top10"))


# ---- logistic studies ----------------------------------------------------------------------


def _fit_logistic(rows: DataFrame, C: float = DEFAULT_C, vocabulary=None):
    """Encoder, fitted logistic model and the encoded frame of ``rows`` (all rows, split kept)."""
    train = rows.where(F.col("split") == "train")
    enc = encoding.FeatureEncoder.fit(train, vocabulary=vocabulary)
    pos_w, total_w = training.positive_weight(train)
    encoded = training.with_label_and_weight(
        enc.transform(rows, training.FEATURES_COL, keep=["nct_id", "label", "split"]), pos_w
    )
    encoded = materialize(encoded)  # read by the fit and again by the caller
    model = training.build_estimator("logistic", {"C": C}, total_w).fit(encoded.where(F.col("split") == "train"))
    return enc, model, encoded


def _built_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.prepare_training_build(spark, data_dir).built


def _regime_fits(spark: SparkSession, data_dir: str, C: float = DEFAULT_C):
    built = _built_rows(spark, data_dir)
    random_split = splits.random_split(built.select("nct_id"), "nct_id", 42).withColumnRenamed("split", "_rs")
    regimes = {
        "temporal": built.where(F.col("split").isin("train", "test")),
        "random": built.join(random_split, "nct_id").drop("split").withColumnRenamed("_rs", "split").where(
            F.col("split").isin("train", "test")
        ),
    }
    return {name: _fit_logistic(rows, C) for name, rows in regimes.items()}


def split_regime_comparison(spark: SparkSession, data_dir: str, C: float = DEFAULT_C) -> DataFrame:
    """The same class-balanced logistic model under the temporal and a random split."""
    frames = []
    for regime, (enc, model, encoded) in _regime_fits(spark, data_dir, C).items():
        test = training.scored(model, encoded.where(F.col("split") == "test"), ["label"])
        m = ranking.ranking_metrics(test, label="label")
        n_train = encoded.where(F.col("split") == "train").count()
        frames.append(
            m.select(
                F.lit(regime).alias("regime"),
                F.lit(n_train).cast("bigint").alias("n_train"),
                F.col("n").alias("n_test"),
                "prevalence",
                "average_precision",
                "roc_auc",
                F.try_divide(F.col("average_precision"), F.col("prevalence")).alias("lift"),
            )
        )
    return frames[0].unionByName(frames[1])


def coefficient_comparison(spark: SparkSession, data_dir: str, C: float = DEFAULT_C) -> DataFrame:
    """Sponsor-history coefficients of the logistic model under the temporal and the random split."""
    rows = []
    for regime, (enc, model, _) in _regime_fits(spark, data_dir, C).items():
        for name, coef in zip(enc.input_names, model.coefficients.toArray()):
            if "sponsor_prior" in name:
                rows.append((regime, name, float(coef)))
    return spark.createDataFrame(rows, "regime string, feature string, coefficient double")


def linear_attribution(spark: SparkSession, data_dir: str, splits=("test",), C: float = DEFAULT_C) -> DataFrame:
    """Per row and encoded input of a logistic model fitted on train: ``w_j * (x_j - mean_j)``."""
    rows = stored_rows(spark, data_dir, labelled=False)
    enc, model, _ = _fit_logistic(rows.where(F.col("label").isNotNull()), C)
    arr = enc.as_array(rows, "x", keep=["nct_id", "split"])
    means_row = arr.where(F.col("split") == "train").agg(
        *[F.avg(F.col("x")[j]).alias(f"m{j}") for j in range(len(enc.input_names))]
    ).collect()[0]
    means = [means_row[f"m{j}"] or 0.0 for j in range(len(enc.input_names))]
    target = arr.where(F.col("split").isin(*splits))
    return attribution.linear_attributions(
        target, "x", "nct_id", enc.input_names, model.coefficients.toArray().tolist(), means
    )


def leakage_ablation(spark: SparkSession, data_dir: str, C: float = DEFAULT_C, seed: int = 42) -> DataFrame:
    """Honest and leaky training sets, each with its own vocabulary and weight, scored on one test window."""
    build = warehouse.prepare_training_build(spark, data_dir)
    sets = splits.ablation_sets(build.engineered.select("nct_id", "start_date"), seed=seed)
    base = build.engineered
    for c in config.MEDIAN_COLUMNS:
        base = base.withColumn(c, build.medians.fill(c))
    results = {}
    test_ids = sets.where(F.col("set") == "test").select("nct_id")
    for name in ("honest", "leaky"):
        ids = sets.where(F.col("set") == name).select("nct_id")
        train = base.join(ids, "nct_id", "left_semi")
        vocab = vocabulary_list(fit_vocabulary(train))
        rows = (
            train.withColumn("split", F.lit("train"))
            .unionByName(base.join(test_ids, "nct_id", "left_semi").withColumn("split", F.lit("test")))
            .withColumn(config.CONDITION_FEATURE, condition_bucket(F.col("condition_name"), vocab))
        )
        enc, model, encoded = _fit_logistic(rows, C, vocabulary=vocab)
        scored_test = training.scored(model, encoded.where(F.col("split") == "test"), ["label"])
        m = ranking.ranking_metrics(scored_test, label="label").collect()[0]
        tr = train.agg(F.count("*").alias("n"), F.avg(F.col("label").cast("double")).alias("r")).collect()[0]
        results[name] = (tr["n"], tr["r"], m["average_precision"], m["roc_auc"])
    h, lk = results["honest"][2], results["leaky"][2]
    delta = (lk - h) if h is not None and lk is not None else None
    out = [(name, int(v[0]), v[1], v[2], v[3], delta) for name, v in results.items()]
    return spark.createDataFrame(
        out,
        "set string, n_train bigint, positive_rate double, average_precision double, roc_auc double, "
        "delta_average_precision double",
    )


def feature_ablation(spark: SparkSession, data_dir: str, feature: str = "num_sites", C: float = DEFAULT_C) -> DataFrame:
    """Test average precision with a feature's value, its missing flag, both or neither; lift over neither."""
    build = warehouse.prepare_training_build(spark, data_dir)
    flag = build.raw.select("nct_id", F.col(feature).isNull().cast("double").alias("_missing"))
    rows = build.built.join(flag, "nct_id", "left").where(F.col("split").isin("train", "test"))
    others = [c for c in config.NUMERIC_FEATURES if c != feature]
    scores = {}
    for subset in ("neither", "value", "flag", "both"):
        numeric = list(others)
        if subset in ("value", "both"):
            numeric.append(feature)
        if subset in ("flag", "both"):
            numeric.append("_missing")
        train = rows.where(F.col("split") == "train")
        enc = encoding.FeatureEncoder.fit(train, numeric=numeric)
        pos_w, total_w = training.positive_weight(train)
        encoded = training.with_label_and_weight(
            enc.transform(rows, training.FEATURES_COL, keep=["label", "split"]), pos_w
        )
        model = training.build_estimator("logistic", {"C": C}, total_w).fit(encoded.where(F.col("split") == "train"))
        test = training.scored(model, encoded.where(F.col("split") == "test"), ["label"])
        scores[subset] = ranking.average_precision(test, label="label").collect()[0]["average_precision"]
    base = scores["neither"]
    out = [(s, v, (v - base) if v is not None and base is not None else None) for s, v in scores.items()]
    return spark.createDataFrame(out, "subset string, average_precision double, lift double")


# ---- retraining ---------------------------------------------------------------------------


def drift_gated_retrain(
    spark: SparkSession,
    data_dir: str,
    force: bool = False,
    feature_version: str = config.FEATURE_PIPELINE_VERSION,
    production_version: str = config.FEATURE_PIPELINE_VERSION,
    verdicts: DataFrame | None = None,
) -> DataFrame:
    """Fit a candidate when the newest drift verdict (highest id) says drifted, or when forced; never promote.

    ``verdicts`` replaces the stored ``drift_runs``; pass :func:`riskframe.plans.monitoring.all_verdicts`
    to include the runs that :func:`riskframe.plans.monitoring.drift_job` has logged.
    """
    runs = Warehouse(spark, data_dir).drift_runs if verdicts is None else verdicts
    latest = runs.agg(F.max_by(F.struct("id", "drifted"), "id").alias("r")).collect()[0]["r"]
    latest_id = latest["id"] if latest else None
    drifted = bool(latest["drifted"]) if latest and latest["drifted"] is not None else False
    triggered = force or drifted
    reason = "forced" if force else ("drifted" if drifted else "not_drifted")
    run_id, mismatch = None, None
    if triggered:
        _, path = store.versioned(spark, "bundles", "candidates", digest(data_dir))
        fit_bundle(spark, data_dir, path)
        run_id = path.rsplit("/", 1)[-1]
        mismatch = feature_version != production_version
    now = dt.datetime.now(dt.timezone.utc)
    log_row = spark.createDataFrame(
        [(latest_id, now, run_id, feature_version, production_version, mismatch, False, None, reason)],
        "drift_run_id int, triggered_at timestamp, new_run_id string, new_feature_pipeline_version string, "
        "current_production_version string, version_mismatch boolean, promoted boolean, promoted_at timestamp, "
        "reason string",
    )
    store.append(log_row, "logs", "retrain_runs")
    return spark.createDataFrame(
        [(triggered, reason, latest_id, run_id, mismatch, False)],
        "triggered boolean, reason string, latest_drift_id int, new_run_id string, version_mismatch boolean, "
        "promoted boolean",
    )
