"""Jobs over served scores whose outcomes are now known.

A scored pair is a prediction-log row whose trial id matches a trial with a final
status (completed, terminated, withdrawn, suspended): the served probability is the
score and a non-completed status the label.  A trial logged twice gives two pairs.
Pairs are placed in periods by the trial's start date: calib for 2020-2021, test from
2022; earlier trials belong to the training period and are left out here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe import config
from riskframe.operators import asof, calibration, conformal, ranking, thresholds
from riskframe.sources.tables import Warehouse

DECISION_THRESHOLD = 0.16


def scored_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, nct_id, model_version, top_shap_feature, score, label, period, created_at`` of every pair."""
    w = Warehouse(spark, data_dir)
    trials = w.trials.where(F.col("overall_status").isin(*config.COHORT_STATUSES)).select(
        "nct_id", "overall_status", "start_date"
    )
    log = w.prediction_log.select("id", "nct_id", "model_version", "top_shap_feature", "proba", "created_at")
    d = F.col("start_date")
    calib_start, test_start = config.SPLIT_CUTS
    period = (
        F.when(d >= F.lit(test_start), "test")
        .when(d >= F.lit(calib_start), "calib")
        .when(d.isNotNull(), "train")
    )
    return log.join(trials, "nct_id", "inner").select(
        "id",
        "nct_id",
        "model_version",
        "top_shap_feature",
        F.col("proba").cast("double").alias("score"),
        (F.col("overall_status") != "COMPLETED").alias("label"),
        period.alias("period"),
        "created_at",
    )


def _period(spark: SparkSession, data_dir: str, period: str) -> DataFrame:
    return scored_pairs(spark, data_dir).where(F.col("period") == period)


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall at every distinct served score of the test-period pairs."""
    return ranking.pr_curve(_period(spark, data_dir, "test"))


def logged_outcome_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model version: n, prevalence, average precision, ROC AUC and calibration error."""
    pairs = scored_pairs(spark, data_dir)
    ranks = ranking.ranking_metrics(pairs, ["model_version"])
    ece = calibration.calibration_error(pairs, ["model_version"]).select("model_version", "ece")
    return ranks.join(ece, "model_version", "inner").select(
        "model_version", "n", "prevalence", "average_precision", "roc_auc", "ece"
    )


def reliability_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-bin reliability table of the test-period pairs."""
    return calibration.reliability_table(_period(spark, data_dir, "test"))


def calibration_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected calibration error of served scores per period (calib and test)."""
    pairs = scored_pairs(spark, data_dir).where(F.col("period").isin("calib", "test"))
    return calibration.calibration_error(pairs.withColumnRenamed("period", "split"), ["split"])


def platt_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sigmoid calibration fitted on calib pairs: parameters and test calibration error."""
    platt = calibration.PlattCalibrator.fit(_period(spark, data_dir, "calib"))
    if platt.a is None:
        return spark.createDataFrame([(None, None, None)], "a double, b double, ece_test double")
    test = _period(spark, data_dir, "test").withColumn("score", platt.column(F.col("score")))
    return calibration.calibration_error(test).select(
        F.lit(platt.a).cast("double").alias("a"), F.lit(platt.b).cast("double").alias("b"), F.col("ece").alias("ece_test")
    )


def calibrator_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibration error of no calibration, isotonic and sigmoid on calib and test; lowest calib wins."""
    calib = _period(spark, data_dir, "calib")
    test = _period(spark, data_dir, "test")
    iso = calibration.fit_isotonic(calib)
    platt = calibration.PlattCalibrator.fit(calib)
    frames = []
    for name, frame in (("calib", calib), ("test", test)):
        iso_scored = calibration.apply_isotonic(iso, frame, "score", "iso")
        long = iso_scored.select(
            "label",
            F.inline(
                F.array(
                    F.struct(F.lit("none").alias("method"), F.col("score").alias("s")),
                    F.struct(F.lit("isotonic").alias("method"), F.col("iso").alias("s")),
                    F.struct(F.lit("platt").alias("method"), platt.column(F.col("score")).alias("s")),
                )
            ),
        ).where(F.col("s").isNotNull())
        frames.append(
            calibration.calibration_error(long, ["method"], score="s").select(
                "method", F.col("ece").alias(f"ece_{name}")
            )
        )
    methods = spark.createDataFrame([("none",), ("isotonic",), ("platt",)], "method string")
    out = methods.join(frames[0], "method", "left").join(frames[1], "method", "left")
    rows = {r["method"]: r["ece_calib"] for r in out.select("method", "ece_calib").collect()}
    iso_e, platt_e = rows.get("isotonic"), rows.get("platt")
    winner = "isotonic" if platt_e is None or (iso_e is not None and iso_e <= platt_e) else "platt"
    return out.select("method", "ece_calib", "ece_test", (F.col("method") == winner).alias("chosen"))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost (5 per miss, 1 per false alarm) and F1 at every threshold 0.01 .. 0.99 on calib pairs."""
    return thresholds.sweep(_period(spark, data_dir, "calib"))


def threshold_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost-optimal, F1-maximal and default thresholds chosen on calib pairs."""
    return thresholds.choose(thresholds.sweep(_period(spark, data_dir, "calib")))


def _chosen_thresholds(spark: SparkSession, data_dir: str) -> dict[str, float]:
    rows = threshold_choice(spark, data_dir).collect()
    return {r["rule"]: r["threshold"] for r in rows}


def decision_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-period decision metrics at the thresholds chosen on the calibration period."""
    chosen = _chosen_thresholds(spark, data_dir)
    if not chosen:
        return spark.createDataFrame(
            [],
            "rule string, threshold double, tp bigint, fp bigint, fn bigint, tn bigint, precision double, "
            "recall double, f1 double, cost double, fpr double",
        )
    return thresholds.decision_metrics(_period(spark, data_dir, "test"), chosen)


def threshold_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calib cost optimum against test optimum: gap in hundredths, stability flag and regret."""
    pairs = scored_pairs(spark, data_dir).where(F.col("period").isin("calib", "test"))
    rows = thresholds.sweep(pairs, ["period"])
    best = rows.groupBy("period").agg(F.min_by("threshold", F.struct("cost", "threshold")).alias("t"))
    test_rows = rows.where(F.col("period") == "test").select("threshold", "cost")
    # Test cost at each period's optimum: two rows, one per period.
    at = test_rows.join(best, test_rows["threshold"] == best["t"], "inner")
    is_calib, is_test = F.col("period") == "calib", F.col("period") == "test"
    agg = at.agg(
        F.max(F.when(is_calib, F.col("t"))).alias("calib_threshold"),
        F.max(F.when(is_test, F.col("t"))).alias("test_threshold"),
        F.max(F.when(is_calib, F.col("cost"))).alias("cost_at_calib"),
        F.max(F.when(is_test, F.col("cost"))).alias("cost_at_test"),
    )
    gap = F.abs(F.round(F.col("calib_threshold") * 100) - F.round(F.col("test_threshold") * 100)).cast("int")
    return agg.select(
        "calib_threshold",
        "test_threshold",
        gap.alias("gap"),
        (gap > 5).alias("unstable"),
        "cost_at_calib",
        "cost_at_test",
        F.try_divide(100.0 * (F.col("cost_at_calib") - F.col("cost_at_test")), F.col("cost_at_test")).alias("regret_pct"),
    )


def threshold_bootstrap(
    spark: SparkSession, data_dir: str, n_replicates: int = 1000, seed: int = 42
) -> DataFrame:
    """Median and 95% interval of the cost-optimal threshold over Poisson-bootstrap replicates."""
    calib = _period(spark, data_dir, "calib")
    optima = thresholds.bootstrap_optima(calib, n_replicates, seed, include_full=True)
    rep = F.col("replicate")
    pct = F.percentile(F.when(rep >= 0, F.col("optimum")), F.array(F.lit(0.5), F.lit(0.025), F.lit(0.975)))
    agg = optima.agg(pct.alias("_p"), F.max(F.when(rep < 0, F.col("optimum"))).alias("full_threshold"))
    return agg.select(
        F.col("_p")[0].alias("median"),
        F.col("_p")[1].alias("p025"),
        F.col("_p")[2].alias("p975"),
        F.lit(n_replicates).cast("int").alias("n_replicates"),
        "full_threshold",
    )


def conformal_quantile(spark: SparkSession, data_dir: str, target: str = config.CONFORMAL_TARGET) -> DataFrame:
    """Split-conformal quantile of ``1 - p(true label)`` on calib pairs."""
    n, rank, q = conformal.conformal_quantile(_period(spark, data_dir, "calib"), target=target)
    return spark.createDataFrame([(n, rank, q)], "n bigint, rank bigint, q double")


def conformal_coverage(spark: SparkSession, data_dir: str, target: str = config.CONFORMAL_TARGET) -> DataFrame:
    """Coverage of the conformal label sets on test pairs, with pass and over-coverage flags."""
    _, _, q = conformal.conformal_quantile(_period(spark, data_dir, "calib"), target=target)
    return conformal.coverage(_period(spark, data_dir, "test"), q, target=float(target))


def worst_false_negatives(
    spark: SparkSession, data_dir: str, threshold: float = DECISION_THRESHOLD, n: int = 20
) -> DataFrame:
    """The test-period positives with the lowest served score below the decision threshold."""
    misses = _period(spark, data_dir, "test").where(F.col("label") & (F.col("score") < F.lit(threshold)))
    top = misses.orderBy("score", "id").limit(n)
    # The window runs over the ``n`` rows left after the limit.
    rank = F.row_number().over(Window.orderBy("score", "id")).cast("int")
    return top.select(rank.alias("rank"), "id", "nct_id", "score", "top_shap_feature")


def confident_examples(spark: SparkSession, data_dir: str, threshold: float = DECISION_THRESHOLD) -> DataFrame:
    """Two surest true positives, two surest true negatives and the worst miss of the test period."""
    test = _period(spark, data_dir, "test")
    flagged = F.col("score") >= F.lit(threshold)
    kinds = (
        ("true_positive", flagged & F.col("label"), F.desc("score"), 2),
        ("true_negative", ~flagged & ~F.col("label"), F.asc("score"), 2),
        ("worst_miss", ~flagged & F.col("label"), F.asc("score"), 1),
    )
    parts = []
    for kind, cond, order, k in kinds:
        top = test.where(cond).orderBy(order, F.asc("id")).limit(k)
        rank = F.row_number().over(Window.orderBy(order, F.asc("id"))).cast("int")
        parts.append(top.select(F.lit(kind).alias("kind"), rank.alias("rank"), "id", "nct_id", "score"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def error_themes(spark: SparkSession, data_dir: str, threshold: float = DECISION_THRESHOLD) -> DataFrame:
    """Missed test-period positives counted by the factor that drove each score most."""
    misses = _period(spark, data_dir, "test").where(F.col("label") & (F.col("score") < F.lit(threshold)))
    counts = misses.groupBy("top_shap_feature").agg(F.count("*").alias("n_misses"))
    # One row per distinct top factor: the total runs over that small table.
    total = F.sum("n_misses").over(Window.partitionBy())
    return counts.select(
        "top_shap_feature", F.col("n_misses").cast("bigint"), (F.col("n_misses") / total).alias("share")
    )


def calibration_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly calibration of served scores with known outcomes: pairs, mean score, positive rate, ECE.

    Months follow the prediction's ``created_at`` (UTC); every period of trial start is
    included, so the series shows whether the served scores drift away from outcomes.
    """
    month = F.trunc(F.to_date("created_at"), "month")
    pairs = scored_pairs(spark, data_dir).withColumn("month", month).where(F.col("month").isNotNull())
    ece = calibration.calibration_error(pairs, ["month"]).select("month", "ece")
    summary = pairs.groupBy("month").agg(
        F.count("*").cast("bigint").alias("n"),
        F.avg("score").alias("mean_score"),
        F.avg(F.col("label").cast("double")).alias("positive_rate"),
    )
    return summary.join(ece, "month", "inner").select("month", "n", "mean_score", "positive_rate", "ece")


# ---- scores against the drift verdict in force -------------------------------------------


def _with_verdict_in_force(spark: SparkSession, data_dir: str, rows: DataFrame) -> DataFrame:
    """``rows`` (with ``created_at``) plus the drift run in force when each was served.

    The verdict in force is the newest drift-log run (by creation time, then id) created at
    or before the prediction; ``verdict`` is drifted, not_drifted or no_verdict (no run yet).
    """
    runs = Warehouse(spark, data_dir).drift_runs.select(
        F.col("id").alias("drift_run_id"), F.col("created_at").alias("drift_run_at"), "drifted", "drift_share"
    )
    j = asof.latest_at_or_before(
        rows, runs, "created_at", "drift_run_at", "drift_run_id", ["drift_run_id", "drifted", "drift_share"], prefix=""
    )
    verdict = (
        F.when(F.col("drift_run_id").isNull(), "no_verdict")
        .when(F.coalesce(F.col("drifted"), F.lit(False)), "drifted")
        .otherwise("not_drifted")
    )
    return j.withColumn("verdict", verdict)


def prediction_drift_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged prediction with the drift verdict in force when it was served."""
    log = Warehouse(spark, data_dir).prediction_log.select(
        "id", "nct_id", "model_version", F.col("proba").cast("double").alias("score"), "created_at"
    )
    out = _with_verdict_in_force(spark, data_dir, log)
    return out.select(
        "id", "nct_id", "model_version", "score", "created_at",
        "drift_run_id", "drift_run_at", "drifted", "drift_share", "verdict",
    )


def outcomes_by_drift_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranking quality and calibration of served scores with known outcomes, per drift verdict in force.

    Answers whether predictions served while the monitor said "drifted" turned out worse
    than those served under a clean verdict.
    """
    pairs = _with_verdict_in_force(spark, data_dir, scored_pairs(spark, data_dir))
    ranks = ranking.ranking_metrics(pairs, ["verdict"])
    # Calibration error and mean score from one ten-bin reliability table per verdict.
    table = calibration.reliability_table(pairs, ["verdict"])
    calib = table.groupBy("verdict").agg(
        (F.sum(F.col("n") * F.abs(F.col("positive_rate") - F.col("mean_score"))) / F.sum("n")).alias("ece"),
        (F.sum(F.col("n") * F.col("mean_score")) / F.sum("n")).alias("mean_score"),
    )
    return ranks.join(calib, "verdict", "inner").select(
        "verdict", "n", "prevalence", "mean_score", "average_precision", "roc_auc", "ece"
    )
