"""Monitoring jobs: drift against the train split, prediction-log and request audits,
stored-table audits and the drift-verdict log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe import config
from riskframe.functions import binning, jsonfeat, wording
from riskframe.operators import drift
from riskframe.plans import store, warehouse
from riskframe.session import digest, materialize, work_path
from riskframe.sources import training_store
from riskframe.sources.tables import Warehouse, data_version

DEFAULT_LOG_AS_OF = dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc)


# ---- the stored training table -------------------------------------------------------


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, positives, positive rate and negative-to-positive weight per stored split."""
    t = Warehouse(spark, data_dir).training_rows.where(F.col("split").isNotNull())
    agg = t.groupBy("split").agg(
        F.count("*").alias("n"), F.count_if(F.col("label")).alias("positives"), F.count_if(~F.col("label")).alias("neg")
    )
    return agg.select(
        "split",
        F.col("n").cast("bigint"),
        F.col("positives").cast("bigint"),
        F.try_divide(F.col("positives"), F.col("positives") + F.col("neg")).cast("double").alias("positive_rate"),
        F.try_divide(F.col("neg"), F.col("positives")).cast("double").alias("pos_weight"),
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and percent of stored rows per label value (null as its own value)."""
    t = Warehouse(spark, data_dir).training_rows
    counts = t.groupBy("label").agg(F.count("*").alias("n"))
    # At most three rows (true, false, null): the total runs over that tiny table.
    total = F.sum("n").over(Window.partitionBy())
    pct = F.round(F.lit(100.0).cast("decimal(20,10)") * F.col("n") / total, 2).cast("double")
    return counts.select("label", F.col("n").cast("bigint"), pct.alias("pct"))


def label_crosscheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored label against the label derived from the trial's current status."""
    w = Warehouse(spark, data_dir)
    trials = w.trials.select("nct_id", F.col("overall_status").isin(*config.POSITIVE_STATUSES).alias("derived_label"))
    j = w.training_rows.select("nct_id", F.col("label").alias("stored_label")).join(trials, "nct_id", "left")
    return j.groupBy("stored_label", "derived_label").agg(F.count("*").cast("bigint").alias("n"))


def base_rate_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive rate of the stored train and test splits and their difference."""
    t = Warehouse(spark, data_dir).training_rows.where(F.col("label").isNotNull())
    y = F.col("label").cast("double")
    agg = t.agg(
        F.avg(F.when(F.col("split") == "train", y)).alias("train_rate"),
        F.avg(F.when(F.col("split") == "test", y)).alias("test_rate"),
    )
    return agg.select("train_rate", "test_rate", (F.col("test_rate") - F.col("train_rate")).alias("shift"))


def period_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start years present in both the stored train and test splits, with their counts."""
    flat = training_store.flatten(Warehouse(spark, data_dir).training_rows, ("train", "test"))
    counts = flat.where(F.col("start_year").isNotNull()).groupBy("start_year").agg(
        F.count_if(F.col("split") == "train").alias("n_train"), F.count_if(F.col("split") == "test").alias("n_test")
    )
    return counts.where((F.col("n_train") > 0) & (F.col("n_test") > 0)).select(
        "start_year", F.col("n_train").cast("bigint"), F.col("n_test").cast("bigint")
    )


EXPECTED_KEYS = config.FEATURE_COLUMNS


def training_feature_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which feature keys the stored rows carry, how often each is absent or null, which are unexpected."""
    t = Warehouse(spark, data_dir).training_rows
    m = jsonfeat.json_object(F.col("features"))
    parsed = t.select(m.alias("m"))
    keys = parsed.where(F.col("m").isNotNull()).select(F.explode("m").alias("key_name", "v"))
    per_key = keys.groupBy("key_name").agg(
        F.count("*").alias("n_present"), F.count_if(F.schema_of_variant("v") == "VOID").alias("n_null")
    )
    expected = spark.createDataFrame([(k,) for k in EXPECTED_KEYS], "key_name string")
    allk = per_key.join(expected.withColumn("expected", F.lit(True)), "key_name", "full")
    sums = parsed.agg(
        F.count_if(F.col("m").isNotNull()).alias("parsed"), F.count_if(F.col("m").isNull()).alias("unparsed")
    ).collect()[0]
    parsed_n, unparsed_n = sums["parsed"], sums["unparsed"]
    return allk.select(
        "key_name",
        F.coalesce(F.col("expected"), F.lit(False)).alias("expected"),
        F.coalesce(F.col("n_present"), F.lit(0)).cast("bigint").alias("n_present"),
        F.coalesce(F.col("n_null"), F.lit(0)).cast("bigint").alias("n_null"),
        F.coalesce(
            F.try_divide(F.coalesce(F.col("n_present"), F.lit(0)).cast("double"), F.lit(float(parsed_n))), F.lit(0.0)
        ).alias("share_present"),
        F.lit(unparsed_n).cast("bigint").alias("n_unparsed"),
    )


def features_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """SHA-256 fingerprint of each stored row's canonical features and how many rows share it."""
    t = Warehouse(spark, data_dir).training_rows
    # Saved once: the counts and the join back both read it, and re-reading two narrow
    # columns is cheaper than parsing every feature object twice.  The counts are
    # pre-aggregated per hash, so a hash shared by many rows stays one row on that side.
    hashed = materialize(t.select("nct_id", jsonfeat.fingerprint(F.col("features")).alias("features_hash")))
    counts = hashed.where(F.col("features_hash").isNotNull()).groupBy("features_hash").agg(
        F.count("*").cast("bigint").alias("n_same")
    )
    return hashed.join(counts, "features_hash", "left").select("nct_id", "features_hash", "n_same")


def lookup_by_key(spark: SparkSession, data_dir: str, ids: list[str] | DataFrame | None = None) -> DataFrame:
    """Stored rows for a list of requested ids; ids that are not stored are reported with found false.

    ``ids`` is a list or a one-column DataFrame ``nct_id``.  By default every trial id of
    the warehouse is looked up, which reports the trials missing from the training table.
    """
    w = Warehouse(spark, data_dir)
    if ids is None:
        requested = w.trials.select("nct_id")
    elif isinstance(ids, DataFrame):
        requested = ids.select("nct_id")
    else:
        requested = spark.createDataFrame([(i,) for i in ids], "nct_id string")
    requested = requested.where(F.col("nct_id").isNotNull()).distinct()
    stored = w.training_rows.select("nct_id", "features", "label", "split", F.lit(True).alias("_found"))
    j = requested.join(stored, "nct_id", "left")
    return j.select(
        "nct_id", F.coalesce(F.col("_found"), F.lit(False)).alias("found"), "features", "label", "split"
    )


FACTOR_BANDS = (
    # feature, low rule, high rule (plain-language bands of the explained values)
    ("sponsor_prior_termination_rate", lambda v: v <= 0.10, lambda v: v >= 0.35),
    ("condition_rarity", lambda v: v < 5, lambda v: v >= 50),
    ("sponsor_prior_trial_count", lambda v: v < 3, lambda v: v >= 3),
    ("eligibility_criteria_length", lambda v: v < 50, lambda v: v > 400),
    ("num_sites", lambda v: v < 3, lambda v: v > 50),
)


def factor_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Low, neutral or high band of each explained feature value of every stored row."""
    t = Warehouse(spark, data_dir).training_rows
    m = jsonfeat.json_object(F.col("features"))
    rows = t.select("nct_id", m.alias("m")).where(F.col("m").isNotNull())
    entries = []
    for name, low, high in FACTOR_BANDS:
        v = F.when(jsonfeat.is_numeric_variant(F.col("m")[name]), F.try_variant_get(F.col("m")[name], "$", "double"))
        band = F.when(v.isNull(), "unknown").when(low(v), "low").when(high(v), "high").otherwise("neutral")
        entries.append(F.struct(F.lit(name).alias("feature"), band.alias("band"), F.map_contains_key("m", name).alias("has")))
    dmc = F.try_variant_get(F.col("m")["has_dmc_str"], "$", "string")
    dmc_band = F.when(dmc == "false", "low").when(dmc == "true", "high").otherwise("unknown")
    entries.append(F.struct(F.lit("has_dmc_str").alias("feature"), dmc_band.alias("band"), F.map_contains_key("m", "has_dmc_str").alias("has")))
    le = F.when(
        jsonfeat.is_numeric_variant(F.col("m")["log_enrollment_count"]),
        F.try_variant_get(F.col("m")["log_enrollment_count"], "$", "double"),
    )
    enrol = F.greatest(F.lit(0.0), F.round(F.expm1(le)))
    enrol_band = F.when(le.isNull(), "unknown").when(enrol < 50, "low").when(enrol > 1000, "high").otherwise("neutral")
    entries.append(
        F.struct(
            F.lit("log_enrollment_count").alias("feature"),
            enrol_band.alias("band"),
            F.map_contains_key("m", "log_enrollment_count").alias("has"),
        )
    )
    return rows.select("nct_id", F.inline(F.array(*entries))).where(F.col("has")).select("nct_id", "feature", "band")


NUMERIC_PROFILE = config.NUMERIC_FEATURES


def approx_feature_deciles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate deciles of every numeric stored feature per split."""
    flat = training_store.flatten(Warehouse(spark, data_dir).training_rows, None).where(F.col("split").isNotNull())
    entries = F.array(
        *[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in NUMERIC_PROFILE]
    )
    long = flat.select("split", F.inline(entries)).where(F.col("value").isNotNull())
    probs = [k / 10 for k in range(1, 10)]
    agg = long.groupBy("split", "feature").agg(
        F.percentile_approx("value", probs, accuracy).alias("q"), F.count("*").alias("n")
    )
    return agg.select(
        "split",
        "feature",
        F.posexplode("q").alias("k", "value"),
        F.col("n").cast("bigint").alias("n"),
    ).select("split", "feature", (F.col("k") + 1).cast("int").alias("k"), "value", "n")


def expanding_folds(spark: SparkSession, data_dir: str, n_folds: int = 5) -> DataFrame:
    """Five expanding time folds over the stored train rows, ordered by start year and quarter."""
    from riskframe.operators import splits

    flat = training_store.flatten(Warehouse(spark, data_dir).training_rows, ("train",))
    return splits.expanding_folds(flat.select("nct_id", "start_year", "start_quarter"), n_folds=n_folds)


# ---- prediction log and requests ------------------------------------------------------


def recent_predictions(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_LOG_AS_OF, lookback_days: int = 7
) -> DataFrame:
    """Logged predictions of the trailing ``lookback_days`` days up to ``as_of``."""
    log = Warehouse(spark, data_dir).prediction_log
    start = as_of - dt.timedelta(days=lookback_days)
    return log.where((F.col("created_at") >= F.lit(start)) & (F.col("created_at") <= F.lit(as_of)))


def latest_drift_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest drift verdict by id; an empty log reads as not drifted."""
    runs = Warehouse(spark, data_dir).drift_runs
    latest = runs.agg(
        F.max_by(
            F.struct("id", "run_date", "drift_share", "n_features_drifted", "drifted", "model_version", "created_at"), "id"
        ).alias("r"),
        F.count("*").alias("n"),
    )
    return latest.select(
        (F.col("n") > 0).alias("found"),
        F.col("r.id").alias("id"),
        F.col("r.run_date").alias("run_date"),
        F.col("r.drift_share").alias("drift_share"),
        F.col("r.n_features_drifted").alias("n_features_drifted"),
        F.coalesce(F.col("r.drifted"), F.lit(False)).alias("drifted"),
        F.col("r.model_version").alias("model_version"),
        F.col("r.created_at").alias("created_at"),
    )


def prediction_log_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily volume, high-risk share and mean probability per model version."""
    log = Warehouse(spark, data_dir).prediction_log.where(F.col("created_at").isNotNull())
    agg = log.groupBy(F.to_date("created_at").alias("day"), "model_version").agg(
        F.count("*").alias("n"),
        F.count_if(F.col("threshold_decision") == "high_risk").alias("n_high_risk"),
        F.avg(F.col("proba").cast("double")).alias("mean_proba"),
        F.count_if(F.col("features").isNotNull()).alias("n_with_features"),
        F.count_distinct("features_hash").alias("n_distinct_hashes"),
    )
    return agg.select(
        "day",
        "model_version",
        F.col("n").cast("bigint"),
        F.col("n_high_risk").cast("bigint"),
        (F.col("n_high_risk") / F.col("n")).alias("high_risk_share"),
        "mean_proba",
        F.col("n_with_features").cast("bigint"),
        F.col("n_distinct_hashes").cast("bigint"),
    )


def prediction_latency_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 95th and 99th percentile of scoring latency per day."""
    log = Warehouse(spark, data_dir).prediction_log.where(
        F.col("created_at").isNotNull() & F.col("latency_ms").isNotNull()
    )
    agg = log.groupBy(F.to_date("created_at").alias("day")).agg(
        F.count("*").cast("bigint").alias("n"),
        F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], accuracy).alias("q"),
        F.max("latency_ms").alias("max_ms"),
    )
    return agg.select(
        "day", "n", *[F.col("q")[i].cast("int").alias(n) for i, n in enumerate(("p50_ms", "p95_ms", "p99_ms"))], "max_ms"
    )


def band_width_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily width of the served uncertainty bands per decision, and how often they are uninformative."""
    log = Warehouse(spark, data_dir).prediction_log.where(
        F.col("conformal_low").isNotNull() & F.col("conformal_high").isNotNull()
    )
    low, high = F.col("conformal_low").cast("double"), F.col("conformal_high").cast("double")
    width = high - low
    return log.groupBy(F.to_date("created_at").alias("day"), "threshold_decision").agg(
        F.count("*").cast("bigint").alias("n"),
        F.avg(width).alias("mean_width"),
        F.avg(((low == 0) & (high == 1)).cast("double")).alias("full_band_share"),
        F.avg((width == 0).cast("double")).alias("point_band_share"),
    )


def probability_wording(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display text of every served probability and decision."""
    log = Warehouse(spark, data_dir).prediction_log
    return log.select(
        "id",
        wording.probability_text(F.col("proba").cast("double")).alias("probability_text"),
        wording.decision_text(F.col("threshold_decision")).alias("decision_text"),
    )


def duplicate_inputs_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints logged more than once, with their distinct scores and model versions."""
    log = Warehouse(spark, data_dir).prediction_log
    agg = log.groupBy("features_hash").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("proba").alias("n_distinct_proba"),
        F.count_distinct("model_version").alias("n_model_versions"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
    )
    return agg.where(F.col("n_rows") > 1).select(
        "features_hash",
        F.col("n_rows").cast("bigint"),
        F.col("n_distinct_proba").cast("bigint"),
        F.col("n_model_versions").cast("bigint"),
        "first_at",
        "last_at",
    )


def approx_distinct_inputs_daily(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct feature fingerprints scored per day (HyperLogLog++, 1% error)."""
    log = Warehouse(spark, data_dir).prediction_log.where(F.col("created_at").isNotNull())
    return log.groupBy(F.to_date("created_at").alias("day")).agg(
        F.count("*").cast("bigint").alias("n"),
        F.approx_count_distinct("features_hash", rsd).cast("bigint").alias("distinct_inputs"),
    )


def request_arrival_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily requests, repeated deliveries and late arrivals, by send date."""
    req = Warehouse(spark, data_dir).score_requests
    delay = F.unix_micros("received_at") - F.unix_micros("sent_at")
    agg = req.groupBy(F.to_date("sent_at").alias("day")).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("request_id").alias("n_requests"),
        F.count_if(delay > F.lit(3600 * 1_000_000)).alias("n_late"),
        F.max(delay).alias("_max"),
    )
    return agg.select(
        "day",
        F.col("n_rows").cast("bigint"),
        F.col("n_requests").cast("bigint"),
        (F.col("n_rows") - F.col("n_requests")).cast("bigint").alias("n_repeats"),
        F.col("n_late").cast("bigint"),
        (F.col("_max") / F.lit(1_000_000.0)).alias("max_delay_s"),
    )


# ---- drift ------------------------------------------------------------------------------


def _reference_long(spark: SparkSession, data_dir: str) -> DataFrame:
    train = Warehouse(spark, data_dir).training_rows.where(F.col("split") == "train")
    return drift.long_features(train)


def _current_rows(
    spark: SparkSession, data_dir: str, source: str, as_of: dt.datetime, lookback_days: int
) -> DataFrame:
    w = Warehouse(spark, data_dir)
    if source == "training":
        return w.training_rows.where(F.col("split") == "test").select("features")
    if source == "prediction_log":
        start = as_of - dt.timedelta(days=lookback_days)
        log = w.prediction_log.where(
            F.col("features").isNotNull() & (F.col("created_at") >= F.lit(start)) & (F.col("created_at") <= F.lit(as_of))
        )
        return log.select("features")
    raise ValueError(f"unknown drift source {source!r}")


def drift_features(
    spark: SparkSession,
    data_dir: str,
    source: str = "training",
    as_of: dt.datetime = DEFAULT_LOG_AS_OF,
    lookback_days: int = 7,
    methods: dict[str, str] | None = None,
) -> DataFrame:
    """Per shared feature: method, score, threshold, drift flag and severity (batch 'all')."""
    stats_df = drift.statistics(
        _reference_long(spark, data_dir), drift.long_features(_current_rows(spark, data_dir, source, as_of, lookback_days))
    )
    return drift.feature_drift(stats_df, methods)


def drift_job(
    spark: SparkSession,
    data_dir: str,
    source: str = "training",
    as_of: dt.datetime = DEFAULT_LOG_AS_OF,
    lookback_days: int = 7,
    run_id: str | None = None,
    model_version: str | None = None,
    log: bool = True,
) -> DataFrame:
    """Drift of a current batch against the train split, per feature; appends one verdict to the drift log."""
    per_feature = drift_features(spark, data_dir, source, as_of, lookback_days)
    if log:
        # One row per feature, read twice (the logged verdict and the result): saved once.
        per_feature = materialize(per_feature)
    out = per_feature.select("feature", "method", "score", "threshold", "drifted")
    if log:
        version = data_version(spark, data_dir, "training_rows", "prediction_log")
        rid = run_id or digest(data_dir, source, as_of, lookback_days, version)
        append_drift_verdict(spark, data_dir, per_feature, rid, model_version, as_of)
    return out


def drift_log(data_dir: str) -> tuple[str, ...]:
    """Where the verdicts on one data folder are logged."""
    return "logs", "drift_runs", digest(data_dir)


def append_drift_verdict(
    spark: SparkSession, data_dir: str, per_feature: DataFrame, run_id: str, model_version: str | None, as_of: dt.datetime
) -> None:
    """Append one verdict row to the data folder's drift log unless ``run_id`` is already there (idempotent)."""
    path = work_path(spark, *drift_log(data_dir))
    if store.path_has_data(spark, path):
        seen = spark.read.parquet(path).where(F.col("run_id") == run_id).limit(1).count()
        if seen:
            return
    summary = drift.verdict(per_feature).select(
        "n_features_compared", "n_features_drifted", "drift_share", "drifted"
    )
    empty = spark.createDataFrame([(0, 0, 0.0, False)], "n_features_compared int, n_features_drifted int, drift_share double, drifted boolean")
    rows = summary.collect() or empty.collect()
    r = rows[0]
    row = spark.createDataFrame(
        [(run_id, as_of.date(), float(r["drift_share"]), int(r["n_features_drifted"]), int(r["n_features_compared"]),
          bool(r["drifted"]), model_version, as_of)],
        "run_id string, run_date date, drift_share double, n_features_drifted int, n_features_compared int, "
        "drifted boolean, model_version string, created_at timestamp",
    )
    store.append(row, *drift_log(data_dir))


def all_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, drifted, created_at`` of the stored verdicts and, numbered after them, those logged by :func:`drift_job`."""
    columns = ["id", "drifted", "created_at"]
    stored = Warehouse(spark, data_dir).drift_runs.select(*columns)
    path = work_path(spark, *drift_log(data_dir))
    if not store.path_has_data(spark, path):
        return stored
    last = stored.agg(F.max("id")).first()[0] or 0
    # One row per monitor run, so a single window is small.
    order = Window.orderBy("created_at", "run_id")
    logged = spark.read.parquet(path).withColumn("id", (F.row_number().over(order) + last).cast(stored.schema["id"].dataType))
    return stored.unionByName(logged.select(*columns))


def drift_severity(
    spark: SparkSession, data_dir: str, source: str = "training", as_of: dt.datetime = DEFAULT_LOG_AS_OF,
    lookback_days: int = 7,
) -> DataFrame:
    """Features of one drift comparison ranked by how far each is past its threshold."""
    ranked = drift.severity_rank(drift_features(spark, data_dir, source, as_of, lookback_days))
    return ranked.select("rank", "feature", "method", "score", "threshold", "severity", "drifted")


def drift_method_matrix(
    spark: SparkSession, data_dir: str, source: str = "training", as_of: dt.datetime = DEFAULT_LOG_AS_OF,
    lookback_days: int = 7,
) -> DataFrame:
    """Every applicable drift statistic for every shared feature of one comparison."""
    stats_df = drift.statistics(
        _reference_long(spark, data_dir), drift.long_features(_current_rows(spark, data_dir, source, as_of, lookback_days))
    )
    return drift.method_matrix(stats_df).select("feature", "method", "statistic", "p_value", "n_reference", "n_current")


def drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly drift verdicts of logged predictions against the train split."""
    log = Warehouse(spark, data_dir).prediction_log.where(F.col("features").isNotNull() & F.col("created_at").isNotNull())
    month = F.trunc(F.to_date("created_at"), "month")
    current = drift.long_features(log, batch=month.cast("string"))
    stats_df = drift.statistics(_reference_long(spark, data_dir), current)
    per_feature = drift.feature_drift(stats_df)
    verdicts = drift.verdict(per_feature)
    rows = log.groupBy(month.cast("string").alias("batch")).agg(F.count("*").cast("bigint").alias("n_rows"))
    j = rows.join(verdicts, "batch", "left")
    return j.select(
        F.col("batch").cast("date").alias("month"),
        "n_rows",
        F.coalesce("n_features_compared", F.lit(0)).cast("int").alias("n_features_compared"),
        F.coalesce("n_features_drifted", F.lit(0)).cast("int").alias("n_features_drifted"),
        F.coalesce("drift_share", F.lit(0.0)).alias("drift_share"),
        F.coalesce("drifted", F.lit(False)).alias("drifted"),
    )


# ---- label-rate population stability ----------------------------------------------------


def label_rate_psi(spark: SparkSession, data_dir: str, n_bins: int = 10, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """PSI contributions per bin of the yearly label rate, train against test, rows weighting years."""
    return _psi_table(warehouse.label_rate_by_period(spark, data_dir, as_of), [n_bins]).drop("n_bins")


def psi_sensitivity(spark: SparkSession, data_dir: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Label-rate PSI at 3, 4, 5 and 10 bins, in one plan."""
    table = _psi_table(warehouse.label_rate_by_period(spark, data_dir, as_of), [3, 4, 5, 10])
    return table.groupBy("n_bins").agg(F.sum("contribution").alias("psi")).select(F.col("n_bins").cast("int"), "psi")


def _psi_table(rates: DataFrame, bin_counts: list[int]) -> DataFrame:
    floor = 1e-4
    per_nb = []
    for nb in bin_counts:
        binned = rates.select(
            F.lit(nb).alias("n_bins"), "split", "n", binning.right_closed_bin(F.col("label_rate"), nb).alias("bin")
        )
        per_nb.append(binned)
    all_b = per_nb[0]
    for b in per_nb[1:]:
        all_b = all_b.unionByName(b)
    weights = all_b.groupBy("n_bins", "bin").agg(
        F.sum(F.when(F.col("split") == "train", F.col("n")).otherwise(0)).alias("wt"),
        F.sum(F.when(F.col("split") == "test", F.col("n")).otherwise(0)).alias("wc"),
    )
    totals = rates.agg(
        F.sum(F.when(F.col("split") == "train", F.col("n")).otherwise(0)).alias("tt"),
        F.sum(F.when(F.col("split") == "test", F.col("n")).otherwise(0)).alias("tc"),
    ).collect()[0]
    tt, tc = float(totals["tt"] or 0), float(totals["tc"] or 0)
    grid = rates.sparkSession.createDataFrame(
        [(nb, b) for nb in bin_counts for b in range(nb)], "n_bins int, bin int"
    )
    j = grid.join(weights, ["n_bins", "bin"], "left")
    e = F.greatest(F.coalesce(F.try_divide(F.col("wt"), F.lit(tt)), F.lit(0.0)), F.lit(floor))
    a = F.greatest(F.coalesce(F.try_divide(F.col("wc"), F.lit(tc)), F.lit(0.0)), F.lit(floor))
    return j.select(
        "n_bins",
        F.col("bin").cast("int"),
        e.cast("double").alias("train_share"),
        a.cast("double").alias("test_share"),
        ((a - e) * F.ln(a / e)).cast("double").alias("contribution"),
    )
