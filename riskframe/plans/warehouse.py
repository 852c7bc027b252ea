"""Warehouse jobs: point-in-time history, text features, the raw snapshot and the training table."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe import config
from riskframe.functions import text
from riskframe.operators import cohort, features, history, splits
from riskframe.plans import store
from riskframe.session import digest, work_path
from riskframe.sources import registry, training_store
from riskframe.sources.tables import Warehouse, data_version

SNAPSHOT_TABLES = ("trials", "trial_conditions", "conditions", "sponsors", "registry_studies")


DEFAULT_RUN_TIME = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def sponsor_point_in_time_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trial: earlier trials of its sponsor and the share already known to have failed."""
    w = Warehouse(spark, data_dir)
    return history.sponsor_history(w.trials, w.registry_studies)


def condition_point_in_time_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trial: primary condition, its name and how many trials of it started earlier."""
    w = Warehouse(spark, data_dir)
    return history.condition_history(w.trials, w.trial_conditions, w.conditions)


def trusted_completion_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trial: its completion date, kept only when the registry marks it as actual."""
    w = Warehouse(spark, data_dir)
    return registry.trusted_completion(w.trials, w.registry_studies)


def eligibility_text_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trial: word count, exclusion header presence and listed exclusion items."""
    t = Warehouse(spark, data_dir).trials
    crit = F.col("eligibility_criteria")
    return t.select(
        "nct_id",
        text.word_count(crit).alias("word_count"),
        text.has_exclusion_header(crit).alias("has_exclusion_header"),
        text.exclusion_item_count(crit).alias("exclusion_item_count"),
    )


def build_raw_features(spark: SparkSession, data_dir: str, as_of: dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    w = Warehouse(spark, data_dir)
    return features.raw_feature_rows(
        w.trials, w.trial_conditions, w.conditions, w.sponsors, w.registry_studies, as_of
    )


def raw_feature_snapshot(
    spark: SparkSession, data_dir: str, as_of: dt.date = config.DEFAULT_AS_OF, refresh: bool = False
) -> DataFrame:
    """Raw cohort feature rows, saved as a snapshot and reused until the tables change or ``refresh`` is set."""
    return store.reuse_or_write(
        spark,
        lambda: build_raw_features(spark, data_dir, as_of),
        "snapshots",
        "raw_features",
        digest(data_dir, as_of, data_version(spark, data_dir, *SNAPSHOT_TABLES)),
        refresh=refresh,
    )


def filter_funnel(spark: SparkSession, data_dir: str, as_of: dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """Trials left after each cumulative cohort filter stage."""
    return cohort.filter_funnel(Warehouse(spark, data_dir).trials, as_of)


def null_profile(spark: SparkSession, data_dir: str, as_of: dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """Null count and rate of every raw cohort column, highest rate first."""
    raw = raw_feature_snapshot(spark, data_dir, as_of)
    cols = list(features.RAW_COLUMNS)
    wide = raw.agg(F.count("*").alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
    entries = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").cast("bigint").alias("null_count")) for i, c in enumerate(cols)]
    )
    long = wide.select("_rows", F.inline(entries))
    rate = F.coalesce(F.try_divide(F.col("null_count"), F.col("_rows")), F.lit(0.0)).cast("double")
    long = long.select("column_name", "null_count", rate.alias("null_rate"))
    # The window runs over one row per column (18 rows).
    rank = F.row_number().over(Window.orderBy(F.desc("null_rate"), F.asc("column_name")))
    return long.select("column_name", "null_count", "null_rate", rank.cast("int").alias("rank"))


def pre_outcome_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per status: how often the present-day results flag is already set."""
    t = Warehouse(spark, data_dir).trials
    out = t.groupBy("overall_status").agg(
        F.count("*").alias("n"),
        F.count_if(F.col("has_results")).alias("n_flagged"),
        F.min("start_date").alias("first_start"),
        F.max("start_date").alias("last_start"),
    )
    return out.select(
        "overall_status",
        F.col("n").cast("bigint"),
        F.col("n_flagged").cast("bigint"),
        (F.col("n_flagged") / F.col("n")).cast("double").alias("flagged_rate"),
        "first_start",
        "last_start",
    )


@dataclass
class TrainingBuild:
    """The pieces of one training-table build."""

    raw: DataFrame
    engineered: DataFrame
    medians: features.FrozenMedians
    vocabulary: list[str]
    built: DataFrame

    @property
    def built_with_dates(self) -> DataFrame:
        dates = self.engineered.select("nct_id", "start_date")
        return self.built.join(dates, "nct_id", "inner")


def prepare_training_build(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date = config.DEFAULT_AS_OF,
    median_scope: str = "train",
    refresh: bool = False,
) -> TrainingBuild:
    """Fit the medians and vocabulary on train rows and apply them to every cohort row."""
    raw = raw_feature_snapshot(spark, data_dir, as_of, refresh)
    eng = features.engineer_features(raw)
    train = eng.where(F.col("split") == "train")
    scope = train if median_scope == "train" else eng
    medians = features.FrozenMedians.fit(scope, config.MEDIAN_COLUMNS)
    vocabulary = features.vocabulary_list(features.fit_vocabulary(train))
    built = features.apply_fitted(eng, medians, vocabulary)
    return TrainingBuild(raw, eng, medians, vocabulary, built)


def save_fitted_state(spark: SparkSession, build: TrainingBuild, data_dir: str) -> str:
    """Save the medians and vocabulary (a few rows) as a new version for scoring."""
    rows = [("median", k, v, None) for k, v in build.medians.values.items()] + [
        ("vocabulary", name, None, i + 1) for i, name in enumerate(build.vocabulary)
    ]
    df = spark.createDataFrame(rows, "kind string, name string, value double, rank int")
    return store.write_new_version(df, "state", "feature_state", digest(data_dir))


def split_report(built: DataFrame) -> DataFrame:
    """Rows and positive rate per split."""
    return built.groupBy("split").agg(
        F.count("*").alias("n"), F.avg(F.col("label").cast("double")).alias("positive_rate")
    )


def build_training_table(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date = config.DEFAULT_AS_OF,
    run_time: dt.datetime = DEFAULT_RUN_TIME,
    write: bool = True,
    refresh: bool = False,
) -> DataFrame:
    """Engineered, imputed, split and encoded training rows.

    Unless ``write`` is off, the rows are saved once and returned from that copy; the fitted
    state, the report per split and the merged training table are saved with them.
    """
    build = prepare_training_build(spark, data_dir, as_of, refresh=refresh)
    if not write:
        return build.built
    save_fitted_state(spark, build, data_dir)
    path = store.write_new_version(build.built, "tables", "built_rows", digest(data_dir))
    built = spark.read.parquet(path)
    store.append(split_report(built).withColumn("snapshot", F.lit(path)), "logs", "training_splits")
    merged = training_store.merge(training_store.pack(built), latest_training_rows(spark, data_dir), run_time)
    store.write_new_version(merged, *_training_store(spark, data_dir))
    return built


def _training_store(spark: SparkSession, data_dir: str) -> tuple[str, ...]:
    return "tables", "training_rows", digest(data_dir, data_version(spark, data_dir, "training_rows"))


def latest_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training table as the last upsert left it, or the given table before the first one."""
    found = store.latest_version(spark, work_path(spark, *_training_store(spark, data_dir)))
    return spark.read.parquet(found) if found else Warehouse(spark, data_dir).training_rows


def training_table_upsert(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date = config.DEFAULT_AS_OF,
    run_time: dt.datetime = DEFAULT_RUN_TIME,
    write: bool = True,
) -> DataFrame:
    """Stored training table merged with the newly built rows, written as a new snapshot."""
    build = prepare_training_build(spark, data_dir, as_of)
    stored = latest_training_rows(spark, data_dir)
    packed = training_store.pack(build.built)
    merged = training_store.merge(packed, stored, run_time)
    if not write:
        return merged
    path = store.write_new_version(merged, *_training_store(spark, data_dir))
    report = training_store.upsert_report(packed, stored).withColumn("snapshot", F.lit(path))
    store.append(report, "logs", "training_upserts")
    return spark.read.parquet(path)


def training_table_diff(spark: SparkSession, data_dir: str, as_of: dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """Per key: new, changed, unchanged or stored-only, before an upsert."""
    build = prepare_training_build(spark, data_dir, as_of)
    return training_store.diff(training_store.pack(build.built), Warehouse(spark, data_dir).training_rows)


def training_features_flat(
    spark: SparkSession, data_dir: str, splits: Sequence[str] = config.SPLITS
) -> DataFrame:
    """Chosen splits of the stored training table with one typed column per feature."""
    return training_store.flatten(Warehouse(spark, data_dir).training_rows, splits)


def label_rate_by_period(spark: SparkSession, data_dir: str, as_of: dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """Label rate and rows per split and start year of the built rows."""
    built = prepare_training_build(spark, data_dir, as_of).built
    return built.groupBy("split", "start_year").agg(
        F.count("*").cast("bigint").alias("n"),
        F.avg(F.col("label").cast("double")).alias("label_rate"),
    )


def hindsight_gap(spark: SparkSession, data_dir: str, as_of: dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """Point-in-time sponsor rate against the rate read from today's statuses."""
    raw = raw_feature_snapshot(spark, data_dir, as_of)
    hind = history.hindsight_sponsor_rate(Warehouse(spark, data_dir).trials)
    j = raw.select("nct_id", F.col("sponsor_prior_termination_rate").alias("pit")).join(hind, "nct_id", "left")
    hr = F.coalesce(F.col("hindsight_rate"), F.lit(0.0))
    return j.agg(
        F.count("*").cast("bigint").alias("n"),
        F.avg("pit").alias("mean_pit_rate"),
        F.avg(hr).alias("mean_hindsight_rate"),
        F.avg(F.when(F.abs(hr - F.col("pit")) > F.lit(1e-12), 1.0).otherwise(0.0)).alias("share_changed"),
    )


def condition_vocabulary(spark: SparkSession, data_dir: str, as_of: dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """The twenty most frequent condition names of train-split cohort rows."""
    raw = raw_feature_snapshot(spark, data_dir, as_of)
    train = raw.where(F.col("start_date") < F.lit(config.SPLIT_CUTS[0]))
    return features.fit_vocabulary(train).select("rank", "condition_name", F.col("n").cast("bigint"))


def frozen_medians(
    spark: SparkSession, data_dir: str, as_of: dt.date = config.DEFAULT_AS_OF, scope: str = "train"
) -> DataFrame:
    """Exact medians used to fill missing numeric features (train rows, or all cohort rows)."""
    raw = raw_feature_snapshot(spark, data_dir, as_of)
    rows = raw.where(F.col("start_date") < F.lit(config.SPLIT_CUTS[0])) if scope == "train" else raw
    return features.FrozenMedians.table(rows, config.FROZEN_MEDIAN_COLUMNS)


def imputation_counts(spark: SparkSession, data_dir: str, as_of: dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """Per split and filled column: values filled by each missing-value rule."""
    raw = raw_feature_snapshot(spark, data_dir, as_of)
    with_split = raw.withColumn("split", splits.temporal_split(F.col("start_date")))
    return features.imputation_counts(with_split)


def random_split(spark: SparkSession, data_dir: str, seed: int = 42, as_of: dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """Seeded random split of the built rows with exact sizes 60 / 20 / 20 percent."""
    built = prepare_training_build(spark, data_dir, as_of).built
    return splits.random_split(built.select("nct_id"), "nct_id", seed)


def ablation_sets(spark: SparkSession, data_dir: str, seed: int = 42, as_of: dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """Honest and leaky training sets of equal size around the fixed 2020-2021 test window."""
    build = prepare_training_build(spark, data_dir, as_of)
    dated = build.engineered.select("nct_id", "start_date")
    return splits.ablation_sets(dated, seed=seed)


CORRELATION_FEATURES = config.NUMERIC_FEATURES


def feature_correlation(spark: SparkSession, data_dir: str, as_of: dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """Pearson correlation of every ordered pair of the nine numeric features on train rows."""
    built = prepare_training_build(spark, data_dir, as_of).built.where(F.col("split") == "train")
    names = list(CORRELATION_FEATURES)
    aggs = {}
    for i, a in enumerate(names):
        for b in names[i:]:
            aggs[(a, b)] = F.corr(F.col(a).cast("double"), F.col(b).cast("double")).alias(f"r_{a}__{b}")
    wide = built.agg(*aggs.values())
    entries = []
    for a in names:
        for b in names:
            key = (a, b) if (a, b) in aggs else (b, a)
            r = F.col(f"r_{key[0]}__{key[1]}")
            r = F.when(~F.isnan(r), r)
            entries.append(F.struct(F.lit(a).alias("feature_a"), F.lit(b).alias("feature_b"), r.alias("r")))
    return wide.select(F.inline(F.array(*entries)))


def registry_completion_parse(spark: SparkSession, data_dir: str, quarantine: bool = True) -> DataFrame:
    """Every payload parsed into completion type and date; invalid payloads are quarantined."""
    w = Warehouse(spark, data_dir)
    parsed = registry.parse_payloads(w.registry_studies)
    if quarantine:
        payload = F.col("payload")
        is_object = F.regexp_like(payload, F.lit(r"^[ \t\r\n]*\{"))
        bad = w.registry_studies.where(payload.isNotNull() & ~(is_object & F.try_parse_json(payload).isNotNull()))
        store.write_new_version(bad, "quarantine", "registry_payloads", digest(data_dir))
    return parsed


def registry_payload_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row profile of the raw registry payloads."""
    w = Warehouse(spark, data_dir)
    return registry.payload_audit(w.registry_studies, w.trials)


LEAK_SCAN_FEATURES = (*config.CATEGORICAL_FEATURES, config.CONDITION_FEATURE, "has_results")


def target_leak_scan(spark: SparkSession, data_dir: str, as_of: dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """Per categorical value: label rate given the value and the average precision of flagging by it alone.

    A rule scores 1 for rows holding the value and 0 otherwise, so its average precision
    has two steps: ``(p1 / P) * (p1 / n1)`` for the flagged rows and, when some rows are
    not flagged, ``(p0 / P) * (P / n)`` for the rest.
    """
    built = prepare_training_build(spark, data_dir, as_of).built
    entries = F.array(
        *[F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("value")) for c in LEAK_SCAN_FEATURES]
    )
    long = built.select(F.col("label"), F.inline(entries))
    counts = long.groupBy("feature", "value").agg(
        F.count("*").alias("n"), F.count_if(F.col("label")).alias("positives")
    )
    # One row per distinct value: the per-feature totals run over that small table.
    per_feature = Window.partitionBy("feature")
    total_n = F.sum("n").over(per_feature)
    total_p = F.sum("positives").over(per_feature)
    p1, n1 = F.col("positives"), F.col("n")
    first = (p1 / total_p) * (p1 / n1)
    rest = F.when(total_n > n1, ((total_p - p1) / total_p) * (total_p / total_n)).otherwise(F.lit(0.0))
    return counts.select(
        "feature",
        "value",
        F.col("n").cast("bigint"),
        F.col("positives").cast("bigint"),
        (p1 / n1).cast("double").alias("label_rate"),
        F.when(total_p > 0, first + rest).cast("double").alias("rule_average_precision"),
    )
