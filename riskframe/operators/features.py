"""Raw cohort feature rows and the engineered training rows.

``raw_feature_rows`` joins the cohort with its point-in-time history.  History is
always computed over the *unfiltered* trials table: a sponsor's earlier trials count
whatever their phase or status.  ``engineer_features`` derives text counts, date
parts, tri-state flags, filled categoricals and the condition bucket; numeric fills
use medians fitted on the train split (:class:`FrozenMedians`) and the bucket uses a
vocabulary fitted on train rows (:func:`fit_vocabulary`).  Both fitted states are a
few values, collected once and applied as literals.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe import config
from riskframe.functions import text
from riskframe.operators import cohort, history, ranking, splits

RAW_COLUMNS = (
    "nct_id",
    "phase",
    "overall_status",
    "enrollment_count",
    "start_date",
    "num_primary_outcomes",
    "num_sites",
    "has_results",
    "allocation",
    "masking",
    "has_dmc",
    "eligibility_criteria",
    "label",
    "condition_name",
    "sponsor_class",
    "sponsor_prior_trial_count",
    "sponsor_prior_termination_rate",
    "condition_rarity",
)


def raw_feature_rows(
    trials: DataFrame,
    trial_conditions: DataFrame,
    conditions: DataFrame,
    sponsors: DataFrame,
    registry_studies: DataFrame,
    as_of: dt.date = config.DEFAULT_AS_OF,
    statuses: Sequence[str] = config.COHORT_STATUSES,
) -> DataFrame:
    """One row per cohort trial with its own columns, label, condition and history."""
    base = cohort.cohort_filter(trials, as_of, statuses=statuses)
    sponsor = history.sponsor_history(trials, registry_studies).select(
        "nct_id",
        F.col("prior_trial_count").alias("sponsor_prior_trial_count"),
        F.col("prior_termination_rate").alias("sponsor_prior_termination_rate"),
    )
    condition = history.condition_history(trials, trial_conditions, conditions).select(
        "nct_id", "condition_name", "condition_rarity"
    )
    rows = (
        base.join(sponsor, "nct_id", "left")
        .join(condition, "nct_id", "left")
        .join(sponsors.select("sponsor_key", "sponsor_class"), "sponsor_key", "left")
        .withColumn("label", cohort.derive_label(F.col("overall_status")))
    )
    return rows.select(*RAW_COLUMNS)


def fit_vocabulary(rows: DataFrame, name_col: str = "condition_name", size: int = config.VOCABULARY_SIZE) -> DataFrame:
    """The ``size`` most frequent names (null read as 'unknown'), ties by name; with rank and count."""
    names = rows.select(F.coalesce(F.col(name_col), F.lit(config.UNKNOWN)).alias("condition_name"))
    counts = names.groupBy("condition_name").agg(F.count("*").alias("n"))
    top = counts.orderBy(F.desc("n"), F.asc("condition_name")).limit(size)
    # The window runs over the ``size`` rows left after the limit.
    rank = F.row_number().over(Window.orderBy(F.desc("n"), F.asc("condition_name")))
    return top.select(rank.cast("int").alias("rank"), "condition_name", "n")


def vocabulary_list(vocabulary: DataFrame) -> list[str]:
    """Collect a fitted vocabulary (at most a few dozen names) in rank order."""
    return [r["condition_name"] for r in vocabulary.orderBy("rank").collect()]


def condition_bucket(name: Column, vocabulary: Sequence[str]) -> Column:
    """The name itself when in the vocabulary, 'unknown' when null or unknown, else 'other'."""
    in_vocab = name.isin(*vocabulary) if vocabulary else F.lit(False)
    return (
        F.when(name.isNotNull() & in_vocab, name)
        .when(name.isNull() | (name == F.lit(config.UNKNOWN)), F.lit(config.UNKNOWN))
        .otherwise(F.lit(config.OTHER))
    )


def tristate(flag: Column) -> Column:
    """Nullable boolean as 'true', 'false' or 'unknown'."""
    return F.coalesce(flag.cast("string"), F.lit(config.UNKNOWN))


class FrozenMedians:
    """Exact null-skipping medians, fitted once and applied as literals."""

    def __init__(self, values: dict[str, float | None], counts: dict[str, int] | None = None):
        self.values = dict(values)
        self.counts = dict(counts or {})

    @staticmethod
    def table(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
        """One row per column: exact median (mean of the two middle values) and non-null count."""
        entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns])
        found = ranking.exact_percentiles(rows.select(F.inline(entries)), "column_name", "value", [0.5])
        names = rows.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, columns))).alias("column_name"))
        return names.join(found, "column_name", "left").select(
            "column_name", F.get("percentiles", F.lit(0)).alias("median"), F.coalesce("n", F.lit(0)).cast("bigint").alias("n_non_null"))

    @classmethod
    def fit(cls, rows: DataFrame, columns: Sequence[str]) -> FrozenMedians:
        got = cls.table(rows, columns).collect()
        return cls({r["column_name"]: r["median"] for r in got}, {r["column_name"]: r["n_non_null"] for r in got})

    def fill(self, column: str, value: Column | None = None) -> Column:
        col = F.col(column) if value is None else value
        median = self.values.get(column)
        if median is None:
            return col.cast("double")
        return F.coalesce(col.cast("double"), F.lit(float(median)))


def engineer_features(raw: DataFrame, split_cuts: Sequence[dt.date] = config.SPLIT_CUTS) -> DataFrame:
    """Everything but the fitted fills: split, text counts, date parts, flags, 'unknown' fills."""
    unknown = F.lit(config.UNKNOWN)
    return raw.select(
        "nct_id",
        "label",
        splits.temporal_split(F.col("start_date"), split_cuts).alias("split"),
        "phase",
        F.coalesce("allocation", unknown).alias("allocation"),
        F.coalesce("masking", unknown).alias("masking"),
        tristate(F.col("has_dmc")).alias("has_dmc_str"),
        F.coalesce("sponsor_class", unknown).alias("sponsor_class"),
        F.col("num_primary_outcomes").cast("double").alias("num_primary_outcomes"),
        F.col("num_sites").cast("double").alias("num_sites"),
        "has_results",
        text.word_count(F.col("eligibility_criteria")).alias("eligibility_criteria_length"),
        text.exclusion_item_count(F.col("eligibility_criteria")).alias("exclusion_keyword_count"),
        F.coalesce(F.col("sponsor_prior_trial_count"), F.lit(0)).cast("bigint").alias("sponsor_prior_trial_count"),
        F.col("sponsor_prior_termination_rate").cast("double").alias("sponsor_prior_termination_rate"),
        F.col("condition_rarity").cast("bigint").alias("condition_rarity"),
        F.coalesce("condition_name", unknown).alias("condition_name"),
        F.year("start_date").cast("int").alias("start_year"),
        F.quarter("start_date").cast("int").alias("start_quarter"),
        "start_date",
    )


TRAINING_COLUMNS = (
    "nct_id",
    "label",
    "split",
    "phase",
    "allocation",
    "masking",
    "has_dmc_str",
    "sponsor_class",
    "num_primary_outcomes",
    "num_sites",
    "has_results",
    "eligibility_criteria_length",
    "exclusion_keyword_count",
    "sponsor_prior_trial_count",
    "sponsor_prior_termination_rate",
    "condition_rarity",
    "condition_bucket",
    "start_year",
    "start_quarter",
)


def apply_fitted(engineered: DataFrame, medians: FrozenMedians, vocabulary: Sequence[str]) -> DataFrame:
    """Fill numeric nulls with the frozen medians and bucket the condition name."""
    out = engineered
    for c in config.MEDIAN_COLUMNS:
        out = out.withColumn(c, medians.fill(c))
    out = out.withColumn("condition_bucket", condition_bucket(F.col("condition_name"), vocabulary))
    return out.select(*TRAINING_COLUMNS)


def imputation_counts(engineered_raw: DataFrame) -> DataFrame:
    """Per split and filled column: rows in the split and values that were null before filling.

    ``engineered_raw`` holds the raw rows with their split column.
    """
    rules = (
        ("has_dmc", "unknown"),
        ("allocation", "unknown"),
        ("masking", "unknown"),
        ("sponsor_class", "unknown"),
        ("condition_name", "unknown"),
        ("sponsor_prior_trial_count", "zero"),
        ("num_primary_outcomes", "median"),
        ("num_sites", "median"),
    )
    wide = engineered_raw.groupBy("split").agg(
        F.count("*").alias("_n"), *[F.count_if(F.col(c).isNull()).alias(f"_f_{c}") for c, _ in rules]
    )
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(rule).alias("rule"),
                F.col("_n").cast("bigint").alias("n_rows"),
                F.col(f"_f_{c}").cast("bigint").alias("n_filled"),
            )
            for c, rule in rules
        ]
    )
    return wide.select("split", F.inline(entries))
