"""Point-in-time history: what was known about a group when each row started.

For a row of group ``g`` starting on day ``d`` the history counts rows of ``g`` that
started strictly before ``d`` and, among them, those whose failure was already known
before ``d``.  Written as a self-join with an inequality this is quadratic per group;
here every row emits at most two events (a start, and a failure on the day it became
known), events are summed per ``(group, day)`` with map-side combine, and running sums
over the days of each group give the counts.  A window partition therefore holds at
most one row per distinct day of a group, however many rows the hottest group has,
and the join back on ``(group, day)`` spreads a hot group over many partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe import config
from riskframe.operators.cohort import is_positive_status
from riskframe.session import materialize
from riskframe.sources import registry


def prior_event_counts(events: DataFrame, group: str, day: str, counts: Sequence[str]) -> DataFrame:
    """Per ``(group, day)``: sums of ``counts`` over strictly earlier days of the group.

    ``events`` holds one row per event with numeric columns ``counts``; null groups or
    days must already be removed.  Output columns are ``group, day, prior_<count>``.
    """
    daily = events.groupBy(group, day).agg(*[F.sum(c).alias(c) for c in counts])
    w = Window.partitionBy(group).orderBy(day).rowsBetween(Window.unboundedPreceding, -1)
    return daily.select(
        group,
        day,
        *[F.coalesce(F.sum(c).over(w), F.lit(0)).cast("bigint").alias(f"prior_{c}") for c in counts],
    )


def group_history(
    rows: DataFrame,
    group: str,
    start: str,
    failure_known: Column,
    failure_day: Column,
) -> DataFrame:
    """Per row of ``rows`` (keyed by ``nct_id``): prior row count and prior known failures.

    ``failure_known`` says whether a row is a failure that becomes known, and
    ``failure_day`` the first day on which it counts as known to later rows.  A row
    with a null group or start date is neither counted nor given history.
    """
    keyed = rows.where(F.col(group).isNotNull() & F.col(start).isNotNull())
    events = keyed.select(
        F.col(group).alias("_g"),
        F.inline(
            F.array(
                F.struct(F.col(start).alias("_day"), F.lit(1).alias("_n"), F.lit(0).alias("_f")),
                F.struct(
                    F.coalesce(failure_day, F.col(start)).alias("_day"),
                    F.lit(0).alias("_n"),
                    F.when(failure_known & failure_day.isNotNull(), 1).otherwise(0).alias("_f"),
                ),
            )
        ),
    )
    prior = prior_event_counts(events, "_g", "_day", ["_n", "_f"])
    joined = rows.join(
        prior,
        (rows[group] == prior["_g"]) & (rows[start] == prior["_day"]),
        "left",
    )
    return joined.select(
        rows["nct_id"],
        rows[group],
        rows[start],
        F.coalesce(F.col("prior__n"), F.lit(0)).cast("bigint").alias("prior_count"),
        F.coalesce(F.col("prior__f"), F.lit(0)).cast("bigint").alias("prior_failed"),
    )


def sponsor_history(
    trials: DataFrame,
    registry_studies: DataFrame,
    positives: Sequence[str] = config.POSITIVE_STATUSES,
) -> DataFrame:
    """Point-in-time sponsor history of every trial.

    A prior trial counts as failed when its status is positive, its completion date is
    trusted by the registry and that date lies before this trial's start.  Since the
    prior trial itself also started earlier, it becomes known on
    ``greatest(start_date, completion_date)``.
    """
    trusted = registry.trusted_ids(registry_studies).withColumn("_trusted", F.lit(True))
    rows = trials.select("nct_id", "sponsor_key", "start_date", "overall_status", "completion_date").join(
        trusted, "nct_id", "left"
    )
    known = (
        is_positive_status(F.col("overall_status"), positives)
        & F.coalesce(F.col("_trusted"), F.lit(False))
        & F.col("completion_date").isNotNull()
    )
    day = F.when(known, F.greatest(F.col("start_date"), F.col("completion_date")))
    hist = group_history(rows, "sponsor_key", "start_date", known, day)
    return hist.select(
        "nct_id",
        "sponsor_key",
        "start_date",
        F.col("prior_count").alias("prior_trial_count"),
        F.col("prior_failed").alias("prior_failed_count"),
        F.coalesce(F.try_divide(F.col("prior_failed"), F.col("prior_count")), F.lit(0.0))
        .cast("double")
        .alias("prior_termination_rate"),
    )


def hindsight_sponsor_rate(
    trials: DataFrame, positives: Sequence[str] = config.POSITIVE_STATUSES
) -> DataFrame:
    """Sponsor failure share computed from today's statuses, with no resolution gate."""
    rows = trials.select("nct_id", "sponsor_key", "start_date", "overall_status")
    known = F.coalesce(is_positive_status(F.col("overall_status"), positives), F.lit(False))
    hist = group_history(rows, "sponsor_key", "start_date", known, F.when(known, F.col("start_date")))
    return hist.select(
        "nct_id",
        F.coalesce(F.try_divide(F.col("prior_failed"), F.col("prior_count")), F.lit(0.0))
        .cast("double")
        .alias("hindsight_rate"),
    )


def primary_condition(trial_conditions: DataFrame) -> DataFrame:
    """Lowest condition key per trial id among its bridge rows."""
    return trial_conditions.groupBy("nct_id").agg(F.min("condition_key").alias("primary_condition_key"))


def condition_history(trials: DataFrame, trial_conditions: DataFrame, conditions: DataFrame) -> DataFrame:
    """Per trial: primary condition, its stored name and how many trials of it started earlier.

    Bridge ids that are not trials drop out in the left join from the trials.  The joined
    rows are saved once: the history reads them twice (events and the join back), and
    re-reading three narrow columns is cheaper than repeating the bridge aggregation.
    """
    rows = materialize(
        trials.select("nct_id", "start_date").join(primary_condition(trial_conditions), "nct_id", "left")
    )
    hist = group_history(rows, "primary_condition_key", "start_date", F.lit(False), F.lit(None).cast("date"))
    rarity = (
        F.when(F.col("primary_condition_key").isNull(), F.lit(None).cast("bigint"))
        .when(F.col("start_date").isNull(), F.lit(0).cast("bigint"))
        .otherwise(F.col("prior_count"))
    )
    names = conditions.select(
        F.col("condition_key").alias("primary_condition_key"), "condition_name"
    )
    return hist.join(names, "primary_condition_key", "left").select(
        "nct_id",
        "primary_condition_key",
        "condition_name",
        rarity.alias("condition_rarity"),
    )
