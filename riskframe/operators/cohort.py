"""Cohort selection, outcome label and the filter funnel."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe import config


def is_positive_status(status: Column, positives: Sequence[str] = config.POSITIVE_STATUSES) -> Column:
    return status.isin(*positives)


def derive_label(status: Column, positives: Sequence[str] = config.POSITIVE_STATUSES) -> Column:
    """True for a failed outcome (terminated, withdrawn, suspended); null status stays null."""
    return is_positive_status(status, positives)


def _stage_conditions(
    as_of: dt.date,
    phases: Sequence[str],
    statuses: Sequence[str],
    start_min: dt.date,
) -> list[tuple[str, Column]]:
    phase_ok = F.coalesce(F.col("phase").isin(*phases), F.lit(False))
    status_ok = F.coalesce(F.col("overall_status").isin(*statuses), F.lit(False))
    date_ok = F.coalesce(
        F.col("start_date").between(F.lit(start_min), F.lit(as_of)), F.lit(False)
    )
    return [
        ("all", F.lit(True)),
        ("phase", phase_ok),
        ("status", phase_ok & status_ok),
        ("start_date", phase_ok & status_ok & date_ok),
    ]


def cohort_filter(
    trials: DataFrame,
    as_of: dt.date = config.DEFAULT_AS_OF,
    phases: Sequence[str] = config.COHORT_PHASES,
    statuses: Sequence[str] = config.COHORT_STATUSES,
    start_min: dt.date = config.START_DATE_MIN,
) -> DataFrame:
    """Trials of the listed phases and statuses that started in ``[start_min, as_of]``."""
    return trials.where(_stage_conditions(as_of, phases, statuses, start_min)[-1][1])


def filter_funnel(
    trials: DataFrame,
    as_of: dt.date = config.DEFAULT_AS_OF,
    phases: Sequence[str] = config.COHORT_PHASES,
    statuses: Sequence[str] = config.COHORT_STATUSES,
    start_min: dt.date = config.START_DATE_MIN,
) -> DataFrame:
    """Rows left after each cumulative filter stage, from one scan of conditional counts."""
    stages = _stage_conditions(as_of, phases, statuses, start_min)
    counts = trials.agg(*[F.count_if(cond).alias(f"s{i}") for i, (_, cond) in enumerate(stages)])
    entries = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("stage_order"),
                F.lit(name).alias("stage"),
                F.col(f"s{i}").cast("bigint").alias("n"),
            )
            for i, (name, _) in enumerate(stages)
        ]
    )
    return counts.select(F.inline(entries))
