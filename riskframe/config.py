"""Domain constants of the clinical-trial preset.

These values define the cohort, the label and the feature set.  Every operator
takes them as parameters; the defaults below are the trial-registry preset.
"""

from __future__ import annotations

import datetime as _dt

# Trial phases kept in the cohort (exact strings).
COHORT_PHASES = ("PHASE2", "PHASE3", "PHASE2|PHASE3")
# Trial statuses kept in the cohort; the outcome of these trials is known.
COHORT_STATUSES = ("COMPLETED", "TERMINATED", "WITHDRAWN", "SUSPENDED")
# Statuses of trials that are planned or running.
ONGOING_STATUSES = ("NOT_YET_RECRUITING", "RECRUITING", "ENROLLING_BY_INVITATION", "ACTIVE_NOT_RECRUITING")
# Statuses that count as a failed (positive) outcome.
POSITIVE_STATUSES = ("TERMINATED", "WITHDRAWN", "SUSPENDED")

# Earliest start date of the cohort; the latest is the as_of parameter.
START_DATE_MIN = _dt.date(1990, 1, 1)
# Default as_of for the cohort window: a fixed date, never the wall clock.
DEFAULT_AS_OF = _dt.date(2026, 1, 1)
# Temporal split cuts: before the first is train, before the second calib, else test.
SPLIT_CUTS = (_dt.date(2020, 1, 1), _dt.date(2022, 1, 1))
SPLITS = ("train", "calib", "test")

# JSON path of the completion-date type inside a raw registry payload.
COMPLETION_STRUCT_PATH = "$.protocolSection.statusModule.completionDateStruct"
TRUSTED_COMPLETION_TYPE = "ACTUAL"

# Categorical model inputs that are one-hot encoded with every train level.
CATEGORICAL_FEATURES = ("phase", "allocation", "masking", "has_dmc_str", "sponsor_class")
# Numeric model inputs, unscaled.
NUMERIC_FEATURES = (
    "num_primary_outcomes",
    "num_sites",
    "eligibility_criteria_length",
    "exclusion_keyword_count",
    "sponsor_prior_trial_count",
    "sponsor_prior_termination_rate",
    "condition_rarity",
    "start_year",
    "start_quarter",
)
BOOLEAN_FEATURES = ("has_results",)
CONDITION_FEATURE = "condition_bucket"
# Numbers that name a category: drift compares their shares, not their size.
CATEGORY_NUMBERS = ("start_year",)

# The 16 stored model inputs with their Spark types, in stored order.
FEATURE_TYPES = (
    ("phase", "string"),
    ("allocation", "string"),
    ("masking", "string"),
    ("has_dmc_str", "string"),
    ("sponsor_class", "string"),
    ("num_primary_outcomes", "double"),
    ("num_sites", "double"),
    ("has_results", "boolean"),
    ("eligibility_criteria_length", "int"),
    ("exclusion_keyword_count", "int"),
    ("sponsor_prior_trial_count", "bigint"),
    ("sponsor_prior_termination_rate", "double"),
    ("condition_rarity", "bigint"),
    ("start_year", "int"),
    ("start_quarter", "int"),
    ("condition_bucket", "string"),
)
FEATURE_COLUMNS = tuple(name for name, _ in FEATURE_TYPES)

# Numeric columns filled with the frozen train median.
MEDIAN_COLUMNS = ("num_primary_outcomes", "num_sites")
FROZEN_MEDIAN_COLUMNS = ("num_primary_outcomes", "num_sites", "sponsor_prior_termination_rate")

VOCABULARY_SIZE = 20
UNKNOWN = "unknown"
OTHER = "other"

# Decision costs: a missed positive costs 5, a false alarm 1.
FN_COST = 5.0
FP_COST = 1.0
DEFAULT_THRESHOLD = 0.5
CONFORMAL_TARGET = "0.90"

FEATURE_PIPELINE_VERSION = "riskframe-features-1"
