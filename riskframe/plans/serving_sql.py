"""Reference SQL (DuckDB dialect) for request validation, alignment and request counts."""

from riskframe.plans.warehouse_sql import CONDITION_VOCABULARY_SQL, FROZEN_MEDIANS_SQL

_REQUIRED = (
    "phase", "num_primary_outcomes", "num_sites", "has_results", "eligibility_criteria_length",
    "exclusion_keyword_count", "sponsor_prior_trial_count", "condition_rarity", "start_year", "start_quarter",
)
_DOUBLES = ("num_primary_outcomes", "num_sites")


def _nan(f: str) -> str:
    # Some stored NaN payloads escape isnan(); their text form still reads 'nan'.
    return f"(isnan({f}) OR lower({f}::VARCHAR) LIKE '%nan%')"


def _missing(f: str) -> str:
    cond = f"{f} IS NULL OR {_nan(f)}" if f in _DOUBLES else f"{f} IS NULL"
    return f"CASE WHEN {cond} THEN 'missing:{f}' END"


_REASONS = (
    "list_sort(list_filter(["
    + ", ".join(
        [_missing(f) for f in _REQUIRED]
        + [f"CASE WHEN NOT {_nan(f)} AND {f} <> floor({f}) THEN 'not_integer:{f}' END" for f in _DOUBLES]
    )
    + "], lambda x: x IS NOT NULL))"
)

VALIDATE_REQUESTS_SQL = f"""
SELECT request_id, received_at, len({_REASONS}) = 0 AS valid, {_REASONS} AS reasons FROM score_requests
"""

ALIGN_REQUEST_FEATURES_SQL = f"""
WITH m AS ({FROZEN_MEDIANS_SQL}), v AS ({CONDITION_VOCABULARY_SQL}),
ok AS (SELECT * FROM score_requests WHERE len({_REASONS}) = 0)
SELECT request_id, received_at, phase, coalesce(allocation, 'unknown') AS allocation,
       coalesce(masking, 'unknown') AS masking,
       CASE WHEN has_dmc IS NULL THEN 'unknown' WHEN has_dmc THEN 'true' ELSE 'false' END AS has_dmc_str,
       coalesce(sponsor_class, 'unknown') AS sponsor_class, num_primary_outcomes, num_sites, has_results,
       eligibility_criteria_length, exclusion_keyword_count, sponsor_prior_trial_count,
       CASE WHEN sponsor_prior_termination_rate IS NULL OR {_nan("sponsor_prior_termination_rate")}
            THEN (SELECT median FROM m WHERE column_name = 'sponsor_prior_termination_rate')
            ELSE sponsor_prior_termination_rate END AS sponsor_prior_termination_rate,
       condition_rarity,
       CASE WHEN condition_name IN (SELECT condition_name FROM v) THEN condition_name
            WHEN condition_name IS NULL OR condition_name = 'unknown' THEN 'unknown' ELSE 'other' END AS condition_bucket,
       start_year, start_quarter
FROM ok
"""

STREAM_REQUEST_COUNTS_SQL = """
WITH r AS (
  SELECT request_id, (sent_at AT TIME ZONE 'UTC')::DATE AS day,
         received_at < ((sent_at AT TIME ZONE 'UTC')::DATE + INTERVAL 3 DAY) AT TIME ZONE 'UTC' AS on_time
  FROM score_requests
)
SELECT day, count(*) FILTER (WHERE on_time)::BIGINT AS n_on_time,
       count(DISTINCT request_id) FILTER (WHERE on_time)::BIGINT AS n_distinct_on_time,
       (count(*) FILTER (WHERE on_time) - count(DISTINCT request_id) FILTER (WHERE on_time))::BIGINT AS n_repeat,
       count(*) FILTER (WHERE NOT on_time)::BIGINT AS n_too_late
FROM r GROUP BY day
"""
