"""Reference SQL (DuckDB dialect) for the monitoring and audit jobs."""

from riskframe.functions.binning import bin_edges
from riskframe.plans.warehouse_sql import LABEL_RATE_BY_PERIOD_SQL

SPLIT_SUMMARY_SQL = """
SELECT split, count(*)::BIGINT AS n, count(*) FILTER (WHERE label)::BIGINT AS positives,
       (count(*) FILTER (WHERE label) / nullif(count(*) FILTER (WHERE label IS NOT NULL), 0))::DOUBLE AS positive_rate,
       (count(*) FILTER (WHERE NOT label) / nullif(count(*) FILTER (WHERE label), 0))::DOUBLE AS pos_weight
FROM training_rows WHERE split IS NOT NULL GROUP BY split
"""

CLASS_BALANCE_SQL = """
SELECT label, count(*)::BIGINT AS n,
       round((100 * count(*))::DECIMAL(38, 10) / (SELECT count(*) FROM training_rows), 2)::DOUBLE AS pct
FROM training_rows GROUP BY label
"""

LABEL_CROSSCHECK_SQL = """
SELECT r.label AS stored_label,
       CASE WHEN t.nct_id IS NULL THEN NULL ELSE t.overall_status IN ('TERMINATED', 'WITHDRAWN', 'SUSPENDED') END
         AS derived_label,
       count(*)::BIGINT AS n
FROM training_rows r LEFT JOIN trials t ON t.nct_id = r.nct_id GROUP BY 1, 2
"""

BASE_RATE_SHIFT_SQL = """
WITH r AS (
  SELECT avg(CASE WHEN split = 'train' THEN label::INTEGER END)::DOUBLE AS train_rate,
         avg(CASE WHEN split = 'test' THEN label::INTEGER END)::DOUBLE AS test_rate
  FROM training_rows WHERE label IS NOT NULL
)
SELECT train_rate, test_rate, test_rate - train_rate AS shift FROM r
"""

_VALID_OBJ = "features IS NOT NULL AND json_valid(features) AND regexp_matches(features, '^[ \\t\\r\\n]*\\{')"

PERIOD_OVERLAP_SQL = f"""
WITH y AS (
  SELECT split,
         CASE WHEN {_VALID_OBJ} AND json_type(json_extract(features, '$.start_year')) IN ('UBIGINT', 'BIGINT', 'DOUBLE')
              THEN json_extract(features, '$.start_year')::DOUBLE END AS y
  FROM training_rows WHERE split IN ('train', 'test')
),
c AS (
  SELECT y::INTEGER AS start_year, count(*) FILTER (WHERE split = 'train') AS n_train,
         count(*) FILTER (WHERE split = 'test') AS n_test
  FROM y WHERE y IS NOT NULL AND y = floor(y) GROUP BY 1
)
SELECT start_year, n_train::BIGINT AS n_train, n_test::BIGINT AS n_test FROM c WHERE n_train > 0 AND n_test > 0
"""

LATEST_DRIFT_VERDICT_SQL = """
WITH l AS (SELECT * FROM drift_runs ORDER BY id DESC LIMIT 1)
SELECT (SELECT count(*) FROM drift_runs) > 0 AS found, l.id, l.run_date, l.drift_share, l.n_features_drifted,
       coalesce(l.drifted, false) AS drifted, l.model_version, l.created_at
FROM (SELECT 1) d LEFT JOIN l ON true
"""

PREDICTION_LOG_DAILY_SQL = """
SELECT (created_at AT TIME ZONE 'UTC')::DATE AS day, model_version, count(*)::BIGINT AS n,
       count(*) FILTER (WHERE threshold_decision = 'high_risk')::BIGINT AS n_high_risk,
       (count(*) FILTER (WHERE threshold_decision = 'high_risk') / count(*))::DOUBLE AS high_risk_share,
       avg(proba::DOUBLE)::DOUBLE AS mean_proba,
       count(*) FILTER (WHERE features IS NOT NULL)::BIGINT AS n_with_features,
       count(DISTINCT features_hash)::BIGINT AS n_distinct_hashes
FROM prediction_log WHERE created_at IS NOT NULL GROUP BY 1, 2
"""

BAND_WIDTH_SUMMARY_SQL = """
SELECT (created_at AT TIME ZONE 'UTC')::DATE AS day, threshold_decision, count(*)::BIGINT AS n,
       avg(conformal_high::DOUBLE - conformal_low::DOUBLE)::DOUBLE AS mean_width,
       avg((conformal_low = 0 AND conformal_high = 1)::INTEGER)::DOUBLE AS full_band_share,
       avg((conformal_high::DOUBLE - conformal_low::DOUBLE = 0)::INTEGER)::DOUBLE AS point_band_share
FROM prediction_log WHERE conformal_low IS NOT NULL AND conformal_high IS NOT NULL GROUP BY 1, 2
"""

PROBABILITY_WORDING_SQL = """
SELECT id,
       CASE WHEN proba IS NULL THEN NULL
            WHEN proba::DOUBLE >= 0.995 THEN 'at least 99%'
            WHEN proba::DOUBLE < 0.005 THEN 'less than 1%'
            ELSE round_even(proba::DOUBLE * 100, 0)::BIGINT::VARCHAR || '%' END AS probability_text,
       CASE WHEN threshold_decision = 'high_risk' THEN 'HIGH RISK'
            WHEN threshold_decision = 'low_risk' THEN 'LOW RISK' ELSE threshold_decision END AS decision_text
FROM prediction_log
"""

DUPLICATE_INPUTS_AUDIT_SQL = """
SELECT features_hash, count(*)::BIGINT AS n_rows, count(DISTINCT proba)::BIGINT AS n_distinct_proba,
       count(DISTINCT model_version)::BIGINT AS n_model_versions, min(created_at) AS first_at, max(created_at) AS last_at
FROM prediction_log GROUP BY features_hash HAVING count(*) > 1
"""

REQUEST_ARRIVAL_AUDIT_SQL = """
SELECT (sent_at AT TIME ZONE 'UTC')::DATE AS day, count(*)::BIGINT AS n_rows, count(DISTINCT request_id)::BIGINT AS n_requests,
       (count(*) - count(DISTINCT request_id))::BIGINT AS n_repeats,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(sent_at) > 3600000000)::BIGINT AS n_late,
       (max(epoch_us(received_at) - epoch_us(sent_at)) / 1e6)::DOUBLE AS max_delay_s
FROM score_requests GROUP BY 1
"""

RECENT_PREDICTIONS_SQL = """
SELECT * FROM prediction_log
WHERE created_at >= TIMESTAMPTZ '2026-11-24 00:00:00+00' AND created_at <= TIMESTAMPTZ '2026-12-01 00:00:00+00'
"""

LOOKUP_BY_KEY_SQL = """
SELECT t.nct_id, r.nct_id IS NOT NULL AS found, r.features, r.label, r.split
FROM (SELECT DISTINCT nct_id FROM trials WHERE nct_id IS NOT NULL) t LEFT JOIN training_rows r ON r.nct_id = t.nct_id
"""

_EXPECTED = (
    "phase", "allocation", "masking", "has_dmc_str", "sponsor_class", "num_primary_outcomes", "num_sites",
    "has_results", "eligibility_criteria_length", "exclusion_keyword_count", "sponsor_prior_trial_count",
    "sponsor_prior_termination_rate", "condition_rarity", "start_year", "start_quarter", "condition_bucket",
)

TRAINING_FEATURE_KEY_AUDIT_SQL = f"""
WITH p AS (SELECT features, {_VALID_OBJ} AS ok FROM training_rows),
k AS (SELECT unnest(json_keys(features)) AS key_name, features FROM p WHERE ok),
per AS (
  SELECT key_name, count(*) AS n_present,
         count(*) FILTER (WHERE json_type(json_extract(features, '$."' || key_name || '"')) = 'NULL') AS n_null
  FROM k GROUP BY key_name
),
e AS (SELECT unnest([{", ".join(repr(x) for x in _EXPECTED)}]) AS key_name),
a AS (SELECT coalesce(per.key_name, e.key_name) AS key_name, e.key_name IS NOT NULL AS expected,
             coalesce(per.n_present, 0) AS n_present, coalesce(per.n_null, 0) AS n_null
      FROM per FULL JOIN e ON per.key_name = e.key_name)
SELECT key_name, expected, n_present::BIGINT AS n_present, n_null::BIGINT AS n_null,
       coalesce(n_present / nullif((SELECT count(*) FROM p WHERE ok), 0), 0.0)::DOUBLE AS share_present,
       (SELECT count(*) FROM p WHERE NOT ok OR ok IS NULL)::BIGINT AS n_unparsed
FROM a
"""

def _psi_bin_expr(n_bins: int) -> str:
    return "(" + " + ".join(f"(label_rate > {e!r}::DOUBLE)::INTEGER" for e in bin_edges(n_bins)) + ")" if n_bins > 1 else "0"


def psi_sql(n_bins: int) -> str:
    return f"""
WITH r AS ({LABEL_RATE_BY_PERIOD_SQL}),
b AS (SELECT split, n, {_psi_bin_expr(n_bins)} AS bin FROM r),
t AS (SELECT sum(n) FILTER (WHERE split = 'train') AS tt, sum(n) FILTER (WHERE split = 'test') AS tc FROM r),
g AS (SELECT range::INTEGER AS bin FROM range(0, {n_bins})),
w AS (
  SELECT g.bin, coalesce(sum(b.n) FILTER (WHERE b.split = 'train'), 0) AS wt,
         coalesce(sum(b.n) FILTER (WHERE b.split = 'test'), 0) AS wc
  FROM g LEFT JOIN b ON b.bin = g.bin GROUP BY g.bin
),
s AS (SELECT w.bin, greatest(coalesce(wt / nullif(t.tt, 0), 0), 1e-4) AS e,
             greatest(coalesce(wc / nullif(t.tc, 0), 0), 1e-4) AS a FROM w, t)
SELECT bin, e::DOUBLE AS train_share, a::DOUBLE AS test_share, ((a - e) * ln(a / e))::DOUBLE AS contribution FROM s
"""


LABEL_RATE_PSI_SQL = psi_sql(10)

PSI_SENSITIVITY_SQL = " UNION ALL ".join(
    f"SELECT {nb}::INTEGER AS n_bins, sum(contribution)::DOUBLE AS psi FROM ({psi_sql(nb)})" for nb in (3, 4, 5, 10)
)

FACTOR_BANDS_SQL = """
WITH p AS (SELECT nct_id, features FROM training_rows
           WHERE features IS NOT NULL AND json_valid(features) AND regexp_matches(features, '^[ \\t\\r\\n]*\\{')),
k AS (SELECT nct_id, unnest(json_keys(features)) AS feature, features FROM p),
v AS (
  SELECT nct_id, feature,
         CASE WHEN json_type(json_extract(features, '$."' || feature || '"')) IN ('UBIGINT', 'BIGINT', 'DOUBLE')
              THEN json_extract(features, '$."' || feature || '"')::DOUBLE END AS x,
         CASE WHEN json_type(json_extract(features, '$."' || feature || '"')) = 'VARCHAR'
              THEN json_extract_string(features, '$."' || feature || '"') END AS s
  FROM k
  WHERE feature IN ('sponsor_prior_termination_rate', 'has_dmc_str', 'condition_rarity', 'sponsor_prior_trial_count',
                    'eligibility_criteria_length', 'num_sites', 'log_enrollment_count')
)
SELECT nct_id, feature,
  CASE feature
    WHEN 'has_dmc_str' THEN CASE WHEN s = 'false' THEN 'low' WHEN s = 'true' THEN 'high' ELSE 'unknown' END
    ELSE CASE WHEN x IS NULL THEN 'unknown'
      WHEN feature = 'sponsor_prior_termination_rate' THEN CASE WHEN x <= 0.10 THEN 'low' WHEN x >= 0.35 THEN 'high' ELSE 'neutral' END
      WHEN feature = 'condition_rarity' THEN CASE WHEN x < 5 THEN 'low' WHEN x >= 50 THEN 'high' ELSE 'neutral' END
      WHEN feature = 'sponsor_prior_trial_count' THEN CASE WHEN x < 3 THEN 'low' ELSE 'high' END
      WHEN feature = 'eligibility_criteria_length' THEN CASE WHEN x < 50 THEN 'low' WHEN x > 400 THEN 'high' ELSE 'neutral' END
      WHEN feature = 'num_sites' THEN CASE WHEN x < 3 THEN 'low' WHEN x > 50 THEN 'high' ELSE 'neutral' END
      ELSE CASE WHEN greatest(0, round(exp(x) - 1)) < 50 THEN 'low'
                WHEN greatest(0, round(exp(x) - 1)) > 1000 THEN 'high' ELSE 'neutral' END
    END
  END AS band
FROM v
"""
