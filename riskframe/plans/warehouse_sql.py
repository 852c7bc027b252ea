"""Reference SQL (DuckDB dialect) for the warehouse jobs, written in the naive form.

Each constant states independently what a job returns: the point-in-time history is
the inequality self-join the window form replaces.  Tables are views named as in the
warehouse; the cohort window ends at 2026-01-01.
"""

TRUSTED_IDS_SQL = """
SELECT DISTINCT nct_id FROM registry_studies
WHERE CASE WHEN payload IS NOT NULL AND json_valid(payload) AND regexp_matches(payload, '^[ \\t\\r\\n]*\\{')
           THEN json_extract(payload, '$.protocolSection.statusModule.completionDateStruct.type') = '"ACTUAL"'::JSON
           ELSE false END
"""

SPONSOR_HISTORY_SQL = f"""
WITH trusted AS ({TRUSTED_IDS_SQL}),
t AS (
  SELECT t.nct_id, t.sponsor_key, t.start_date, t.overall_status, t.completion_date,
         tr.nct_id IS NOT NULL AS trusted
  FROM trials t LEFT JOIN trusted tr USING (nct_id)
),
h AS (
  SELECT a.nct_id, a.sponsor_key, a.start_date,
         count(b.nct_id) AS prior_trial_count,
         count(b.nct_id) FILTER (WHERE b.overall_status IN ('TERMINATED', 'WITHDRAWN', 'SUSPENDED')
                                  AND b.trusted AND b.completion_date < a.start_date) AS prior_failed_count
  FROM t a LEFT JOIN t b ON a.sponsor_key = b.sponsor_key AND b.start_date < a.start_date
  GROUP BY a.nct_id, a.sponsor_key, a.start_date
)
SELECT nct_id, sponsor_key, start_date,
       prior_trial_count::BIGINT AS prior_trial_count,
       prior_failed_count::BIGINT AS prior_failed_count,
       CASE WHEN prior_trial_count = 0 THEN 0.0 ELSE prior_failed_count / prior_trial_count END::DOUBLE
         AS prior_termination_rate
FROM h
"""

PRIMARY_CONDITION_SQL = """
SELECT c.nct_id, min(c.condition_key) AS k
FROM trial_conditions c WHERE c.nct_id IN (SELECT nct_id FROM trials)
GROUP BY c.nct_id
"""

CONDITION_COUNT_SQL = f"""
WITH p AS ({PRIMARY_CONDITION_SQL}),
tp AS (SELECT t.nct_id, t.start_date, p.k FROM trials t LEFT JOIN p USING (nct_id)),
r AS (
  SELECT a.nct_id, a.k, count(b.nct_id) AS n
  FROM tp a LEFT JOIN tp b ON a.k = b.k AND b.start_date < a.start_date
  GROUP BY a.nct_id, a.k
)
SELECT r.nct_id, r.k AS primary_condition_key, c.condition_name,
       CASE WHEN r.k IS NULL THEN NULL ELSE r.n END::BIGINT AS condition_rarity
FROM r LEFT JOIN conditions c ON c.condition_key = r.k
"""

TRUSTED_COMPLETION_SQL = f"""
WITH trusted AS ({TRUSTED_IDS_SQL})
SELECT t.nct_id, t.completion_date, tr.nct_id IS NOT NULL AS trusted,
       CASE WHEN tr.nct_id IS NOT NULL THEN t.completion_date END AS trusted_completion_date
FROM trials t LEFT JOIN trusted tr USING (nct_id)
"""

# Java's Unicode white space, spelled out for RE2.
_WS = "\\t\\n\\x0b\\f\\r \\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}"
WORD_COUNT_SQL_EXPR = f"coalesce(len(regexp_extract_all(eligibility_criteria, '[^{_WS}\\x1c-\\x1f]+')), 0)"
TEXT_FEATURES_SQL = f"""
SELECT nct_id,
       {WORD_COUNT_SQL_EXPR}::INTEGER AS word_count,
       coalesce(regexp_matches(eligibility_criteria, '(?i)exclusion criteria'), false) AS has_exclusion_header,
       CASE WHEN coalesce(regexp_matches(eligibility_criteria, '(?i)exclusion criteria'), false)
            THEN len(regexp_extract_all(
                   regexp_extract(eligibility_criteria, '(?is)exclusion criteria(.*)', 1),
                   '(?m)^[{_WS}]*(?:[*\\-•]|\\p{{Nd}}+[.)])[{_WS}]'))
            ELSE 0 END::INTEGER AS exclusion_item_count
FROM trials
"""

COHORT_SQL = """
SELECT * FROM trials
WHERE phase IN ('PHASE2', 'PHASE3', 'PHASE2|PHASE3')
  AND overall_status IN ('COMPLETED', 'TERMINATED', 'WITHDRAWN', 'SUSPENDED')
  AND start_date BETWEEN DATE '1990-01-01' AND DATE '2026-01-01'
"""

RAW_FEATURES_SQL = f"""
WITH s AS ({SPONSOR_HISTORY_SQL}),
c AS ({CONDITION_COUNT_SQL}),
base AS ({COHORT_SQL})
SELECT b.nct_id, b.phase, b.overall_status, b.enrollment_count, b.start_date, b.num_primary_outcomes,
       b.num_sites, b.has_results, b.allocation, b.masking, b.has_dmc, b.eligibility_criteria,
       b.overall_status IN ('TERMINATED', 'WITHDRAWN', 'SUSPENDED') AS label,
       c.condition_name, sp.sponsor_class,
       s.prior_trial_count AS sponsor_prior_trial_count,
       s.prior_termination_rate AS sponsor_prior_termination_rate,
       c.condition_rarity
FROM base b
LEFT JOIN s USING (nct_id)
LEFT JOIN c USING (nct_id)
LEFT JOIN sponsors sp ON sp.sponsor_key = b.sponsor_key
"""

FILTER_FUNNEL_SQL = """
SELECT 1 AS stage_order, 'all' AS stage, count(*)::BIGINT AS n FROM trials
UNION ALL
SELECT 2, 'phase', count(*) FROM trials WHERE phase IN ('PHASE2', 'PHASE3', 'PHASE2|PHASE3')
UNION ALL
SELECT 3, 'status', count(*) FROM trials WHERE phase IN ('PHASE2', 'PHASE3', 'PHASE2|PHASE3')
  AND overall_status IN ('COMPLETED', 'TERMINATED', 'WITHDRAWN', 'SUSPENDED')
UNION ALL
SELECT 4, 'start_date', count(*) FROM trials WHERE phase IN ('PHASE2', 'PHASE3', 'PHASE2|PHASE3')
  AND overall_status IN ('COMPLETED', 'TERMINATED', 'WITHDRAWN', 'SUSPENDED')
  AND start_date BETWEEN DATE '1990-01-01' AND DATE '2026-01-01'
"""

_RAW_COLUMNS = (
    "nct_id", "phase", "overall_status", "enrollment_count", "start_date", "num_primary_outcomes",
    "num_sites", "has_results", "allocation", "masking", "has_dmc", "eligibility_criteria", "label",
    "condition_name", "sponsor_class", "sponsor_prior_trial_count", "sponsor_prior_termination_rate",
    "condition_rarity",
)

NULL_PROFILE_SQL = (
    f"WITH raw AS ({RAW_FEATURES_SQL}), counts AS ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS null_count, count(*) AS n FROM raw"
        for c in _RAW_COLUMNS
    )
    + ") SELECT column_name, null_count, CASE WHEN n = 0 THEN 0.0 ELSE null_count / n END::DOUBLE AS null_rate, "
    "(row_number() OVER (ORDER BY CASE WHEN n = 0 THEN 0.0 ELSE null_count / n END DESC, column_name))::INTEGER AS rank "
    "FROM counts"
)

PRE_OUTCOME_SQL = """
SELECT overall_status, count(*)::BIGINT AS n, count(*) FILTER (WHERE has_results)::BIGINT AS n_flagged,
       (count(*) FILTER (WHERE has_results) / count(*))::DOUBLE AS flagged_rate,
       min(start_date) AS first_start, max(start_date) AS last_start
FROM trials GROUP BY overall_status
"""

RAW_WITH_SPLIT_SQL = f"""
SELECT *, CASE WHEN start_date < DATE '2020-01-01' THEN 'train'
               WHEN start_date < DATE '2022-01-01' THEN 'calib' ELSE 'test' END AS split
FROM ({RAW_FEATURES_SQL})
"""

LABEL_RATE_BY_PERIOD_SQL = f"""
SELECT split, year(start_date)::INTEGER AS start_year, count(*)::BIGINT AS n, avg(label::INTEGER)::DOUBLE AS label_rate
FROM ({RAW_WITH_SPLIT_SQL}) GROUP BY 1, 2
"""

CONDITION_VOCABULARY_SQL = f"""
WITH c AS (
  SELECT coalesce(condition_name, 'unknown') AS condition_name, count(*) AS n
  FROM ({RAW_FEATURES_SQL}) WHERE start_date < DATE '2020-01-01' GROUP BY 1
)
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY n DESC, condition_name)::INTEGER AS rank, condition_name, n::BIGINT AS n FROM c
) WHERE rank <= 20
"""

FROZEN_MEDIANS_SQL = f"""
WITH r AS (SELECT * FROM ({RAW_FEATURES_SQL}) WHERE start_date < DATE '2020-01-01')
SELECT 'num_primary_outcomes' AS column_name, median(num_primary_outcomes::DOUBLE)::DOUBLE AS median,
       count(num_primary_outcomes)::BIGINT AS n_non_null FROM r
UNION ALL SELECT 'num_sites', median(num_sites::DOUBLE), count(num_sites) FROM r
UNION ALL SELECT 'sponsor_prior_termination_rate', median(sponsor_prior_termination_rate), count(sponsor_prior_termination_rate) FROM r
"""

IMPUTATION_COUNTS_SQL = f"""
WITH r AS ({RAW_WITH_SPLIT_SQL})
""" + " UNION ALL ".join(
    f"SELECT split, '{c}' AS column_name, '{rule}' AS rule, count(*)::BIGINT AS n_rows, "
    f"count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS n_filled FROM r GROUP BY split"
    for c, rule in (
        ("has_dmc", "unknown"), ("allocation", "unknown"), ("masking", "unknown"), ("sponsor_class", "unknown"),
        ("condition_name", "unknown"), ("sponsor_prior_trial_count", "zero"), ("num_primary_outcomes", "median"),
        ("num_sites", "median"),
    )
)

HINDSIGHT_GAP_SQL = f"""
WITH raw AS ({RAW_FEATURES_SQL}),
h AS (
  SELECT a.nct_id,
         coalesce(count(b.nct_id) FILTER (WHERE b.overall_status IN ('TERMINATED', 'WITHDRAWN', 'SUSPENDED'))
                  / nullif(count(b.nct_id), 0), 0.0) AS hindsight_rate
  FROM trials a LEFT JOIN trials b ON a.sponsor_key = b.sponsor_key AND b.start_date < a.start_date
  GROUP BY a.nct_id
)
SELECT count(*)::BIGINT AS n, avg(r.sponsor_prior_termination_rate)::DOUBLE AS mean_pit_rate,
       avg(h.hindsight_rate)::DOUBLE AS mean_hindsight_rate,
       avg(CASE WHEN abs(h.hindsight_rate - r.sponsor_prior_termination_rate) > 1e-12 THEN 1.0 ELSE 0.0 END)::DOUBLE
         AS share_changed
FROM raw r JOIN h USING (nct_id)
"""

_PAYLOAD_OK = "payload IS NOT NULL AND json_valid(payload) AND regexp_matches(payload, '^[ \\t\\r\\n]*\\{')"
_CSTRUCT = "$.protocolSection.statusModule.completionDateStruct"

REGISTRY_COMPLETION_PARSE_SQL = f"""
WITH p AS (
  SELECT nct_id,
         CASE WHEN payload IS NULL THEN 'null' WHEN {_PAYLOAD_OK} THEN 'ok' ELSE 'invalid' END AS parse_status,
         CASE WHEN {_PAYLOAD_OK} AND json_type(json_extract(payload, '{_CSTRUCT}.type')) = 'VARCHAR'
              THEN json_extract_string(payload, '{_CSTRUCT}.type') END AS completion_type,
         CASE WHEN {_PAYLOAD_OK} AND json_type(json_extract(payload, '{_CSTRUCT}.date')) = 'VARCHAR'
              THEN json_extract_string(payload, '{_CSTRUCT}.date') END AS completion_date_text
  FROM registry_studies
)
SELECT nct_id, parse_status, completion_type, completion_date_text,
       CASE WHEN regexp_full_match(completion_date_text, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              THEN try_strptime(completion_date_text, '%Y-%m-%d')::DATE
            WHEN regexp_full_match(completion_date_text, '[0-9]{{4}}-[0-9]{{2}}')
              THEN try_strptime(completion_date_text || '-01', '%Y-%m-%d')::DATE END AS completion_date
FROM p
"""

REGISTRY_PAYLOAD_AUDIT_SQL = f"""
WITH p AS ({REGISTRY_COMPLETION_PARSE_SQL}),
ids AS (
  SELECT nct_id, count(*) AS rows,
         count(*) FILTER (WHERE parse_status = 'ok' AND completion_type = 'ACTUAL') AS actual
  FROM p GROUP BY nct_id
)
SELECT (SELECT count(*) FROM p)::BIGINT AS n_rows,
       (SELECT count(*) FROM ids)::BIGINT AS n_ids,
       (SELECT count(*) FROM ids WHERE rows > 1)::BIGINT AS n_repeated_ids,
       (SELECT count(*) FROM p WHERE parse_status = 'null')::BIGINT AS n_null_payload,
       (SELECT count(*) FROM p WHERE parse_status = 'invalid')::BIGINT AS n_invalid,
       (SELECT count(*) FROM p WHERE parse_status = 'ok' AND completion_type = 'ACTUAL')::BIGINT AS n_actual,
       (SELECT count(*) FROM p WHERE parse_status = 'ok' AND completion_type = 'ESTIMATED')::BIGINT AS n_estimated,
       (SELECT count(*) FROM p WHERE parse_status = 'ok'
          AND coalesce(completion_type NOT IN ('ACTUAL', 'ESTIMATED'), true))::BIGINT AS n_other,
       (SELECT count(*) FROM ids WHERE actual > 0 AND actual < rows)::BIGINT AS n_conflicting_ids,
       (SELECT count(*) FROM ids WHERE nct_id NOT IN (SELECT nct_id FROM trials))::BIGINT AS n_orphan_ids,
       (SELECT count(DISTINCT nct_id) FROM trials WHERE nct_id NOT IN (SELECT nct_id FROM ids))::BIGINT
         AS n_trials_without_payload
"""

# Built-row categorical values for the leak scan, computed from the raw rows: fills of
# 'unknown', the tri-state committee flag and the train-vocabulary condition bucket.
TARGET_LEAK_SCAN_SQL = f"""
WITH r AS ({RAW_WITH_SPLIT_SQL}),
v AS ({CONDITION_VOCABULARY_SQL}),
b AS (
  SELECT label, phase, coalesce(allocation, 'unknown') AS allocation, coalesce(masking, 'unknown') AS masking,
         CASE WHEN has_dmc IS NULL THEN 'unknown' WHEN has_dmc THEN 'true' ELSE 'false' END AS has_dmc_str,
         coalesce(sponsor_class, 'unknown') AS sponsor_class,
         CASE WHEN coalesce(condition_name, 'unknown') IN (SELECT condition_name FROM v) THEN coalesce(condition_name, 'unknown')
              WHEN condition_name IS NULL OR condition_name = 'unknown' THEN 'unknown' ELSE 'other' END AS condition_bucket,
         CASE WHEN has_results THEN 'true' WHEN NOT has_results THEN 'false' END AS has_results
  FROM r
),
l AS (
  SELECT label, 'phase' AS feature, phase AS value FROM b UNION ALL
  SELECT label, 'allocation', allocation FROM b UNION ALL
  SELECT label, 'masking', masking FROM b UNION ALL
  SELECT label, 'has_dmc_str', has_dmc_str FROM b UNION ALL
  SELECT label, 'sponsor_class', sponsor_class FROM b UNION ALL
  SELECT label, 'condition_bucket', condition_bucket FROM b UNION ALL
  SELECT label, 'has_results', has_results FROM b
),
c AS (
  SELECT feature, value, count(*) AS n, count(*) FILTER (WHERE label) AS positives FROM l GROUP BY feature, value
),
t AS (SELECT feature, sum(n) AS tn, sum(positives) AS tp FROM c GROUP BY feature)
SELECT c.feature, c.value, c.n::BIGINT AS n, c.positives::BIGINT AS positives, (c.positives / c.n)::DOUBLE AS label_rate,
       CASE WHEN t.tp > 0 THEN (c.positives / t.tp) * (c.positives / c.n)
              + CASE WHEN t.tn > c.n THEN ((t.tp - c.positives) / t.tp) * (t.tp / t.tn) ELSE 0 END END::DOUBLE
         AS rule_average_precision
FROM c JOIN t USING (feature)
"""

_ITEM_COUNT = (
    "CASE WHEN coalesce(regexp_matches(eligibility_criteria, '(?i)exclusion criteria'), false) "
    "THEN len(regexp_extract_all(regexp_extract(eligibility_criteria, '(?is)exclusion criteria(.*)', 1), "
    f"'(?m)^[{_WS}]*(?:[*\\-•]|\\p{{Nd}}+[.)])[{_WS}]')) ELSE 0 END"
)

BUILD_TRAINING_TABLE_SQL = f"""
WITH r AS ({RAW_WITH_SPLIT_SQL}),
m AS (SELECT median(num_primary_outcomes::DOUBLE) AS mo, median(num_sites::DOUBLE) AS ms FROM r WHERE split = 'train'),
v AS ({CONDITION_VOCABULARY_SQL})
SELECT nct_id, label, split, phase, coalesce(allocation, 'unknown') AS allocation, coalesce(masking, 'unknown') AS masking,
       CASE WHEN has_dmc IS NULL THEN 'unknown' WHEN has_dmc THEN 'true' ELSE 'false' END AS has_dmc_str,
       coalesce(sponsor_class, 'unknown') AS sponsor_class,
       coalesce(num_primary_outcomes::DOUBLE, (SELECT mo FROM m)) AS num_primary_outcomes,
       coalesce(num_sites::DOUBLE, (SELECT ms FROM m)) AS num_sites,
       has_results,
       {WORD_COUNT_SQL_EXPR}::INTEGER AS eligibility_criteria_length,
       ({_ITEM_COUNT})::INTEGER AS exclusion_keyword_count,
       coalesce(sponsor_prior_trial_count, 0)::BIGINT AS sponsor_prior_trial_count,
       sponsor_prior_termination_rate, condition_rarity::BIGINT AS condition_rarity,
       CASE WHEN condition_name IS NOT NULL AND condition_name IN (SELECT condition_name FROM v) THEN condition_name
            WHEN condition_name IS NULL OR condition_name = 'unknown' THEN 'unknown' ELSE 'other' END AS condition_bucket,
       year(start_date)::INTEGER AS start_year, quarter(start_date)::INTEGER AS start_quarter
FROM r
"""
