"""Reference SQL (DuckDB dialect) for the jobs over served scores with known outcomes.

Written in the naive form: curves and average precision by self-joins over distinct
scores, ROC AUC by comparing every positive with every negative, the threshold sweep
by crossing the pairs with the grid.
"""

from riskframe.functions.binning import bin_edges

PAIRS_SQL = """
SELECT l.id, l.nct_id, l.model_version, l.top_shap_feature, l.proba::DOUBLE AS score,
       t.overall_status <> 'COMPLETED' AS label,
       CASE WHEN t.start_date >= DATE '2022-01-01' THEN 'test'
            WHEN t.start_date >= DATE '2020-01-01' THEN 'calib'
            WHEN t.start_date IS NOT NULL THEN 'train' END AS period
FROM prediction_log l JOIN trials t ON l.nct_id = t.nct_id
WHERE t.overall_status IN ('COMPLETED', 'TERMINATED', 'WITHDRAWN', 'SUSPENDED')
"""

BIN_SQL_EXPR = "(" + " + ".join(f"(score > {e!r}::DOUBLE)::INTEGER" for e in bin_edges(10)) + ")"

PR_CURVE_SQL = f"""
WITH pairs AS ({PAIRS_SQL}), test AS (SELECT * FROM pairs WHERE period = 'test'),
s AS (SELECT DISTINCT score FROM test),
c AS (
  SELECT s.score, count(*) FILTER (WHERE p.label) AS tp, count(*) FILTER (WHERE NOT p.label) AS fp
  FROM s JOIN test p ON p.score >= s.score GROUP BY s.score
)
SELECT score, tp::BIGINT AS tp, fp::BIGINT AS fp, (tp / (tp + fp))::DOUBLE AS precision,
       coalesce(tp / nullif((SELECT count(*) FILTER (WHERE label) FROM test), 0), 0.0)::DOUBLE AS recall
FROM c
"""

LOGGED_OUTCOME_METRICS_SQL = f"""
WITH pairs AS ({PAIRS_SQL}),
s AS (SELECT model_version, score, count(*) FILTER (WHERE label) AS pos FROM pairs GROUP BY 1, 2),
prec AS (
  SELECT s.model_version, s.score, s.pos,
         count(*) FILTER (WHERE p.label) / count(*) AS precision
  FROM s JOIN pairs p ON p.model_version = s.model_version AND p.score >= s.score
  GROUP BY 1, 2, 3
),
tot AS (
  SELECT model_version, count(*) AS n, count(*) FILTER (WHERE label) AS n_pos, count(*) FILTER (WHERE NOT label) AS n_neg,
         avg(label::INTEGER) AS prevalence
  FROM pairs GROUP BY 1
),
ap AS (SELECT model_version, sum(pos * precision) AS w FROM prec GROUP BY 1),
auc AS (
  SELECT a.model_version,
         sum(CASE WHEN a.score > b.score THEN 1.0 WHEN a.score = b.score THEN 0.5 ELSE 0.0 END) AS w
  FROM pairs a JOIN pairs b ON a.model_version = b.model_version AND a.label AND NOT b.label
  GROUP BY 1
),
bins AS (
  SELECT model_version, {BIN_SQL_EXPR} AS bin, count(*) AS nb, avg(score) AS ms, avg(label::INTEGER) AS pr
  FROM pairs GROUP BY 1, 2
),
ece AS (SELECT model_version, sum(nb * abs(pr - ms)) / sum(nb) AS ece FROM bins GROUP BY 1)
SELECT t.model_version, t.n::BIGINT AS n, t.prevalence::DOUBLE AS prevalence,
       CASE WHEN t.n_pos > 0 THEN ap.w / t.n_pos END::DOUBLE AS average_precision,
       CASE WHEN t.n_pos > 0 AND t.n_neg > 0 THEN coalesce(auc.w, 0) / (t.n_pos * t.n_neg) END::DOUBLE AS roc_auc,
       ece.ece::DOUBLE AS ece
FROM tot t LEFT JOIN ap USING (model_version) LEFT JOIN auc USING (model_version) LEFT JOIN ece USING (model_version)
"""

RELIABILITY_TABLE_SQL = f"""
WITH pairs AS ({PAIRS_SQL}), b AS (SELECT *, {BIN_SQL_EXPR} AS bin FROM pairs WHERE period = 'test')
SELECT bin::INTEGER AS bin, (bin * (1.0::DOUBLE / 10))::DOUBLE AS lower, ((bin + 1) * (1.0::DOUBLE / 10))::DOUBLE AS upper,
       count(*)::BIGINT AS n, avg(score)::DOUBLE AS mean_score, avg(label::INTEGER)::DOUBLE AS positive_rate
FROM b GROUP BY bin
"""

CALIBRATION_ERROR_SQL = f"""
WITH pairs AS ({PAIRS_SQL}),
b AS (
  SELECT period AS split, {BIN_SQL_EXPR} AS bin, count(*) AS nb, avg(score) AS ms, avg(label::INTEGER) AS pr
  FROM pairs WHERE period IN ('calib', 'test') GROUP BY 1, 2
)
SELECT split, sum(nb)::BIGINT AS n, (sum(nb * abs(pr - ms)) / sum(nb))::DOUBLE AS ece FROM b GROUP BY split
"""

THRESHOLD_SWEEP_SQL = f"""
WITH pairs AS ({PAIRS_SQL}), calib AS (SELECT * FROM pairs WHERE period = 'calib'),
g AS (SELECT k / 100 AS threshold FROM range(1, 100) r(k)),
c AS (
  SELECT g.threshold,
         count(c.id) FILTER (WHERE c.score >= g.threshold AND c.label) AS tp,
         count(c.id) FILTER (WHERE c.score >= g.threshold AND NOT c.label) AS fp,
         count(c.id) FILTER (WHERE c.score < g.threshold AND c.label) AS fn,
         count(c.id) FILTER (WHERE c.score < g.threshold AND NOT c.label) AS tn
  FROM g LEFT JOIN calib c ON true GROUP BY g.threshold
),
m AS (
  SELECT *, (fn * 5 + fp * 1)::DOUBLE AS cost,
         coalesce(tp / nullif(tp + fp, 0), 0.0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0.0) AS recall
  FROM c
)
SELECT threshold, tp::BIGINT AS tp, fp::BIGINT AS fp, fn::BIGINT AS fn, tn::BIGINT AS tn, cost,
       precision::DOUBLE AS precision, recall::DOUBLE AS recall,
       coalesce(2 * precision * recall / nullif(precision + recall, 0), 0.0)::DOUBLE AS f1
FROM m
"""

THRESHOLD_CHOICE_SQL = f"""
WITH s AS ({THRESHOLD_SWEEP_SQL})
SELECT * FROM (SELECT 'cost_optimal' AS rule, threshold, cost, f1 FROM s ORDER BY cost, threshold LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'f1_max', threshold, cost, f1 FROM s ORDER BY f1 DESC, threshold LIMIT 1)
UNION ALL
SELECT 'default', threshold, cost, f1 FROM s WHERE threshold = 0.5
"""

DECISION_TABLE_SQL = f"""
WITH pairs AS ({PAIRS_SQL}), test AS (SELECT * FROM pairs WHERE period = 'test'),
ch AS ({THRESHOLD_CHOICE_SQL}),
c AS (
  SELECT ch.rule, ch.threshold,
         count(t.id) FILTER (WHERE t.score >= ch.threshold AND t.label) AS tp,
         count(t.id) FILTER (WHERE t.score >= ch.threshold AND NOT t.label) AS fp,
         count(t.id) FILTER (WHERE t.score < ch.threshold AND t.label) AS fn,
         count(t.id) FILTER (WHERE t.score < ch.threshold AND NOT t.label) AS tn
  FROM ch LEFT JOIN test t ON true GROUP BY ch.rule, ch.threshold
),
m AS (SELECT *, coalesce(tp / nullif(tp + fp, 0), 0.0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0.0) AS recall FROM c)
SELECT rule, threshold, tp::BIGINT AS tp, fp::BIGINT AS fp, fn::BIGINT AS fn, tn::BIGINT AS tn,
       precision::DOUBLE AS precision, recall::DOUBLE AS recall,
       coalesce(2 * precision * recall / nullif(precision + recall, 0), 0.0)::DOUBLE AS f1,
       (5 * fn + fp)::DOUBLE AS cost, coalesce(fp / nullif(fp + tn, 0), 0.0)::DOUBLE AS fpr
FROM m
"""

_TEST_SWEEP_SQL = THRESHOLD_SWEEP_SQL.replace("period = 'calib'", "period = 'test'")

THRESHOLD_STABILITY_SQL = f"""
WITH cs AS ({THRESHOLD_SWEEP_SQL}), ts AS ({_TEST_SWEEP_SQL}),
ct AS (SELECT threshold FROM cs ORDER BY cost, threshold LIMIT 1),
tt AS (SELECT threshold FROM ts ORDER BY cost, threshold LIMIT 1)
SELECT ct.threshold AS calib_threshold, tt.threshold AS test_threshold,
       abs(round(ct.threshold * 100) - round(tt.threshold * 100))::INTEGER AS gap,
       abs(round(ct.threshold * 100) - round(tt.threshold * 100)) > 5 AS unstable,
       a.cost AS cost_at_calib, b.cost AS cost_at_test,
       CASE WHEN b.cost = 0 THEN NULL ELSE 100.0 * (a.cost - b.cost) / b.cost END::DOUBLE AS regret_pct
FROM ct, tt, ts a, ts b WHERE a.threshold = ct.threshold AND b.threshold = tt.threshold
"""

CONFORMAL_QUANTILE_SQL = f"""
WITH pairs AS ({PAIRS_SQL}),
nc AS (SELECT CASE WHEN label THEN 1.0 - score ELSE score END AS nc FROM pairs WHERE period = 'calib'),
r AS (SELECT count(*) AS n, ceil((count(*) + 1) * 0.90::DECIMAL(4, 2))::BIGINT AS rank FROM nc),
o AS (SELECT nc, row_number() OVER (ORDER BY nc) AS rn FROM nc)
SELECT r.n::BIGINT AS n, r.rank, coalesce((SELECT nc FROM o WHERE rn = r.rank), 1.0)::DOUBLE AS q FROM r
"""

CONFORMAL_COVERAGE_SQL = f"""
WITH pairs AS ({PAIRS_SQL}), q AS (SELECT q FROM ({CONFORMAL_QUANTILE_SQL})),
t AS (
  SELECT p.label, p.score <= q.q AS in0, 1.0 - p.score <= q.q AS in1
  FROM pairs p, q WHERE p.period = 'test'
),
c AS (
  SELECT count(*) AS n, avg(CASE WHEN label THEN in1 ELSE in0 END::INTEGER) AS coverage,
         avg((NOT in0 AND NOT in1)::INTEGER) AS share_empty, avg((in0 AND in1)::INTEGER) AS share_both
  FROM t
)
SELECT n::BIGINT AS n, coverage::DOUBLE AS coverage, coalesce(coverage >= 0.9 - 0.02, false) AS passes,
       coalesce(coverage > 0.9 + 0.05, false) AS over_covered, share_empty::DOUBLE AS share_empty,
       share_both::DOUBLE AS share_both
FROM c
"""

WORST_FALSE_NEGATIVES_SQL = f"""
WITH pairs AS ({PAIRS_SQL})
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY score, id)::INTEGER AS rank, id, nct_id, score, top_shap_feature
  FROM pairs WHERE period = 'test' AND label AND score < 0.16
) WHERE rank <= 20
"""

CONFIDENT_EXAMPLES_SQL = f"""
WITH pairs AS ({PAIRS_SQL}), t AS (SELECT * FROM pairs WHERE period = 'test'),
k AS (
  SELECT 'true_positive' AS kind, row_number() OVER (ORDER BY score DESC, id) AS rank, id, nct_id, score
    FROM t WHERE score >= 0.16 AND label
  UNION ALL
  SELECT 'true_negative', row_number() OVER (ORDER BY score, id), id, nct_id, score FROM t WHERE score < 0.16 AND NOT label
  UNION ALL
  SELECT 'worst_miss', row_number() OVER (ORDER BY score, id), id, nct_id, score FROM t WHERE score < 0.16 AND label
)
SELECT kind, rank::INTEGER AS rank, id, nct_id, score FROM k
WHERE (kind = 'worst_miss' AND rank <= 1) OR (kind <> 'worst_miss' AND rank <= 2)
"""

ERROR_THEMES_SQL = f"""
WITH pairs AS ({PAIRS_SQL}), m AS (SELECT * FROM pairs WHERE period = 'test' AND label AND score < 0.16)
SELECT top_shap_feature, count(*)::BIGINT AS n_misses, (count(*) / (SELECT count(*) FROM m))::DOUBLE AS share
FROM m GROUP BY top_shap_feature
"""

CALIBRATION_BY_MONTH_SQL = f"""
WITH pairs AS ({PAIRS_SQL}),
m AS (
  SELECT p.*, date_trunc('month', (l.created_at AT TIME ZONE 'UTC'))::DATE AS month
  FROM pairs p JOIN prediction_log l USING (id) WHERE l.created_at IS NOT NULL
),
b AS (SELECT month, {BIN_SQL_EXPR} AS bin, count(*) AS nb, avg(score) AS ms, avg(label::INTEGER) AS pr FROM m GROUP BY 1, 2),
e AS (SELECT month, sum(nb * abs(pr - ms)) / sum(nb) AS ece FROM b GROUP BY 1)
SELECT m.month, count(*)::BIGINT AS n, avg(score)::DOUBLE AS mean_score, avg(label::INTEGER)::DOUBLE AS positive_rate,
       any_value(e.ece)::DOUBLE AS ece
FROM m JOIN e USING (month) GROUP BY m.month
"""

# The drift run in force for each prediction: the newest run (by created_at, then id)
# created at or before the prediction, found by comparing each prediction with every run.
_VERDICT_IN_FORCE_SQL = """
cand AS (
  SELECT p.id AS pid, r.id AS drift_run_id, r.created_at AS drift_run_at, r.drifted, r.drift_share,
         row_number() OVER (PARTITION BY p.id ORDER BY r.created_at DESC, r.id DESC) AS rn
  FROM prediction_log p JOIN drift_runs r ON r.created_at <= p.created_at
),
force AS (SELECT * FROM cand WHERE rn = 1)
"""

_VERDICT_EXPR = """CASE WHEN f.drift_run_id IS NULL THEN 'no_verdict'
            WHEN coalesce(f.drifted, false) THEN 'drifted' ELSE 'not_drifted' END"""

PREDICTION_DRIFT_CONTEXT_SQL = f"""
WITH {_VERDICT_IN_FORCE_SQL}
SELECT p.id, p.nct_id, p.model_version, p.proba::DOUBLE AS score, p.created_at,
       f.drift_run_id, f.drift_run_at, f.drifted, f.drift_share, {_VERDICT_EXPR} AS verdict
FROM prediction_log p LEFT JOIN force f ON f.pid = p.id
"""

OUTCOMES_BY_DRIFT_VERDICT_SQL = f"""
WITH {_VERDICT_IN_FORCE_SQL},
base AS ({PAIRS_SQL}),
pairs AS (SELECT b.*, {_VERDICT_EXPR} AS verdict FROM base b LEFT JOIN force f ON f.pid = b.id),
s AS (SELECT verdict, score, count(*) FILTER (WHERE label) AS pos FROM pairs GROUP BY 1, 2),
prec AS (
  SELECT s.verdict, s.score, s.pos, count(*) FILTER (WHERE p.label) / count(*) AS precision
  FROM s JOIN pairs p ON p.verdict = s.verdict AND p.score >= s.score
  GROUP BY 1, 2, 3
),
tot AS (
  SELECT verdict, count(*) AS n, count(*) FILTER (WHERE label) AS n_pos, count(*) FILTER (WHERE NOT label) AS n_neg,
         avg(label::INTEGER) AS prevalence, avg(score) AS mean_score
  FROM pairs GROUP BY 1
),
ap AS (SELECT verdict, sum(pos * precision) AS w FROM prec GROUP BY 1),
auc AS (
  SELECT a.verdict, sum(CASE WHEN a.score > b.score THEN 1.0 WHEN a.score = b.score THEN 0.5 ELSE 0.0 END) AS w
  FROM pairs a JOIN pairs b ON a.verdict = b.verdict AND a.label AND NOT b.label
  GROUP BY 1
),
bins AS (
  SELECT verdict, {BIN_SQL_EXPR} AS bin, count(*) AS nb, avg(score) AS ms, avg(label::INTEGER) AS pr
  FROM pairs GROUP BY 1, 2
),
ece AS (SELECT verdict, sum(nb * abs(pr - ms)) / sum(nb) AS ece FROM bins GROUP BY 1)
SELECT t.verdict, t.n::BIGINT AS n, t.prevalence::DOUBLE AS prevalence, t.mean_score::DOUBLE AS mean_score,
       CASE WHEN t.n_pos > 0 THEN ap.w / t.n_pos END::DOUBLE AS average_precision,
       CASE WHEN t.n_pos > 0 AND t.n_neg > 0 THEN coalesce(auc.w, 0) / (t.n_pos * t.n_neg) END::DOUBLE AS roc_auc,
       ece.ece::DOUBLE AS ece
FROM tot t LEFT JOIN ap USING (verdict) LEFT JOIN auc USING (verdict) LEFT JOIN ece USING (verdict)
"""
