"""Reference SQL (DuckDB) for the review jobs, written in the naive form."""

from riskframe.plans.warehouse_sql import TRUSTED_COMPLETION_SQL

OUTCOME_MATURITY_SQL = f"""
WITH done AS ({TRUSTED_COMPLETION_SQL}),
t AS (
  SELECT year(start_date)::INTEGER AS start_year, start_date, overall_status, d.trusted_completion_date AS done
  FROM trials JOIN done d USING (nct_id)
  WHERE phase IN ('PHASE2', 'PHASE3', 'PHASE2|PHASE3') AND start_date >= DATE '1990-01-01'
),
c AS (
  SELECT start_year, a::INTEGER AS age_years, count(*) AS n_trials,
         count(*) FILTER (done < start_date + to_years(a::INTEGER) AND overall_status = 'COMPLETED') AS n_completed,
         count(*) FILTER (done < start_date + to_years(a::INTEGER)
                          AND overall_status IN ('TERMINATED', 'WITHDRAWN', 'SUSPENDED')) AS n_stopped
  FROM t JOIN range(1, 60) r(a) ON make_date(start_year + 1 + a, 1, 1) <= DATE '2026-01-01'
  GROUP BY ALL
)
SELECT *, n_stopped / nullif(n_completed + n_stopped, 0) AS stopped_share FROM c
"""
