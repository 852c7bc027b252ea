import pytest

from riskframe.plans import monitoring as M
from riskframe.plans import monitoring_sql as S
from riskframe.plans import warehouse as W
from riskframe.plans import warehouse_sql as WS
from tests.helpers import assert_same, duck

CASES = [
    ("split_summary", M.split_summary, S.SPLIT_SUMMARY_SQL),
    ("class_balance", M.class_balance, S.CLASS_BALANCE_SQL),
    ("label_crosscheck", M.label_crosscheck, S.LABEL_CROSSCHECK_SQL),
    ("base_rate_shift", M.base_rate_shift, S.BASE_RATE_SHIFT_SQL),
    ("period_overlap", M.period_overlap, S.PERIOD_OVERLAP_SQL),
    ("latest_drift_verdict", M.latest_drift_verdict, S.LATEST_DRIFT_VERDICT_SQL),
    ("prediction_log_daily", M.prediction_log_daily, S.PREDICTION_LOG_DAILY_SQL),
    ("band_width_summary", M.band_width_summary, S.BAND_WIDTH_SUMMARY_SQL),
    ("probability_wording", M.probability_wording, S.PROBABILITY_WORDING_SQL),
    ("duplicate_inputs_audit", M.duplicate_inputs_audit, S.DUPLICATE_INPUTS_AUDIT_SQL),
    ("request_arrival_audit", M.request_arrival_audit, S.REQUEST_ARRIVAL_AUDIT_SQL),
    ("recent_predictions", M.recent_predictions, S.RECENT_PREDICTIONS_SQL),
    ("lookup_by_key", M.lookup_by_key, S.LOOKUP_BY_KEY_SQL),
    ("training_feature_key_audit", M.training_feature_key_audit, S.TRAINING_FEATURE_KEY_AUDIT_SQL),
    ("label_rate_psi", M.label_rate_psi, S.LABEL_RATE_PSI_SQL),
    ("psi_sensitivity", M.psi_sensitivity, S.PSI_SENSITIVITY_SQL),
    ("factor_bands", M.factor_bands, S.FACTOR_BANDS_SQL),
    ("label_rate_by_period", W.label_rate_by_period, WS.LABEL_RATE_BY_PERIOD_SQL),
    ("condition_vocabulary", W.condition_vocabulary, WS.CONDITION_VOCABULARY_SQL),
    ("frozen_medians", W.frozen_medians, WS.FROZEN_MEDIANS_SQL),
    ("imputation_counts", W.imputation_counts, WS.IMPUTATION_COUNTS_SQL),
    ("hindsight_gap", W.hindsight_gap, WS.HINDSIGHT_GAP_SQL),
    ("registry_completion_parse", W.registry_completion_parse, WS.REGISTRY_COMPLETION_PARSE_SQL),
    ("registry_payload_audit", W.registry_payload_audit, WS.REGISTRY_PAYLOAD_AUDIT_SQL),
    ("target_leak_scan", W.target_leak_scan, WS.TARGET_LEAK_SCAN_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_dir, name, job, sql):
    assert_same(job(spark, data_dir), duck(data_dir), sql)
