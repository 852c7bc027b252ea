import pytest

from riskframe.plans import warehouse as W
from riskframe.plans import warehouse_sql as S
from tests.helpers import assert_same, duck

CASES = [
    ("sponsor_point_in_time_history", W.sponsor_point_in_time_history, S.SPONSOR_HISTORY_SQL),
    ("condition_point_in_time_count", W.condition_point_in_time_count, S.CONDITION_COUNT_SQL),
    ("trusted_completion_dates", W.trusted_completion_dates, S.TRUSTED_COMPLETION_SQL),
    ("eligibility_text_features", W.eligibility_text_features, S.TEXT_FEATURES_SQL),
    ("raw_feature_snapshot", W.build_raw_features, S.RAW_FEATURES_SQL),
    ("filter_funnel", W.filter_funnel, S.FILTER_FUNNEL_SQL),
    ("null_profile", W.null_profile, S.NULL_PROFILE_SQL),
    ("pre_outcome_population", W.pre_outcome_population, S.PRE_OUTCOME_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_dir, name, job, sql):
    assert_same(job(spark, data_dir), duck(data_dir), sql)
