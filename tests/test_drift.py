import json
import math

import numpy as np
import pytest

from riskframe.functions import stats


def _frame(spark, rows):
    return spark.createDataFrame([(json.dumps(r),) for r in rows], "features string")


def _ecdf_gap(a, b):
    vals = np.union1d(a, b)
    fa = np.searchsorted(np.sort(a), vals, side="right") / len(a)
    fb = np.searchsorted(np.sort(b), vals, side="right") / len(b)
    gap = np.abs(fa - fb)
    return gap.max(), float(np.sum(gap[:-1] * np.diff(vals)))


def test_tail_probabilities():
    assert stats.chi2_sf(3.841458820694124, 1) == pytest.approx(0.05, abs=1e-9)
    assert stats.chi2_sf(18.307038053275146, 10) == pytest.approx(0.05, abs=1e-9)
    assert stats.normal_two_sided(1.959963984540054) == pytest.approx(0.05, abs=1e-12)
    assert stats.kolmogorov_sf(1.3580986393225507) == pytest.approx(0.05, abs=1e-6)
