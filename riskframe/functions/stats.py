"""Tail probabilities of the test statistics, for the one row per feature a drift test yields.

Spark has no incomplete gamma or Kolmogorov distribution, so the statistics are
computed in Spark and these series finish them, vectorised over Arrow batches.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

try:
    from pyspark import cloudpickle as _cloudpickle

    # Ship these helpers with the UDF so executors need not have the package installed.
    _cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError):
    pass


def _gammaincc(a: float, x: float) -> float:
    """Regularised upper incomplete gamma Q(a, x) by series or continued fraction."""
    if x <= 0:
        return 1.0
    if math.isinf(x):
        return 0.0
    lg = math.lgamma(a)
    if x < a + 1:
        term = 1.0 / a
        total = term
        ap = a
        for _ in range(10000):
            ap += 1
            term *= x / ap
            total += term
            if abs(term) < abs(total) * 1e-15:
                break
        return max(0.0, 1.0 - total * math.exp(-x + a * math.log(x) - lg))
    b = x + 1 - a
    c = 1.0 / 1e-300
    d = 1.0 / b
    h = d
    for i in range(1, 10000):
        an = -i * (i - a)
        b += 2
        d = an * d + b
        if abs(d) < 1e-300:
            d = 1e-300
        c = b + an / c
        if abs(c) < 1e-300:
            c = 1e-300
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1) < 1e-15:
            break
    return min(1.0, math.exp(-x + a * math.log(x) - lg) * h)


def chi2_sf(stat: float, dof: float) -> float:
    if stat is None or dof is None or math.isnan(stat) or dof <= 0:
        return float("nan")
    return _gammaincc(dof / 2.0, stat / 2.0)


def kolmogorov_sf(lam: float) -> float:
    """P(K > lam) of the Kolmogorov distribution."""
    if lam < 1e-3:
        return 1.0
    total = 0.0
    for j in range(1, 101):
        term = 2 * (-1) ** (j - 1) * math.exp(-2 * j * j * lam * lam)
        total += term
        if abs(term) < 1e-16:
            break
    return min(1.0, max(0.0, total))


def ks_pvalue(d: float, n: float, m: float) -> float:
    """Asymptotic two-sided p-value of the two-sample statistic ``d`` for sizes ``n`` and ``m``."""
    if d is None or not n or not m:
        return float("nan")
    en = math.sqrt(n * m / (n + m))
    return kolmogorov_sf((en + 0.12 + 0.11 / en) * d)


def normal_two_sided(z: float) -> float:
    if z is None or math.isnan(z):
        return float("nan")
    return math.erfc(abs(z) / math.sqrt(2.0))


@F.pandas_udf(DoubleType())
def p_value_udf(method: pd.Series, stat: pd.Series, a: pd.Series, b: pd.Series) -> pd.Series:
    """p-value per row: ``ks`` (a, b = sample sizes), ``chi_square`` (a = degrees of freedom), ``proportion_z``."""
    out = np.full(len(method), np.nan)
    for i, (m, s, x, y) in enumerate(zip(method, stat, a, b)):
        if s is None or (isinstance(s, float) and math.isnan(s)):
            continue
        if m == "ks":
            out[i] = ks_pvalue(float(s), float(x), float(y))
        elif m == "chi_square":
            out[i] = chi2_sf(float(s), float(x))
        elif m == "proportion_z":
            out[i] = normal_two_sided(float(s))
    return pd.Series(out)


@F.pandas_udf(ArrayType(DoubleType()))
def poisson_draws_udf(seed: pd.Series, cell: pd.Series, mean: pd.Series, n: pd.Series) -> pd.Series:
    """Per row, ``n`` Poisson(mean) draws (one per replicate) from a generator seeded by (seed, cell).

    One generator per cell draws every replicate's weight in a single vectorised call, so the
    draws depend only on the seed and the cell, never on how rows are partitioned.
    """
    out = []
    for s, c, m, k in zip(seed, cell, mean, n):
        k = int(k)
        if m and m > 0:
            out.append(np.random.default_rng([int(s), int(c)]).poisson(float(m), size=k).astype(np.float64))
        else:
            out.append(np.zeros(k))
    return pd.Series(out)
