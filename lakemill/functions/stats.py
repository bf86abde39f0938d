"""Distribution tails for test statistics, as vectorized pandas UDFs.

They run on the few rows left after aggregation (one per feature or slice),
so numpy inside the task is cheap.  The formulas are the standard ones: the
regularized upper incomplete gamma function (series and continued fraction)
for chi-squared tails, the complementary error function for normal tails,
the Kolmogorov series for the large-sample KS p-value, and the
hypergeometric distribution for Fisher's exact test.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

_EPS = 1e-15
_TINY = 1e-300


def _gamma_q(a: float, x: float) -> float:
    """Regularized upper incomplete gamma Q(a, x)."""
    if x <= 0:
        return 1.0
    log_front = -x + a * math.log(x) - math.lgamma(a)
    if x < a + 1:
        term = total = 1.0 / a
        ap = a
        for _ in range(10_000):
            ap += 1
            term *= x / ap
            total += term
            if abs(term) < abs(total) * _EPS:
                break
        return max(0.0, 1.0 - total * math.exp(log_front))
    b = x + 1 - a
    c = 1 / _TINY
    d = 1 / b
    h = d
    for i in range(1, 10_000):
        an = -i * (i - a)
        b += 2
        d = an * d + b
        d = _TINY if abs(d) < _TINY else d
        c = b + an / c
        c = _TINY if abs(c) < _TINY else c
        d = 1 / d
        delta = d * c
        h *= delta
        if abs(delta - 1) < _EPS:
            break
    return min(1.0, math.exp(log_front) * h)


def chi2_upper_tail(x: float, dof: float) -> float:
    """P(X >= x) for a chi-squared variable with ``dof`` degrees of freedom."""
    if x is None or dof is None or (isinstance(x, float) and math.isnan(x)):
        return float("nan")
    if dof <= 0:
        return 1.0
    return _gamma_q(dof / 2.0, x / 2.0)


def kolmogorov_p(z: float) -> float:
    """Large-sample two-sided KS p-value; 1 when z < 0.2."""
    if z is None or math.isnan(z):
        return float("nan")
    if z < 0.2:
        return 1.0
    k = np.arange(1, 101)
    total = 2.0 * np.sum((-1.0) ** (k - 1) * np.exp(-2.0 * k * k * z * z))
    return float(min(1.0, max(0.0, total)))


def normal_upper_tail(z: float) -> float:
    """P(Z >= z) for a standard normal variable."""
    return 0.5 * math.erfc(z / math.sqrt(2.0))


def fisher_exact_p(n00: int, n01: int, n10: int, n11: int, rel: float = 1e-7) -> float:
    """Two-sided Fisher exact p-value of a 2 x 2 table.

    Sums the probabilities of all tables with the same margins that are no
    more probable than the observed one.  The hypergeometric probabilities
    come from a running product of ratios, in log space.
    """
    r0 = n00 + n01
    c0 = n00 + n10
    n = n00 + n01 + n10 + n11
    lo, hi = max(0, c0 - (n - r0)), min(r0, c0)
    xs = np.arange(lo, hi + 1, dtype=np.float64)
    # log P(x) up to a constant: ratio P(x+1)/P(x) = (r0-x)(c0-x) / ((x+1)(n-r0-c0+x+1))
    ratios = np.log((r0 - xs[:-1]) * (c0 - xs[:-1])) - np.log((xs[:-1] + 1) * (n - r0 - c0 + xs[:-1] + 1))
    logp = np.concatenate([[0.0], np.cumsum(ratios)])
    logp -= logp.max()
    p = np.exp(logp)
    p /= p.sum()
    observed = p[n00 - lo]
    return float(min(1.0, p[p <= observed * (1 + rel)].sum()))


def _series(fn, *cols: pd.Series) -> pd.Series:
    out = [fn(*vals) if not any(pd.isna(v) for v in vals) else None for vals in zip(*cols)]
    return pd.Series(out, dtype="float64")


@pandas_udf(DoubleType())
def _chi2_udf(x: pd.Series, dof: pd.Series) -> pd.Series:
    return _series(chi2_upper_tail, x, dof)


@pandas_udf(DoubleType())
def _ks_udf(z: pd.Series) -> pd.Series:
    return _series(kolmogorov_p, z)


@pandas_udf(DoubleType())
def _normal_udf(z: pd.Series) -> pd.Series:
    return _series(normal_upper_tail, z)


@pandas_udf(DoubleType())
def _fisher_udf(a: pd.Series, b: pd.Series, c: pd.Series, d: pd.Series) -> pd.Series:
    return _series(lambda *v: fisher_exact_p(*[int(x) for x in v]), a, b, c, d)


def chi2_p(x: Column, dof: Column) -> Column:
    return _chi2_udf(x.cast("double"), dof.cast("double"))


def ks_p(z: Column) -> Column:
    return _ks_udf(z.cast("double"))


def normal_p(z: Column) -> Column:
    return _normal_udf(z.cast("double"))


def fisher_p(a: Column, b: Column, c: Column, d: Column) -> Column:
    return _fisher_udf(a.cast("bigint"), b.cast("bigint"), c.cast("bigint"), d.cast("bigint"))


__all__ = [
    "chi2_p", "chi2_upper_tail", "fisher_exact_p", "fisher_p", "kolmogorov_p", "ks_p",
    "normal_p", "normal_upper_tail",
]
