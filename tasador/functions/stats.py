"""Distribution tail probabilities for drift tests.

Spark SQL has no incomplete gamma or Kolmogorov function, so the p-values
are computed in Python from the few aggregated statistic rows (one per
segment and column) by an Arrow-batched pandas UDF; every statistic itself
is computed by Spark.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _gamma_series(a: float, x: float) -> float:
    term = total = 1.0 / a
    ap = a
    for _ in range(10000):
        ap += 1.0
        term *= x / ap
        total += term
        if abs(term) < abs(total) * 1e-16:
            break
    return total * math.exp(-x + a * math.log(x) - math.lgamma(a))


def _gamma_cf(a: float, x: float) -> float:
    tiny = 1e-300
    b = x + 1.0 - a
    c = 1.0 / tiny
    d = 1.0 / b
    h = d
    for i in range(1, 10000):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-16:
            break
    return math.exp(-x + a * math.log(x) - math.lgamma(a)) * h


def chi2_sf(x: float, dof: float) -> float:
    """P(X >= x) for a chi-square variable with ``dof`` degrees of freedom."""
    if x is None or dof is None or math.isnan(x) or dof <= 0:
        return float("nan")
    if x <= 0:
        return 1.0
    if math.isinf(x):
        return 0.0
    a, y = dof / 2.0, x / 2.0
    if y < a + 1.0:
        return max(0.0, 1.0 - _gamma_series(a, y))
    return _gamma_cf(a, y)


def kolmogorov_sf(z: float) -> float:
    """P(K > z) for the Kolmogorov distribution (asymptotic two-sided KS)."""
    if z is None or math.isnan(z):
        return float("nan")
    if z <= 0:
        return 1.0
    if z < 1.18:
        # Theta-function form, fast for small z.
        s = 0.0
        for k in range(1, 200):
            t = math.exp(-((2 * k - 1) ** 2) * math.pi ** 2 / (8 * z * z))
            s += t
            if t < 1e-18:
                break
        return max(0.0, 1.0 - math.sqrt(2 * math.pi) / z * s)
    s = 0.0
    for k in range(1, 200):
        t = math.exp(-2.0 * k * k * z * z)
        s += (-1) ** (k - 1) * t
        if t < 1e-18:
            break
    return min(1.0, max(0.0, 2.0 * s))


def normal_two_sided(z: float) -> float:
    """2 * (1 - Phi(|z|))."""
    if z is None or math.isnan(z):
        return float("nan")
    return math.erfc(abs(z) / math.sqrt(2.0))


@F.pandas_udf(T.DoubleType())
def _p_value(kind: pd.Series, stat: pd.Series, dof: pd.Series) -> pd.Series:
    out = []
    for k, s, d in zip(kind, stat, dof):
        if s is None or pd.isna(s):
            out.append(None)
        elif k == "ks":
            out.append(kolmogorov_sf(float(s)))
        elif k == "chi2":
            out.append(chi2_sf(float(s), float(d)))
        elif k == "z":
            out.append(normal_two_sided(float(s)))
        else:
            out.append(None)
    return pd.Series(out, dtype="float64")


def p_value(kind: Column, stat: Column, dof: Column) -> Column:
    """p-value of a 'ks' (statistic sqrt(en)*D), 'chi2' or 'z' test."""
    return _p_value(kind, stat.cast("double"), dof.cast("double"))
