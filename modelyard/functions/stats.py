"""Tail probabilities for test statistics, as vectorised pandas UDFs.

They run on the one-row-per-test summaries, never on row-level data.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType


def _gamma_q(a: float, x: float) -> float:
    """Regularised upper incomplete gamma Q(a, x) (series below a+1, continued fraction above)."""
    if x <= 0:
        return 1.0
    gln = math.lgamma(a)
    if x < a + 1.0:
        term = total = 1.0 / a
        ap = a
        for _ in range(10000):
            ap += 1.0
            term *= x / ap
            total += term
            if abs(term) < abs(total) * 1e-15:
                break
        return max(0.0, 1.0 - total * math.exp(-x + a * math.log(x) - gln))
    b = x + 1.0 - a
    c = 1.0 / 1e-300
    d = 1.0 / b
    h = d
    for i in range(1, 10000):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = 1e-300 if abs(d) < 1e-300 else d
        c = b + an / c
        c = 1e-300 if abs(c) < 1e-300 else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return min(1.0, math.exp(-x + a * math.log(x) - gln) * h)


def chi2_sf_value(stat: float | None, dof: float | None) -> float | None:
    if stat is None or dof is None or np.isnan(stat) or dof <= 0:
        return None
    return _gamma_q(dof / 2.0, stat / 2.0)


def normal_two_sided_value(z: float | None) -> float | None:
    if z is None or np.isnan(z):
        return None
    return math.erfc(abs(z) / math.sqrt(2.0))


def ks_pvalue_value(d: float | None, ne: float | None) -> float | None:
    """Asymptotic two-sample Kolmogorov-Smirnov p-value, clipped to [0, 1]."""
    if d is None or ne is None or np.isnan(d):
        return None
    lam2 = ne * d * d
    if lam2 == 0:
        return 1.0
    if lam2 < 1:  # the usual series converges slowly here; this one gives the same function
        below = sum(math.exp(-((2 * k - 1) * math.pi) ** 2 / (8.0 * lam2)) for k in range(1, 6))
        return min(1.0, max(0.0, 1.0 - math.sqrt(2.0 * math.pi / lam2) * below))
    total = sum((-1) ** (k - 1) * math.exp(-2.0 * k * k * lam2) for k in range(1, 8))
    return min(1.0, max(0.0, 2.0 * total))


def _vectorise(fn):
    def run(*cols: pd.Series) -> pd.Series:
        out = [fn(*[None if (v is None or (isinstance(v, float) and np.isnan(v))) else float(v) for v in vals])
               for vals in zip(*cols)]
        return pd.Series([np.nan if v is None else v for v in out], dtype="float64")
    return run


chi2_sf = F.pandas_udf(_vectorise(chi2_sf_value), DoubleType())
normal_two_sided = F.pandas_udf(_vectorise(normal_two_sided_value), DoubleType())
ks_pvalue = F.pandas_udf(_vectorise(ks_pvalue_value), DoubleType())
