"""Upper-tail probabilities of the F, Student t and chi-squared distributions.

Hypothesis tests aggregate their rows in Spark down to a statistic and degrees
of freedom; these helpers turn that one aggregated row into a p-value.  They
follow the textbook continued-fraction and series expansions of the regularised
incomplete beta and gamma functions (Abramowitz and Stegun 6.5 and 26.5; Press
et al., Numerical Recipes, 6.2 and 6.4).  The pandas UDF wrappers keep the test
a lazy DataFrame plan: they run on the single aggregated row only.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_EPS = 1e-15
_TINY = 1e-300
_MAX_ITER = 100_000


def _beta_continued_fraction(a: float, b: float, x: float) -> float:
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c = 1.0
    d = 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > _TINY else _TINY)
    h = d
    for m in range(1, _MAX_ITER):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = 1.0 + aa / c
        c = c if abs(c) > _TINY else _TINY
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = 1.0 + aa / c
        c = c if abs(c) > _TINY else _TINY
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < _EPS:
            break
    return h


def regularized_beta(a: float, b: float, x: float) -> float:
    """I_x(a, b), the regularised incomplete beta function."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    ln_front = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    if x < (a + 1.0) / (a + b + 2.0):
        return math.exp(ln_front) * _beta_continued_fraction(a, b, x) / a
    return 1.0 - math.exp(ln_front) * _beta_continued_fraction(b, a, 1.0 - x) / b


def regularized_gamma_upper(a: float, x: float) -> float:
    """Q(a, x) = Gamma(a, x) / Gamma(a), the regularised upper incomplete gamma."""
    if x <= 0.0:
        return 1.0
    ln_front = -x + a * math.log(x) - math.lgamma(a)
    if x < a + 1.0:
        term = total = 1.0 / a
        ap = a
        for _ in range(_MAX_ITER):
            ap += 1.0
            term *= x / ap
            total += term
            if abs(term) < abs(total) * _EPS:
                break
        return max(0.0, 1.0 - total * math.exp(ln_front))
    b = x + 1.0 - a
    c = 1.0 / _TINY
    d = 1.0 / b
    h = d
    for i in range(1, _MAX_ITER):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = b + an / c
        c = c if abs(c) > _TINY else _TINY
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < _EPS:
            break
    return math.exp(ln_front) * h


def _valid(*xs) -> bool:
    return all(x is not None and not (isinstance(x, float) and math.isnan(x)) for x in xs)


def f_sf(stat: float, df1: float, df2: float) -> float | None:
    """P(F > stat) for the F distribution with (df1, df2) degrees of freedom."""
    if not _valid(stat, df1, df2) or df1 <= 0 or df2 <= 0:
        return None
    if math.isinf(stat):
        return 0.0
    if stat <= 0:
        return 1.0
    return regularized_beta(df2 / 2.0, df1 / 2.0, df2 / (df2 + df1 * stat))


def t_two_sided(stat: float, df: float) -> float | None:
    """P(|T| > |stat|) for Student's t with df degrees of freedom."""
    if not _valid(stat, df) or df <= 0:
        return None
    if math.isinf(stat):
        return 0.0
    return regularized_beta(df / 2.0, 0.5, df / (df + stat * stat))


def chi2_sf(stat: float, df: float) -> float | None:
    """P(X > stat) for chi-squared with df degrees of freedom."""
    if not _valid(stat, df) or df <= 0:
        return None
    if math.isinf(stat):
        return 0.0
    return regularized_gamma_upper(df / 2.0, stat / 2.0)


def _series_map(fn, *cols: pd.Series) -> pd.Series:
    rows = zip(*[c.astype("float64") for c in cols])
    return pd.Series([fn(*r) for r in rows], dtype="float64")


@F.pandas_udf(T.DoubleType())
def _f_sf_udf(stat: pd.Series, df1: pd.Series, df2: pd.Series) -> pd.Series:
    return _series_map(f_sf, stat, df1, df2)


@F.pandas_udf(T.DoubleType())
def _t_two_sided_udf(stat: pd.Series, df: pd.Series) -> pd.Series:
    return _series_map(t_two_sided, stat, df)


@F.pandas_udf(T.DoubleType())
def _chi2_sf_udf(stat: pd.Series, df: pd.Series) -> pd.Series:
    return _series_map(chi2_sf, stat, df)


def f_upper_tail(stat: Column, df1: Column, df2: Column) -> Column:
    """Column of F upper-tail probabilities (apply to aggregated rows)."""
    return _f_sf_udf(stat.cast("double"), df1.cast("double"), df2.cast("double"))


def t_two_sided_p(stat: Column, df: Column) -> Column:
    """Column of two-sided Student t p-values (apply to aggregated rows)."""
    return _t_two_sided_udf(stat.cast("double"), df.cast("double"))


def chi2_upper_tail(stat: Column, df: Column) -> Column:
    """Column of chi-squared upper-tail probabilities (apply to aggregated rows)."""
    return _chi2_sf_udf(stat.cast("double"), df.cast("double"))
