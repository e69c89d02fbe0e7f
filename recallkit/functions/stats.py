"""Distribution tail probabilities as Column expressions.

Spark SQL has no gamma or beta functions, so these call the Commons Math
library that ships with Spark through `java_method`. The call runs on the
executors, row by row, but only on one-row-per-test result tables.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_GAMMA = "org.apache.commons.math3.special.Gamma"
_BETA = "org.apache.commons.math3.special.Beta"
_ERF = "org.apache.commons.math3.special.Erf"


def _call(cls: str, method: str, *args: Column) -> Column:
    return F.java_method(F.lit(cls), F.lit(method), *[a.cast("double") for a in args]).cast("double")


def chi2_upper_tail(stat: Column, df: Column) -> Column:
    """P(X >= stat) for a chi-square variable with `df` degrees of freedom;
    null when either input is null or df < 1."""
    ok = stat.isNotNull() & df.isNotNull() & (df >= 1)
    safe_stat = F.when(ok, F.greatest(stat, F.lit(0.0))).otherwise(F.lit(0.0))
    safe_df = F.when(ok, df).otherwise(F.lit(1))
    return F.when(ok, _call(_GAMMA, "regularizedGammaQ", safe_df / 2.0, safe_stat / 2.0))


def normal_two_sided(stat: Column) -> Column:
    """Two-sided p-value of a standard normal statistic; null for null."""
    return F.when(stat.isNotNull(), _call(_ERF, "erfc", F.abs(F.coalesce(stat, F.lit(0.0))) / F.sqrt(F.lit(2.0))))


def t_two_sided(stat: Column, df: Column) -> Column:
    """Two-sided p-value of a Student t statistic with `df` degrees of freedom."""
    ok = stat.isNotNull() & df.isNotNull() & (df >= 1) & ~F.isnan(stat)
    safe_stat = F.when(ok, stat).otherwise(F.lit(0.0))
    safe_df = F.when(ok, df).otherwise(F.lit(1)).cast("double")
    x = safe_df / (safe_df + safe_stat * safe_stat)
    return F.when(ok, _call(_BETA, "regularizedBeta", x, safe_df / 2.0, F.lit(0.5)))


def f_upper_tail(stat: Column, df: Column, residual_df: Column) -> Column:
    """P(X >= stat) for an F variable with `df` and `residual_df` degrees of freedom; null for a null statistic."""
    safe_stat, safe_df = F.coalesce(stat, F.lit(0.0)), F.greatest(df, F.lit(1)).cast("double")
    safe_residual = F.greatest(residual_df, F.lit(1)).cast("double")
    x = safe_residual / (safe_residual + safe_df * safe_stat)
    return F.when(stat.isNotNull(), _call(_BETA, "regularizedBeta", x, safe_residual / 2.0, safe_df / 2.0))


def binomial_two_sided_half(k: Column, n: Column) -> Column:
    """Two-sided p-value of a sign test: 2 * P(X <= min(k, n - k)) for
    X ~ Binomial(n, 1/2), capped at 1; null when n is 0 or null."""
    ok = n.isNotNull() & k.isNotNull() & (n > 0)
    low = F.least(k, n - k)
    safe_n = F.when(ok, n).otherwise(F.lit(1)).cast("double")
    safe_low = F.when(ok, low).otherwise(F.lit(0)).cast("double")
    # P(X <= m) = I_{1/2}(n - m, m + 1); at m = n the tail is 1.
    cdf = F.when(safe_low >= safe_n, F.lit(1.0)).otherwise(
        _call(_BETA, "regularizedBeta", F.lit(0.5), safe_n - safe_low, safe_low + 1.0)
    )
    return F.when(ok, F.least(F.lit(1.0), 2.0 * cdf))


def binomial_at_most(k: Column, n: Column, chance: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, chance), with 0 < chance < 1. Null when k or n is null.

    More than ten standard deviations from the mean it is taken as 0 or 1, so
    that a long list of values costs one comparison each."""
    k, n = k.cast("double"), n.cast("double")
    away = k - n * chance
    far = 10 * F.sqrt(n * (chance * (1 - chance))) + 10
    tail = _call(_BETA, "regularizedBeta", F.lit(1 - chance), n - k, k + 1.0)
    one, none = (k >= n) | (away > far), (k < 0) | (away < -far)
    return F.when(k.isNull() | n.isNull(), F.lit(None)).when(one, F.lit(1.0)).when(none, F.lit(0.0)).otherwise(tail)
