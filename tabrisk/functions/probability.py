"""Tail probabilities and probability mass functions, intended for aggregated data with one row per test."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import get, log, log1p, pandas_udf, when

from tabrisk.functions.literals import array_literal

_MAX_FRACTION_TERMS = 500
_NORMAL_APPROX_MIN_DF = 1e7
_STIRLING_SERIES_MIN_COUNT = 30

_erfc = np.vectorize(math.erfc, otypes=[float])
_lgamma = np.vectorize(math.lgamma, otypes=[float])


def normal_two_sided(z: Column) -> Column:
    """Return the two-sided p-value of ``z`` under the standard normal distribution."""

    @pandas_udf("double")
    def p_value_udf(z_scores: pd.Series) -> pd.Series:
        return pd.Series(_erfc(z_scores.abs() / math.sqrt(2)))

    return p_value_udf(z)


def student_two_sided(t: Column, freedom: Column) -> Column:
    """Return the two-sided p-value of ``t`` under Student's t-distribution with ``freedom`` degrees of freedom."""

    @pandas_udf("double")
    def p_value_udf(t_stats: pd.Series, dof: pd.Series) -> pd.Series:
        p_values = pd.Series(np.where(t_stats == 0, 1.0, np.nan))
        valid_mask = (np.isfinite(t_stats) & (t_stats != 0) & (dof > 0)).to_numpy()
        p_values[valid_mask] = _student_t_tail(
            t_stats.to_numpy()[valid_mask], dof.to_numpy()[valid_mask]
        )
        return p_values

    return p_value_udf(t, freedom.cast("double"))


def _student_t_tail(t: np.ndarray, freedom: np.ndarray) -> np.ndarray:
    """Evaluate the regularised incomplete beta function I_x(freedom/2, 1/2) at x = freedom / (freedom + t^2)."""
    a, odds = freedom / 2, t * t / freedom
    # For large a, use the asymptotic series of the log-gamma difference to avoid catastrophic cancellation.
    log_gamma_ratio = np.where(
        a < 500,
        _lgamma(a + 0.5) - _lgamma(a),
        np.log(a) / 2 - 1 / (8 * a) + 1 / (192 * a**3),
    )
    prefactor = np.exp(
        log_gamma_ratio - (a + 0.5) * np.log1p(odds) + np.log(odds / math.pi) / 2
    )
    in_tail = odds * (a + 1) > 1.5
    alpha = np.where(in_tail, a, 0.5)
    beta = np.where(in_tail, 0.5, a)
    beta_cdf = prefactor / (
        alpha
        * _beta_continued_fraction(alpha, beta, np.where(in_tail, 1, odds) / (1 + odds))
    )
    # With very large degrees of freedom, x is too close to 1 for a double, but a transformed t is effectively normal.
    normal_approx = _erfc(np.sqrt((a - 0.25) * np.log1p(odds)))
    return np.where(
        freedom > _NORMAL_APPROX_MIN_DF,
        normal_approx,
        np.where(in_tail, beta_cdf, 1 - beta_cdf),
    )


def _beta_continued_fraction(a: np.ndarray, b: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Evaluate the continued fraction 1 + d1/(1 + d2/(1 + ...)) of DLMF 8.17.22 by backward recurrence."""
    value = np.ones_like(x)
    for m in range(_MAX_FRACTION_TERMS // 2, -1, -1):
        value = 1 - (a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1) * value)
        if m:
            value = 1 + m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m) * value)
    return value


def binomial_log_pmf(successes: Column, trials: Column, rate: float) -> Column:
    """Return the log probability of exactly ``successes`` in ``trials`` with success probability ``rate``.

    The saddle-point form (Loader, 2000) avoids subtracting large log-factorials, so it is stable for any trial count.
    """
    if rate in (0, 1):
        return when(successes == trials * rate, 0.0).otherwise(float("-inf"))
    failures = trials - successes
    residual = successes - trials * rate
    deviance = successes * log1p(residual / (trials * rate)) + failures * log1p(
        -residual / (trials * (1 - rate))
    )
    corrections = (
        _stirling_error(trials) - _stirling_error(successes) - _stirling_error(failures)
    )
    return (
        when(successes == 0, trials * math.log1p(-rate))
        .when(failures == 0, trials * math.log(rate))
        .otherwise(
            corrections
            - deviance
            - log(2 * math.pi * successes * failures / trials) / 2
        )
    )


def _stirling_error(count: Column) -> Column:
    """Return log(count!) minus its Stirling approximation. ``count`` must be positive."""
    lookup_table = [
        math.lgamma(n + 1) - (n + 0.5) * math.log(n) + n - math.log(math.tau) / 2
        for n in range(1, _STIRLING_SERIES_MIN_COUNT)
    ]
    series = (
        F.pow(count, -1) / 12
        - F.pow(count, -3) / 360
        + F.pow(count, -5) / 1260
        - F.pow(count, -7) / 1680
    )
    tabulated = get(
        array_literal(lookup_table, "array<double>"), (count - 1).cast("int")
    )
    return when(count < _STIRLING_SERIES_MIN_COUNT, tabulated).otherwise(series)
