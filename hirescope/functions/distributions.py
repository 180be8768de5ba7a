"""Student t and Fisher F tail probabilities and quantiles.

Used only on aggregated statistics (a handful of numbers per test), never per
posting. Tail areas come from the regularized incomplete beta function,
evaluated with its continued fraction (modified Lentz method); quantiles are
found by bisection on the distribution function.
"""

from __future__ import annotations

import math

_EPS = 1e-15
_TINY = 1e-300


def _beta_fraction(a: float, b: float, x: float) -> float:
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > _TINY else _TINY)
    h = d
    for m in range(1, 10000):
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
        step = d * c
        h *= step
        if abs(step - 1.0) < _EPS:
            break
    return h


def incomplete_beta(a: float, b: float, x: float) -> float:
    """Regularized incomplete beta I_x(a, b) for a, b > 0 and 0 <= x <= 1."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    log_front = (math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                 + a * math.log(x) + b * math.log1p(-x))
    if x < (a + 1.0) / (a + b + 2.0):
        return math.exp(log_front) * _beta_fraction(a, b, x) / a
    return 1.0 - math.exp(log_front) * _beta_fraction(b, a, 1.0 - x) / b


def t_upper_tail(t: float, df: float) -> float:
    """P(T > t) for Student's t with ``df`` degrees of freedom."""
    tail = 0.5 * incomplete_beta(df / 2.0, 0.5, df / (df + t * t))
    return tail if t >= 0 else 1.0 - tail


def f_cdf(f: float, df1: float, df2: float) -> float:
    """P(F <= f) for Fisher's F with (df1, df2) degrees of freedom."""
    if f <= 0:
        return 0.0
    return incomplete_beta(df1 / 2.0, df2 / 2.0, df1 * f / (df1 * f + df2))


def f_upper_tail(f: float, df1: float, df2: float) -> float:
    """P(F > f), exact also where it is far smaller than the rounding of 1 - P(F <= f)."""
    if f <= 0:
        return 1.0
    return incomplete_beta(df2 / 2.0, df1 / 2.0, df2 / (df1 * f + df2))


def _bisect(cdf, target: float, lo: float, hi: float) -> float:
    while cdf(hi) < target:
        hi *= 2.0
    for _ in range(200):
        mid = 0.5 * (lo + hi)
        if cdf(mid) < target:
            lo = mid
        else:
            hi = mid
        if hi - lo <= 1e-13 * max(1.0, abs(hi)):
            break
    return 0.5 * (lo + hi)


def t_quantile(p: float, df: float) -> float:
    """The p quantile of Student's t, for 0.5 <= p < 1."""
    return _bisect(lambda x: 1.0 - t_upper_tail(x, df), p, 0.0, 8.0)


def f_quantile(p: float, df1: float, df2: float) -> float:
    """The p quantile of Fisher's F."""
    return _bisect(lambda x: f_cdf(x, df1, df2), p, 0.0, 8.0)
