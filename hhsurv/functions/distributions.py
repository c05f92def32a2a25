"""Tail probabilities for the handful of summary statistics a model reports.

These run on the driver over a few scalars (one per coefficient or test). Each
follows from the density itself: the chi-square tail of whole degrees of freedom
is a finite sum, and Student's t is integrated over the angle whose tangent is
t / sqrt(df).
"""

from __future__ import annotations

import math

import numpy as np


def normal_two_sided_p(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2.0))


def chi2_sf(x: float, df: int) -> float:
    """Upper tail of the chi-square distribution with whole degrees of freedom.

    Integrating by parts lowers df by two at a time, down to an exponential (even
    df) or a normal tail (odd df); each step adds one term.
    """
    if x is None or math.isnan(x) or df <= 0:
        return float("nan")
    if x <= 0:
        return 1.0
    half = x / 2.0
    start = 0.5 if df % 2 else 0.0
    tail = math.erfc(math.sqrt(half)) if df % 2 else 0.0
    powers = (start + k for k in range(int(df) // 2))
    return min(1.0, tail + math.fsum(math.exp(p * math.log(half) - half - math.lgamma(p + 1.0)) for p in powers))


def t_two_sided_p(t: float, df: float) -> float:
    """Two-sided p-value of Student's t, by Gauss-Legendre quadrature.

    The density is a power of the angle's cosine. It is taken relative to its value
    at the angle of t, so that tiny tails keep their precision, up to where it has
    fallen below exp(-50) or the right angle comes.
    """
    if t is None or math.isnan(t) or df <= 0:
        return float("nan")
    slope = abs(t) / math.sqrt(df)
    angle, power = math.atan(slope), df - 1.0
    reach = math.pi / 2 - angle
    if power > 0:
        reach = min(reach, 100.0 / power / (slope + math.sqrt(slope * slope + 100.0 / power)))
    if reach <= 0:
        return 0.0
    nodes, weights = np.polynomial.legendre.leggauss(32)
    edges = np.linspace(0.0, reach, 17)
    step = edges[1] / 2
    beyond = (edges[:-1, None] + step * (nodes + 1)).ravel()
    ratio = np.maximum(np.cos(beyond) - slope * np.sin(beyond), 0.0) ** power
    area = float((np.tile(weights, 16) * ratio).sum() * step)
    log_density = math.lgamma((df + 1) / 2) - math.lgamma(df / 2) - math.log(math.pi) / 2 - power / 2 * math.log1p(slope * slope)
    return min(1.0, 2.0 * area * math.exp(log_density))
