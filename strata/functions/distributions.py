"""Tail probabilities and quantiles of the t, F and chi-square distributions.

Model summaries need a handful of these values, one per coefficient or model. Spark ships
Apache Commons Math, which computes them in the driver's JVM.
"""

from __future__ import annotations

import math

from pyspark import SparkContext


def _distributions():
    return SparkContext.getOrCreate()._jvm.org.apache.commons.math3.distribution


def t_two_sided_p(t: float, df: float) -> float:
    """P(|T| >= |t|) for Student's t with ``df`` degrees of freedom."""
    if t is None or math.isnan(t) or df <= 0:
        return float("nan")
    return 2.0 * _distributions().TDistribution(float(df)).cumulativeProbability(-abs(float(t)))


def f_upper_p(f: float, df1: float, df2: float) -> float:
    """P(F >= f) for the F distribution with (df1, df2) degrees of freedom."""
    if f is None or math.isnan(f) or df1 <= 0 or df2 <= 0:
        return float("nan")
    # 1/F has the degrees swapped; its lower tail keeps small probabilities exact
    if f <= 0:
        return 1.0
    return _distributions().FDistribution(float(df2), float(df1)).cumulativeProbability(1.0 / float(f))


def chi2_quantile(p: float, k: int) -> float:
    """The ``p`` quantile of the chi-square distribution with ``k`` degrees of freedom."""
    return _distributions().ChiSquaredDistribution(float(k)).inverseCumulativeProbability(float(p))
