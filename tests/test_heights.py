"""Height regressions against NumPy least squares and DuckDB."""

from __future__ import annotations

import math

import numpy as np
import pytest

from strata.functions import distributions as dist
from tests.oracle import check


def test_distribution_values(spark):
    # two-sided 5% critical values of t(10) and F(1, 10), and chi-square quantiles
    assert abs(dist.t_two_sided_p(2.2281388519649385, 10) - 0.05) < 1e-10
    assert abs(dist.f_upper_p(4.9646027437307145, 1, 10) - 0.05) < 1e-10
    assert abs(dist.chi2_quantile(0.95, 1) - 3.841458820694124) < 1e-9
    assert abs(dist.chi2_quantile(0.95, 9) - 16.918977604620448) < 1e-9
    assert dist.t_two_sided_p(0.0, 5) == pytest.approx(1.0)


def _design(pdf, xs):
    rows = pdf.dropna(subset=["Height_feet"] + xs)
    X = np.column_stack([np.ones(len(rows))] + [rows[x].to_numpy(float) for x in xs])
    return X, rows["Height_feet"].to_numpy(float), rows
