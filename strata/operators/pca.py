"""Principal components of standardised columns.

The covariance matrix is one distributed moment aggregate (``p x p`` numbers); the
eigen-decomposition of that small matrix runs on the driver; scores are column
expressions evaluated where the rows live. Nothing row-sized leaves the executors.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.distributions import chi2_quantile
from strata.operators.stats import covariance_matrix, pairwise_moments


@dataclass
class PcaModel:
    cols: list[str]
    mean: np.ndarray
    scale: np.ndarray  # population sd, 1 for a constant column
    eigenvalues: np.ndarray  # decreasing, covariance with n - 1 divisor
    components: np.ndarray  # p x p, column c is component c + 1 (unit length)
    n: int
    variance: float

    @property
    def ratio(self) -> np.ndarray:
        total = self.eigenvalues.sum()
        return self.eigenvalues / total if total > 0 else np.zeros_like(self.eigenvalues)

    @property
    def cumulative(self) -> np.ndarray:
        return np.cumsum(self.ratio)

    @property
    def k(self) -> int:
        """Fewest components whose cumulative share is strictly above ``variance``."""
        above = np.nonzero(self.cumulative > self.variance)[0]
        return int(above[0]) + 1 if len(above) else len(self.cols)

    def standardised(self, col: str) -> Column:
        i = self.cols.index(col)
        return (F.col(col) - F.lit(float(self.mean[i]))) / F.lit(float(self.scale[i]))

    def score(self, component: int) -> Column:
        """Score on component ``component`` (1-based) as a column expression."""
        v = self.components[:, component - 1]
        expr = F.lit(0.0)
        for i, c in enumerate(self.cols):
            expr = expr + F.lit(float(v[i])) * self.standardised(c)
        return expr


def _from_covariance(cols: list[str], n: int, mean: np.ndarray, cov: np.ndarray, variance: float) -> PcaModel:
    """Components of the standardised columns from their sample covariance.

    Columns are scaled by their population sd (a constant column only centred); each
    component is signed so that its largest-magnitude loading is positive.
    """
    sd = np.sqrt(np.clip(np.diag(cov) * (n - 1) / n, 0.0, None))
    scale = np.where(sd > 0, sd, 1.0)
    vals, vecs = np.linalg.eigh(cov / np.outer(scale, scale))
    order = np.argsort(vals)[::-1]
    vals, vecs = np.clip(vals[order], 0.0, None), vecs[:, order]
    for c in range(vecs.shape[1]):
        j = int(np.argmax(np.abs(vecs[:, c])))
        if vecs[j, c] < 0:
            vecs[:, c] = -vecs[:, c]
    return PcaModel(cols, mean, scale, vals, vecs, n, variance)


def fit_pca(df: DataFrame, cols: Sequence[str], variance: float = 0.85) -> PcaModel:
    """Fit components of the standardised columns of ``df``."""
    cols = list(cols)
    n, mean, cov = covariance_matrix(df, cols)
    return _from_covariance(cols, n, mean, cov, variance)


def fit_pca_by_group(df: DataFrame, cols: Sequence[str], group_col: str,
                     variance: float = 0.85) -> dict[object, PcaModel]:
    """One component model per group from a single distributed moment aggregate.

    Only groups x p x p moment rows reach the driver, however many rows a group has.
    """
    cols = list(cols)
    idx = {c: i for i, c in enumerate(cols)}
    p = len(cols)
    acc: dict[object, dict] = {}
    rows = pairwise_moments(df, cols, [group_col]).select(group_col, "col_a", "col_b", "n", "sa", "sab").collect()
    for r in rows:
        g = acc.setdefault(r[group_col], {"sab": np.zeros((p, p)), "sa": np.zeros(p), "n": 0})
        i, j = idx[r["col_a"]], idx[r["col_b"]]
        g["sab"][i, j] = r["sab"]
        if i == j:
            g["sa"][i] = r["sa"]
            g["n"] = int(r["n"])
    models = {}
    for key, g in acc.items():
        if g["n"] >= 2:
            mean = g["sa"] / g["n"]
            cov = (g["sab"] - g["n"] * np.outer(mean, mean)) / (g["n"] - 1)
            models[key] = _from_covariance(cols, g["n"], mean, cov, variance)
    return models


def explained_variance_table(spark, model: PcaModel) -> DataFrame:
    rows = [(i + 1, float(r), float(c), i + 1 <= model.k)
            for i, (r, c) in enumerate(zip(model.ratio, model.cumulative))]
    return spark.createDataFrame(rows, "component int, ratio double, cumulative double, kept boolean")


def loadings_table(spark, model: PcaModel) -> DataFrame:
    rows = [(c + 1, item, float(model.components[i, c])) for c in range(model.k) for i, item in enumerate(model.cols)]
    return spark.createDataFrame(rows, "component int, item string, loading double")


def scores_long(df: DataFrame, model: PcaModel, id_col: str) -> DataFrame:
    """One row per (id, component) for the kept components."""
    structs = [F.struct(F.lit(c).alias("component"), model.score(c).alias("score")) for c in range(1, model.k + 1)]
    return df.select(id_col, F.inline(F.array(*structs)))


def hotelling_t2(df: DataFrame, model: PcaModel, id_col: str, alpha: float = 0.05) -> DataFrame:
    """Hotelling T2 over the kept components and an outlier flag against the chi-square cutoff."""
    t2 = F.lit(0.0)
    for c in range(1, model.k + 1):
        ev = float(model.eigenvalues[c - 1])
        if ev > 0:
            s = model.score(c)
            t2 = t2 + s * s / F.lit(ev)
    cutoff = chi2_quantile(1.0 - alpha, model.k)
    return df.select(id_col, t2.alias("t2")).withColumn("outlier", F.col("t2") > F.lit(cutoff))
