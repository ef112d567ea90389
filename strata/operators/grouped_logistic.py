"""Class-balanced logistic models of many groups at once.

Answers take few values, so the rows of all groups are first counted by group, label and
features. Fitting and scoring then work on these counts; the rows are read once.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Largest slope of the objective, per row, at which a fit counts as finished.
TOLERANCE = 1e-10
STEPS = 200


def fit_softmax(x: np.ndarray, labels: np.ndarray, weights: np.ndarray, strength: float = 1.0) -> np.ndarray:
    """Minimise ``sum of squared slopes / (2 strength) + sum of weights * log loss`` by Newton steps.

    ``labels`` are class numbers from 0. Returns one row per class: the intercept, not penalised
    and centred over the classes, and the slopes.
    """
    design = np.column_stack([np.ones(len(x)), x])
    classes, width = int(labels.max()) + 1, design.shape[1]
    truth = np.eye(classes)[labels]
    penalty = np.full(width, 1 / strength)
    penalty[0] = 0

    def chances(model: np.ndarray) -> tuple[np.ndarray, float]:
        scores = design @ model.T
        scores -= scores.max(axis=1, keepdims=True)
        total = np.exp(scores).sum(axis=1)
        loss = weights @ (np.log(total) - (scores * truth).sum(axis=1))
        return np.exp(scores) / total[:, None], loss + (penalty * model**2).sum() / 2

    model = np.zeros((classes, width))
    chance, value = chances(model)
    for _ in range(STEPS):
        slope = ((chance - truth) * weights[:, None]).T @ design + penalty * model
        if np.abs(slope).max() <= TOLERANCE * weights.sum():
            model[:, 0] -= model[:, 0].mean()
            return model
        spread = np.einsum("nk,kl->nkl", chance, np.eye(classes)) - chance[:, :, None] * chance[:, None, :]
        curve = np.einsum("n,nkl,ni,nj->kilj", weights, spread, design, design, optimize=True)
        curve = curve.reshape(classes * width, -1) + np.diag(np.tile(penalty, classes))
        # equal shifts of all intercepts change nothing, so the curvature has no inverse
        step = np.linalg.lstsq(curve, slope.ravel(), rcond=1e-13)[0].reshape(model.shape)
        size = 1.0
        while (tried := chances(model - size * step))[1] > value + 1e-12 * abs(value) and size > 1e-6:
            size /= 2
        model = model - size * step
        chance, value = tried
    raise ArithmeticError(f"the logistic fit did not converge in {STEPS} steps")


def count_answers(rows: DataFrame, keys: Sequence[str], features: Sequence[str]) -> DataFrame:
    """``rows`` counted by ``keys`` and features: one row for each combination that occurs."""
    return rows.groupBy(*keys, *features).agg(F.count(F.lit(1)).alias("rows"))


def fit_groups(counts: DataFrame, group: str, label: str, features: Sequence[str], strength: float = 1.0) -> DataFrame:
    """One balanced model per value of ``group``: (group, model), from answers counted in ``rows``.

    A row weighs ``n / (K * rows of its label)``, with n rows and K labels in the group. ``model``
    lists the labels in order with their intercept and slopes. A group with one label always
    predicts it.
    """

    def fit(answers: pd.DataFrame) -> pd.DataFrame:
        labels, numbers = np.unique(answers[label], return_inverse=True)
        sizes = np.bincount(numbers, answers["rows"])
        weights = answers["rows"].to_numpy() * (sizes.sum() / (len(sizes) * sizes))[numbers]
        found = fit_softmax(answers[list(features)].to_numpy(float), numbers, weights, strength)
        model = [{"label": int(k), "intercept": m[0], "slopes": m[1:].tolist()} for k, m in zip(labels, found, strict=True)]
        return pd.DataFrame({group: answers[group].iloc[:1], "model": [model]})

    key = counts.select(group).schema[0].dataType.simpleString()
    schema = f"{group} {key}, model array<struct<label: int, intercept: double, slopes: array<double>>>"
    return counts.select(group, label, *features, "rows").groupBy(group).applyInPandas(fit, schema)


def class_chances(model: str, features: Sequence[str]) -> Column:
    """Probability of each label of the ``model`` column, in the order of its labels."""
    values = F.array(*(F.col(f).cast("double") for f in features))
    scores = F.transform(
        model, lambda m: F.aggregate(F.zip_with(m["slopes"], values, lambda a, b: a * b), m["intercept"], lambda s, x: s + x)
    )
    raised = F.transform(scores, lambda s: F.exp(s - F.array_max(scores)))
    return F.transform(raised, lambda e: e / F.aggregate(raised, F.lit(0.0), lambda total, x: total + x))


def likeliest(model: str, probabilities: str) -> Column:
    """The label of ``model`` with the highest probability, the smallest of equal ones."""
    return F.get(F.col(model)["label"], F.array_position(probabilities, F.array_max(probabilities)).cast("int") - 1)
