"""Class-balanced classifiers on MLlib.

Labels are indexed in sorted order (MLlib needs ``0..K-1``) and mapped back on output.
Balanced weights ``n / (K * rows_of_class)`` enter as MLlib's ``weightCol``. The
logistic objective ``0.5 * |W|^2 + sum w * loss`` (L2 strength C = 1, unpenalised
intercepts) equals MLlib's weighted objective scaled by the weight total, so
``regParam = 1 / (C * sum w)`` with ``standardization=False``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.deep_tree import feature_codes, tree_gains

FEATURES = "_features"
LABEL_INDEX = "_label_index"
WEIGHT = "_weight"


def label_values(df: DataFrame, label: str) -> list:
    """Sorted distinct label values (a handful of classes, collected to the driver)."""
    return sorted(r[0] for r in df.select(label).distinct().collect())


def index_labels(df: DataFrame, label: str, classes: list) -> DataFrame:
    mapping = F.create_map(*[x for i, c in enumerate(classes) for x in (F.lit(c), F.lit(float(i)))])
    return df.withColumn(LABEL_INDEX, mapping[F.col(label)])


@dataclass
class LogisticFit:
    classes: list
    features: list[str]
    coefficients: np.ndarray  # K x p
    intercepts: np.ndarray  # K, centred to sum 0
    model: object

    def coefficient_rows(self) -> list[tuple]:
        rows = []
        for ci, c in enumerate(self.classes):
            rows.append((c, "intercept", float(self.intercepts[ci])))
            for fi, f in enumerate(self.features):
                rows.append((c, f, float(self.coefficients[ci, fi])))
        return rows


def fit_balanced_logistic(df: DataFrame, features: Sequence[str], label: str, C: float = 1.0,
                          max_iter: int = 1000, tol: float = 1e-10) -> LogisticFit:
    """Multinomial logistic regression with class-balanced weights and L2 strength ``C``."""
    features = list(features)
    # Answers take few values: equal rows are fitted once, weighted by their number.
    rows = df.groupBy(label, *features).agg(F.count(F.lit(1)).alias("_rows")).cache()
    per_class = dict(rows.groupBy(label).agg(F.sum("_rows")).collect())
    classes, total = sorted(per_class), sum(per_class.values())
    balance = F.create_map(*[F.lit(x) for c in classes for x in (c, total / (len(classes) * per_class[c]))])
    data = index_labels(rows, label, classes).withColumn(WEIGHT, balance[F.col(label)] * F.col("_rows"))
    data = VectorAssembler(inputCols=features, outputCol=FEATURES).transform(data)
    lr = LogisticRegression(
        featuresCol=FEATURES, labelCol=LABEL_INDEX, weightCol=WEIGHT, family="multinomial",
        regParam=1.0 / (C * total), elasticNetParam=0.0, standardization=False,
        fitIntercept=True, maxIter=max_iter, tol=tol,
    )
    model = lr.fit(data)
    rows.unpersist()
    if model.summary.totalIterations >= max_iter:
        raise ArithmeticError(f"the logistic fit did not converge in {max_iter} iterations")
    coef = model.coefficientMatrix.toArray()
    icpt = model.interceptVector.toArray()
    return LogisticFit(classes, features, coef, icpt - icpt.mean(), model)


def predict_classes(fit: LogisticFit, df: DataFrame, prediction: str = "predicted") -> DataFrame:
    """Adds the predicted label (highest probability, ties to the smaller label) and class probabilities."""
    data = VectorAssembler(inputCols=fit.features, outputCol=FEATURES).transform(df)
    scored = fit.model.transform(data)
    mapping = F.create_map(*[x for i, c in enumerate(fit.classes) for x in (F.lit(float(i)), F.lit(c))])
    return scored.withColumn(prediction, mapping[F.col("prediction")]).withColumn(
        "probabilities", vector_to_array(F.col("probability"))
    ).drop(FEATURES, "rawPrediction", "probability", "prediction")


def tree_importances(df: DataFrame, features: Sequence[str], label: str, max_depth: int = 30,
                     max_bins: int = 32) -> list[tuple[str, float]]:
    """Gini classification tree grown to pure leaves or ``max_depth``; normalised impurity importances."""
    features = list(features)
    classes = label_values(df, label)
    coded, values = feature_codes(df, features, max_bins)
    data = index_labels(coded, label, classes).select(*features, F.col(LABEL_INDEX).cast("int"))
    gains = tree_gains(data, len(features), max(values, 2), len(classes), max_depth) if classes else np.zeros(len(features))
    total = gains.sum() or 1.0
    return [(f, float(g / total)) for f, g in zip(features, gains, strict=True)]
