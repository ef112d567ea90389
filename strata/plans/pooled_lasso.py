"""One Lasso of next-year GDP growth across all areas.

The penalty is searched on expanding blocks of years. One pass over the scaled rows gives the
cross-products of every block; sums of these are all that fitting and scoring a fold needs, so
neither the folds nor the penalties read the rows again.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.lasso import default_alphas, expanding_fold_bounds, homotopy_path
from strata.operators.metrics import regression_metrics
from strata.operators.stats import exact_quantiles
from strata.plans.econ_features import TARGET, feature_names, feature_table, measures_needed
from strata.plans.lasso_study import CUTOFF_YEAR
from strata.session import staged
from strata.sources import econ

FEATURES = feature_names("lasso")
FOLDS = 5
#: Cross-validation errors closer than this share count as equal.
TIE = 1e-9

SEARCH_SCHEMA = "candidate int, alpha double, cv_mse double, test_mse double, chosen boolean"


@dataclass
class PooledLasso:
    """The searched penalties and the linear model of each, on features scaled by ``medians`` and ``ranges``."""

    search: pd.DataFrame
    intercepts: np.ndarray
    slopes: np.ndarray
    medians: dict[str, float]
    ranges: dict[str, float]

    @property
    def chosen(self) -> int:
        return int(np.flatnonzero(self.search["chosen"])[0])

    def predict(self) -> Column:
        """The chosen model's forecast from the unscaled features."""
        terms = (
            F.lit(float(slope)) * (F.col(f) - self.medians[f]) / self.ranges[f]
            for f, slope in zip(FEATURES, self.slopes[self.chosen], strict=True)
            if slope
        )
        return sum(terms, F.lit(float(self.intercepts[self.chosen])))


def pooled_scaling(train: DataFrame, features: list[str]) -> tuple[dict[str, float], dict[str, float]]:
    """Exact median and interquartile range of every feature; a range of 0 becomes 1."""
    long = train.select(F.inline(F.array(*(F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("x")) for f in features))))
    found = exact_quantiles(long, ["feature"], "x", [0.25, 0.5, 0.75]).collect()
    return {r.feature: r.q1 for r in found}, {r.feature: (r.q2 - r.q0) or 1.0 for r in found}


def block_products(rows: DataFrame, block: str, columns: list[str]) -> dict[int, np.ndarray]:
    """Per value of ``block``, the cross-products of ``columns`` and a leading 1, summed over its rows."""
    size = len(columns) + 1

    def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for key, part in batch.groupby(block):
                wide = np.column_stack([np.ones(len(part)), part[columns].to_numpy(float)])
                sums[key] = sums.get(key, 0) + wide.T @ wide
        yield pd.DataFrame([(k, s.ravel()) for k, s in sums.items()], columns=[block, "products"])

    cells = rows.select(block, *columns).mapInPandas(multiply, f"{block} int, products array<double>")
    cells = cells.select(block, F.posexplode("products").alias("at", "x")).groupBy(block, "at").agg(F.sum("x").alias("x"))
    table = cells.toPandas().sort_values([block, "at"])
    return {int(k): part["x"].to_numpy().reshape(size, size) for k, part in table.groupby(block)}


def fit_path(products: np.ndarray, alphas: np.ndarray) -> np.ndarray:
    """Weights (intercept, slopes, -1) of the Lasso at every penalty, from cross-products that end with the target."""
    n = products[0, 0]
    means = products[0, 1:] / n
    spread = products[1:, 1:] / n - np.outer(means, means)
    slopes = homotopy_path(spread[:-1, :-1], spread[:-1, -1], alphas)
    return np.column_stack([means[-1] - slopes @ means[:-1], slopes, -np.ones(len(alphas))])


def mean_errors(products: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Mean squared error of every row of ``weights`` over the rows behind the cross-products."""
    return np.einsum("ai,ij,aj->a", weights, products, weights) / products[0, 0]


def fit_pooled_lasso(table: DataFrame, cutoff: int = CUTOFF_YEAR, alphas: np.ndarray | None = None) -> PooledLasso | None:
    """Search the penalty on the years up to ``cutoff`` and fit every candidate on all of them.

    ``table`` has Year, the target and the features. With T train years and ``m = T // 6``, each of
    five folds tests ``m`` years and trains on all years before. None if there are too few years.
    """
    alphas = default_alphas() if alphas is None else np.asarray(alphas, float)
    years = [r.Year for r in table.where(F.col("Year") <= cutoff).select("Year").distinct().orderBy("Year").collect()]
    if len(years) <= FOLDS:
        return None
    medians, ranges = pooled_scaling(table.where(F.col("Year") <= cutoff), FEATURES)
    starts = [years[start] for start, _ in expanding_fold_bounds(len(years), FOLDS)]
    block = sum(((F.col("Year") >= y).cast("int") for y in starts), (F.col("Year") > cutoff).cast("int"))
    scaled = table.select(block.alias("block"), *(((F.col(f) - medians[f]) / ranges[f]).alias(f) for f in FEATURES), TARGET)
    products = block_products(scaled, "block", [*FEATURES, TARGET])

    errors, seen = np.zeros(len(alphas)), products[0]
    for fold in range(1, FOLDS + 1):
        errors += mean_errors(products[fold], fit_path(seen, alphas)) / FOLDS
        seen = seen + products[fold]
    weights = fit_path(seen, alphas)
    tested = mean_errors(products[FOLDS + 1], weights) if FOLDS + 1 in products else np.full(len(alphas), np.nan)
    best = np.flatnonzero(errors <= errors.min() * (1 + TIE))
    best = best[np.argmax(alphas[best])]
    order = np.arange(len(alphas))
    search = pd.DataFrame({"candidate": order, "alpha": alphas, "cv_mse": errors, "test_mse": tested, "chosen": order == best})
    return PooledLasso(search, weights[:, 0], weights[:, 1:-1], medians, ranges)


def lasso_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return feature_table(econ.load_clean_series(spark, base_dir, measures_needed("lasso")), "lasso")


def search_table(spark: SparkSession, model: PooledLasso | None) -> DataFrame:
    """One row per candidate penalty; none without a model."""
    rows = [] if model is None else model.search.astype(object).where(model.search.notna(), None).values.tolist()
    return spark.createDataFrame(rows, SEARCH_SCHEMA)


def pooled_gdp_lasso(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cross-validation and test error of every candidate penalty of the pooled Lasso."""
    return search_table(spark, fit_pooled_lasso(staged(lasso_table(spark, base_dir))))


def run_pooled_lasso(spark: SparkSession, input_dir: str, output_dir: str, cutoff: int = CUTOFF_YEAR) -> dict[str, str]:
    """Batch job: the search, the chosen model, its forecasts and their errors overall and per area."""
    names = ["features", "search", "coefficients", "forecasts", "metrics_overall", "metrics_by_area"]
    paths = {k: os.path.join(output_dir, k) for k in names}
    lasso_table(spark, input_dir).write.mode("overwrite").parquet(paths["features"])
    table = spark.read.parquet(paths["features"])
    model = fit_pooled_lasso(table, cutoff)
    search_table(spark, model).write.mode("overwrite").parquet(paths["search"])
    if model is None:
        return {k: paths[k] for k in ("features", "search")}
    weights = [model.intercepts[model.chosen], *model.slopes[model.chosen]]
    terms = [(name, float(w)) for name, w in zip(["intercept", *FEATURES], weights, strict=True)]
    spark.createDataFrame(terms, "feature string, coefficient double").write.mode("overwrite").parquet(paths["coefficients"])
    tested = table.where(F.col("Year") > cutoff).select(
        "area_code", "Year", F.col(TARGET).alias("actual"), model.predict().alias("predicted")
    )
    tested.withColumn("residual", F.col("actual") - F.col("predicted")).write.mode("overwrite").parquet(paths["forecasts"])
    written = spark.read.parquet(paths["forecasts"])
    for name, keys in (("metrics_overall", []), ("metrics_by_area", ["area_code"])):
        found = regression_metrics(written, keys, "actual", "predicted").select(*keys, "rmse", "mae", "r2")
        found.write.mode("overwrite").parquet(paths[name])
    return paths
