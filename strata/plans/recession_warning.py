"""Early warning of recessions: one balanced model over all areas gives each area's risk that GDP falls next year."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.classify import LogisticFit, fit_balanced_logistic, predict_classes
from strata.plans.econ_features import TARGET, feature_names, measures_needed, raw_features
from strata.plans.lasso_study import CUTOFF_YEAR
from strata.plans.pooled_lasso import pooled_scaling
from strata.session import staged
from strata.sources import econ

FEATURES = feature_names("forest")
RISK_SCHEMA = "area_code string, Year int, recession int, risk double"
#: Penalty strength of the two-class form that equals half the squared slopes of the one-slope form.
STRENGTH = 0.5


def warning_table(series: DataFrame) -> DataFrame:
    """Features of every area-year, missing ones 0, and ``recession``: whether GDP falls by the next known year."""
    recession = F.when(F.col(TARGET).isNotNull(), (F.col(TARGET) < 0).cast("int"))
    return raw_features(series, "forest").select(
        "area_code", "Year", recession.alias("recession"), *(F.coalesce(F.col(f).cast("double"), F.lit(0.0)).alias(f) for f in FEATURES)
    )


def load_warning_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return warning_table(econ.load_clean_series(spark, base_dir, measures_needed("forest")))


def fit_warning(table: DataFrame, cutoff: int = CUTOFF_YEAR) -> tuple[LogisticFit | None, list[Column]]:
    """The model of the years up to ``cutoff`` and the scaled features it takes.

    Features are scaled by median and interquartile range of the fitted rows. There is no model
    if these rows have no recession or nothing else.
    """
    train = table.where((F.col("Year") <= cutoff) & F.col("recession").isNotNull())
    if train.select("recession").distinct().count() < 2:
        return None, []
    medians, ranges = pooled_scaling(train, FEATURES)
    scaled = [((F.col(f) - medians[f]) / ranges[f]).alias(f) for f in FEATURES]
    return fit_balanced_logistic(train.select("recession", *scaled), FEATURES, "recession", C=STRENGTH, tol=1e-14), scaled


def score_risks(table: DataFrame, model: LogisticFit | None, scaled: list[Column], cutoff: int = CUTOFF_YEAR) -> DataFrame:
    """Risk of every area-year after ``cutoff``, also where the next year is not known yet; no rows without a model."""
    if model is None:
        return table.sparkSession.createDataFrame([], RISK_SCHEMA)
    later = table.where(F.col("Year") > cutoff).select("area_code", "Year", "recession", *scaled)
    return predict_classes(model, later).select("area_code", "Year", "recession", F.col("probabilities")[1].alias("risk"))


def recession_early_warning(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each area's risk that GDP falls next year, for the years after the fitted ones."""
    table = staged(load_warning_table(spark, base_dir))
    return score_risks(table, *fit_warning(table))


def warning_record(risks: DataFrame) -> DataFrame:
    """Per year, the recessions that a risk above one half caught and missed, and the false warnings."""
    warned, fell = F.col("risk") > 0.5, F.col("recession") == 1
    return risks.where("recession is not null").groupBy("Year").agg(
        F.count_if(warned & fell).alias("caught"), F.count_if(~warned & fell).alias("missed"), F.count_if(warned & ~fell).alias("false_warnings")
    )


def run_early_warning(spark: SparkSession, input_dir: str, output_dir: str, cutoff: int = CUTOFF_YEAR) -> dict[str, str]:
    """Batch job: features, intercept and slopes, risks, and the record of warnings per test year."""
    paths = {k: os.path.join(output_dir, k) for k in ("features", "coefficients", "risks", "record")}
    load_warning_table(spark, input_dir).write.mode("overwrite").parquet(paths["features"])
    table = spark.read.parquet(paths["features"])
    model, scaled = fit_warning(table, cutoff)
    terms = []
    if model is not None:
        weights = [model.intercepts[1] - model.intercepts[0], *(model.coefficients[1] - model.coefficients[0])]
        terms = [(name, float(w)) for name, w in zip(["intercept", *FEATURES], weights, strict=True)]
    spark.createDataFrame(terms, "feature string, coefficient double").write.mode("overwrite").parquet(paths["coefficients"])
    score_risks(table, model, scaled, cutoff).write.mode("overwrite").parquet(paths["risks"])
    warning_record(spark.read.parquet(paths["risks"])).write.mode("overwrite").parquet(paths["record"])
    return paths
