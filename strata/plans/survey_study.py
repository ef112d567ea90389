"""Whole survey study per country: correlate, reduce, select, classify, report.

Students are each one's latest submission joined to school teacher means and the
school-head row. Each country is studied alone: a reproducible 75/25 split, a
class-balanced multinomial logistic model on three remote-learning items fitted on
train, and a classification report of its test predictions.

Students are counted once by country, split, label and items. All countries' models are
fitted, scored and reported from these counts, so the number of countries adds no pass.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.classify import tree_importances
from strata.operators.grouped_logistic import class_chances, count_answers, fit_groups, likeliest
from strata.operators.metrics import classification_report
from strata.operators.pca import explained_variance_table, fit_pca, fit_pca_by_group, scores_long
from strata.operators.scaling import standard_scale, standard_stats
from strata.operators.stats import correlation_long
from strata.plans.survey_models import IMPORTANCE_THRESHOLD, LOGISTIC_ITEMS
from strata.plans.survey_queries import ANALYSIS_VARIABLES, STUDENT_ANALYSIS, split_of_student
from strata.session import staged
from strata.sources import survey
from strata.sources.schemas import DIFFICULTY_ITEMS, SCHOOL_CODES


def prepared_students(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """Enriched students with label (null as 0), items (null as 0) and a train/test split."""
    enriched = survey.load_enriched(spark, base_dir, STUDENT_ANALYSIS, ["country_code", *SCHOOL_CODES])
    items = {c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in DIFFICULTY_ITEMS}
    return (
        enriched.withColumn("label", F.coalesce(F.col(survey.LABEL), F.lit(0)).cast("int"))
        .withColumns(items)
        .withColumn("split", split_of_student(seed))
    )


def countries(df: DataFrame) -> list[str]:
    """The distinct country codes (a fixed, small set) in sorted order."""
    return sorted(r[0] for r in df.select("country_code").distinct().collect())


def country_answers(data: DataFrame) -> DataFrame:
    """Students counted by country, split, label and the model's items."""
    return count_answers(data, ["country_code", "split", "label"], LOGISTIC_ITEMS)


def country_predictions(data: DataFrame, answers: DataFrame) -> DataFrame:
    """Add ``predicted`` and ``probabilities`` (by label, ascending) from the country's model.

    The models learn from the train part of ``answers``; ``data`` are students or counted answers.
    A country without train students has no model, and its rows are left out.
    """
    models = fit_groups(answers.where("split = 'train'"), "country_code", "label", LOGISTIC_ITEMS)
    scored = data.join(models, "country_code").withColumn("probabilities", class_chances("model", LOGISTIC_ITEMS))
    return scored.withColumn("predicted", likeliest("model", "probabilities")).drop("model")


def survey_country_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Variance share, running total and kept flag of each item component, per country."""
    data = prepared_students(spark, base_dir).select("country_code", *DIFFICULTY_ITEMS)
    models = fit_pca_by_group(data, DIFFICULTY_ITEMS, "country_code")
    rows = [(code, i + 1, float(r), float(c), i + 1 <= m.k)
            for code, m in sorted(models.items()) for i, (r, c) in enumerate(zip(m.ratio, m.cumulative))]
    return spark.createDataFrame(
        rows, "country_code string, component int, ratio double, cumulative double, kept boolean"
    )


def survey_classification_by_country(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """Per-country classification report of the balanced logistic model on held-out students."""
    answers = staged(country_answers(prepared_students(spark, base_dir, seed)))
    test = country_predictions(answers, answers).where(F.col("split") == "test")
    return classification_report(test, ["country_code"], "label", "predicted", "rows").select(
        "country_code", "label", "precision", "recall", "f1", "support"
    )


def country_accuracy(answers: DataFrame) -> DataFrame:
    """Share of correct predictions per country on its train and its test students."""
    right = F.when(F.col("label") == F.col("predicted"), F.col("rows")).otherwise(0)
    return country_predictions(answers, answers).groupBy("country_code", "split").agg(
        F.sum("rows").alias("students"), (F.sum(right) / F.sum("rows")).alias("accuracy")
    )


def survey_country_accuracy(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """Train and test accuracy of each country's balanced logistic model."""
    return country_accuracy(staged(country_answers(prepared_students(spark, base_dir, seed))))


def run_survey_study(spark: SparkSession, input_dir: str, output_dir: str, seed: int = 42) -> dict[str, str]:
    """Batch job: the whole per-country study written under ``output_dir``."""
    names = ["correlations", "component_scores", "explained_variance", "tree_importances",
             "selected_items", "accuracy", "predictions", "report"]
    paths = {k: os.path.join(output_dir, k) for k in names}
    data = prepared_students(spark, input_dir, seed)
    data.write.mode("overwrite").parquet(os.path.join(output_dir, "students"))
    data = spark.read.parquet(os.path.join(output_dir, "students"))
    correlation_long(data, ANALYSIS_VARIABLES, ["country_code"], digits=2).write.mode("overwrite").parquet(
        paths["correlations"])

    codes = countries(data)
    scores, variance, importances = [], [], []
    for code in codes:
        rows = data.where(F.col("country_code") == code)
        model = fit_pca(rows, DIFFICULTY_ITEMS)
        scores.append(scores_long(rows, model, "idstud").withColumn("country_code", F.lit(code)))
        variance.append(explained_variance_table(spark, model).withColumn("country_code", F.lit(code)))
        train = rows.where(F.col("split") == "train")
        scaled = standard_scale(train, DIFFICULTY_ITEMS, stats=standard_stats(train, DIFFICULTY_ITEMS))
        for feature, value in tree_importances(scaled, DIFFICULTY_ITEMS, "label"):
            importances.append((code, feature, value))

    def union(parts):
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    union(scores).write.mode("overwrite").parquet(paths["component_scores"])
    union(variance).write.mode("overwrite").parquet(paths["explained_variance"])
    imp = spark.createDataFrame(importances, "country_code string, feature string, importance double")
    imp.write.mode("overwrite").parquet(paths["tree_importances"])
    imp.where(F.col("importance") > IMPORTANCE_THRESHOLD).write.mode("overwrite").parquet(paths["selected_items"])

    answers = staged(country_answers(data))
    students = data.select("country_code", "idstud", "split", "label", *LOGISTIC_ITEMS)
    country_predictions(students, answers).drop(*LOGISTIC_ITEMS).write.mode("overwrite").parquet(paths["predictions"])
    preds = spark.read.parquet(paths["predictions"])
    country_accuracy(answers).write.mode("overwrite").parquet(paths["accuracy"])
    classification_report(preds.where(F.col("split") == "test"), ["country_code"], "label", "predicted").write.mode(
        "overwrite").parquet(paths["report"])
    return paths
