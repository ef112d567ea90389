"""Models over the student questionnaire: item components, tree importances, logistic fit.

Components and the logistic fit use every student's latest submission; the tree uses
the train part of the reproducible 75/25 split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.classify import fit_balanced_logistic, predict_classes, tree_importances
from strata.operators.metrics import classification_report
from strata.operators.pca import (
    explained_variance_table,
    fit_pca,
    hotelling_t2,
    loadings_table,
    scores_long,
)
from strata.operators.scaling import item_matrix, standard_scale, standard_stats
from strata.plans.survey_queries import split_of_student
from strata.sources import survey
from strata.sources.schemas import DIFFICULTY_ITEMS

LOGISTIC_ITEMS = ["IS17A", "IS17C", "IS17E"]
IMPORTANCE_THRESHOLD = 0.08


def _items(spark: SparkSession, base_dir: str) -> DataFrame:
    return item_matrix(survey.load_latest_students(spark, base_dir, DIFFICULTY_ITEMS))


def pca_explained_variance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Variance share, running total and kept flag of each item component."""
    model = fit_pca(_items(spark, base_dir), DIFFICULTY_ITEMS)
    return explained_variance_table(spark, model)


def pca_component_loadings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unit-length loadings of the kept components on the 15 items."""
    model = fit_pca(_items(spark, base_dir), DIFFICULTY_ITEMS)
    return loadings_table(spark, model)


def difficulty_item_pca_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each student's scores on the kept components, long form."""
    items = _items(spark, base_dir)
    model = fit_pca(items, DIFFICULTY_ITEMS)
    return scores_long(items, model, "idstud")


def hotelling_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hotelling T2 of each student in the kept component space and its 95% outlier flag."""
    items = _items(spark, base_dir)
    model = fit_pca(items, DIFFICULTY_ITEMS)
    return hotelling_t2(items, model, "idstud")


def _labelled(students: DataFrame) -> DataFrame:
    return students.withColumn("label", F.coalesce(F.col(survey.LABEL), F.lit(0)))


def item_importances(spark: SparkSession, base_dir: str, seed: int = 42) -> list[tuple[str, float]]:
    latest = survey.load_latest_students(spark, base_dir, [survey.LABEL, *DIFFICULTY_ITEMS])
    # Several passes read the train part; whole numbers keep it small.
    answers = _labelled(latest).where(split_of_student(seed) == "train").select("label", *DIFFICULTY_ITEMS).cache()
    train = answers.select("label", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in DIFFICULTY_ITEMS])
    scaled = standard_scale(train, DIFFICULTY_ITEMS, stats=standard_stats(train, DIFFICULTY_ITEMS))
    importances = tree_importances(scaled, DIFFICULTY_ITEMS, "label")
    answers.unpersist()
    return importances


def item_tree_importances(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gini tree importance of each difficulty item for predicting planning capacity."""
    return spark.createDataFrame(item_importances(spark, base_dir), "feature string, importance double")


def important_item_selection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items whose tree importance is strictly above the selection threshold."""
    rows = [r for r in item_importances(spark, base_dir) if r[1] > IMPORTANCE_THRESHOLD]
    return spark.createDataFrame(rows, "feature string, importance double")


def _logistic_data(spark: SparkSession, base_dir: str) -> DataFrame:
    latest = survey.load_latest_students(spark, base_dir, [survey.LABEL, *LOGISTIC_ITEMS])
    return _labelled(latest).select(
        "idstud", F.col("label").cast("int").alias("label"),
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in LOGISTIC_ITEMS],
    )


def plan_capacity_logistic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class-balanced multinomial logistic coefficients (intercepts centred to sum 0)."""
    fit = fit_balanced_logistic(_logistic_data(spark, base_dir), LOGISTIC_ITEMS, "label")
    return spark.createDataFrame(fit.coefficient_rows(), "label int, term string, coefficient double")


def plan_capacity_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Classification report of the balanced logistic model on the students it was fitted on."""
    data = _logistic_data(spark, base_dir)
    fit = fit_balanced_logistic(data, LOGISTIC_ITEMS, "label")
    predicted = predict_classes(fit, data)
    return classification_report(predicted, [], "label", "predicted")


def missing_plan_capacity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class probabilities of planning capacity for students who left that question blank.

    The class-balanced logistic model is fitted on everyone who answered. One row per student
    and class; ``predicted`` marks the most probable class, the smallest of equals.
    """
    latest = survey.load_latest_students(spark, base_dir, [survey.LABEL, *LOGISTIC_ITEMS]).select(
        "idstud", F.col(survey.LABEL).alias("label"),
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in LOGISTIC_ITEMS])
    fit = fit_balanced_logistic(latest.where("label IS NOT NULL"), LOGISTIC_ITEMS, "label")
    scored = predict_classes(fit, latest.where("label IS NULL").drop("label"))
    best = F.array_position("probabilities", F.array_max("probabilities")) - 1
    classes = F.array(*[F.lit(c) for c in fit.classes])
    return scored.select("idstud", best.alias("best"), F.posexplode("probabilities").alias("pos", "probability")).select(
        "idstud", classes[F.col("pos")].alias("label"), "probability", (F.col("pos") == F.col("best")).alias("predicted"))
