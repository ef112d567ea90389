"""Which countries could share a model of planning capacity: each one's model tried on every other."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.grouped_logistic import class_chances, count_answers, fit_groups, likeliest
from strata.plans.survey_models import LOGISTIC_ITEMS
from strata.session import staged
from strata.sources import survey
from strata.sources.tables import read_table


def country_answers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest submissions counted by country, label and the three items; blank answers are 0."""
    latest = survey.load_latest_students(spark, base_dir, ["idschool", survey.LABEL, *LOGISTIC_ITEMS])
    schools = read_table(spark, base_dir, "schools").select("idschool", "country_code")
    items = [F.coalesce(F.col(c), F.lit(0)).alias(c) for c in LOGISTIC_ITEMS]
    label = F.coalesce(F.col(survey.LABEL), F.lit(0)).cast("int").alias("label")
    rows = latest.join(schools, "idschool").select("country_code", label, *items)
    return count_answers(rows, ["country_code", "label"], LOGISTIC_ITEMS)


def transfer_scores(answers: DataFrame, models: DataFrame) -> DataFrame:
    """Accuracy of every country's model on the students of every country, its own included."""
    codes = [r.country_code for r in models.select("country_code").collect()]
    if not codes:
        codes = [None]
    tried = answers.withColumnRenamed("country_code", "test_country").withColumn("model_country", F.explode(F.array(*map(F.lit, codes))))
    scored = (
        tried.join(models.withColumnRenamed("country_code", "model_country"), "model_country")
        .withColumn("probabilities", class_chances("model", LOGISTIC_ITEMS))
        .withColumn("right", F.when(likeliest("model", "probabilities") == F.col("label"), F.col("rows")).otherwise(0))
    )
    pair = ["model_country", "test_country"]
    by_label = scored.groupBy(*pair, "label").agg(F.sum("rows").alias("rows"), F.sum("right").alias("right"))
    return by_label.groupBy(*pair).agg(
        F.sum("rows").alias("students"),
        (F.sum("right") / F.sum("rows")).alias("accuracy"),
        F.avg(F.col("right") / F.col("rows")).alias("balanced_accuracy"),
    )


def country_model_transfer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy of each country's planning-capacity model in every country."""
    answers = staged(country_answers(spark, base_dir))
    return transfer_scores(answers, staged(fit_groups(answers, "country_code", "label", LOGISTIC_ITEMS)))


def run_country_transfer(spark: SparkSession, input_dir: str, output_dir: str) -> dict[str, str]:
    """Batch job: every country's coefficients and the table of transfers."""
    paths = {k: os.path.join(output_dir, k) for k in ("coefficients", "transfer")}
    answers = staged(country_answers(spark, input_dir))
    models = staged(fit_groups(answers, "country_code", "label", LOGISTIC_ITEMS))
    classes = models.select("country_code", F.inline("model"))
    slopes = [F.get("slopes", F.lit(i)).alias(c) for i, c in enumerate(LOGISTIC_ITEMS)]
    classes.select("country_code", "label", "intercept", *slopes).write.mode("overwrite").parquet(paths["coefficients"])
    transfer_scores(answers, models).write.mode("overwrite").parquet(paths["transfer"])
    return paths
