"""Survey-weighted answer shares with standard errors that respect sampling by school."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources import survey
from strata.sources.schemas import DIFFICULTY_ITEMS
from strata.sources.tables import read_table

QUESTIONS = [survey.LABEL, *DIFFICULTY_ITEMS]


def weighted_shares(answers: DataFrame) -> DataFrame:
    """Share and standard error of every answer, from rows (country_code, idschool, question, answer, weight).

    Students are summed per school and answer first; all later steps handle one row per school
    and question at most. A school without the answer still counts in its error, so every
    school of a question meets every answer given to it. Shares are null where the weights sum
    to 0, errors also where only one school answered.
    """
    question = ["country_code", "question"]
    cells = answers.groupBy(*question, "idschool", "answer").agg(
        F.count(F.lit(1)).alias("students"), F.sum("weight").alias("weight"))
    schools = cells.groupBy(*question, "idschool").agg(
        F.sum("weight").alias("school_weight"),
        F.map_from_entries(F.collect_list(F.struct("answer", "weight"))).alias("by_answer"))
    totals = schools.groupBy(*question).agg(
        F.sum("school_weight").alias("total"), F.count(F.lit(1)).alias("schools"))
    shares = (
        cells.groupBy(*question, "answer").agg(F.sum("students").alias("students"), F.sum("weight").alias("weight"))
        .join(totals, question)
        .withColumn("share", F.try_divide("weight", "total"))
    )
    given = F.coalesce(F.try_element_at("by_answer", F.col("answer")), F.lit(0.0))
    z = F.try_divide(given - F.col("share") * F.col("school_weight"), F.col("total"))
    m = F.first("schools")
    return (
        schools.join(shares, question)
        .groupBy(*question, "answer")
        .agg(F.first("students").alias("students"), F.first("share").alias("share"),
             F.sqrt(F.try_divide(m, m - 1) * F.sum(z * z)).alias("std_error"))
    )


def survey_weighted_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weighted share of each answer to the planning and difficulty questions per country."""
    students = survey.load_latest_students(spark, base_dir, ["idschool", "TOTWGTS", *QUESTIONS])
    countries = read_table(spark, base_dir, "schools").select("idschool", "country_code").distinct()
    answers = F.inline(F.array(*[F.struct(F.lit(q).alias("question"), F.col(q).alias("answer")) for q in QUESTIONS]))
    rows = students.join(countries, "idschool").select(
        "country_code", "idschool", F.coalesce("TOTWGTS", F.lit(0.0)).alias("weight"), answers)
    return weighted_shares(rows.where(F.col("answer").isNotNull()))
