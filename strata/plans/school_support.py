"""Schools whose students report more difficulty than students of like background."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.sources import survey
from strata.sources.schemas import DIFFICULTY_ITEMS
from strata.sources.tables import read_table

BACKGROUND = ["ASDAGE", "SEX_female", "IS34_lang", "prnt_ed_M"]
#: Gaps closer than this share a rank.
TIE = 1e-9


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def _slopes(spreads: pd.Series, pulls: pd.Series) -> pd.Series:
    """Least-squares slopes from each row's covariances among the regressors and with the response."""

    def solve(spread: np.ndarray, pull: np.ndarray) -> np.ndarray:
        spread = np.asarray(spread, float).reshape(len(pull), -1)
        # in units of deviations, so that the cut between zero and small does not depend on scale
        size = np.sqrt(np.diag(spread))
        size = np.where(size > 0, size, 1.0)
        return np.linalg.pinv(spread / np.outer(size, size), rcond=1e-10, hermitian=True) @ (pull / size) / size

    return pd.Series([solve(s, p) for s, p in zip(spreads, pulls, strict=True)])


def expected_values(rows: DataFrame, group: str, response: str, regressors: list[str]) -> DataFrame:
    """``rows`` with ``expected``: the fitted value of one least-squares regression per ``group``.

    Means and covariances come from one aggregate with partial sums, so a group of any size sends
    a few dozen numbers. Fitted values are unique even where regressors depend on each other.
    Groups must be few, like countries: their models are broadcast, so that a large group stays spread.
    """
    spread = F.array(*(F.covar_pop(a, b) for a in regressors for b in regressors))
    pull = F.array(*(F.covar_pop(x, response) for x in regressors))
    models = rows.groupBy(group).agg(
        spread.alias("spread"), pull.alias("pull"),
        F.avg(response).alias("centre"), F.array(*(F.avg(x) for x in regressors)).alias("means"),
    ).select(group, "centre", "means", _slopes("spread", "pull").alias("slopes"))
    shift = sum((F.col("slopes")[i] * (F.col(x) - F.col("means")[i]) for i, x in enumerate(regressors)), F.lit(0.0))
    return rows.join(F.broadcast(models), group).withColumn("expected", F.col("centre") + shift).drop("centre", "means", "slopes")


def rank_schools(students: DataFrame) -> DataFrame:
    """Schools of each country by how far their students' difficulty exceeds what is expected.

    ``students`` has country_code, idschool, difficulty and the background. Rank 1 has the largest
    gap. The error is null for a school with one student.
    """
    gap = F.col("difficulty") - F.col("expected")
    schools = expected_values(students, "country_code", "difficulty", BACKGROUND).groupBy("country_code", "idschool").agg(
        F.count(F.lit(1)).alias("students"), F.avg("difficulty").alias("difficulty"), F.avg("expected").alias("expected"),
        F.avg(gap).alias("gap"), (F.stddev_samp(gap) / F.sqrt(F.count(F.lit(1)))).alias("std_error"),
    )
    larger = f"count(1) over (partition by country_code order by -gap range between unbounded preceding and {TIE:.9f}D preceding)"
    return schools.withColumn("rank", (F.expr(larger) + 1).cast("int"))


def school_support_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every school's reported and expected difficulty, and its rank in its country.

    Students count with their latest submission if they answered a difficulty item and every
    background question, and their school is known.
    """
    items = F.array_compact(F.array(*(F.col(i).cast("double") for i in DIFFICULTY_ITEMS)))
    mean = F.aggregate(items, F.lit(0.0), lambda total, x: total + x) / F.nullif(F.size(items), F.lit(0))
    # averaged before the latest row is chosen, which then carries one number instead of 15 answers
    students = read_table(spark, base_dir, "students").select(
        "idstud", "submitted_at", "idschool", mean.alias("difficulty"), *BACKGROUND
    )
    answered = survey.latest_submissions(students).na.drop(subset=["idschool", "difficulty", *BACKGROUND])
    countries = read_table(spark, base_dir, "schools").select("idschool", "country_code").distinct()
    return rank_schools(answered.join(countries, "idschool"))
