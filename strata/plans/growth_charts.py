"""Growth charts by sex and month of age, and the children far off them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.stats import exact_quantiles
from strata.plans.height_queries import RESPONSE, load_recoded
from strata.plans.height_sql import SEX_CODE

PEERS = ["sex", "month"]
LIMITS = {"p3": 0.03, "median": 0.5, "p97": 0.97}
#: Heights this close to a limit count as normal.
TOLERANCE = 1e-9

CHILD_GROWTH_SCREENING_SQL = f"""
WITH children AS (
  SELECT subject_id, CAST(code AS INT) AS sex, CAST(floor(Age_months) AS INT) AS month, Height_feet AS height
  FROM (SELECT DISTINCT *, {SEX_CODE.format(c="Biological_sex")} AS code FROM heights)
  WHERE code IN (0, 1) AND Height_feet IS NOT NULL AND Age_months IS NOT NULL
),
chart AS (
  SELECT sex, month, count(*) AS peers, quantile_cont(height, 0.03) AS p3,
         quantile_cont(height, 0.5) AS median, quantile_cont(height, 0.97) AS p97
  FROM children GROUP BY sex, month
)
SELECT subject_id, sex, month, peers, p3, median, p97,
       CASE WHEN height < p3 - 1e-9 THEN 'short' WHEN height > p97 + 1e-9 THEN 'tall' ELSE 'normal' END AS status
FROM children JOIN chart USING (sex, month)
"""


def with_reason(heights: DataFrame) -> DataFrame:
    """Recoded rows with ``left_out``: why a child has no place on the charts, null if it has one."""
    reason = (
        F.when(F.coalesce(~F.col("sex").isin(0.0, 1.0), F.lit(True)), "sex")
        .when(F.col(RESPONSE).isNull(), "height")
        .when(F.col("Age_months").isNull(), "age")
    )
    return heights.withColumn("left_out", reason)


def charted(heights: DataFrame) -> DataFrame:
    """Children with a place on the charts: subject_id, sex, completed months of age and height."""
    return with_reason(heights).where("left_out is null").select(
        "subject_id", F.col("sex").cast("int").alias("sex"), F.floor("Age_months").cast("int").alias("month"), RESPONSE
    )


def growth_chart(children: DataFrame) -> DataFrame:
    """Number of children and limits of normal height per sex and month of age."""
    found = exact_quantiles(children, PEERS, RESPONSE, list(LIMITS.values()))
    return found.select(*PEERS, F.col("n").alias("peers"), *(F.col(f"q{i}").alias(k) for i, k in enumerate(LIMITS)))


def screen(children: DataFrame, chart: DataFrame) -> DataFrame:
    """Every child with the limits of its peers and whether it is short, tall or normal for them."""
    height = F.col(RESPONSE)
    status = (
        F.when(height < F.col("p3") - TOLERANCE, "short").when(height > F.col("p97") + TOLERANCE, "tall").otherwise("normal")
    )
    return children.join(chart, PEERS).select("subject_id", *PEERS, "peers", *LIMITS, status.alias("status"))


def child_growth_screening(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every child of known sex, age and height, screened against children of its sex and month of age."""
    children = charted(load_recoded(spark, base_dir))
    return screen(children, growth_chart(children))


def run_growth_screening(spark: SparkSession, input_dir: str, output_dir: str) -> dict[str, str]:
    """Batch job: the growth chart, the screened children, and how many were left out for which reason."""
    paths = {k: os.path.join(output_dir, k) for k in ("chart", "screening", "left_out")}
    heights = load_recoded(spark, input_dir)
    children = charted(heights)
    growth_chart(children).write.mode("overwrite").parquet(paths["chart"])
    screen(children, spark.read.parquet(paths["chart"])).write.mode("overwrite").parquet(paths["screening"])
    missing = with_reason(heights).where("left_out is not null").groupBy(F.col("left_out").alias("reason"))
    missing.agg(F.count(F.lit(1)).alias("children")).write.mode("overwrite").parquet(paths["left_out"])
    return paths
