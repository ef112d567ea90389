"""What drove the nation's growth: the areas' accounts added up, by source of spending."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.numeric import ratio
from strata.operators.timeseries import series_window
from strata.plans.econ_sql import latest_measures
from strata.sources import econ

#: Each source of spending and its measure; net exports are what these leave of GDP.
SPENDING = {
    "consumption": "personal_consumption",
    "investment": "private_investment",
    "government": "government_spending",
}
SOURCES = [*SPENDING, "net_exports"]

NATIONAL_GROWTH_SOURCES_SQL = f"""
WITH {latest_measures(["gdp", *SPENDING.values()])},
parts AS (
  SELECT area_code, "Year", gdp, personal_consumption AS consumption, private_investment AS investment,
         government_spending AS government,
         gdp - personal_consumption - private_investment - government_spending AS net_exports
  FROM latest
),
sums AS (
  SELECT now."Year", count(*) AS areas, sum(now.gdp) AS gdp, sum(old.gdp) AS old_gdp,
         {", ".join(f"sum(now.{s}) - sum(old.{s}) AS {s}" for s in SOURCES)}
  FROM parts now JOIN parts old ON old.area_code = now.area_code AND old."Year" = now."Year" - 1
  WHERE now.net_exports IS NOT NULL AND old.net_exports IS NOT NULL
  GROUP BY now."Year"
)
""" + "\nUNION ALL\n".join(
    f"""SELECT "Year", '{s}' AS component, areas, {s} / nullif(old_gdp, 0) AS contribution,
       gdp / nullif(old_gdp, 0) - 1 AS gdp_growth FROM sums"""
    for s in SOURCES
)


def growth_sources(series: DataFrame) -> DataFrame:
    """Contribution of each source of spending to a year's GDP growth, over all areas together.

    An area counts in a year if that year and the one before have every measure, so areas that
    enter, leave or have gaps never look like growth. A year's contributions add up to its
    growth; all are null if GDP summed to 0 the year before.
    """
    spent = sum((F.col(m) for m in SPENDING.values()), F.lit(0.0))
    parts = series.select(
        "area_code", "Year", "gdp", *(F.col(m).alias(s) for s, m in SPENDING.items()), (F.col("gdp") - spent).alias("net_exports")
    )
    values = F.struct("Year", "gdp", *SOURCES)
    pairs = parts.withColumn("before", F.lag(values).over(series_window(["area_code"], "Year"))).where(
        (F.col("before.Year") == F.col("Year") - 1) & F.col("net_exports").isNotNull() & F.col("before.net_exports").isNotNull()
    )
    sums = pairs.groupBy("Year").agg(
        F.count(F.lit(1)).alias("areas"),
        *(F.sum(c).alias(c) for c in ("gdp", *SOURCES)),
        *(F.sum(f"before.{c}").alias(f"{c}_before") for c in ("gdp", *SOURCES)),
    )
    base = F.col("gdp_before")
    rows = F.array(*(
        F.struct(F.lit(s).alias("component"), ratio(F.col(s) - F.col(f"{s}_before"), base).alias("contribution"))
        for s in SOURCES
    ))
    growth = (ratio(F.col("gdp"), base) - 1).alias("gdp_growth")
    return sums.select("Year", "areas", growth, F.inline(rows)).select("Year", "component", "areas", "contribution", "gdp_growth")


def national_growth_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Contributions of consumption, investment, government and net exports to each year's national growth."""
    return growth_sources(econ.load_clean_series(spark, base_dir, ["gdp", *SPENDING.values()]))
