"""Expected-result SQL (DuckDB dialect) for the regional-accounts reports.

Each constant states what one report returns, independently of the Spark code, over
views named after the raw tables. Tests run these with DuckDB and compare results.
"""

from __future__ import annotations


def _parsed(col: str) -> str:
    """A published cell as a double: commas, then outer white space removed; else NULL."""
    cleaned = f"regexp_replace(replace({col}, ',', ''), '^\\s+|\\s+$', '', 'g')"
    return (
        f"CASE WHEN regexp_full_match({cleaned}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
        f"THEN CAST({cleaned} AS DOUBLE) END"
    )


def latest_measures(cols: list[str]) -> str:
    """Latest-vintage row per (area_code, Year) with the given measures parsed."""
    parsed = ", ".join(f"{_parsed(c)} AS {c}" for c in cols)
    return f"""
    latest AS (
      SELECT area_code, "Year", {parsed}
      FROM (SELECT *, row_number() OVER (PARTITION BY area_code, "Year" ORDER BY vintage DESC) AS rn
            FROM econ_series)
      WHERE rn = 1
    )"""


def _carried_growth(col: str) -> str:
    """Growth of the last known value over the previous present row's last known value."""
    return f"""
    f_{col} AS (
      SELECT *, last_value({col} IGNORE NULLS) OVER (PARTITION BY area_code ORDER BY "Year"
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS f
      FROM latest
    ),
    g_{col} AS (
      SELECT area_code, "Year",
             f / nullif(lag(f) OVER (PARTITION BY area_code ORDER BY "Year"), 0) - 1 AS growth
      FROM f_{col}
    )"""


RECESSION_FLAGS_SQL = f"""
WITH {latest_measures(["gdp"])}, {_carried_growth("gdp")},
flags AS (
  SELECT area_code, "Year", growth AS gdp_growth,
         CASE WHEN growth < 0 THEN 1 ELSE 0 END AS is_recession
  FROM g_gdp
)
SELECT area_code, "Year", gdp_growth, is_recession,
       coalesce(lag(is_recession) OVER (PARTITION BY area_code ORDER BY "Year"), 0) AS is_recession_lag1
FROM flags
"""

NEXT_YEAR_LOG_GDP_GROWTH_SQL = f"""
WITH {latest_measures(["gdp"])}
SELECT area_code, "Year",
       CASE WHEN gdp > 0 AND nx > 0 THEN ln(nx) - ln(gdp) END AS target
FROM (SELECT *, lead(gdp) OVER (PARTITION BY area_code ORDER BY "Year") AS nx FROM latest)
"""

YOY_GROWTH_RATES_SQL = "WITH " + latest_measures(
    ["personal_income", "wages_and_salaries", "compensation_of_employees", "gdp",
     "personal_consumption", "disposable_personal_income"]
) + "".join(
    "," + _carried_growth(c)
    for c in ["personal_income", "wages_and_salaries", "compensation_of_employees", "gdp",
              "personal_consumption", "disposable_personal_income"]
) + "\n" + "\nUNION ALL\n".join(
    f"SELECT area_code, \"Year\", '{c}' AS measure, growth FROM g_{c}"
    for c in ["personal_income", "wages_and_salaries", "compensation_of_employees", "gdp",
              "personal_consumption", "disposable_personal_income"]
)


def _rolling_sql(frame: str) -> str:
    measures = ["wages_and_salaries", "personal_consumption", "gdp"]
    parts = []
    for c in measures:
        parts.append(f"""
        SELECT area_code, "Year", '{c}' AS measure, growth,
               CASE WHEN count(growth) OVER w >= 2 THEN avg(growth) OVER w END AS rmean3,
               CASE WHEN count(growth) OVER w >= 2 THEN stddev_samp(growth) OVER w END AS rstd3
        FROM g_{c}
        WINDOW w AS (PARTITION BY area_code ORDER BY "Year" ROWS BETWEEN {frame})""")
    body = "\nUNION ALL\n".join(parts)
    return (
        "WITH " + latest_measures(measures) + "".join("," + _carried_growth(c) for c in measures)
        + f"\nSELECT *, growth - rmean3 AS trend_dev FROM ({body})"
    )


ROLLING_GROWTH_STATS_SQL = _rolling_sql("2 PRECEDING AND CURRENT ROW")
LAGGED_ROLLING_GROWTH_STATS_SQL = _rolling_sql("3 PRECEDING AND 1 PRECEDING")

INCOME_RATIOS_SQL = f"""
WITH {latest_measures(["saving_rate_pct", "wages_and_salaries", "personal_consumption", "personal_income",
               "transfer_receipts", "gdp", "personal_current_taxes"])}
SELECT area_code, "Year",
       saving_rate_pct / 100 AS savings_rate,
       (wages_and_salaries - personal_consumption) / nullif(wages_and_salaries, 0) AS wage_savings_rate,
       wages_and_salaries / nullif(personal_income, 0) AS wage_ratio,
       transfer_receipts / nullif(personal_income, 0) AS transfer_dependency,
       personal_consumption / nullif(gdp, 0) AS pce_share,
       personal_current_taxes / nullif(personal_income, 0) AS tax_ratio
FROM latest
"""

YEAR_GAP_REPORT_SQL = """
SELECT area_code, min("Year") AS first_year, max("Year") AS last_year,
       count(DISTINCT "Year") AS years,
       max("Year") - min("Year") + 1 - count(DISTINCT "Year") AS missing
FROM econ_series GROUP BY area_code
"""

ECON_REVISION_REPORT_SQL = f"""
WITH d AS (SELECT DISTINCT area_code, "Year", vintage, {_parsed("gdp")} AS gdp FROM econ_series),
r AS (
  SELECT area_code, "Year", count(DISTINCT vintage) AS vintages,
         first(gdp ORDER BY vintage) AS first_gdp, last(gdp ORDER BY vintage) AS latest_gdp,
         count(*) AS n
  FROM d GROUP BY area_code, "Year"
)
SELECT area_code, "Year", vintages, first_gdp, latest_gdp,
       latest_gdp / nullif(first_gdp, 0) - 1 AS revision
FROM r WHERE vintages >= 2
"""

NAIVE_FORECAST_RESIDUALS_SQL = f"""
WITH {latest_measures(["gdp"])},
s AS (
  SELECT area_code, "Year",
         CASE WHEN gdp > 0 THEN ln(gdp) END AS lg,
         lead(CASE WHEN gdp > 0 THEN ln(gdp) END) OVER (PARTITION BY area_code ORDER BY "Year") AS lg_next,
         lag(CASE WHEN gdp > 0 THEN ln(gdp) END) OVER (PARTITION BY area_code ORDER BY "Year") AS lg_prev
  FROM latest
),
f AS (
  SELECT area_code, "Year", lg_next - lg AS actual, lg - lg_prev AS predicted FROM s
)
SELECT area_code, "Year", actual, predicted, actual - predicted AS residual,
       CASE WHEN actual - predicted >= 0 THEN 'under' ELSE 'over' END AS direction,
       printf('%+.4f', actual - predicted) AS label
FROM f WHERE "Year" > 2014 AND actual IS NOT NULL AND predicted IS NOT NULL
"""

NAIVE_FORECAST_METRICS_SQL = f"""
WITH r AS ({NAIVE_FORECAST_RESIDUALS_SQL}),
a AS (
  SELECT area_code, count(*) AS n, avg(residual * residual) AS mse, avg(abs(residual)) AS mae,
         var_pop(actual) AS vy, var_pop(residual) AS ve, sum(residual * residual) AS sse
  FROM r GROUP BY area_code
)
SELECT area_code, n, mse, sqrt(mse) AS rmse, mae,
       CASE WHEN vy > 0 THEN 1 - mse / vy WHEN sse = 0 THEN 1.0 ELSE 0.0 END AS r2,
       CASE WHEN vy > 0 THEN 1 - ve / vy WHEN sse = 0 THEN 1.0 ELSE 0.0 END AS explained_variance
FROM a
"""

RECESSION_EPISODES_SQL = f"""
WITH {latest_measures(["gdp"])}, {_carried_growth("gdp")},
runs AS (
  SELECT *, coalesce(growth < 0, false) AS neg,
         sum(CASE WHEN coalesce(growth < 0, false) THEN 0 ELSE 1 END)
           OVER (PARTITION BY area_code ORDER BY "Year" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM g_gdp
)
SELECT area_code, min("Year") AS start_year, max("Year") AS end_year, count(*)::INT AS years,
       min(growth) AS worst_growth, product(1 + growth) - 1 AS total_change
FROM runs WHERE neg GROUP BY area_code, run
"""

FASTEST_GROWING_AREAS_SQL = f"""
WITH {latest_measures(["gdp"])}, {_carried_growth("gdp")},
ranked AS (
  SELECT "Year", row_number() OVER (PARTITION BY "Year" ORDER BY growth DESC, area_code) AS rank,
         area_code, growth AS gdp_growth
  FROM g_gdp WHERE growth IS NOT NULL
)
SELECT * FROM ranked WHERE rank <= 10
"""

def _parse_report_sql() -> str:
    from strata.sources.schemas import ECON_MEASURES

    cells = "\nUNION ALL\n".join(
        f"SELECT '{m}' AS measure, area_code, {m} AS raw FROM econ_series" for m in ECON_MEASURES
    )
    cleaned = "regexp_replace(replace(raw, ',', ''), '^\\s+|\\s+$', '', 'g')"
    return f"""
    WITH c AS ({cells})
    SELECT measure, regexp_replace(raw, '^\\s+|\\s+$', '', 'g') AS token,
           count(*) AS cells, count(DISTINCT area_code) AS areas
    FROM c
    WHERE raw IS NOT NULL
      AND NOT regexp_full_match({cleaned}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
    GROUP BY 1, 2
    """


MEASURE_PARSE_REPORT_SQL = _parse_report_sql()

SEGMENT_MONTH_GROWTH_SQL = """
WITH rev AS (
  SELECT c_mktsegment, (year(o_orderdate) * 12 + month(o_orderdate) - 1)::INT AS t,
         sum(o_totalprice) AS revenue
  FROM orders JOIN customer ON o_custkey = c_custkey
  WHERE c_mktsegment IS NOT NULL AND o_orderdate IS NOT NULL
  GROUP BY 1, 2
),
g AS (
  SELECT *, revenue / nullif(lag(revenue) OVER (PARTITION BY c_mktsegment ORDER BY t), 0) - 1 AS growth,
         CASE WHEN revenue > 0 AND lead(revenue) OVER (PARTITION BY c_mktsegment ORDER BY t) > 0
              THEN ln(lead(revenue) OVER (PARTITION BY c_mktsegment ORDER BY t)) - ln(revenue) END AS next_log_growth
  FROM rev
),
r AS (
  SELECT *,
         CASE WHEN count(growth) OVER w >= 2 THEN avg(growth) OVER w END AS rmean3,
         CASE WHEN count(growth) OVER w >= 2 THEN stddev_samp(growth) OVER w END AS rstd3
  FROM g
  WINDOW w AS (PARTITION BY c_mktsegment ORDER BY t ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
)
SELECT c_mktsegment, t, revenue, growth, rmean3, rstd3, growth - rmean3 AS trend_dev, next_log_growth FROM r
"""


def _latest_rows_sql(cols: list[str], with_name: bool) -> str:
    parsed = ", ".join(f"{_parsed(c)} AS {c}" for c in cols)
    name = "area_name, " if with_name else ""
    return f"""
    SELECT area_code, {name}"Year", vintage, {parsed}
    FROM (SELECT *, row_number() OVER (PARTITION BY area_code, "Year" ORDER BY vintage DESC) AS rn
          FROM econ_series)
    WHERE rn = 1"""


def _all_measures() -> list[str]:
    from strata.sources.schemas import ECON_MEASURES

    return list(ECON_MEASURES)


ECON_SERIES_INGEST_SQL = _latest_rows_sql(_all_measures(), with_name=True)

ECON_VINTAGE_STREAM_SQL = _latest_rows_sql(
    ["gdp", "personal_income", "personal_consumption", "wages_and_salaries"], with_name=False
)
