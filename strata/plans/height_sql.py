"""Expected-result SQL (DuckDB dialect) for the height reports that SQL can state."""

from __future__ import annotations

SEX_CODE = """
CASE WHEN {c} = 'M' THEN 0.0 WHEN {c} = 'F' THEN 1.0
     WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
     THEN CAST(trim({c}) AS DOUBLE) END"""

BIOLOGICAL_SEX_RECODE_SQL = f"""
SELECT Biological_sex AS raw, {SEX_CODE.format(c="Biological_sex")} AS code, count(*) AS rows
FROM heights GROUP BY Biological_sex
"""

HEIGHT_SIMPLE_OLS_BY_SITE_SQL = """
SELECT site_id, count(*) AS n,
       regr_slope(Height_feet, Age_months) AS slope,
       regr_intercept(Height_feet, Age_months) AS intercept,
       CASE WHEN var_pop(Age_months) = 0 THEN NULL
            WHEN var_pop(Height_feet) = 0 THEN 1.0
            ELSE regr_r2(Height_feet, Age_months) END AS r2
FROM (SELECT DISTINCT * FROM heights)
WHERE Height_feet IS NOT NULL AND Age_months IS NOT NULL
GROUP BY site_id
"""
