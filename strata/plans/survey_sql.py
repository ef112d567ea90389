"""Expected-result SQL (DuckDB dialect) for the questionnaire reports.

Each constant states what one report returns, independently of the Spark code, over
views named after the raw tables.
"""

from __future__ import annotations

from strata.sources.schemas import BACKGROUND_ANSWERS, DIFFICULTY_ITEMS, SCHOOL_CODES

_ANALYSIS = (["TOTWGTS", "IS18C_plan_capacity", "ASDAGE"] + BACKGROUND_ANSWERS + DIFFICULTY_ITEMS
             + ["IT05F_indiv", "IT06D_indep"] + SCHOOL_CODES)

LATEST_STUDENTS = """
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY idstud ORDER BY submitted_at DESC) AS rn FROM students
  ) WHERE rn = 1
)"""

TEACHER_MEANS = """
tmeans AS (
  SELECT idschool, count(DISTINCT idteach) AS teachers,
         avg(IT05F_indiv) AS IT05F_indiv, avg(IT06D_indep) AS IT06D_indep
  FROM (SELECT DISTINCT * FROM teachers) WHERE idschool IS NOT NULL GROUP BY idschool
)"""

ENRICHED = f"""
{LATEST_STUDENTS},
{TEACHER_MEANS},
enriched AS (
  SELECT l.*, t.IT05F_indiv, t.IT06D_indep, s.* EXCLUDE (idschool)
  FROM latest l JOIN tmeans t ON l.idschool = t.idschool JOIN schools s ON l.idschool = s.idschool
)"""

COMMON_SCHOOL_KEYS_SQL = """
SELECT idschool FROM schools WHERE idschool IS NOT NULL
INTERSECT SELECT idschool FROM students WHERE idschool IS NOT NULL
INTERSECT SELECT idschool FROM teachers WHERE idschool IS NOT NULL
"""

SCHOOL_TEACHER_MEANS_SQL = f"WITH {TEACHER_MEANS} SELECT * FROM tmeans"

STUDENT_SCHOOL_ENRICHMENT_SQL = f"WITH {ENRICHED} SELECT * FROM enriched"

COMPLETE_SCHOOL_RECORDS_SQL = (
    "SELECT idschool, country_code, " + ", ".join(SCHOOL_CODES) + " FROM schools WHERE "
    + " AND ".join(f"{c} IS NOT NULL" for c in SCHOOL_CODES)
)

PLAN_CAPACITY_CLASS_WEIGHTS_SQL = f"""
WITH {LATEST_STUDENTS},
c AS (SELECT coalesce(IS18C_plan_capacity, 0)::INT AS label, count(*) AS rows FROM latest GROUP BY 1)
SELECT label, rows, (SELECT sum(rows) FROM c) / ((SELECT count(*) FROM c) * rows) AS weight FROM c
"""


def _pairs_sql(source: str, cols: list[str], group: str | None, value: str) -> str:
    gsel = f"{group}, " if group else ""
    parts = []
    for a in cols:
        for b in cols:
            parts.append(
                f"SELECT {gsel}'{a}' AS col_a, '{b}' AS col_b, "
                f"count({a} + {b}) AS n, min(CASE WHEN {b} IS NOT NULL THEN {a} END) AS mina, "
                f"max(CASE WHEN {b} IS NOT NULL THEN {a} END) AS maxa, "
                f"min(CASE WHEN {a} IS NOT NULL THEN {b} END) AS minb, "
                f"max(CASE WHEN {a} IS NOT NULL THEN {b} END) AS maxb, "
                f"corr({a}, {b}) AS r FROM {source}" + (f" GROUP BY {group}" if group else "")
            )
    body = "\nUNION ALL\n".join(parts)
    return (
        f"SELECT {gsel}col_a, col_b, {value} AS correlation FROM ({body}) "
        "WHERE n >= 2 AND mina < maxa AND minb < maxb"
    )


DIFFICULTY_ITEM_CORRELATIONS_SQL = (
    f"WITH {LATEST_STUDENTS}, items AS (SELECT "
    + ", ".join(f"coalesce({c}, 0)::DOUBLE AS {c}" for c in DIFFICULTY_ITEMS)
    + " FROM latest) "
    + _pairs_sql("items", DIFFICULTY_ITEMS, None, "CASE WHEN col_a = col_b THEN 1.0 ELSE r END")
)

SURVEY_CORRELATION_MATRIX_SQL = (
    f"WITH {ENRICHED}, v AS (SELECT country_code, "
    + ", ".join(f"{c}::DOUBLE AS {c}" for c in _ANALYSIS)
    + " FROM enriched) "
    + _pairs_sql("v", _ANALYSIS, "country_code",
                 "round_even(CASE WHEN col_a = col_b THEN 1.0 ELSE greatest(-1.0, least(1.0, r)) END, 2)")
)

SURVEY_COLUMN_SUMMARY_SQL = f"WITH {ENRICHED} " + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", count({c}) AS n, avg({c}::DOUBLE) AS mean, stddev_samp({c}::DOUBLE) AS std, "
    f"min({c})::DOUBLE AS min, quantile_cont({c}::DOUBLE, 0.25) AS q25, quantile_cont({c}::DOUBLE, 0.5) AS q50, "
    f"quantile_cont({c}::DOUBLE, 0.75) AS q75, max({c})::DOUBLE AS max FROM enriched"
    for c in _ANALYSIS
)


def _null_counts_sql() -> str:
    from strata.sources.schemas import SCHOOLS, STUDENTS

    cols = ([f.name for f in STUDENTS.fields] + ["IT05F_indiv", "IT06D_indep"]
            + [f.name for f in SCHOOLS.fields if f.name != "idschool"])
    return f"WITH {ENRICHED} " + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE {c} IS NULL) AS nulls, count(*) AS rows FROM enriched"
        for c in cols
    )


SURVEY_NULL_COUNTS_SQL = _null_counts_sql()

SURVEY_VALIDATION_REPORT_SQL = f"""
WITH {LATEST_STUDENTS},
known AS (SELECT DISTINCT idschool FROM schools),
dt AS (SELECT DISTINCT * FROM teachers),
r AS (
  SELECT 'students' AS source, 'repeated_row' AS issue,
         (SELECT count(*) FROM students) - (SELECT count(*) FROM (SELECT DISTINCT * FROM students)) AS rows
  UNION ALL SELECT 'students', 'superseded',
         (SELECT count(*) FROM (SELECT DISTINCT idstud, submitted_at FROM students)) - (SELECT count(*) FROM latest)
  UNION ALL SELECT 'students', 'null_school', (SELECT count(*) FROM latest WHERE idschool IS NULL)
  UNION ALL SELECT 'students', 'unknown_school',
         (SELECT count(*) FROM latest WHERE idschool IS NOT NULL AND idschool NOT IN (SELECT idschool FROM known))
  UNION ALL SELECT 'students', 'missing_label', (SELECT count(*) FROM latest WHERE IS18C_plan_capacity IS NULL)
  UNION ALL SELECT 'teachers', 'repeated_row', (SELECT count(*) FROM teachers) - (SELECT count(*) FROM dt)
  UNION ALL SELECT 'teachers', 'null_school', (SELECT count(*) FROM dt WHERE idschool IS NULL)
  UNION ALL SELECT 'teachers', 'unknown_school',
         (SELECT count(*) FROM dt WHERE idschool IS NOT NULL AND idschool NOT IN (SELECT idschool FROM known))
  UNION ALL SELECT 'schools', 'missing_code',
         (SELECT count(*) FROM schools WHERE {" OR ".join(f"{c} IS NULL" for c in SCHOOL_CODES)})
)
SELECT * FROM r WHERE rows > 0
"""

_ITEM_RULES = " AND ".join(f"({c} IS NULL OR {c} BETWEEN 1 AND 4)" for c in DIFFICULTY_ITEMS)
_BACKGROUND_RULES = " AND ".join(
    f"({c} IS NULL OR {c} BETWEEN 0 AND 6)" for c in BACKGROUND_ANSWERS if c != "SEX_female"
)

STUDENT_RESPONSE_INGEST_SQL = f"""
WITH {LATEST_STUDENTS}
SELECT idstud, idschool, submitted_at, received_at, TOTWGTS, ASDAGE, IS18C_plan_capacity, IS17A, IS17C, IS17E, IS25A
FROM latest
WHERE {_ITEM_RULES}
  AND (IS18C_plan_capacity IS NULL OR IS18C_plan_capacity BETWEEN 1 AND 3)
  AND (SEX_female IS NULL OR SEX_female IN (0, 1))
  AND {_BACKGROUND_RULES}
  AND (ASDAGE IS NULL OR ASDAGE BETWEEN 5 AND 25)
  AND (TOTWGTS IS NULL OR TOTWGTS > 0)
"""

STUDENT_SUBMISSION_STREAM_SQL = f"""
WITH {LATEST_STUDENTS}
SELECT idstud, idschool, submitted_at, received_at, IS18C_plan_capacity, IS17A FROM latest
"""

SCHOOL_RESPONSE_COUNTS_STREAM_SQL = """
SELECT idschool, CAST(submitted_at AS DATE) AS day, count(DISTINCT idstud) AS students
FROM students WHERE idschool IS NOT NULL GROUP BY 1, 2
"""

SURVEY_WEIGHTED_SHARES_SQL = f"""
WITH {LATEST_STUDENTS},
answers AS (
""" + "\n  UNION ALL\n".join(
    f"  SELECT country_code, idschool, '{q}' AS question, {q} AS answer, coalesce(TOTWGTS, 0) AS w"
    f" FROM latest JOIN (SELECT DISTINCT idschool, country_code FROM schools) USING (idschool) WHERE {q} IS NOT NULL"
    for q in ["IS18C_plan_capacity", *DIFFICULTY_ITEMS]
) + """
),
totals AS (
  SELECT country_code, question, sum(w) AS total, count(DISTINCT idschool) AS m FROM answers GROUP BY ALL
),
shares AS (
  SELECT country_code, question, answer, count(*) AS students, sum(w) / nullif(any_value(total), 0) AS share,
         any_value(total) AS total, any_value(m) AS m
  FROM answers JOIN totals USING (country_code, question) GROUP BY ALL
),
deviations AS (
  SELECT s.country_code, s.question, s.answer, idschool,
         sum(w * ((a.answer = s.answer)::INT - share)) / nullif(any_value(total), 0) AS z
  FROM shares s JOIN answers a ON s.country_code = a.country_code AND s.question = a.question GROUP BY ALL
)
SELECT country_code, question, answer, any_value(students) AS students, any_value(share) AS share,
       sqrt(any_value(m) / nullif(any_value(m) - 1, 0) * sum(z * z)) AS std_error
FROM shares JOIN deviations USING (country_code, question, answer) GROUP BY ALL
"""
