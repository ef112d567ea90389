"""Ingest and cleaning of the three school questionnaires.

Students may resubmit a booklet (same ``idstud``, later ``submitted_at``) and the
collector may deliver a row twice or late. Every analysis uses each student's latest
submission by submission time; arrival time plays no part. Teachers' rows may repeat
exactly. School-head rows are unique per school.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.schemas import (
    BACKGROUND_ANSWERS,
    DIFFICULTY_ITEMS,
    SCHOOL_CODES,
    SCHOOLS,
    STUDENTS,
)
from strata.sources.tables import read_table

STUDENT_COLUMNS = [f.name for f in STUDENTS.fields]
SCHOOL_COLUMNS = [f.name for f in SCHOOLS.fields]
LABEL = "IS18C_plan_capacity"


def latest_submissions(students: DataFrame) -> DataFrame:
    """One row per ``idstud``: its row with the latest ``submitted_at``.

    One aggregate of ``max(struct(submitted_at, ...))`` with partial aggregation: each
    task keeps one candidate per student before the shuffle, and the result does not
    depend on file or arrival order. Rows equal in (idstud, submitted_at) are copies,
    so ties are harmless. (The struct buffer is variable-width, so Spark plans a
    sort-based aggregate, which spills instead of failing on large partitions.)
    """
    payload = [c for c in students.columns if c not in ("idstud", "submitted_at")]
    best = students.groupBy("idstud").agg(F.max(F.struct("submitted_at", *payload)).alias("_r"))
    return best.select("idstud", *[f"_r.{c}" for c in students.columns if c != "idstud"]).select(
        *students.columns
    )


def load_latest_students(spark: SparkSession, base_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Latest submission per student, reading only ``columns`` (all when None).

    The latest-row aggregate packs its payload into a struct that Catalyst cannot
    prune later, so the selection is applied before it, at the scan.
    """
    students = read_table(spark, base_dir, "students")
    if columns is not None:
        keep = ["idstud", "submitted_at"] + [c for c in columns if c not in ("idstud", "submitted_at")]
        students = students.select(*keep)
    return latest_submissions(students)


def answer_violations(df: DataFrame) -> Column:
    """Array of the columns whose non-null answer lies outside its documented codes."""
    checks: list[tuple[str, Column]] = []
    for c in DIFFICULTY_ITEMS:
        checks.append((c, ~F.col(c).between(1, 4)))
    checks.append((LABEL, ~F.col(LABEL).between(1, 3)))
    checks.append(("SEX_female", ~F.col("SEX_female").isin(0.0, 1.0)))
    for c in BACKGROUND_ANSWERS:
        if c != "SEX_female":
            checks.append((c, (F.col(c) < 0) | (F.col(c) > 6)))
    checks.append(("ASDAGE", ~F.col("ASDAGE").between(5.0, 25.0)))
    checks.append(("TOTWGTS", F.col("TOTWGTS") <= 0))
    flagged = [F.when(F.col(c).isNotNull() & cond, F.lit(c)) for c, cond in checks]
    return F.filter(F.array(*flagged), lambda x: x.isNotNull())


def split_valid(latest: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows with a ``failing_columns`` array)."""
    tagged = latest.withColumn("failing_columns", answer_violations(latest))
    clean = tagged.where(F.size("failing_columns") == 0).drop("failing_columns")
    bad = tagged.where(F.size("failing_columns") > 0)
    return clean, bad


def clean_students(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest submission per student, with out-of-code answers quarantined away."""
    clean, _ = split_valid(load_latest_students(spark, base_dir))
    return clean


def teacher_means(teachers: DataFrame) -> DataFrame:
    """Per-school means of the two teacher-practice answers over distinct teacher rows.

    Exact repeats count once, null schools are ignored, and a mean over no answers is
    null. ``teachers`` counts distinct teacher ids.
    """
    distinct = teachers.where(F.col("idschool").isNotNull()).distinct()
    return distinct.groupBy("idschool").agg(
        F.countDistinct("idteach").alias("teachers"),
        F.avg("IT05F_indiv").alias("IT05F_indiv"),
        F.avg("IT06D_indep").alias("IT06D_indep"),
    )


def school_level(teachers: DataFrame, schools: DataFrame) -> DataFrame:
    """Teacher means and the school-head row of every school that has both."""
    means = teacher_means(teachers).drop("teachers")
    return means.join(schools, "idschool", "inner")


def enrich(students_latest: DataFrame, teachers: DataFrame, schools: DataFrame,
           school_columns: list[str] | None = None) -> DataFrame:
    """Students joined to their school's teacher means and school-head answers.

    Students without both are dropped. The school-level side is joined first (it is
    one row per school), then joined to the students. The join has no hint: adaptive
    execution broadcasts the school side if its measured bytes are few and otherwise splits
    a school that holds a large share of all students.
    """
    school_cols = [c for c in (school_columns or SCHOOL_COLUMNS) if c != "idschool"]
    per_school = school_level(teachers, schools.select("idschool", *school_cols))
    joined = students_latest.where(F.col("idschool").isNotNull()).join(per_school, "idschool")
    return joined.select(*students_latest.columns, "IT05F_indiv", "IT06D_indep", *school_cols)


def load_enriched(spark: SparkSession, base_dir: str, student_columns: list[str] | None = None,
                  school_columns: list[str] | None = None) -> DataFrame:
    """Enriched students; column lists narrow what is read (all columns when None)."""
    cols = None if student_columns is None else ["idschool"] + [c for c in student_columns if c != "idschool"]
    return enrich(
        load_latest_students(spark, base_dir, cols),
        read_table(spark, base_dir, "teachers"),
        read_table(spark, base_dir, "schools"),
        school_columns,
    )


def common_school_keys(schools: DataFrame, students: DataFrame, teachers: DataFrame) -> DataFrame:
    """Schools present in all three questionnaires; nulls never match."""
    def ids(df: DataFrame) -> DataFrame:
        return df.select("idschool").where(F.col("idschool").isNotNull()).distinct()

    return ids(schools).join(ids(students), "idschool", "left_semi").join(ids(teachers), "idschool", "left_semi")


def complete_school_records(schools: DataFrame) -> DataFrame:
    """School-head rows that answer all six coded items (the free-text comment is not used)."""
    return schools.na.drop(how="any", subset=SCHOOL_CODES).select(
        "idschool", "country_code", *SCHOOL_CODES
    )


def validation_report(students: DataFrame, teachers: DataFrame, schools: DataFrame) -> DataFrame:
    """Dirty rows of the three questionnaires by kind; kinds with no rows are omitted.

    students: repeated_row (rows beyond the first among identical rows), superseded
    (distinct submissions that are not the student's latest), null_school and
    unknown_school (latest submissions), missing_label (latest submissions).
    teachers: repeated_row, null_school and unknown_school over distinct rows.
    schools: missing_code (any of the six codes null).
    """
    school_ids = schools.select("idschool").where(F.col("idschool").isNotNull()).distinct()

    stud_distinct = students.distinct()
    stud_repeats = students.agg(F.count(F.lit(1)).alias("n")).crossJoin(
        stud_distinct.agg(F.count(F.lit(1)).alias("d"))
    ).select((F.col("n") - F.col("d")).alias("repeated_row"))
    submissions = students.select("idstud", "submitted_at").distinct()
    superseded = submissions.groupBy("idstud").agg((F.count(F.lit(1)) - 1).alias("s")).agg(
        F.sum("s").alias("superseded")
    )
    latest = latest_submissions(students.select("idstud", "submitted_at", "idschool", LABEL))
    known = latest.join(school_ids.withColumn("_known", F.lit(True)), "idschool", "left")
    latest_counts = known.agg(
        F.count_if(F.col("idschool").isNull()).alias("null_school"),
        F.count_if(F.col("idschool").isNotNull() & F.col("_known").isNull()).alias("unknown_school"),
        F.count_if(F.col(LABEL).isNull()).alias("missing_label"),
    )
    stud = stud_repeats.crossJoin(superseded).crossJoin(latest_counts)

    teach_distinct = teachers.distinct()
    teach_repeats = teachers.agg(F.count(F.lit(1)).alias("n")).crossJoin(
        teach_distinct.agg(F.count(F.lit(1)).alias("d"))
    ).select((F.col("n") - F.col("d")).alias("repeated_row"))
    teach_known = teach_distinct.join(school_ids.withColumn("_known", F.lit(True)), "idschool", "left")
    teach_counts = teach_known.agg(
        F.count_if(F.col("idschool").isNull()).alias("null_school"),
        F.count_if(F.col("idschool").isNotNull() & F.col("_known").isNull()).alias("unknown_school"),
    )
    teach = teach_repeats.crossJoin(teach_counts)

    missing_code = F.greatest(*[F.col(c).isNull().cast("int") for c in SCHOOL_CODES]) == 1
    sch = schools.agg(F.count_if(missing_code).alias("missing_code"))

    def long(df: DataFrame, source: str, issues: list[str]) -> DataFrame:
        return df.select(F.inline(F.array(*[
            F.struct(F.lit(source).alias("source"), F.lit(i).alias("issue"), F.col(i).cast("long").alias("rows"))
            for i in issues
        ])))

    out = (
        long(stud, "students", ["repeated_row", "superseded", "null_school", "unknown_school", "missing_label"])
        .unionByName(long(teach, "teachers", ["repeated_row", "null_school", "unknown_school"]))
        .unionByName(long(sch, "schools", ["missing_code"]))
    )
    return out.where(F.col("rows") > 0)


def ingest_students(spark: SparkSession, base_dir: str, output_dir: str) -> dict[str, str]:
    """Batch job: clean latest-submission table, quarantine and school coverage counts.

    Writes ``students`` (every column of the clean latest submissions), ``quarantine``
    (latest rows with an out-of-code answer and the failing columns) and
    ``school_coverage`` (counts of clean rows whose school is null or unknown).
    """
    latest = load_latest_students(spark, base_dir)
    clean, bad = split_valid(latest)
    paths = {k: os.path.join(output_dir, k) for k in ("students", "quarantine", "school_coverage")}
    clean.write.mode("overwrite").parquet(paths["students"])
    bad.write.mode("overwrite").parquet(paths["quarantine"])
    school_ids = read_table(spark, base_dir, "schools").select("idschool").distinct().withColumn("_known", F.lit(True))
    coverage = clean.join(school_ids, "idschool", "left").agg(
        F.count_if(F.col("idschool").isNull()).alias("null_school"),
        F.count_if(F.col("idschool").isNotNull() & F.col("_known").isNull()).alias("unknown_school"),
    )
    coverage.write.mode("overwrite").parquet(paths["school_coverage"])
    return paths
