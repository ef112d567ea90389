"""Reports and derived tables over the school questionnaires.

Every function takes a Spark session and the folder of raw tables and returns a lazy
DataFrame. Analyses run on each student's latest submission.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.stats import correlation_long, describe_columns, null_counts
from strata.operators.scaling import item_matrix, standard_scale
from strata.session import scratch_path
from strata.sources import survey
from strata.sources.schemas import BACKGROUND_ANSWERS, DIFFICULTY_ITEMS, SCHOOL_CODES, SCHOOLS
from strata.sources.tables import read_table

# The student-questionnaire part of the analysis variables.
STUDENT_ANALYSIS = ["TOTWGTS", "IS18C_plan_capacity", "ASDAGE"] + BACKGROUND_ANSWERS + DIFFICULTY_ITEMS

# The 34 analysis variables correlated per country.
ANALYSIS_VARIABLES = (
    ["TOTWGTS", "IS18C_plan_capacity", "ASDAGE"]
    + BACKGROUND_ANSWERS
    + DIFFICULTY_ITEMS
    + ["IT05F_indiv", "IT06D_indep"]
    + SCHOOL_CODES
)


def _tables(spark: SparkSession, base_dir: str):
    return (read_table(spark, base_dir, "students"), read_table(spark, base_dir, "teachers"),
            read_table(spark, base_dir, "schools"))


def common_school_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Schools present in the school-head, student and teacher questionnaires."""
    students, teachers, schools = _tables(spark, base_dir)
    return survey.common_school_keys(schools, students, teachers)


def school_teacher_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-school teacher count and means of the two teacher-practice answers."""
    return survey.teacher_means(read_table(spark, base_dir, "teachers")).select(
        "idschool", "teachers", "IT05F_indiv", "IT06D_indep"
    )


def student_school_enrichment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest submissions with school teacher means and all school-head answers attached."""
    return survey.load_enriched(spark, base_dir)


def complete_school_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """School-head records answering all six coded items."""
    return survey.complete_school_records(read_table(spark, base_dir, "schools"))


def survey_validation_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dirty-row counts of the three questionnaires by kind."""
    students, teachers, schools = _tables(spark, base_dir)
    return survey.validation_report(students, teachers, schools)


def student_response_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean latest-submission table (out-of-code answers quarantined)."""
    return survey.clean_students(spark, base_dir).select(
        "idstud", "idschool", "submitted_at", "received_at", "TOTWGTS", "ASDAGE",
        "IS18C_plan_capacity", "IS17A", "IS17C", "IS17E", "IS25A",
    )


def split_of_student(seed: int = 42, test_fraction: float = 0.25) -> Column:
    """'train' or 'test' from a hash of (seed, ``idstud``) alone.

    The hash is uniform on [0, 1), so the test share converges to ``test_fraction``
    and an assignment never depends on file order, partitioning, other rows or answers.
    """
    h = F.xxhash64(F.lit(int(seed)).cast("long"), F.col("idstud"))
    u = h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / F.lit(float(1 << 53))
    return F.when(u < F.lit(test_fraction), F.lit("test")).otherwise(F.lit("train"))


def student_train_test_split(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """Reproducible 75/25 train/test assignment of every student."""
    ids = read_table(spark, base_dir, "students").select("idstud").distinct()
    return ids.withColumn("split", split_of_student(seed))


def item_standard_scaling(spark: SparkSession, base_dir: str) -> DataFrame:
    """idstud and the 15 difficulty items (null as 0), each with mean 0 and population sd 1."""
    items = item_matrix(survey.load_latest_students(spark, base_dir, DIFFICULTY_ITEMS))
    return standard_scale(items, DIFFICULTY_ITEMS)


def class_weights(labels: DataFrame, label: str = "label") -> DataFrame:
    """Balanced class weights ``n / (K * rows)`` per label value present."""
    counts = labels.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    whole = Window.partitionBy()
    return counts.withColumn(
        "weight",
        F.sum("rows").over(whole).cast("double") / (F.count(F.lit(1)).over(whole) * F.col("rows")),
    )


def plan_capacity_class_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class-balancing weights of the planning-capacity label (null counted as class 0)."""
    latest = survey.load_latest_students(spark, base_dir, [survey.LABEL])
    labels = latest.select(F.coalesce(F.col(survey.LABEL), F.lit(0)).alias("label"))
    return class_weights(labels).select(F.col("label").cast("int"), "rows", "weight")


def difficulty_item_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlations of the 15 difficulty items, missing answers as 0, unrounded."""
    items = item_matrix(survey.load_latest_students(spark, base_dir, DIFFICULTY_ITEMS))
    return correlation_long(items, DIFFICULTY_ITEMS)


def survey_correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairwise-complete correlations of the 34 analysis variables per country, 2 digits."""
    enriched = survey.load_enriched(spark, base_dir, STUDENT_ANALYSIS, ["country_code", *SCHOOL_CODES])
    return correlation_long(enriched, ANALYSIS_VARIABLES, ["country_code"], digits=2)


def survey_column_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, deviation, extremes and quartiles of the 34 analysis variables."""
    enriched = survey.load_enriched(spark, base_dir, STUDENT_ANALYSIS, SCHOOL_CODES)
    return describe_columns(enriched, ANALYSIS_VARIABLES)


def survey_null_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing values in every column of the enriched student table."""
    return null_counts(survey.load_enriched(spark, base_dir))


CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "encoding": "UTF-8",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_delimited(df: DataFrame, path: str) -> None:
    """Comma-separated text with a header, LF line ends, nulls as empty fields and quotes doubled."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_delimited(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read text written by ``write_delimited`` with an explicit schema; blanks are missing."""
    return spark.read.schema(schema).options(**CSV_OPTIONS, multiLine="true", mode="FAILFAST").csv(path)


def survey_csv_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """School-head table exported to delimited text and loaded back with its schema."""
    path = scratch_path(spark, "schools-csv")
    write_delimited(read_table(spark, base_dir, "schools"), path)
    return read_delimited(spark, path, SCHOOLS)
