"""Streamed views of the raw tables: each runs its stream to completion and reads the result.

The stream runs in a new folder under the session's checkpoint root, so repeated
calls never share state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.session import scratch_path
from strata.sources.tables import table_path
from strata.streaming import jobs


def table_source(spark: SparkSession, base_dir: str, name: str) -> tuple[str, str | None]:
    """(folder, file name pattern) that a file stream reads table ``name`` from.

    A table that is a folder of parts is streamed as it is. A stream cannot start from a
    single file, so that one is picked out of its folder by name.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(base_dir, name))
    files = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return (path.toString(), None) if files.getFileStatus(path).isDirectory() else (base_dir, path.getName())


def econ_vintage_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest vintage per area-year, maintained by streaming upserts of the releases."""
    out = scratch_path(spark, "econ-stream")
    folder, pattern = table_source(spark, base_dir, "econ_series")
    jobs.run_econ_vintage_stream(spark, folder, out, glob=pattern)
    return jobs.econ_table(spark, out).read().select(
        "area_code", "Year", "vintage", "gdp", "personal_income", "personal_consumption", "wages_and_salaries"
    )


def student_submission_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest submission per student, maintained by streaming upserts of the submissions."""
    out = scratch_path(spark, "student-stream")
    folder, pattern = table_source(spark, base_dir, "students")
    jobs.run_student_submission_stream(spark, folder, out, glob=pattern)
    return jobs.student_table(spark, out).read().select(
        "idstud", "idschool", "submitted_at", "received_at", "IS18C_plan_capacity", "IS17A"
    )


def school_response_counts_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct students per school and submission day, counted as submissions stream in."""
    out = scratch_path(spark, "school-counts-stream")
    folder, pattern = table_source(spark, base_dir, "students")
    jobs.run_school_response_counts_stream(spark, folder, out, glob=pattern)
    return jobs.counts_table(spark, out).read().select("idschool", "day", "students")
