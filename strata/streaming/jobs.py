"""Streaming jobs over arriving releases and questionnaire submissions.

Every job reads its source folder as a file stream with an explicit schema, keeps its
progress in a checkpoint under the output folder, and maintains its result in a
``VersionedTable``. Rerunning a job with the same output folder resumes after the last
committed micro-batch. ``available_now`` processes everything present and stops,
which suits scheduled runs; without it the query keeps running.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.sources import econ
from strata.sources.schemas import ECON_MEASURES, ECON_SERIES, STUDENTS
from strata.sources.survey import latest_submissions
from strata.streaming.upsert import VersionedTable, replace_by_key

ECON_TABLE = T.StructType(
    [
        T.StructField("area_code", T.StringType()),
        T.StructField("Year", T.IntegerType()),
        T.StructField("vintage", T.TimestampNTZType()),
        T.StructField("area_name", T.StringType()),
    ]
    + [T.StructField(m, T.DoubleType()) for m in ECON_MEASURES]
)

COUNTS_TABLE = T.StructType(
    [
        T.StructField("idschool", T.LongType()),
        T.StructField("day", T.DateType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("students", T.LongType()),
    ]
)


def _source(spark: SparkSession, source_dir: str, schema, glob: str | None, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    return reader.parquet(source_dir)


def _run(stream: DataFrame, handler, output_dir: str, available_now: bool, output_mode: str = "append"):
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(handler)
        .option("checkpointLocation", os.path.join(output_dir, "checkpoint"))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def econ_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    return VersionedTable(spark, os.path.join(output_dir, "series"), ["area_code", "Year"], "vintage", ECON_TABLE)


def run_econ_vintage_stream(spark: SparkSession, source_dir: str, output_dir: str, glob: str | None = None,
                            max_files: int | None = None, available_now: bool = True):
    """Upsert each arriving batch of releases into the clean series; newer vintage wins.

    Unparsable cells of each batch go to ``quarantine/batch=<id>`` (rewritten whole on a
    replay, so never duplicated).
    """
    table = econ_table(spark, output_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        econ.unparsable_cells(batch).distinct().write.mode("overwrite").parquet(
            os.path.join(output_dir, "quarantine", f"batch={batch_id}")
        )
        table.merge(econ.clean_series(batch), batch_id)
        batch.unpersist()

    return _run(_source(spark, source_dir, ECON_SERIES, glob, max_files), handle, output_dir, available_now)


def student_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    return VersionedTable(spark, os.path.join(output_dir, "students"), ["idstud"], "submitted_at", STUDENTS)


def run_student_submission_stream(spark: SparkSession, source_dir: str, output_dir: str, glob: str | None = None,
                                  max_files: int | None = None, available_now: bool = True):
    """Keep the latest submission per student; later ``submitted_at`` wins whatever the arrival order."""
    table = student_table(spark, output_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.merge(latest_submissions(batch), batch_id)

    return _run(_source(spark, source_dir, STUDENTS, glob, max_files), handle, output_dir, available_now)


def counts_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    return replace_by_key(spark, os.path.join(output_dir, "counts"), ["idschool", "day"], COUNTS_TABLE)


def run_school_response_counts_stream(spark: SparkSession, source_dir: str, output_dir: str,
                                      glob: str | None = None, max_files: int | None = None,
                                      available_now: bool = True):
    """Distinct students per school and submission day, updated as submissions arrive.

    A streaming deduplication of (school, day, student) followed by a streaming count
    keeps its state in the checkpointed state store; no watermark is set, so a late
    row is still counted. Each batch emits the changed counts, which replace the
    stored ones.
    """
    table = counts_table(spark, output_dir)
    src = _source(spark, source_dir, STUDENTS, glob, max_files)
    counts = (
        src.where(F.col("idschool").isNotNull())
        .select("idschool", F.to_date("submitted_at").alias("day"), "idstud")
        .dropDuplicates(["idschool", "day", "idstud"])
        .groupBy("idschool", "day")
        .agg(F.count(F.lit(1)).alias("students"))
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch.withColumn("batch_id", F.lit(int(batch_id)).cast("long")), batch_id)

    return _run(counts, handle, output_dir, available_now, output_mode="update")
