"""Streams give the batch answer under any batching, repeats and a stop-and-resume."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from strata.sources import econ, survey
from strata.sources.tables import read_table
from strata.streaming import jobs
from tests.oracle import assert_frames_match


def _chunks(path: str, n_files: int, seed: int, sort_col: str | None = None) -> list[pa.Table]:
    """The table cut into files; rows are shuffled (or sorted) and some are sent twice."""
    table = pq.read_table(path)
    rng = np.random.default_rng(seed)
    if sort_col:
        order = np.argsort(table.column(sort_col).to_numpy(), kind="stable")
    else:
        order = rng.permutation(table.num_rows)
    dup = rng.choice(table.num_rows, size=max(1, table.num_rows // 50), replace=False)
    idx = np.concatenate([order, dup])
    parts = np.array_split(idx, n_files)
    return [table.take(pa.array(p)) for p in parts]


def _stream_in_two_runs(runner, chunks, tmp):
    src = os.path.join(tmp, "source")
    out = os.path.join(tmp, "out")
    os.makedirs(src)
    half = len(chunks) // 2
    for i, c in enumerate(chunks[:half]):
        pq.write_table(c, os.path.join(src, f"part-{i:03d}.parquet"))
    runner(src, out)
    for i, c in enumerate(chunks[half:], start=half):
        pq.write_table(c, os.path.join(src, f"part-{i:03d}.parquet"))
    runner(src, out)  # resumes from the checkpoint
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_econ_stream_equals_batch_load(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    tmp = tempfile.mkdtemp(prefix="econ-stream-")
    chunks = _chunks(os.path.join(base, "econ_series.parquet"), 6, seed=3)
    out = _stream_in_two_runs(
        lambda s, o: jobs.run_econ_vintage_stream(spark, s, o, max_files=1), chunks, tmp
    )
    got = jobs.econ_table(spark, out).read().toPandas()
    want = econ.clean_series(read_table(spark, base, "econ_series")).select(*got.columns).toPandas()
    assert_frames_match(got, want, ["area_code", "Year"])
    quarantined = spark.read.parquet(os.path.join(out, "quarantine")).count()
    assert quarantined >= econ.unparsable_cells(read_table(spark, base, "econ_series")).count()


def test_student_stream_equals_batch_latest(spark, data_root):
    base = f"{data_root}/odd"
    tmp = tempfile.mkdtemp(prefix="student-stream-")
    chunks = _chunks(os.path.join(base, "students.parquet"), 5, seed=4, sort_col="received_at")
    out = _stream_in_two_runs(
        lambda s, o: jobs.run_student_submission_stream(spark, s, o, max_files=1), chunks, tmp
    )
    got = jobs.student_table(spark, out).read().toPandas()
    want = survey.latest_submissions(read_table(spark, base, "students")).toPandas()
    assert_frames_match(got, want, ["idstud"])


def test_school_counts_stream_equals_batch_count(spark, data_root):
    base = f"{data_root}/odd"
    tmp = tempfile.mkdtemp(prefix="counts-stream-")
    chunks = _chunks(os.path.join(base, "students.parquet"), 5, seed=5, sort_col="received_at")
    out = _stream_in_two_runs(
        lambda s, o: jobs.run_school_response_counts_stream(spark, s, o, max_files=1), chunks, tmp
    )
    got = jobs.counts_table(spark, out).read().select("idschool", "day", "students").toPandas()
    want = (
        read_table(spark, base, "students").where(F.col("idschool").isNotNull())
        .groupBy("idschool", F.to_date("submitted_at").alias("day"))
        .agg(F.countDistinct("idstud").alias("students")).toPandas()
    )
    assert_frames_match(got, want, ["idschool", "day"])


@pytest.mark.parametrize(
    ("name", "query"),
    [("econ_series", "econ_vintage_stream"), ("students", "student_submission_stream"), ("students", "school_response_counts_stream")],
)
def test_stream_reads_a_table_in_parts(spark, data_root, tmp_path, name, query):
    from strata.plans import stream_queries

    source = f"{data_root}/sf0.001"
    spark.read.parquet(f"{source}/{name}.parquet").repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    rows = [sorted(map(str, getattr(stream_queries, query)(spark, base).collect())) for base in (source, str(tmp_path))]
    assert rows[0] and rows[0] == rows[1]
