"""Exact duplicates by sorting whole texts: equal ones become neighbours and are compared in full."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.common import lower_ascii, staged, text_bytes


#: Bytes of a text that take part in choosing splitters.
SPLITTER_BYTES = 64


def _lowered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch.column(0), lower_ascii(batch.column(1))], ["doc_id", "content"])


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the runs of equal neighbours in a sorted partition."""
    part, run, last = TaskContext.get().partitionId(), -1, None
    for batch in batches:
        if batch.num_rows == 0:
            continue
        content = batch.column("content")
        starts = pc.not_equal(content[1:], content[:-1]).cast(pa.int64())
        first = pa.array([int(content[0] != last)], pa.int64())
        runs = pc.add(pc.cumulative_sum(pa.concat_arrays([first, starts])), run)
        run, last = runs[-1].as_py(), content[-1]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_sha256"), pa.array([part] * len(runs), pa.int32()), runs],
            ["doc_id", "text_sha256", "part", "run"],
        )


def exact_groups(docs: DataFrame) -> DataFrame:
    """Group documents whose texts are identical after lower-casing A-Z.

    Sampled splitters range-partition the texts, each partition is sorted (spilling to disk
    when it must), and every text is compared in full with its neighbour. The splitters hold
    the beginning of a text, its digest and the document id: they stay small for the driver
    that samples them, and a text held by very many documents spreads over partitions. The
    runs at partition edges are then joined up by their digest.

    Returns (doc_id, first_id, last_id, group_size, text_sha256), one row per input row, with
    the smallest and largest doc_id of the group. A null text equals an empty one. Columns
    other than doc_id and text are ignored; an empty table gives an empty result.
    """
    content = docs.select(F.col("doc_id").cast("long"), text_bytes()).mapInArrow(_lowered, "doc_id long, content binary")
    keyed = content.select(
        "*", F.substring("content", 1, SPLITTER_BYTES).alias("head"), F.sha2("content", 256).alias("text_sha256")
    )
    rows = staged(
        keyed.repartitionByRange("head", "text_sha256", "doc_id")
        .sortWithinPartitions("head", "text_sha256", "content", "doc_id")
        .select("doc_id", "content", "text_sha256")
        .mapInArrow(_runs, "doc_id long, text_sha256 string, part int, run long")
    )
    last_run = F.max("run").over(Window.partitionBy("part"))
    at_edge = (F.col("run") == 0) | (F.col("run") == F.col("last_run"))
    runs = (
        rows.groupBy("part", "run")
        .agg(
            F.first("text_sha256").alias("sha"),
            F.count(F.lit(1)).alias("n"),
            F.min("doc_id").alias("low"),
            F.max("doc_id").alias("high"),
        )
        .withColumn("last_run", last_run)
    )
    edges = (
        runs.where(at_edge)
        .groupBy("sha")
        .agg(F.sum("n").alias("all_n"), F.min("low").alias("all_low"), F.max("high").alias("all_high"))
    )
    groups = runs.join(edges, (runs["sha"] == edges["sha"]) & at_edge, "left").select(
        "part",
        "run",
        F.coalesce("all_low", "low").alias("first_id"),
        F.coalesce("all_high", "high").alias("last_id"),
        F.coalesce("all_n", "n").alias("group_size"),
    )
    return rows.join(groups, ["part", "run"]).select("doc_id", "first_id", "last_id", "group_size", "text_sha256")
