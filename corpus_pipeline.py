"""Prepare a corpus for training: drop toxic texts and duplicates, cut repeats, pack sequences."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import documents
from strata.llm.exact import exact_groups
from strata.llm.packing import pack_documents
from strata.llm.passages import remove_repeated_passages
from strata.llm.queries import held_out
from strata.llm.simhash import simhash_groups
from strata.llm.toxicity import fit_toxicity, toxicity_score
from strata.session import scratch_path
from strata.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is below one half."""
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels").where(~held_out(5, 0)))
    return docs.where(toxicity_score("text", model) < 0.5)


def numbered(spark: SparkSession, docs: DataFrame, order: Column) -> DataFrame:
    """``docs`` with a number ``__row`` of its own for every row, ascending in ``order`` of doc_id.

    That is doc_id itself unless some row repeats one or has none. Only then the rows are
    sorted, numbered and written to the shared checkpoint folder, so that the numbers stay.
    """
    if docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").isEmpty():
        return docs.withColumn("__row", F.col("doc_id"))
    path = scratch_path(spark, "numbered")
    in_order = docs.orderBy(order, F.xxhash64("text"))
    in_order.withColumn("__row", F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path)


def by_row(rows: DataFrame) -> DataFrame:
    """(doc_id, text) of numbered rows, with the row's number as its doc_id."""
    return rows.select(F.col("__row").alias("doc_id"), "text")


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row, that of the latest document, of each group of equal texts.

    A row without a doc_id stays only if no row of its group has one.
    """
    rows = numbered(spark, docs, F.asc_nulls_first("doc_id"))
    dropped = exact_groups(by_row(rows)).where("doc_id <> last_id").select(F.col("doc_id").alias("__row"))
    return rows.join(dropped, "__row", "left_anti").select(*docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row, that of the earliest document, of each group of near-duplicates.

    A row without a doc_id stays only if no row of its group has one.
    """
    rows = numbered(spark, docs, F.asc_nulls_last("doc_id"))
    groups = simhash_groups(by_row(rows), shingle_words=3, radius=3)
    dropped = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("__row"))
    return rows.join(dropped, "__row", "left_anti").select(*docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages that an earlier one holds; those without a doc_id come last."""
    rows = numbered(spark, docs, F.asc_nulls_last("doc_id"))
    cut = remove_repeated_passages(rows.withColumns({"__id": F.col("doc_id"), "doc_id": F.col("__row")}))
    cut = cut.withColumn("doc_id", F.col("__id"))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, placed in training sequences."""
    return pack_documents(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_copies),
    ("near_dedup", without_near_copies),
    ("substring_dedup", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents below ``sf_dir``.

    Every stage's result is written to the shared checkpoint folder and read again, so a lost
    executor repeats one stage at most.
    """
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
