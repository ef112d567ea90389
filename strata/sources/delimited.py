"""Delimited-text tables with a header row, including repeated header names.

Published spreadsheets sometimes repeat a column header. Spark would rename the
copies by position; this reader instead keeps the first name and gives the k-th
repeat the suffix ``.k`` (``a, b, a`` becomes ``a, b, a.1``), so a later step can drop
the copy by a stable name. Files of one table may differ in the order and set of their columns.
"""

from __future__ import annotations

import csv
import io
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

READ_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true", "encoding": "UTF-8"}

# Keep outer white space and line breaks of a field; refuse records of the wrong length.
VERBATIM = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "lineSep": "\n",
            "nullValue": "", "mode": "FAILFAST"}


def dedupe_headers(names: list[str]) -> list[str]:
    """Suffix repeated names with ``.1``, ``.2``, ... skipping names already taken."""
    seen: dict[str, int] = {}
    taken = set(names)
    out = []
    for name in names:
        if name not in seen:
            seen[name] = 0
            out.append(name)
            continue
        k = seen[name]
        while True:
            k += 1
            candidate = f"{name}.{k}"
            if candidate not in taken:
                break
        seen[name] = k
        taken.add(candidate)
        out.append(candidate)
    return out


def header_names(spark: SparkSession, path: str) -> list[str]:
    """The header row of a delimited file (one line read, not the table)."""
    first = spark.read.text(path).first()
    return next(csv.reader(io.StringIO(first[0]))) if first else []


def file_layouts(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """The files at ``path`` by their header: column names, repeated ones told apart -> files.

    One pass over the lines finds every file's first; the driver gets one line per file.
    """
    lines = spark.read.text(path).select(
        "value", F.monotonically_increasing_id().alias("line"), "_metadata.file_path", "_metadata.file_block_start"
    )
    headers = lines.where("file_block_start = 0").groupBy("file_path").agg(F.min_by("value", "line").alias("header"))
    layouts: dict[tuple[str, ...], list[str]] = {}
    for row in headers.orderBy("file_path").collect():
        names = dedupe_headers(next(csv.reader(io.StringIO(row.header)), []))
        layouts.setdefault(tuple(names), []).append(row.file_path)
    return layouts


def read_mixed_layouts(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read delimited files of which each has a header of its own: columns are matched by name.

    Columns of ``schema`` that a file lacks are null there; its other columns are dropped. All
    text is kept as it stands; a record that does not fit its file's header, or a value that
    does not cast, fails the query. Files with equal headers are read together.
    """
    def read(names: tuple[str, ...], files: list[str]) -> DataFrame:
        as_text = T.StructType([T.StructField(n, T.StringType()) for n in names])
        rows = spark.read.schema(as_text).options(**READ_OPTIONS, **VERBATIM).csv(files)
        return rows.select(*[
            (F.col(f"`{f.name}`") if f.name in names else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema.fields
        ])

    parts = [read(names, files) for names, files in file_layouts(spark, path).items()]
    return reduce(DataFrame.unionAll, parts, spark.createDataFrame([], schema))


def layout_differences(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The columns of ``schema`` that each file lacks, and the columns it has beside them."""
    wanted = schema.fieldNames()
    rows = [
        (file, [c for c in wanted if c not in names], [c for c in names if c not in wanted])
        for names, files in file_layouts(spark, path).items()
        for file in files
    ]
    return spark.createDataFrame(rows, "file string, missing array<string>, unknown array<string>")


def read_delimited_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read delimited text with a header; blanks are missing.

    Repeated header names follow ``dedupe_headers``. With ``schema`` its columns are taken by
    these names and cast, and all text is kept as it stands; a record of another length or a
    value that does not cast fails the query. Without it types are inferred.
    """
    names = dedupe_headers(header_names(spark, path))
    if schema is None:
        return spark.read.options(**READ_OPTIONS, inferSchema="true").csv(path).toDF(*names)
    as_text = T.StructType([T.StructField(n, T.StringType()) for n in names])
    rows = spark.read.schema(as_text).options(**READ_OPTIONS, **VERBATIM).csv(path)
    return rows.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])
