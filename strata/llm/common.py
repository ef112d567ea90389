"""Helpers that the corpus operators share."""

from __future__ import annotations

import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import checkpoint_root
from strata.sources.tables import read_table


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ``documents`` table below ``sf_dir``."""
    return read_table(spark, sf_dir, "documents")


def text_bytes(name: str = "text") -> Column:
    """A text column as UTF-8 bytes; a null text is empty."""
    return F.coalesce(F.col(name), F.lit("")).cast("binary")


def staged(df: DataFrame) -> DataFrame:
    """``df`` computed once into the shared checkpoint folder, so that later passes read it
    from there and a lost executor costs no recomputation."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def lower_ascii(texts: pa.BinaryArray) -> pa.BinaryArray:
    """Lower-case A-Z in every value; bytes of longer UTF-8 characters are never in that range."""
    if len(texts) == 0:
        return texts
    valid, offsets, data = texts.buffers()
    lowered = pa.py_buffer(data.to_pybytes().lower() if data is not None else b"")
    return pa.Array.from_buffers(texts.type, len(texts), [valid, offsets, lowered], texts.null_count, texts.offset)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
