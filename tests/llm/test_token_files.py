"""Token files read back, against the public tokenizer."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm.common import tokenizer_file
from strata.llm.token_files import TokenFile, read_document, read_token_files, write_token_files
from strata.session import scratch_path


@pytest.fixture(scope="module")
def stored(spark, corpus):
    folder = scratch_path(spark, "token-files")
    write_token_files(corpus, folder)
    return folder


@pytest.fixture(scope="module")
def expected(texts):
    coder = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    coder.encode_special_tokens = True
    return {i: [*coder.encode(texts[i] or "", add_special_tokens=False).ids, 0] for i in sorted(texts)}


def test_files_give_back_every_id_in_order(spark, stored, expected):
    at = 0
    rows = read_token_files(spark, stored).orderBy("start").collect()
    assert [r.doc_id for r in rows] == list(expected)
    for row in rows:
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert (row.start, row.n_tokens, ids) == (at, len(ids), expected[row.doc_id])
        at += len(ids)


def test_one_document_is_read_on_its_own(spark, stored, expected):
    assert all(read_document(spark, stored, i) == expected[i] for i in (40, 43, 90))
    assert read_document(spark, stored, 12345) is None


def test_a_file_with_another_dictionary_is_refused(spark, stored, tmp_path):
    name = spark.read.parquet(f"{stored}/files").first()["file"]
    (tmp_path / "dictionary").write_bytes(b"another")
    with open(f"{stored}/{name}", "rb") as file:
        (tmp_path / name).write_bytes(file.read())
    with pytest.raises(ValueError, match="dictionary"):
        TokenFile(str(tmp_path), name)


def test_empty_tables_repeated_rows_and_missing_ids(spark, nothing):
    rows = spark.createDataFrame([(None, "b"), (3, "a"), (3, "a"), (None, None)], "doc_id long, text string")
    for docs, ids in ((nothing, []), (rows, [None, None, 3, 3])):
        folder = scratch_path(spark, "token-files")
        write_token_files(docs, folder)
        found = read_token_files(spark, folder)
        assert [r.doc_id for r in found.orderBy("start").collect()] == ids
    assert found.agg(F.sum("n_tokens")).first()[0] == 7
