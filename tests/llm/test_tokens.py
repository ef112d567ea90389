"""Tokenising, packing and sharding against the public libraries and their own laws."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm.common import tokenizer_file
from strata.llm.packing import GROUP_BYTES, fill_windows, fullest_set, pack_documents
from strata.llm.pieces import decode_documents, encode_documents
from strata.llm.sharding import shard_of, shuffle_into_shards, write_shards


def test_pieces_equal_the_library(corpus, texts, nothing):
    model = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    for row in decode_documents(encode_documents(corpus)).collect():
        ids = model.encode(texts[row.doc_id] or "")
        assert (row.ids, row.text) == (ids, model.decode(ids))
    assert encode_documents(nothing).count() == 0


def test_long_unbroken_runs_equal_the_library(spark):
    # made up for the test: runs whose pairs all merge with each other
    runs = [c * 200_000 for c in ("a", "-", " ", "ab-", "中文")] + ["=" * n + "-" * n for n in (255, 256, 257, 300)]
    model = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    table = spark.createDataFrame(list(enumerate(runs)), "doc_id long, text string")
    for row in encode_documents(table).collect():
        assert row.ids == model.encode(runs[row.doc_id])


def test_packing_keeps_every_id_once(corpus, texts, nothing):
    coder = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    coder.encode_special_tokens = True
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in pack_documents(corpus, capacity=512).collect():
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
    for doc_id, text in texts.items():
        parts = sorted(pieces[doc_id])
        assert sum((ids for _, ids in parts), []) == coder.encode(text or "", add_special_tokens=False).ids + [1]
    for places in sequences.values():
        places.sort()
        ends = np.cumsum([length for _, length in places])
        assert [at for at, _ in places] == [0, *ends[:-1]] and ends[-1] <= 512
    assert pack_documents(nothing).count() == 0


def test_long_documents_are_packed_in_several_groups(spark):
    text = F.repeat(F.lit("internationalisation "), 50_000)
    packed = pack_documents(spark.range(64, numPartitions=8).select(F.col("id").alias("doc_id"), text.alias("text")))
    groups = packed.groupBy(F.shiftright("sequence_id", 32)).agg(F.sum(F.length("ids")).alias("size")).collect()
    assert len(groups) == 64 * 21 * 50_000 // GROUP_BYTES
    assert max(g["size"] for g in groups) <= 2 * 4 * GROUP_BYTES


def test_fullest_set_is_the_best_possible():
    rng = np.random.default_rng(0)
    for _ in range(50):
        room = int(rng.integers(1, 60))
        lengths = rng.integers(1, 40, 7)
        taken = fullest_set(np.bincount(lengths, minlength=61), room)
        sums = {0}
        for length in lengths:
            sums |= {s + int(length) for s in sums}
        assert sum(length * n for length, n in taken.items()) == max(s for s in sums if s <= room)
        assert all(n <= (lengths == length).sum() for length, n in taken.items())


def test_windows_waste_little():
    lengths = np.random.default_rng(4).integers(1, 2049, 5000)
    window, _ = fill_windows(lengths, 2048)
    assert (window.max() + 1) * 2048 < 1.02 * lengths.sum()


def test_shards_hold_every_record_in_gapless_slots(spark, corpus, texts, nothing, tmp_path):
    shuffled = shuffle_into_shards(corpus, shards=4, bucket_bytes=1 << 14)
    rows = shuffled.collect()
    assert {r.doc_id: r.text for r in rows} == texts
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sorted(map(str, rows)) == sorted(map(str, shuffle_into_shards(corpus.repartition(2), 4, bucket_bytes=1 << 14).collect()))
    moved = corpus.select(shard_of("doc_id", 4, 17).alias("a"), shard_of("doc_id", 5, 17).alias("b")).where("a <> b")
    assert {r.b for r in moved.collect()} == {4}
    write_shards(shuffled, str(tmp_path / "shards"))
    assert spark.read.parquet(str(tmp_path / "shards")).count() == len(texts)
    assert shuffle_into_shards(nothing).count() == 0
