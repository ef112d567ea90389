"""The corpus pipeline, stage by stage and as a whole."""

from __future__ import annotations

import random

import corpus_pipeline


def test_every_stage_takes_effect(spark, sf001):
    docs = corpus_pipeline.documents(spark, sf001)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf001)
        assert kept.schema.names == docs.schema.names
        kept = kept.cache()
        if name == "substring_dedup":
            assert kept.count() == docs.count()
            assert kept.agg({"n_chars": "sum"}).first()[0] < docs.agg({"n_chars": "sum"}).first()[0]
        else:
            assert 0.8 * docs.count() < kept.count() <= docs.count()
        docs = kept
    packed = corpus_pipeline.run(spark, sf001)
    assert packed.select("doc_id").distinct().count() == docs.count()


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    rng = random.Random(8)
    a, b, c, d = (" ".join(str(rng.randrange(10**6)) for _ in range(60)) for _ in range(4))
    rows = [(1, a), (1, a), (2, b), (2, c), (3, b), (None, c), (None, d), (None, d)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    copies = corpus_pipeline.without_copies(spark, docs, "")
    near = corpus_pipeline.without_near_copies(spark, docs, "")
    assert sorted(map(str, map(tuple, copies.collect()))) == sorted(map(str, [(1, a), (3, b), (2, c), (None, d)]))
    assert sorted(map(str, map(tuple, near.collect()))) == sorted(map(str, [(1, a), (2, b), (2, c), (None, d)]))
    cut = corpus_pipeline.without_repeated_passages(spark, copies, "")
    assert sorted(map(str, cut.collect())) == sorted(map(str, copies.collect()))
    assert {r.doc_id for r in corpus_pipeline.packed(spark, cut, "").collect()} == {1, 2, 3, None}


def test_an_empty_corpus_gives_no_sequences(spark, sf001, tmp_path):
    tables = {name: corpus_pipeline.read_table(spark, sf001, name) for name in ("documents", "labels")}
    for name, table in tables.items():
        table.where("doc_id < 0" if name == "documents" else "true").write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
