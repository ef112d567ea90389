"""Licences, language and toxicity."""

from __future__ import annotations

import random

import numpy as np
import sentencepiece
from pyspark.sql import functions as F

from strata.llm.common import documents, tokenizer_file
from strata.llm.language import detect_language, fit_languages, vocabulary_at
from strata.llm.licenses import COMMON_WORDS, NOTICES, scan_licenses
from strata.llm.queries import document_toxicity, held_out
from strata.llm.toxicity import fit_toxicity, toxicity_score
from strata.sources.tables import read_table


def test_licence_phrases_and_names(spark):
    cases = {
        1: ("Released under the MIT License. mit\nLICENSE!", (7, 2, 3, 5, "mit", "mit")),
        2: ("...GNU Lesser General Public License v3", (6, 1, 2, 2, "gpl", "gpl,lgpl")),
        3: ("Licensed under the Apache License, Version 2.0.", (8, 1, 3, 3, "apache", "apache")),
        4: ("Licensed under CC BY-NC 4.0.", (7, 0, None, None, "", "cc-by-nc")),
        5: ("the mitlicense, mit or license; general license", (7, 0, None, None, "", "")),
        6: (None, (0, 0, None, None, "", "")),
        7: ("...", (0, 0, None, None, "", "")),
        8: ("émit license", (2, 0, None, None, "", "")),
        9: ("except in compliance with the License", (6, 0, None, None, "", "apache")),
        10: ("except in compliance with this license", (6, 0, None, None, "", "")),
        11: ("licensed under cc or sa", (5, 0, None, None, "", "")),
        12: ("Source, and binary forms; hereby granted, free of charge", (9, 0, None, None, "", "bsd,mit")),
    }
    table = spark.createDataFrame([(i, t, "x") for i, (t, _) in cases.items()], "doc_id long, text string, labels string")
    got = {r.doc_id: r for r in scan_licenses(table).collect()}
    for i, (_, want) in cases.items():
        assert tuple(got[i])[1:7] == want
        assert 0 <= got[i].score <= 1 and (got[i].score > 0) == bool(want[5])
    assert scan_licenses(table.limit(0)).count() == 0
    repeated = scan_licenses(table.unionByName(table)).collect()
    assert sorted(str(r[:7]) for r in repeated) == sorted([str(r[:7]) for r in got.values()] * 2)


def test_licences_of_rows_with_one_id_are_shared_but_not_mixed(spark):
    rows = [(1, "the mit"), (1, "a b license"), (2, "mit license"), (2, "x apache license")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id, r.n_base, r.labels) for r in scan_licenses(table).collect())
    assert got == [(1, 0, "")] * 2 + [(2, 2, "apache,mit")] * 2


def test_every_notice_is_found_whole(spark):
    table = spark.createDataFrame([(i, notice) for i, (_, notice, _) in enumerate(NOTICES)], "doc_id long, text string")
    for r in scan_licenses(table).collect():
        assert NOTICES[r.doc_id][0] in r.labels.split(",") and r.score > 0.999


def test_indexed_notice_words_survive_lower_casing():
    assert not any("k" in word for _, notice, _ in NOTICES for word in set(notice.split()) - COMMON_WORDS)


def test_language_of_held_out_documents(spark, sf001):
    docs = documents(spark, sf001).where("lang is not null and text is not null")
    model = fit_languages(docs.where(~held_out(4, 2)))
    found = docs.where(held_out(4, 2)).select("lang", detect_language("text", model).alias("found"))
    right, score = found.agg(F.avg((F.col("lang") == F.col("found.lang")).cast("int")), F.min("found.score")).first()
    assert right > 0.95 and score > 0
    odd = spark.createDataFrame([(None,), ("",), ("12 ?! ² ½ Ⅷ ①",), ("x" * 5000,)], "text string")
    langs = [r[0] for r in odd.select(detect_language("text", model)["lang"]).collect()]
    assert langs[:3] == ["und"] * 3 and langs[3] in model.languages
    nothing_learned = fit_languages(docs.limit(0))
    assert {r[0] for r in docs.limit(3).select(detect_language("text", nothing_learned)["lang"]).collect()} == {"und"}


def test_chances_of_words_sum_over_all_segmentations():
    path = tokenizer_file("piece_bpe_32k.model")
    pieces, vocabulary = sentencepiece.SentencePieceProcessor(model_file=path), vocabulary_at(path)
    chances = np.random.default_rng(0).dirichlet(np.ones(vocabulary.unknown + 1), 2).T + 1e-12
    rng = random.Random(4)
    words = ["".join(rng.choice("aeinrst中") for _ in range(n)) for n in (1, 4, 15, 16, 17, 33, 400)]
    for word, found in zip(words, vocabulary.log_likelihoods(words, chances), strict=True):
        text, total = "▁" + word, [np.log(np.ones(2))]
        for end in range(1, len(text) + 1):
            ways = []
            for start in range(max(0, end - 20), end):
                piece = pieces.piece_to_id(text[start:end])
                if not pieces.is_unknown(piece):
                    ways.append(total[start] + np.log(chances[piece]))
                elif start == end - 1:
                    ways.append(total[start] + np.log(chances[-1]))
            total.append(np.logaddexp.reduce(ways))
        np.testing.assert_allclose(found, total[-1], rtol=1e-12)


def test_toxicity_learns_insults_and_their_endings(spark):
    # made-up insults: one fixed word and one stem with changing endings
    rng = random.Random(3)
    plain = ["".join(rng.choice("aeioulmnrst") for _ in range(6)) for _ in range(300)]
    rows = []
    for i in range(600):
        words = [rng.choice(plain) for _ in range(30)]
        if i % 10 == 0:
            words[5] = "zogbag" if i % 20 else "wurp" + rng.choice(plain)
        rows.append((i, " ".join(words), int(i % 10 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(table.drop("toxic"), table.select("doc_id", "toxic").where("doc_id < 400"))
    scored = table.select("doc_id", "toxic", toxicity_score("text", model).alias("score"))
    assert scored.where("(score >= 0.5) <> (toxic = 1)").count() == 0
    odd = spark.createDataFrame([(None,), ("",)], "text string").select(toxicity_score("text", model))
    assert all(0 <= r[0] < 0.5 for r in odd.collect())
    blank = fit_toxicity(table.drop("toxic"), table.select("doc_id", "toxic").limit(0))
    assert blank.score("zogbag") < 1e-9
    strangers = fit_toxicity(table.where("doc_id > 500").drop("toxic"), table.select("doc_id", "toxic").where("doc_id < 400"))
    assert strangers.score("zogbag") < 1e-9


def test_clean_documents_are_left_alone(spark, sf001):
    scored = document_toxicity(spark, sf001).join(read_table(spark, sf001, "labels"), "doc_id")
    assert scored.where("toxic = 0 and predicted = 1").count() == 0
    assert scored.where("toxic = 1 and predicted = 1").count() > scored.where("toxic = 1").count() / 2
