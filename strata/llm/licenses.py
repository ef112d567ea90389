"""Find licence notices by a positional index of their words.

The index holds the words of the known notices with their positions; of the function words
only those inside a key phrase, which count where the phrase's next word follows. A text's
licence words, found with their own positions, point to where a notice would have to begin; places where the
notice's rarest words agree on the same beginning are candidates, and a candidate counts only
if all words of its key phrase stand there too.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.common import staged

#: Licence names as (label, phrase); every place where the words stand consecutively counts.
BASE_PHRASES = [
    ("mit", "mit license"),
    ("apache", "apache license"),
    ("gpl", "general public license"),
]
#: Wording of public licences and notices as (label, notice, key phrase inside it).
NOTICES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy", "hereby granted free of charge"),
    ("apache", "licensed under the apache license version 2 0", "apache license version 2 0"),
    ("apache", "you may not use this file except in compliance with the license", "except in compliance with the license"),
    ("gpl", "under the terms of the gnu general public license as published by", "gnu general public license"),
    ("lgpl", "under the terms of the gnu lesser general public license", "gnu lesser general public license"),
    ("agpl", "under the terms of the gnu affero general public license", "gnu affero general public license"),
    ("mpl", "subject to the terms of the mozilla public license", "mozilla public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification", "source and binary forms"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose", "distribute this software for any purpose"),
    ("cc-by", "licensed under cc by 4 0", "cc by 4 0"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
]
#: Function words of the notices. They stand everywhere, so they never start a search and have
#: no weight; those of a key phrase are still checked.
COMMON_WORDS = set("a and any as by except for in is may not of or the this to under use with without you".split())
#: Rarest words of a key phrase that must agree on where it begins.
RARE_WORDS = 2
#: Everything that is neither a letter, a digit nor beyond ASCII separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _index_rows() -> list[tuple[int, str, bool, str, int, bool]]:
    """(notice, label, base, word, at, in_phrase) of every indexed word of every notice."""
    known = [(label, phrase, phrase, True) for label, phrase in BASE_PHRASES] + [(*n, False) for n in NOTICES]
    rows = []
    for number, (label, notice, phrase, base) in enumerate(known):
        words, key = notice.split(), phrase.split()
        first = next(i for i in range(len(words)) if words[i : i + len(key)] == key)
        for at, word in enumerate(words):
            in_phrase = first <= at < first + len(key)
            if in_phrase or word not in COMMON_WORDS:
                rows.append((number, label, base, word, at - first, in_phrase))
    return rows


def _common_pairs() -> list[str]:
    """Each function word of a key phrase with the word after it."""
    phrases = [phrase.split() for _, _, phrase in NOTICES]
    return sorted({f"{a} {b}" for words in phrases for a, b in pairwise(words) if a in COMMON_WORDS})


def _licence_words(docs: DataFrame, known: list[str]) -> DataFrame:
    """(row, doc_id, n_words, hits) with the position of every known word in the text.

    Function words count only where the next word of a key phrase follows.
    """
    # The notices are plain ASCII without a k, so full lower-casing finds the same words as A-Z alone.
    split = F.split(F.lower(F.coalesce("text", F.lit(""))), SEPARATORS)
    lead = F.when(F.col("parts")[0] == "", 1).otherwise(0)
    tail = F.when((F.size("parts") > 1) & (F.element_at("parts", -1) == ""), 1).otherwise(0)
    pairs = _common_pairs()
    common = sorted({pair.split()[0] for pair in pairs})

    def place(word: Column, i: Column) -> Column:
        in_pair = word.isin(common) & F.concat_ws(" ", word, F.get("parts", i + 1)).isin(pairs)
        return F.when(word.isin(known) | in_pair, F.struct((i - lead).alias("pos"), word.alias("word")))

    placed = F.transform("parts", place)
    return docs.select("doc_id", split.alias("parts")).select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        (F.size("parts") - lead - tail).cast("long").alias("n_words"),
        F.filter(placed, lambda h: h.isNotNull()).alias("hits"),
    )


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Count licence phrases and name the licences of every text.

    Returns one row per input row: doc_id, n_words, n_base (places of base phrases),
    first_word and last_word (their smallest and largest start, or null), base_labels, labels
    (distinct, sorted, comma-joined; empty without any) and score, the share of the best
    notice's words, weighted by rarity, that stand in place. Null and empty texts have no
    words. Rows with the same doc_id share their findings. Columns other than doc_id and text
    are ignored; an empty table gives an empty result.
    """
    rows = _index_rows()
    words = staged(_licence_words(docs, sorted({r[3] for r in rows} - COMMON_WORDS)))
    hits = words.select("row", "doc_id", F.explode("hits").alias("h")).select("row", "doc_id", "h.pos", "h.word")

    # Rarity over the whole corpus; the index has one row per word of each notice.
    texts = hits.select("row", "word").distinct().groupBy("word").agg(F.count(F.lit(1)).alias("texts"))
    index = docs.sparkSession.createDataFrame(
        rows, "notice int, label string, base boolean, word string, at int, in_phrase boolean"
    ).join(F.broadcast(texts), "word", "left")
    by_notice = Window.partitionBy("notice")
    rarest_first = by_notice.orderBy(F.desc("in_phrase"), F.desc("idf"), "at")
    rarity = F.log(F.lit(words.count() + 2.0) / (F.coalesce("texts", F.lit(0)) + 1))
    index = (
        index.withColumn("common", F.col("word").isin(sorted(COMMON_WORDS)))
        .withColumn("idf", F.when(F.col("common"), 0.0).otherwise(rarity))
        .withColumn("rare", F.col("in_phrase") & ~F.col("common") & (F.row_number().over(rarest_first) <= RARE_WORDS))
        .withColumn("rare_words", F.sum(F.col("rare").cast("int")).over(by_notice))
        .withColumn("phrase_words", F.sum(F.col("in_phrase").cast("int")).over(by_notice))
        .withColumn("whole", F.sum("idf").over(by_notice))
    )

    # Look the rare words up first: where they agree on a beginning, the notice may stand.
    starts = (
        hits.join(F.broadcast(index.where("rare")), "word")
        .groupBy("row", "notice", (F.col("pos") - F.col("at")).alias("start"))
        .agg(F.count(F.lit(1)).alias("agree"), F.first("rare_words").alias("rare_words"))
        .where("agree = rare_words")
        .select("row", "notice", "start")
    )
    places = (
        hits.join(F.broadcast(index), "word")
        .withColumn("start", F.col("pos") - F.col("at"))
        .join(starts, ["row", "notice", "start"])
        .groupBy("row", "doc_id", "notice", "start", "label", "base", "phrase_words", "whole")
        .agg(F.sum(F.col("in_phrase").cast("int")).alias("standing"), F.sum("idf").alias("found"))
        .where("standing = phrase_words")
        # rows with the same doc_id share a place that several of them hold
        .groupBy("doc_id", "notice", "start", "label", "base", "whole")
        .agg(F.max("found").alias("found"))
    )
    base = F.when(F.col("base"), F.col("start"))
    found = places.groupBy("doc_id").agg(
        F.count(base).alias("n_base"),
        F.min(base).cast("long").alias("first_word"),
        F.max(base).cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.collect_set(F.when(F.col("base"), F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.collect_set("label")), ",").alias("labels"),
        F.max(F.least(F.lit(1.0), F.col("found") / F.col("whole"))).alias("score"),
    )
    return words.select("doc_id", "n_words").join(found, "doc_id", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
        "first_word",
        "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
