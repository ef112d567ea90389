"""How quality filters interact: what each removes in every order in which they could run.

A document's filter failures are one small bit mask, so the corpus collapses to a few counted
cells. Every cell is then folded over all orders of the filters, and the weighted steps of the
cells are summed.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"

COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]
STEPS = f"array<struct<filter_order: string, step: int, filter: string, {', '.join(f'{c}: bigint' for c in COUNTS)}>>"


def text_failures(text: Column) -> dict[str, Column]:
    """The filters that judge a text on its own, by letter: true where the text fails.

    A: fewer than 100 words. B: fewer than 80% of the words are distinct. C: more than 10% of
    the characters are A-Z. D: a character of ``#$%&*|`` occurs.
    """
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    words = F.split(trimmed, r"[\x20\x09-\x0D]+")
    count = F.when(trimmed == "", 0).otherwise(F.size(words))
    return {
        "A": count < 100,
        "B": F.lit(100) * F.size(F.array_distinct(words)) < F.lit(80) * count,
        "C": F.lit(100) * F.regexp_count(text, F.lit("[A-Z]")) > F.lit(10) * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def failure_cells(docs: DataFrame, labels: DataFrame, part: str) -> DataFrame:
    """(part, fails, good, toxic, n): documents counted by failure mask and labels.

    The last filter, E, fails a document whose text a smaller doc_id holds too. Equal texts are
    counted together before the one row of each group that passes E is told apart, so a text
    with very many copies is a few rows by then.
    """
    text = F.coalesce("text", F.lit(""))
    alone = text_failures(text)
    mask = sum((F.when(fails, 1 << bit).otherwise(0) for bit, fails in enumerate(alone.values())), F.lit(0))
    judged = docs.select(
        # a row without an id comes after all others
        F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("doc_id"),
        F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        mask.alias("fails"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
    )
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    kind = ["digest", "part", "fails", "good", "toxic"]
    rows = judged.join(marks, "doc_id", "left").na.fill(False, ["good", "toxic"]).groupBy("doc_id", *kind).count()
    copies = rows.groupBy(*kind).agg(F.sum("count").alias("n"), F.min(F.struct("doc_id", "count")).alias("first"))
    least = F.min("first.doc_id").over(Window.partitionBy("digest"))
    passing = F.when(F.col("first.doc_id") == least, F.col("first.count")).otherwise(0)
    split = copies.select("part", "fails", "good", "toxic", F.col("n").alias("all"), passing.alias("passing"))
    repeated = 1 << len(alone)
    both = F.inline(
        F.array(
            F.struct(F.col("fails").alias("mask"), F.col("passing").alias("n")),
            F.struct((F.col("fails") + repeated).alias("mask"), (F.col("all") - F.col("passing")).alias("n")),
        )
    )
    cells = split.select("part", "good", "toxic", both).groupBy("part", F.col("mask").alias("fails"), "good", "toxic")
    return cells.agg(F.sum("n").alias("n"))


def steps_of_orders(orders: Column, bits: dict[str, int]) -> Column:
    """One cell's documents at every step of every order: ``orders`` holds the filters' letters in turn.

    An order is folded from left to right. The fold carries the mask of the filters already
    applied, which tells whether the cell is still there when the next filter comes.
    """
    fails, n = F.col("fails"), F.col("n")
    bit_of = F.create_map(*(F.lit(x) for pair in bits.items() for x in pair))

    def fold(order: Column) -> Column:
        def apply(done: Column, letter: Column) -> Column:
            bit = F.element_at(bit_of, letter)
            gone, failing = fails.bitwiseAND(done["seen"]) != 0, fails.bitwiseAND(bit) != 0
            counted = {
                "kept": ~gone & ~failing,
                "removed": ~gone & failing,
                "redundant": gone & failing,
                "unique_fails": fails == bit,
                "good_lost": ~gone & failing & F.col("good"),
                "toxic_lost": ~gone & failing & F.col("toxic"),
            }
            step = F.struct(
                order.alias("filter_order"),
                (F.size(done["steps"]) + 1).alias("step"),
                letter.alias("filter"),
                *(F.when(counted[c], n).otherwise(0).alias(c) for c in COUNTS),
            )
            steps = F.concat(done["steps"], F.array(step).cast(STEPS))
            return F.struct(done["seen"].bitwiseOR(bit).alias("seen"), steps.alias("steps"))

        start = F.struct(F.lit(0).alias("seen"), F.array().cast(STEPS).alias("steps"))
        return F.aggregate(F.split(order, ""), start, apply, lambda done: done["steps"])

    return F.flatten(F.transform(orders, fold))


def filter_interactions(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """What each of the filters A to E does at each step of each order, per value of ``part``.

    Returns (part, filter_order, step, filter, kept, removed, redundant, unique_fails, good_lost,
    toxic_lost, shapley), one row for every part, order and step: documents left after the step,
    removed in it, failing its filter but removed before, failing no other filter, and removed
    in it although labelled good, or labelled toxic. ``shapley`` sums what the step's filter
    removes over all orders.

    Null texts and null parts are empty; repeated rows count each; a row without a doc_id is a
    repeat of any row with the same text that has one. Labels (doc_id, quality, toxic) that are
    null or missing are neither good nor toxic. An empty table gives an empty result.
    """
    orders = ["".join(order) for order in permutations("ABCDE")]
    bits = {letter: 1 << bit for bit, letter in enumerate("ABCDE")}
    steps = steps_of_orders(F.array(*map(F.lit, orders)), bits)
    folded = failure_cells(docs, labels, part).select("part", F.inline(steps))
    summed = folded.groupBy("part", "filter_order", "step", "filter").agg(*(F.sum(c).alias(c) for c in COUNTS))
    return summed.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "filter")))
