"""The filter audit against filters that really run, one after the other, in every order."""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import permutations

from strata.llm.filter_audit import COUNTS, filter_interactions

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# made up for the test: texts that pass all filters, fail some, or repeat
PROSE = " ".join(f"w{i}" for i in range(120))
TEXTS = [
    PROSE, PROSE, PROSE + " $", "LOUD " * 110, " \t\n", "", None, None, "short one", "\x0bshort  one ",
    PROSE.upper(), PROSE + " é" * 40, "A b", "A b",
]
LANGS = ["en", "en", "de", None, "", "en", "de", "en"]
SCHEMA = "doc_id long, text string, lang string, part string, fails int, n string"


def failures(rows: list[tuple]) -> list[set[str]]:
    first: dict[str, int] = {}
    for doc_id, text, *_ in rows:
        first[text or ""] = min(first.get(text or "", doc_id), doc_id)
    found = []
    for doc_id, text, *_ in rows:
        text = text or ""
        words = WORD.findall(text)
        fails = {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": any(c in text for c in "#$%&*|"),
            "E": first[text] < doc_id,
        }
        found.append({letter for letter, failed in fails.items() if failed})
    return found


def run_filters(rows: list[tuple], labels: dict[int, tuple]) -> dict[tuple, tuple]:
    """All counts, by removing documents for real."""
    parts = defaultdict(list)
    for row, fails in zip(rows, failures(rows), strict=True):
        parts[row[2] or ""].append((fails, *labels.get(row[0], (None, None))))
    steps, shapley = {}, defaultdict(int)
    for part, docs in parts.items():
        for order in permutations("ABCDE"):
            left = docs
            for step, letter in enumerate(order, 1):
                removed = [d for d in left if letter in d[0]]
                redundant = sum(letter in d[0] for d in docs) - len(removed)
                left = [d for d in left if letter not in d[0]]
                alone = sum(d[0] == {letter} for d in docs)
                good, toxic = (sum(d[k] == 1 for d in removed) for k in (1, 2))
                steps[part, "".join(order), step] = (len(left), len(removed), redundant, alone, good, toxic)
                shapley[part, letter] += len(removed)
    return {key: (*counts, shapley[key[0], key[1][key[2] - 1]]) for key, counts in steps.items()}


def test_every_order_equals_running_the_filters(spark):
    rows = [(i, TEXTS[i % len(TEXTS)], LANGS[i % len(LANGS)], "x", 1, "y") for i in range(60)]
    rows.append(rows[0])
    labels = {i: (i % 2, int(i % 3 == 0)) for i in range(0, 60, 2)} | {7: (None, 1), 999: (1, 1)}
    marks = spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id long, quality int, toxic int")
    found = filter_interactions(spark.createDataFrame(rows, SCHEMA).repartition(3), marks).collect()
    got = {(r.part, r.filter_order, r.step): tuple(r[c] for c in [*COUNTS, "shapley"]) for r in found}
    assert got == run_filters(rows, labels)
    assert len(found) == len(got) == 3 * 600


def test_rows_without_an_id_repeat_those_that_have_one(spark, nothing):
    marks = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    rows = [(None, PROSE, "en", "", 0, ""), (4, PROSE, "en", "", 0, "")]
    found = filter_interactions(spark.createDataFrame(rows, SCHEMA), marks).where("filter_order = 'EABCD' and step = 1")
    assert [(r.kept, r.removed) for r in found.collect()] == [(1, 1)]
    assert filter_interactions(nothing, marks).count() == 0
