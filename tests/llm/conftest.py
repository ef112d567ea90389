"""A small made-up corpus with the rows that corpus operators find hard."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, component_id int, shard string, n_words string, score string"


def made_up_texts() -> dict[int, str | None]:
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdefgé") for _ in range(rng.randint(2, 8))) for _ in range(400)]

    def prose(n: int) -> str:
        return " ".join(rng.choice(words) for _ in range(n))

    passage, base = prose(40), prose(300)
    texts = {i: prose(rng.randint(1, 80)) for i in range(40)}
    texts |= {40: None, 41: "", 42: " \t\n", 43: "one", 44: "ONE", 45: "two words", 46: "É é ▁ 🙂 <s> <|endoftext|>\x00"}
    texts |= {50 + i: base for i in range(6)} | {60 + i: base.replace(" ", "  ", i) for i in range(3)}
    texts |= {70 + i: base + " " + prose(1) for i in range(5)}
    texts |= {80 + i: f"{prose(9)}\n{passage}\n{prose(9)}" for i in range(6)}
    texts |= {90: prose(20_000), 91: "x" * 3000, 92: "na " * 500, 93: base.encode().upper().decode()}
    return texts


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    return made_up_texts()


@pytest.fixture(scope="session")
def corpus(spark, texts):
    """The corpus with extra columns named like those that operators add."""
    rows = [(i, t, "xx" if i % 2 else None, 7, "a", None, "b") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)
