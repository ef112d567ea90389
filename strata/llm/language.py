"""Language of a text by unigram models over the pieces of a public vocabulary.

A language gives each vocabulary piece a probability. A word's probability is the sum over
all ways to cut it into pieces, computed by a forward pass; a text's is the product.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.common import tokenizer_file

WORDS = re.compile(r"[^\W\d_]+")
UNDETERMINED = "und"
CACHED_WORDS = 300_000
#: Words, and letters beside a single longer word, whose segmentations are held at once.
BLOCK_WORDS = 10_000
BLOCK_LETTERS = 200_000
#: Letters after which the chances of a long word are scaled up again, before they vanish.
RESCALE = 16
FACTOR = np.uint64(0x100000001B3)


def letter_runs(text: str) -> list[str]:
    """Unbroken runs of letters, in lower case.

    Signs such as ² and Ⅷ, which regular expressions count among the letters, end a run.
    """
    words = WORDS.findall(text.lower())
    if "".join(words).isalpha():
        return words
    return [run for word in words for run in "".join(c if c.isalpha() else " " for c in word).split()]


def word_blocks(words: list[str]) -> Iterator[tuple[int, int]]:
    """Ranges of words that are taken together."""
    start, letters = 0, 0
    for at, word in enumerate(words):
        if at > start and (at - start == BLOCK_WORDS or letters + len(word) > BLOCK_LETTERS):
            yield start, at
            start, letters = at, 0
        letters += len(word)
    if words:
        yield start, len(words)


class Vocabulary:
    """Finds every vocabulary piece inside words, all words at once."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        kept = [i for i in range(model.get_piece_size()) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        by_length = defaultdict(list)
        for i in kept:
            codes = np.array([ord(c) for c in model.id_to_piece(i)], np.uint64)
            value = np.uint64(0)
            with np.errstate(over="ignore"):
                for code in codes:
                    value = value * FACTOR + code
            by_length[len(codes)].append((int(value), i))
        self.tables = {
            n: tuple(np.array(c, k) for c, k in zip(zip(*sorted(pairs), strict=True), (np.uint64, np.int64), strict=True))
            for n, pairs in sorted(by_length.items())
        }
        self.unknown = model.get_piece_size()  # one more id, for characters without a piece

    def lattice(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Edges (from state, to state, piece) of every word, and each word's first state.

        A word of n characters, its word-start sign included, has the n + 1 states between them.
        """
        codes = np.frombuffer("".join("▁" + w for w in words).encode("utf-32-le"), "<u4").astype(np.uint64)
        lengths = np.array([len(w) + 1 for w in words])
        owner = np.repeat(np.arange(len(words)), lengths)
        value, sources, targets, pieces = np.zeros(len(codes), np.uint64), [], [], []
        for n in range(1, max(self.tables) + 1):
            count = len(codes) - n + 1
            if count <= 0:
                break
            value = value[:count] * FACTOR + codes[n - 1 :]
            inside = np.flatnonzero(owner[:count] == owner[n - 1 :])
            keys, ids = self.tables.get(n, (np.zeros(1, np.uint64), np.zeros(1, np.int64)))
            at = np.minimum(np.searchsorted(keys, value[inside]), len(keys) - 1)
            hit = keys[at] == value[inside]
            if n == 1:
                found, piece = inside, np.where(hit, ids[at], self.unknown)
            else:
                found, piece = inside[hit], ids[at[hit]]
            sources.append(found + owner[found])
            targets.append(found + owner[found] + n)
            pieces.append(piece)
        first = np.cumsum(lengths + 1) - lengths - 1
        return np.concatenate(sources), np.concatenate(targets), np.concatenate(pieces), first

    def log_likelihoods(self, words: list[str], chances: np.ndarray) -> np.ndarray:
        """Log-probability of each word under each language, summed over all segmentations."""
        blocks = [self._block(words[start:stop], chances) for start, stop in word_blocks(words)]
        return np.concatenate(blocks) if blocks else np.zeros((0, chances.shape[1]))

    def _block(self, words: list[str], chances: np.ndarray) -> np.ndarray:
        sources, targets, pieces, first = self.lattice(words)
        states = int(targets.max()) + 1
        step = targets - first[np.searchsorted(first, targets, side="right") - 1]
        order = np.lexsort((targets, step))
        sources, targets, pieces, step = sources[order], targets[order], pieces[order], step[order]
        mass = np.zeros((states, chances.shape[1]))
        mass[first] = 1
        last, reach = np.append(first[1:], states) - 1, max(self.tables)
        scale = np.zeros((len(words), chances.shape[1]))
        for edges in np.split(np.arange(len(step)), np.flatnonzero(np.diff(step)) + 1):
            to = targets[edges]
            heads = np.flatnonzero(np.append(True, to[1:] != to[:-1]))
            mass[to[heads]] = np.add.reduceat(mass[sources[edges]] * chances[pieces[edges]], heads, axis=0)
            at = int(step[edges[0]])
            if at % RESCALE == 0:
                # later states follow from the last few alone, so only these are scaled
                long = np.flatnonzero(last - first > at)
                recent = first[long, None] + np.arange(max(0, at - reach + 1), at + 1)
                now = mass[first[long] + at]
                scale[long] += np.log(now)
                mass[recent] /= now[:, None]
        return np.log(mass[last]) + scale


@cache
def vocabulary_at(path: str) -> Vocabulary:
    """The vocabulary of a file, kept from task to task of a worker."""
    return Vocabulary(path)


@dataclass
class LanguageModel:
    """Languages and the chance of every vocabulary piece in each."""

    languages: list[str]
    chances: np.ndarray
    vocabulary_path: str | None


def _count_pieces(path: str | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = vocabulary_at(path or tokenizer_file("piece_bpe_32k.model"))
        totals: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(vocabulary.unknown + 1))
        words: dict[str, Counter] = defaultdict(Counter)

        def settle() -> None:
            for lang, counts in words.items():
                found, times = list(counts), np.array(list(counts.values()))
                for start, stop in word_blocks(found):
                    sources, _, pieces, first = vocabulary.lattice(found[start:stop])
                    weight = times[start + np.searchsorted(first, sources, side="right") - 1]
                    totals[lang] += np.bincount(pieces, weight, vocabulary.unknown + 1)
            words.clear()

        for batch in batches:
            for lang, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                words[lang].update(letter_runs(text))
                if sum(map(len, words.values())) > CACHED_WORDS:
                    settle()
        settle()
        for lang, counts in totals.items():
            seen = np.flatnonzero(counts)
            columns = [pa.array([lang] * len(seen), pa.string()), pa.array(seen, pa.int64()), pa.array(counts[seen])]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "piece", "count"])

    return run


def fit_languages(docs: DataFrame, vocabulary_path: str | None = None) -> LanguageModel:
    """Learn piece probabilities from every row (text, lang) that has both.

    Each place where a piece fits into a word counts once. The result is one number per
    vocabulary piece and language, whatever the size of the corpus.
    """
    labelled = docs.where("lang is not null and text is not null").select("lang", "text")
    counts = labelled.mapInArrow(_count_pieces(vocabulary_path), "lang string, piece long, count double")
    table = counts.groupBy("lang", "piece").agg(F.sum("count").alias("count")).toPandas()
    languages = sorted(table["lang"].unique())
    size = vocabulary_at(vocabulary_path or tokenizer_file("piece_bpe_32k.model")).unknown + 1
    chances = np.full((size, len(languages)), 0.5)
    chances[table["piece"].astype(int), np.searchsorted(languages, table["lang"]) if languages else []] += table["count"]
    chances[-1] = chances[:-1].min(axis=0) if languages else 1
    return LanguageModel(languages, chances / chances.sum(axis=0), vocabulary_path)


def detect_language(text: str | Column, model: LanguageModel) -> Column:
    """Struct (lang, score) of a text column: the likeliest learned language and its posterior chance.

    Whole texts are read. A text that is null or has no letter, and any text under a model
    that has learned nothing, is ``und`` with score 0.
    """

    @F.pandas_udf("lang string, score double")
    def detect(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        vocabulary = vocabulary_at(model.vocabulary_path or tokenizer_file("piece_bpe_32k.model"))
        place: dict[str, int] = {}
        table = np.zeros((0, len(model.languages)))
        for texts in batches:
            found = [letter_runs(t) if t and model.languages else [] for t in texts]
            new = list({w for words in found for w in words if w not in place})
            if len(place) + len(new) > CACHED_WORDS:
                place, table = {}, table[:0]
                new = list({w for words in found for w in words})
            if new:
                place.update(zip(new, range(len(place), len(place) + len(new)), strict=True))
                table = np.concatenate([table, vocabulary.log_likelihoods(new, model.chances)])
            langs, scores = [], []
            for words in found:
                if not words:
                    langs.append(UNDETERMINED)
                    scores.append(0.0)
                    continue
                total = table[np.fromiter(map(place.__getitem__, words), np.int64, len(words))].sum(axis=0)
                best = int(total.argmax())
                langs.append(model.languages[best])
                scores.append(float(1 / np.exp(total - total[best]).sum()))
            yield pd.DataFrame({"lang": langs, "score": scores})

    return detect(text)
