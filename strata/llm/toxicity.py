"""Toxicity scores from weak supervision.

Many voters, each a word or a word beginning that insulting texts use, vote on a bounded
sample of labelled texts, and so do the labels. A generative model of the votes estimates how
reliable and how correlated the voters are and gives each text a posterior chance of being
toxic; a linear classifier trained on those chances then scores every document.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = re.compile(r"[^\W\d_]+")
BEGINNINGS = (4, 5)
#: Labelled rows the model is fitted on at most, chosen by a hash of their id.
LABELLED_ROWS = 20_000
VOTERS = 64
TERMS = 400
MIN_TEXTS = 3
LABEL_TRUST = 0.95
#: Correlation, given the class, from which voters share a voice.
CORRELATED = 0.3
MIN_LIFT = 50


def text_terms(text: str) -> set[str]:
    """Distinct lower-case words of a text and, marked with a star, their beginnings."""
    words = set(WORDS.findall(text.lower()))
    return words.union(*({w[:n] + "*" for w in words if len(w) >= n} for n in BEGINNINGS))


@dataclass
class ToxicityModel:
    """Weights of a linear classifier over terms; a text's features are the terms it holds."""

    weights: dict[str, float]
    bias: float

    def score(self, text: str | None) -> float:
        total = self.bias + sum(self.weights[t] for t in text_terms(text or "") & self.weights.keys())
        return float(1 / (1 + np.exp(-np.clip(total, -500, 500))))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = {0: Counter(), 1: Counter()}
    for batch in batches:
        for text, toxic in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            counts[toxic].update(text_terms(text))
    terms = list(counts[0] | counts[1])
    columns = [pa.array(terms, pa.string()), *(pa.array([counts[k][t] for t in terms], pa.int64()) for k in (1, 0))]
    yield pa.RecordBatch.from_arrays(columns, ["term", "toxic", "clean"])


def label_posteriors(votes: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Chance that each row is toxic, from the votes and its own label.

    ``votes`` (rows x voters) tells who fired; the others abstain. The label is one more voter, right with chance
    ``LABEL_TRUST``. Rounds of expectation maximisation re-estimate each voter's rate in either
    class. Voters that fire together more than their rates explain share one voice.
    """
    trust = np.log(LABEL_TRUST / (1 - LABEL_TRUST)) * (2 * labels - 1)
    posterior = np.where(labels == 1, LABEL_TRUST, 1 - LABEL_TRUST)
    for _ in range(25):
        share = posterior.sum()
        fired_toxic = (posterior @ votes + 0.5) / (share + 1)
        fired_clean = ((1 - posterior) @ votes + 0.05) / (len(votes) - share + 1)
        surprise = votes - np.outer(posterior, fired_toxic) - np.outer(1 - posterior, fired_clean)
        spread = np.sqrt((surprise**2).sum(axis=0)) + 1e-9
        together = np.clip((surprise.T @ surprise) / np.outer(spread, spread), 0, 1)
        weight = 1 / np.where(together > CORRELATED, together, 0).sum(axis=1).clip(1)
        gain = np.log(fired_toxic / fired_clean) * weight
        odds = np.log(share / (len(votes) - share)) + trust + votes @ gain
        before, posterior = posterior, 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        if np.abs(before - posterior).max() < 1e-4:
            break
    return posterior


def fit_linear(features: np.ndarray, targets: np.ndarray, penalty: float = 0.1) -> tuple[np.ndarray, float]:
    """Logistic regression on soft targets, by Newton steps with an L2 penalty on the weights."""
    design = np.column_stack([features, np.ones(len(features))])
    keep = np.full(design.shape[1], penalty)
    keep[-1] = 1e-3
    weights = np.zeros(design.shape[1])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        slope = design.T @ (chance - targets) + keep * weights
        curve = (design * (chance * (1 - chance))[:, None]).T @ design + np.diag(keep)
        step = np.linalg.solve(curve, slope)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights[:-1], float(weights[-1])


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS,
    terms: int = TERMS, voters: int = VOTERS, min_lift: float = MIN_LIFT,
) -> ToxicityModel:
    """Fit on at most ``rows`` of the labelled documents (doc_id, toxic 0/1).

    The classifier weighs at most ``terms`` terms, those of the most toxic texts, and the first
    ``voters`` of them vote. A term must be ``min_lift`` times as frequent in toxic texts as in
    clean ones: rarer signs find few more toxic texts and many clean ones.

    Labels that are null or have no document are left out. Without both kinds of label the
    model knows no term and scores every text 0.
    """
    chosen = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    sample = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id").select("text", "toxic")
    sizes = dict(docs.select("doc_id").join(F.broadcast(chosen), "doc_id").groupBy("toxic").count().collect())
    if len(sizes) < 2:
        return ToxicityModel({}, -500.0)
    lift = (F.col("toxic") + 0.1) / sizes[1] / ((F.col("clean") + 0.1) / sizes[0])
    chosen_terms = (
        sample.mapInArrow(_count_terms, "term string, toxic long, clean long")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where((F.col("toxic") >= MIN_TEXTS) & (lift >= min_lift))
        .orderBy(F.desc("toxic"), "clean", "term")
        .limit(terms)
        .toPandas()
    )
    place = {t: i for i, t in enumerate(chosen_terms["term"])}

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted(place[t] for t in text_terms(text) & place.keys()) for text in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.int32())), batch.column(1)], ["found", "toxic"])

    votes = sample.mapInArrow(held, "found array<int>, toxic int").toPandas()
    features = np.zeros((len(votes), len(place)))
    for row, at in enumerate(votes["found"]):
        features[row, at] = 1
    posterior = label_posteriors(features[:, :voters], votes["toxic"].to_numpy())
    weights, bias = fit_linear(features, posterior)
    return ToxicityModel(dict(zip(chosen_terms["term"], weights.tolist(), strict=True)), bias)


def toxicity_score(text: str | Column, model: ToxicityModel) -> Column:
    """Chance from 0 to 1 that a text is toxic, from the whole text; null and empty texts get the base chance."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype="float64")

    return score(text)
