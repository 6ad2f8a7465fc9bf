"""Toxicity scores from weak supervision.

Voters are short lexicons of insults and patterns: stems with which words begin much
more often in texts labelled toxic than in others. They are learnt from the training
rows, so they also cover languages and spellings that no lexicon lists. A generative
label model weighs the voters and the labels themselves, which may be wrong, by their
estimated accuracies and correlations. A linear classifier is trained on its
posterior labels and scores every text.

Only the training rows' labels are read; language, source and id never enter a score.
Null and empty texts score what a text without any hit scores. Long texts are searched
whole. A repeated row gets its score each time; without labels the lexicons decide.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moneyvote.llm.label_model import fit_label_model

# Common insults; a voter each.
LEXICONS = {
    "person": ("idiot", "moron", "imbecile", "loser", "clown", "scum", "bastard", "arschloch", "connard", "pendejo"),
    "thing": ("stupid", "pathetic", "worthless", "disgusting", "trash", "garbage", "dumb", "despicable"),
}
TRAINING_TEXTS = 12_000  # the classifier is fitted on about as many labelled texts at most
STEM_LENGTHS = range(3, 11)
MAX_STEMS = 150
LEAST_TEXTS = 3
LEAST_LIFT = 8.0
THRESHOLD = 0.7

_WORD = re.compile(r"[^\W\d_]+")
_GAP = re.compile(r"[^\w ]+|[\d_]+")  # what stands between words, but for spaces


def _stem_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """In how many toxic and other texts of a batch some word begins with a stem."""
    for batch in batches:
        found = {0: Counter(), 1: Counter()}
        for text, toxic in zip(batch["text"], batch["toxic"]):
            words = set(_WORD.findall((text or "").lower()))
            found[int(toxic)].update({w[:n] for w in words for n in STEM_LENGTHS if n <= len(w)})
        stems = list(found[0].keys() | found[1].keys())
        yield pd.DataFrame({"stem": stems, "toxic": [found[1][s] for s in stems], "other": [found[0][s] for s in stems]})


def learn_stems(training: DataFrame) -> list[str]:
    """Stems typical of toxic texts; none is the beginning of another. Copies of a text count once."""
    training = training.dropDuplicates(["text"])
    total = training.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    toxic, other = (int(x or 0) for x in total)
    lift = (F.col("toxic") + 0.5) / (toxic + 1) / ((F.col("other") + 0.5) / (other + 1))
    ranked = (training.mapInPandas(_stem_counts, "stem string, toxic long, other long")
              .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
              .where((F.col("toxic") >= LEAST_TEXTS) & (lift >= LEAST_LIFT))
              .orderBy((F.col("toxic") * F.log(lift)).desc(), F.length("stem"), "stem").limit(20 * MAX_STEMS).collect())
    chosen: list[str] = []
    for row in ranked:
        if len(chosen) < MAX_STEMS and not any(row.stem.startswith(s) or s.startswith(row.stem) for s in chosen):
            chosen.append(row.stem)
    return chosen


class Hits:
    """Counts of words that begin with each of the given stems."""

    def __init__(self, stems: list[tuple[str, int]], size: int):
        self.size, self.search = size, ahocorasick.Automaton()
        for stem, voter in stems:
            at = self.search.get(" " + stem, ())
            self.search.add_word(" " + stem, (*at, voter))
        self.search.make_automaton()

    def count(self, texts: pd.Series) -> np.ndarray:
        out = np.zeros((len(texts), self.size + 1))
        for i, text in enumerate(texts):
            if text:
                for _, voters in self.search.iter(" " + _GAP.sub(" ", text.lower())):
                    for voter in voters:
                        out[i, voter] += 1
                out[i, -1] = len(text)
        return out


def _features(hits: np.ndarray) -> np.ndarray:
    """Hits of each voter and of all, damped, beside the text's length."""
    count = hits[:, :-1]
    length = np.log1p(hits[:, -1:] / 1000)
    total = count.sum(axis=1, keepdims=True)
    return np.hstack([np.log1p(count), np.log1p(total), total > 1, length, np.ones((len(hits), 1))])


def fit_linear(x: np.ndarray, target: np.ndarray, start: np.ndarray, hold: float = 1.0) -> np.ndarray:
    """Logistic regression on soft labels by Newton steps, held near ``start``."""
    weights = start.copy()
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - target) + hold * (weights - start)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + hold * np.eye(x.shape[1]), slope)
        weights -= step * min(1.0, 5 / (np.abs(step).max() + 1e-12))
        if np.abs(step).max() < 1e-6:
            break
    return weights


@dataclass(frozen=True)
class ToxicityModel:
    """Stems with their voters, and the linear scorer's weights."""

    stems: tuple[tuple[str, int], ...]
    voters: int
    weights: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """doc_id and ``score`` (0 to 1) for every row of ``docs`` (doc_id, text)."""
        def scores(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            hits = Hits(list(self.stems), self.voters)
            for batch in batches:
                odds = _features(hits.count(batch["text"])) @ self.weights
                yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "score": 1 / (1 + np.exp(-np.clip(odds, -500, 500)))})
        return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(
            scores, "doc_id long, score double")


def train_toxicity(docs: DataFrame, labels: DataFrame, sample: int = TRAINING_TEXTS) -> ToxicityModel:
    """Fit on ``labels`` (doc_id, toxic 0 or 1); about ``sample`` labelled texts are used at most."""
    labels = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int"))
    share = min(1.0, sample / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    training = docs.select("doc_id", F.col("text").cast("string")).join(chosen, "doc_id").persist()
    learnt = learn_stems(training)
    stems = [(s, k) for k, words in enumerate(LEXICONS.values()) for s in words]
    stems += [(s, len(LEXICONS) + k) for k, s in enumerate(learnt)]
    voters = len(LEXICONS) + len(learnt)

    def hits_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hits = Hits(stems, voters)
        for batch in batches:
            yield pd.DataFrame({"toxic": batch["toxic"], "hits": list(hits.count(batch["text"]))})

    rows = training.mapInPandas(hits_of, "toxic int, hits array<double>").collect()
    training.unpersist()
    hits = np.array([r.hits for r in rows]).reshape(len(rows), voters + 1)
    toxic = np.array([r.toxic for r in rows], int)

    # Voters vote yes on a hit and abstain otherwise; one votes no where nothing hits, one repeats the label.
    none = -(hits[:, :-1].sum(axis=1, keepdims=True) == 0).astype(int)
    votes = np.hstack([(hits[:, :-1] > 0).astype(int), none, 2 * toxic[:, None] - 1])
    model = fit_label_model(votes, np.ones(len(rows)), yes_share=(toxic.sum() + 1) / (len(rows) + 10),
                            correlated=True, guess=np.where(toxic == 1, 0.95, 0.05))
    start = np.zeros(voters + 4)
    start[: len(LEXICONS)], start[-1] = 3.0, -3.0
    return ToxicityModel(tuple(stems), voters, fit_linear(_features(hits), model.probability(votes), start))


def held_out(doc_id: str = "doc_id"):
    """Whether a row's labels are kept from training: one document in three."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from ``THRESHOLD``) for every row of ``docs``."""
    model = train_toxicity(docs, labels.where(~held_out()))
    return model.score(docs).select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
                                    (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
