"""Quality classifier trained without hand-made labels.

Overlapping heuristic labellers vote on every text, expectation-maximisation estimates
how accurate each is, and their posterior labels train a linear scorer on hashed
features of words: the word itself, and how it looks (first and last character,
length, symbols, whether it repeats the word before or any earlier one). The scorer
generalises beyond the labellers' limits and needs a single pass over a text.

The labellers see all texts; the scorer's weights are fitted on about
``TRAINING_TEXTS`` of them. Texts without words, null or empty, score 0. Very long
texts are read whole. Repeated rows score alike; an empty table gives an empty table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moneyvote.llm.label_model import fit_label_model, vote_patterns
from moneyvote.llm.quality_votes import GOOD_SHARE, RULES, measure, rule_votes
from moneyvote.llm.saved import saved
from moneyvote.llm.text_stats import SHOUT, SYMBOLS, UPPER
from moneyvote.llm.toxicity import fit_linear
from moneyvote.llm.words import Texts, mix, slices

BUCKETS = 512
TRAINING_TEXTS = 8_000

_KIND = np.zeros(256, np.uint64)
_KIND[ord("a"): ord("z") + 1] = 1
_KIND[UPPER] = 2
_KIND[ord("0"): ord("9") + 1] = 3
_KIND[SYMBOLS] = 4
_KIND[SHOUT] = 5
_KIND[128:] = 6


def hashed_features(t: Texts) -> np.ndarray:
    """Share of each text's words that fall into each bucket, damped; one row per text."""
    n, words = len(t), t.words
    rows = np.repeat(np.arange(n), t.n_words)
    before = np.zeros(len(words), bool)
    before[1:] = (words[1:] == words[:-1]) & (rows[1:] == rows[:-1])
    _, first = np.unique(mix(words + mix(rows.astype(np.uint64))), return_index=True)
    again = np.ones(len(words), bool)
    again[first] = False
    marks = np.concatenate([[0], np.cumsum(SYMBOLS[t.data])])
    look = (_KIND[t.data[t.starts]] + 8 * _KIND[t.data[t.ends - 1]]
            + np.uint64(64) * np.minimum(t.ends - t.starts, 15).astype(np.uint64)
            + np.uint64(1024) * before.astype(np.uint64) + np.uint64(2048) * again.astype(np.uint64)
            + np.uint64(4096) * (marks[t.ends] > marks[t.starts]).astype(np.uint64))
    out = np.zeros(n * BUCKETS)
    for seen in (mix(look + np.uint64(1)), words):
        out += np.bincount(rows * BUCKETS + (seen % np.uint64(BUCKETS)).astype(np.int64), minlength=n * BUCKETS)
    return np.sqrt(out.reshape(n, BUCKETS) / np.maximum(t.n_words, 1)[:, None])


def _with_constant(x: np.ndarray) -> np.ndarray:
    return np.hstack([x, np.ones((len(x), 1))])


def _training_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            x = hashed_features(Texts(part.column("text"))).astype(np.float32)
            yield pa.RecordBatch.from_arrays(
                [part.column("quality"), pa.array([row.tobytes() for row in x], pa.binary())], names=["quality", "x"])


def _scores(weights: np.ndarray):
    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                t = Texts(part.column("text"))
                odds = _with_constant(hashed_features(t)) @ weights
                score = np.where(t.n_words > 0, 1 / (1 + np.exp(-np.clip(odds, -500, 500))), 0.0)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(t.n_words.astype(np.int64)),
                                                  pa.array(score)], names=["doc_id", "n_words", "score"])
    return scores


def score_quality(docs: DataFrame, sample: int = TRAINING_TEXTS) -> DataFrame:
    """doc_id, n_words, ``score`` (0 to 1) and ``kept`` (from one half) for every row of ``docs``."""
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    votes = saved(measure(texts).select("doc_id", *rule_votes()), "quality-labels")
    patterns, counts = vote_patterns(votes.select(*RULES))
    model = fit_label_model(patterns, counts, yes_share=GOOD_SHARE)
    share = min(1.0, sample / max(1.0, counts.sum()))
    chosen = votes.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000)).select(
        "doc_id", model.column([F.col(name) for name in RULES]).alias("quality"))
    rows = texts.join(chosen, "doc_id").select("quality", "text").mapInArrow(
        _training_rows, "quality double, x binary").collect()
    x = np.frombuffer(b"".join(r.x for r in rows), np.float32).reshape(len(rows), BUCKETS)
    weights = fit_linear(_with_constant(x.astype(float)), np.array([r.quality for r in rows], float),
                         np.zeros(BUCKETS + 1), hold=0.1)
    return texts.mapInArrow(_scores(weights), "doc_id long, n_words long, score double").withColumn(
        "kept", F.col("score") >= 0.5)
