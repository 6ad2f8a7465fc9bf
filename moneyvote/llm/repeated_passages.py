"""Remove passages that an earlier document already holds, by relative Lempel-Ziv parsing.

Every document is parsed against all documents with a smaller id. The reference
index holds phrases of ``PHRASE`` words; a factor is a longest run of positions
whose phrases all start in earlier documents, and its words are a duplicate span.
Looking up the phrase of every position, also of those that straddle two factors,
makes the spans complete at factor boundaries.

The parse runs in three steps, none of which brings a whole passage group together:

* Anchors. Of every ``PHRASE``-word stretch the short word run with the least hash is
  its anchor (winnowing), so equal stretches have equal anchors, and only one run of
  ``ANCHOR`` words in about twenty is looked up. Anchors that only one document
  holds rule out most positions.
* Local factors. Texts travel in blocks; a block is parsed against its own earlier
  documents first. Only the first occurrence of a phrase in a block goes on.
* Global factors. Phrases meet by hash; all but the smallest document have a repeat.

Null and empty texts have no words and keep none. Texts shorter than a phrase stay
whole. Repeats inside one document stay. Rows that repeat with their ``doc_id`` are
one document and are treated alike; a row without ``doc_id`` is left whole. Words
are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moneyvote.llm.words import Texts, slices

PHRASE = 50
ANCHOR = 8
BLOCK_BYTES = 2 << 20


def _sliding(values: np.ndarray, size: int, pick) -> np.ndarray:
    """Least or greatest (``pick``) of every ``size`` consecutive values."""
    width, out = 1, values
    while 2 * width <= size:
        out = pick(out[:-width], out[width:])
        width *= 2
    rest = size - width
    return pick(out[: len(out) - rest], out[rest:]) if rest else out


def anchors(t: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Position and hash of every anchor; each phrase of a text holds at least one."""
    at, grams = t.ngrams(ANCHOR)
    spread = PHRASE - ANCHOR + 1
    if len(grams) < spread:
        return at[:0], grams[:0]
    least = _sliding(grams, spread, np.minimum)
    rows = t.row_of(at)
    least[rows[: len(least)] != rows[spread - 1:]] = 0  # the stretch leaves its text
    edge = np.zeros(spread - 1, np.uint64)
    chosen = grams == _sliding(np.concatenate([edge, least, edge]), spread, np.maximum)
    return at[chosen], grams[chosen]


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            t = Texts(part.column("text"))
            at, grams = anchors(t)
            pairs = np.unique(np.stack([t.row_of(at).astype(np.uint64), grams]), axis=1)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(pairs[0].astype(np.int64))), pa.array(pairs[1].view(np.int64))],
                names=["doc_id", "anchor"])


def runs(at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of the runs of consecutive numbers in an ascending array."""
    starts = np.flatnonzero(np.diff(at, prepend=-2) != 1)
    return at[starts], np.diff(np.append(starts, len(at)))


def _phrase_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Phrases to look up (``run`` 0) and runs of positions that an earlier text of the block settles."""
    for batch in batches:
        for part in slices(batch.filter(pc.is_valid(batch.column("anchors"))), size=BLOCK_BYTES):
            part = part.take(pc.sort_indices(part.column("doc_id")))
            t = Texts(part.column("text"))
            at, grams = anchors(t)
            lists = part.column("anchors")
            known = np.stack([lists.value_parent_indices().to_numpy(), lists.flatten().to_numpy()], axis=1)
            known = np.unique(np.ascontiguousarray(known.astype(np.int64)).view("i8,i8"))
            own = np.stack([t.row_of(at), grams.view(np.int64)], axis=1)
            shared = at[np.isin(np.ascontiguousarray(own).view("i8,i8").ravel(), known)]

            near = np.zeros(len(t.words) + 1, np.int64)  # phrases that hold a shared anchor
            np.add.at(near, np.maximum(shared - (PHRASE - ANCHOR), 0), 1)
            np.subtract.at(near, shared + 1, 1)
            at, phrases = t.ngrams(PHRASE)
            use = np.cumsum(near)[at] > 0
            at, phrases = at[use], phrases[use]
            rows = t.row_of(at)
            ids = part.column("doc_id").to_numpy(zero_copy_only=False)
            _, first, inverse = np.unique(phrases, return_index=True, return_inverse=True)
            settled = ids[rows] > ids[rows[first]][inverse]
            begin, length = runs(at[settled])
            # A settled run needs no company: its own hash spreads it over the tasks.
            key = np.concatenate([phrases[~settled], t.words[begin] ^ begin.astype(np.uint64)])
            word = np.concatenate([at[~settled], begin])
            row = t.row_of(word)
            yield pa.RecordBatch.from_arrays(
                [pa.array(key.view(np.int64)), part.column("doc_id").take(pa.array(row)),
                 pa.array((word - t.first[row]).astype(np.int32)),
                 pa.array(np.concatenate([np.zeros(len(word) - len(begin)), length]).astype(np.int32))],
                names=["phrase", "doc_id", "start", "run"])


def _join(words: np.ndarray, t: Texts) -> bytes:
    """The chosen words (indices), joined by single spaces."""
    data = t.data.tobytes()
    begin, length = runs(words)
    if len(begin) == 1:
        return b" ".join(data[t.starts[begin[0]]: t.ends[begin[0] + length[0] - 1]].split())
    return b" ".join(b" ".join(data[t.starts[b]: t.ends[b + n - 1]].split()) for b, n in zip(begin, length))


def _kept_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            t = Texts(part.column("text"))
            factors = part.column("factors")
            row = factors.value_parent_indices().to_numpy()
            found = factors.flatten()
            start = found.field("start").to_numpy() + t.first[row]
            end = np.minimum(start + found.field("run").to_numpy() + PHRASE - 1, t.first[row + 1])
            cover = np.zeros(len(t.words) + 1, np.int64)
            np.add.at(cover, start, 1)
            np.subtract.at(cover, end, 1)
            keep = np.cumsum(cover[:-1]) <= 0
            kept = np.concatenate([[0], np.cumsum(keep)])
            n_kept = np.diff(kept[t.first])
            words = np.split(np.flatnonzero(keep), kept[t.first[1:-1]])
            texts = [_join(w, t) if len(w) else b"" for w in words]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(t.n_words.astype(np.int64)),
                 pa.array((t.n_words - n_kept).astype(np.int64)), pa.array([x.decode() for x in texts], pa.string())],
                names=["doc_id", "n_words", "n_removed", "kept_text"])


def duplicate_factors(docs: DataFrame) -> DataFrame:
    """The factors of every document: ``factors`` is null or a list of (start, run).

    ``start`` counts words from 0; a factor covers ``run + PHRASE - 1`` words.
    Returns doc_id, text and factors, one row per row of ``docs``.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    held = texts.mapInArrow(_anchor_rows, "doc_id long, anchor long")
    shared = (held.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
              .where("low < high").select("anchor"))
    per_doc = held.join(shared, "anchor").groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors"))
    phrases = texts.join(per_doc, "doc_id", "left").mapInArrow(
        _phrase_rows, "phrase long, doc_id long, start int, run int")
    # A phrase comes at most once from each block of texts, so no group holds all its documents.
    earliest = F.min(F.when(F.col("run") == 0, F.col("doc_id"))).over(Window.partitionBy("phrase"))
    factors = (phrases.withColumn("earliest", earliest).where("run > 0 or earliest < doc_id")
               .groupBy("doc_id").agg(F.collect_list(F.struct(
                   "start", F.greatest("run", F.lit(1)).alias("run"))).alias("factors")))
    return texts.join(factors, "doc_id", "left")


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, n_removed and kept_text (remaining words, single spaces) of every row."""
    return duplicate_factors(docs).mapInArrow(
        _kept_rows, "doc_id long, n_words long, n_removed long, kept_text string")
