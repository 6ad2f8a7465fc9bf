"""Phrases of two to five words that stand together more often than their parts suggest.

Texts are split into pieces at punctuation and line ends, and pieces into words at
spaces and tabs; A to Z count as lower case. Everything is counted per language, over
all texts. A phrase is scored by the cut that explains it best: how often it occurs
against how often its two halves would meet by chance. Phrases that occur only inside a
longer one are left out.

Only phrases with ``min_count`` occurrences matter, and every part of such a phrase is as
frequent. So one pass for each length counts, by hash, the phrases whose parts are
frequent, and marks the frequent ones in a filter of fixed size; a collision only lets a
rare phrase pass. The last pass counts what is left exactly and by its words:

* each task gathers its phrases and builds count automata from them in sorted order,
  in which phrases share the states of equal beginnings and equal endings;
* the automata of all tasks that hold phrases with the same first words are united, and
  the counts of equal phrases are added;
* the halves of every phrase are looked up among the united counts.

Null and empty texts have no words, texts without a language count as "und", repeated
rows count again, and an empty table gives an empty table.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from itertools import islice
from sys import intern
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moneyvote.llm.saved import saved
from moneyvote.llm.words import Texts, slices

MIN_COUNT = 100
LONGEST = 5
TOP = 2000
NO_LANGUAGE = "und"
SLICE = 1 << 19  # bytes of text whose phrases are counted at once; a task needs some 100 times as much memory
GATHERED = 200_000  # phrases that a task gathers before it builds automata of them
PER_RANGE = 20_000_000  # occurrences of frequent phrases for each range of automata
FEWEST_RANGES = 32
FILTER_BITS = 26  # the filter has 2**26 bits, 8 MB
_BITMAP_BITS = 32768  # bits in one of Spark's bitmaps

# Bytes as they are read: letters A to Z in lower case, everything that ends a piece as a line feed.
_READ_AS = np.arange(256, dtype=np.uint8)
_READ_AS[list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")] += 32
_READ_AS[list(b".,;:!?\n\v\f\r")] = 10


class _Pieces(Texts):
    """Texts that are split into pieces; ``follows`` tells which words have a next one in their piece."""

    def __init__(self, column: pa.Array):
        super().__init__(column)
        self.data = _READ_AS[self.data]
        ends = np.sort(np.concatenate([np.flatnonzero(self.data == 10), self.offsets]))
        piece = np.searchsorted(ends, self.starts, side="right")
        self.follows = piece[1:] == piece[:-1]

    def runs(self, at: np.ndarray, size: int) -> np.ndarray:
        """Hashes of the runs of ``size`` words that begin at these words."""
        return self._word_ranges.of(at, at + size)


class _Frequent:
    """Marks hashes of frequent phrases of up to ``longest`` words, one bit per hash slot."""

    def __init__(self) -> None:
        self.longest = 0
        self.bits = np.zeros((2**FILTER_BITS // _BITMAP_BITS, _BITMAP_BITS // 8), np.uint8)

    def add(self, keys: DataFrame) -> None:
        """Mark the ``key`` of every row, all of phrases one word longer than those before."""
        slot = F.shiftrightunsigned("key", 64 - FILTER_BITS) + 1
        for number, bitmap in keys.groupBy(F.bitmap_bucket_number(slot)).agg(
                F.bitmap_construct_agg(F.bitmap_bit_position(slot))).collect():
            self.bits[number - 1] |= np.frombuffer(bitmap, np.uint8)
        self.longest += 1

    def _marked(self, keys: np.ndarray) -> np.ndarray:
        slot = (keys >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
        return (self.bits.ravel()[slot >> 3] >> (slot & 7).astype(np.uint8) & 1).astype(bool)

    def phrases(self, t: _Pieces) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """First word and hash of all frequent phrases, by length; at last those one word longer with frequent parts."""
        at, keys = np.arange(len(t.words)), t.words
        for size in range(1, self.longest + 1):
            marked = self._marked(keys)
            at, keys = at[marked], keys[marked]
            yield at, keys
            starts = np.zeros(len(t.words) + 1, bool)
            starts[at] = True
            at = at[starts[at + 1]]
            at = at[t.follows[at]]
            keys = t.runs(at, size + 1)
        yield at, keys


def _longer_keys(frequent: _Frequent) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Count hashes of the phrases that are one word longer than the frequent ones known so far."""
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, size=SLICE):
                *_, (_, found) = frequent.phrases(_Pieces(part["text"]))
                key, n = np.unique(found, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(n)], ["key", "n"])
    return keys


class CountAutomaton(NamedTuple):
    """Phrases with counts as an acyclic automaton over words, its states in lists.

    State ``s`` has the arcs from ``ends[s - 1]`` to ``ends[s]``, each with a word and the
    state it leads to; the last state is the first one of every phrase. Phrases with the
    same rest share its states, so counts aren't kept there: they follow the phrases' order.
    """

    words: list[str]
    targets: list[int]
    ends: list[int]
    final: list[bool]
    counts: list[int]

    @classmethod
    def build(cls, phrases: Iterable[tuple[tuple[str, ...], int]]) -> CountAutomaton:
        """From phrases in ascending order, closing each state as soon as no later phrase can reach it."""
        new = cls([], [], [], [], [])
        known: dict[tuple, int] = {}
        open_states: list[tuple[list[str], list[int], list[bool]]] = [([], [], [False])]
        last: tuple[str, ...] = ()

        def close(down_to: int) -> None:
            while len(open_states) > down_to:
                words, targets, final = open_states.pop()
                state = (*words, *targets, *final)
                if state not in known:
                    known[state] = len(new.ends)
                    new.words.extend(words)
                    new.targets.extend(targets)
                    new.ends.append(len(new.words))
                    new.final.append(final[0])
                if open_states:
                    open_states[-1][1].append(known[state])

        for phrase, count in phrases:
            same = 0
            while same < len(last) and last[same] == phrase[same]:
                same += 1
            close(same + 1)
            for word in phrase[same:]:
                open_states[-1][0].append(word)
                open_states.append(([], [], [False]))
            open_states[-1][2][0] = True
            new.counts.append(count)
            last = phrase
        close(0)
        return new

    def phrases(self) -> Iterator[tuple[tuple[str, ...], int]]:
        """All phrases with their counts, in ascending order."""
        counts, todo = iter(self.counts), [((), len(self.ends) - 1)]
        while todo:
            phrase, state = todo.pop()
            if self.final[state]:
                yield phrase, next(counts)
            for arc in range(self.ends[state] - 1, (self.ends[state - 1] if state else 0) - 1, -1):
                todo.append(((*phrase, self.words[arc]), self.targets[arc]))


_AUTOMATON = "words array<string>, targets array<int>, ends array<int>, final array<boolean>, counts array<long>"


_SCHEMA = pa.schema([
    ("lang", pa.string()), ("range", pa.int32()), ("words", pa.list_(pa.string())), ("targets", pa.list_(pa.int32())),
    ("ends", pa.list_(pa.int32())), ("final", pa.list_(pa.bool_())), ("counts", pa.list_(pa.int64()))])


def _shard_automata(frequent: _Frequent, ranges: int):
    """Count the phrases of a task as automata, one for each language and range of first words."""
    def automata(counts: dict[str, Counter]) -> Iterator[pa.RecordBatch]:
        for lang, found in counts.items():
            shards: dict[int, list] = {}
            while found:
                phrase, n = found.popitem()
                phrase = tuple(map(intern, phrase.split(" "))) if phrase else ()
                shards.setdefault(crc32(" ".join(phrase[:3]).encode()) % ranges, []).append((phrase, n))
            built = []
            while shards:
                prefix, phrases = shards.popitem()
                built.append(dict(zip(_SCHEMA.names, (lang, prefix, *CountAutomaton.build(sorted(phrases))))))
            yield pa.RecordBatch.from_pylist(built, _SCHEMA)

    def shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = {}
        for batch in batches:
            for part in slices(batch, size=SLICE):
                _count_phrases(part, frequent, counts)
                if sum(map(len, counts.values())) > GATHERED:
                    yield from automata(counts)
                    counts = {}
        yield from automata(counts)
    return shard


def _count_phrases(part: pa.RecordBatch, frequent: _Frequent, counts: dict[str, Counter]) -> None:
    """Add the occurrences of all frequent phrases; the empty phrase counts all words."""
    t = _Pieces(part["text"])
    langs = part["lang"].dictionary_encode()
    code = langs.indices.to_numpy()
    found = [counts.setdefault(lang, Counter()) for lang in langs.dictionary.to_pylist()]
    for k, own in enumerate(found):
        own[""] += int(t.n_words[code == k].sum())
    code = np.repeat(code, t.n_words).astype(np.uint64)
    for size, (at, keys) in enumerate(islice(frequent.phrases(t), frequent.longest), 1):
        _, first, n = np.unique(keys + code[at], return_index=True, return_counts=True)
        first = at[first]
        for k, start, end, times in zip(code[first].tolist(), t.starts[first].tolist(),
                                        t.ends[first + size - 1].tolist(), n.tolist()):
            found[k][b" ".join(t.data[start:end].tobytes().split()).decode()] += times


def _unite(min_count: int):
    def unite(shards: pd.DataFrame) -> pd.DataFrame:
        automata = [CountAutomaton(*row) for row in shards[list(CountAutomaton._fields)].itertuples(index=False)]
        rows, last, total = [], None, 0
        for phrase, n in heapq.merge(*(a.phrases() for a in automata), [(None, 0)], key=lambda x: (x[0] is None, x[0])):
            if phrase != last:
                if total >= min_count or last == ():
                    rows.append((" ".join(last), len(last), total))
                last, total = phrase, 0
            total += n
        return pd.DataFrame(rows, columns=["phrase", "n_words", "n"]).assign(lang=shards["lang"].iloc[0])
    return unite


def phrase_counts(docs: DataFrame, min_count: int = MIN_COUNT, longest: int = LONGEST) -> DataFrame:
    """lang, phrase, n_words and n of every phrase of ``docs`` (text, lang) with at least ``min_count`` occurrences.

    The empty phrase stands for any word: its ``n`` is the number of all words.
    """
    texts = docs.select(F.col("text").cast("string"), F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE)).alias("lang"))
    frequent, occurrences = _Frequent(), 0
    for _ in range(longest):
        keys = texts.select("text").mapInArrow(_longer_keys(frequent), "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
        kept = saved(keys.where(F.col("n") >= min_count), "frequent-hashes")
        frequent.add(kept)
        occurrences += kept.agg(F.sum("n")).first()[0] or 0
    shards = texts.mapInArrow(_shard_automata(frequent, max(FEWEST_RANGES, occurrences // PER_RANGE)),
                              f"lang string, range int, {_AUTOMATON}")
    return shards.groupBy("lang", "range").applyInPandas(_unite(min_count), "phrase string, n_words int, n long, lang string")


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, longest: int = LONGEST, top: int = TOP,
                 inside_percent: int = 100) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n and score.

    ``a``, ``l`` and ``r`` count the phrase and its halves, ``n`` all words; ``score`` is
    1000 * a * n / (l * r), rounded down, at the cut where it is lowest (the first one of
    equals). A phrase is left out if a longer one that holds it has ``inside_percent`` of
    its occurrences. Equal scores are ordered by ``a``, then by phrase.
    """
    counts = saved(phrase_counts(docs, min_count, longest), "phrase-counts")
    phrases = counts.where("n_words > 1").select("lang", "phrase", "n_words", F.col("n").alias("a"))

    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1))).withColumn(
        "left", F.expr("substring_index(phrase, ' ', k)")).withColumn(
        "right", F.expr("substring(phrase, char_length(left) + 2)"))
    for half, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(half), F.col("n").alias(count)), ["lang", half])
    total = counts.where("n_words = 0").select("lang", "n")
    whole = {x: f"cast({x} as decimal(20))" for x in "alrn"}  # products may pass 64 bits
    scored = cuts.join(total, "lang").withColumn("score", F.expr(
        f"(1000 * {whole['a']} * {whole['n']}) div ({whole['l']} * {whole['r']})"))
    best = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("best"))

    inner = phrases.where("n_words > 2").select("lang", "a", F.explode(F.expr("""
        flatten(transform(sequence(2, n_words - 1), size -> transform(sequence(1, n_words - size + 1),
            start -> array_join(slice(split(phrase, ' '), start, size), ' '))))""")).alias("phrase"))
    inner = inner.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    own = best.select("lang", "phrase", "best.*").join(inner, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < inside_percent * F.col("a")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return own.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
