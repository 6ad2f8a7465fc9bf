"""Phrase counts and collocations against brute force, on texts made up for the test."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest

from moneyvote.llm import phrases
from moneyvote.llm.phrases import CountAutomaton, collocations

SCHEMA = "doc_id long, text string, lang string, n long, phrase string, rank int"


def _text(r, n):
    words = ["New York", "new york City", "in spite of the", "ad hoc", "x x", "ÉTÉ été", "café\tau  lait", "a", "B", "of the",
             *(f"w{k}" for k in range(9))]
    return "".join(r.choice(words) + r.choice([" "] * 12 + [", ", ".", "\n", "\r\n", " ! "]) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    r = random.Random(3)
    texts = [_text(r, r.choice([3, 40, 200])) for _ in range(120)] + [None, "", " \n ", "New York", _text(r, 5000)]
    return [(k, text, ("en", "de", None, "und")[k % 4], 1, "clash", 2) for k, text in enumerate(texts)]


def _plain(rows, min_count, longest, top):
    counts, total = {}, Counter()
    for _, text, lang, *_ in rows:
        lang = lang or "und"
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", low):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for size in range(1, longest + 1):
                counts.setdefault(lang, Counter()).update(tuple(words[k: k + size]) for k in range(len(words) - size + 1))
    out = []
    for lang, found in counts.items():
        known = {p: a for p, a in found.items() if len(p) > 1 and a >= min_count}
        ranked = []
        for p, a in known.items():
            if any(len(q) > len(p) and b >= a and any(q[k: k + len(p)] == p for k in range(len(q))) for q, b in known.items()):
                continue
            score, _, l, r = min((1000 * a * total[lang] // (found[p[:k]] * found[p[k:]]), k, found[p[:k]], found[p[k:]])
                                 for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, k + 1, p.decode(), -a, l, r, total[lang], -score)
                for k, (score, a, p, l, r) in enumerate(sorted(ranked)[:top])]
    return out


@pytest.mark.parametrize("gathered, top, min_count", [(200_000, 2000, 20), (50, 7, 5)])
def test_collocations(spark, rows, monkeypatch, gathered, top, min_count):
    monkeypatch.setattr(phrases, "GATHERED", gathered)
    monkeypatch.setattr(phrases, "SLICE", 5000)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = sorted(tuple(r) for r in collocations(docs, min_count=min_count, top=top).collect())
    assert got == sorted(_plain(rows, min_count, 5, top)) and len(got) > 15


def test_large_numbers_stay_exact(spark, monkeypatch):
    many = 3_000_000_017
    counts = [("en", "", 0, 10**13 + 1), ("en", "a", 1, many * 5), ("en", "b", 1, many * 3), ("en", "a b", 2, many)]
    monkeypatch.setattr(phrases, "phrase_counts", lambda *_: spark.createDataFrame(counts, "lang string, phrase string, n_words int, n long"))
    assert collocations(spark.range(1)).first().score == 1000 * many * (10**13 + 1) // (15 * many**2)


def test_automata_share_states_and_keep_counts():
    counted = sorted({tuple(random.Random(k).choices("abcde", k=k % 5)): k + 1 for k in range(500)}.items())
    automaton = CountAutomaton.build(counted)
    assert list(automaton.phrases()) == counted
    assert len(automaton.ends) < len({p[:k] for p, _ in counted for k in range(len(p) + 1)}) / 2
    assert list(CountAutomaton.build([]).phrases()) == []


def test_a_task_needs_little_memory():
    r = random.Random(5)
    texts = [" ".join(f"w{r.randrange(10**5)}" for _ in range(400)) for _ in range(3000)]
    batch = pa.RecordBatch.from_pydict({"text": texts})
    tracemalloc.start()
    for _ in phrases._longer_keys(phrases._Frequent())(iter([batch])):
        pass
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 60 << 20


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0
