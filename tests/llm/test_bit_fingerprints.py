"""Bit fingerprints and their groups against brute force, on texts and numbers made up for the test."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from moneyvote.llm import bit_fingerprints
from moneyvote.llm.bit_fingerprints import close_pairs, fingerprint, fingerprint_groups
from tests.llm.test_corpus_operators import SCHEMA, _prose

TEXTS = [_prose(k, 200) for k in range(20)]
TEXTS += [text.replace(" ", "\t \n", 9).replace("w1 ", "W1 ") for text in TEXTS[:6]]
TEXTS += [" ".join(text.split()[:k] + text.split()[k + 1:]) for text in TEXTS[:10] for k in (3, 90)]
TEXTS += [None, "", " \n", "One", "one", "One two", "É one\x0btwo\x0cthree four", _prose(5, 12000)]


def _plain_fingerprint(text):
    words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [words[k: k + 3] for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(" ".join(run).encode(), seed=42) for run in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _plain_groups(marks, errors=2):
    """Least id that every id reaches over fingerprints within the errors."""
    group = {}
    for start in sorted(marks):
        todo = [start] if start not in group else []
        while todo:
            one = todo.pop()
            if one not in group:
                group[one] = start
                todo += [k for k in marks if (marks[k] ^ marks[one]).bit_count() <= errors]
    return group


@pytest.mark.parametrize("piece", [1, 7, 1 << 20])
def test_fingerprints(monkeypatch, piece):
    monkeypatch.setattr(bit_fingerprints, "PIECE", piece)
    for text in TEXTS[::1 if piece > 7 else 5]:
        assert fingerprint((text or "").encode()) == _plain_fingerprint(text)


@pytest.mark.parametrize("errors", [0, 2, 3])
def test_close_pairs(errors):
    r = random.Random(errors)
    hubs = [r.getrandbits(64) for _ in range(12)]
    values = np.unique(np.array([h ^ (1 << r.randrange(64)) ^ (1 << r.randrange(64)) for h in hubs for _ in range(25)], np.uint64))
    got = [(i, j) for x, y in close_pairs(values, values, 0, errors, True) for i, j in zip(x.tolist(), y.tolist())]
    want = {(i, j) for i in range(len(values)) for j in range(i + 1, len(values))
            if int(values[i] ^ values[j]).bit_count() <= errors}
    assert len(got) == len(want) and set(got) == want
    a, b = values[values < 1 << 63], values[values >= 1 << 63]
    got = [(i, j) for x, y in close_pairs(a, b, 1, errors, False) for i, j in zip(x.tolist(), y.tolist())]
    assert sorted(got) == sorted((i, j) for i in range(len(a)) for j in range(len(b)) if int(a[i] ^ b[j]).bit_count() <= errors)


@pytest.mark.parametrize("cell_rows", [(4096, 1 << 20), (8, 8)])  # the second splits cells down the whole trie
def test_groups(spark, monkeypatch, cell_rows):
    monkeypatch.setattr(bit_fingerprints, "CELL_ROWS", cell_rows)
    # Texts of one or two words that differ are far apart; copies and small edits are near.
    rows = [(7 * k + 1, text, None, None, 1, 1, "clash", "clash") for k, text in enumerate(TEXTS)]
    docs = spark.createDataFrame([*rows, rows[3], (None, "no id", *rows[0][2:])], SCHEMA).repartition(3)
    got = [tuple(r) for r in fingerprint_groups(docs).collect()]
    marks = {r[0]: _plain_fingerprint(r[1]) for r in rows}
    want = _plain_groups(marks)
    assert len(set(want.values())) < len(want) - 10
    assert sorted(got) == sorted((k, marks[k] - (marks[k] >> 63 << 64), want[k]) for k in [*marks, rows[3][0]])


def test_empty_table(spark):
    assert fingerprint_groups(spark.createDataFrame([], SCHEMA)).count() == 0
