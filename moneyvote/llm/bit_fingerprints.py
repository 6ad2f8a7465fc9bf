"""Near copies of texts by 64-bit fingerprints that differ in few bits.

Every three-word run of a text votes on each bit with its hash, so texts that share
most of their runs get fingerprints that share most of their bits. Upper-case A to Z
counts as lower case. A text of one or two words has a single run, a text without words
(or null) the fingerprint zero.

Close fingerprints are found by joining the binary trie of all fingerprints with
itself: two nodes are walked down together, their differing bits add up, and a pair that
has used up the allowed errors is dropped. The top of the trie is walked by Spark, which
deals the rows under each pair of nodes to cells and splits cells that are too large, so
a large group of near copies is spread over many tasks. Within a cell the walk goes on
over sorted arrays. Equal fingerprints are one leaf, however many texts have them.

Rows without ``doc_id`` are left out, a repeated row gets the same result twice, an
empty table gives an empty table.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from moneyvote.llm.saved import saved
from moneyvote.operators.components import components

RUN = 3  # words that are hashed together
ERRORS = 2
SEED = 42
PIECE = 1 << 20  # bytes of one text that are cut into words at a time
STEP = 6  # levels of the trie that Spark walks at once
CELLS = 16  # no cell holds more than this part of all fingerprints, ...
CELL_ROWS = 4096, 1 << 20  # unless it is small; none is larger than the second number
FRONT = 1 << 18  # node pairs that are walked at once
PAIRS_AT_ONCE = 16  # fingerprint pairs under two nodes that are compared directly

_BLANK = re.compile(rb"[ \t-\r]")


def _run_hashes(text: bytes) -> Iterator[list[int]]:
    """Hashes of all runs of a text, some at a time."""
    start, words, found = 0, [], False
    while start < len(text):
        blank = _BLANK.search(text, start + PIECE)
        end = blank.start() if blank else len(text)
        words = words[1 - RUN:] + text[start:end].lower().split()
        if len(words) >= RUN:
            found = True
            yield [xxh64_intdigest(b" ".join(run), SEED) for run in zip(*(words[k:] for k in range(RUN)))]
        start = end
    if words and not found:
        yield [xxh64_intdigest(b" ".join(words), SEED)]


def fingerprint(text: bytes) -> int:
    """Each bit is 1 if it is set in more than half of the text's run hashes."""
    votes, runs = np.zeros(64, np.int64), 0
    for hashes in _run_hashes(text):
        votes += np.unpackbits(np.array(hashes, ">u8").view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
        runs += len(hashes)
    return int.from_bytes(np.packbits(2 * votes > runs).tobytes())


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch["text"].fill_null("").cast(pa.binary())
        marks = np.array([fingerprint(text.as_py()) for text in texts], np.uint64)
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(marks.view(np.int64))], ["doc_id", "fingerprint"])


def _walk_down(rows: DataFrame, depth: int, errors: int) -> DataFrame:
    """Pair the node of each row, ``STEP`` levels below ``depth``, with all nodes within the errors left.

    ``near`` is the other node of a pair; ``low`` and ``high`` are both in order.
    """
    step = min(STEP, 64 - depth)
    flips = [sum(1 << b for b in bits) for k in range(errors + 1) for bits in combinations(range(step), k)]
    within = [sum(f.bit_count() <= k for f in flips) for k in range(errors + 1)]
    own = F.shiftrightunsigned("fingerprint", 64 - depth - step)
    used = F.bit_count(F.shiftrightunsigned("fingerprint", 64 - depth).bitwiseXOR(F.col("near"))) if depth else F.lit(0)
    allowed = F.slice(F.array(*map(F.lit, flips)), F.lit(1), F.element_at(F.array(*map(F.lit, within)), errors + 1 - used))
    flipped = rows.select("fingerprint", "node", "near", own.alias("own"), F.explode(allowed).alias("flip"))
    near = F.shiftleft("near", step).bitwiseOR(F.col("own").bitwiseAND(F.lit((1 << step) - 1)).bitwiseXOR(F.col("flip")))
    return flipped.select("fingerprint", "node", near.alias("near"), F.least("own", near).alias("low"),
                          F.greatest("own", near).alias("high"), (F.col("own") > near).alias("upper"))


def close_pairs(a: np.ndarray, b: np.ndarray, depth: int, errors: int, same: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions in two sorted arrays whose values differ in at most ``errors`` bits.

    All values of an array are equal in the first ``depth`` bits. If the arrays are the
    ``same``, each pair comes once.
    """
    used = int(np.bitwise_count((a[0] ^ b[0]) >> np.uint64(64 - depth))) if depth else 0
    fronts = [(depth, np.array([[0], [len(a)], [0], [len(b)], [used]]))]
    while fronts:
        depth, front = fronts.pop()
        if front.shape[1] > FRONT:
            fronts += [(depth, half) for half in np.array_split(front, 2, axis=1)]
            continue
        a0, a1, b0, b1, used = front
        many = (a1 - a0) * (b1 - b0)
        few = many <= PAIRS_AT_ONCE
        if few.any():
            n = many[few]
            begin, i, j, width = np.repeat([np.cumsum(n) - n, a0[few], b0[few], (b1 - b0)[few]], n, axis=1)
            at = np.arange(n.sum()) - begin
            i, j = i + at // width, j + at % width
            close = np.bitwise_count(a[i] ^ b[j]) <= errors
            if same:
                close &= i < j
            yield i[close], j[close]
        a0, a1, b0, b1, used = front[:, ~few]
        if not len(a0):
            continue
        bit = np.uint64(1 << (63 - depth))
        above = ~np.uint64((1 << (64 - depth)) - 1)
        am = np.searchsorted(a, a[a0] & above | bit)
        bm = np.searchsorted(b, b[b0] & above | bit)
        twice = same & (a0 == b0)
        front = np.concatenate([[a0, am, b0, bm, used], [am, a1, bm, b1, used], [a0, am, bm, b1, used + 1],
                                [am, np.where(twice, am, a1), b0, bm, used + 1]], axis=1)
        fronts.append((depth + 1, front[:, (front[0] < front[1]) & (front[2] < front[3]) & (front[4] <= errors)]))


def _merge(roots: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Least member of each group after joining the groups of every i and j."""
    while True:
        x, y = roots[i], roots[j]
        apart = x != y
        if not apart.any():
            return roots
        np.minimum.at(roots, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while (roots != roots[roots]).any():
            roots = roots[roots]


def _link(depth: int, errors: int):
    def link(cell: pd.DataFrame) -> pd.DataFrame:
        values = cell["fingerprint"].to_numpy().view(np.uint64)
        order = np.lexsort((values, cell["upper"].to_numpy()))
        values, nodes = values[order], cell["node"].to_numpy()[order]
        split = int((~cell["upper"]).sum())
        same = split == len(values)
        a, b = (values, values) if same else (values[:split], values[split:])
        roots = np.arange(len(values))
        for i, j in close_pairs(a, b, depth, errors, same):
            roots = _merge(roots, i, j if same else j + split)
        tied = np.flatnonzero(roots != np.arange(len(roots)))
        return pd.DataFrame({"a": nodes[tied], "b": nodes[roots[tied]]})
    return link


def _links(distinct: DataFrame, errors: int) -> DataFrame:
    """Enough links (a, b) between nodes to connect all whose fingerprints are close."""
    limit = min(max(distinct.count() // CELLS, CELL_ROWS[0]), CELL_ROWS[1])
    rows, depth, links = distinct.withColumn("near", F.lit(0).cast("long")), 0, []
    while True:
        rows, depth = _walk_down(rows, depth, errors), min(depth + STEP, 64)
        sizes = saved(rows.groupBy("low", "high").agg(F.count("*").alias("n"), F.count_if("upper").alias("uppers"))
                      .where("if(low = high, n > 1, uppers between 1 and n - 1)").drop("uppers"), "trie-cells")
        met = rows.join(sizes, ["low", "high"])
        links.append(saved(met.where(F.col("n") <= limit).groupBy("low", "high").applyInPandas(
            _link(depth, errors), "a long, b long"), "close-fingerprints"))
        if sizes.where(F.col("n") > limit).isEmpty():
            break
        rows = saved(met.where(F.col("n") > limit).select("fingerprint", "node", "near"), "large-trie-cells")
    found = links[0]
    for more in links[1:]:
        found = found.unionByName(more)
    return found


def fingerprint_groups(docs: DataFrame, errors: int = ERRORS) -> DataFrame:
    """doc_id, fingerprint (as long) and component_id of every row of ``docs`` (doc_id, text).

    Texts are linked if their fingerprints differ in at most ``errors`` bits;
    ``component_id`` is the least ``doc_id`` that can be reached over links.
    """
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    marked = saved(texts.mapInArrow(_fingerprints, "doc_id long, fingerprint long"), "fingerprints")
    distinct = saved(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "distinct-fingerprints")
    groups = components(_links(distinct, errors))
    known = saved(distinct.join(groups, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")), "fingerprint-groups")
    return marked.join(known, "fingerprint").select("doc_id", "fingerprint", "component_id")
