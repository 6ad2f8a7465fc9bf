"""Similarity join of documents by the Jaccard likeness of their word n-grams.

Candidates come from MinHash banding: a signature is cut into bands, and documents
that agree on a whole band meet in a shuffle on the band's hash. The number of bands
and rows follows from the likeness sought and the share of such pairs to be found.
Candidates are then verified on their full n-gram sets.

Groups of copies may hold a large part of all documents. Equal texts are joined as
one text with a count. Pages that only share a template often agree on some band, so
the texts of a band bucket are first compared by sketches, one byte for each MinHash;
those too far apart to be links are not tied. The texts that hang together through
the ties left are verified together, in cells of bounded size: a large cluster is
dealt to blocks, and every two blocks make a cell. Cells report each text's number of
links and its least linked relative, never pairs.

Texts with fewer words than an n-gram count as a single n-gram. Null and empty texts
are equal texts and link only to each other. A row that repeats is a copy of its twin.
Rows without ``doc_id`` are left out; an empty table gives an empty table.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moneyvote.llm.saved import saved
from moneyvote.llm.words import Texts, mix, slices
from moneyvote.operators.components import components

NGRAM = 5
LIKENESS = 0.8
RECALL = 0.999
MAX_HASHES = 144
CELL = 1000  # texts of one cluster or block that are verified together
SKETCHES = 4000  # sketches of band buckets that are compared in one task
DEVIATIONS = 4.5  # standard errors by which a link's sketches may understate its likeness


def choose_bands(likeness: float, recall: float, max_hashes: int = MAX_HASHES) -> tuple[int, int]:
    """Bands and rows: the most selective split that finds ``recall`` of pairs at ``likeness``."""
    best = None
    for rows in range(1, max_hashes + 1):
        bands = max(1, math.ceil(math.log(1 - recall) / math.log1p(-likeness**rows)))
        if bands * rows <= max_hashes:
            best = bands, rows
    if best is None:
        raise ValueError(f"{max_hashes} hashes can't reach a recall of {recall} at {likeness}")
    return best


def ngram_sets(t: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of the n-grams of all texts, in row order."""
    at, grams = t.ngrams(size)
    short = np.flatnonzero((t.n_words > 0) & (t.n_words < size))
    rows = np.concatenate([t.row_of(at), short])
    grams = np.concatenate([grams, t.whole()[short]])
    order = np.argsort(rows, kind="stable")
    return rows[order], grams[order]


def _signatures(size: int, bands: int, rows_per_band: int):
    factors = np.random.default_rng(11).integers(1, 2**63, (bands, rows_per_band, 2), dtype=np.uint64) | np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                t = Texts(part.column("text"))
                rows, grams = ngram_sets(t, size)
                full, first = np.unique(rows, return_index=True)
                found = np.zeros((len(full), bands), np.uint64)
                sketches = np.zeros((len(full), bands, rows_per_band), np.uint8)
                if len(full):
                    for band in range(bands):
                        for row, (times, weight) in enumerate(factors[band]):
                            least = np.minimum.reduceat(grams * times, first)
                            found[:, band] += least * weight
                            sketches[:, band, row] = least & np.uint64(255)
                lengths = np.zeros(len(t) + 1, np.int32)
                lengths[full + 1] = bands
                ends = np.cumsum(lengths, dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(t.byte_hashes.of(t.offsets[:-1], t.offsets[1:]).view(np.int64)),
                     pa.array(t.whole().view(np.int64)),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(mix(found).view(np.int64).ravel())),
                     pa.Array.from_buffers(pa.binary(), len(t), [
                         None, pa.py_buffer(ends * np.int32(rows_per_band)), pa.py_buffer(sketches.tobytes())])],
                    names=["doc_id", "text_key", "word_key", "bands", "sketch"])
    return sign


def linked(rows: np.ndarray, grams: np.ndarray, n: int, side: np.ndarray, likeness: float) -> list[np.ndarray]:
    """For each of ``n`` texts, the texts at or above ``likeness``.

    ``rows`` and ``grams`` list the n-gram sets. Where ``side`` holds both 0 and 1,
    only texts of different sides are compared.
    """
    pairs = np.unique(np.stack([rows.astype(np.uint64), grams]), axis=1)
    rows, grams = pairs[0].astype(np.int64), pairs[1]
    sizes = np.bincount(rows, minlength=n)
    _, gram, counts = np.unique(grams, return_inverse=True, return_counts=True)
    owners = rows[np.argsort(gram, kind="stable")]
    begin = np.cumsum(counts) - counts
    bounds = np.searchsorted(rows, np.arange(n + 1))
    across = len(np.unique(side)) > 1
    out = []
    for i in range(n):
        own = gram[bounds[i]: bounds[i + 1]]
        own = own[counts[own] > 1]
        many = counts[own]
        at = np.repeat(begin[own] - np.cumsum(many) + many, many) + np.arange(many.sum())
        common = np.bincount(owners[at], minlength=n)
        # Compared as whole numbers: a ratio just at the limit must not depend on rounding.
        close = common * 1000 >= round(likeness * 1000) * (sizes[i] + sizes - common)
        close &= common > 0
        close[i] = False
        out.append(np.flatnonzero(close & (side != side[i]) if across else close))
    return out


def _verify(size: int, likeness: float):
    def verify(cell: pd.DataFrame) -> pd.DataFrame:
        # A row that repeats brings its text once per repetition; its count is in ``copies``.
        cell = cell.drop_duplicates("doc_id").sort_values("doc_id", ignore_index=True)
        batch = pa.RecordBatch.from_arrays([pa.array(cell["text"], pa.string())], names=["text"])
        rows, grams, done = [], [], 0
        for part in slices(batch):
            r, g = ngram_sets(Texts(part.column("text")), size)
            rows.append(r + done)
            grams.append(g)
            done += part.num_rows
        near = linked(np.concatenate(rows), np.concatenate(grams), len(cell), cell["side"].to_numpy(), likeness)
        hub = np.full(len(cell), -1)
        for i in range(len(cell)):
            rest = [i] if hub[i] < 0 else []
            while rest:
                k = rest.pop()
                if hub[k] < 0:
                    hub[k] = i
                    rest.extend(near[k][hub[near[k]] < 0])
        copies, ids = cell["copies"].to_numpy(), cell["doc_id"].to_numpy()
        return pd.DataFrame({"doc_id": ids, "hub": ids[hub], "links": [int(copies[x].sum()) for x in near]})
    return verify


def _dealt(members: DataFrame, size: int) -> DataFrame:
    """Deal ``members`` (doc_id, cluster, n: the cluster's members) to cells of about ``size`` rows.

    Adds cell, low, high and side. Every two members of a cluster meet in a cell.
    """
    bins = max(1, math.ceil(members.count() / size))
    placed = members.withColumn("blocks", F.ceil(F.col("n") / size).cast("int"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    # Small clusters share cells.
    cell = F.when(F.col("blocks") == 1, -1 - F.pmod(F.xxhash64("cluster"), F.lit(bins))).otherwise(F.col("cluster"))
    return placed.select("doc_id", "cluster", cell.alias("cell"), own.alias("own"), other.alias("other")).select(
        "doc_id", "cluster", "cell", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
        (F.col("own") > F.col("other")).cast("int").alias("side"))


def _tie(likeness: float):
    def tie(cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.sort_values("cluster", ignore_index=True)
        sketches = np.frombuffer(b"".join(cell["sketch"]), np.uint8).reshape(len(cell), -1)
        hashes = sketches.shape[1]
        least = hashes * likeness - DEVIATIONS * math.sqrt(hashes * likeness * (1 - likeness))
        clusters, ids = cell["cluster"].to_numpy(), cell["doc_id"].to_numpy()
        hub = np.arange(len(cell))
        starts = np.flatnonzero(np.diff(clusters, prepend=clusters[0] - 1))
        for start, end in zip(starts, np.append(starts[1:], len(cell))):
            rest, reached = np.arange(start, end), []
            while len(rest):
                if not reached:
                    reached, rest = [rest[0]], rest[1:]
                k = reached.pop()
                close = np.count_nonzero(sketches[rest] == sketches[k], axis=1) >= least
                hub[rest[close]] = hub[k]
                reached.extend(rest[close])
                rest = rest[~close]
        return pd.DataFrame({"a": ids, "b": ids[hub]})[hub != np.arange(len(cell))]
    return tie


def candidate_ties(distinct: DataFrame, likeness: float) -> DataFrame:
    """Ties (a, b) that hold together all texts which share a band and may be links by their sketches.

    ``distinct`` has doc_id, bands and sketch. A text gets at most one tie in each cell of a bucket.
    """
    banded = distinct.select("doc_id", F.posexplode("bands").alias("band", "key"))
    buckets = saved(banded.groupBy("band", "key").agg(F.count("*").alias("n")).where("n > 1"), "buckets")
    members = saved(banded.join(buckets, ["band", "key"]).select(
        "doc_id", F.xxhash64("band", "key").alias("cluster"), "n"), "bucket-members")
    return _dealt(members, SKETCHES).join(distinct.select("doc_id", "sketch"), "doc_id").groupBy(
        "cell", "low", "high").applyInPandas(_tie(likeness), "a long, b long")


def signatures(texts: DataFrame, ngram: int, likeness: float, recall: float) -> DataFrame:
    """doc_id, hashes of the text and of its words, MinHash bands and sketch of every row of ``texts``."""
    return texts.mapInArrow(_signatures(ngram, *choose_bands(likeness, recall)),
                            "doc_id long, text_key long, word_key long, bands array<long>, sketch binary")


def near_copy_classes(docs: DataFrame, likeness: float = LIKENESS, ngram: int = NGRAM,
                      recall: float = RECALL) -> DataFrame:
    """doc_id, class_id and n_links of every row of ``docs`` (doc_id, text).

    ``class_id`` is the least ``doc_id`` that can be reached over links; ``n_links``
    counts the other documents at or above ``likeness``.
    """
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    signed = saved(signatures(texts, ngram, likeness, recall), "signatures")
    distinct = saved(signed.groupBy("text_key", "word_key").agg(
        F.min(F.struct("doc_id", "bands", "sketch")).alias("least"), F.count("*").alias("copies")).select(
        "text_key", "word_key", "least.*", "copies"), "distinct-texts")

    clusters = components(candidate_ties(distinct, likeness))
    sizes = saved(clusters.groupBy("component").agg(F.count("*").alias("n")), "cluster-sizes")
    members = clusters.join(sizes, "component").select(
        F.col("node").alias("doc_id"), F.col("component").alias("cluster"), "n")
    cells = _dealt(members, CELL).drop("cluster").join(distinct.select("doc_id", "copies"), "doc_id")
    verified = saved(texts.join(cells, "doc_id").groupBy("cell", "low", "high").applyInPandas(
        _verify(ngram, likeness), "doc_id long, hub long, links long"), "links")

    classes = components(verified.select(F.col("doc_id").alias("a"), F.col("hub").alias("b")))
    links = verified.groupBy("doc_id").agg(F.sum("links").alias("links"))
    known = distinct.select("text_key", "word_key", "doc_id", "copies").join(links, "doc_id", "left").join(
        classes.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "text_key", "word_key", F.coalesce("component", "doc_id").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return signed.select("doc_id", "text_key", "word_key").join(known, ["text_key", "word_key"]).select(
        "doc_id", "class_id", "n_links")


def one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each class of near copies, the one with the least ``doc_id``.

    All columns stay, and so do rows without ``doc_id``.
    """
    others = near_copy_classes(docs).where("doc_id <> class_id").select("doc_id").distinct()
    named = docs.where("doc_id is not null").join(others, "doc_id", "left_anti").dropDuplicates(["doc_id"])
    return named.select(*docs.columns).unionByName(docs.where("doc_id is null"))
