"""Pack tokenized documents into training windows by multiway number partitioning.

Documents are packed in groups of up to ``GROUP`` within a Spark task. Text beyond
full windows is cut off first; what remains of each document is a part shorter than
a window. Karmarkar-Karp differencing then deals the parts to as many windows as
their total needs: it keeps a heap of partial partitions and merges the two with the
largest imbalance, the fullest window of one with the emptiest of the other. The
near-equal windows that exceed their capacity lose the end of their last part to
windows with room, so a document is cut at most where a window is full, and only
the last window of a group is padded.

Null and empty texts consist of the end token alone. Very long texts fill windows
of their own. Repeated rows are packed each by itself; an empty table gives no
windows. Windows never span groups, so a lost task is packed again without others.
"""

from __future__ import annotations

import heapq
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moneyvote.llm.tokens import token_ids
from moneyvote.llm.words import slices

WINDOW = 2048
END = 1
GROUP = 512
GROUP_BYTES = 8 << 20
PIECES_SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
                 "sequence_id long, offset long")


def difference(sizes: list[int], ways: int) -> list[list[int]]:
    """Indices of ``sizes`` dealt to ``ways`` sets with nearly equal sums (Karmarkar-Karp)."""
    if ways == 1:
        return [list(range(len(sizes)))]
    heap = []
    for i, size in enumerate(sizes):
        sums = np.zeros(ways, np.int64)
        sums[-1] = size
        heap.append((-size, i, sums, [()] * (ways - 1) + [(i,)]))  # sums ascend, less the least
    heapq.heapify(heap)
    while len(heap) > 1:
        _, i, sums, sets = heapq.heappop(heap)
        _, _, other, others = heapq.heappop(heap)
        merged = sums + other[::-1]
        order = np.argsort(merged, kind="stable")
        # Sets are nested pairs until the end: joining them costs the same however full they are.
        joined = [(a, b) if a and b else a or b for a, b in zip(sets, reversed(others))]
        merged = merged[order] - merged[order[0]]
        heapq.heappush(heap, (-int(merged[-1]), i, merged, [joined[k] for k in order]))
    return [_flat(s) for s in heap[0][3]] if heap else [[] for _ in range(ways)]


def _flat(nested: tuple) -> list[int]:
    found, rest = [], [nested]
    while rest:
        x = rest.pop()
        if isinstance(x, tuple):
            rest.extend(x)
        else:
            found.append(x)
    return sorted(found)


def pack(lengths: list[int], window: int = WINDOW) -> list[list[tuple[int, int, int]]]:
    """Windows of (document, start, length) pieces that hold each token once.

    Every length is at least 1. No window exceeds ``window``; the total padding is
    less than one window.
    """
    full = [[(i, at, window)] for i, n in enumerate(lengths) for at in range(0, n - window + 1, window)]
    parts = [(i, n - n % window, n % window) for i, n in enumerate(lengths) if n % window]
    total, count = sum(p[2] for p in parts), 1
    if not parts:
        return full
    while count * window < total:  # one window more as long as the capacity is exceeded
        count += 1
    windows, spill = [], []
    for members in difference([p[2] for p in parts], count):
        pieces, room = [], window
        for i, start, n in (parts[m] for m in members):
            if min(n, room):
                pieces.append((i, start, min(n, room)))
            if n > room:
                spill.append((i, start + room, n - room))
            room -= min(n, room)
        windows.append((room, pieces))
    windows.sort(key=lambda w: w[0])
    for room, pieces in windows:
        while room and spill:
            i, start, n = spill.pop()
            pieces.append((i, start, min(n, room)))
            if n > room:
                spill.append((i, start + room, n - room))
            room -= min(n, room)
    return full + [pieces for _, pieces in windows if pieces]


def _pack_batches(folder: str):
    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = token_ids(folder)
        end = np.array([END], "<u4").tobytes()
        sequence = TaskContext.get().partitionId() << 40
        for batch in batches:
            for part in slices(batch, size=GROUP_BYTES):
                for at in range(0, part.num_rows, GROUP):
                    rows = part.slice(at, GROUP)
                    docs = rows.column("doc_id")
                    packed = [ids.packed(x or "") + end for x in rows.column("text").to_pylist()]
                    found = []
                    for pieces in pack([len(x) // 4 for x in packed]):
                        offset = 0
                        for i, start, n in pieces:
                            found.append((i, start, n, zlib.crc32(packed[i][4 * start: 4 * (start + n)]),
                                          len(packed[i]) // 4, sequence, offset))
                            offset += n
                        sequence += 1
                    table = np.array(found, np.int64).T
                    yield pa.RecordBatch.from_arrays(
                        [docs.take(pa.array(table[0])), *map(pa.array, table[1:])],
                        names=[f.split()[0] for f in PIECES_SCHEMA.split(", ")])
    return pack_batches


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """One row per piece of a document in a window; see ``PIECES_SCHEMA``.

    ``tokenizer_dir`` holds the tokenizer's files on every executor (default: the
    environment variable TOKENIZER_DIR).
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _pack_batches(folder), PIECES_SCHEMA)
