"""Counts over whole texts that quality rules judge, taken in one pass."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from moneyvote.llm.words import BLANKS, CONTINUATION, Texts, mix, slices

REPEAT_WORDS = 8
STAT_NAMES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
              "n_upper", "n_shouts", "n_marked_words", "n_distinct_words", "n_lines")


def _bytes_of(characters: str) -> np.ndarray:
    mask = np.zeros(256, bool)
    mask[list(characters.encode())] = True
    return mask


SYMBOLS = _bytes_of("#*$%&|<>")
UPPER = _bytes_of("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
SHOUT = _bytes_of("!")


def _repeats(rows: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For keys within their rows: which occur more than once, and which are not the first."""
    own = mix(keys + mix(rows.astype(np.uint64)))
    _, first, inverse, counts = np.unique(own, return_index=True, return_inverse=True, return_counts=True)
    later = np.ones(len(own), bool)
    later[first] = False
    return counts[inverse] > 1, later


def text_stats(column: pa.Array) -> dict[str, np.ndarray]:
    """The counts of every text: see ``STAT_NAMES``; an empty or null text has zeros.

    ``n_dup_lines`` counts lines with a word that equal an earlier line,
    ``n_repeat_words`` the words inside runs of eight words that the text holds
    at least twice, ``n_marked_words`` the words that hold a symbol.
    """
    t = Texts(column)
    n = len(t)
    ink = ~BLANKS[t.data]
    out = {"n_words": t.n_words, "word_chars": t.count(ink & ~CONTINUATION[t.data]),
           "n_symbols": t.count(SYMBOLS[t.data]), "n_upper": t.count(UPPER[t.data]),
           "n_shouts": t.count(SHOUT[t.data])}

    breaks = np.flatnonzero(t.data == 10)
    starts = np.concatenate([t.offsets[:-1], breaks + 1])
    rows = np.concatenate([np.arange(n), np.searchsorted(t.offsets, breaks, side="right") - 1])
    order = np.lexsort((starts, rows))
    starts, rows = starts[order], rows[order]
    last = np.append(rows[1:] != rows[:-1], True)[: len(rows)]
    ends = np.where(last, t.offsets[rows + 1], np.append(starts[1:], 0)[: len(rows)] - 1)
    seen = np.concatenate([[0], np.cumsum(ink)])
    lines = seen[ends] > seen[starts]
    starts, ends, rows = starts[lines], ends[lines], rows[lines]
    _, later = _repeats(rows, t.byte_hashes.of(starts, ends))
    out["n_lines"] = np.bincount(rows, minlength=n)
    out["n_dup_lines"] = np.bincount(rows[later], minlength=n)

    at, grams = t.ngrams(REPEAT_WORDS)
    again, _ = _repeats(t.row_of(at), grams)
    cover = np.zeros(len(t.words) + 1, np.int64)
    np.add.at(cover, at[again], 1)
    np.subtract.at(cover, at[again] + REPEAT_WORDS, 1)
    covered = np.flatnonzero(np.cumsum(cover[:-1]) > 0)
    out["n_repeat_words"] = np.bincount(t.row_of(covered), minlength=n)

    all_rows = np.repeat(np.arange(n), t.n_words)
    _, later = _repeats(all_rows, t.words)
    out["n_distinct_words"] = t.n_words - np.bincount(all_rows[later], minlength=n)
    marks = np.concatenate([[0], np.cumsum(SYMBOLS[t.data])])
    out["n_marked_words"] = np.bincount(all_rows[marks[t.ends] > marks[t.starts]], minlength=n)
    return {name: out[name].astype(np.int64) for name in STAT_NAMES}


def stats_of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For ``mapInArrow`` over (any column, text): the first column with the counts of each text."""
    for batch in batches:
        for part in slices(batch):
            stats = text_stats(part.column("text"))
            yield pa.RecordBatch.from_arrays([part.column(0), *(pa.array(stats[n]) for n in STAT_NAMES)],
                                             names=[part.schema.names[0], *STAT_NAMES])
