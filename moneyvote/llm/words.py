"""Words, word hashes and word n-grams of whole text columns, on numpy arrays.

A word is a maximal run of characters other than space, tab, line feed, vertical
tab, form feed and carriage return. UTF-8 never uses those bytes inside another
character, so words are found on the raw bytes of an Arrow column without
building Python strings. Texts are handled in slices of bounded size; one text is
never cut, however long it is.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

BLANKS = np.zeros(256, bool)
BLANKS[[9, 10, 11, 12, 13, 32]] = True
CONTINUATION = np.zeros(256, bool)
CONTINUATION[128:192] = True

# Fixed seed: the same word must hash alike in every task of every run.
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD6E8FEB86659FD93
_MIX = np.uint64(0xFF51AFD7ED558CCD)


class _Powers:
    """Powers of an odd number modulo 2**64 and of its inverse, kept as far as needed."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 2**64)
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up))
            self.up, self.down = (
                np.concatenate([[np.uint64(1)], np.cumprod(np.full(size - 1, b, np.uint64))])
                for b in (self.base, self.inverse))
        return self.up, self.down


_BYTE_POWERS, _WORD_POWERS = _Powers(_BYTE_BASE), _Powers(_WORD_BASE)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    h = h ^ (h >> np.uint64(33))
    h = h * _MIX
    return h ^ (h >> np.uint64(29))


class RangeHashes:
    """Hashes of any ranges of a sequence of 64-bit values, from its prefix sums."""

    def __init__(self, values: np.ndarray, powers: _Powers):
        self.up, self.down = powers.upto(len(values) + 1)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self.up[: len(values)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts])


class Texts:
    """A slice of a text column with its words; nulls count as empty texts."""

    def __init__(self, column: pa.Array):
        column = column.fill_null("").cast(pa.large_string())
        n = len(column)
        self.offsets = np.frombuffer(column.buffers()[1], np.int64, n + 1, column.offset * 8)
        buffer = column.buffers()[2]
        base, end = int(self.offsets[0]), int(self.offsets[-1])
        self.data = np.frombuffer(buffer, np.uint8, end - base, base) if end > base else np.zeros(0, np.uint8)
        self.offsets = self.offsets - base

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def _word_bounds(self) -> tuple[np.ndarray, np.ndarray]:
        ink = np.zeros(len(self.data) + 2, bool)
        ink[1:-1] = ~BLANKS[self.data]
        cut = np.zeros(len(self.data) + 1, bool)
        cut[self.offsets] = True
        starts = np.flatnonzero(ink[1:] & (~ink[:-1] | cut))
        ends = np.flatnonzero(ink[:-1] & (~ink[1:] | cut))
        return starts, ends

    @property
    def starts(self) -> np.ndarray:
        return self._word_bounds[0]

    @property
    def ends(self) -> np.ndarray:
        return self._word_bounds[1]

    @cached_property
    def first(self) -> np.ndarray:
        """Index of each text's first word, and the number of all words at the end."""
        return np.searchsorted(self.starts, self.offsets)

    @property
    def n_words(self) -> np.ndarray:
        return np.diff(self.first)

    @cached_property
    def byte_hashes(self) -> RangeHashes:
        return RangeHashes(_BYTE_VALUES[self.data], _BYTE_POWERS)

    @cached_property
    def words(self) -> np.ndarray:
        """Hash of every word."""
        return self.byte_hashes.of(self.starts, self.ends)

    @cached_property
    def _word_ranges(self) -> RangeHashes:
        return RangeHashes(self.words, _WORD_POWERS)

    def ngrams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Position (word index) and hash of every ``size``-word run inside one text."""
        at = np.arange(max(0, len(self.words) - size + 1))
        room = np.repeat(self.first[1:], self.n_words)
        at = at[at + size <= room[: len(at)]]
        return at, self._word_ranges.of(at, at + size)

    def whole(self) -> np.ndarray:
        """One hash for each text's whole sequence of words."""
        return self._word_ranges.of(self.first[:-1], self.first[1:])

    def row_of(self, word: np.ndarray) -> np.ndarray:
        """Row of the text that holds each of these words."""
        return np.searchsorted(self.first, word, side="right") - 1

    def count(self, marks: np.ndarray) -> np.ndarray:
        """Number of bytes of each text that ``marks`` (a mask over all bytes) selects."""
        return np.diff(np.concatenate([[0], np.cumsum(marks)])[self.offsets])


def slices(batch: pa.RecordBatch, text: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``size`` bytes of text; a longer text stands alone."""
    if not batch.num_rows:
        return
    lengths = pc.binary_length(batch.column(text)).fill_null(0).to_numpy(zero_copy_only=False)
    parts = np.cumsum(lengths) // size
    cuts = [0, *(np.flatnonzero(np.diff(parts)) + 1), batch.num_rows]
    for a, b in zip(cuts[:-1], cuts[1:]):
        yield batch.slice(a, b - a)
