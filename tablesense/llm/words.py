"""Words of whole Arrow columns as hashes, computed on the UTF-8 bytes.

A word is a run of bytes other than blank, tab, line feed, vertical tab, form feed and
carriage return. Columns are cut into slices of a few megabytes, so memory does not grow
with the batch; a single longer text makes a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 21
MAX_DOCS = 1 << 12

_rng = np.random.default_rng(20240229)
_BYTE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_BYTE[_BLANK] = 0
_LOWER = _BYTE.copy()
_LOWER[65:91] = _BYTE[97:123]
_STEP = np.uint64(0x9E3779B97F4A7C15)
with np.errstate(over="ignore"):
    _POWER = np.cumprod(np.full(1 << 16, _STEP, np.uint64))


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit numbers (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@dataclass
class Slice:
    """Some neighbouring texts of a column and their words.

    ``first`` and ``last`` bound the rows; ``data`` holds their bytes; ``cuts[i]`` is where
    text i begins in ``data``; words ``at[i]:at[i+1]`` belong to text i.
    """

    first: int
    last: int
    data: np.ndarray
    cuts: np.ndarray
    starts: np.ndarray
    hashes: np.ndarray
    at: np.ndarray

    @property
    def doc(self) -> np.ndarray:
        """The text that each word belongs to, from 0 in this slice."""
        return np.repeat(np.arange(len(self.at) - 1), np.diff(self.at))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a string column; a null counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8) \
        if len(column) else np.zeros(1, np.int64)
    data = column.buffers()[2]
    return (np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)), offsets


def runs(offsets: np.ndarray, limit: int = SLICE_BYTES, docs: int = MAX_DOCS) -> Iterator[tuple[int, int]]:
    """Cuts rows into runs of at most ``limit`` bytes and ``docs`` rows (one row at least)."""
    row, n = 0, len(offsets) - 1
    while row < n:
        end = int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1
        end = min(max(end, row + 1), row + docs, n)
        yield row, end
        row = end


def slices(column: pa.Array, lower: bool = True, limit: int = SLICE_BYTES) -> Iterator[Slice]:
    """The column's texts with a 64-bit hash for each word; A-Z count as a-z if ``lower``."""
    data, offsets = text_bytes(column)
    for first, last in runs(offsets, limit):
        part = data[offsets[first]:offsets[last]]
        cuts = offsets[first:last + 1] - offsets[first]
        yield Slice(first, last, part, cuts, *word_hashes(part, cuts, _LOWER if lower else _BYTE))


def word_hashes(part: np.ndarray, cuts: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and hashes of the words, and where each text's words begin.

    ``table`` gives each byte its number; bytes with 0 part the words.
    """
    inside = table[part] != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = cuts[:-1][cuts[:-1] < len(part)]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return starts, np.zeros(0, np.uint64), np.zeros(len(cuts), np.int64)
    place = np.arange(starts[0], len(part))
    place -= np.repeat(starts, np.diff(starts, append=len(part)))
    values = table[part[starts[0]:]]
    with np.errstate(over="ignore"):
        values *= _POWER[place & 0xFFFF]
        hashes = mix(np.add.reduceat(values, starts - starts[0]))
    return starts, hashes, np.searchsorted(starts, cuts)
