"""BagMinHash signatures of weighted sets and their exact overlap.

A text is the multiset of its runs of five words. Each distinct run owns Poisson processes
over (time, weight, slot). The weight axis is cut into the levels 0-1, 1-2, 2-4, 4-8, ...
and every level has a process of its own, whose points are halved down to single units; a
point counts if its unit lies below the run's weight. The first point in each slot, over
all runs, is the signature: two texts agree in a slot with exactly the probability of their
weighted Jaccard similarity.
"""

from __future__ import annotations

import numpy as np

from tablesense.llm.words import Slice, mix

HASH_BITS = np.uint64(51)          # the upper 13 bits of a key number the text in its slice
_ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                               0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63)]


def bags(words: Slice, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys (text, run of ``size`` words) and how often each occurs.

    A text with fewer words has one run, which holds them all; one without words has none.
    """
    h, at = words.hashes, words.at
    n = np.diff(at)
    with np.errstate(over="ignore"):
        total = np.zeros(len(h), np.uint64)
        for k in range(size):
            factor = mix(np.array([_ODD[k % 5] + np.uint64(k)], np.uint64)) | np.uint64(1)
            total[:len(h) - k] += h[k:] * factor
            if k < size - 1:                      # texts of k + 1 words end here
                short = at[:-1][n == k + 1]
                kept = total[short] if k == 0 else np.concatenate([kept, total[short]])
                places = short if k == 0 else np.concatenate([places, short])
    left = np.repeat(at[1:], n) - np.arange(len(h))
    if size > 1:
        total[places] = kept
        left[places] = size
    full = left >= size
    doc = words.doc[full].astype(np.uint64)
    keys = np.sort((doc << HASH_BITS) | (mix(total[full]) >> np.uint64(13)))
    if not len(keys):
        return keys, np.zeros(0, np.int64)
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.diff(first, append=len(keys))


def signatures(keys: np.ndarray, counts: np.ndarray, texts: int, slots: int) -> np.ndarray:
    """A row of ``slots`` 64-bit codes for each text; rows of texts without runs are zero."""
    out = np.zeros((texts, slots), np.uint64)
    doc = (keys >> HASH_BITS).astype(np.int64)
    weight = np.bincount(doc, counts, texts)
    todo, reach = weight > 0, np.log(slots) + 4.0
    while todo.any():
        until = np.where(todo, slots * reach / np.maximum(weight, 1), 0)
        mine = todo[doc]
        done = _fill(out, doc[mine], keys[mine], counts[mine], until, slots)
        todo &= ~done
        reach *= 2
    return out


def _fill(out: np.ndarray, doc: np.ndarray, keys: np.ndarray, counts: np.ndarray, until: np.ndarray,
          slots: int) -> np.ndarray:
    """Plays every process up to its text's time ``until``; tells which texts have all slots."""
    best = np.full(out.size, np.inf)
    code = np.zeros(out.size, np.uint64)
    item = keys & ((np.uint64(1) << HASH_BITS) - np.uint64(1))
    low, size, level = 0, 1, 0
    with np.errstate(over="ignore"):
        while len(doc):
            seed = mix(item + np.uint64(level + 1) * _ODD[0])
            d, x, c, time, point = doc, seed, counts, np.zeros(len(doc)), 0
            while len(d):
                block = max(1, point // 2)               # points that every process plays at once
                step = np.arange(point + 1, point + block + 1, dtype=np.uint64) * _ODD[1]
                y = mix(x[:, None] + step)
                gaps = np.log(((y >> np.uint64(32)).astype(np.float64) + 0.5) * 2.0 ** -32)
                when = time[:, None] - np.cumsum(gaps, axis=1) / size
                row, column = np.nonzero(when <= until[d][:, None])
                what = y[row, column]
                slot = ((what & np.uint64(0xFFFF)) * np.uint64(slots)) >> np.uint64(16)
                cell, at = d[row] * slots + slot.astype(np.int64), when[row, column]
                if size > 1:
                    unit = (((what >> np.uint64(16)) & np.uint64(0xFFFF)) * np.uint64(size)) >> np.uint64(16)
                    held = low + unit.astype(np.int64) < c[row]
                    cell, at, what = cell[held], at[held], what[held]
                np.minimum.at(best, cell, at)
                won = best[cell] == at
                code[cell[won]] = what[won]
                going = when[:, -1] <= until[d]
                d, x, c, time, point = d[going], x[going], c[going], when[going, -1], point + block
            low, size, level = low + size, max(1, low + size), level + 1
            more = counts > low
            doc, item, counts = doc[more], item[more], counts[more]
    full = np.isfinite(best.reshape(out.shape)).all(axis=1)
    out[full] = code.reshape(out.shape)[full]
    return full


def bands(signature: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key for each run of ``rows`` slots."""
    texts, slots = signature.shape
    grouped = signature.reshape(texts, slots // rows, rows)
    with np.errstate(over="ignore"):
        key = np.arange(slots // rows, dtype=np.uint64) * _ODD[3] + np.zeros((texts, 1), np.uint64)
        for k in range(rows):
            key = mix(key ^ grouped[:, :, k]) + _ODD[4]
    return key.view(np.int64)


def overlap(left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray], texts: int) -> np.ndarray:
    """Exact weighted Jaccard similarity of the i-th text on either side."""
    keys, here, there = np.intersect1d(left[0], right[0], assume_unique=True, return_indices=True)
    both = np.bincount((keys >> HASH_BITS).astype(np.int64), np.minimum(left[1][here], right[1][there]), texts)
    total = sum(np.bincount((k >> HASH_BITS).astype(np.int64), c, texts) for k, c in (left, right))
    return both / np.maximum(total - both, 1)


def numbered(keys: np.ndarray, counts: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """The multisets as sets: the k-th copy of a run becomes an element of its own.

    The overlap of two such sets is the overlap of the multisets. Returns the elements of all
    texts in a row, and how many each text has.
    """
    copy = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    item = np.repeat(keys & ((np.uint64(1) << HASH_BITS) - np.uint64(1)), counts)
    with np.errstate(over="ignore"):
        values = mix(item + copy.astype(np.uint64) * _ODD[1])
    return values.view(np.int64), np.bincount((keys >> HASH_BITS).astype(np.int64), counts, texts).astype(np.int64)
