"""Encoding with merge-type SentencePiece vocabularies, and decoding."""

from __future__ import annotations

import hashlib
import heapq
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesense.llm.words import runs, text_bytes, word_hashes

BLANK = "▁"
#: Distinct chunks of text whose pieces a task remembers.
REMEMBERED = 3_000_000
#: Chunks of up to so many characters are merged side by side; longer ones have an agenda each.
SHORT = (5, 7, 9, 12, 16, 24, 48)
_NONE = np.int32(2 ** 31 - 1)
_CHUNK = np.random.default_rng(99).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_CHUNK[32] = 0


class PieceEncoder:
    """Encodes texts by merging neighbouring symbols, the best-scored pair first.

    A text is cut before each run of blanks. No piece of the vocabulary may hold a blank after
    another character, so no merge crosses a cut, and equal chunks are merged only once.
    New chunks of a batch are also encoded by the sentencepiece library; any difference is an
    error, never a silent result.
    """

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        lib = self.library
        self.ranks, self.ids = {}, {}
        for i in range(lib.vocab_size()):
            if lib.is_byte(i) or lib.is_control(i) or lib.is_unknown(i) or lib.is_unused(i):
                continue
            piece = lib.id_to_piece(i)
            self.ids[piece] = i
            self.ranks[piece] = -lib.get_score(i)
        self.bytes = [lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self._pairs()
        if any(BLANK in p.lstrip(BLANK) for p in self.ids) or lib.encode("a  b", out_type=str)[:1] != [BLANK + "a"]:
            raise ValueError("the vocabulary joins text across blanks or doesn't keep blanks")
        digits = [f"{i},".encode() for i in range(lib.vocab_size())]
        self.digits = np.array([list(d.ljust(8, b"\0")) for d in digits], np.uint8)
        self.forget()

    def forget(self) -> None:
        """Empties the store of chunks: their hashes in order, and where their ids lie."""
        self.hashes, self.spot = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.start, self.count, self.pool = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)

    def _pairs(self) -> None:
        """Every pair of symbols that makes a piece, as sorted numbers with the piece's id.

        A character that is no piece has the symbol ``size + code point``.
        """
        size = self.library.vocab_size()
        self.size = size
        self.symbol = np.arange(size, size + 0x110000, dtype=np.int32)
        for piece, i in self.ids.items():
            if len(piece) == 1:
                self.symbol[ord(piece)] = i
        self.symbol[32] = self.symbol[ord(BLANK)]
        number = lambda s: self.ids[s] if s in self.ids else size + ord(s) if len(s) == 1 else None
        pairs = {(a, b): i for piece, i in self.ids.items() for k in range(1, len(piece))
                 if (a := number(piece[:k])) is not None and (b := number(piece[k:])) is not None}
        keys = np.array([(a << 21) | b for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.pair, self.joined = keys[order], np.array(list(pairs.values()), np.int32)[order]
        scores = np.array([self.ranks.get(self.library.id_to_piece(i), np.inf) for i in range(size)])
        self.place = np.unique(scores, return_inverse=True)[1].astype(np.int32)

    def _joins(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and id of the piece that each pair makes; the rank is ``_NONE`` if it makes none."""
        key = (left.astype(np.int64) << 21) | right
        at = np.minimum(np.searchsorted(self.pair, key), len(self.pair) - 1)
        piece = self.joined[at]
        return np.where((self.pair[at] == key) & (left >= 0) & (right >= 0), self.place[piece], _NONE), piece

    def merge_all(self, chunks: list[str]) -> list[list[int]]:
        """The ids of many chunks. In each round, every chunk merges the best pair it has left."""
        out: list = [None] * len(chunks)
        sizes = np.array([len(c) for c in chunks])
        low = 0
        for width in SHORT:
            some = np.flatnonzero((sizes > low) & (sizes <= width))
            low = width
            if not len(some):
                continue
            codes = np.frombuffer("".join(chunks[i].ljust(width, "\0") for i in some).encode("utf-32-le"), np.uint32)
            symbols = self.symbol[codes].reshape(-1, width)
            symbols[np.arange(width) >= sizes[some][:, None]] = -1
            rank, _ = self._joins(symbols[:, :-1], symbols[:, 1:])
            done, live, column = symbols.copy(), np.arange(len(some)), np.arange(width)
            while True:
                best = rank.argmin(axis=1)
                more = rank[np.arange(len(live)), best] != _NONE
                if not more.all():
                    done[live[~more]] = symbols[~more]
                    live, symbols, rank, best = live[more], symbols[more], rank[more], best[more]
                if not len(live):
                    break
                row = np.arange(len(live))
                symbols[row, best] = self._joins(symbols[row, best], symbols[row, best + 1])[1]
                closed = column + (column > best[:, None])             # what stands right of the gap moves up
                symbols = np.take_along_axis(np.pad(symbols, ((0, 0), (0, 1)), constant_values=-1), closed, axis=1)
                rank = np.take_along_axis(np.pad(rank, ((0, 0), (0, 2)), constant_values=_NONE), closed, axis=1)[:, :-1]
                for at in (best - 1, best):
                    here = (at >= 0) & (at < width - 1)
                    r, a = row[here], at[here]
                    rank[r, a] = self._joins(symbols[r, a], symbols[r, a + 1])[0]
            for i, ids in zip(some, done.tolist()):
                found = ids[:ids.index(-1)] if ids[-1] < 0 else ids
                if max(found) >= self.size:
                    found = [x for s in found for x in ([s] if s < self.size else
                                                        (self.bytes[b] for b in chr(s - self.size).encode("utf-8")))]
                out[i] = found
        return [self.merge(chunks[i]) if ids is None else ids for i, ids in enumerate(out)]

    def merge(self, chunk: str) -> list[int]:
        """The ids of one chunk, by an agenda of adjacent pairs ordered by score and place."""
        ranks, symbols = self.ranks, list(chunk.replace(" ", BLANK))
        n = len(symbols)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        agenda = [(ranks[p], i, i + 1, p) for i in range(n - 1) if (p := symbols[i] + symbols[i + 1]) in ranks]
        heapq.heapify(agenda)
        while agenda:
            _, left, right, piece = heapq.heappop(agenda)
            if not symbols[left] or not symbols[right] or len(symbols[left]) + len(symbols[right]) != len(piece):
                continue                                    # one of the two has been merged since
            symbols[left], symbols[right] = piece, ""
            after[left] = follows = after[right]
            if follows < n:
                before[follows] = left
                if (p := piece + symbols[follows]) in ranks:
                    heapq.heappush(agenda, (ranks[p], left, follows, p))
            if (first := before[left]) >= 0 and (p := symbols[first] + piece) in ranks:
                heapq.heappush(agenda, (ranks[p], first, left, p))
        out = []
        for s in symbols:
            if s:
                i = self.ids.get(s)
                out.extend([i] if i is not None else (self.bytes[b] for b in s.encode("utf-8")))
        return out

    def checked(self, chunks: list[str]) -> list[list[int]]:
        """Merges chunks that begin with a blank and compares each with the library."""
        merged = self.merge_all(chunks)
        for chunk, found, ids in zip(chunks, merged, self.library.encode([c[1:] for c in chunks], num_threads=1)):
            if found != ids and chunk != " ":                # the library gives an empty text no ids
                raise ValueError(f"{chunk[:80]!r} has pieces {found[:20]}, but the library has {ids[:20]}")
        return merged

    def _learn(self, hashes: np.ndarray, chunks: list[str]) -> None:
        found = self.checked(chunks)
        sizes = np.array([len(f) for f in found])
        self.start = np.concatenate([self.start, len(self.pool) + np.cumsum(sizes) - sizes])
        self.count = np.concatenate([self.count, sizes])
        self.pool = np.concatenate([self.pool, np.array([i for f in found for i in f], np.int32)])
        spot = np.concatenate([self.spot, np.arange(len(self.start) - len(found), len(self.start))])
        both = np.concatenate([self.hashes, hashes])
        order = np.argsort(both, kind="stable")
        self.hashes, self.spot = both[order], spot[order]

    def encode(self, column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For slices of a column: the first row, all ids in a row, and where each text's begin."""
        data, offsets = text_bytes(column)
        for first, last in runs(offsets):
            part, cuts = data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
            if len(self.start) > REMEMBERED:
                self.forget()
            starts, hashes, at = word_hashes(part, cuts, _CHUNK)
            distinct, where, which = np.unique(hashes, return_index=True, return_inverse=True)
            new = ~np.isin(distinct, self.hashes, assume_unique=True)
            if new.any():
                ends = np.minimum(np.append(starts[1:], len(part)), cuts[np.searchsorted(cuts, starts, "right")])
                raw = part.tobytes()
                self._learn(distinct[new], [" " + raw[starts[i]:ends[i]].rstrip(b" ").decode("utf-8") for i in where[new]])
            spot = self.spot[np.searchsorted(self.hashes, distinct)][which]
            sizes = self.count[spot]
            total = np.concatenate([[0], np.cumsum(sizes)])
            ids = self.pool[np.arange(total[-1]) + np.repeat(self.start[spot] - total[:-1], sizes)]
            yield first, *self._with_blanks(part, cuts, ids, total[at])

    def _with_blanks(self, part: np.ndarray, cuts: np.ndarray, ids: np.ndarray, at: np.ndarray):
        """Encodes anew the texts in which blanks stand together, first or last."""
        blank = np.concatenate([part == 32, [False]])
        edge = np.zeros(len(part) + 1, bool)
        edge[cuts] = True
        odd = np.flatnonzero(blank[:-1] & (blank[1:] | edge[1:] | edge[:-1]))
        if not len(odd):
            return ids, at
        parts = np.split(ids, at[1:-1])
        for i in np.unique(np.searchsorted(cuts, odd, "right") - 1):
            text = part[cuts[i]:cuts[i + 1]].tobytes().decode("utf-8")
            parts[i] = np.array([x for f in self.checked(re.findall(r" +[^ ]*", " " + text)) for x in f], np.int32)
        return np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])

    def decimals(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """Every id in decimals with a comma after it, and where each begins."""
        rows = self.digits[ids]
        held = rows != 0
        return rows[held].tobytes(), np.concatenate([[0], np.cumsum(held.sum(axis=1))])


def _mapped(model: bytes, rows):
    """Runs ``rows(encoder, ids, at)`` over slices of each Arrow batch of (doc_id, text)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(model)
        for batch in batches:
            for first, ids, at in encoder.encode(batch.column(1)):
                yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0).slice(first, len(at) - 1)} | rows(encoder, ids, at))
    return run


def encode(docs: DataFrame, model: bytes) -> DataFrame:
    """Encodes every whole text: ``doc_id, ids``.

    ``model`` holds the bytes of a SentencePiece model of merge type. No begin or end ids are
    added. Null and empty texts have no ids. One row for each input row; other columns are
    ignored.
    """
    def rows(encoder: PieceEncoder, ids: np.ndarray, at: np.ndarray) -> dict:
        return {"ids": pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(ids))}

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_mapped(model, rows), "doc_id long, ids array<int>")


def round_trip(docs: DataFrame, model: bytes) -> DataFrame:
    """Encodes and decodes every text, and returns digests of both instead of the ids.

    Columns: ``doc_id, n_tokens, ids_sha256`` (decimal ids joined by commas) and
    ``decoded_sha256`` (the library's decoding of the ids, in UTF-8). See ``encode``.
    """
    def rows(encoder: PieceEncoder, ids: np.ndarray, at: np.ndarray) -> dict:
        joined, cut = encoder.decimals(ids)
        ends, lists = cut[at], np.split(ids, at[1:-1])
        sha = lambda value: hashlib.sha256(value).hexdigest()
        return {"n_tokens": np.diff(at),
                "ids_sha256": [sha(joined[a:max(a, b - 1)]) for a, b in zip(ends[:-1], ends[1:])],
                "decoded_sha256": [sha(encoder.library.decode(i.tolist()).encode("utf-8") if len(i) else b"") for i in lists]}

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text") \
        .mapInArrow(_mapped(model, rows), "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
