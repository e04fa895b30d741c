"""Token sequences of a fixed length, each filled by the multiset of pieces that leaves least slack."""

from __future__ import annotations

import re
from base64 import b64decode
from collections import deque
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PATTERN = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
#: The last blank of a very long run; a token always begins there.
_RUN_END = re.compile(r"(?<=[^\S\x1c-\x1f]{1000})(?=[^\S\x1c-\x1f](?:\S|[\x1c-\x1f]))")
END = 0
#: Pieces that a task holds back, so that later windows can still choose among them.
POOL = 2048
PIECE = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()),
                   ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])


class Encoder:
    """Byte-level BPE from a file of ranks; every text is ordinary text and has one end."""

    def __init__(self, ranks: bytes):
        pairs = map(bytes.split, ranks.splitlines())
        self._bpe = tiktoken.Encoding("ranks", pat_str=PATTERN, special_tokens={},
                                      mergeable_ranks={b64decode(token): int(rank) for token, rank in pairs})

    def ids(self, text: str | None) -> np.ndarray:
        """The text's ids and the end's, as unsigned 32-bit numbers."""
        encode = lambda part: self._bpe.encode_to_numpy(part, disallowed_special=())
        try:
            parts = [encode(text or "")]
        except ValueError:                                   # the pattern can't step back over so many blanks
            parts = [encode(part) for part in _RUN_END.split(text)]
        return np.concatenate([*parts, [END]]).astype("<u4")


def least_slack(lengths: list[int], counts: list[int], capacity: int) -> dict[int, int]:
    """How many pieces of each length fill ``capacity`` as far as any choice of whole pieces can.

    ``lengths`` are distinct, ``counts`` says how many pieces have each. The sums that some
    choice reaches are the bits of a number, shifted by a length for every piece of it; the
    numbers in between tell afterwards how many pieces of each length the fullest sum took.
    """
    within, reached, before = (1 << (capacity + 1)) - 1, 1, []
    for length, count in zip(lengths, counts):
        before.append(reached)
        for _ in range(min(count, capacity // length)):
            more = reached | (reached << length) & within
            if more == reached:
                break
            reached = more
        if reached >> capacity:
            break
    left, taken = reached.bit_length() - 1, {}
    for length, sums in zip(reversed(lengths[:len(before)]), reversed(before)):
        while not sums >> left & 1:
            left -= length
            taken[length] = taken.get(length, 0) + 1
    return taken


class Packer:
    """Packs the pieces of one task; ``rows`` are finished pieces in the order of ``PIECE``."""

    def __init__(self, capacity: int, first: int):
        self.capacity, self.sequence, self.rows = capacity, first, []
        self.open: dict[int, deque] = {}                     # pieces by length: (doc_id, tokens of the document, start, ids)
        self.size = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        """Fills whole sequences with the document, and keeps what remains for later windows."""
        whole = len(ids) - len(ids) % self.capacity
        for start in range(0, whole, self.capacity):
            self._close([(doc_id, len(ids), start, ids[start:start + self.capacity])])
        if whole < len(ids):
            self._keep((doc_id, len(ids), whole, ids[whole:].copy()))

    def fill(self, keep: int) -> None:
        """Closes windows until at most ``keep`` pieces are open.

        Each window takes the longest open piece and what fits best beside it. If no choice
        fills it, one of the others is cut to do so. What is left in the end fills sequences
        whose lengths are powers of two, which need no padding either.
        """
        while self.size > keep:
            window = [self._take(max(self.open))]
            room = self.capacity - len(window[0][3])
            lengths = sorted((n for n in self.open if n <= room), reverse=True)
            for length, count in least_slack(lengths, [len(self.open[n]) for n in lengths], room).items():
                window += [self._take(length) for _ in range(count)]
                room -= count * length
            if room and self.open:
                doc_id, total, start, ids = self._take(max(self.open))
                window.append((doc_id, total, start, ids[:room]))
                self._keep((doc_id, total, start + room, ids[room:]))
                room = 0
            size = self.capacity - room
            while room and size:                             # the last window of all
                part, size = 1 << (size.bit_length() - 1), size - (1 << (size.bit_length() - 1))
                now = []
                while part:
                    doc_id, total, start, ids = window.pop(0)
                    now.append((doc_id, total, start, ids[:part]))
                    if len(ids) > part:
                        window.insert(0, (doc_id, total, start + part, ids[part:]))
                    part -= len(now[-1][3])
                self._close(now)
            if window:
                self._close(window)

    def _take(self, length: int) -> tuple:
        self.size -= 1
        piece = self.open[length].popleft()
        if not self.open[length]:
            del self.open[length]
        return piece

    def _keep(self, piece: tuple) -> None:
        self.size += 1
        self.open.setdefault(len(piece[3]), deque()).append(piece)

    def _close(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, total, start, ids in pieces:
            self.rows.append((doc_id, start, len(ids), crc32(ids.tobytes()), total, self.sequence, offset))
            offset += len(ids)
        self.sequence += 1


def pack_tokens(docs: DataFrame, ranks: bytes, capacity: int = 1024) -> DataFrame:
    """Packs every whole text into sequences of ``capacity`` tokens, nearly all of them full.

    ``ranks`` is the content of a byte-level BPE rank file. A text longer than a sequence fills
    whole ones; what remains shares a window with the remains of others, chosen by minimum bin
    slack. A piece is cut only where no choice of whole pieces fills a window, and at the end
    of a task. Sequences shorter than ``capacity`` have a power of two as their length.

    Every task packs the texts that it reads, so nothing is shuffled and no text, source or
    group of copies meets all others of its kind. Returns one row per piece: ``doc_id, start,
    length, ids_crc32, doc_tokens, sequence_id, offset``. Null and empty texts have their end
    only. Repeated rows and rows with a null id are packed like others; other columns are
    ignored. An empty table has no pieces.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = Encoder(ranks), Packer(capacity, TaskContext.get().partitionId() << 32)
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                packer.add(doc_id.as_py(), encoder.ids(text.as_py()))
                if packer.size > 2 * POOL:
                    packer.fill(POOL)
                if len(packer.rows) > 10_000:
                    yield _rows(packer)
        packer.fill(0)
        yield _rows(packer)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .mapInArrow(run, ", ".join(f"{name} long" for name in PIECE.names))


def _rows(packer: Packer) -> pa.RecordBatch:
    rows, packer.rows = packer.rows, []
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * len(PIECE))], schema=PIECE)
