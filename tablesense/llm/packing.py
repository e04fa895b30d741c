"""Best-fit packing of texts into training sequences, without conflicts in a sequence."""

from __future__ import annotations

from bisect import bisect_left, insort

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Pieces that one task packs together.
SHARD = 4000


def best_fit(sizes: list[int], sources: list[int], clusters: list[int], capacity: int) -> list[int]:
    """The bin of each piece, given in descending order of size.

    Open bins are ordered by the room they have left. Each carries a bitmap of its sources and
    one of its duplicate clusters. From the tightest bin with enough room, the search goes on
    to the next until one shares neither with the piece; else a new bin is opened. A source or
    cluster of -1 conflicts with nothing.
    """
    rooms: list[tuple[int, int]] = []                      # (room left, bin), ordered
    held: list[tuple[int, int]] = []                       # bitmaps of each bin
    out = []
    for size, source, cluster in zip(sizes, sources, clusters):
        s, c = (1 << source if source >= 0 else 0), (1 << cluster if cluster >= 0 else 0)
        at = bisect_left(rooms, (size, -1))
        while at < len(rooms) and (held[rooms[at][1]][0] & s or held[rooms[at][1]][1] & c):
            at += 1
        if at < len(rooms):
            room, bin_ = rooms.pop(at)
        else:
            room, bin_ = capacity, len(held)
            held.append((0, 0))
        held[bin_] = held[bin_][0] | s, held[bin_][1] | c
        if room > size:
            insort(rooms, (room - size, bin_))
        out.append(bin_)
    return out


def pack(docs: DataFrame, capacity: int = 4096, cluster: Column | None = None) -> DataFrame:
    """Packs every whole text into sequences of at most ``capacity`` characters.

    Texts longer than a sequence fill whole ones first; what remains is packed best-fit, the
    longest pieces first, with at most one piece of a source and one of a duplicate cluster in
    a sequence. ``cluster`` tells which texts are copies; by default, those with equal text.

    Pieces are dealt over tasks by a hash of id and text, whatever their source, so a source or
    cluster with a third of all rows is spread like any other. Returns ``sequence, position,
    doc_id, start, size``: one row per piece, with ``start`` and ``size`` in code points. Null
    and empty texts have no piece. Null sources conflict with nothing. Other columns are
    ignored.
    """
    copies = F.xxhash64("text") if cluster is None else cluster
    rows = docs.where(F.length("text") > 0).select(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("source").alias("source"), F.col("source").isNull().alias("free"),
        copies.alias("cluster"), F.length("text").cast("long").alias("length"), F.xxhash64("doc_id", "text").alias("key"))
    tasks = max(1, -(-docs.count() // SHARD))
    dealt = rows.withColumn("task", F.expr(f"pmod(key, {tasks})"))

    def run(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        part = part.assign(rest=part.length % capacity).sort_values(["rest", "key", "doc_id"], ascending=[False, True, True])
        whole = part.loc[part.index.repeat(part.length // capacity)]
        turn = whole.groupby(level=0).cumcount()
        tail = part[part.rest > 0]
        source = tail.source.where(~tail.free).factorize(use_na_sentinel=True)[0]
        repeated = tail.cluster.where(tail.cluster.duplicated(keep=False)).factorize(use_na_sentinel=True)[0]
        bins = best_fit(tail.rest.tolist(), source.tolist(), repeated.tolist(), capacity)
        opened = max(bins, default=-1) + 1
        out = pd.concat([
            pd.DataFrame({"bin": bins, "doc_id": tail.doc_id, "start": tail.length - tail.rest, "size": tail.rest}),
            pd.DataFrame({"bin": range(opened, opened + len(whole)), "doc_id": whole.doc_id, "start": turn * capacity,
                          "size": capacity})])
        out["position"] = out.groupby("bin").cumcount()
        out["sequence"] = out.bin * tasks + key[0]
        return out[["sequence", "position", "doc_id", "start", "size"]]

    return dealt.groupBy("task").applyInPandas(run, "sequence long, position int, doc_id long, start long, size long")
