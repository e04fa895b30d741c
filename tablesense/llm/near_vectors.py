"""Near-duplicate vectors by spherical caps around the words of a random product code."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesense.llm.blocks import meetings, shared_counts
from tablesense.llm.components import connected_components
from tablesense.session import stored

#: Members of a cap that one task compares with as many others.
BLOCK = 512
#: Caps with up to so many members are compared many at a time.
SMALL = 48
#: Parts of the space that have words of their own.
PARTS = 4
#: Caps of each code that a vector lies in.
LISTED = 8
#: The expected share of pairs at the least cosine that share no cap, at any number of vectors.
MISSED = 0.001
#: With more codes than this, wider caps cost less; short vectors need them.
MOST_CODES = 40


def words_for(vectors: int) -> int:
    """Words in each part of a code, so that a cap holds about one unrelated vector at any size."""
    return max(LISTED * 2, int(np.ceil((LISTED * vectors) ** (1 / PARTS))))


def code(dimensions: int, words: int, number: int) -> tuple[np.ndarray, np.ndarray]:
    """A random rotation, and for each part of the rotated space its random unit words."""
    rng = np.random.default_rng([dimensions, number])
    size = -(-dimensions // PARTS)
    turn = np.linalg.qr(rng.normal(size=(size * PARTS, size * PARTS)))[0][:dimensions]
    parts = rng.normal(size=(PARTS, size, words))
    return turn, parts / np.linalg.norm(parts, axis=1, keepdims=True)


def caps_of(vectors: np.ndarray, words: int, codes: int) -> np.ndarray:
    """For each unit vector, the numbers of the ``codes * LISTED`` caps that it lies in.

    A cap's direction joins one word from each part, so its product with a vector is a sum of
    four. A vector's caps are those around the directions that exceed all others in a code;
    they are listed from the best sums over two parts each, without a look at the rest.
    """
    out = []
    best = lambda values: np.argpartition(-values, LISTED - 1, axis=1)[:, :LISTED]
    take = np.take_along_axis
    for number in range(codes):
        turn, parts = code(vectors.shape[1], words, number)
        own = np.einsum("npd,pdw->npw", (vectors @ turn).reshape(len(vectors), PARTS, -1), parts)
        left = (own[:, 0, :, None] + own[:, 1, None, :]).reshape(len(own), -1)
        right = (own[:, 2, :, None] + own[:, 3, None, :]).reshape(len(own), -1)
        i, j = best(left), best(right)
        found = best((take(left, i, 1)[:, :, None] + take(right, j, 1)[:, None, :]).reshape(len(own), -1))
        pair = take(i, found // LISTED, 1).astype(np.int64) * words ** 2 + take(j, found % LISTED, 1)
        out.append(pair * codes + number)
    return np.concatenate(out, axis=1)


def codes_for(dimensions: int, words: int, cosine: float) -> int:
    """Codes by which all but ``MISSED`` of the pairs at this cosine share a cap.

    With more words, caps are narrower and a pair shares one in fewer of the codes. How often
    it does is tried on random pairs; as each code has its own rotation, misses multiply.
    """
    rng, trials = np.random.default_rng(dimensions), 8
    one, other = rng.normal(size=(2, 250, dimensions))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (one * other).sum(axis=1, keepdims=True) * one
    other /= np.maximum(np.linalg.norm(other, axis=1, keepdims=True), 1e-300)
    a, b = (caps_of(x, words, trials).reshape(-1, LISTED) for x in (one, cosine * one + np.sqrt(max(0.0, 1 - cosine ** 2)) * other))
    missed = 1 - (a[:, :, None] == b[:, None, :]).any(axis=(1, 2)).mean()
    return max(1, int(np.ceil(np.log(MISSED) / np.log(np.clip(missed, MISSED, 1 - 1 / len(a))))))


def caps_for(dimensions: int, vectors: int, cosine: float) -> tuple[int, int]:
    """The words and codes for so many vectors of one length."""
    words = words_for(vectors)
    while (codes := codes_for(dimensions, words, cosine)) > MOST_CODES and words > LISTED * 2:
        words = max(LISTED * 2, words // 2)
    return words, codes


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten()).astype(np.float64).reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _find_caps(words: dict[int, int], codes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.asarray(batch.column(1).value_lengths())
            for size in np.unique(sizes):                    # vectors of different length never meet
                same = np.flatnonzero(sizes == size)
                for low in range(0, len(same), 1024):
                    some = pa.array(same[low:low + 1024])
                    caps = caps_of(_unit(_matrix(batch.column(1).take(some))), words.get(int(size), LISTED * 2), codes) * 4096 + size % 4096
                    cuts = np.arange(len(some) + 1, dtype=np.int32) * caps.shape[1]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(some), pa.ListArray.from_arrays(pa.array(cuts), pa.array(caps.ravel()))],
                        ["node", "caps"])
    return run


def _verify(cosine: float):
    """Counts each asking vector's links in a cell, and returns a link to the smallest of them.

    Two vectors that also share a cap of a smaller number are counted there.
    """
    def run(cell: pa.Table) -> pa.Table:
        asks, node, copies = (np.asarray(cell[c]) for c in ("asks", "node", "copies"))
        unit, caps = _unit(_matrix(cell["vector"].combine_chunks())), cell["caps"].combine_chunks()
        row, cap = np.repeat(np.arange(len(node)), np.asarray(caps.value_lengths())), np.asarray(caps.flatten())
        linked = (unit[asks] @ unit[~asks].T >= cosine) & (node[asks][:, None] != node[~asks])
        if not linked.any():
            return pa.table({"node": node[:0], "links": node[:0], "other": node[:0]})
        earlier = cap < cell["cap"][0].as_py()
        first = linked & (shared_counts(row[earlier], cap[earlier], asks) == 0)
        least = np.where(linked, node[~asks], np.iinfo(np.int64).max).min(axis=1)
        some = linked.any(axis=1)
        return pa.table({"node": node[asks][some], "links": (first @ copies[~asks])[some], "other": least[some]})
    return run


def _verify_small(cosine: float):
    """Does the same for whole caps with few members, of which a table holds many."""
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("cap")
        node, copies, cap = (np.asarray(table[c]) for c in ("node", "copies", "cap"))
        lists, vectors = table["caps"].combine_chunks(), table["vector"].combine_chunks()
        caps = np.sort(np.asarray(lists.flatten()).reshape(len(node), -1), axis=1)
        size = np.asarray(vectors.value_lengths())
        unit = np.zeros((len(node), size.max()))
        for n in np.unique(size):
            same = np.flatnonzero(size == n)
            unit[same, :n] = _unit(_matrix(vectors.take(pa.array(same))))
        links, least = np.zeros(len(node), np.int64), np.full(len(node), np.iinfo(np.int64).max)
        for step in range(1, SMALL):
            a = np.flatnonzero(cap[step:] == cap[:-step])
            if not len(a):
                break
            a = a[np.einsum("nd,nd->n", unit[a], unit[a + step]) >= cosine]
            b = a + step
            for x, y in ((a, b), (b, a)):
                np.minimum.at(least, x, node[y])
            many = max(1, (1 << 22) // caps.shape[1] ** 2)
            for low in range(0, len(a), many):
                x, y = a[low:low + many], b[low:low + many]
                common = (caps[x][:, :, None] == caps[y][:, None, :]).any(axis=2)
                first = caps[x, common.argmax(axis=1)] == cap[x]
                np.add.at(links, x[first], copies[y[first]])
                np.add.at(links, y[first], copies[x[first]])
        some = least < np.iinfo(np.int64).max
        return pa.table({"node": node[some], "links": links[some], "other": least[some]})
    return run


def near_vectors(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """Links all vectors whose cosine is ``cosine`` or more, in double precision.

    ``vectors`` has ``vec_id`` and ``embedding``. Returns one row for each input row: ``vec_id,
    n_links`` (other rows linked directly), ``component_id`` (the smallest id reachable by
    links) and ``kept`` (true for that one).

    Equal vectors are first reduced to one with a count. Each then goes to all caps that it
    lies in, and the vectors of a cap are compared in blocks of bounded size, which return
    counts and one link for each vector, never all pairs. Every link found has been verified;
    two vectors that share no cap are missed (see ``MISSED``).

    Vectors that are null, empty, zero or hold a null or a number that isn't finite link with
    nothing, nor do vectors of different lengths with one another. Rows with a null id count as
    links of others and have no component. Other columns are ignored.
    """
    sound = F.expr("""coalesce(size(embedding) > 0 and forall(embedding, x -> x is not null and abs(x) < double('Infinity'))
        and exists(embedding, x -> x <> 0), false)""")
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.when(sound, F.col("embedding")).alias("vector"))
    distinct = stored(rows.where("vector is not null").groupBy("vector")
                      .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")).where("node is not null"), "vectors")
    lengths = distinct.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n")).where("n > 1").collect()
    plans = {r.size: caps_for(r.size, r.n, cosine) for r in lengths}
    words, codes = {size: w for size, (w, _) in plans.items()}, max((c for _, c in plans.values()), default=1)
    placed = stored(distinct.select("node", "vector").mapInArrow(_find_caps(words, codes), "node long, caps array<long>"), "caps")
    members = placed.select("node", F.explode("caps").alias("cap"))
    sizes = stored(members.groupBy("cap").agg(F.count("*").alias("n")).where("n > 1"), "cap-sizes")
    tasks = max(1, members.count() // 20_000)
    out, whole = "node long, links long, other long", distinct.join(placed, "node")
    few = members.join(sizes.where(F.col("n") <= SMALL).drop("n"), "cap").join(whole, "node") \
        .groupBy(F.expr(f"pmod(xxhash64(cap), {tasks})").alias("task")).applyInArrow(_verify_small(cosine), out)
    cells = meetings(members.withColumn("asking", F.lit(True)), sizes.where(F.col("n") > SMALL).withColumn("asking", F.col("n")), "cap", BLOCK)
    many = cells.join(whole, "node").groupBy("cap", "i", "j").applyInArrow(_verify(cosine), out)
    found = stored(few.unionByName(many), "vector-links")
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("other").alias("b")))
    known = distinct.join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left") \
        .join(groups, "node", "left") \
        .select("vector", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                F.coalesce("component", "node").alias("component_id"))
    return rows.join(known, "vector", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")) \
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
