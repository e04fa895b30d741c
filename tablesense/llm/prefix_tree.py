"""The tree of all beginnings that conversations share, and the totals below each of them.

A node is a beginning of some conversations: their first ``depth`` turns. Totals of subtrees
come from a contraction of the tree. In each round, leaves are raked into their parents and
nodes with one child are taken out of their chains, so deep chains and bushy parts both vanish
in a number of rounds that grows with the logarithm of the depth. Then the rounds are undone
in reverse, and every node that was taken out gets the total of its subtree.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesense.llm.places import placed
from tablesense.session import stored

#: Turns of a conversation that one task follows in order.
SEGMENT = 4096
#: Conversations whose ids one row holds.
IDS = 65_536
NODE, PARENT = ["conv_id", "depth"], ["parent_conv_id", "parent_depth"]
TOTALS = ["n_leaves", "saved"]


def _beginnings(turns: DataFrame) -> DataFrame:
    """Each turn with ``a, b``, a 128-bit name of all turns up to it, and ``c, d``, that of those before.

    A turn's name depends on its place, role and text; the name of several turns is the
    exclusive or of theirs, which tasks can combine.
    """
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    named = placed(turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.xxhash64(text("role"), text("text"), F.lit(1)).alias("x"),
        F.xxhash64(F.lit(2), text("text"), text("role")).alias("y"), F.length(text("text")).cast("long").alias("chars"),
        text("role").alias("role")), "conv_id", ["turn", "role", "x", "y"])
    turn = named.select("conv_id", "chars", "size", (F.col("place") + 1).alias("depth"), F.floor(F.col("place") / SEGMENT).alias("segment"),
                        F.xxhash64("place", "x", "y").alias("x"), F.xxhash64("y", "x", "place").alias("y"))
    order = Window.partitionBy("conv_id", "segment").orderBy("depth")
    running = turn.select("*", F.bit_xor("x").over(order).alias("a"), F.bit_xor("y").over(order).alias("b"))
    before = Window.partitionBy("conv_id").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    carried = turn.where(F.col("size") > SEGMENT).groupBy("conv_id", "segment").agg(F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y")) \
        .select("conv_id", "segment", F.bit_xor("x").over(before).alias("p"), F.bit_xor("y").over(before).alias("q"))
    joined = lambda one, other: F.col(one).bitwiseXOR(F.coalesce(other, F.lit(0)))
    return running.join(carried, ["conv_id", "segment"], "left").withColumn("a", joined("a", "p")).withColumn("b", joined("b", "q")) \
        .select("conv_id", "depth", "size", "chars", "a", "b", joined("a", "x").alias("c"), joined("b", "y").alias("d"))


def _digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids of each node (``a, b``), ascending and joined by commas.

    Tasks first join the ids of their range, so a node at which a great many conversations end
    is a few long rows, which are then hashed one after another.
    """
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, ids = None, []
        row = lambda: pa.RecordBatch.from_pydict({"a": [node[0]], "b": [node[1]], "first": [ids[0]], "ids": [",".join(map(str, ids))]})
        for batch in batches:
            held: list[pa.RecordBatch] = []
            for a, b, conv_id in zip(*(column.to_pylist() for column in batch.columns)):
                if node != (a, b) or len(ids) == IDS:
                    if ids:
                        held.append(row())
                    node, ids = (a, b), []
                ids.append(conv_id)
            yield from pa.Table.from_batches(held).combine_chunks().to_batches() if held else []
        if ids:
            yield row()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, sha256()
        for batch in batches:
            out = []
            for a, b, ids in zip(*(batch.column(name) for name in ("a", "b", "ids"))):
                if node == (a.as_py(), b.as_py()):
                    state.update(b",")
                else:
                    if node:
                        out.append((*node, state.hexdigest()))
                    node, state = (a.as_py(), b.as_py()), sha256()
                state.update(ids.as_py().encode())
            yield _digest_rows(out)
        yield _digest_rows([(*node, state.hexdigest())] if node else [])

    key = ["a", "b"]
    pieces = ends.select(*key, "conv_id").repartitionByRange(*key, "conv_id").sortWithinPartitions(*key, "conv_id") \
        .mapInArrow(join, "a long, b long, first long, ids string")
    return pieces.repartition(*key).sortWithinPartitions(*key, "first").mapInArrow(digest, "a long, b long, ends_sha256 string")


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    a, b, digests = zip(*rows) if rows else ([], [], [])
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(digests, pa.string())],
                                      ["a", "b", "ends_sha256"])


def subtree_totals(nodes: DataFrame) -> DataFrame:
    """Sums ``n_leaves`` and ``saved`` over the subtree of every node: ``conv_id, depth`` and both totals.

    ``nodes`` has these columns, the parent's as ``parent_conv_id, parent_depth`` (null for the
    root) and ``n_children``. In each round a node's children without children of their own are
    added to it. A node left with one child is taken out if a bit of its depth is set and that
    of the child's isn't, so no two neighbours go at once; its child then stands for both, and
    what it adds to the parent beyond its own total is ``extra``. In a chain every second node goes.
    """
    alive = stored(nodes.select(*NODE, *PARENT, "n_children", *TOTALS, *(F.lit(0).cast("long").alias(f"extra_{t}") for t in TOTALS)), "alive")
    bits = int(nodes.agg(F.max("depth")).first()[0] or 0).bit_length() or 1
    ready, undone = F.col("n_children") == 0, []
    while not alive.where(~ready).isEmpty():
        turn = len(undone)
        marked = lambda depth: F.shiftright(depth, turn % bits).bitwiseAND(1) == 1 - turn // bits % 2
        below = alive.where("parent_depth is not null").groupBy(*PARENT).agg(
            F.count_if(ready).alias("raked"), *(F.sum(F.when(ready, F.col(t) + F.col(f"extra_{t}")).otherwise(0)).alias(f"raked_{t}") for t in TOTALS),
            F.max(F.when(~ready, F.struct("depth", "conv_id", *(f"extra_{t}" for t in TOTALS)))).alias("child")) \
            .withColumnsRenamed(dict(zip(PARENT, NODE)))
        inner = alive.where(~ready).join(below, NODE)
        left = F.col("n_children") - F.col("raked")
        goes = (left == 1) & F.col("parent_depth").isNotNull() & marked(F.col("depth")) & ~marked(F.col("child.depth"))
        state = stored(inner.select(*NODE, *PARENT, left.alias("n_children"), *((F.col(t) + F.col(f"raked_{t}")).alias(t) for t in TOTALS),
                                    *(f"extra_{t}" for t in TOTALS), "child", F.coalesce(goes, F.lit(False)).alias("goes")), "raked")
        gone = state.where("goes")
        undone.append((alive.where(ready).select(*NODE, *TOTALS), gone))
        up = gone.select(F.col("child.conv_id").alias("conv_id"), F.col("child.depth").alias("depth"), F.lit(True).alias("moved"),
                         *(F.col(p).alias(f"new_{p}") for p in PARENT), *((F.col(t) + F.col(f"extra_{t}")).alias(f"more_{t}") for t in TOTALS))
        alive = stored(state.where("not goes").join(up, NODE, "left").select(
            *NODE, *(F.when(F.col("moved"), F.col(f"new_{p}")).otherwise(F.col(p)).alias(p) for p in PARENT), "n_children", *TOTALS,
            *((F.col(f"extra_{t}") + F.coalesce(f"more_{t}", F.lit(0))).alias(f"extra_{t}") for t in TOTALS)), "alive")
    known = [alive.select(*NODE, *TOTALS)]
    for raked, gone in reversed(undone):
        total = reduce(DataFrame.unionByName, known).select(
            F.col("conv_id").alias("child_id"), F.col("depth").alias("child_depth"), *(F.col(t).alias(f"child_{t}") for t in TOTALS))
        found = gone.join(total, (F.col("child.conv_id") == F.col("child_id")) & (F.col("child.depth") == F.col("child_depth")))
        known += [raked, stored(found.select(*NODE, *((F.col(t) + F.col(f"child_{t}") + F.col(f"child.extra_{t}")).alias(t) for t in TOTALS)),
                                "expanded")]
    return reduce(DataFrame.unionByName, known)


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each different beginning of the conversations, from the empty one on.

    ``turns`` has ``conv_id, turn, role, text``. ``conversations`` lists all ids as ``conv_id``,
    which adds those without a turn; by default the ids in ``turns``. Turns are ordered by ``turn``,
    null first, and those with the same ``turn`` by role and a hash of the text. Null roles and
    texts are empty.

    Returns ``conv_id`` (the smallest id that begins so), ``depth`` (turns), ``parent_conv_id``,
    ``n_convs`` (conversations that begin so), ``n_children``, ``n_leaves`` (beginnings in the
    subtree that nothing continues), ``saved_tokens`` (characters that needn't be read again if
    each beginning is read once, over the subtree) and ``ends_sha256`` (digest of the ids that
    end here). Rows with a null id are left out. Without conversations there are no rows.
    """
    steps = stored(_beginnings(turns), "beginnings")
    ids = (turns if conversations is None else conversations).select(F.col("conv_id").cast("long")).where("conv_id is not null").distinct()
    root = ids.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0") \
        .select(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"), "conv_id", F.lit(0).cast("long").alias("depth"), "n_convs",
                F.lit(0).cast("long").alias("chars"), F.lit(None).cast("long").alias("c"), F.lit(None).cast("long").alias("d"))
    named = stored(steps.groupBy("a", "b").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.count("*").alias("n_convs"), F.max("chars").alias("chars"),
        F.max("c").alias("c"), F.max("d").alias("d")).unionByName(root), "beginnings")
    children = named.where("c is not null").groupBy(F.col("c").alias("a"), F.col("d").alias("b")).agg(F.count("*").alias("n_children"))
    parent = named.select(F.col("a").alias("c"), F.col("b").alias("d"), F.col("conv_id").alias("parent_conv_id"), F.col("depth").alias("parent_depth"))
    nodes = stored(named.join(children, ["a", "b"], "left").join(parent, ["c", "d"], "left")
                   .withColumn("n_children", F.coalesce("n_children", F.lit(0)))
                   .withColumn("n_leaves", (F.col("n_children") == 0).cast("long"))
                   .withColumn("saved", (F.col("n_convs") - 1) * F.col("chars")), "nodes")
    empty = ids.join(steps.select("conv_id").distinct(), "conv_id", "left_anti")
    ends = steps.where("depth = size").select("a", "b", "conv_id") \
        .unionByName(empty.select(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"), "conv_id"))
    return nodes.drop(*TOTALS).join(subtree_totals(nodes), NODE).join(_digests(ends), ["a", "b"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(sha256().hexdigest())).alias("ends_sha256"))
