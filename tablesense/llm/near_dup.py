"""Near-duplicate texts by BagMinHash signatures, bands and exact overlap."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesense.llm.bag_minhash import bags, bands, numbered, signatures
from tablesense.llm.blocks import meetings, shared_counts
from tablesense.llm.components import connected_components
from tablesense.llm.words import slices
from tablesense.session import stored

#: Rounds in which each bucket compares its members with one of them only.
STAR_ROUNDS = 2
#: Members of a bucket that one task compares with as many others.
BLOCK = 512


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    cuts = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(cuts), pa.array(values))


def _sketch(n_bands: int, rows: int, size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                texts = part.last - part.first
                keys, counts = bags(part, size)
                found = bands(signatures(keys, counts, texts, n_bands * rows), rows)
                sizes = np.where(np.diff(part.at) > 0, n_bands, 0)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.first, texts), _lists(found[sizes > 0].ravel(), sizes)], ["node", "bands"])
    return run


def _bag(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                texts = part.last - part.first
                values, sizes = numbered(*bags(part, size), texts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.first, texts), _lists(values, sizes)], ["node", "bag"])
    return run


def _similar(pairs: DataFrame, runs: DataFrame, threshold: float) -> DataFrame:
    """The pairs (a, b) whose multisets of word runs overlap by ``threshold`` or more."""
    shared = F.size(F.array_intersect("x", "y"))
    return (pairs.join(runs.select(F.col("node").alias("b"), F.col("bag").alias("y")), "b")
            .join(runs.select(F.col("node").alias("a"), F.col("bag").alias("x")), "a")
            .where(shared >= threshold * (F.size("x") + F.size("y") - shared)).select("a", "b"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.8,
                    size: int = 5, n_bands: int = 26, rows: int = 5) -> DataFrame:
    """Groups texts that are equal or whose multisets of five-word runs are alike.

    Two texts are linked if the weighted Jaccard similarity of their runs is ``threshold`` or
    more; groups are the connected components of the links. Returns one row for each input
    row: the id, ``class_id`` (smallest id with exactly this text), ``group_id`` (smallest id
    of the group) and ``kept`` (true for the row that stands for its group).

    Exact copies are first reduced to one text. Texts that share a band of their signature
    meet in a bucket (a pair at 0.8 is missed with a chance of about 3 in 100,000, more
    similar ones far less often). A bucket isn't expanded into pairs: its members are first
    compared with one of them. Those unlike it are then compared with all members, in blocks
    of bounded size, and a block returns at most one link for each of its texts. Links are
    left out only where they would change no group.

    Null and empty texts, and texts without a word, are equal to nothing and form groups of
    their own. Rows that repeat an id count as one document, represented by all their texts;
    one of them is kept. Rows with a null id are kept and have no class. Further columns of
    ``docs`` are ignored.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("node"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    has_words = F.col("text").rlike(r"[^\x20\x09-\x0D]")
    prints = stored(docs.select("node", F.when(has_words, F.md5("text")).alias("print")), "prints")
    copies = prints.where("print is not null and node is not null").groupBy("print") \
        .agg(F.min("node").alias("class_id"), F.count("*").alias("n")).where("n > 1").drop("n")
    classes = stored(prints.join(copies, "print", "left")
                     .select("node", F.coalesce("class_id", "node").alias("class_id")), "classes")
    single = classes.where("node = class_id").select("node").distinct()
    sketches = docs.where("node is not null").mapInArrow(_sketch(n_bands, rows, size), "node long, bands array<long>")
    placed = stored(sketches.join(single, "node").select("node", F.explode("bands").alias("band")), "bands")
    shared = placed.groupBy("band").agg(F.min("node").alias("lead"), F.max("node").alias("last")) \
        .where("lead < last").drop("last")
    buckets = stored(placed.distinct().join(shared, "band"), "buckets")
    runs = stored(docs.join(buckets.select("node").distinct(), "node")
                  .mapInArrow(_bag(size), "node long, bag array<long>"), "runs")
    links = classes.where("node <> class_id").select(F.col("node").alias("a"), F.col("class_id").alias("b"))
    groups = connected_components(links.unionByName(_links(buckets, runs, threshold)))
    return (classes.join(groups, "node", "left")
            .select(F.col("node").alias(id_col), "class_id", F.coalesce("component", "node").alias("group_id"))
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("group_id"), F.lit(True))))


def with_text_groups(docs: DataFrame) -> DataFrame:
    """The documents with ``text_key``, a hash of the text, and ``text_group``.

    The group is equal for all rows with equal or similar texts, whatever their ids.
    """
    rows = docs.withColumn("text_key", F.xxhash64("text"))
    groups = near_duplicates(rows.select("text_key", "text").dropDuplicates(["text_key"]), "text_key")
    return rows.join(groups.select("text_key", F.col("group_id").alias("text_group")), "text_key")


def _links(buckets: DataFrame, runs: DataFrame, threshold: float) -> DataFrame:
    """Links (a, b) that connect all texts of a bucket which belong together.

    ``buckets`` has ``band, node, lead``. Members like the lead are inside; each further round
    takes another member from the inside as the lead and compares those still outside with it.
    """
    state = buckets.withColumn("inside", F.col("node") == F.col("lead"))
    found = []
    for turn in range(STAR_ROUNDS):
        if turn:
            leads = state.groupBy("band").agg(
                F.min(F.when(F.col("inside"), F.struct(F.xxhash64("node", F.lit(turn)), F.col("node")))).alias("lead"),
                F.bool_and("inside").alias("done")).where("not done").select("band", "lead.node")
            state = state.drop("lead").join(leads.withColumnRenamed("node", "lead"), "band")
        pairs = state.where("not inside and node <> lead").select(F.col("node").alias("a"), F.col("lead").alias("b"))
        found.append(stored(_similar(pairs.distinct(), runs, threshold), "similar"))
        like = found[-1].select(F.col("a").alias("node"), F.col("b").alias("lead"), F.lit(True).alias("like"))
        state = stored(state.join(like, ["node", "lead"], "left")
                       .select("band", "node", "lead", (F.col("inside") | F.col("like").isNotNull()).alias("inside")), "state")
    sizes = state.groupBy("band").agg(F.count("*").alias("n"), F.count_if(~F.col("inside")).alias("asking")) \
        .where("asking > 0 and n > 2")
    cells = meetings(state.select("band", "node", "inside", (~F.col("inside")).alias("asking")), sizes, "band", BLOCK)
    found.append(cells.join(runs, "node").groupBy("band", "i", "j")
                 .applyInArrow(_compare(threshold), "a long, b long").distinct())
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def _compare(threshold: float):
    """Compares the asking texts of a cell with its others; returns a link to each one's group."""
    def run(cell: pa.Table) -> pa.Table:
        asks = np.asarray(cell["asks"])
        node = np.asarray(cell["node"])
        bag = cell["bag"].combine_chunks()
        sizes = np.asarray(bag.value_lengths()).astype(np.int64)
        shared = shared_counts(np.repeat(np.arange(len(node)), sizes), np.asarray(bag.flatten()), asks)
        alike = shared >= threshold * (sizes[asks][:, None] + sizes[~asks][None, :] - shared)
        inside = np.asarray(cell["inside"])[~asks]
        here, there = node[asks], node[~asks]
        mine, theirs = here.copy(), there.copy()
        top = np.iinfo(np.int64).max
        while True:                                          # the smallest label spreads along the links
            before = mine.sum(), theirs.sum()
            if inside.any():
                theirs[inside] = theirs[inside].min()
            mine = np.minimum(mine, np.where(alike, theirs[None, :], top).min(axis=1, initial=top))
            theirs = np.minimum(theirs, np.where(alike, mine[:, None], top).min(axis=0, initial=top))
            if before == (mine.sum(), theirs.sum()):
                break
        a, b = np.concatenate([here, there]), np.concatenate([mine, theirs])
        return pa.table({"a": a[a != b], "b": b[a != b]})
    return run
