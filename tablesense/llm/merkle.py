"""A manifest of a table as a hash tree, and the proof that a row belongs to it.

The tree is cut into aligned subtrees of ``HEIGHT`` levels. A block holds one of them in a van
Emde Boas layout: cut at half its height, the upper part is stored first and then every lower
part, each in the same way. The roots of the blocks are the leaves of further blocks, until
one block holds the root.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesense.llm.places import placed
from tablesense.session import stored

#: Children of a node, and the levels of nodes above a block's leaves.
FAN, HEIGHT = 8, 3
BLOCK = "tree string, place long, leaves long, nodes binary, ids array<long>, shown array<string>"
PATH = "array<struct<before:string,after:string>>"
_PATH = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))


@cache
def addresses(height: int) -> list[np.ndarray]:
    """Where the nodes of each level lie in a block, from the root's level to the leaves'."""
    if not height:
        return [np.zeros(1, np.int64)]
    upper = addresses((height - 1) // 2)
    lower = addresses(height - len(upper))
    first = sum(map(len, upper)) + np.arange(FAN ** len(upper)) * sum(map(len, lower))
    return upper + [(first[:, None] + level).ravel() for level in lower]


def height_of(leaves: int) -> int:
    """Levels above the leaves until one node remains."""
    height = 0
    while FAN ** height < leaves:
        height += 1
    return height


def _hash(digests: list[str]) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def lay_out(leaves: list[str], height: int) -> bytes:
    """A block over the leaves' digests; places without a node are zero."""
    places = addresses(height)
    nodes, level = np.zeros((sum(map(len, places)), 32), np.uint8), leaves
    for depth in range(height, -1, -1):
        nodes[places[depth][:len(level)]] = np.frombuffer(bytes.fromhex("".join(level)), np.uint8).reshape(-1, 32)
        level = [_hash(level[i:i + FAN]) for i in range(0, len(level), FAN)]
    return nodes.tobytes()


def siblings(nodes: bytes, size: int, height: int) -> list[list[tuple[str, str]]]:
    """For each leaf of a block, the digests before and after it and its ancestors, level by level."""
    above = [[]]
    for depth in range(1, height + 1):
        held = -(-size // FAN ** (height - depth))           # nodes on this level
        level = [nodes[32 * a:32 * a + 32].hex() for a in addresses(height)[depth][:held].tolist()]
        paths = []
        for i in range(held):
            first = i - i % FAN
            paths.append([("".join(level[first:i]), "".join(level[i + 1:first + FAN])), *above[i // FAN]])
        above = paths
    return above


def fold(leaf: str, path: list[tuple[str, str]]) -> str:
    """The root that follows from a leaf and what stands beside it and its ancestors."""
    for before, after in path:
        leaf = _hash([before, leaf, after])
    return leaf


def digest(*columns: Column) -> Column:
    """SHA-256 of the columns in a row, each as its length in bytes and its text, or ``-`` if null."""
    text = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text)), 256)


def _block(key: tuple, rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("place")
    leaves = rows["leaves"][0].as_py()
    nodes = lay_out(rows["leaf"].to_pylist(), min(HEIGHT, height_of(leaves)))
    return pa.table({"tree": pa.array([key[0].as_py()]), "place": pa.array([key[1].as_py()]), "leaves": pa.array([leaves]),
                     "nodes": pa.array([nodes], pa.binary()), "ids": pa.array([rows["id"].to_pylist()], pa.list_(pa.int64())),
                     "shown": pa.array([rows["shown"].to_pylist()], pa.list_(pa.string()))})


def blocks(leaves: DataFrame) -> list[DataFrame]:
    """The blocks over placed leaves (``tree, place, leaves, leaf, id, shown``), then those over their roots, and so on.

    A tree ends with the block that has no other beside it.
    """
    tiers = []
    while not tiers or not leaves.isEmpty():
        block = F.floor(F.col("place") / FAN ** HEIGHT).alias("block")
        tiers.append(stored(leaves.groupBy("tree", block).applyInArrow(_block, BLOCK), "blocks"))
        leaves = tiers[-1].where(F.col("leaves") > FAN ** HEIGHT).select(
            "tree", "place", F.ceil(F.col("leaves") / FAN ** HEIGHT).alias("leaves"), _root().alias("leaf"),
            *_no_row())
    return tiers


def _root() -> Column:
    return F.lower(F.hex(F.substring("nodes", 1, 32)))


def _no_row() -> list[Column]:
    """What a leaf that stands for other nodes has in place of a row's id and copy."""
    return [F.lit(None).cast("long").alias("id"), F.lit(None).cast("string").alias("shown")]


def _beside(known: DataFrame) -> DataFrame:
    """The leaves of blocks with a path, each with its own path."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _rows(batches):
            paths = _leaf_paths(block)
            yield pa.RecordBatch.from_pydict({
                "tree": [block["tree"]] * len(paths), "place": [block["place"] * FAN ** HEIGHT + i for i in range(len(paths))],
                "path": pa.array(paths, _PATH), "subroot": pa.array([block["subroot"]] * len(paths), pa.string()),
                "root": [block["root"]] * len(paths)})

    return known.mapInArrow(run, f"tree string, place long, path {PATH}, subroot string, root string")


def _known(tiers: list[DataFrame], roots: DataFrame) -> DataFrame:
    """The lowest blocks with ``path``, what stands beside their root and its ancestors.

    ``roots`` has ``tree, path, subroot, root`` for each tree, whose last three are handed down.
    """
    single = F.col("leaves") <= FAN ** HEIGHT
    known = tiers[-1].where(single).join(roots, "tree")
    for tier in reversed(tiers[:-1]):
        known = tier.where(single).join(roots, "tree").unionByName(tier.where(~single).join(_beside(known), ["tree", "place"]))
    return known


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def _leaf_paths(block: dict) -> list[list[tuple[str, str]]]:
    size = min(FAN ** HEIGHT, block["leaves"] - block["place"] * FAN ** HEIGHT)
    above = [(level["before"], level["after"]) for level in block["path"]]
    return [own + above for own in siblings(block["nodes"], size, min(HEIGHT, height_of(block["leaves"])))]


def audit(docs: DataFrame, leaf: Column, tree: Column, id_col: str = "doc_id", shown: Column | None = None) -> DataFrame:
    """Builds a hash tree over all rows and proves for each that it belongs there.

    ``leaf`` is a row's digest (see ``digest``). The rows of each value of ``tree`` have a tree
    of their own, in the order of their id. Eight neighbours at a time become one node, until
    one is left. The roots of these trees, ordered by ``tree`` with null first, are joined in
    the same way. ``shown`` is the digest of another copy of the row, to be checked against
    the manifest; by default it is ``leaf``.

    Returns for each row its id, ``leaf``, ``subroot`` (of its own tree), ``root``, ``path``
    (for every level, the digests before and after its own) and ``folded_root``, which follows
    from ``shown`` and the path: it equals ``root`` if nothing was changed. Rows that repeat an
    id are leaves of their own, in the order of their digests; rows with a null id come first.
    An empty table gives no rows.
    """
    named = F.coalesce(F.concat(F.lit("="), tree.cast("string")), F.lit(""))    # null is a tree of its own, the first
    rows = docs.select(named.alias("tree"), F.col(id_col).cast("long").alias("id"), leaf.alias("leaf"),
                       (leaf if shown is None else shown).alias("shown"))
    tiers = blocks(placed(stored(rows, "digests"), "tree", ["id", "leaf", "shown"], size="leaves"))
    ends = [tier.where(F.col("leaves") <= FAN ** HEIGHT).select(
        F.lit("").alias("tree"), F.col("tree").alias("name"), _root().alias("leaf"), *_no_row()) for tier in tiers]
    subroots = stored(placed(reduce(DataFrame.unionByName, ends), "tree", ["name"], size="leaves"), "subroots")
    crown = blocks(subroots)
    top = crown[-1].select("tree", F.array().cast(PATH).alias("path"), F.lit(None).cast("string").alias("subroot"), _root().alias("root"))

    roots = _beside(_known(crown, top)).drop("tree", "subroot").join(subroots, "place") \
        .select(F.col("name").alias("tree"), "path", F.col("leaf").alias("subroot"), "root")

    def prove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _rows(batches):
            paths = _leaf_paths(block)
            places = addresses(min(HEIGHT, height_of(block["leaves"])))[-1]
            yield pa.RecordBatch.from_pydict({
                id_col: pa.array(block["ids"], pa.int64()), "leaf": [block["nodes"][32 * a:32 * a + 32].hex() for a in places[:len(paths)].tolist()],
                "subroot": [block["subroot"]] * len(paths), "root": [block["root"]] * len(paths), "path": pa.array(paths, _PATH),
                "folded_root": [fold(*pair) for pair in zip(block["shown"], paths)]})

    return _known(tiers, stored(roots, "roots")).mapInArrow(
        prove, f"`{id_col}` long, leaf string, subroot string, root string, path {PATH}, folded_root string")

