"""Groups cut into blocks, so that all members can be compared in tasks of bounded size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def meetings(members: DataFrame, sizes: DataFrame, key: str, block: int) -> DataFrame:
    """Rows by which every asking member of a group meets each member once.

    ``members`` has ``key``, ``node`` and a boolean ``asking``; ``sizes`` has ``key``, the
    group's size ``n`` and how many of it are ``asking``, for the groups that are wanted. The
    asking members are dealt into ceil(asking / block) blocks and all members into
    ceil(n / block). Each pair (i, j) of these is a cell: block i asks (``asks`` is true) and
    block j answers. So a cell holds about two blocks at most, and a member is repeated only
    as often as there are blocks on the other side.
    """
    number = lambda n: F.ceil(F.col(n) / block).cast("int")
    blocks = sizes.select(key, number("asking").alias("rows"), number("n").alias("columns"))
    dealt = members.join(blocks, key)
    own = lambda side: F.expr(f"pmod(hash(node), {side})")
    every = lambda side: F.explode(F.sequence(F.lit(0), F.col(side) - 1))
    rest = [c for c in members.columns if c != "asking"]
    return dealt.where("asking").select(*rest, F.lit(True).alias("asks"), own("rows").alias("i"), every("columns").alias("j")) \
        .unionByName(dealt.where("rows > 0").select(*rest, F.lit(False).alias("asks"), every("rows").alias("i"), own("columns").alias("j")))


def shared_counts(rows: np.ndarray, columns: np.ndarray, asks: np.ndarray, width: int = 4096) -> np.ndarray:
    """How many columns each asking row shares with each answering row.

    ``rows`` and ``columns`` are the places of the ones in a 0/1 matrix, as equally long
    arrays. The matrix is multiplied ``width`` columns at a time.
    """
    _, column, uses = np.unique(columns, return_inverse=True, return_counts=True)
    often = uses[column] > 1
    rows, column = rows[often], (np.cumsum(uses > 1) - 1)[column[often]]
    order = np.argsort(column, kind="stable")
    rows, column = rows[order], column[order]
    shared = np.zeros((int(asks.sum()), int((~asks).sum())), np.float32)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        part = slice(*np.searchsorted(column, [low, low + width]))
        held = np.zeros((len(asks), width), np.float32)
        held[rows[part], column[part] - low] = 1
        shared += held[asks] @ held[~asks].T
    return shared
