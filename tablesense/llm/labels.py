"""Held-out folds and bounded samples of labelled texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(id_col: str, folds: int) -> Column:
    """The fold of a document: CRC-32 of its id as text, modulo ``folds``. Fold 0 is held out."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds, F.lit(0))


def training_sample(docs: DataFrame, labels: DataFrame, target: str, most: int, folds: int = 5) -> DataFrame:
    """About ``most`` labelled texts at most, from all folds but the held-out one: ``text, label``.

    Rows are picked by a hash of their id, so every source and length has its share. Ids with
    several labels count with the greatest. The picked ids are few and are broadcast; the
    texts stay where they are.
    """
    usable = labels.where(F.col(target).isNotNull() & F.col("doc_id").isNotNull() & (fold("doc_id", folds) != 0)) \
        .groupBy("doc_id").agg(F.max(target).cast("int").alias("label"))
    total = usable.count()
    share = int(min(1.0, most / max(total, 1)) * (1 << 30))
    picked = usable.where(F.expr(f"pmod(xxhash64(doc_id, 'sample'), {1 << 30}) < {share}"))
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "label")
