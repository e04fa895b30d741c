"""Text quality by a factorisation machine over hashed words and structure statistics."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesense.llm.labels import fold, training_sample
from tablesense.llm.words import slices

WORD_SLOTS = 1 << 14
STEPS = 16
_KINDS = np.zeros((256, 5), np.int64)
_KINDS[[ord(c) for c in "#*$%&|<>{}[]\\^~_=+@"], 0] = 1      # signs that prose seldom holds
_KINDS[[ord(c) for c in "!?.,;:"], 1] = 1
_KINDS[65:91, 2] = 1
_KINDS[48:58, 3] = 1
_KINDS[10, 4] = 1
STATISTICS = 10


def statistics(part) -> np.ndarray:
    """Ten structure statistics of each text in a slice, each as a step from 0 to 15.

    Length, mean word length, shares of signs, punctuation, capitals, digits and line ends per
    word, distinct words, words equal to the one before, and the commonest word's share.
    """
    texts = len(part.at) - 1
    n = np.diff(part.at)
    size = np.maximum(n, 1)
    sums = np.zeros((texts, 5))
    for k in range(5):
        total = np.concatenate([[0], np.cumsum(_KINDS[:, k][part.data])])
        sums[:, k] = np.diff(total[part.cuts])
    doc = part.doc
    same = np.zeros(len(doc), bool)
    same[1:] = (part.hashes[1:] == part.hashes[:-1]) & (doc[1:] == doc[:-1])
    keys = np.sort((doc.astype(np.uint64) << np.uint64(44)) | (part.hashes >> np.uint64(20)))
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    owner = (keys[first] >> np.uint64(44)).astype(np.int64)
    distinct = np.bincount(owner, minlength=texts)
    top = np.zeros(texts, np.int64)
    np.maximum.at(top, owner, np.diff(first, append=len(keys)))
    shares = [*(sums / size[:, None]).T, distinct / size, np.bincount(doc, same, texts) / size, top / size]
    steps = [np.log2(n + 1), np.diff(part.cuts) / size, *(np.minimum(s, 4) ** 0.5 * (STEPS / 2) for s in shares)]
    return np.clip(np.stack(steps, axis=1), 0, STEPS - 1).astype(np.int64)


def inputs(part) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers, their values and the texts they belong to, ordered by text.

    Each statistic's step is a feature of value 1; the words' hashed slots share a length of 1.
    """
    texts = len(part.at) - 1
    doc = part.doc
    keys = np.unique(doc * WORD_SLOTS + (part.hashes % np.uint64(WORD_SLOTS)).astype(np.int64))
    owner = keys // WORD_SLOTS
    held = np.maximum(np.bincount(owner, minlength=texts), 1)
    steps = WORD_SLOTS + np.arange(STATISTICS) * STEPS + statistics(part)
    feature = np.concatenate([steps.ravel(), keys % WORD_SLOTS])
    value = np.concatenate([np.ones(steps.size), (1 / np.sqrt(held))[owner]])
    owner = np.concatenate([np.repeat(np.arange(texts), STATISTICS), owner])
    order = np.argsort(owner, kind="stable")
    return feature[order], value[order].astype(np.float32), owner[order]


@dataclass
class FactorisationMachine:
    """A bias, a weight and a short vector for each feature.

    The vectors' pairwise products are summed in time linear in the number of features, as
    half of (square of the sum minus sum of the squares).
    """

    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def score(self, feature: np.ndarray, value: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The score before the logistic function, and each row's summed vectors."""
        scaled = self.vectors[feature] * value[:, None]
        total = np.add.reduceat(scaled, at)
        squares = np.add.reduceat((scaled * scaled).sum(axis=1), at)
        linear = np.add.reduceat(self.weights[feature] * value, at)
        return self.bias + linear + 0.5 * ((total * total).sum(axis=1) - squares), total

    @classmethod
    def fit(cls, feature: np.ndarray, value: np.ndarray, row: np.ndarray, label: np.ndarray, rank: int = 6,
            epochs: int = 12, batch: int = 256, rate: float = 0.05, decay: float = 1e-4) -> FactorisationMachine:
        """Logistic loss by AdaGrad over shuffled batches, from a fixed seed."""
        rng = np.random.default_rng(7)
        size = WORD_SLOTS + STATISTICS * STEPS
        share = np.clip(label.mean() if len(label) else 0.5, 0.01, 0.99)
        model = cls(float(np.log(share / (1 - share))), np.zeros(size, np.float32),
                    rng.normal(0, 0.02, (size, rank)).astype(np.float32))
        if not len(label) or label.min() == label.max():
            return model
        seen_w, seen_v = np.full(size, 1e-3, np.float32), np.full((size, rank), 1e-3, np.float32)
        cuts = np.searchsorted(row, np.arange(len(label) + 1))
        for _ in range(epochs):
            order = rng.permutation(len(label))
            for low in range(0, len(order), batch):
                rows = order[low:low + batch]
                take = np.concatenate([np.arange(cuts[r], cuts[r + 1]) for r in rows])
                sizes = cuts[rows + 1] - cuts[rows]
                at = np.concatenate([[0], np.cumsum(sizes)[:-1]])
                f, x = feature[take], value[take]
                raw, total = model.score(f, x, at)
                error = ((1 / (1 + np.exp(-np.clip(raw, -30, 30))) - label[rows]) / len(rows)).astype(np.float32)
                each = np.repeat(error, sizes) * x
                used, place = np.unique(f, return_inverse=True)
                slope = np.bincount(place, each, len(used)).astype(np.float32) + decay * model.weights[used]
                inner = np.repeat(total, sizes, axis=0) - model.vectors[f] * x[:, None]
                slopes = np.stack([np.bincount(place, each * inner[:, k], len(used)) for k in range(rank)], axis=1)
                slopes = slopes.astype(np.float32) + decay * model.vectors[used]
                seen_w[used] += slope ** 2
                seen_v[used] += slopes ** 2
                model.weights[used] -= rate * slope / np.sqrt(seen_w[used])
                model.vectors[used] -= rate * slopes / np.sqrt(seen_v[used])
                model.bias -= rate * float(error.sum())
        return model


def learn_quality(docs: DataFrame, labels: DataFrame, most: int = 8_000) -> FactorisationMachine:
    """Fits the machine to about ``most`` labelled rows of the training folds."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(0)):
                feature, value, owner = inputs(part)
                cuts = pa.array(np.searchsorted(owner, np.arange(part.last - part.first + 1)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(cuts, pa.array(feature.astype(np.int32))),
                     pa.ListArray.from_arrays(cuts, pa.array(value)), batch.column(1).slice(part.first, part.last - part.first)],
                    ["feature", "value", "label"])

    rows = training_sample(docs, labels, "quality", most).mapInArrow(run, "feature array<int>, value array<float>, label int") \
        .toArrow().combine_chunks()
    if not rows.num_rows:
        return FactorisationMachine.fit(np.zeros(0, np.int64), np.zeros(0, np.float32), np.zeros(0, np.int64), np.zeros(0))
    feature, value = (rows[c].combine_chunks() for c in ("feature", "value"))
    sizes = np.asarray(feature.value_lengths())
    return FactorisationMachine.fit(np.asarray(feature.flatten()).astype(np.int64), np.asarray(value.flatten()),
                                    np.repeat(np.arange(len(sizes)), sizes), np.asarray(rows["label"]).astype(np.float32))


def quality_score(model: FactorisationMachine, text: Column) -> Column:
    """The quality of a text from 0 to 1, as a column; nulls count as empty texts."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        out = []
        for part in slices(texts):
            feature, value, owner = inputs(part)
            raw, _ = model.score(feature, value, np.searchsorted(owner, np.arange(part.last - part.first)))
            out.append(1 / (1 + np.exp(-np.clip(raw.astype(np.float64), -30, 30))))
        return pa.array(np.concatenate(out) if out else np.zeros(0))

    return score(text)


def quality(docs: DataFrame, model: FactorisationMachine, threshold: float = 0.3) -> DataFrame:
    """Scores every whole text: ``doc_id, held_out, score, predicted``.

    One row for each input row, repeated and null ids included. Null and empty texts are scored
    by their statistics, which are all zero. Other columns are ignored.
    """
    scored = docs.select(F.col("doc_id").cast("long").alias("doc_id"), quality_score(model, F.col("text")).alias("score"))
    return scored.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))
