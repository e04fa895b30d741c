"""Toxicity by a weighted lexicon, found with Aho-Corasick in folded text."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesense.llm.labels import fold, training_sample
from tablesense.llm.words import runs, text_bytes

#: Letters of other scripts, digits and signs that are written for a Latin letter. As ``l``,
#: ``i`` and ``1`` stand for one another, all three count as ``i``.
LOOKALIKES = {
    "a": "а@4αɑ", "b": "Ьвβ8", "c": "сϲ", "d": "ԁ", "e": "е3εє", "g": "ɡ9", "h": "һн", "i": "іlι1!|ӏ", "j": "ј",
    "k": "кκ", "m": "м", "n": "пη", "o": "о0ο", "p": "рρ", "s": "ѕ5$", "t": "т7τ", "u": "υ", "v": "ν", "w": "ѡ",
    "x": "хχ", "y": "уγ",
}
#: Phrases in which a word of the lexicon means no harm.
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "trash collection", "clown fish", "circus clown", "pond scum")
#: Lengths of the word beginnings that may become stems of the lexicon.
STEM_LENGTHS = (5, 6, 7, 8)


def _folding() -> np.ndarray:
    """The folded code point of each code point of the basic plane; others stay."""
    table = np.arange(1 << 16, dtype=np.uint32)
    for c in [*range(0x250), *range(0x370, 0x530), *range(0x1E00, 0x2000), *range(0xFF00, 0xFF5F)]:
        plain = unicodedata.normalize("NFKD", chr(c))[:1].lower()
        if len(plain) == 1:
            table[c] = ord(plain)
    for letter, others in LOOKALIKES.items():
        for other in others:
            for c in {other, other.upper()[:1]}:
                table[ord(c)] = ord(letter)
    table[[9, 10, 11, 12, 13]] = 32
    return np.where(table < (1 << 16), table[np.minimum(table, 0xFFFF)], table)


_FOLDED = _folding()
_LETTER = np.array([chr(c).isalpha() for c in range(1 << 16)])


def fold_text(text: str) -> str:
    """Lower case without accents, with look-alike letters, digits and signs as Latin letters."""
    return _fold(np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)).tobytes().decode("utf-32-le", "replace")


def _fold(codes: np.ndarray) -> np.ndarray:
    basic = np.minimum(codes, 0xFFFF)
    return np.where(codes < 0xFFFF, _FOLDED[basic], codes).astype(np.uint32)


@dataclass
class Lexicon:
    """Folded words with their weights, phrases that void them, and the score's scale.

    A word that ends in ``*`` is a stem: any letters may follow.
    """

    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    scale: tuple[float, float] = (-3.0, 3.0)
    automaton: object = field(default=None, repr=False)

    def __getstate__(self):
        return self.__dict__ | {"automaton": None}

    def finder(self):
        if self.automaton is None:
            self.automaton = ahocorasick.Automaton()
            for word, weight in self.weights.items():
                stem = word.rstrip("*")
                self.automaton.add_word(stem, (len(stem), weight, stem != word))
            for phrase in self.exceptions:
                self.automaton.add_word(fold_text(phrase), (len(phrase), np.nan, False))
            self.automaton.make_automaton()
        return self.automaton


def harm(column: pa.Array, lexicon: Lexicon) -> tuple[np.ndarray, np.ndarray]:
    """For each text, the summed weight of its lexicon words and its length in characters.

    A match counts if no letter stands before or after it and at least a third of what is
    written there are letters, so ``455`` isn't read as a word.
    """
    data, offsets = text_bytes(column)
    total, length = np.zeros(len(offsets) - 1), np.zeros(len(offsets) - 1, np.int64)
    if not lexicon.weights:
        return total, length
    find = lexicon.finder()
    for first, last in runs(offsets):
        part = data[offsets[first]:offsets[last]]
        codes = np.frombuffer(part.tobytes().decode("utf-8", "replace").encode("utf-32-le", "replace"), np.uint32)
        ends = np.concatenate([[0], np.cumsum((part & 0xC0) != 0x80)])[offsets[first:last + 1] - offsets[first]]
        length[first:last] = np.diff(ends)
        hits = [(end + 1 - size, end + 1, weight, stem)
                for end, (size, weight, stem) in find.iter(_fold(codes).tobytes().decode("utf-32-le", "replace"))]
        if not hits:
            continue
        start, end, weight, stem = np.array(hits, float).T
        start, end = start.astype(np.int64), end.astype(np.int64)
        letter = np.concatenate([[False], _LETTER[np.minimum(codes, 0xFFFF)], [False]])
        doc = np.searchsorted(ends, start, "right") - 1
        letters = np.concatenate([[0], np.cumsum(letter[1:-1])])
        good = (end <= ends[doc + 1]) & (~letter[start] | (start == ends[doc])) \
            & (~letter[end + 1] | (end == ends[doc + 1]) | (stem > 0)) & (3 * (letters[end] - letters[start]) >= end - start)
        start, end, weight, doc = start[good], end[good], weight[good], doc[good]
        void = np.isnan(weight)
        if void.any():
            covered = np.zeros(len(codes) + 1, np.int64)
            np.add.at(covered, start[void], 1)
            np.add.at(covered, end[void], -1)
            weight = np.where(void | (np.cumsum(covered)[start] > 0), 0, weight)
        total[first:last] += np.bincount(doc, weight, last - first)
    return total, length


def features(total: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Summed weight, damped by the logarithm of the text's length in hundreds of words."""
    return total / (1 + np.log1p(length / 600.0))


def learn_lexicon(docs: DataFrame, labels: DataFrame, most: int = 12_000, min_docs: int = 6,
                  min_odds: float = 8.0) -> Lexicon:
    """Learns the words that mark toxic texts, their weights and the scale of the score.

    From ``most`` labelled rows of the training folds, copies counted once: a word or stem is kept if at least ``min_docs``
    toxic texts hold it and its odds there are ``min_odds`` times those of other texts; its
    weight is the logarithm of that ratio. As each also needs a 150th of the toxic texts, the
    lexicon stays small. Words that a kept stem covers are left to it. The scale is a logistic
    fit to the same rows.
    """
    sample = training_sample(docs, labels, "toxic", most).dropDuplicates(["text", "label"])

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, toxic = [], []
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                own = {w.strip(".,;:!?\"'()[]*#%&$") for w in (text or "").lower().split()}
                own = {fold_text(w) for w in own if w.isalpha() and len(w) > 2}
                own |= {w[:k] + "*" for w in own for k in STEM_LENGTHS if len(w) > k}
                found += own
                toxic += [label] * len(own)
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array(toxic, pa.int32())], ["word", "toxic"])

    counted = sample.groupBy("label").count().collect()
    size = {r["label"]: r["count"] for r in counted}
    bad, good = size.get(1, 0), size.get(0, 0)
    odds = (F.col("t") + 0.1) / (bad + 0.2) / ((F.col("n") - F.col("t") + 0.1) / (good + 0.2))
    rows = sample.mapInArrow(words, "word string, toxic int").groupBy("word") \
        .agg(F.sum("toxic").alias("t"), F.count("*").alias("n")).where(F.col("t") >= max(min_docs, bad / 150)) \
        .where(odds >= min_odds).select("word", F.log(odds).alias("w")).collect()
    found = {r["word"]: float(r["w"]) for r in rows}
    lexicon = Lexicon({w: v for w, v in found.items()
                       if not any(w[:k] + "*" in found for k in STEM_LENGTHS if k < len(w.rstrip("*")))})
    if not lexicon.weights or not good:
        return lexicon

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(features(*harm(batch.column(0), lexicon))), batch.column(1)], ["x", "y"])

    seen = sample.mapInArrow(measured, "x double, y int").toPandas()
    lexicon.scale = _logistic(seen["x"].to_numpy(), seen["y"].to_numpy())
    return lexicon


def _logistic(x: np.ndarray, y: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Intercept and slope by Newton's method, with a weak pull towards zero."""
    design, beta = np.stack([np.ones(len(x)), x], axis=1), np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        slope = design.T @ (y - p) - 0.01 * beta
        curve = (design * (p * (1 - p))[:, None]).T @ design + 0.01 * np.eye(2)
        beta = beta + np.clip(np.linalg.solve(curve, slope), -2, 2)
    return float(beta[0]), float(beta[1])


def toxic_score(lexicon: Lexicon, text: Column) -> Column:
    """The toxicity of a text from 0 to 1, as a column; nulls count as empty texts."""
    low, slope = lexicon.scale

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(1 / (1 + np.exp(-np.clip(low + slope * features(*harm(texts, lexicon)), -30, 30))))

    return score(text)


def toxicity(docs: DataFrame, lexicon: Lexicon, threshold: float = 0.5) -> DataFrame:
    """Scores every whole text: ``doc_id, held_out, score, predicted``.

    One row for each input row, repeated and null ids included. Null and empty texts get the
    score of a text without any word of the lexicon. Other columns are ignored.
    """
    scored = docs.select(F.col("doc_id").cast("long").alias("doc_id"), toxic_score(lexicon, F.col("text")).alias("score"))
    return scored.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))
