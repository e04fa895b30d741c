"""A word-pair language model with deleted interpolation, over counts of the whole corpus.

Texts are dealt into chunks. A chunk sends each of its distinct words and word pairs once,
with their training counts, to the task that owns them, and gets the corpus counts back in
the same order. So nothing is held whole anywhere, and the commonest pair of the corpus is
one number for each chunk.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesense.llm.labels import fold
from tablesense.llm.words import mix, slices
from tablesense.session import stored

#: Text in a chunk, and text whose words and pairs one task adds up.
CHUNK_BYTES, OWNER_BYTES = 4 << 20, 8 << 20
END = np.uint64(0x1F3D5B79A2C4E680)
#: Contexts are pooled by the logarithm of their count; ratios are held in steps of 1.1 %.
BUCKETS, OCTAVE, LOW, STEPS = 16, 64, -20, 3600
ADDED = 0.1


class _Chunk:
    """The tokens of a chunk and its distinct words and pairs.

    Keys are ordered; the first ``bits`` of a key name the task that owns it. ``word`` and
    ``pair`` are each token's place among them.
    """

    def __init__(self, texts: pa.Table):
        column = texts["text"].combine_chunks() if texts.num_rows else pa.array([], pa.string())
        words, sizes = [], []
        for part in slices(column):
            words.append(np.insert(part.hashes, part.at[1:], END))
            sizes.append(np.diff(part.at) + 1)
        token, self.size = np.concatenate(words), np.concatenate(sizes)
        del words
        self.doc = np.repeat(np.arange(len(self.size), dtype=np.int32), self.size)
        self.train = np.asarray(texts["train"].combine_chunks().cast(pa.int8())).astype(bool)[self.doc]
        self.words, self.word = self._distinct(mix(token))
        before = mix(np.concatenate([[END], token[:-1]]) ^ np.uint64(0xA5A5A5A5))     # a text follows an end
        with np.errstate(over="ignore"):
            before += token
        del token
        self.pairs, self.pair = self._distinct(mix(before))

    @staticmethod
    def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(keys)
        keys = keys[order]
        first = np.concatenate([[True], keys[1:] != keys[:-1]])
        place = np.empty(len(keys), np.int32)
        place[order] = np.cumsum(first, dtype=np.int32) - 1
        return keys[first], place


def _planes(values: np.ndarray, width: int) -> bytes:
    """Numbers as their first bytes, then their second bytes and so on, which compresses well."""
    return np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T).tobytes()


def _from_planes(data: bytes, width: int) -> np.ndarray:
    out = np.zeros((len(data) // width, 8), np.uint8)
    out[:, :width] = np.frombuffer(data, np.uint8).reshape(width, -1).T
    return out.view("<u8").ravel()


def _send(bits: int):
    """A row for each owner: the codes of the chunk's keys and their counts in training texts.

    A code is the 48 bits that follow the owner's, or what is left of them.
    """
    def run(key: tuple, texts: pa.Table) -> pa.Table:
        chunk = _Chunk(texts)
        rows = {"part": [], "chunk": [], "words": [], "codes": [], "counts": []}
        for words, keys, place in ((True, chunk.words, chunk.word), (False, chunk.pairs, chunk.pair)):
            counts = np.bincount(place, chunk.train, len(keys)).astype(np.uint64)
            owner = keys >> np.uint64(64 - bits)
            codes = (keys << np.uint64(bits)) >> np.uint64(16)
            cuts = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1], [True]]))
            for some in map(slice, cuts[:-1], cuts[1:]):
                for name, value in zip(rows, (int(owner[some.start]), key[0].as_py(), words,
                                              np.ascontiguousarray(codes[some].view(np.uint8).reshape(-1, 8)[:, :6]).tobytes(),
                                              _planes(counts[some], 4))):
                    rows[name].append(value)
        return pa.table(rows, pa.schema([("part", pa.int64()), ("chunk", pa.int64()), ("words", pa.bool_()),
                                         ("codes", pa.binary()), ("counts", pa.binary())]))
    return run


def _add_up(rows: pa.Table) -> pa.Table:
    """Replaces the counts of each row, all of words or all of pairs, by the sums over all chunks."""
    sizes = [len(data) // 6 for data in rows["codes"].to_pylist()]
    codes = np.zeros((sum(sizes), 8), np.uint8)
    codes[:, :6] = np.frombuffer(b"".join(rows["codes"].to_pylist()), np.uint8).reshape(-1, 6)
    distinct, place = np.unique(codes.view(np.uint64).ravel(), return_inverse=True)
    del codes
    total = np.bincount(place, np.concatenate([_from_planes(c, 4) for c in rows["counts"].to_pylist()]), len(distinct))
    sums, first = total[place].astype(np.uint64), np.arange(rows.num_rows) == 0
    words = rows["words"][0].as_py()
    return pa.table({
        "part": rows["part"], "chunk": rows["chunk"], "words": rows["words"],
        "counts": pa.array([_planes(s, 5) for s in np.split(sums, np.cumsum(sizes)[:-1])], pa.binary()),
        "tokens": np.where(first, int(total.sum()) * words, 0), "vocabulary": np.where(first, int((total > 0).sum()) * words, 0)})


def _steps(context: np.ndarray, pair: np.ndarray, base: np.ndarray) -> np.ndarray:
    """Bucket of the context and step of the ratio of both estimates, as one number."""
    ratio = pair / np.maximum(context, 1) / base
    step = np.where(ratio > 0, np.clip(np.round((np.log2(np.maximum(ratio, 2.0 ** LOW)) - LOW) * OCTAVE), 1, STEPS - 1), 0)
    bucket = np.minimum(np.log2(context + 1).astype(np.int64), BUCKETS - 1)
    return bucket * STEPS + step.astype(np.int64)


def _measure(tokens: int, vocabulary: int):
    """For each text, its base score and how its tokens fall into buckets and steps."""
    whole = tokens + ADDED * (vocabulary + 1)

    def run(texts: pa.Table, counts: pa.Table) -> pa.Table:
        if not texts.num_rows:
            return pa.table({c: pa.array([], t) for c, t in zip(MEASURED, _TYPES)})
        chunk = _Chunk(texts)
        counts = counts.sort_by([("words", "descending"), ("part", "ascending")])
        got = np.concatenate([_from_planes(c, 5) for c in counts["counts"].to_pylist()]).astype(np.float64)
        own, pair = got[:len(chunk.words)][chunk.word], got[len(chunk.words):][chunk.pair]
        context = np.concatenate([own[-1:], own[:-1]])       # the last token is an end, and the first follows one
        score = np.log10((own + ADDED) / whole)
        per = lambda values: np.bincount(chunk.doc, values, len(chunk.size))
        steps = _steps(context, pair, (own + ADDED) / whole)
        seen = chunk.train                                   # each training token, taken out of the counts
        left_out = np.bincount(_steps(context[seen] - 1, pair[seen] - 1, (own[seen] - 1 + ADDED) / (whole - 1)),
                               minlength=BUCKETS * STEPS)
        cuts = np.concatenate([[0], np.cumsum(chunk.size)])
        order = np.lexsort((steps, chunk.doc))
        raw = steps[order].astype(np.uint16)
        return pa.table([texts["doc_id"], pa.array(chunk.size.astype(np.int64)), pa.array(per(own > 0).astype(np.int64)),
                         pa.array(per(score)), pa.array([raw[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary()),
                         pa.array([_planes(left_out, 4)] + [None] * (len(chunk.size) - 1), pa.binary())], MEASURED)
    return run


MEASURED = ["doc_id", "n_tokens", "n_known", "base_score", "steps", "left_out"]
_TYPES = [pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.binary(), pa.binary()]


def mixture(left_out: np.ndarray, turns: int = 100) -> np.ndarray:
    """The pair estimate's weight in each bucket, by expectation-maximisation.

    ``left_out`` has, for each bucket and step, how many training tokens fall there when their
    own occurrence is taken out of all counts, so each token is held out once.
    """
    ratio = np.where(np.arange(STEPS) > 0, 2.0 ** (np.arange(STEPS) / OCTAVE + LOW), 0)
    held = left_out.reshape(BUCKETS, STEPS).astype(float)
    weight = np.full(BUCKETS, 0.5)
    for _ in range(turns):
        pairs = weight[:, None] * ratio
        weight = (held * pairs / (pairs + 1 - weight[:, None])).sum(axis=1) / np.maximum(held.sum(axis=1), 1)
        weight = np.clip(weight, 0, 0.999)
    return weight


def score_texts(docs: DataFrame, folds: int = 10) -> DataFrame:
    """Scores every whole text with a model learned from all folds but the held-out one.

    The probability of a word after another mixes the pair's share of the first word's
    occurrences with the word's own share of all tokens. The weights depend on how often the
    first word occurs and are learned by leaving out each training token in turn.

    Returns one row for each input row: ``doc_id, held_out, n_tokens, n_known, train_tokens,
    base_score`` (words alone) and ``score`` (the model), both as log10 of the text's
    probability. Letters A-Z count as a-z. Each text has one end, a token of its own, so null
    and empty texts have one token. Rows with a null id are held out. Other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"),
                       (fold("doc_id", folds) != 0).alias("train"))
    size = int(rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0)
    dealt = rows.withColumn("chunk", F.expr(f"pmod(xxhash64(doc_id, text), {size // CHUNK_BYTES + 1})"))
    sent = dealt.groupBy("chunk").applyInArrow(_send((size // OWNER_BYTES + 1).bit_length()),
                                               "part long, chunk long, words boolean, codes binary, counts binary")
    counts = stored(sent.groupBy("part", "words").applyInArrow(
        _add_up, "part long, chunk long, words boolean, counts binary, tokens long, vocabulary long"), "counts")
    total = counts.agg(F.sum("tokens"), F.sum("vocabulary")).first()
    tokens, vocabulary = (int(x or 0) for x in total)
    measured = stored(dealt.groupBy("chunk").cogroup(counts.select("chunk", "part", "words", "counts").groupBy("chunk")).applyInArrow(
        _measure(tokens, vocabulary),
        "doc_id long, n_tokens long, n_known long, base_score double, steps binary, left_out binary"), "measured")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS * STEPS, np.uint64)
        for batch in batches:
            for data in batch.column(0).to_pylist():
                total += _from_planes(data, 4)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"step": some, "n": total[some].astype(np.int64)})

    left_out = np.zeros(BUCKETS * STEPS)
    for step, n in measured.where("left_out is not null").select("left_out").mapInArrow(add, "step long, n long") \
            .groupBy("step").agg(F.sum("n")).collect():      # at most one row for each bucket and step
        left_out[step] = n
    weight = np.repeat(mixture(left_out), STEPS)
    ratio = np.tile(np.where(np.arange(STEPS) > 0, 2.0 ** (np.arange(STEPS) / OCTAVE + LOW), 0), BUCKETS)
    gain = np.log10(weight * ratio + 1 - weight)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            more = [gain[np.frombuffer(s, np.uint16)].sum() for s in batch.column(4).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(np.asarray(batch.column(3)) + np.array(more))],
                                             [*MEASURED[:4], "score"])

    return measured.drop("left_out").mapInArrow(finish, "doc_id long, n_tokens long, n_known long, base_score double, score double") \
        .select("doc_id", (fold("doc_id", folds) == 0).alias("held_out"), "n_tokens", "n_known",
                F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")
