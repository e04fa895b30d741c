"""Near duplicates against comparisons of all pairs."""

import collections

import numpy as np
import pyarrow as pa
import pytest

from corpus_pipeline import drop_copies
from tablesense.llm import bag_minhash, words
from tablesense.llm.blocks import meetings
from tablesense.llm.components import connected_components
from tablesense.llm.near_dup import near_duplicates
from tablesense.llm.near_vectors import caps_for, caps_of, near_vectors


def runs(text):
    w = (text or "").lower().split()
    return collections.Counter(zip(*(w[i:] for i in range(5)))) if len(w) >= 5 else collections.Counter([tuple(w)] if w else [])


def alike(a, b):
    return sum((a & b).values()) / max(1, sum((a | b).values()))


def roots(n, linked):
    label = list(range(n))
    for a, b in linked:
        low, high = sorted((label[a], label[b]))
        label = [low if x == high else x for x in label]
    return label


def test_signatures_estimate_weighted_similarity():
    a, b = [f"w{i}" for i in range(60)] + ["x"] * 40, [f"w{i}" for i in range(50)] + ["x"] * 20 + ["q1", "q2"] * 6
    part = next(words.slices(pa.array([" ".join(a), " ".join(b)])))
    s = bag_minhash.signatures(*bag_minhash.bags(part, 1), 2, 8000)
    ca, cb = collections.Counter(a), collections.Counter(b)
    assert abs((s[0] == s[1]).mean() - alike(ca, cb)) < 0.025


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(11)
    vocabulary = np.array([f"t{i}" for i in range(3000)])
    out = [None, "", " ", "one two", "one two", "short text"]
    for _ in range(25):
        base = rng.choice(vocabulary, rng.integers(40, 300))
        for _ in range(rng.integers(1, 12)):
            copy = base.copy()
            copy[rng.integers(0, len(copy), rng.integers(0, 4))] = "edit"
            out.append(" ".join(copy))
    return out + out[10:14]


def test_groups_match_all_pairs(spark, texts):
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in enumerate(texts)], "doc_id long, text string, node int, band int")
    bags = [runs(t) for t in texts]
    want = roots(len(texts), [(i, j) for i in range(len(texts)) for j in range(i) if alike(bags[i], bags[j]) >= 0.8])
    rows = {r.doc_id: r for r in near_duplicates(docs).collect()}
    assert [rows[i].group_id for i in range(len(texts))] == want
    assert sum(r.kept for r in rows.values()) == len(set(want))
    assert all(rows[i].class_id == (texts.index(t) if t and t.strip() else i) for i, t in enumerate(texts))
    assert near_duplicates(docs.limit(0)).count() == 0


def test_rows_of_a_large_group_follow_those_that_ask(spark):
    sizes = spark.createDataFrame([(1, 20_000, 1), (2, 3_000, 700)], "band long, n long, asking long")
    members = spark.range(20_000).selectExpr("1L as band", "id as node", "id = 7 as asking") \
        .unionByName(spark.range(3_000).selectExpr("2L as band", "id as node", "id < 700 as asking"))
    cells = meetings(members, sizes, "band", 512)
    assert {r.band: r["count"] for r in cells.groupBy("band").count().collect()} == {1: 20_000 + 40, 2: 2 * 3_000 + 6 * 700}
    met = cells.where("band = 2 and asks").alias("a").join(cells.where("band = 2 and not asks").alias("b"), ["i", "j"])
    assert met.count() == met.select("a.node", "b.node").distinct().count() == 700 * 3_000


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 60)] + [(7, 7), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {100 + i: 100 for i in range(60)}


def test_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(30, 64))
    x = np.concatenate([centres[rng.integers(0, 30, 240)] + 0.15 * rng.normal(size=(240, 64)), np.repeat(centres[:1], 70, axis=0) + 0.05 * rng.normal(size=(70, 64))])
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(500, None), (501, [0.0] * 64), (502, [float("nan")] * 64), (503, []), (504, [1.0, 2.0])]
    rows += [(600, x[0].tolist()), (601, (3 * x[0]).tolist())]
    full = np.array([v for _, v in rows if v and len(v) == 64 and np.isfinite(v).all() and any(v)])
    ids = [i for i, v in rows if v and len(v) == 64 and np.isfinite(v).all() and any(v)]
    unit = full / np.linalg.norm(full, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    label = roots(len(ids), np.argwhere(np.triu(near, 1)).tolist())
    want = {i: (near[k].sum() - 1, ids[label[k]]) for k, i in enumerate(ids)} | {i: (0, i) for i in range(500, 505)}
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    wrong = [i for i in want if want[i] != got[i]]
    assert len(got) == len(rows) and len(wrong) <= 3


@pytest.mark.parametrize("vectors", [1_000, 100_000, 3_000_000])
def test_pairs_share_a_cap_at_any_number_of_vectors(vectors):
    rng = np.random.default_rng(4)
    a, b = np.linalg.qr(rng.normal(size=(1000, 64, 2)))[0].transpose(2, 0, 1)
    words, codes = caps_for(64, vectors, 0.9)
    shared = [np.intersect1d(x, y).size > 0 for low in range(0, 1000, 250) for x, y in zip(
        caps_of(a[low:low + 250], words, codes), caps_of((0.9 * a + 0.19 ** 0.5 * b)[low:low + 250], words, codes))]
    assert np.mean(shared) >= 0.995


def test_one_document_of_each_group_stays_where_ids_repeat(spark):
    one, two, three = (" ".join(f"{name}{k}" for k in range(80)) for name in ("one", "two", "three"))
    rows = [(1, one), (2, one + " more"), (2, two), (2, two), (3, three), (3, two), (4, ""), (5, ""), (5, ""), (None, one)]
    kept = drop_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert collections.Counter(map(tuple, kept)) == collections.Counter([(1, one), (2, two), (3, three), (4, ""), (5, ""), (None, one)])
