"""Learned operators: held-out accuracy, exact counts, pages with known text."""

import collections
import math
import os
import re
import zlib

import numpy as np
import pytest
from conftest import data_root

from tablesense.llm import main_text, ngram_lm, quality_fm, toxicity
from tablesense.llm.trees import BoostedTrees


@pytest.fixture(scope="module")
def corpus(spark):
    base = os.path.join(data_root(), "sf0.1")
    return spark.read.parquet(f"{base}/documents.parquet"), spark.read.parquet(f"{base}/labels.parquet")


def _accuracy(scored, labels, target):
    rows = scored.join(labels, "doc_id").where("held_out").select(target, "predicted").collect()
    return {y: np.mean([r.predicted == y for r in rows if r[target] == y]) for y in (0, 1)}


def test_toxicity_on_held_out_texts(corpus):
    docs, labels = corpus
    found = _accuracy(toxicity.toxicity(docs, toxicity.learn_lexicon(docs, labels)), labels, "toxic")
    assert found[1] > 0.9 and found[0] > 0.985


def test_quality_on_held_out_texts(corpus):
    docs, labels = corpus
    found = _accuracy(quality_fm.quality(docs, quality_fm.learn_quality(docs, labels)), labels, "quality")
    assert found[0] > 0.9 and found[1] > 0.99


def test_lexicon_reads_disguised_words(spark):
    # The lexicon and the texts are made up for the test.
    lexicon = toxicity.Lexicon({toxicity.fold_text(w): 5.0 for w in ("idiot", "trash", "loser")} | {"moro*": 5.0})
    texts = ["what an 1d10t", "ІDIОТ!", "idiotic", "take the trash can", "you trash", "l0ser$$$", "455 10537", "", None, "morons", "idi"]
    import pyarrow as pa
    assert [bool(t) for t in toxicity.harm(pa.array(texts + ["ot"]), lexicon)[0]] == [
        True, True, False, False, True, True, False, False, False, True, False, False]
    none = spark.createDataFrame([], "doc_id long, text string")
    assert toxicity.toxicity(none, lexicon).count() == 0


def test_machine_sums_pairs_in_linear_time():
    rng = np.random.default_rng(0)
    size = quality_fm.WORD_SLOTS + quality_fm.STATISTICS * quality_fm.STEPS
    model = quality_fm.FactorisationMachine(0.3, rng.normal(size=size), rng.normal(size=(size, 4)))
    f, x = np.array([1, 5, 9, 5, 7]), np.array([1.0, 0.5, 2.0, 1.0, 3.0])
    plain = [0.3 + sum(model.weights[f[i]] * x[i] for i in g) + sum(
        model.vectors[f[i]] @ model.vectors[f[j]] * x[i] * x[j] for i in g for j in g if i < j) for g in ((0, 1, 2), (3, 4))]
    assert np.allclose(model.score(f, x, np.array([0, 3]))[0], plain)


def plain_scores(tokens, train, added=0.1, turns=100):
    """Log10 probability of each text (ending in None) under a mixture of pairs and words, from its definition."""
    pairs = {i: list(zip([None, *said[:-1]], said)) for i, said in tokens.items()}
    one = collections.Counter(w for i in train for w in tokens[i])
    two = collections.Counter(p for i in train for p in pairs[i])
    whole = sum(one.values()) + added * (len(one) + 1)
    bucket = lambda n: min(int(math.log2(n + 1)), 15)
    ratio = lambda v, w, out: (two[v, w] - out) / max(one[v] - out, 1) / ((one[w] - out + added) / (whole - out))
    held = collections.defaultdict(list)                     # every training token, taken out of the counts
    for i in train:
        for v, w in pairs[i]:
            held[bucket(one[v] - 1)].append(ratio(v, w, 1))
    weight = {}
    for b, ratios in held.items():
        share = 0.5
        for _ in range(turns):
            share = min(sum(share * r / (share * r + 1 - share) for r in ratios) / len(ratios), 0.999)
        weight[b] = share
    mixed = lambda v, w: weight.get(bucket(one[v]), 0) * ratio(v, w, 0) + 1 - weight.get(bucket(one[v]), 0)
    return {i: sum(math.log10(mixed(v, w) * (one[w] + added) / whole) for v, w in said) for i, said in pairs.items()}


@pytest.mark.parametrize("size", [4 << 20, 500])
def test_language_model_counts_and_gain(spark, monkeypatch, size):
    monkeypatch.setattr(ngram_lm, "CHUNK_BYTES", size)
    monkeypatch.setattr(ngram_lm, "OWNER_BYTES", size)
    rng = np.random.default_rng(3)
    words = [f"W{i}" for i in range(40)]
    texts = [None, "", "A b\tA"] + [" ".join(words[(s + 3 * k + (rng.random() < 0.2)) % 40] for k in range(30)) for s in rng.integers(0, 40, 300)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, chunk string")
    tokens = {i: re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) + [None] for i, t in enumerate(texts)}
    count = collections.Counter(w for i, ws in tokens.items() if zlib.crc32(str(i).encode()) % 10 for w in ws)
    n, v = sum(count.values()), len(count)
    rows = ngram_lm.score_texts(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in count for w in own), n)
        assert math.isclose(r.base_score, sum(math.log10((count[w] + 0.1) / (n + 0.1 * (v + 1))) for w in own), rel_tol=1e-9)
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 10 == 0)
    want = plain_scores(tokens, [i for i in tokens if zlib.crc32(str(i).encode()) % 10])
    assert all(math.isclose(r.score, want[r.doc_id], rel_tol=2e-3) for r in rows)
    held = [r for r in rows if r.held_out]
    assert sum(r.score for r in held) > 0.6 * sum(r.base_score for r in held)
    assert ngram_lm.score_texts(docs.limit(0)).count() == 0


PAGE = """<html><head><title>T</title><style>p{}</style><script>var a="</p><p>no";</script></head><body><header>Top</header>
<nav><a href="/">Home</a></nav><div class="ad">Buy</div>%s<aside>More</aside><form><p>Sign up</p></form><footer>&copy; F</footer></body></html>"""


def test_main_text_of_marked_and_unmarked_pages(spark):
    said = "Some sentences, of a fair length, make up this part of the page. " * 4
    article = f"<article><h1>Big&nbsp;news</h1><p>{said}<b>bold</b>ly<br>new<p>A &amp; B<div class='comments'><p>First!</p></div></article>"
    want = " ".join(f"Big news {said} boldly new A & B".split())
    train = spark.createDataFrame([(i, "u", PAGE % article.replace("news", f"news {i}")) for i in range(60)], "page_id long, url string, html string")
    model = main_text.learn_nodes(train)
    plain = f"<div><h2>Other</h2><p>{said}</p><p>{said}</p></div>"
    pages = spark.createDataFrame([(1, "u", PAGE % article), (2, None, None), (3, "u", ""), (4, "u", PAGE % plain)], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in main_text.main_text(pages, model).collect()}
    assert got[1] == want.replace("  ", " ") and got[2] == got[3] == ""
    assert said.strip() in got[4] and "Buy" not in got[4] and "Home" not in got[4]


@pytest.mark.parametrize("html, want", [
    ("<p>one</p><svg class=i /><p>two</p>", "one two"), ('<p>one</p><svg title="a>b"/><p>two</p>', "one two"),
    ("<p>one</p><svg><text>no</text></svg><p>two</p>", "one two"), ("<p>one</p><video-js>two</video-js><p>three</p>", "one two three"),
    ("<p>one</p><title-card>two</title-card>", "one two"), ("<p>one</p><video src=x><p>two</p>", "one two"),
    ("<p>one</p><script>no", "one"), ("<p>one</p><style/>no</style><p>two", "one two"), ("<p>a<SVG>no</svg >b", "a b")])
def test_only_embedded_matter_is_skipped(html, want):
    assert " ".join(" ".join(part for _, parts in main_text.read_page(html)[1] for part in parts).split()) == want


def test_choices_never_contradict():
    parent = np.array([-1, 0, 1, 2, 1])
    assert main_text.decode(np.array([-1.0, 5, -3, 0.5, 2]), parent).tolist() == [False, True, False, False, True]


def test_trees_learn_an_interaction():
    x = np.random.default_rng(1).integers(0, 16, (4000, 3))
    y = ((x[:, 0] > 7) != (x[:, 1] > 4)).astype(float)
    assert ((BoostedTrees.fit(x, y).raw(x) > 0) == y).mean() > 0.99


def test_repeated_pages_are_learned_from_once(spark, monkeypatch):
    monkeypatch.setattr(main_text.BoostedTrees, "fit", lambda x, label: len(x))
    page = "<article><p>one</p><p>two</p></article><nav>three</nav>"
    pages = spark.createDataFrame([(i, page) for i in range(60)], "page_id long, html string")
    assert main_text.learn_nodes(pages) == main_text.learn_nodes(pages.limit(1)) > 0
