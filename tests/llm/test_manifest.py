import hashlib

from pyspark.sql import functions as F

from tablesense.llm.merkle import FAN, addresses, audit, digest

SCHEMA = "doc_id long, text string, lang string, leaf string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def proofs(level):
    """The root over some digests, and for each of them the digests beside it on every level."""
    paths, at = [[] for _ in level], list(range(len(level)))
    while len(level) > 1:
        for path, i in zip(paths, at):
            path.append(("".join(level[i - i % 8:i]), "".join(level[i + 1:i - i % 8 + 8])))
        at = [i // 8 for i in at]
        level = [sha(*level[i:i + 8]) for i in range(0, len(level), 8)]
    return level[0], paths


def test_block_addresses_cover_the_block_once_and_keep_subtrees_together():
    for height in range(5):
        places = addresses(height)
        assert [len(level) for level in places] == [FAN ** d for d in range(height + 1)]
        assert sorted(a for level in places for a in level) == list(range(sum(map(len, places))))
    top, _, middle, leaves = addresses(3)
    assert top[0] == 0 and list(leaves[:8] - middle[0]) == list(range(1, 9))


def test_audit_equals_a_plain_tree(spark):
    rows = [(i, f"Text {i}", "en", "x") for i in range(1100)] + [(i, "é" * i, None, "x") for i in range(9)]
    rows += [(5, None, "de", None), (7, "", "", "x"), (7, "", "", "x"), (None, "no id", "fr", "x"), (8, "other", "fr", "x")]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(7)
    row = lambda text: digest(F.col("doc_id"), F.col("lang"), text)
    got = audit(docs, row(F.col("text")), F.col("lang"), shown=row(F.when(F.col("doc_id") == 3, "changed").otherwise(F.col("text")))).collect()

    value = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    trees = {}
    for i, text, lang, _ in rows:
        trees.setdefault(lang, []).append((i is not None, i or 0, sha(value(i), value(lang), value(text))))
    names = sorted(trees, key=lambda x: (x is not None, x or ""))
    built = {name: proofs([leaf for *_, leaf in sorted(trees[name])]) for name in names}
    root, above = proofs([built[name][0] for name in names])
    want = [(i if known else None, leaf, built[name][0], root, own + top) for name, top in zip(names, above)
            for (known, i, leaf), own in zip(sorted(trees[name]), built[name][1])]
    order = lambda r: (r[1], str(r[4]))
    assert sorted([(r.doc_id, r.leaf, r.subroot, r.root, [tuple(level) for level in r.path]) for r in got], key=order) == sorted(want, key=order)
    assert {r.doc_id for r in got if r.folded_root != r.root} == {3}


def test_one_row_is_its_own_root_and_no_rows_give_none(spark):
    docs = spark.createDataFrame([(1, None, None, "own column")], SCHEMA)
    leaf = digest(F.col("doc_id"), F.col("text"))
    only = audit(docs, leaf, F.col("lang")).first()
    assert only.leaf == only.subroot == only.root == only.folded_root == sha("1:1", "-") and only.path == []
    assert audit(docs.limit(0), leaf, F.col("lang")).collect() == []
