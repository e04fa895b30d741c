"""Personal data, line rules, tokens and packing against plain Python versions."""

import collections
import hashlib
import os
import re

import pytest
import sentencepiece
from pyspark.sql import functions as F

from tablesense.llm import line_rules, packing, pieces, private_data, queries

SCHEMA = "doc_id long, text string, source string, start string, row_id string, host string"
LONG = "word" * 30_000
# Addresses, cards and phone numbers here are made up for the tests.
TEXTS = [
    None, "", " \n\t ", "one", "Mail a.b@c.example.com, x@y then a@b.co_c@d.ef!", "at 1.2.3.4.5.6.7.8 and 256.1.1.1, 010.0.0.1",
    "card 4111 1111 1111 1111 or 4111-1111-1111-1112; 99 4111111111111111", "call +1 (555) 010-0199 or +12 3", "é😀 10.0.0.1 ü a@b.de",
    LONG, LONG + "@" + LONG + ".com", "1" * 50_000, "a b c a b c a b c\nline\nline\n\nline ", "the same words " * 40, "#*$ %&| <> x",
    "tabs\tand\x0bfeeds\x0c here\r\n" * 3, "the same words " * 40,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(None if i == 4 else i, t, None if i % 5 == 0 else f"s{i % 2}", "x", "y", "z") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows + rows[5:7], SCHEMA)


FORMS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_spans(text):
    for kind, form in FORMS.items():
        for m in re.finditer(form, text or "") if len(text or "") < 20_000 else ():
            d = re.sub("[^0-9]", "", m[0])
            luhn = sum(int(c) * 2 - 9 * (c > "4") if i % 2 else int(c) for i, c in enumerate(d[::-1])) % 10 == 0
            if {"email": lambda: True, "ip": lambda: all(int(p) < 256 for p in m[0].split(".")),
                    "card": lambda: 13 <= len(d) <= 19 and luhn, "phone": lambda: 9 <= len(d) <= 15}[kind]():
                yield kind, m.start(), m.end()


def test_fixed_forms_match_plain_search(docs):
    found = private_data.personal_data(docs).collect()
    assert len(found) == docs.count()
    got = collections.Counter((r.doc_id, tuple((s.kind, s.start, s.end) for s in r.spans)) for r in found)
    long = {10: (("email", 0, 2 * len(LONG) + 5),)}
    want = collections.Counter((r.doc_id, long.get(r.doc_id, tuple(plain_spans(r.text)))) for r in docs.collect())
    assert got == want


def test_contexts_of_known_identifiers_reveal_others(spark):
    known = [(i, f"text {i} member number: +1 555 010 {1000 + i} thanks", "s") for i in range(12)]
    rows = known + [(50, "see member number: ZX-99817 thanks", "s"), (51, "some other thing: ZX-11111 there", "s")]
    found = {r.doc_id: r.spans for r in private_data.personal_data(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert [(s.kind, s.start, s.end, s.known) for s in found[50]] == [("phone", 19, 27, False)]
    assert not found[51] and all(len(found[i]) == 1 for i in range(12))


def test_learned_identifiers_teach_their_own_contexts(spark):
    # Numbers and member codes are made up for the test.
    rows = [(i, f"text {i} member number: +1 555 010 {1000 + i} thanks") for i in range(40)] + \
           [(100 + i, f"see member number: ZX-9981{i} thanks") for i in range(6)] + \
           [(200 + i, f"we sent badge holder ZX-9981{i} home early") for i in range(6)] + \
           [(300, "we sent badge holder QQ-70001 home early"), (301, "Nobody knew (ZX-99813), it seems"), (302, "some other thing: ZX-11111 there")]
    found = {r.doc_id: r.spans for r in private_data.personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    text = dict(rows)
    marked = {i: [text[i][s.start:s.end] for s in found[i]] for i in text if i >= 100}
    assert marked == {100 + i: [f"ZX-9981{i}"] for i in range(6)} | {200 + i: [f"ZX-9981{i}"] for i in range(6)} | \
        {300: ["QQ-70001"], 301: ["ZX-99813"], 302: []}


def test_redaction_replaces_spans(docs):
    clean = {r.doc_id: r.text for r in private_data.redacted(docs, private_data.personal_data(docs)).collect()}
    assert clean[8] == "é😀 <ip> ü <email>" and clean[0] is None and clean[3] == "one"


def plain_rules(text):
    text = text or ""
    w = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen = collections.Counter(zip(w, w[1:], w[2:]))
    repeated = {i + k for i in range(len(w) - 2) if seen[tuple(w[i:i + 3])] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated),
            len(w) < 50 or 100 * len(repeated) > 50 * len(w))


def test_line_rules_match_plain_counts(docs):
    rows = line_rules.line_quality(docs).collect()
    got = collections.Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in rows)
    assert got == collections.Counter((r.doc_id, *plain_rules(r.text)) for r in docs.collect())


def test_lines_common_on_a_host_deplete_a_text(spark):
    spell = lambda i: "".join(chr(97 + int(d)) for d in str(i))
    body = lambda i, n: " ".join(f"w{spell(i)}x{spell(k)}" for k in range(n))
    notice = " ".join(f"notice{spell(k)}" for k in range(60))
    rows = [(i, f"{notice}\n{body(i, 100)}\n{body(i + 1000, 9)}", "a") for i in range(30)] + \
           [(100, f"{notice}\n{body(7777, 20)}", "a"), (101, f"{notice}\n{body(8888, 20)}", "b")] + [(200 + i, body(5, 70) + "\n" + body(6, 70), "a") for i in range(40)]
    judged = line_rules.line_quality(spark.createDataFrame(rows, "doc_id long, text string, source string"), min_docs=10)
    kept = {r.doc_id: r.kept for r in judged.collect()}
    assert not kept.pop(100) and all(kept.values())
    clean = {r.doc_id: r.text for r in line_rules.without_common_lines(spark.createDataFrame(rows, "doc_id long, text string, source string"), judged).collect()}
    assert notice not in clean[0] and notice in clean[101]


def test_every_different_text_counts_for_a_common_line(spark):
    spell = lambda i: "".join(chr(97 + int(d)) for d in str(i))
    head, foot = (" ".join(f"{part}{spell(k)}" for k in range(40)) for part in ("head", "foot"))
    rows = [(i, "\n".join([head, " ".join(f"w{spell(i)}x{spell(k)}" for k in range(30)), foot]), "a") for i in range(30)] + \
           [(100 + i, " ".join(f"only{spell(k)}" for k in range(60)), "b") for i in range(30)] + \
           [(200 + i, " ".join(f"line{spell(k)}" for k in range(60)) + " " * i, "c") for i in range(30)]
    judged = line_rules.line_quality(spark.createDataFrame(rows, "doc_id long, text string, source string"), min_docs=20).collect()
    assert {r.doc_id: r.n_common_words for r in judged} == {i: 80 for i in range(30)} | {100 + i: 0 for i in range(30)} | {200 + i: 60 for i in range(30)}


def test_common_lines_count_as_often_as_they_occur(spark):
    spell = lambda i: "".join(chr(97 + int(d)) for d in str(i))
    words = lambda name, n: " ".join(f"{name}{spell(k)}" for k in range(n))
    twice, once = words("twice", 15), words("once", 25)
    rows = [(i, "\n".join([twice, words(f"own{spell(i)}x", 45), once, twice]), "a") for i in range(30)]
    judged = line_rules.line_quality(spark.createDataFrame(rows + rows[:1], "doc_id long, text string, source string"), min_docs=20).collect()
    assert {(r.n_words, r.n_common_words, r.base_failed, r.kept) for r in judged} == {(100, 55, False, False)}


def test_pieces_equal_the_library(spark, docs):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    more = docs.select("doc_id", "text").unionByName(spark.createDataFrame(
        [(100 + i, t) for i, t in enumerate([" a", "a ", "  a  b ", "漢字 ½ ﬁ", "▁▁a ▁", "<s> <0x41>", "\x00z"])], "doc_id long, text string"))
    rows = {r.doc_id: r.text or "" for r in more.collect()}
    ids = {r.doc_id: r.ids for r in pieces.encode(more, model).collect()}
    assert ids == {i: library.encode(t) for i, t in rows.items()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for r in pieces.round_trip(more, model).collect():
        assert (r.n_tokens, r.ids_sha256) == (len(ids[r.doc_id]), sha(",".join(map(str, ids[r.doc_id]))))
        assert r.decoded_sha256 == sha(library.decode(ids[r.doc_id]) if ids[r.doc_id] else "")


def test_packing_covers_every_text_without_conflict(spark):
    rows = [(i, "x" * (i * 37 % 300 + 1) if i % 9 else "copy" * 50, f"s{i % 40}") for i in range(1500)] + [(5000, "y" * 2500, None), (5001, "", "s"), (5002, None, "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    packed = packing.pack(docs, capacity=1000).collect()
    text, source = {r[0]: r[1] for r in rows}, {r[0]: r[2] for r in rows}
    sequences, covered = collections.defaultdict(list), collections.defaultdict(list)
    for r in packed:
        sequences[r.sequence].append(r)
        covered[r.doc_id].append((r.start, r.size))
    for i, t in text.items():
        at = 0
        for start, size in sorted(covered[i]):
            assert start == at
            at += size
        assert at == len(t or "")
    for parts in sequences.values():
        assert sum(p.size for p in parts) <= 1000
        assert len({source[p.doc_id] for p in parts}) == len(parts) == len({text[p.doc_id] for p in parts})
    assert len(sequences) <= 1.3 * sum(map(len, filter(None, text.values()))) / 1000


def test_similar_documents_are_packed_apart(spark, tmp_path):
    words = [f"word{k}" for k in range(100)]
    rows = [(None if i == 3 else i, " ".join(words[:90 + i % 5]), f"s{i}") for i in range(8)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    packed = queries.packed_documents(spark, str(tmp_path)).collect()
    assert len(packed) == len({r.sequence for r in packed}) == 8


def test_empty_tables(spark, docs):
    none = docs.where(F.lit(False))
    assert private_data.personal_data(none).count() == line_rules.line_quality(none).count() == packing.pack(none).count() == 0
