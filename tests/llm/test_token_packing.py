import os
import random
from collections import defaultdict
from itertools import combinations
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from tablesense.llm.slack_packing import Encoder, least_slack, pack_tokens

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no vocabulary files")


@pytest.fixture(scope="module")
def ranks():
    with open(os.path.join(FOLDER, "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


@pytest.fixture(scope="module")
def library():
    found = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    found.encode_special_tokens = True
    return lambda text: [*found.encode(text, add_special_tokens=False).ids, 0]


def test_ids_equal_the_tokenizers_library(ranks, library):
    encoder, signs = Encoder(ranks), "ab1 2é½Ⅷ\n\t\r\x0b\x1c\x1f\x85\xa0 　'sdmtlrev'!中\U0001F600​٣"
    random.seed(5)
    texts = ["", "<|endoftext|>", "it's  we'll\n\n x", " " * 300_000 + "x", "\n" * 2000 + "\x1c", "a" * 50_000]
    for text in texts + ["".join(random.choices(signs, k=random.randint(1, 15))) for _ in range(3000)]:
        assert encoder.ids(text).tolist() == library(text), repr(text[:50])
    assert encoder.ids(None).tolist() == [0]


def test_no_choice_of_pieces_leaves_less_slack():
    random.seed(7)
    for _ in range(300):
        pieces, room = sorted(random.choices(range(1, 40), k=random.randint(0, 8)), reverse=True), random.randint(1, 80)
        lengths = sorted(set(pieces), reverse=True)
        taken = least_slack(lengths, [pieces.count(n) for n in lengths], room)
        assert all(count <= pieces.count(n) for n, count in taken.items())
        best = max(sum(some) for k in range(len(pieces) + 1) for some in combinations(pieces, k) if sum(some) <= room)
        assert sum(n * count for n, count in taken.items()) == best


def test_every_token_has_one_place_and_no_sequence_needs_padding(spark, ranks, library):
    random.seed(11)
    texts = {i: " ".join(random.choices(["some", "odd", "wörds", "\n", "1234"], k=random.choice([1, 30, 300, 3000]))) for i in range(200)}
    texts |= {200: None, 201: "", 202: "same", 203: "same"}
    docs = spark.createDataFrame([(i, text, 1) for i, text in texts.items()], "doc_id long, text string, length int").repartition(3)
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for row in pack_tokens(docs, ranks).collect():
        by_doc[row.doc_id].append(row)
        by_sequence[row.sequence_id].append(row)
    assert by_doc.keys() == texts.keys()
    for i, pieces in by_doc.items():
        ids, at = np.array(library(texts[i] or ""), "<u4"), 0
        for piece in sorted(pieces, key=lambda p: p.start):
            assert (piece.start, piece.doc_tokens, piece.ids_crc32) == (at, len(ids), crc32(ids[at:at + piece.length].tobytes()))
            at += piece.length
        assert at == len(ids)
    sizes = []
    for pieces in by_sequence.values():
        size = 0
        for piece in sorted(pieces, key=lambda p: p.offset):
            assert piece.offset == size and piece.length > 0
            size += piece.length
        sizes.append(size)
    assert all(size <= 1024 and size & (size - 1) == 0 for size in sizes) and sum(size < 1024 for size in sizes) <= 30
    assert pack_tokens(docs.limit(0), ranks).collect() == []


def test_repeated_rows_and_rows_without_an_id_are_packed(spark, ranks):
    docs = spark.createDataFrame([(1, "twice"), (1, "twice"), (None, "no id")], "doc_id long, text string")
    assert sorted((row.doc_id or 0, row.start) for row in pack_tokens(docs, ranks).collect() if row.start == 0) == [(0, 0), (1, 0), (1, 0)]
