"""Packed pieces against plain tokenization, on texts made up for the test."""

import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from sectorpulse.llm import packing

FILE = "word_bpe_49k.json"
TEXTS = [
    None, "", " \n\t", "one", "Don't stop, it's the DOGS' turn!!", "naïve café. H̱ İ Σας", "a b　c ́x", "世界 🙂🙂. 12,345.67",
    "<|endoftext|> is ordinary text", "x" * 5000, "many words, " * 9000, "one", "(a) [b]. 'tis 'S s' —. ...",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(None if k == 3 else k, t, "x") for k, t in enumerate(TEXTS * 20)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, IDS string").repartition(2)


def test_pieces_hold_the_tokens(spark, docs):
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], FILE))
    plain.encode_special_tokens = True
    layout = packing.Layout(tokens=512, open_sequences=3)
    pieces = packing.pack(docs, FILE, layout).collect()
    documents, places = defaultdict(dict), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert len(ids) == p.length <= 512 and p.start == 512 * p.piece
        documents[p.doc_id][p.piece] = ids
        places[p.sequence_id].append((p.offset, p.length))
    for k, text in enumerate(TEXTS * 20):
        found = documents[None if k == 3 else k]
        assert sum((found[n] for n in range(len(found))), []) == plain.encode(text or "", add_special_tokens=False).ids + [1]
        assert all(len(found[n]) == 512 for n in range(len(found) - 1))
    for parts in places.values():
        ends = np.cumsum([0] + [n for _, n in sorted(parts)])
        assert [at for at, _ in sorted(parts)] == ends[:-1].tolist() and ends[-1] <= 512


def test_little_is_wasted(spark):
    sizes = np.random.default_rng(5).lognormal(6, 1, 1000).astype(int)
    docs = spark.createDataFrame([(k, "a " * n) for k, n in enumerate(sizes.tolist())], "doc_id bigint, text string").coalesce(1)
    total, used = packing.sequences(packing.pack(docs, FILE)).selectExpr("sum(length)", "count(*)").first()
    assert total == sizes.sum() + 1000 and used <= total / 4096 + 2


def test_sequences_join_the_pieces(docs):
    pieces = packing.pack(docs, FILE)
    first = pieces.where("offset = 0").select("sequence_id", "ids").collect()
    whole = {r.sequence_id: r for r in packing.sequences(pieces).collect()}
    assert len(whole) == len(first)
    assert all(whole[r.sequence_id].ids.startswith(r.ids) and len(whole[r.sequence_id].ids) == 4 * whole[r.sequence_id].length for r in first)


def test_whole_texts_tokenize_alike_and_no_rows_give_none(docs):
    some = docs.where("doc_id < 9").coalesce(1)
    by_text = packing.pack(some, FILE, packing.Layout(by_word=False)).collect()
    assert by_text == packing.pack(some, FILE).collect()
    assert packing.pack(docs.where("false"), FILE).count() == 0


def test_the_fullest_sequence_closes_first():
    space = packing.OpenSequences(10, 2, 0)
    assert [space.place(n) for n in (7, 8, 9, 2, 3)] == [(0, 0), (1, 0), (2, 0), (0, 7), (3, 0)]
