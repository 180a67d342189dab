"""Byte-pair encoding against the library that defines the vocabulary file."""

import hashlib
import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fleetmetrics.llm import byte_pairs
from fleetmetrics.llm.byte_pairs import BytePairCodec
from fleetmetrics.llm.vocabulary import tokenizer_file

PATH = tokenizer_file("word_bpe_49k.json")
CODEC = BytePairCodec(PATH)
LIBRARY = Tokenizer.from_file(PATH)

# Made-up texts with what splits, joins or changes words.
ODD = [
    "", " ", "Don't STOP, it's 12:30!!", "a<|endoftext|>B <|startoftext|><|endoftext|>", "<|ENDOFTEXT|>", "İstanbul ß ŉ ﬁ é é",
    "a b c　d", "́x", "x ́y", "你好世界，再见", "☃️ 🎉🎉🎉", "a\tb\nc\x0bd\x0ce\rf\x1cg\u0085h", "\x00 \x01a", "aaaaaaaaaaaaaaaaaaaaaaa",
    "1234567890", "..!?..,,", "Σίσυφος ΟΔΟΣ", " ", "﻿bom",
]


def check(texts):
    ids, starts = CODEC.encode(pa.array(texts, pa.large_string()))
    decoded = CODEC.decode(ids.astype(np.int64), starts).to_pylist()
    for k, text in enumerate(texts):
        want = LIBRARY.encode(text, add_special_tokens=False).ids
        assert ids[starts[k] : starts[k + 1]].tolist() == want, repr(text)
        assert decoded[k] == LIBRARY.decode(want, skip_special_tokens=False)


def test_odd_texts():
    check(ODD)
    for text in ODD:
        check([text])


def test_long_words_without_spaces():
    letters = np.random.default_rng(5)
    check(["".join(letters.choice(list(kind), size)) for kind in ("abcdetions", "ab", "漢字仮名交文", "é") for size in (95, 96, 97, 500, 30000)])


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(max_size=60) | st.text("etaoinshr ,.'0é<|>", max_size=80), max_size=20))
def test_any_texts(texts):
    check(texts)


def test_documents_with_nulls_and_repeats(spark):
    rows = [(3, "Hello there", 1), (3, "Hello there", 1), (None, "x", 2), (5, None, 3), (6, "", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    got = byte_pairs.decode_documents(byte_pairs.encode_documents(docs, PATH), PATH)
    want = [(i, LIBRARY.encode(t or "", add_special_tokens=False).ids) for i, t, _ in rows]
    assert sorted(map(repr, got.collect())) == sorted(
        f"Row(doc_id={i}, ids={ids}, text={LIBRARY.decode(ids, skip_special_tokens=False)!r})" for i, ids in want
    )
    assert byte_pairs.encode_documents(docs.limit(0), PATH).count() == 0
    odd = spark.createDataFrame([(1, [320, 999999, -1, None]), (2, None), (3, [])], "doc_id long, ids array<int>")
    assert [r.text for r in byte_pairs.decode_documents(odd, PATH).orderBy("doc_id").collect()] == ["a</w>", "", ""]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_digests_of_stored_documents(spark, data_dir, folder):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{data_dir}/{folder}/documents.parquet").collect()}
    got = byte_pairs.document_round_trip(spark, os.path.join(data_dir, folder)).collect()
    assert {r.doc_id for r in got} == set(texts)
    for row in got:
        ids = LIBRARY.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(LIBRARY.decode(ids, skip_special_tokens=False).encode()).hexdigest()
