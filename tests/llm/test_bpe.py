"""Encoding equals the tokenizers library on odd and random texts; decoding gives the text back."""

from __future__ import annotations

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from echoframe.llm import bpe

tokenizers = pytest.importorskip("tokenizers")
PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
LIBRARY = tokenizers.Tokenizer.from_file(PATH)
with open(PATH, "rb") as file:
    CODEC = bpe.BpeCodec(file.read())

TEXTS = ["", " ", "\n", "a", " a", "a ", "It's  the\tend.\n\n We'll see ", "naïve Straße ñandú 漢字 🙂🙂", "x" * 5000, "ab" * 70,
         "1234567 89,0", "a<|endoftext|> b<|endoftext|>", "\x00\x1c\x85  z", " 　 a  b", "don't 'S", "thndandread " * 40]


def same(text: str) -> None:
    ids, edges = CODEC.encode_batch(["the one before", text])
    ids = ids[edges[1]:]
    assert ids.tolist() == LIBRARY.encode(text, add_special_tokens=False).ids
    assert CODEC.decode(ids) == LIBRARY.decode(ids.tolist(), skip_special_tokens=False) == text


@pytest.mark.parametrize("text", TEXTS)
def test_equals_library(text):
    same(text)


@settings(max_examples=300, deadline=None)
@given(st.text(st.one_of(st.sampled_from(" \n\tabet'sl.1é"), st.characters(exclude_categories=["Cs", "Cn"]))))
def test_equals_library_on_random_texts(text):
    same(text)


@given(st.integers(1, 40).flatmap(lambda n: st.lists(st.binary(min_size=n, max_size=n), min_size=1, max_size=5)))
def test_scan_and_heap_merge_alike(words):
    ids, edges = CODEC.merge_short(words)
    assert [ids[a:b].tolist() for a, b in zip(edges, edges[1:])] == [[CODEC.ids[p] for p in CODEC.merge_long(w)] for w in words]


def test_documents_with_odd_rows(spark):
    rows = [(1, t, "extra") for t in TEXTS] + [(1, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, decoded_ids string")
    shared = bpe.share_vocabulary(spark, PATH)
    got = bpe.decode_documents(bpe.encode_documents(docs, shared), shared).collect()
    assert [r.decoded for r in got] == [t or "" for _, t, _ in rows]
    assert [r.token_ids for r in got] == [LIBRARY.encode(t or "", add_special_tokens=False).ids for _, t, _ in rows]
    empty = bpe.encode_documents(docs.limit(0), shared)
    assert empty.count() == 0 and "decoded_ids" in empty.columns


def test_bytes_that_are_no_text_decode_to_replacement():
    ids = np.array([CODEC.ids[b"\xc3"]], dtype="<i4")
    assert CODEC.decode(ids) == LIBRARY.decode(ids.tolist())


def test_round_trip_equals_both_steps_with_one_python_stage(spark):
    rows = [(i, t) for i, t in enumerate([*TEXTS, None])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    shared = bpe.share_vocabulary(spark, PATH)
    once = bpe.round_trip_documents(docs, shared)
    assert once.columns == ["doc_id", "text", "token_ids", "decoded"]
    assert once._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    assert sorted(once.collect()) == sorted(bpe.decode_documents(bpe.encode_documents(docs, shared), shared).collect())
