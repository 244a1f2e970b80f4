"""Rearranged texts against cuts made with a pattern and plain string joins; the way back; odd rows."""

from __future__ import annotations

import hashlib
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from echoframe.llm import fill_in_middle as fim

MARKS = fim.Marks()
TEXTS = ["", None, " ", "one", "one two", " one  two\n", "naïve 漢字 🙂🙂 x\t\ty ", "a <P> b", "<M>", "x <S", "long word " * 60000, "   a b c"]


def expected(doc: int, text: str | None) -> tuple:
    text = text or ""
    tokens = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest = hashlib.sha256(f"42:{doc}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    n = len(tokens)
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 50:
        return n, "plain", None, None, text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = "".join(tokens[:a]), "".join(tokens[a:b]), "".join(tokens[b:])
    if h4 % 100 < 80:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_equals_plain_joins(spark):
    rows = [(i, text, "own") for i, text in enumerate(TEXTS * 12)] + [(1, "one two", "own"), (1, "one two", "own")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string")
    got = fim.restore_texts(fim.fill_in_middle(docs)).collect()
    assert [tuple(r.fim) for r in got] == [expected(i, text) for i, text, _ in rows]
    assert {r.fim.form for r in got} == {"plain", "psm", "spm"}
    assert [(r.restored, r.output) for r in got] == [(text or "", "own") for _, text, _ in rows]
    assert fim.fill_in_middle(docs.limit(0)).count() == 0
    assert fim.fill_in_middle(spark.createDataFrame([(None, "a b")], "doc_id long, text string"), rate=100).first().fim.form != "plain"


def test_job_restores_every_document(spark, odd_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    rows = fim.rearrange_documents(spark, odd_dir).collect()
    assert {r.doc_id: r.restored_sha256 for r in rows} == {i: hashlib.sha256((t or "").encode()).hexdigest() for i, t in texts.items()}
    assert {r.doc_id: r.output_sha256 for r in rows} == {i: hashlib.sha256(expected(i, t)[4].encode()).hexdigest() for i, t in texts.items()}


@given(st.text("ab <PSM>"), st.data(), st.sampled_from(["psm", "spm"]))
def test_rotations_invert(text, data, form):
    text = re.sub("<[PSM]>", "", text).replace("<", "").encode()
    a, b = sorted(data.draw(st.tuples(*[st.integers(0, len(text))] * 2)))
    assert fim.restore(fim.rearrange(text, a, b, form, MARKS), form, MARKS) == text


def test_marks_that_can_overlap_are_refused(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    for marks in (fim.Marks(b"aba"), fim.Marks(b"ab", b"bc"), fim.Marks(b""), fim.Marks(b"<P>", b"<P>")):
        with pytest.raises(ValueError):
            fim.fill_in_middle(docs, marks=marks)
    fim.Marks(b"<|fim_prefix|>", b"<|fim_suffix|>", b"<|fim_middle|>").check()
