"""Removed bytes against a plain search of all 100-byte strings."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from echoframe.llm.merged_bwt import equal_strings
from echoframe.llm.repeated_text import remove_repeats, strip_documents


def stripped(rows: list[tuple]) -> dict:
    """Bytes, removed bytes, runs and digest of the rest for each document, string by string."""
    seen, out = set(), {}
    for i, text in sorted(rows, key=lambda r: r[0]):
        raw = (text or "").encode()
        gone = np.zeros(len(raw), bool)
        for k in range(len(raw) - 99):
            if raw[k:k + 100] in seen:
                gone[k:k + 100] = True
            seen.add(raw[k:k + 100])
        spans = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        out[i] = (len(raw), int(gone.sum()), spans, hashlib.sha256(np.frombuffer(raw, np.uint8)[~gone].tobytes()).hexdigest())
    return out


def test_equal_strings_of_rings():
    rng = np.random.default_rng(2)
    base = rng.integers(97, 100, 300).astype(np.uint8)
    shards = [np.concatenate([base[a:a + 150], rng.integers(97, 100, 40).astype(np.uint8), np.tile(base[:9], 30)]) for a in (0, 60, 120, 60)]
    numbers = np.concatenate(equal_strings(shards)).tolist()
    strings = [np.resize(np.roll(s, -i), 100).tobytes() for s in shards for i in range(len(s))]
    assert len(set(zip(numbers, strings))) == len(set(strings)) == len(set(numbers))


def test_job_equals_plain_search(spark, odd_dir):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()]
    got = {r.doc_id: tuple(r[1:]) for r in strip_documents(spark, odd_dir).collect()}
    assert got == stripped(rows)


def test_short_periods_borders_and_odd_rows(spark):
    rng = random.Random(4)
    word = lambda n: "".join(rng.choice("abé ") for _ in range(n))
    passage = word(150)
    rows = [(i, word(rng.randrange(120)) + passage[rng.randrange(30):rng.randrange(110, 150)] + word(rng.randrange(120))) for i in range(40)]
    rows += [(50 + p, word(p) + word(p + 1) * (130 // (p + 1) + 1)) for p in range(100)]
    rows += [(200, None), (201, ""), (202, passage[:99]), (203, "q" * 99), (204, "q" * 100), (205, "q" * 101), (206, "r" * 70000), (207, word(81) * 40)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, kept string").repartition(5)
    got = {r.doc_id: (len((r.text or "").encode()), r.n_removed, r.n_spans, hashlib.sha256(bytes(r.kept)).hexdigest()) for r in remove_repeats(docs).collect()}
    assert got == stripped(rows)
    nobody = spark.createDataFrame([(None, passage), (None, passage)], "doc_id long, text string")
    assert [r.n_removed for r in remove_repeats(nobody).collect()] == [0, 0] and remove_repeats(nobody.limit(0)).count() == 0


def test_equal_strings_of_very_many_texts():
    texts = [np.frombuffer(b"%023d" % (i // 2), np.uint8) for i in range(70_000)]
    first = np.array([numbers[0] for numbers in equal_strings(texts)])
    assert (first[::2] == first[1::2]).all() and len(np.unique(first)) == 35_000
