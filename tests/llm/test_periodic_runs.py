"""Runs equal those found by trying every start and period; collapsed texts; odd rows."""

from __future__ import annotations

import hashlib
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from echoframe.llm import periodic_runs as pr


def runs_of(words: list) -> list[tuple]:
    """(start, length, period) by comparing words one period apart, for every period."""
    n, found = len(words), {}
    for q in range(1, n // 4 + 1):
        start = 0
        while start + q < n:
            end = start
            while end + q < n and words[end] == words[end + q]:
                end += 1
            if end + q - start >= max(6, 4 * q):
                found.setdefault((start, end + q - start), q)
            start = end + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def collapsed(words: list) -> list:
    dropped = {i for s, n, q in runs_of(words) for i in range(s + q, s + n)}
    return [w for i, w in enumerate(words) if i not in dropped]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.lists(st.tuples(st.lists(st.integers(0, 3), min_size=1, max_size=5), st.integers(1, 9)), max_size=5), min_size=1, max_size=4))
def test_runs_equal_brute_force(texts):
    texts = [[w for part, times in parts for w in part * times] for parts in texts]
    offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    found = pr.find_runs(np.array([w for t in texts for w in t], np.int64), offsets)
    assert list(zip(*(v.tolist() for v in found))) == [(i, *run) for i, t in enumerate(texts) for run in runs_of(t)]


def test_documents_with_odd_rows(spark):
    rng = random.Random(4)
    texts = [None, "", " \n", "a", "a a a a a", "a a a a a a", "x " + "a\tb " * 4 + "a y", "é\x1c é\x1c " * 4, "w " * 50000,
             " ".join(rng.choice("abc") for _ in range(500)), " ".join(f"w{i % 7000}" for i in range(30000))]
    texts += [texts[5]]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    got = pr.collapse_runs(docs).collect()
    words = [[w for w in (t or "").replace("\t", " ").replace("\n", " ").split(" ") if w] for t in texts]
    for r, ws in zip(got, words):
        if len(ws) < 1000:
            assert [tuple(x) for x in r.periodic.runs] == runs_of(ws) and r.periodic.collapsed == " ".join(collapsed(ws))
    assert [tuple(x) for x in got[8].periodic.runs] == [(0, 50000, 1)] and got[8].periodic.collapsed == "w"
    assert [tuple(x) for x in got[10].periodic.runs] == [(0, 30000, 7000)]
    assert {r.runs for r in got} == {"own"} and pr.collapse_runs(docs.limit(0)).count() == 0


def test_longest_run_and_digests(spark):
    texts = ["b b b b b b c a a a a a a " + "a x " * 4, "plain words", None]
    rows = pr.describe_runs(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    first = runs_of(texts[0].split())
    assert first == [(0, 6, 1), (7, 7, 1), (13, 8, 2)] and tuple(rows[0])[:6] == (0, 3, 13, 8, 2, 4000)
    assert rows[0].runs_sha256 == hashlib.sha256("".join(f"{s},{n},{q}\n" for s, n, q in first).encode()).hexdigest()
    assert rows[0].collapsed_sha256 == hashlib.sha256(" ".join(collapsed(texts[0].split())).encode()).hexdigest()
    empty = hashlib.sha256(b"").hexdigest()
    assert tuple(rows[1])[1:] == (0, None, None, None, None, empty, hashlib.sha256(b"plain words").hexdigest())
    assert tuple(rows[2])[1:] == (0, None, None, None, None, empty, empty)
