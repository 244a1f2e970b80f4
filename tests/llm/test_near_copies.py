"""Groups against exact similarities of all pairs; chains, copies and odd rows."""

from __future__ import annotations

import random
import re

from echoframe.llm import near_copies
from echoframe.llm.components import connected_components
from echoframe.llm.near_copies import drop_near_copies, group_documents, group_near_copies


def shingles(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))) if words else frozenset()


def groups(rows: list[tuple]) -> dict:
    """Smallest reachable id of each row by comparing every pair that shares a shingle."""
    sets = {i: shingles(t) for i, t in rows}
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    holders: dict = {}
    for i, s in sets.items():
        for x in s:
            holders.setdefault(x, []).append(i)
    for a, b in {(a, b) for ids in holders.values() for a in ids for b in ids if a < b}:
        if root(a) != root(b) and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    return {i: (len(s), root(i)) for i, s in sets.items()}


def test_groups_equal_all_pairs(spark, odd_dir):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in group_documents(spark, odd_dir).collect()}
    assert got == groups(rows)


def test_edited_copies_of_one_text_and_odd_rows(spark):
    rng = random.Random(5)
    base = [f"w{rng.randrange(10 ** 6)}" for _ in range(200)]
    rows = [(i, " ".join(f"x{rng.randrange(10 ** 6)}" if rng.random() < 0.03 else w for w in base)) for i in range(60)]
    rows += [(100, None), (101, ""), (102, " \n"), (103, "One two"), (104, "one TWO "), (105, "É b c d e f"), (106, "é b c d e f"), (107, "long " * 100000)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, kept string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in group_near_copies(docs).collect()}
    want = groups(rows)
    assert got == want
    left = drop_near_copies(docs)
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == sorted(i for i, (_, c) in want.items() if c == i)
    assert group_near_copies(docs.limit(0)).count() == 0


def edited(rng: random.Random, base: list[str], changes: int) -> list[str]:
    """The words with a run of so many replaced by new ones."""
    at = rng.randrange(len(base) - changes)
    return base[:at] + [f"x{rng.randrange(10 ** 9)}" for _ in range(changes)] + base[at + changes:]


def test_documents_near_the_threshold_keep_their_true_links(spark):
    rng, rows = random.Random(1), []
    for _ in range(30):
        base = [f"w{rng.randrange(10 ** 9)}" for _ in range(200)]
        # Of the 40 copies only the first is similar enough to the last text.
        rows += [base[:26] + edited(rng, base[26:], changes) for changes in [2] + [4] * 39]
        rows += [[f"x{rng.randrange(10 ** 9)}" for _ in range(21)] + base[21:]]
    rows = [(i, " ".join(words)) for i, words in enumerate(rows)]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in group_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == groups(rows)


def test_partners_in_a_large_group_of_one_template_meet(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK", 5)
    monkeypatch.setattr(near_copies, "PIVOTS", 1)
    rng, rows = random.Random(2), []
    new = lambda n: [f"x{rng.randrange(10 ** 9)}" for _ in range(n)]
    template = new(152)
    for _ in range(200):
        own = new(9)
        rows += [template + own + new(19), template + new(19) + own]
    rng.shuffle(rows)
    rows = [(i, " ".join(words)) for i, words in enumerate(rows)]
    want = groups(rows)
    assert len({c for _, c in want.values()}) == 200
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in group_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == want


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(200)] + [(1000, i) for i in range(1001, 1100)] + [(5, 5), (2000, 1999)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(201)} | {i: 1000 for i in range(1000, 1100)} | {1999: 1999, 2000: 1999}
