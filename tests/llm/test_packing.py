"""Ids equal the tokenizers library; every id lies in one place; windows are as full as any choice of pieces; odd rows."""

from __future__ import annotations

import itertools
import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from echoframe.llm import packing
from echoframe.llm.bpe import share_vocabulary

tokenizers = pytest.importorskip("tokenizers")
PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
LIBRARY = tokenizers.Tokenizer.from_file(PATH)
TEXTS = ["", None, " \n", "It's  the\tEND.\n", "naïve Straße İ ΣΑΣ 漢字 🙂", "a<|endoftext|> b <|endoftext|>", "é ́a ̣́ x y　z",
         "\x00\x1c\x85 z", "don't 'S 1234", "word " * 5000, "x" * 9000, "three words here"]


def ids_of(text: str | None) -> list[int]:
    return LIBRARY.encode(text or "", add_special_tokens=False).ids + [1]


def test_latin_words_equal_library():
    letters = [chr(c) for c in range(0x21, 0x100)]
    words = [a + b + c for a in letters for b in ("", "'s", "É", "7", "<|") for c in ("", "x", ",")] + ["it'll'd", "L'été", "STRASSE'T", "a<|endoftext|>", "12ab34"]
    with open(PATH, "rb") as file:
        found = packing.WordEncoder(file.read()).encode(words)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [LIBRARY.encode(w, add_special_tokens=False).ids for w in words]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(st.one_of(st.sampled_from(" \n\tabet'sl.1ẹ́́"), st.characters(exclude_categories=["Cs", "Cn"]))), min_size=1))
def test_ids_equal_library(texts):
    import pyarrow as pa
    with open(PATH, "rb") as file:
        ids, edges = packing.token_ids(pa.array(texts, pa.string()), file.read(), 1)
    assert [ids[a:b].tolist() for a, b in itertools.pairwise(edges)] == [ids_of(t) for t in texts]


def test_pieces_rebuild_documents_and_sequences(spark):
    rows = [(i, t, 7) for i, t in enumerate(TEXTS * 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, offset int")
    cut = packing.cut_documents(docs, share_vocabulary(spark, PATH), capacity=64)
    packed = packing.pack_pieces(cut.withColumn("offset", packing.F.lit("own")), capacity=64)
    found, rooms = {}, {}
    for r in packed.collect():
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length and r.doc_tokens == len(ids_of(rows[r.doc_id][1]))
        found.setdefault(r.doc_id, []).append((r.start, ids))
        rooms.setdefault(r.sequence_id, []).append((r.offset, ids))
    assert {i: [x for _, ids in sorted(p) for x in ids] for i, p in found.items()} == {i: ids_of(t) for i, t, _ in rows}
    for parts in rooms.values():
        assert [o for o, _ in sorted(parts)] == list(itertools.accumulate([len(ids) for _, ids in sorted(parts)], initial=0))[:-1]
    joined = {r.sequence_id: r for r in packing.join_sequences(packed, capacity=64, padding=300).collect()}
    for key, parts in rooms.items():
        ids = [x for _, part in sorted(parts) for x in part]
        assert joined[key].n_tokens == len(ids) <= 64
        full = len(ids) if len(ids) & (len(ids) - 1) == 0 else 64
        assert np.frombuffer(joined[key].ids, "<u4").tolist() == ids + [300] * (full - len(ids))
    assert packing.pack_pieces(cut.limit(0)).count() == 0


def test_job_covers_every_document(spark, odd_dir):
    texts = {r.doc_id: ids_of(r.text) for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    rows = packing.pack_documents(spark, odd_dir).collect()
    assert sum(r.length for r in rows) == sum(map(len, texts.values())) and {r.doc_id for r in rows} == set(texts)
    for r in rows:
        part = texts[r.doc_id][r.start:r.start + r.length]
        assert len(part) == r.length <= 2048 and r.doc_tokens == len(texts[r.doc_id])
        assert r.ids_crc32 == zlib.crc32(np.array(part, "<u4").tobytes())


@given(st.lists(st.integers(1, 20), min_size=1, max_size=9))
def test_window_is_as_full_as_any_choice_with_the_longest_piece(lengths):
    lengths.sort(reverse=True)
    used = packing.fullest_window({n: lengths.count(n) for n in lengths}, 20)
    assert all(copies <= lengths.count(n) for n, copies in used.items()) and lengths[0] in used
    sums = {lengths[0] + sum(c) for k in range(len(lengths)) for c in itertools.combinations(lengths[1:], k)}
    assert sum(n * copies for n, copies in used.items()) == max(s for s in sums if s <= 20)


def test_blocks_and_little_padding(spark, monkeypatch):
    monkeypatch.setattr(packing, "BLOCK_ROWS", 500)
    lengths = np.random.default_rng(3).integers(1, 1500, 20000)
    window, offset, filled = packing.fill_windows(lengths, 2048)
    assert np.array_equal(np.bincount(window, lengths), filled) and filled.sum() / (len(filled) * 2048) > 0.999
    pieces = spark.createDataFrame([(i, 0, int(n)) for i, n in enumerate(lengths)], "doc_id long, start long, length long").coalesce(1)
    used = packing.pack_pieces(pieces).groupBy("sequence_id").agg({"length": "sum"}).collect()
    assert sum(r[1] for r in used) == lengths.sum() and max(r[1] for r in used) <= 2048 and lengths.sum() / (len(used) * 2048) > 0.99
