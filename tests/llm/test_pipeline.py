"""All stages in order over a folder of documents; columns and rows between the stages; odd rows."""

from __future__ import annotations

import corpus_pipeline as p


def test_run_and_stages(spark, odd_dir):
    out = p.run(spark, odd_dir)
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    rows = out.select("doc_id", "text", "exact", "n_tokens").collect()
    assert rows and all(r.exact for r in rows) and len({r.text for r in rows}) == len({r.doc_id for r in rows})
    assert {r.doc_id for r in rows} <= {r.doc_id for r in docs.select("doc_id").collect()}


def test_readable_documents_stay_without_known_languages(spark, odd_dir):
    rows = [(1, "Some words", None), (2, "漢字", None), (3, "12 + 3", None), (4, None, None), (5, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in p.identify_languages(spark, docs, odd_dir).collect()) == [1, 2]


def test_missing_languages_are_filled_in(spark, odd_dir):
    rows = [(i, text, name) for i, (text, name) in enumerate([("aa ab ba", "one"), ("xx xy yx", "two")] * 20 + [("ab aa", None), ("yx", None), ("1 2", "one")])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r.lang for r in p.identify_languages(spark, docs, odd_dir).collect()}
    assert got == {i: name for i, _, name in rows[:40]} | {40: "one", 41: "two"}


def test_mixing_keeps_own_columns(spark, odd_dir):
    docs = spark.createDataFrame([(i, "some words here", "a", -i, "own") for i in range(9)], "doc_id long, text string, source string, size long, target string")
    rows = p.mix(spark, docs, odd_dir).collect()
    assert rows and all((r.size, r.target) == (-r.doc_id, "own") for r in rows)


def test_every_stage_takes_odd_rows_and_no_rows(spark, odd_dir):
    rows = [(1, None, None, None, None), (2, "", "en", "a", 0), (3, "Some words", "en", None, 10), (3, "Some words", "en", None, 10), (4, "word " * 50000, "en", "a", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for name, stage in p.STAGES:
        assert stage(spark, docs.limit(0), odd_dir).count() == 0
        out = stage(spark, docs, odd_dir)
        assert out.count() > 0 and (out.columns == docs.columns or name == p.STAGES[-1][0])
