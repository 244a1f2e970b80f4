"""Verdicts against DuckDB; state continued over arrivals; texts that share a weakened digest stay apart."""

from __future__ import annotations

import duckdb
from pyspark.sql import functions as F

from echoframe.llm.exact_copies import absorb_arrivals, deduplicate_documents, drop_copies, find_copies, land_digests, text_digest
from echoframe.session import work_dir

EXACT_COPIES_SQL = """
WITH d AS (SELECT doc_id, coalesce(text, '') AS text, regexp_replace(coalesce(text, ''), '[\\x20\\x09-\\x0D]', '', 'g') AS body FROM '{path}')
SELECT doc_id, first_value(doc_id) OVER best AS keep_id, count(*) OVER (PARTITION BY body) AS group_size,
       doc_id = first_value(doc_id) OVER best AS kept, sha256(body) AS text_sha256
FROM d WINDOW best AS (PARTITION BY body ORDER BY length(text) DESC, doc_id) ORDER BY doc_id
"""
ROWS = [(1, "a b"), (2, "ab"), (3, "a\tb "), (4, None), (5, ""), (6, "\n"), (7, "c"), (7, "c"), (None, "c"), (8, "d"), (None, "e"), (None, "e"), (9, "x" * 100000)]


def test_job_equals_statement(spark, odd_dir):
    want = duckdb.sql(EXACT_COPIES_SQL.format(path=f"{odd_dir}/documents.parquet")).fetchall()
    got = deduplicate_documents(spark, odd_dir).drop("keep_file").orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == want


def test_odd_rows(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string").withColumn("digest", F.lit("own column"))
    got = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in find_copies(docs).verdicts.collect()}
    assert got == {(1, 3, 3, False), (2, 3, 3, False), (3, 3, 3, True), (4, 6, 3, False), (5, 6, 3, False), (6, 6, 3, True), (7, 7, 3, True),
                   (None, 7, 3, False), (8, 8, 1, True), (None, None, 2, True), (9, 9, 1, True)}
    left = drop_copies(docs)
    assert left.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in left.collect()) == [(0, "e"), (3, "a\tb "), (6, "\n"), (7, "c"), (8, "d"), (9, "x" * 100000)]
    assert find_copies(docs.limit(0)).verdicts.count() == 0


def test_full_texts_decide_where_digests_collide(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string")
    weak = F.substring(text_digest(F.col("text")), 1, 0)
    columns = ["doc_id", "keep_id", "group_size", "kept"]
    assert find_copies(docs, weak).verdicts.select(columns).exceptAll(find_copies(docs).verdicts.select(columns)).count() == 0
    assert sorted(r.doc_id for r in drop_copies(docs.where("doc_id IS NOT NULL"), weak).collect()) == [3, 6, 7, 8, 9]


def test_state_continues_with_later_arrivals(spark):
    landing, state = work_dir(spark, "test-landing"), work_dir(spark, "test-state")
    docs = spark.createDataFrame(ROWS, "doc_id long, text string")
    land_digests(docs.where("doc_id < 3"), landing, text_digest(F.col("text")))
    assert [(r.best.doc_id, r.members) for r in absorb_arrivals(spark, landing, state).collect()] == [(1, 2)]
    land_digests(docs.where("doc_id = 3"), landing, text_digest(F.col("text")))
    assert [(r.best.doc_id, r.members) for r in absorb_arrivals(spark, landing, state).collect()] == [(3, 3)]
