"""Counts and ratios against a plain Python version; verdicts against labels."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from echoframe.llm import quality_rules as q
from echoframe.llm.text import words


def counts(text: str | None) -> tuple:
    text = text or ""
    found = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(found[i:i + 5]) for i in range(len(found) - 4))
    covered = {i + k for i in range(len(found) - 4) if windows[tuple(found[i:i + 5])] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def test_counts_equal_plain_version(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text")
    texts = [None, "", " \n ", "a b c d e a b c d e", "a a a a a a a", "x\n\nx\n x\nx", "é|漢<>", "a b c d e f a b c d e g b c d e f", "a b c d", "w " * 30000]
    extra = spark.createDataFrame([(-i, t) for i, t in enumerate(texts, 1)], "doc_id long, text string")
    rows = docs.unionByName(extra).withColumn("ratio", F.lit("own column"))
    got = q.apply_rules(rows, F.array_repeat(F.lit(0.0), q.BUCKETS)).collect()
    assert len(got) == docs.count() + len(texts)
    for r in got:
        want = counts(r.text)
        assert tuple(r[c] for c in COLUMNS) == want
        assert r.base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0]) and r.kept == (not r.base_failed)
    assert q.apply_rules(rows.limit(0), F.array(F.lit(0.0))).count() == 0


def test_ratio_equals_plain_version(spark):
    docs = spark.createDataFrame([(1, "good text good", True), (2, "bad### text###", None), (3, None, True), (4, "", False)], "doc_id long, text string, ok boolean")
    grams = {r.doc_id: list(r.g) for r in docs.select("doc_id", q.hashed_ngrams(words(F.col("text"))).alias("g")).collect()}
    raw = Counter(b for g in grams.values() for b in g)
    target = Counter(b for i in (1, 3) for b in grams[i])
    size = lambda c: q.BUCKETS + sum(c.values())
    ratio = lambda b: math.log((target[b] + 1) / size(target)) - math.log((raw[b] + 1) / size(raw))
    ratios = q.bucket_ratios(docs, F.col("ok"))
    for r in docs.select("doc_id", q.mean_ratio(words(F.col("text")), ratios).alias("m")).collect():
        g = grams[r.doc_id]
        assert r.m == pytest.approx(sum(map(ratio, g)) / len(g) if g else 0.0)


def test_good_documents_stay_and_bad_ones_go(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    both = q.rate_documents(spark, sf001).join(labels, "doc_id").groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()
    share = {r.quality: r.kept for r in both}
    assert share[1] > 0.95 and share[0] < 0.1


def test_signs_count_wherever_they_stand_in_a_word(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    trusted = q.trusted_documents(labels).withColumn("_trusted", F.lit(True))
    for moved in ("$3$1$2", "$1$3$2"):
        rows = docs.withColumn("text", F.regexp_replace("text", r"([A-Za-z])([A-Za-z]*)([#*$%&|<>]+)", moved))
        ratios = q.bucket_ratios(rows.join(F.broadcast(trusted), "doc_id", "left"), F.col("_trusted"))
        both = q.apply_rules(rows, ratios).join(labels, "doc_id").groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()
        share = {r.quality: r.kept for r in both}
        assert share[1] > 0.95 and share[0] < 0.1
