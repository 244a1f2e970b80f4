"""Probabilities sum to one; copies count once; held-out labels; odd rows.  The toxic texts are made up for the test."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from echoframe.llm import toxicity as t
from echoframe.llm.text import hash_words, word_batch


def test_class_probabilities_sum_to_one():
    texts = ["a b a c a d a e a f", "b a g a h"]
    model = t.count_class(*t.word_pairs(word_batch(pa.array(texts))))
    words = hash_words(list("abcdefgh"))
    assert model.chance(words, np.full(8, 1 / 8)).sum() == pytest.approx(1)
    copies = t.count_class(*t.word_pairs(word_batch(pa.array(texts * 9))))
    assert (copies.chance(words, np.full(8, 1 / 8)) == model.chance(words, np.full(8, 1 / 8))).all()


def test_shared_counts_cover_every_word(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    want = Counter(w for r in docs.select("text").collect() for w in t.clean(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")))
    hashes = dict(zip(hash_words(list(want)).view(np.int64).tolist(), want.values()))
    assert {r.word: r.n for r in t.shared_counts(docs).collect()} == hashes


def test_comparison_equals_plain_sums(spark):
    toxic, ordinary = ["a vile b vile c vile d vile e a b"], ["a b c a d a e a f a g b a", "c a b d"]
    text, everything = "vile a unknown b vile", Counter(" ".join(toxic + ordinary + ["unknown rest"]).split())

    def chance(texts: list[str], word: str) -> float:
        contexts = Counter(w for _, w in {pair for x in texts for pair in zip(["<s>", *x.split()], x.split())})
        shared = (everything[word] + 1 / len(everything)) / (sum(everything.values()) + 1)
        held_back = sum(min(n, t.DISCOUNT) for n in contexts.values())
        return (max(contexts[word] - t.DISCOUNT, 0) + (held_back + 1) * shared) / (sum(contexts.values()) + 1)

    want = np.mean([np.log(chance(toxic, w) / chance(ordinary, w)) for w in text.split()])
    docs = spark.createDataFrame([(x,) for x in toxic + ordinary + ["unknown rest"]], "text string")
    classes = [t.count_class(*t.word_pairs(word_batch(pa.array(x)))) for x in (toxic, ordinary)]
    model = t.compare_classes(*classes, t.shares_from(t.shared_counts(docs)))
    assert np.sinh(model.compare(pa.array([text, None]))) / 1000 == pytest.approx([want, 0])


def test_held_out_labels(spark):
    rows = spark.range(1500).select(F.col("id").alias("doc_id"), (F.col("id") % 5 == 0).cast("int").alias("toxic"), F.array_join(F.transform(
        F.sequence(F.lit(1), F.lit(40)), lambda i: F.when((F.col("id") % 5 == 0) & (i % 13 == 0), F.lit("vile")).otherwise(
            F.concat(F.lit("w"), F.pmod(F.hash(F.col("id"), i), F.lit(300)).cast("string")))), " ").alias("text"))
    got = t.score(rows, t.fit_toxicity_model(rows.where("doc_id < 1000"), rows.select("doc_id", "toxic"))).where("doc_id >= 1000").toPandas()
    assert ((got.predicted == 1) == (got.toxic == 1)).all() and ((got.score >= 0.3) == (got.toxic == 1)).all()


def test_rare_toxic_labels_are_learned(spark):
    rows = spark.range(6000).select(F.col("id").alias("doc_id"), (F.col("id") % 100 == 0).cast("int").alias("toxic"), F.array_join(F.transform(
        F.sequence(F.lit(1), F.lit(40)), lambda i: F.when((F.col("id") % 100 == 0) & (i % 13 == 0), F.lit("vile")).otherwise(
            F.concat(F.lit("w"), F.pmod(F.hash(F.col("id"), i), F.lit(300)).cast("string")))), " ").alias("text"))
    model = t.fit_toxicity_model(rows.where("doc_id < 4000"), rows.where("doc_id < 4000").select("doc_id", "toxic"), most=400)
    got = t.score(rows.where("doc_id >= 4000"), model).toPandas()
    assert (got.predicted == got.toxic).all()


def test_job_and_odd_rows(spark, odd_dir):
    got = t.score_documents(spark, odd_dir).toPandas()
    assert len(got) == 1000 and got.score.between(0, 1).all()
    docs = spark.createDataFrame([(1, None, 0), (None, "", 0), (2, "vile " * 100000, 0)], "doc_id long, text string, score int")
    labels = spark.createDataFrame([(1, None), (2, 1), (None, 0)], "doc_id long, toxic int")
    model = t.fit_toxicity_model(docs, labels)
    assert all(0 <= r.score <= 1 for r in t.score(docs, model).collect()) and t.score(docs.limit(0), model).count() == 0
