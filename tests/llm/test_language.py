"""Held-out accuracy, odd rows, and linear scores against features counted per document."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from echoframe.llm import language as lang
from echoframe.llm.text import text_slices


def test_held_out_accuracy_and_calibration(spark, sf001):
    got = lang.identify_documents(spark, sf001).join(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang"), "doc_id").toPandas()
    held = got[got.held_out]
    right = held.lang == held.lang_pred
    assert len(got) == 1000 and 200 < len(held) < 300
    assert right.mean() > 0.97 and abs(right.mean() - held.score.mean()) < 0.05


def test_scores_equal_features_times_weights():
    texts = pa.array(["The cat, the CAT", "", None, "é 12 !", "漢字 " * 50])
    rng = np.random.default_rng(3)
    model = lang.LanguageModel(["a", "b"], rng.normal(size=(lang.FEATURES, 2)), np.zeros(2))
    text, feature, share = lang.document_features(texts)
    for i, (name, score) in enumerate(zip(*lang.predict(model, texts))):
        mine = text == i
        chance = lang.softmax(share[mine] @ model.weights[feature[mine]])
        assert (name, round(score, 9)) == ((model.languages[chance.argmax()], round(chance.max(), 9)) if mine.any() else ("und", 1.0))


def test_odd_rows(spark):
    labels = [("one", "aa ab ba"), ("two", "xx xy yx")] * 30 + [("two", None), (None, "aa")]
    known = spark.createDataFrame([(i, t, name) for i, (name, t) in enumerate(labels)], "doc_id long, text string, lang string")
    model = lang.fit_language_model(known, known)
    docs = spark.createDataFrame([(1, None, 1), (1, "", 1), (2, "123 !?", 1), (None, "ab", 1), (3, "xy " * 100000, 1)], "doc_id long, text string, score int")
    got = lang.identify(docs, model).collect()
    assert [r.language.lang for r in got] == ["und", "und", "und", "one", "two"] and all(0 <= r.language.score <= 1 for r in got)
    assert [r.score for r in got] == [1] * 5
    assert lang.identify(docs.limit(0), model).count() == 0
    nothing = lang.fit_language_model(docs, docs.select("doc_id", F.lit(None).cast("string").alias("lang")))
    assert {r.language.lang for r in lang.identify(docs, nothing).collect()} == {"und"}


def test_features_of_long_batches_take_little_memory():
    # Words made up for the test.
    texts = pa.array([" ".join(f"ord{i * 37 + k}" for k in range(500)) for i in range(300)])
    tracemalloc.start()
    try:
        for part in text_slices(texts, lang.TOGETHER):
            lang.document_features(part)
        assert tracemalloc.get_traced_memory()[1] < 32 << 20
    finally:
        tracemalloc.stop()
