"""Linear-time scores against all pairs of features; held-out labels; odd rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from echoframe.llm import quality_model as q


def test_scores_equal_sum_over_all_pairs():
    texts = pa.array(["one two two", None, "", "### X !", "long " * 3000])
    f = q.features(texts)
    rng = np.random.default_rng(1)
    size = q.BUCKETS + f.statistics.shape[1]
    model = q.FactorMachine(0.3, rng.normal(size=size), rng.normal(size=(size, 3)), f.statistics.mean(0), f.statistics.std(0) + 1)
    text, number, x = model.rows(f)
    for i, got in enumerate(model.logits(f)):
        j, v = number[text == i], x[text == i]
        pairs = sum(model.factors[j[a]] @ model.factors[j[b]] * v[a] * v[b] for a in range(len(j)) for b in range(a))
        assert got == pytest.approx(0.3 + model.weights[j] @ v + pairs)


def test_held_out_labels(spark, sf001):
    got = q.score_documents(spark, sf001).join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").where("held_out").toPandas()
    good, bad = got[got.quality == 1].score, got[got.quality == 0].score
    assert len(bad) > 5 and (good.to_numpy()[:, None] > bad.to_numpy()).mean() > 0.95
    assert ((got.predicted == 1) == (got.score >= 0.3)).all() and (good >= 0.3).mean() > 0.97


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "x"), (None, "", "x"), (2, "\n\t ", "x"), (3, "w" * 300000, "x"), (3, "w" * 300000, "x")], "doc_id long, text string, predicted string")
    labels = spark.createDataFrame([(1, None), (2, 1), (2, 1), (3, 0), (3, 1), (None, 1)], "doc_id long, quality int")
    got = q.score(docs, q.fit_quality_model(docs, labels)).collect()
    assert len(got) == 5 and all(0 <= r.score <= 1 for r in got) and got[3].score == got[4].score
    untrained = q.fit_quality_model(docs, labels.limit(0))
    assert q.score(docs.limit(0), untrained).count() == 0 and q.score(docs, untrained).count() == 5
