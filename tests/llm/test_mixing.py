"""Source targets against sequential sharing; taken words near the targets; equal results on a rerun."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from echoframe.llm.mixing import mix_documents, mix_sources, repeat_copies, source_targets


def shared_targets(sizes: dict) -> dict:
    """Targets by sharing again and again, as a person would do it."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    left, free, target = float(sum(sizes.values())), set(names), {}
    while True:
        total = sum(weight[s] for s in free)
        over = [s for s in free if left * weight[s] / total > 3 * sizes[s]]
        if not over:
            return target | {s: left * weight[s] / total for s in free}
        for s in over:
            target[s] = 3.0 * sizes[s]
            free.remove(s)
            left -= target[s]


@pytest.mark.parametrize("sizes", [{"a": 10, "b": 10, "c": 10, None: 5}, {"a": 1000, "b": 1, "c": 3, "é": 7, "Z": 0}, {"x": 4}, {"a": 0}])
def test_targets_equal_repeated_sharing(spark, sizes):
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in source_targets(table).collect()}
    assert got == pytest.approx(shared_targets(sizes))


def test_mix_keeps_targets_bounds_and_reruns(spark):
    rows = spark.range(30000).select(
        F.col("id").alias("doc_id"),
        F.when(F.col("id") % 3 == 0, "big").when(F.col("id") % 97 == 1, None).otherwise(F.concat(F.lit("s"), (F.col("id") % 7).cast("string"))).alias("source"),
        (F.pmod(F.xxhash64("id"), F.lit(400)) + F.when(F.col("id") % 1000 == 5, 5000).otherwise(0)).alias("n"),
        F.lit("x").alias("target"))
    mixed = mix_sources(rows, F.col("n")).cache()
    assert mixed.count() == 30000
    for r in mixed.groupBy("source").agg(F.first("target").alias("target"), F.sum(F.col("size") * F.col("copies")).alias("taken"),
                                         F.first("source_size").alias("own"), F.sum("size").alias("size"), F.max("copies").alias("most"), F.max("size").alias("longest")).collect():
        assert r.own == r["size"] and r.most <= 3
        assert abs(r.taken - r.target) <= r.longest
    again = mix_sources(rows, F.col("n"))
    assert mixed.select("doc_id", "copies").exceptAll(again.select("doc_id", "copies")).count() == 0
    assert repeat_copies(mixed).count() == mixed.agg(F.sum("copies")).first()[0]


def test_taken_documents_equal_sorting_all_of_them(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 4 == 0, "b").otherwise("a").alias("source"),
                                    (1 + F.pmod(F.xxhash64("id"), F.lit(50)) * F.pmod(F.hash("id"), F.lit(9))).alias("n"))
    random = ((F.shiftrightunsigned(F.xxhash64(F.lit(17), "doc_id"), 11).cast("double") + 0.5) / 2.0 ** 53).alias("u")
    got = mix_sources(docs, F.col("n")).select("doc_id", "source", "size", "source_size", "target", "copies", random).toPandas()
    for _, rows in got.groupby("source"):
        each = rows.target.iloc[0] / rows.source_size.iloc[0]
        whole, part = int(each), each - int(each)
        odds = part / (1 - part) * (rows["size"].mean() / rows["size"]) ** 0.5
        rows = rows.assign(rank=rows.u / (1 - rows.u) / odds).sort_values("rank")
        once_more = rows["size"].cumsum() - rows["size"] / 2 <= part * rows.source_size
        assert 0 < once_more.sum() < len(rows) and (rows.copies == whole + once_more).all()
        assert rows["size"][once_more].mean() < rows["size"].mean()


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 0), (1, None, 0), (None, "a", 5), (2, "a", 5), (2, "a", 5), (3, "b", 1)], "doc_id long, source string, n long")
    assert mix_sources(docs, F.col("n")).count() == 6
    assert mix_sources(docs.limit(0), F.col("n")).count() == 0


def test_job_counts_words(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").toPandas()
    got = mix_documents(spark, odd_dir).toPandas()
    words = {i: len(t.translate(str.maketrans("\t\n\v\f\r", " " * 5)).split(" ")) - t.translate(str.maketrans("\t\n\v\f\r", " " * 5)).split(" ").count("") if t is not None else 0
             for i, t in zip(docs.doc_id, docs.text)}
    assert len(got) == len(docs) and dict(zip(got.doc_id, got["size"])) == words
