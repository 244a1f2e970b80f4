"""Labelled documents for training: folds by id, and bounded samples that are the same in every run."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """Fold of a document from 0 to ``folds`` - 1; -1 without an id."""
    return F.coalesce((F.crc32(doc_id.cast("string")) % folds).cast("int"), F.lit(-1))


def single_labels(labels: DataFrame, label: str) -> DataFrame:
    """``doc_id`` and ``label``; ids with several different labels are left out."""
    return (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
            .groupBy("doc_id").agg(F.min(label).alias("label"), F.max(label).alias("_other")).where("label = _other").drop("_other"))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int, classes: tuple = ()) -> DataFrame:
    """Text and label of at most ``most`` documents with a label, drawn by a hash of their ids.

    If ``classes`` are given, each of these labels has an equal part of the places, so that rare ones are not left out.
    Ids with several different labels are left out.  The drawn ids, 16 bytes each, are broadcast, so documents are not shuffled.
    """
    one_each = single_labels(labels, label)
    draw = lambda rows, n: rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
    drawn = reduce(DataFrame.union, [draw(one_each.where(F.col("label") == c), most // len(classes)) for c in classes]) if classes else draw(one_each, most)
    return docs.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(drawn), "doc_id")
