"""Quality classifier: a factorisation machine over hashed words, structure statistics and text length.

All features interact in pairs through low-rank factors.  The sum over pairs is computed in
linear time as half of (sum of v x) squared minus the sum of (v x) squared, per factor.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from echoframe.llm.labelled import fold, labelled_sample
from echoframe.llm.text import hash_words, read_documents, text_slices, word_batch
from echoframe.sources.tables import read_table

BUCKETS = 1 << 14
FACTORS = 4
#: Labelled documents used for training at most.
MOST_LABELLED = 10_000
THRESHOLD = 0.3
SIGNS = "[#*$%&|<>!]"


class Features(NamedTuple):
    """Distinct hashed words of each text as (text, bucket, value), by text, and a row of statistics per text."""

    text: np.ndarray
    bucket: np.ndarray
    value: np.ndarray
    statistics: np.ndarray


def features(texts: pa.Array) -> Features:
    batch = word_batch(texts)
    n = np.maximum(batch.counts, 1)
    words = batch.vocabulary
    hashes = (hash_words(words) % np.uint64(BUCKETS)).astype(np.int64)
    owner = np.repeat(np.arange(len(texts)), batch.counts)
    keys = np.unique(owner * BUCKETS + hashes[batch.codes])
    text = keys // BUCKETS
    sizes = np.bincount(text, minlength=len(texts))
    distinct = np.bincount(np.unique(owner * max(len(words), 1) + batch.codes) // max(len(words), 1), minlength=len(texts))

    per_word = lambda f: np.fromiter(map(f, words), np.float64, len(words))
    share = lambda values: batch.sum_per_text(values[batch.codes]) / n
    filled = pc.fill_null(texts, "")
    signs = pc.count_substring_regex(filled, SIGNS).to_numpy(zero_copy_only=False)
    lines = pc.count_substring(filled, "\n").to_numpy(zero_copy_only=False) + 1
    statistics = np.column_stack([
        np.log1p(batch.counts), np.log1p(pc.utf8_length(filled).to_numpy(zero_copy_only=False)),
        share(per_word(len)), share(per_word(str.isupper)), share(per_word(str.isalpha)), share(per_word(lambda w: not any(map(str.isalnum, w)))),
        distinct / n, np.minimum(signs / n, 2), np.log1p(n / lines), share(per_word(lambda w: w[-1] in ".,;:?"))])
    return Features(text, keys % BUCKETS, 1 / np.sqrt(sizes[text]), statistics)


class FactorMachine(NamedTuple):
    """Weights and factors of all word buckets followed by the statistics, which are centred and scaled first."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray
    centre: np.ndarray
    spread: np.ndarray

    def rows(self, f: Features) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All features as (text, number, value), statistics last."""
        scaled = np.clip((f.statistics - self.centre) / self.spread, -4, 4) / np.sqrt(f.statistics.shape[1])
        texts, columns = scaled.shape
        return (np.concatenate([f.text, np.repeat(np.arange(texts), columns)]),
                np.concatenate([f.bucket, np.tile(BUCKETS + np.arange(columns), texts)]), np.concatenate([f.value, scaled.ravel()]))

    def logits(self, f: Features) -> np.ndarray:
        text, number, x = self.rows(f)
        total = lambda values: np.bincount(text, values, minlength=len(f.statistics))
        out = self.bias + total(self.weights[number] * x)
        for k in range(self.factors.shape[1]):
            vx = self.factors[number, k] * x
            out += 0.5 * (total(vx) ** 2 - total(vx ** 2))
        return out


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def train(texts: list[str], labels: np.ndarray, passes: int = 12, batch: int = 64, rate: float = 0.1, decay: float = 1e-4) -> FactorMachine:
    """Fit by mini-batches with step sizes that adapt to each weight; without labelled texts every score is 0.5."""
    parts = [features(pa.array(texts[i:i + 500], pa.string())) for i in range(0, len(texts), 500)] or [features(pa.array([], pa.string()))]
    f = Features(np.concatenate([p.text + 500 * i for i, p in enumerate(parts)]), *(np.concatenate([p[k] for p in parts]) for k in (1, 2, 3)))
    columns = f.statistics.shape[1]
    random = np.random.default_rng(7)
    centre, spread = (f.statistics.mean(0), f.statistics.std(0) + 1e-6) if texts else (np.zeros(columns), np.ones(columns))
    model = FactorMachine(0.0, np.zeros(BUCKETS + columns), random.normal(0, 0.05, (BUCKETS + columns, FACTORS)), centre, spread)
    text, number, x = model.rows(f)
    order = np.argsort(text, kind="stable")
    text, number, x = text[order], number[order], x[order]
    edges = np.searchsorted(text, np.arange(len(texts) + 1))
    bias, seen = 0.0, [np.full(model.weights.shape, 1e-6), np.full(model.factors.shape, 1e-6)]
    for _ in range(passes):
        shuffled = random.permutation(len(texts))
        for start in range(0, len(texts), batch):
            chosen = shuffled[start:start + batch]
            at = np.concatenate([np.arange(edges[i], edges[i + 1]) for i in chosen])
            row = np.repeat(np.arange(len(chosen)), np.diff(edges)[chosen])
            j, v = number[at], x[at]
            vx = model.factors[j] * v[:, None]
            sums = np.column_stack([np.bincount(row, vx[:, k], minlength=len(chosen)) for k in range(FACTORS)])
            squares = np.bincount(row, (vx ** 2).sum(1), minlength=len(chosen))
            logit = bias + np.bincount(row, model.weights[j] * v, minlength=len(chosen)) + 0.5 * ((sums ** 2).sum(1) - squares)
            error = (sigmoid(logit) - labels[chosen]) / len(chosen)
            bias -= rate * error.sum()
            found, where = np.unique(j, return_inverse=True)
            slope = error[row] * v
            g_weights = np.bincount(where, slope) + decay * model.weights[found]
            inner = slope[:, None] * (sums[row] - vx)
            g_factors = np.column_stack([np.bincount(where, inner[:, k]) for k in range(FACTORS)]) + decay * model.factors[found]
            for values, g, past in ((model.weights, g_weights, seen[0]), (model.factors, g_factors, seen[1])):
                past[found] += g ** 2
                values[found] -= rate * g / np.sqrt(past[found])
    return model._replace(bias=bias)


def score(docs: DataFrame, model: FactorMachine) -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) and ``predicted`` to documents; columns of these names are replaced.

    NULL texts score like empty ones.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    @F.arrow_udf("double")
    def quality(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        here = FactorMachine(*shared.value)
        for texts in batches:
            yield pa.array(np.concatenate([np.empty(0), *(sigmoid(here.logits(features(part))) for part in text_slices(texts))]))

    return docs.withColumn("score", quality("text")).withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def fit_quality_model(docs: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> FactorMachine:
    """Train on ``quality`` of labels, for at most ``most`` documents."""
    rows = labelled_sample(docs, labels, "quality", most).orderBy(F.xxhash64("doc_id"), "doc_id").select("text", "label").toPandas()
    return train(rows.text.tolist(), rows.label.to_numpy(np.float64))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document: ``doc_id``, ``held_out``, ``score``, ``predicted``.

    A fifth of the documents by id is held out of training, so its labels measure the model.
    """
    docs = read_documents(spark, tables_dir).select("doc_id", "text")
    part = fold(F.col("doc_id"), 5)
    model = fit_quality_model(docs, read_table(spark, tables_dir, "labels").where(part != 0))
    return score(docs.withColumn("held_out", part == 0), model).select("doc_id", "held_out", "score", "predicted")
