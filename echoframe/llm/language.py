"""Language identification with sparse multinomial logistic regression on TF-IDF character n-grams.

N-grams of one to three characters inside words are hashed.  The weights are trained with
follow-the-regularised-leader and elastic-net penalties, which leave most of them at zero,
and the probabilities are calibrated with a temperature on documents kept out of training.

Training takes a bounded sample of labelled documents.  Scores are linear in the occurrences
of n-grams, so each distinct word of a batch is looked up once and documents add up their words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from echoframe.llm.labelled import fold, labelled_sample
from echoframe.llm.text import bound_batches, read_documents, text_slices, word_batch

FEATURES = 1 << 15
#: Labelled documents used for training at most.
MOST_LABELLED = 8_000
#: Bytes of text whose n-grams are counted at once; bounds the memory of a task.
TOGETHER = 1 << 17
UNDETERMINED = "und"
FACTORS = np.array([[0x9E3779B1, 0, 0], [0x85EBCA77, 0xC2B2AE3D, 0], [0x27D4EB2F, 0x165667B1, 0x9E3779B1]], np.uint64)


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


class WordNgrams(NamedTuple):
    """N-grams of distinct words: feature numbers, the word each one is in, and which words have a letter."""

    features: np.ndarray
    owners: np.ndarray
    has_letter: np.ndarray


def word_ngrams(vocabulary: list[str]) -> WordNgrams:
    """Each word counts with a space on both sides; n-grams of a single space or across words are left out."""
    joined = " " + "".join(w.lower() + " " for w in vocabulary)
    points = np.frombuffer(joined.encode("utf-32-le"), "<u4").astype(np.uint64)
    space = points == 32
    owner = np.cumsum(space) - 1
    has_letter = np.zeros(len(vocabulary) + 1, bool)
    has_letter[owner[letters()[points]]] = True
    features, owners = [], []
    for n in (1, 2, 3):
        size = max(len(points) - n + 1, 0)
        mixed = sum(points[k:k + size] * FACTORS[n - 1, k] for k in range(n)) if size else np.empty(0, np.uint64)
        inside = ~space[:size] if n == 1 else ~space[1:size + 1] if n == 3 else np.ones(size, bool)
        features.append(((mixed ^ (mixed >> np.uint64(17))) % np.uint64(FEATURES)).astype(np.int32)[inside])
        owners.append(owner[:size][inside])
    return WordNgrams(np.concatenate(features), np.concatenate(owners), has_letter[:len(vocabulary)])


class LanguageModel(NamedTuple):
    """``weights[feature, language]`` include the inverse document frequencies and the temperature."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray


def document_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct features of each text with their share of the text's n-grams: (text, feature, share), by text."""
    batch = word_batch(texts)
    grams = word_ngrams(batch.vocabulary)
    order = np.argsort(grams.owners, kind="stable")
    edges = np.concatenate([[0], np.cumsum(np.bincount(grams.owners, minlength=len(batch.vocabulary))[:len(batch.vocabulary)])])
    lengths = np.diff(edges)[batch.codes]
    ends = np.concatenate([[0], np.cumsum(lengths)])
    found = grams.features[order][np.arange(ends[-1]) + np.repeat(edges[:-1][batch.codes] - ends[:-1], lengths)]
    text = np.repeat(np.repeat(np.arange(len(texts)), batch.counts), lengths)
    keys, counts = np.unique(text * FEATURES + found, return_counts=True)
    text = keys // FEATURES
    return text, keys % FEATURES, counts / np.bincount(text, counts, minlength=len(texts))[text]


def softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(features: list[tuple[np.ndarray, np.ndarray]], languages: list[str], passes: int = 3, alpha: float = 0.5, beta: float = 1.0, l1: float = 0.002,
          l2: float = 0.002) -> LanguageModel:
    """Fit the model to features and shares of documents; every fifth document only serves to find the temperature."""
    names = sorted(set(languages))
    truth = np.array([names.index(x) for x in languages], np.int64)
    learned = np.arange(len(features)) % 5 != 4
    holders = np.zeros(FEATURES)
    for (f, _), own in zip(features, learned):
        if own:
            holders[f] += 1
    idf = np.log((1 + learned.sum()) / (1 + holders)) + 1
    scale = 1 / max(np.mean([np.sqrt(((x * idf[f]) ** 2).sum()) for f, x in features] or [0]), 1e-9)

    shape = (FEATURES + 1, len(names))
    z, n, w = np.zeros(shape), np.zeros(shape), np.zeros(shape)
    penalty = np.where(np.arange(FEATURES + 1) == FEATURES, 0.0, l1)[:, None]

    def weights(f: np.ndarray | slice) -> np.ndarray:
        return np.where(np.abs(z[f]) <= penalty[f], 0.0, (np.sign(z[f]) * penalty[f] - z[f]) / ((beta + np.sqrt(n[f])) / alpha + l2))

    def row(i: int) -> tuple[np.ndarray, np.ndarray]:
        f, x = features[i]
        return np.append(f.astype(np.int64), FEATURES), np.append(x * idf[f] * scale, 1.0)

    for step in np.tile(np.flatnonzero(learned), passes):
        f, x = row(step)
        w = weights(f)
        error = softmax(x @ w)
        error[truth[step]] -= 1
        gradient = x[:, None] * error
        z[f] += gradient - (np.sqrt(n[f] + gradient ** 2) - np.sqrt(n[f])) / alpha * w
        n[f] += gradient ** 2
    w = weights(slice(None))

    held = np.flatnonzero(~learned)
    logits = np.array([x @ w[f] for f, x in map(row, held)]).reshape(len(held), len(names))
    loss = lambda t: -np.log(softmax(logits / t)[np.arange(len(held)), truth[held]] + 1e-12).mean() if len(held) else 0.0
    temperature = min(np.geomspace(0.05, 20, 60), key=lambda t: (loss(t), abs(np.log(t))))
    return LanguageModel(names, w[:FEATURES] * idf[:, None] * scale / temperature, w[FEATURES] / temperature)


def predict(model: LanguageModel, texts: pa.Array) -> tuple[list[str], np.ndarray]:
    """Language and its probability for whole texts; texts without a letter are undetermined with probability 1."""
    batch = word_batch(texts)
    grams = word_ngrams(batch.vocabulary)
    size = len(batch.vocabulary)
    total = batch.sum_per_text(np.bincount(grams.owners, minlength=size)[batch.codes])
    logits = np.column_stack([batch.sum_per_text(np.bincount(grams.owners, model.weights[:, k][grams.features], minlength=size)[batch.codes])
                              for k in range(len(model.languages))] or [np.zeros((len(texts), 0))])
    readable = batch.sum_per_text(grams.has_letter[batch.codes]) > 0
    if not model.languages:
        return [UNDETERMINED] * len(texts), np.ones(len(texts))
    chances = softmax(logits / np.maximum(total, 1)[:, None] + model.bias)
    best = chances.argmax(axis=1)
    return [model.languages[b] if r else UNDETERMINED for b, r in zip(best, readable)], np.where(readable, chances.max(axis=1), 1.0)


def identify(docs: DataFrame, model: LanguageModel, to: str = "language") -> DataFrame:
    """Add the column ``to``, a struct of ``lang`` and ``score`` (0 to 1), to documents; a column of that name is replaced.

    NULL texts and texts without a letter get ``und`` with score 1, as do all if the model knows no language.
    Every row is judged by its text alone, so equal texts get equal results.
    """
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    @F.arrow_udf("struct<lang: string, score: double>")
    def language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        here = LanguageModel(*shared.value)
        for texts in batches:
            found = [predict(here, part) for part in text_slices(texts, TOGETHER)]
            yield pa.StructArray.from_arrays([pa.array([x for names, _ in found for x in names], pa.string()),
                                              pa.array(np.concatenate([np.empty(0), *(s for _, s in found)]))], ["lang", "score"])

    return docs.withColumn(to, language("text"))


def count_features(rows: DataFrame) -> DataFrame:
    """``doc_id``, ``label`` and the features of a text: numbers of 16 bits and their shares of 32 bits."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for texts in text_slices(batch.column(2), TOGETHER):
                text, feature, share = document_features(texts)
                edges = np.searchsorted(text, np.arange(len(texts) + 1))
                binary = lambda values: pa.array([values[a:b].tobytes() for a, b in zip(edges, edges[1:])], pa.binary())
                yield pa.RecordBatch.from_arrays([*(batch.column(k).slice(start, len(texts)) for k in (0, 1)),
                                                  binary(feature.astype(np.uint16)), binary(share.astype(np.float32))],
                                                 ["doc_id", "label", "features", "shares"])
                start += len(texts)

    return rows.select(F.col("doc_id").cast("string"), "label", "text").mapInArrow(count, "doc_id string, label string, features binary, shares binary")


def fit_language_model(docs: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> LanguageModel:
    """Train on ``text`` of documents and ``lang`` of labels, for at most ``most`` ids; without any label the model knows no language.

    Ids with several languages are left out, other repeated rows all count.
    """
    bound_batches(docs.sparkSession)
    rows = count_features(labelled_sample(docs, labels, "lang", most)).orderBy(F.xxhash64("doc_id"), "doc_id", "features", "shares").toArrow()
    features = [(np.frombuffer(f.as_buffer(), np.uint16), np.frombuffer(x.as_buffer(), np.float32)) for f, x in zip(rows["features"], rows["shares"])]
    return train(features, rows["label"].to_pylist())


def identify_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document: ``doc_id``, ``held_out``, ``lang_pred``, ``score``.

    A quarter of the documents by id is held out of training, so its known languages measure the model.
    """
    docs = read_documents(spark, tables_dir)
    part = fold(F.col("doc_id"), 4)
    learned = docs.where(part != 2)
    model = fit_language_model(learned, learned.select("doc_id", "lang"))
    found = identify(docs.select("doc_id", (part == 2).alias("held_out"), "text"), model)
    return found.select("doc_id", "held_out", F.col("language.lang").alias("lang_pred"), "language.score")
