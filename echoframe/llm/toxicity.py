"""Toxicity scores from two Kneser-Ney language models, one of toxic and one of ordinary documents.

A word's probability in a class follows from the number of different words it comes after
there, so copied documents and passages count once.  Part of each number is held back and
given out by word counts that both classes share.  A document's score compares its two
log-likelihoods per word.  Small ratios come from topic, language and chance; up to which size
they count as neutral is fitted on training texts that the class counts leave out.

The class counts come from a bounded sample of labelled documents.  The shared counts are a
table with every word of all documents; the words of the class counts are looked up there.  Words
that neither class has seen often have one ratio, whatever their shared count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from echoframe.llm.labelled import fold, labelled_sample, single_labels
from echoframe.llm.text import WordBatch, hash_words, read_documents, text_slices, word_batch
from echoframe.session import checkpoint_root
from echoframe.sources.tables import read_table

#: Labelled documents used for training at most.
MOST_LABELLED = 10_000
THRESHOLD = 0.3
#: Contexts of each word held back for the shared counts.
DISCOUNT = 2
#: Log ratios of the classes up to which a word may count as neutral; training texts decide between them.
MARGINS = (0.0, 0.5, 1.0, 1.5, 2.0, 3.0)
START = np.uint64(1)


def clean(words: list[str]) -> list[str]:
    """Words without case and without the signs around them."""
    return [w.strip(".,;:!?\"'()[]{}<>|*#$%&-_").lower() for w in words]


def word_pairs(batch: WordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each word and of the word before it; a text's first word follows a start mark."""
    words = hash_words(clean(batch.vocabulary))[batch.codes]
    before = np.concatenate([[START], words[:-1]])[:len(words)].astype(np.uint64)
    before[batch.offsets[:-1][batch.counts > 0]] = START
    return before, words


class ClassModel(NamedTuple):
    """Sorted hashes of words with their contexts beyond the discount; the number of all contexts and of those held back."""

    words: np.ndarray
    contexts: np.ndarray
    everything: float
    held_back: float

    def chance(self, words: np.ndarray, shared: np.ndarray) -> np.ndarray:
        """Probability of words; ``shared`` are their shared probabilities."""
        at = np.searchsorted(self.words, words)
        at[at == len(self.words)] = 0
        own = np.where(self.words[at] == words, self.contexts[at], 0.0) if len(self.words) else 0.0
        return (own + (self.held_back + 1) * shared) / (self.everything + 1)


def count_class(before: np.ndarray, words: np.ndarray) -> ClassModel:
    _, different = np.unique((before * np.uint64(0x9E3779B97F4A7C15)) ^ words, return_index=True)
    found, contexts = np.unique(words[different], return_counts=True)
    often = contexts > DISCOUNT
    return ClassModel(found[often], (contexts[often] - DISCOUNT).astype(float), float(contexts.sum()), float(np.minimum(contexts, DISCOUNT).sum()))


class ToxicityModel(NamedTuple):
    """Log ratio of toxic to ordinary chance for sorted word hashes and, as ``other``, for all further words."""

    words: np.ndarray
    ratios: np.ndarray
    other: float
    margin: float = 0.0
    slope: float = 1.0
    offset: float = 0.0

    def compare(self, texts: pa.Array) -> np.ndarray:
        """Toxic minus ordinary log-likelihood per word, without what is within the margin; 0 without words."""
        batch = word_batch(texts)
        words = hash_words(clean(batch.vocabulary))
        at = np.minimum(np.searchsorted(self.words, words), max(len(self.words) - 1, 0))
        ratio = np.where(self.words[at] == words, self.ratios[at], self.other) if len(self.words) else np.full(len(words), self.other)
        beyond = np.sign(ratio) * np.maximum(np.abs(ratio) - self.margin, 0)
        mean = batch.sum_per_text(beyond[batch.codes]) / np.maximum(batch.counts, 1)
        # One toxic word in many makes a small mean: the scale is linear near 0 and logarithmic beyond.
        return np.arcsinh(1000 * mean)

    def score(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.compare(texts) + self.offset, -30, 30)))


def compare_classes(toxic: ClassModel, ordinary: ClassModel, share_of: Callable[[np.ndarray], np.ndarray]) -> ToxicityModel:
    """Log ratios of all words that a class has seen often; ``share_of`` gives the shared probabilities of word hashes."""
    words = np.union1d(toxic.words, ordinary.words)
    shares = share_of(words)
    other = np.log((toxic.held_back + 1) / (toxic.everything + 1)) - np.log((ordinary.held_back + 1) / (ordinary.everything + 1))
    return ToxicityModel(words, np.log(toxic.chance(words, shares)) - np.log(ordinary.chance(words, shares)), float(other))


def calibrate(x: np.ndarray, y: np.ndarray) -> tuple[float, float, float]:
    """Slope and offset of a logistic curve through comparisons and labels, and its mean loss."""
    scale = x.std() + 1e-9
    w = np.zeros(2)
    design = np.column_stack([x / scale, np.ones(len(x))])
    for _ in range(30):  # Newton steps with a small penalty
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        hessian = design.T @ (design * (p * (1 - p))[:, None]) + np.eye(2) * 0.1
        w -= np.linalg.solve(hessian, design.T @ (p - y) + 0.1 * w)
    z = np.clip(design @ w, -30, 30)
    return w[0] / scale, w[1], float(np.mean(np.log1p(np.exp(z)) - y * z))


def train(texts: list[str], toxic: np.ndarray, share_of: Callable[[np.ndarray], np.ndarray]) -> ToxicityModel:
    """Count both classes in two thirds of the texts; the rest turns likelihood ratios into probabilities.

    All these texts are counted; each class has its own total, so the classes may differ in size.
    """
    counted = np.arange(len(texts)) % 3 != 2
    members = [np.flatnonzero(counted & (toxic == label)) for label in (1, 0)]
    model = compare_classes(*(count_class(*word_pairs(word_batch(pa.array([texts[i] for i in own], pa.string())))) for own in members), share_of)
    rest, y = pa.array([t for t, c in zip(texts, counted) if not c], pa.string()), toxic[~counted]
    if len(set(y.tolist())) < 2:
        return model._replace(slope=0.0, offset=float(np.log((toxic.sum() + 1) / (len(toxic) - toxic.sum() + 1))))
    fits = [(calibrate(model._replace(margin=m).compare(rest), y), m) for m in MARGINS]
    (slope, offset, _), margin = min(fits, key=lambda fit: fit[0][2])
    return model._replace(margin=margin, slope=slope, offset=offset)


def shared_counts(docs: DataFrame) -> DataFrame:
    """``word`` (hash) and ``n``: how often each word occurs in all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(0)):
                words = word_batch(part)
                yield pa.RecordBatch.from_arrays([pa.array(hash_words(clean(words.vocabulary)).view(np.int64)),
                                                  pa.array(np.bincount(words.codes, minlength=len(words.vocabulary)).astype(np.int64))], ["word", "n"])

    return docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def shares_from(counts: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """A function that looks up the shared probabilities of word hashes; one more occurrence is spread over all words."""
    everything, different = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()

    def share_of(words: np.ndarray) -> np.ndarray:
        wanted = counts.sparkSession.createDataFrame(pa.table({"word": words.view(np.int64)}))
        found = counts.join(F.broadcast(wanted), "word").toArrow()
        n = np.zeros(len(words))
        n[np.searchsorted(words, found["word"].to_numpy().view(np.uint64))] = found["n"].to_numpy()
        return (n + 1 / max(different, 1)) / (everything + 1)

    return share_of


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> ToxicityModel:
    """Train on ``toxic`` of labels, for at most ``most`` documents, half of them toxic; the shared counts come from all documents.

    Where one class is drawn more sparsely than the other, the probabilities are set back to the classes' true shares.
    """
    checkpoint_root(docs.sparkSession)
    rows = labelled_sample(docs, labels, "toxic", most, (0, 1)).orderBy(F.xxhash64("doc_id"), "doc_id").select("text", "label").toPandas()
    model = train(rows.text.tolist(), rows.label.to_numpy(np.int64), shares_from(shared_counts(docs).checkpoint()))
    sizes = {r.label: r["count"] for r in single_labels(labels, "toxic").groupBy("label").count().collect()}
    ordinary, toxic = (max(sizes.get(c, 0) / (most // 2), 1.0) for c in (0, 1))
    return model._replace(offset=model.offset + float(np.log(toxic / ordinary)))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1, higher is more toxic) and ``predicted`` to documents; columns of these names are replaced.

    NULL texts score like empty ones.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(np.concatenate([np.empty(0), *(shared.value.score(part) for part in text_slices(texts))]))

    return docs.withColumn("score", toxicity("text")).withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document: ``doc_id``, ``held_out``, ``score``, ``predicted``.

    A quarter of the documents by id is held out of training, so its labels measure the model.
    """
    docs = read_documents(spark, tables_dir).select("doc_id", "text")
    part = fold(F.col("doc_id"), 4)
    model = fit_toxicity_model(docs, read_table(spark, tables_dir, "labels").where(part != 2))
    return score(docs.withColumn("held_out", part == 2), model).select("doc_id", "held_out", "score", "predicted")
