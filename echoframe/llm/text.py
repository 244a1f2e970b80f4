"""Shared text helpers: the documents table, words of a text, and batches of words as integer codes."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from echoframe.sources.tables import read_table

# White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = r"[\x20\x09-\x0D]"


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def bound_batches(spark: SparkSession, size: int = 4 << 20) -> None:
    """Let the session hand rows to Python in batches of about ``size`` bytes, so that memory does not follow the length of texts; a row stays whole."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(size))


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def words(text: Column) -> Column:
    """Words of a text in order as an array; NULL text has none."""
    one_kind = F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x09-\x0D]", " ")
    return F.array_remove(F.split(one_kind, " "), "")


def count_words(text: Column) -> Column:
    """Number of words of a text as a long, 0 for NULL."""
    return F.size(words(text)).cast("long")


class WordBatch(NamedTuple):
    """Words of a batch of texts: ``codes[offsets[i]:offsets[i + 1]]`` index ``vocabulary`` for text i."""

    codes: np.ndarray
    offsets: np.ndarray
    vocabulary: list[str]

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per text of one value per word; texts without words get 0."""
        sums = np.zeros(len(self.counts))
        some = self.counts > 0
        if some.any():
            sums[some] = np.add.reduceat(values, self.offsets[:-1][some], dtype=np.float64)
        return sums


def word_batch(texts: pa.Array, lower: bool = False) -> WordBatch:
    """Split whole texts into words and number the distinct ones, so that work per distinct word is done once.

    ``lower`` turns A-Z into a-z.  NULL texts have no words.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    split = pc.ascii_split_whitespace(texts)
    flat = split.flatten()
    real = pc.not_equal(flat, "").to_numpy(zero_copy_only=False)
    before = np.concatenate([[0], np.cumsum(real)]).astype(np.int64)
    edges = split.offsets.to_numpy().astype(np.int64)
    found = flat.filter(pa.array(real))
    encoded = (pc.ascii_lower(found) if lower else found).dictionary_encode()
    return WordBatch(encoded.indices.to_numpy(), before[edges - edges[0]], encoded.dictionary.to_pylist())


def text_slices(texts: pa.Array, size: int = 2 << 20) -> Iterator[pa.Array]:
    """Cut a batch of texts into slices of about ``size`` bytes; each text stays whole."""
    return (part for part, in row_slices([texts], size))


def row_slices(columns: list[pa.Array], size: int = 2 << 20) -> Iterator[list[pa.Array]]:
    """Cut several columns of texts alike, into slices of about ``size`` bytes together; each row stays whole."""
    ends = np.cumsum(sum(pc.fill_null(pc.binary_length(c), 0).to_numpy(zero_copy_only=False).astype(np.int64) for c in columns))
    start = 0
    while start < len(ends):
        stop = int(np.searchsorted(ends, (ends[start - 1] if start else 0) + size, side="right"))
        stop = max(stop, start + 1)
        yield [c.slice(start, stop - start) for c in columns]
        start = stop


def hash_words(vocabulary: list[str]) -> np.ndarray:
    """64-bit hashes of words, the same in every process."""
    return np.fromiter((xxhash.xxh3_64_intdigest(w) for w in vocabulary), np.uint64, len(vocabulary))
