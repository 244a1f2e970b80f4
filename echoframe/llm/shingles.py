"""Word shingles of documents and their min-max signatures."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from echoframe.llm.text import hash_words, text_slices, word_batch

WINDOW = 5
PERMUTATIONS = 64
_random = np.random.default_rng(20)
MULTIPLIERS = _random.integers(1, 1 << 63, PERMUTATIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class ShingleSets(NamedTuple):
    """Distinct shingle hashes in order, ``hashes[edges[i]:edges[i + 1]]`` of text i."""

    hashes: np.ndarray
    edges: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def shingle_sets(texts: pa.Array) -> ShingleSets:
    """Sets of all runs of five lower-case words; shorter texts have their whole word sequence, texts without words nothing."""
    batch = word_batch(texts, lower=True)
    words = hash_words(batch.vocabulary)[batch.codes]
    n = len(words)
    text = np.repeat(np.arange(len(texts)), batch.counts)
    place = np.arange(n) - np.repeat(batch.offsets[:-1], batch.counts)
    left = np.repeat(batch.counts, batch.counts) - place
    rolled = np.zeros(n, np.uint64)
    for k in range(min(WINDOW, n)):
        inside = left[:n - k] > k if k else slice(None)
        shifted = words[k:][inside]
        target = rolled[:n - k]
        target[inside] = mix(target[inside] + shifted + np.uint64(k + 1))
    starts = (left >= WINDOW) | (place == 0)
    hashes, text = rolled[starts], text[starts]
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return ShingleSets(hashes[new], np.searchsorted(text[new], np.arange(len(texts) + 1)))


def signatures(sets: ShingleSets) -> np.ndarray:
    """Smallest and largest value of each permutation as 32-bit numbers; one row of 2 * ``PERMUTATIONS`` per non-empty set."""
    starts = sets.edges[:-1][np.diff(sets.edges) > 0]
    out = np.empty((len(starts), 2 * PERMUTATIONS), np.uint32)
    if len(starts):
        for k, factor in enumerate(MULTIPLIERS):
            values = ((sets.hashes * factor) >> np.uint64(32)).astype(np.uint32)
            out[:, k] = np.minimum.reduceat(values, starts)
            out[:, PERMUTATIONS + k] = np.maximum.reduceat(values, starts)
    return out


def sliced_sets(texts: pa.Array) -> Iterator[ShingleSets]:
    """Shingle sets of a batch, slice by slice."""
    return map(shingle_sets, text_slices(texts))
