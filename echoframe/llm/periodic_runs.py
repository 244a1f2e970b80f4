"""Runs of words that repeat with a fixed period, found with suffix trees.

A run of at least four periods begins, at one of its first words, a Lyndon word as long as the
period: the longest one starting there, in the order of the suffixes or in the opposite order.
This gives two candidates per word.  How far a candidate's period holds is the longest common
extension of two positions: the depth of the lowest common ancestor of two leaves in the text's
suffix tree, and in the tree of the reversed text for the way back.

Trees are built one word at a time (Ukkonen).  A tour around a tree notes the lowest node between
neighbouring leaves; tables of minima over spans of 1, 2, 4, ... leaves answer each query in constant time.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from echoframe.llm.text import text_slices, word_batch

LEAST_LENGTH, LEAST_PERIODS = 6, 4
FOUND = "runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"


class SuffixTree(NamedTuple):
    """Children of each inner node by first word (an inner node, or ``~start`` of a leaf's suffix), and depths in words; node 0 is the root."""

    children: list[dict[int, int]]
    depths: list[int]


def suffix_tree(text: list[int]) -> SuffixTree:
    """The tree of all suffixes of a text that ends with a word found nowhere else in it."""
    children, depths, starts, links = [{}], [0], [0], [0]
    node = suffix = 0
    for end, word in enumerate(text):
        unlinked = 0
        # The text from ``suffix`` to ``end`` is in the tree, and its path passes ``node``.
        while suffix <= end:
            edge = suffix + depths[node]
            below = children[node]
            if edge == end:
                if unlinked:
                    links[unlinked] = node
                    unlinked = 0
                if word in below:
                    break
                below[word] = ~suffix
            else:
                first = text[edge]
                child = below[first]
                if child < 0:
                    start = ~child
                elif depths[child] <= end - suffix:
                    node = child
                    continue
                else:
                    start = starts[child]
                other = text[start + end - suffix]
                if other == word:
                    if unlinked:
                        links[unlinked] = node
                    break
                split = below[first] = len(children)
                children.append({other: child, word: ~suffix})
                depths.append(end - suffix)
                starts.append(start)
                links.append(0)
                if unlinked:
                    links[unlinked] = split
                unlinked = split
            suffix += 1
            node = links[node]
    return SuffixTree(children, depths)


def leaf_tour(tree: SuffixTree) -> tuple[list[int], list[int]]:
    """Suffixes in order, and for each the depth of the lowest common ancestor with the one before."""
    children, depths = tree
    suffixes, lowest, nodes, above = [], [], [0], [0]
    while nodes:
        node, low = nodes.pop(), above.pop()
        if node < 0:
            suffixes.append(~node)
            lowest.append(low)
        else:
            below = children[node]
            nodes += [below[word] for word in sorted(below, reverse=True)]
            above += [depths[node]] * (len(below) - 1)
            above.append(low)
    return suffixes, lowest


class Extensions:
    """Longest common extensions of positions in several texts, each given by its suffix tree."""

    def __init__(self) -> None:
        self.ranks, self.lowest, self.size = [], [], 0

    def add(self, text: list[int]) -> np.ndarray:
        """Take a text (which ends with a word of its own) and return the places of its suffixes in their order."""
        suffixes, lowest = leaf_tour(suffix_tree(text))
        ranks = np.empty(len(text), np.int64)
        ranks[suffixes] = np.arange(len(text))
        self.ranks.append(ranks + self.size)
        self.lowest.append(np.array(lowest, np.int32))
        self.size += len(text)
        return ranks

    def common(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Number of equal words from two different positions on; positions count over all texts taken."""
        if not len(left):
            return np.zeros(0, np.int64)
        ranks, table = np.concatenate(self.ranks), np.concatenate(self.lowest)
        a, b = ranks[left], ranks[right]
        a, b = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp((b - a).astype(np.float64))[1] - 1
        out, span = np.empty(len(a), np.int64), 1
        for k in range(level.max() + 1):
            now = level == k
            out[now] = np.minimum(table[a[now]], table[b[now] - span])
            table = np.minimum(table[:-span], table[span:])
            span *= 2
        return out


def longest_lyndon_words(ranks: list[int]) -> list[int]:
    """Length of the longest Lyndon word at each position, in that of the two opposite orders in which it is longer than one word.

    It ends where the next suffix that comes earlier in the order begins.  0 if that is behind the text's end.
    """
    n = len(ranks) - 1
    lower, higher, out = [n + 1] * (n + 1), [n + 1] * (n + 1), [0] * n
    for i in range(n - 1, -1, -1):
        rank, at = ranks[i], i + 1
        if ranks[at] < rank:
            lower[i] = at
            while at <= n and ranks[at] < rank:
                at = higher[at]
            higher[i] = at
        else:
            higher[i] = at
            while ranks[at] > rank:
                at = lower[at]
            lower[i] = at
        out[i] = at - i if at <= n else 0
    return out


def find_runs(codes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, first word, length and period of all runs, by text, start and period; text i has ``codes[offsets[i]:offsets[i + 1]]``."""
    forward, periods, words = Extensions(), [], codes.tolist()
    for a, b in zip(offsets.tolist(), offsets[1:].tolist()):
        periods.append(longest_lyndon_words(forward.add(words[a:b] + [-1]).tolist()))
        periods[-1].append(0)
    counts = np.diff(offsets)
    text = np.repeat(np.arange(len(counts)), counts + 1)
    start = np.concatenate([[0], np.cumsum(counts + 1)])
    place = np.arange(len(text))
    period = np.fromiter((p for part in periods for p in part), np.int64, len(text))
    text, place, period = np.tile(text, 2), np.tile(place, 2), np.concatenate([np.ones_like(period), period])

    def keep(chosen: np.ndarray) -> None:
        nonlocal text, place, period
        text, place, period = text[chosen], place[chosen], period[chosen]

    # The word begins within the first period of its run, so three of four periods or more lie ahead.
    keep((period > 0) & (place + (LEAST_PERIODS - 1) * period < start[text + 1]))
    ahead = forward.common(place, place + period)
    long = ahead >= (LEAST_PERIODS - 2) * period
    keep(long)
    end = (place + period + ahead[long])
    backward, mirrored = Extensions(), np.zeros(len(counts), np.int64)
    for t in np.unique(text).tolist():
        mirrored[t] = backward.size + counts[t]
        backward.add(words[offsets[t]:offsets[t + 1]][::-1] + [-1])
    # In the reversed text the word before a position begins what lies behind it.
    at = mirrored[text] - (place - start[text])
    begin = place - backward.common(at, at - period)
    runs = np.unique(np.stack([text, begin - start[text], period, end - begin]), axis=1)
    text, begin, period, length = runs[:, runs[3] >= np.maximum(LEAST_LENGTH, LEAST_PERIODS * runs[2])]
    return text, begin, length, period


def collapse_slice(texts: pa.Array) -> pa.Array:
    batch = word_batch(texts)
    text, start, length, period = find_runs(batch.codes, batch.offsets)
    inside = np.zeros(len(batch.codes) + 1, np.int64)
    np.add.at(inside, batch.offsets[text] + start + period, 1)
    np.add.at(inside, batch.offsets[text] + start + length, -1)
    kept = np.cumsum(inside)[:-1] == 0
    before = np.concatenate([[0], np.cumsum(kept)])[batch.offsets]
    words = pa.array(batch.vocabulary, pa.large_string()).take(pa.array(batch.codes[kept]))
    collapsed = pc.binary_join(pa.LargeListArray.from_arrays(pa.array(before, pa.int64()), words), pa.scalar(" ", pa.large_string()))
    runs = pa.StructArray.from_arrays([pa.array(v, pa.int64()) for v in (start, length, period)], ["start", "length", "period"])
    edges = pa.array(np.searchsorted(text, np.arange(len(texts) + 1)), pa.int32())
    return pa.StructArray.from_arrays([pa.ListArray.from_arrays(edges, runs), collapsed.cast(pa.string())], ["runs", "collapsed"])


def collapse_runs(docs: DataFrame, text: str = "text", to: str = "periodic") -> DataFrame:
    """Find all runs of six words or more that hold their period four times or more, and keep the first period of each.

    Adds the column ``to``, a struct of ``runs`` (``start``, ``length`` and ``period`` in words, by start
    and period) and ``collapsed`` (the words left, joined by one space); a column of that name is replaced,
    all others stay.  NULL, empty and blank texts have no runs and collapse to an empty text.  Every row is worked
    on alone, so equal rows get equal results.  A text needs about 400 bytes of memory per word.
    """
    def collapse(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([collapse_slice(part) for part in text_slices(texts)])

    return docs.withColumn(to, F.arrow_udf(collapse, FOUND)(F.col(text)))


def longest_run(runs: Column) -> Column:
    """The run of greatest length, of equals the one that starts first, then that of the smallest period; NULL without runs."""
    ordered = F.transform(runs, lambda r: F.struct(-r["length"], r["start"], r["period"], r.alias("run")))
    return F.array_min(ordered)["run"]


def describe_runs(docs: DataFrame) -> DataFrame:
    """One row per document with its number of runs, its longest run, and digests of all runs and of the collapsed text.

    Columns: ``doc_id``, ``n_runs``, ``start``, ``length``, ``period``, ``exponent_milli`` (thousandths of periods
    that the run is long), ``runs_sha256`` (of a line ``start,length,period`` per run) and ``collapsed_sha256``.
    """
    found = collapse_runs(docs.select("doc_id", "text")).select("doc_id", "periodic.*")
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n")))
    best = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest_run(F.col("runs")).alias("best"),
                        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
                        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
    return best.select("doc_id", "n_runs", "best.start", "best.length", "best.period",
                       F.expr("best.length * 1000 div best.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
