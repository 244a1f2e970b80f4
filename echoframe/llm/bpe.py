"""Byte-level BPE encoding and decoding of whole documents.

A short word is encoded by holding its parts and the merge ranks of adjacent parts in two
contiguous arrays: the smallest rank is searched, the boundary behind it deleted, and the two
neighbouring ranks are looked up again, until no adjacent parts can merge.  All distinct words
of one length take these steps together, one row each, because every step shortens every
remaining row by one part.  Long words use a heap with the same order of merges, so a text
without spaces stays near-linear.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from echoframe.llm.text import bound_batches, read_documents, text_slices

# Pieces of a text that are encoded on their own: contractions, letters, numbers and signs with at most one leading space, white space.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
# A text with none of these can be cut before each space without changing its pieces.
UNEVEN_SPACES = regex.compile(r" (?:\p{White_Space}|\Z)|\p{White_Space} ")
SHORT_WORD = 64


def byte_symbols() -> dict[str, int]:
    """Characters that stand for bytes in the vocabulary: printable bytes stand for themselves, the others for 256, 257, ..."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def gather(values: np.ndarray, edges: np.ndarray, picks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join the runs ``values[edges[p]:edges[p + 1]]`` of all picks in order; also return where each run begins and ends."""
    lengths = (edges[1:] - edges[:-1])[picks]
    ends = np.concatenate([[0], np.cumsum(lengths)])
    return values[np.arange(ends[-1]) + np.repeat(edges[:-1][picks] - ends[:-1], lengths)], ends


class BpeCodec:
    """Encoder and decoder of one vocabulary file (JSON with ``model.vocab``, ``model.merges`` and ``added_tokens``)."""

    def __init__(self, content: bytes):
        spec = json.loads(content)
        symbols = byte_symbols()

        def raw(token: str) -> bytes:
            return bytes(symbols[c] for c in token)

        self.ids = {raw(t): i for t, i in spec["model"]["vocab"].items()}
        merges = [tuple(map(raw, m.split(" ") if isinstance(m, str) else m)) for m in spec["model"]["merges"]]
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: b for b, i in self.ids.items()} | {i: t.encode() for t, i in self.added.items()}
        by_length = sorted(self.added, key=len, reverse=True)
        self.added_pattern = re.compile("(" + "|".join(map(re.escape, by_length)) + ")") if by_length else None

        self.byte_ids = np.array([self.ids[bytes([b])] for b in range(256)])
        self.merged_ids = np.array([self.ids[a + b] for a, b in merges])
        pairs = np.array([self.ids[a] << 32 | self.ids[b] for a, b in merges])
        self.pair_order = np.argsort(pairs)
        self.sorted_pairs = np.append(pairs[self.pair_order], np.iinfo(np.int64).max)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge ranks of adjacent parts; the number of merges where they don't merge."""
        pairs = left << 32 | right
        at = np.searchsorted(self.sorted_pairs, pairs)
        found = self.sorted_pairs[at] == pairs
        return np.where(found, self.pair_order[np.where(found, at, 0)], len(self.merged_ids))

    def merge_short(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words of one length, one word after the other, and where each word's ids begin and end."""
        parts = self.byte_ids[np.frombuffer(b"".join(words), np.uint8).reshape(len(words), -1)]
        ranks = self.pair_ranks(parts[:, :-1], parts[:, 1:])
        rows, counts, done = np.arange(len(words)), np.zeros(len(words), np.int64), []
        while len(rows):
            width = parts.shape[1]
            low = ranks.argmin(axis=1) if width > 1 else np.zeros(len(rows), np.int64)
            rank = ranks[np.arange(len(rows)), low] if width > 1 else np.full(len(rows), len(self.merged_ids))
            final = rank == len(self.merged_ids)
            counts[rows[final]] = width
            done.append((rows[final], parts[final]))
            rows, parts, ranks, low, rank = rows[~final], parts[~final], ranks[~final], low[~final], rank[~final]
            if not len(rows):
                break
            each, column = np.arange(len(rows)), np.arange(width - 1)
            parts = np.where(column <= low[:, None], parts[:, :-1], parts[:, 1:])
            parts[each, low] = self.merged_ids[rank]
            ranks = np.where(column[:-1] < low[:, None], ranks[:, :-1], ranks[:, 1:])
            for at in (low, low - 1):
                inside = (at >= 0) & (at < width - 2)
                r, c = each[inside], at[inside]
                ranks[r, c] = self.pair_ranks(parts[r, c], parts[r, c + 1])
        edges = np.concatenate([[0], np.cumsum(counts)])
        ids = np.empty(edges[-1], np.int32)
        for rows, parts in done:
            ids[edges[rows][:, None] + np.arange(parts.shape[1])] = parts
        return ids, edges

    def merge_long(self, word: bytes) -> list[bytes]:
        """The same merges in the same order, with a heap of (rank, start) and links between parts."""
        n = len(word)
        end = list(range(1, n + 1))
        previous = list(range(-1, n - 1))
        alive = [True] * n
        heap: list[tuple[int, int, int, int]] = []

        def push(i: int) -> None:
            j = end[i]
            if j < n and (rank := self.ranks.get((word[i:j], word[j:end[j]]))) is not None:
                heapq.heappush(heap, (rank, i, j, end[j]))

        for i in range(n - 1):
            push(i)
        while heap:
            _, i, j, k = heapq.heappop(heap)
            if not alive[i] or end[i] != j or not alive[j] or end[j] != k:
                continue
            alive[j] = False
            end[i] = k
            if k < n:
                previous[k] = i
            push(i)
            if previous[i] >= 0:
                push(previous[i])
        return [word[i:end[i]] for i in range(n) if alive[i]]

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct pieces, one piece after the other, and where each one's ids begin and end."""
        raw = [w.encode() for w in words]
        lengths = np.fromiter(map(len, raw), np.int64, len(raw))
        ids, counts, order = [], [], []
        for length in np.unique(lengths):
            rows = np.flatnonzero(lengths == length)
            if length <= SHORT_WORD:
                part, edges = self.merge_short([raw[r] for r in rows])
                counts.append(np.diff(edges))
                ids.append(part)
            else:
                merged = [self.merge_long(raw[r]) for r in rows]
                counts.append(np.array(list(map(len, merged))))
                ids.append(np.array([self.ids[p] for parts in merged for p in parts], np.int32))
            order.append(rows)
        if not order:
            return np.empty(0, np.int32), np.zeros(1, np.int64)
        edges = np.concatenate([[0], np.cumsum(np.concatenate(counts))])
        return gather(np.concatenate(ids), edges, np.argsort(np.concatenate(order)))

    def encode_batch(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of whole texts, one text after the other, and where each text's ids begin and end.

        Strings of added tokens in a text become those tokens.
        """
        chunks: dict[str, int] = {}
        sequence, counts = [], []
        for text in texts:
            before = len(sequence)
            for part in self.added_pattern.split(text or "") if self.added_pattern else [text or ""]:
                if part in self.added or UNEVEN_SPACES.search(part):
                    sequence.append(chunks.setdefault(part, len(chunks)))
                elif part:
                    first, *rest = part.replace(" ", "\0 ").split("\0") if "\0" not in part else [part]
                    sequence.append(chunks.setdefault(first, len(chunks)))
                    sequence += [chunks.setdefault(c, len(chunks)) for c in rest]
            counts.append(len(sequence) - before)
        pieces: dict[str, int] = {}
        in_chunks, sizes = [], []
        for chunk in chunks:
            found = [chunk] if chunk in self.added else PIECES.findall(chunk)
            in_chunks += [pieces.setdefault(p, len(pieces)) for p in found]
            sizes.append(len(found))
        ids, edges = self.encode_words(list(pieces))
        for token in self.added.keys() & pieces.keys():
            at = pieces[token]
            ids = np.concatenate([ids[:edges[at]], [self.added[token]], ids[edges[at + 1]:]])
            edges = edges - np.where(np.arange(len(edges)) > at, edges[at + 1] - edges[at] - 1, 0)
        ids, ends = gather(ids, edges, np.array(in_chunks, np.int64))
        edges = ends[np.concatenate([[0], np.cumsum(np.array(sizes, np.int64))])]
        ids, ends = gather(ids, edges, np.array(sequence, np.int64))
        return ids.astype(np.int32), ends[np.concatenate([[0], np.cumsum(np.array(counts, np.int64))])]

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.tokens.__getitem__, ids.tolist())).decode("utf-8", errors="replace")


@lru_cache(maxsize=2)
def codec(content: bytes) -> BpeCodec:
    return BpeCodec(content)


def share_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Send the vocabulary file (a few MB) to the executors, which need not see the path."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encode_texts(bpe: BpeCodec, texts: pa.Array) -> pa.ListArray:
    """Token ids of every text of a batch, worked on in slices."""
    slices = [bpe.encode_batch(part.to_pylist()) for part in text_slices(texts, 1 << 20)]
    lengths = np.concatenate([np.zeros(1, np.int64), *(np.diff(edges) for _, edges in slices)])
    return pa.ListArray.from_arrays(pa.array(np.cumsum(lengths), pa.int32()),
                                    pa.array(np.concatenate([np.empty(0, np.int32), *(ids for ids, _ in slices)])))


def decode_ids(bpe: BpeCodec, ids: pa.Array) -> pa.Array:
    return pa.array((bpe.decode(v.values.to_numpy(zero_copy_only=False)) if v.is_valid else "" for v in ids), pa.string())


def encode_documents(docs: DataFrame, vocabulary: Broadcast, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add the column ``ids`` (array of int) with the token ids of every whole text; NULL and empty texts get an empty array."""
    bound_batches(docs.sparkSession)

    @F.arrow_udf("array<int>")
    def encode(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = codec(vocabulary.value)
        for batch in texts:
            yield encode_texts(bpe, batch)

    return docs.withColumn(ids, encode(F.col(text)))


def decode_documents(docs: DataFrame, vocabulary: Broadcast, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Add the column ``text`` with the text that the ids stand for; bytes that are no UTF-8 become U+FFFD, NULL ids an empty text."""
    bound_batches(docs.sparkSession)

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = codec(vocabulary.value)
        for batch in batches:
            yield decode_ids(bpe, batch)

    return docs.withColumn(text, decode(F.col(ids)))


def round_trip_documents(docs: DataFrame, vocabulary: Broadcast, text: str = "text", ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """Add the columns of :func:`encode_documents` and :func:`decode_documents` in one pass.

    A task then needs one Python worker with one copy of the vocabulary instead of two.
    """
    bound_batches(docs.sparkSession)

    @F.arrow_udf("struct<ids: array<int>, decoded: string>")
    def encode_and_decode(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = codec(vocabulary.value)
        for batch in texts:
            found = encode_texts(bpe, batch)
            yield pa.StructArray.from_arrays([found, decode_ids(bpe, found)], ["ids", "decoded"])

    both = docs.withColumn("_round_trip", encode_and_decode(F.col(text)))
    return both.withColumns({ids: F.col("_round_trip.ids"), decoded: F.col("_round_trip.decoded")}).drop("_round_trip")


def tokenize_documents(spark: SparkSession, tables_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Encode and decode every document and return digests that show what was stored.

    Columns: ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by commas) and
    ``decoded_sha256`` (of the decoded text).  The vocabulary defaults to ``byte_bpe_50k.json``
    in the folder that the environment variable TOKENIZER_DIR names.
    """
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    vocabulary = share_vocabulary(spark, path)
    docs = read_documents(spark, tables_dir).select("doc_id", "text")
    coded = round_trip_documents(docs, vocabulary)
    return coded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
