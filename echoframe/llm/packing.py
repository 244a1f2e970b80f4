"""Packing tokenized documents into sequences of one length with little padding.

Documents longer than a sequence are cut into whole sequences and a remainder; shorter ones stay
whole.  What is left are pieces of many lengths.  Each sequence takes the longest piece left and
the multiset of other pieces that comes closest to filling the rest (minimum bin slack).  The
reachable sums are bits of one number: adding pieces of a length is a shift, and going back
through the steps tells how many pieces of each length were used.  The same choice is repeated
for as long as there are enough pieces of these lengths.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from echoframe.llm.bpe import byte_symbols, gather, share_vocabulary
from echoframe.llm.text import read_documents, text_slices, word_batch

CAPACITY = 2048
END_OF_DOCUMENT = 1
#: Pieces are packed in blocks of about so many bytes or rows; what fills no sequence goes to the next block.
BLOCK_BYTES, BLOCK_ROWS = 64 << 20, 1 << 17
#: Words whose ids a task keeps, about 200 MB.
KNOWN_WORDS = 1_000_000
# Words of printable ASCII and accented Latin letters, and the pieces that are encoded on their own.
LATIN = re.compile("[!-~À-ÖØ-öø-ÿ]+")
LATIN_PIECES = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+")
PIECES = "doc_id long, start long, length long, doc_tokens long, ids binary"


class WordEncoder:
    """Ids of words, which are kept for later texts until there are ``KNOWN_WORDS``.

    Words of Latin letters are cut into the vocabulary's pieces here, as most of these are known from
    other words; the library's model merges the rest.  All other words go through the library as a whole.
    """

    def __init__(self, content: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(content.decode())
        self.model = self.tokenizer.model
        self.symbols = {byte: symbol for symbol, byte in byte_symbols().items()}
        self.known: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    def merge(self, piece: str) -> bytes:
        found = self.pieces[piece] = np.array([t.id for t in self.model.tokenize("".join(map(self.symbols.__getitem__, piece.encode())))], "<u4").tobytes()
        return found

    def encode(self, words: list[str]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of every word."""
        if len(self.known) + len(self.pieces) > KNOWN_WORDS:
            self.known.clear()
            self.pieces.clear()
        known, pieces, others = self.known, self.pieces, []
        for word in words:
            if word not in known:
                if LATIN.fullmatch(word) and "<|" not in word:
                    known[word] = b"".join([pieces.get(p) or self.merge(p) for p in LATIN_PIECES.findall(word.lower())])
                else:
                    others.append(word)
        for word, found in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            known[word] = np.array(found.ids, "<u4").tobytes()
        return [known[w] for w in words]


@lru_cache(maxsize=1)
def encoder(content: bytes) -> WordEncoder:
    return WordEncoder(content)


def token_ids(texts: pa.Array, content: bytes, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts, each followed by ``end``, and where each text's ids begin and end.

    White space separates words before anything else in the vocabulary's rules, so distinct words are encoded once.
    """
    batch = word_batch(texts)
    found = encoder(content).encode(batch.vocabulary) + [end.to_bytes(4, "little")]
    word_edges = np.concatenate([[0], np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) // 4)])
    sequence = np.insert(batch.codes.astype(np.int64), batch.offsets[1:], len(found) - 1)
    ids, ends = gather(np.frombuffer(b"".join(found), "<u4"), word_edges, sequence)
    return ids, ends[batch.offsets + np.arange(len(batch.offsets))]


def cut_documents(docs: DataFrame, vocabulary: Broadcast, capacity: int = CAPACITY, end: int = END_OF_DOCUMENT) -> DataFrame:
    """Token ids of all documents in pieces of at most ``capacity`` tokens.

    Columns: ``doc_id``, ``start`` (the document's tokens before the piece), ``length``, ``doc_tokens``
    and ``ids`` (little-endian unsigned 32-bit numbers).  Every document ends with the id ``end``;
    NULL and empty texts are this id alone.  Rows with equal ids are cut each on its own; other columns are left out.
    The vocabulary must split texts at white space, and drop it.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in text_slices(batch.column(1)):
                ids, edges = token_ids(texts, vocabulary.value, end)
                tokens = np.diff(edges)
                pieces = -(-tokens // capacity)
                doc = np.repeat(np.arange(len(texts)), pieces)
                start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * capacity
                length = np.minimum(capacity, tokens[doc] - start)
                offsets = np.append(edges[doc] + start, edges[-1]).astype(np.int32) * 4
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(done, len(texts)).take(pa.array(doc)), pa.array(start), pa.array(length), pa.array(tokens[doc]),
                     pa.BinaryArray.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(offsets), pa.py_buffer(ids)])],
                    ["doc_id", "start", "length", "doc_tokens", "ids"])
                done += len(texts)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def fullest_window(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """Number of pieces of each length that, with the longest piece, come closest to ``capacity``; ``counts`` is ordered from long to short."""
    reached, steps = 1, []
    for length, count in counts.items():
        if not steps:
            reached, count = 1 << length, count - 1
            steps.append((length, 1, 0))
        left = min(count, (capacity - steps[0][0]) // length)
        steps.append((length, left, reached))
        copies = 1
        while left > 0:
            reached |= reached << length * min(copies, left)
            left -= copies
            copies *= 2
        reached &= (2 << capacity) - 1
        if reached >> capacity:
            break
    total, used = reached.bit_length() - 1, {steps[0][0]: 1}
    for length, _, before in reversed(steps[1:]):
        while not before >> total & 1:
            total -= length
            used[length] = used.get(length, 0) + 1
    return used


def fill_windows(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Window and offset of every piece, and the tokens in each window."""
    order = np.argsort(-lengths, kind="stable")
    sizes, first, counts = np.unique(-lengths[order], return_index=True, return_counts=True)
    counts, place = dict(zip((-sizes).tolist(), counts.tolist())), dict(zip((-sizes).tolist(), first.tolist()))
    window, offset, filled = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), []
    while counts:
        used, before, done = fullest_window(counts, capacity), 0, len(filled)
        times = min(counts[length] // copies for length, copies in used.items())
        for length, copies in used.items():
            rows = order[place[length]:place[length] + times * copies]
            window[rows] = np.repeat(np.arange(done, done + times), copies)
            offset[rows] = np.tile(before + length * np.arange(copies), times)
            before += length * copies
            place[length] += times * copies
            counts[length] -= times * copies
            if not counts[length]:
                del counts[length]
        filled += [before] * times
    return window, offset, np.array(filled, np.int64)


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (in the sequence, without gaps from 0) to pieces of 1 to ``capacity`` tokens.

    Needs ``doc_id``, ``start`` and ``length``; further columns stay, those with the two new names are replaced.
    Pieces are dealt to tasks by document and position and packed there in blocks, so at most
    a few sequences per task are padded.  Reruns over the same pieces agree.
    """
    pieces = pieces.drop("sequence_id", "offset")
    schema = StructType(pieces.schema.fields).add("sequence_id", LongType()).add("offset", LongType())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, sequences, waiting = TaskContext.get().partitionId() << 40, 0, []

        def packed(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal sequences, waiting
            rows = pa.Table.from_batches(waiting).combine_chunks()
            window, offset, filled = fill_windows(rows["length"].to_numpy(), capacity)
            ready = (filled == capacity)[window]
            if last or 2 * ready.sum() < len(ready):
                ready[:] = True
            number = task + sequences + window
            sequences += len(filled)
            out = rows.append_column("sequence_id", pa.array(number)).append_column("offset", pa.array(offset)).filter(pa.array(ready))
            waiting = rows.filter(pa.array(~ready)).to_batches()
            yield from out.to_batches(max_chunksize=10000)

        for batch in batches:
            waiting.append(batch)
            if sum(b.nbytes for b in waiting) > BLOCK_BYTES or sum(map(len, waiting)) > BLOCK_ROWS:
                yield from packed(last=False)
        if sum(map(len, waiting)):
            yield from packed(last=True)

    dealt = pieces.repartition("doc_id", "start").sortWithinPartitions("doc_id", "start", "length")
    return dealt.mapInArrow(pack, schema)


def join_sequences(packed: DataFrame, capacity: int = CAPACITY, padding: int = 0) -> DataFrame:
    """One row per sequence: ``sequence_id``, ``n_tokens`` and ``ids``, filled up to ``capacity`` with the id ``padding``.

    Sequences whose length is a power of two stay as they are.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    whole = packed.groupBy("sequence_id").agg(F.sum("length").alias("n_tokens"), parts.alias("parts"))
    joined = F.aggregate("parts", F.lit(b""), lambda ids, part: F.concat(ids, part["ids"]))
    power = F.expr("bit_count(n_tokens) = 1")
    filling = F.unhex(F.repeat(F.lit(padding.to_bytes(4, "little").hex()), F.when(power, 0).otherwise(capacity - F.col("n_tokens")).cast("int")))
    return whole.select("sequence_id", "n_tokens", F.concat(joined, filling).alias("ids"))


def pack_documents(spark: SparkSession, tables_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Pack all documents of a folder and return one row per piece.

    Columns: ``doc_id``, ``start``, ``length``, ``ids_crc32`` (of the ids as little-endian unsigned 32-bit
    numbers), ``doc_tokens``, ``sequence_id`` and ``offset``.  The vocabulary defaults to
    ``word_bpe_49k.json`` in the folder that the environment variable TOKENIZER_DIR names.
    """
    vocabulary = share_vocabulary(spark, vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces = cut_documents(read_documents(spark, tables_dir), vocabulary)
    narrow = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return pack_pieces(narrow)
