"""Remove text that repeats earlier text of the corpus, at a length of 100 bytes.

1. All texts are cut into segments whose keys are equal where 100-byte strings are equal.
   A bit filter of fixed size keeps the keys that occur more than once.
2. Segments with such keys are dealt out by key.  Whole copies of a segment are settled by
   comparing digests; copies inside one batch never leave it.
3. Among different segments, equal strings are found by merging the Burrows-Wheeler
   transforms of the batches they come from.  All but the earliest of equal strings are removed.

Earlier means a smaller ``doc_id``, or an earlier start in the same document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from echoframe.llm.marks import bit_marks, is_marked
from echoframe.llm.merged_bwt import equal_strings
from echoframe.llm.segments import LENGTH, cut
from echoframe.llm.text import read_documents, text_slices
from echoframe.session import checkpoint_root, shuffle_partitions

#: Size of the filter of repeated keys.  A fuller filter lets more segments through and changes no result.
FILTER_BYTES = 16 << 20
SLICE = 2 << 20
#: Bytes of segments whose transforms are merged at once.
MERGED = 1 << 20
SPAN = "doc_id long, start long, windows long"


def joined_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of texts one behind the other, and where each one begins and ends."""
    binary = pc.fill_null(texts, "").cast(pa.large_binary())
    return np.frombuffer(b"".join(binary.to_pylist()), np.uint8), np.concatenate([[0], np.cumsum(pc.binary_length(binary).to_numpy(zero_copy_only=False))])


def by_bucket(keys: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """Bucket numbers with the rows whose keys belong there."""
    bucket = (keys % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    found, first = np.unique(bucket[order], return_index=True)
    yield from zip(found.tolist(), np.split(order, first[1:]))


def repeated_keys(docs: DataFrame, buckets: int) -> Broadcast:
    """Filter of keys that occur in several segments: per bucket a row of bits."""
    bits = FILTER_BYTES * 8 // buckets // 8 * 8

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(0), SLICE):
                keys, counts = np.unique(cut(*joined_bytes(texts)).keys, return_counts=True)
                keys = np.repeat(keys, np.minimum(counts, 2))
                rows = [(b, keys[r].tobytes()) for b, r in by_bucket(keys, buckets)]
                yield pa.RecordBatch.from_arrays([pa.array([b for b, _ in rows], pa.int64()), pa.array([k for _, k in rows], pa.binary())], ["bucket", "keys"])

    def mark(group: pd.DataFrame) -> pd.DataFrame:
        keys, counts = np.unique(np.frombuffer(b"".join(group["keys"]), np.uint64), return_counts=True)
        flags = np.zeros(bits, bool)
        flags[(keys[counts > 1] // np.uint64(buckets) % np.uint64(bits)).astype(np.int64)] = True
        return pd.DataFrame({"bucket": [group.bucket.iloc[0]], "bits": [np.packbits(flags).tobytes()]})

    rows = docs.select("text").mapInArrow(gather, "bucket long, keys binary").groupBy("bucket").applyInPandas(mark, "bucket long, bits binary").collect()
    table = np.zeros((buckets, bits // 8), np.uint8)
    for r in rows:
        table[r.bucket] = np.frombuffer(r.bits, np.uint8)
    return docs.sparkSession.sparkContext.broadcast(table)


def later_copies(doc: np.ndarray, start: np.ndarray, same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which places come later than another with the same value, and one earliest place of each value."""
    order = np.lexsort((start, doc, same))
    new = np.ones(len(order), bool)
    new[1:] = same[order][1:] != same[order][:-1]
    first = order[new][np.cumsum(new) - 1]
    later = np.zeros(len(order), bool)
    later[order] = (doc[order] != doc[first]) | (start[order] != start[first])
    return later, order[new]


def as_runs(doc: np.ndarray, start: np.ndarray, windows: np.ndarray) -> pd.DataFrame:
    """Join windows that follow each other in a document."""
    order = np.lexsort((start, doc))
    doc, start, windows = doc[order], start[order], windows[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + windows[:-1])
    at = np.flatnonzero(new)
    return pd.DataFrame({"doc_id": doc[at], "start": start[at], "windows": np.add.reduceat(windows, at) if len(at) else windows})


def suspicious_segments(docs: DataFrame, known: Broadcast) -> DataFrame:
    """Segments that may repeat, one row per batch and bucket, and in bucket -1 the runs that are copies within a batch."""
    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = known.value
        buckets, width = table.shape[0], table.shape[1] * 8
        for batch in batches:
            ids, begin = batch.column(0).to_numpy(zero_copy_only=False), 0
            for texts in text_slices(batch.column(1), SLICE):
                data, edges = joined_bytes(texts)
                found = cut(data, edges)
                bit = (found.keys // np.uint64(buckets) % np.uint64(width)).astype(np.int64)
                hit = found.loops | ((table[(found.keys % np.uint64(buckets)).astype(np.int64), bit >> 3] >> (7 - (bit & 7)).astype(np.uint8)) & 1 > 0)
                keys, at, windows, loops = (column[hit] for column in found)
                text = np.searchsorted(edges, at, side="right") - 1
                doc, start = ids[begin + text].astype(np.int64), at - edges[text]
                begin += len(texts)
                raw = data.tobytes()
                digests = np.fromiter((xxhash.xxh3_64_intdigest(raw[a:a + w + LENGTH - 1], seed=w) for a, w in zip(at.tolist(), windows.tolist())), np.uint64, len(at))
                later, first = later_copies(doc, start, digests)
                runs = as_runs(doc[later], start[later], windows[later])
                rows = [(-1, b"", *(runs[c].to_numpy(np.int64).tobytes() for c in ("doc_id", "start", "windows")), b"", b"", b"")] if len(runs) else []
                for b, r in by_bucket(keys[first], buckets):
                    r = first[r]
                    rows.append((b, keys[r].tobytes(), doc[r].tobytes(), start[r].tobytes(), windows[r].tobytes(), digests[r].tobytes(), loops[r].tobytes(),
                                 b"".join([raw[a:a + w + LENGTH - 1] for a, w in zip(at[r].tolist(), windows[r].tolist())])))
                columns = list(zip(*rows)) or [()] * 8
                yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), *(pa.array(c, pa.binary()) for c in columns[1:])],
                                                 ["bucket", "keys", "doc", "start", "windows", "digests", "loops", "data"])

    return docs.select("doc_id", "text").mapInArrow(select, "bucket long, keys binary, doc binary, start binary, windows binary, digests binary, loops binary, data binary")


def compare_segments(group: pd.DataFrame) -> pd.DataFrame:
    """Runs of windows in one bucket that repeat earlier ones."""
    read = lambda c, kind=np.int64: np.frombuffer(b"".join(group[c]), kind)
    keys, doc, start, windows = read("keys", np.uint64), read("doc"), read("start"), read("windows")
    shard = np.repeat(np.arange(len(group)), group.start.map(len) // 8)
    data, ends = read("data", np.uint8), np.cumsum(windows + LENGTH - 1)
    later, first = later_copies(doc, start, read("digests", np.uint64))
    out = [as_runs(doc[later], start[later], windows[later])]

    # A key with one segment has nothing to compare, unless strings repeat inside it.
    _, which, contents = np.unique(keys[first], return_inverse=True, return_counts=True)
    first = first[(contents[which] > 1) | read("loops", bool)[first]]
    first = first[np.lexsort((shard[first], keys[first]))]
    sizes = np.cumsum(windows[first] + LENGTH - 1)
    # Segments of one key stay together.
    key_first = np.searchsorted(keys[first], keys[first])
    part = (sizes[key_first] // MERGED) if len(first) else sizes
    for rows in np.split(first, np.flatnonzero(np.diff(part)) + 1):
        rows = rows[np.argsort(shard[rows], kind="stable")]
        texts = [data[ends[r] - windows[r] - LENGTH + 1:ends[r]] for r in rows]
        cuts = np.flatnonzero(np.diff(shard[rows])) + 1
        shards = [np.concatenate(texts[a:b]) for a, b in zip([0, *cuts], [*cuts, len(rows)])] if len(rows) else []
        if not shards:
            continue
        number = np.concatenate(equal_strings(shards))
        begins = np.cumsum([0, *(len(t) for t in texts)])[:-1]
        nth = np.arange(windows[rows].sum()) - np.repeat(np.cumsum(windows[rows]) - windows[rows], windows[rows])
        where, at = np.repeat(doc[rows], windows[rows]), np.repeat(start[rows], windows[rows]) + nth
        again, _ = later_copies(where, at, number[np.repeat(begins, windows[rows]) + nth])
        out.append(as_runs(where[again], at[again], np.ones(again.sum(), np.int64)))
    return pd.concat(out)


def repeated_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``start`` and number of ``windows``: starts of 100-byte strings that also start earlier."""
    checkpoint_root(docs.sparkSession)
    docs = docs.where("doc_id IS NOT NULL AND text IS NOT NULL")
    segments = suspicious_segments(docs, repeated_keys(docs, 4 * shuffle_partitions(docs.sparkSession))).checkpoint()

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(b"".join(c.to_pylist()), np.int64)) for c in batch.columns], ["doc_id", "start", "windows"])

    inside = segments.where("bucket = -1").select("doc", "start", "windows").mapInArrow(unpack, SPAN)
    return inside.union(segments.where("bucket >= 0").groupBy("bucket").applyInPandas(compare_segments, SPAN))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Add ``kept`` (the remaining bytes), ``n_removed`` bytes and ``n_spans`` (runs removed) to documents; columns of these names are replaced.

    Repeats are judged on the input, not on what is left.  NULL texts are empty; rows that share
    an id must share their text; rows without an id stay whole and make no other text repeated.
    """
    runs = repeated_runs(docs).groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("_runs")).checkpoint()

    @F.arrow_udf("struct<kept: binary, removed: long, spans: long>")
    def strip(texts: pa.Array, runs: pa.Array) -> pa.Array:
        rows = []
        for text, own in zip(texts, runs):
            raw = np.frombuffer((text.as_py() or "").encode(), np.uint8)
            change = np.zeros(len(raw) + 1, np.int64)
            if own.is_valid:
                start, windows = (own.values.field(i).to_numpy() for i in (0, 1))
                np.add.at(change, start, 1)
                np.add.at(change, start + windows + LENGTH - 1, -1)
            gone = np.cumsum(change)[:-1] > 0
            rows.append({"kept": raw[~gone].tobytes(), "removed": int(gone.sum()), "spans": int((gone[1:] & ~gone[:-1]).sum() + gone[:1].sum())})
        return pa.array(rows, pa.struct([("kept", pa.binary()), ("removed", pa.int64()), ("spans", pa.int64())]))

    marked = F.coalesce(is_marked(F.col("doc_id"), bit_marks(runs.select("doc_id"))), F.lit(False))
    untouched = docs.where(~marked).withColumn("_runs", F.lit(None).cast(runs.schema["_runs"].dataType))
    both = untouched.unionByName(docs.where(marked).join(runs, "doc_id", "left").select(*docs.columns, "_runs"))
    return (both.withColumn("_left", strip("text", "_runs"))
            .withColumns({"kept": F.col("_left.kept"), "n_removed": F.col("_left.removed"), "n_spans": F.col("_left.spans")}).drop("_runs", "_left"))


def strip_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256``."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
                                       "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
