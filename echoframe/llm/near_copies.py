"""Near-duplicate detection with min-max hashing.

Every permutation gives two signature values, the smallest and the largest hash of a
document's shingles, so 64 permutations fill 32 bands of four values.  Two documents of
similarity 0.75 share no band in about 5 of a million cases.

Documents that share a band are not all paired with each other.  Each group is first spanned by
the links of highest estimated similarity, one less than it has members, and every link is
confirmed on the full shingle sets.  This joins most of what belongs together, but an estimate
can prefer a link that fails to one that holds, and large groups are spanned in parts.

So members of groups that did not become one component are compared again, without estimates.
Similar documents share one of their rarest shingles: of a document's shingles in a fixed order,
so many come first that a similar one cannot miss them all.  A document is compared with every
larger component that shares such a shingle, with all its members at once, and one similar member
joins the two.  Groups are the connected components of all confirmed links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from echoframe.llm.components import connected_components
from echoframe.llm.marks import bit_marks, is_marked
from echoframe.llm.shingles import PERMUTATIONS, ShingleSets, mix, shingle_sets, signatures, sliced_sets
from echoframe.llm.text import bound_batches, read_documents, row_slices
from echoframe.session import checkpoint_root, shuffle_partitions

BAND = 4
LEAST_PERCENT = 75
#: Links of a lower estimate are not confirmed: at a true similarity of 0.75 the estimate lies seven standard deviations above.
LEAST_ESTIMATE = 0.5
#: Members of a band that one task spans; larger groups are dealt into blocks that share their first members.
BLOCK, PIVOTS = 2000, 100
#: Hash buckets in which shingles are counted to order them by rarity; fuller buckets make more pairs and lose none.
BUCKETS = 1 << 20
#: Shingles that a task compares on each side.
PART_SHINGLES = 1 << 18


def sign_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, number of distinct shingles, hash of the set, signature and band keys; NULL instead of the last three without words."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for sets in sliced_sets(batch.column(1)):
                sizes = np.diff(sets.edges)
                some, rows = sizes > 0, signatures(sets)
                keys = np.zeros((len(rows), 2 * PERMUTATIONS // BAND), np.uint64) + np.arange(2 * PERMUTATIONS // BAND, dtype=np.uint64)
                for k in range(BAND):
                    keys = mix(keys + rows[:, k::BAND])
                whole = np.zeros(len(sizes), np.uint64)
                if some.any():
                    starts = sets.edges[:-1][some]
                    whole[some] = np.add.reduceat(mix(sets.hashes), starts) ^ mix(np.add.reduceat(sets.hashes, starts) + np.uint64(1))
                place = np.cumsum(some) - 1
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(start, len(sizes)), pa.array(sizes.astype(np.int64)), pa.array(whole.view(np.int64), mask=~some),
                    pa.array([rows[p].tobytes() if s else None for p, s in zip(place, some)], pa.binary()),
                    pa.array([keys[p].view(np.int64) if s else None for p, s in zip(place, some)], pa.list_(pa.int64()))],
                    ["doc_id", "n_shingles", "whole", "signature", "bands"])
                start += len(sizes)

    return docs.select("doc_id", "text").mapInArrow(sign, "doc_id long, n_shingles long, whole long, signature binary, bands array<long>")


def spanning_links(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links (from, to, estimated similarity) of a tree that joins all signatures with the greatest similarities."""
    n = len(rows)
    best, nearest, outside = np.full(n, -1.0), np.zeros(n, np.int64), np.arange(1, n)
    newest, links = 0, []
    while len(outside):
        share = (rows[outside] == rows[newest]).mean(axis=1)
        closer = share > best[outside]
        best[outside[closer]], nearest[outside[closer]] = share[closer], newest
        at = best[outside].argmax()
        newest = outside[at]
        links.append((nearest[newest], newest, best[newest]))
        outside = np.delete(outside, at)
    a, b, estimate = zip(*links) if links else ((), (), ())
    return np.array(a, np.int64), np.array(b, np.int64), np.array(estimate)


def candidate_links(classes: DataFrame) -> DataFrame:
    """Distinct pairs of ids worth confirming, from documents with different shingle sets."""
    members = classes.select("id", F.explode("bands").alias("band"))
    groups = members.groupBy("band").agg(F.count(F.lit(1)).alias("size"), F.min("id").alias("first")).where("size > 1")
    # The smallest ids go to all blocks of a large group, so that blocks stay joined; ids below the pivot limit are found by share.
    dealt = members.join(groups, "band").withColumn("blocks", F.ceil(F.col("size") / BLOCK).cast("int"))
    own = F.pmod(F.xxhash64("id", "band"), F.col("blocks")).cast("int")
    pivot = (F.col("id") == F.col("first")) | (F.pmod(F.xxhash64("band", "id"), F.ceil(F.col("size") / PIVOTS)) == 0)
    dealt = dealt.withColumn("block", F.explode(F.when(pivot & (F.col("blocks") > 1), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array(own))))

    def span(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["band", "block", "id"])
        rows, ids = np.frombuffer(b"".join(part.signature), np.uint32).reshape(len(part), -1), part.id.to_numpy()
        new = np.flatnonzero((np.diff(part.band, prepend=part.band.iloc[0]) != 0) | (np.diff(part.block, prepend=part.block.iloc[0]) != 0))
        edges = np.concatenate([[0], new, [len(part)]])
        pairs = edges[:-1][np.diff(edges) == 2]
        links = [(pairs, pairs + 1, (rows[pairs] == rows[pairs + 1]).mean(axis=1))]
        for start, end in zip(edges, edges[1:]):
            if end - start > 2:
                a, b, estimate = spanning_links(rows[start:end])
                links.append((a + start, b + start, estimate))
        a, b, estimate = map(np.concatenate, zip(*links))
        good = estimate >= LEAST_ESTIMATE
        return pd.DataFrame({"a": ids[a[good]], "b": ids[b[good]]}).drop_duplicates()

    # Many small groups share a task's call.
    parts = 16 * shuffle_partitions(classes.sparkSession)
    return (dealt.select("band", "block", "id").join(classes.select("id", "signature"), "id")
            .groupBy(F.pmod(F.xxhash64("band", "block"), F.lit(parts)).alias("part")).applyInPandas(span, "a long, b long").distinct())


@F.arrow_udf(BooleanType())
def similar(left: pa.Array, right: pa.Array) -> pa.Array:
    """Whether two texts' full shingle sets overlap by ``LEAST_PERCENT`` of their union."""
    verdicts = [np.empty(0, bool)]
    for part in row_slices([left, right]):
        both = shingle_sets(pa.chunked_array(part).combine_chunks())
        sets, n = [both.hashes[a:b] for a, b in zip(both.edges, both.edges[1:])], len(part[0])
        shared = np.array([len(np.intersect1d(a, b, assume_unique=True)) for a, b in zip(sets, sets[n:])], np.int64)
        sizes = np.diff(both.edges)
        verdicts.append(100 * shared >= LEAST_PERCENT * (sizes[:n] + sizes[n:] - shared))
    return pa.array(np.concatenate(verdicts))


def texts_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of the documents in a table of distinct ``doc_id``, each id once."""
    return (docs.select("doc_id", "text").where(is_marked(F.col("doc_id"), bit_marks(ids)))
            .join(ids, "doc_id", "left_semi").dropDuplicates(["doc_id"]))


def confirmed_links(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    texts = texts_of(docs, candidates.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
    left, right = (texts.select(F.col("doc_id").alias(c), F.col("text").alias(f"text_{c}")) for c in ("a", "b"))
    return candidates.join(left, "a").join(right, "b").where(similar("text_a", "text_b")).select("a", "b")


def unsettled_members(classes: DataFrame, components: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component`` of members of bands that hold three or more documents and several components."""
    placed = (classes.join(components, F.col("id") == F.col("node"), "left")
              .select("id", "n_shingles", F.coalesce("component", "id").alias("component"), F.explode("bands").alias("band")))
    mixed = (placed.groupBy("band").agg(F.count(F.lit(1)).alias("size"), F.min("component").alias("low"), F.max("component").alias("high"))
             .where("size > 2 AND low < high").select("band"))
    return placed.join(mixed, "band", "left_semi").select(F.col("id").alias("doc_id"), "n_shingles", "component").distinct()


def shingle_counts(texts: DataFrame) -> np.ndarray:
    """How common the shingles of each hash bucket are: eight steps for every doubling of their number, one byte each."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for sets in sliced_sets(batch.column(0)):
                total += np.bincount((sets.hashes % np.uint64(BUCKETS)).astype(np.int64), minlength=BUCKETS)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["bucket", "n"])

    total = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    rows = total.select(F.col("bucket").cast("int"), F.least(F.lit(127), 8 * F.log2("n")).cast("byte").alias("level")).toArrow()
    levels = np.zeros(BUCKETS, np.int8)
    levels[rows["bucket"].to_numpy()] = rows["level"].to_numpy()
    return levels


def rarest_shingles(sets: ShingleSets, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number and hash of the shingles of which a similar text has at least one, and whether a similar text that is no shorter has one of them already.

    Of n shingles a similar text shares ``LEAST_PERCENT``, and more if it is no shorter: then the union has at least 2n less the shared ones.
    """
    sizes = np.diff(sets.edges)
    text = np.repeat(np.arange(len(sizes)), sizes)
    order = np.lexsort((sets.hashes, counts[(sets.hashes % np.uint64(len(counts))).astype(np.int64)], text))
    place, size = np.arange(len(text)) - sets.edges[text], sizes[text]
    first = place <= size + (-LEAST_PERCENT * size) // 100
    return text[first], sets.hashes[order][first], (place <= size + (-2 * LEAST_PERCENT * size) // (100 + LEAST_PERCENT))[first]


def foreign_components(texts: DataFrame, members: DataFrame) -> DataFrame:
    """Members (``doc_id``, ``component``) and larger components (``other``) that may hold a similar text: both have one of their rarest shingles."""
    counts = texts.sparkSession.sparkContext.broadcast(shingle_counts(texts))

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, start = batch.column(0).to_numpy(), 0
            for sets in sliced_sets(batch.column(1)):
                text, hashes, short = rarest_shingles(sets, counts.value)
                yield pa.RecordBatch.from_arrays([pa.array(ids[start + text]), pa.array(np.diff(sets.edges)[text]), pa.array(hashes.view(np.int64)), pa.array(short)],
                                                 ["doc_id", "size", "shingle", "short"])
                start += len(sets.edges) - 1

    home = members.groupBy("component").agg(F.count(F.lit(1)).alias("n"))
    home = members.join(home, "component").select("doc_id", F.struct("n", "component").alias("home"))
    rows = texts.mapInArrow(select, "doc_id long, size long, shingle long, short boolean").join(home, "doc_id").checkpoint()
    in_short = F.when(F.col("short"), F.col("size"))
    held = rows.groupBy("shingle", F.col("home").alias("other")).agg(
        F.min("size").alias("least"), F.max("size").alias("most"), F.min(in_short).alias("least_short"), F.max(in_short).alias("most_short"))
    # Similar texts differ little in size, and the shorter one has the shingle among its very rarest.
    as_shorter = F.col("short") & (F.col("size") <= F.col("most")) & (LEAST_PERCENT * F.col("least") <= 100 * F.col("size"))
    as_longer = (F.col("least_short") <= F.col("size")) & (LEAST_PERCENT * F.col("size") <= 100 * F.col("most_short"))
    return (rows.join(held, "shingle").where((F.col("home") < F.col("other")) & (as_shorter | F.coalesce(as_longer, F.lit(False))))
            .select("doc_id", F.col("home.component").alias("component"), F.col("other.component").alias("other")).distinct())


def text_sets(texts: DataFrame) -> DataFrame:
    """``doc_id`` and the sorted shingle hashes of each text as bytes."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for sets in sliced_sets(batch.column(1)):
                packed = pa.array([sets.hashes[a:b].tobytes() for a, b in zip(sets.edges, sets.edges[1:])], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, len(packed)), packed], ["doc_id", "shingles"])
                start += len(packed)

    return texts.mapInArrow(pack, "doc_id long, shingles binary")


def joined_components(outside: pa.Table, inside: pa.Table) -> pa.Table:
    """Pairs of components of which a text from outside is similar to one inside; all texts inside are of one component."""
    found = set()
    if len(outside) and len(inside):
        sets = [np.frombuffer(s, np.uint64) for s in inside["shingles"].to_pylist()]
        sizes = np.array([len(s) for s in sets])
        hashes = np.concatenate(sets)
        order = np.argsort(hashes)
        hashes, owner = hashes[order], np.repeat(np.arange(len(sets)), sizes)[order]
        for component, packed in zip(outside["component"].to_pylist(), outside["shingles"]):
            if component not in found:
                own = np.frombuffer(packed.as_py(), np.uint64)
                first = np.searchsorted(hashes, own)
                times = np.searchsorted(hashes, own, "right") - first
                at = np.repeat(first - np.cumsum(times) + times, times) + np.arange(times.sum())
                shared = np.bincount(owner[at], minlength=len(sets))
                if (100 * shared >= LEAST_PERCENT * (len(own) + sizes - shared)).any():
                    found.add(component)
    return pa.table({"a": pa.array(sorted(found), pa.int64()), "b": pa.array(inside["component"].to_pylist()[:1] * len(found), pa.int64())})


def component_links(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Pairs of components, ``a`` and ``b``, that similar members join.

    A text is compared with a whole component at once instead of being paired with its members.
    Both sides are dealt into parts of about ``PART_SHINGLES``, so no task holds a large component.
    """
    texts = texts_of(docs, members.select("doc_id"))
    pairs = foreign_components(texts, members).checkpoint()
    sizes, parts = members.select("doc_id", "n_shingles"), F.ceil(F.sum("n_shingles") / PART_SHINGLES).cast("int")
    dealt = (pairs.join(sizes, "doc_id").groupBy("other").agg(parts.alias("outer"))
             .join(members.groupBy(F.col("component").alias("other")).agg(parts.alias("inner")), "other").checkpoint())
    involved = pairs.select("doc_id").union(members.join(dealt, F.col("component") == F.col("other"), "left_semi").select("doc_id")).distinct()
    sets = text_sets(texts.join(involved, "doc_id", "left_semi")).checkpoint()

    def part(of: str) -> Column:
        return F.pmod(F.xxhash64("doc_id"), F.col(of)).cast("int").alias(f"{of}_part")

    def every(of: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(of) - 1)).alias(f"{of}_part")

    outside = pairs.join(dealt, "other").select("doc_id", "component", "other", part("outer"), every("inner")).join(sets, "doc_id")
    inside = (members.join(dealt, F.col("component") == F.col("other"))
              .select("doc_id", "component", "other", part("inner"), every("outer")).join(sets, "doc_id"))
    inside = inside.toDF(*inside.columns)  # columns of its own, as both sides come from the same tables
    key = ["other", "outer_part", "inner_part"]
    return outside.groupBy(*key).cogroup(inside.groupBy(*key)).applyInArrow(joined_components, "a long, b long")


def group_near_copies(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` (smallest id of its group) and ``kept``.

    Documents with equal shingle sets are one class and take part once.  Texts without words
    are linked with nothing.  Rows that share an id share a group; rows without an id stay alone.
    """
    checkpoint_root(docs.sparkSession)
    bound_batches(docs.sparkSession)
    signed = sign_documents(docs).checkpoint()
    known = signed.where("whole IS NOT NULL AND doc_id IS NOT NULL")
    classes = (known.groupBy("whole", "n_shingles").agg(F.min(F.struct("doc_id", "signature", "bands")).alias("first"))
               .select("whole", "n_shingles", F.col("first.doc_id").alias("id"), "first.signature", "first.bands").checkpoint())
    named, single = docs.where("doc_id IS NOT NULL"), classes.dropDuplicates(["id"])
    candidates = candidate_links(single).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().checkpoint()
    links = confirmed_links(named, candidates).checkpoint()
    components = connected_components(links)
    members = unsettled_members(single, components).checkpoint()
    further = component_links(named, members)
    components = connected_components(components.select(F.col("node").alias("a"), F.col("component").alias("b")).union(further))
    group_of = (classes.select("whole", "n_shingles", "id").join(components, F.col("id") == F.col("node"), "left")
                .select("whole", "n_shingles", F.coalesce("component", "id").alias("component_id")))
    alone = F.col("whole").isNull() | F.col("doc_id").isNull()
    narrow = signed.select("doc_id", "n_shingles", "whole")
    return (narrow.where(~alone).join(group_of, ["whole", "n_shingles"]).select("doc_id", "n_shingles", "component_id")
            .union(narrow.where(alone).select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """Documents with one of each group, in the columns they came with; only texts that may be dropped are shuffled."""
    dropped = group_near_copies(docs).where("NOT kept").select("doc_id").distinct().checkpoint()
    marked = F.coalesce(is_marked(F.col("doc_id"), bit_marks(dropped)), F.lit(False))
    return docs.where(~marked).unionByName(docs.where(marked).join(dropped, "doc_id", "left_anti").select(docs.columns))


def group_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicates among all documents of a folder."""
    return group_near_copies(read_documents(spark, tables_dir))
