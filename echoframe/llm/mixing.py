"""Mix sources to target weights by Pareto order sampling.

Each source gets a target number of words.  A document's expected copies are target over
source size; the whole part is certain, the fraction is the source's share of documents taken once
more.  That share is turned into inclusion odds per document, which fall with the root of its
length, so a few long documents do not take the place of many short ones.  Documents are ranked
by random odds over inclusion odds, and the lowest ranks are taken until the source's remaining
words are reached, so the mix has a fixed size instead of a random one.
The cut through the ranks is found from a histogram and one bucket of rows, never by
sorting a source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from echoframe.llm.text import count_words, read_documents
from echoframe.session import checkpoint_root

MOST_COPIES = 3
RANK_BUCKETS = 1 << 12


def source_targets(sizes: DataFrame, source: str = "source", size: str = "source_size") -> DataFrame:
    """Add ``target``: words each source gives to the mix.

    Sources in code-point order (NULL last) weigh 1, 2, 3, 1, 2, 3, ... and share the total
    size.  No target exceeds ``MOST_COPIES`` times its source; what is cut off is shared
    again by weight.  All sources below their bound thus share one level of words per unit of
    weight, and that level is the largest that any order of filled sources gives.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_bound = Window.orderBy(F.col("_bound") / F.col("_weight"), F.col(source).asc_nulls_last())
    before = by_bound.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_bound.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum(size).over(everything) - F.coalesce(F.sum("_bound").over(before), F.lit(0.0))
    return (sizes
            .withColumn("_weight", (F.row_number().over(Window.orderBy(F.col(source).asc_nulls_last())) - 1) % 3 + 1)
            .withColumn("_bound", F.col(size) * F.lit(float(MOST_COPIES)))
            .withColumn("_level", left / F.sum("_weight").over(onwards))
            .withColumn("target", F.least("_bound", F.col("_weight") * F.max("_level").over(everything)))
            .drop("_weight", "_bound", "_level"))


def inclusion(part: Column, usual: Column, size: Column) -> Column:
    """Probability of taking a document once more: ``part`` for one of the ``usual`` size, with odds that fall with the root of the size."""
    odds = part * F.sqrt(usual)
    return odds / (odds + (1 - part) * F.sqrt(size))


def pareto_rank(doc_id: Column, fraction: Column, seed: int) -> Column:
    """Random odds over inclusion odds, mapped to (0, 1); the random number follows from seed and id."""
    u = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id), 11).cast("double") + 0.5) / float(1 << 53)
    return u * (1 - fraction) / (u * (1 - fraction) + (1 - u) * fraction)


def mix_sources(docs: DataFrame, size: Column, seed: int = 17) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies`` (how often the mix takes the row) to documents.

    ``docs`` needs ``doc_id`` and ``source``; columns named like the added ones are replaced.
    Reruns give equal copies.  Repeated rows of one id and size share their rank and are taken or
    left together; a NULL id ranks like any other; documents of size 0 and empty tables give 0 copies.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select("doc_id", F.col("source").alias("_source"), size.cast("long").alias("_size")).checkpoint()
    sources = (source_targets(rows.groupBy("_source").agg(F.sum("_size").alias("source_size"), F.avg(F.when(F.col("_size") > 0, F.col("_size"))).alias("_usual")), "_source")
               .withColumn("_each", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
               .withColumn("_whole", F.floor("_each"))
               .withColumn("_part", F.col("_each") - F.col("_whole"))
               .checkpoint())

    def by_source(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
        right = right.withColumnRenamed("_source", "_key")
        return left.join(right, F.col("_source").eqNullSafe(F.col("_key")), how).drop("_key")

    rank = pareto_rank(F.col("doc_id"), inclusion(F.col("_part"), F.col("_usual"), F.col("_size")), seed)
    ranked = (by_source(rows, sources)
              .where("_part > 0 AND _size > 0")
              .select("_source", "doc_id", "_size", rank.alias("_rank"), (F.col("_part") * F.col("source_size")).alias("_wanted"))
              .withColumn("_bucket", F.floor(F.col("_rank") * RANK_BUCKETS)))
    in_order = Window.partitionBy("_source").orderBy("_bucket")
    border = (ranked.groupBy("_source", "_bucket", "_wanted").agg(F.sum("_size").alias("_words"))
              .withColumn("_upto", F.sum("_words").over(in_order))
              .where("_upto >= _wanted - 0.5")
              .groupBy("_source").agg(F.min(F.struct("_bucket", (F.col("_upto") - F.col("_words")).alias("_before"))).alias("_border")))
    one_by_one = Window.partitionBy("_source").orderBy("_rank", "doc_id", "_size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    place = F.struct("_rank", "doc_id", "_size")
    cuts = (by_source(ranked, border).where("_bucket = _border._bucket")
            .select("_source", "_rank", "doc_id", "_size", "_wanted", "_border")
            .withColumn("_upto", F.col("_border._before") + F.sum("_size").over(one_by_one))
            .groupBy("_source")
            .agg(F.max(F.when(F.col("_upto") - F.col("_size") / 2 <= F.col("_wanted"), place)).alias("_last"),
                 F.min("_border._bucket").alias("_bucket")))
    plan = (by_source(sources, cuts, "left")
            .select(F.col("_source").alias("_of"), F.struct("source_size", "target", "_whole", "_part", "_usual", "_last", "_bucket").alias("_plan"))
            .checkpoint())

    mixed = docs.withColumn("size", size.cast("long")).join(plan, F.col("source").eqNullSafe(F.col("_of")))
    rank = pareto_rank(F.col("doc_id"), inclusion(F.col("_plan._part"), F.col("_plan._usual"), F.col("size")), seed)
    before_border = F.floor(rank * RANK_BUCKETS) < F.col("_plan._bucket")
    before_cut = F.struct(rank.alias("_rank"), F.col("doc_id"), F.col("size").alias("_size")) <= F.col("_plan._last")
    taken = (F.col("_plan._part") > 0) & (before_border | F.coalesce(before_cut, F.lit(False)))
    return (mixed
            .withColumns({"source_size": F.col("_plan.source_size"), "target": F.col("_plan.target"),
                          "copies": F.when(F.col("size") > 0, F.col("_plan._whole") + F.coalesce(taken, F.lit(False)).cast("long")).otherwise(0)})
            .drop("_of", "_plan"))


def repeat_copies(mixed: DataFrame) -> DataFrame:
    """The mix itself: each row as often as its ``copies`` say."""
    return mixed.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).drop("_copy")


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the mix takes each document: ``doc_id``, ``size`` and ``source_size`` in words, ``target``
    words of its source, and ``taken`` words, repeats counted."""
    checkpoint_root(spark)
    docs = read_documents(spark, tables_dir).select("doc_id", "source", count_words(F.col("text")).alias("n_words")).checkpoint()
    return (mix_sources(docs, F.col("n_words"))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")))
