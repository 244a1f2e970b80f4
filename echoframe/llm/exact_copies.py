"""Exact deduplication of documents with a stateful stream.

Digests of arriving documents are grouped by a streaming aggregation whose state lies on
disk (RocksDB) and never expires: per digest it retains the id of the document that stays,
the file that holds its content, and the number of equal documents.  Later arrivals
continue the state.  Where a digest is hit more than once, the full texts are compared, so a
digest shared by different texts would not drop any of them.

Texts are equal when they are identical without white space.  Of equal texts the longest
original stays, then the smallest id.  NULL counts as an empty text.  Rows that repeat id and
text share one verdict (``drop_copies`` leaves one of them); a NULL id ranks behind all ids.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from echoframe.llm.marks import bit_marks, is_marked
from echoframe.llm.text import SPACES, read_documents
from echoframe.session import checkpoint_root, work_dir

# State on disk; without preallocated files, which take several MB for each of many small partitions.
# All partitions of an executor share one bounded cache, as each would otherwise keep its own after the stream has ended.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "200",
}
SALTS = 16


def bare_text(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACES + "+", "")


def text_digest(text: Column) -> Column:
    return F.unhex(F.sha2(bare_text(text).cast("binary"), 256))


def land_digests(docs: DataFrame, landing: str, digest: Column) -> None:
    """Append one narrow row per document to the folder that the stream reads."""
    (docs.select(digest.alias("digest"), F.length(F.coalesce("text", F.lit(""))).alias("n_chars"), "doc_id", F.input_file_name().alias("file"))
     .write.mode("append").parquet(landing))


def absorb_arrivals(spark: SparkSession, landing: str, state: str) -> DataFrame:
    """Take all rows landed since the last call into the keyed state, and return the state's groups.

    Columns: ``digest``, ``best`` (struct: n_chars, order, doc_id, file of the document that stays) and ``members``.
    """
    rows = spark.readStream.schema(spark.read.parquet(landing).schema).parquet(landing)
    groups = rows.groupBy("digest").agg(
        F.max(F.struct("n_chars", (-F.col("doc_id")).alias("order"), "doc_id", "file")).alias("best"), F.count(F.lit(1)).alias("members"))
    before = {key: spark.conf.get(key, None) for key in STATE_STORE}
    for key, value in STATE_STORE.items():
        spark.conf.set(key, value)
    try:
        query = (groups.writeStream.format("noop").outputMode("update")
                 .option("checkpointLocation", state).trigger(availableNow=True).start())
        query.awaitTermination()
        return spark.read.format("statestore").load(state).select("key.digest", F.col("value.max").alias("best"), F.col("value.count").alias("members"))
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


class Copies(NamedTuple):
    """``verdicts``: one row per document; ``marks``: bits of digests with several documents."""

    verdicts: DataFrame
    marks: Column


def find_copies(docs: DataFrame, digest: Column | None = None) -> Copies:
    """Group equal texts.  Verdicts: ``doc_id``, ``n_chars``, ``digest``, ``keep_id``, ``group_size``, ``kept``, ``keep_file``."""
    spark = docs.sparkSession
    checkpoint_root(spark)
    digest = text_digest(F.col("text")) if digest is None else digest
    landing, state = work_dir(spark, "landed-digests"), work_dir(spark, "digest-state")
    land_digests(docs, landing, digest)
    landed = spark.read.parquet(landing)
    groups = absorb_arrivals(spark, landing, state).where("members > 1").checkpoint()
    marks = bit_marks(groups.select("digest"))

    hits = docs.select(digest.alias("digest"), bare_text(F.col("text")).alias("body"), F.length(F.coalesce("text", F.lit(""))).alias("n_chars"),
                       "doc_id", F.input_file_name().alias("file")).where(is_marked(F.col("digest"), marks))
    shared = hits.groupBy("digest").agg(F.min("body").alias("low"), F.max("body").alias("high")).where("low <> high").select("digest").checkpoint()
    by_text = hits.join(shared, "digest", "left_semi")
    text_groups = by_text.groupBy("digest", "body").agg(
        F.max(F.struct("n_chars", (-F.col("doc_id")).alias("order"), "doc_id", "file")).alias("best"), F.count(F.lit(1)).alias("members"))
    apart = by_text.drop("file").join(text_groups, ["digest", "body"]).drop("body")

    salted = groups.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    together = (landed.drop("file").withColumn("salt", F.pmod(F.hash("doc_id"), F.lit(SALTS)))
                .join(salted, ["digest", "salt"], "left").drop("salt")
                .join(shared, "digest", "left_anti"))
    stays = F.col("doc_id").eqNullSafe(F.col("best.doc_id")) & (F.col("n_chars") == F.col("best.n_chars"))
    verdicts = together.unionByName(apart).select(
        "doc_id", "n_chars", "digest",
        F.when(F.col("best").isNull(), F.col("doc_id")).otherwise(F.col("best.doc_id")).alias("keep_id"),
        F.coalesce("members", F.lit(1)).cast("long").alias("group_size"),
        (F.col("best").isNull() | stays).alias("kept"),
        F.col("best.file").alias("keep_file"))
    return Copies(verdicts, marks)


def drop_copies(docs: DataFrame, digest: Column | None = None) -> DataFrame:
    """Documents without exact copies, with the columns they came with.

    Only documents whose digest occurs more than once are shuffled.
    """
    copies = find_copies(docs, digest)
    tagged = docs.withColumns({"_digest": text_digest(F.col("text")) if digest is None else digest,
                               "_chars": F.length(F.coalesce("text", F.lit("")))})
    marked = is_marked(F.col("_digest"), copies.marks)
    stay = copies.verdicts.where("kept").select(F.col("doc_id").alias("_id"), F.col("digest").alias("_digest2"), F.col("n_chars").alias("_chars2")).distinct()
    judged = (tagged.where(marked)
              .join(stay, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_digest") == F.col("_digest2")) & (F.col("_chars") == F.col("_chars2")), "left_semi")
              .withColumn("_body", bare_text(F.col("text")))
              .dropDuplicates(["doc_id", "_digest", "_body"]).drop("_body"))
    return tagged.where(~marked).unionByName(judged).drop("_digest", "_chars")


def deduplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every document: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``, ``keep_file``."""
    verdicts = find_copies(read_documents(spark, tables_dir)).verdicts
    return verdicts.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"), "keep_file")
