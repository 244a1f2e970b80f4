"""Quality rules: structural counts per document and a likelihood ratio against trusted text.

Two multinomials over hashed n-grams are estimated, one from trusted documents and one from
the whole corpus.  A document's score is the mean log ratio of the two over its n-grams, so
long and short texts compare; documents below a fixed threshold are not kept.  The n-grams
are pairs of neighbouring words in two reduced forms, which recur in every topic and language where
whole words would scatter over many buckets: their endings, and their signs, which are all
characters but a-z and 0-9, wherever in the word they stand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from echoframe.llm.text import SPACES, bind, read_documents, words
from echoframe.sources.tables import read_table

BUCKETS = 1 << 14
ENDING = 3
#: Trusted documents used at most; their ids are broadcast, 8 bytes each.
MOST_TRUSTED = 20_000
LEAST_RATIO = -0.15
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
WINDOW = 5


def signs_of(words: Column) -> Column:
    """All words without a-z and 0-9, those left empty included."""
    return F.split(F.regexp_replace(F.array_join(words, " "), "[a-z0-9]+", ""), " ")


def hashed_ngrams(words: Column) -> Column:
    """Bucket numbers of all pairs of neighbouring words, by their endings and by their signs, the first word's with a start mark."""
    def pairs(form: Column, seed: int) -> Column:
        return bind(F.concat(F.array(F.lit(0)), form), lambda e: F.zip_with(
            F.slice(e, 1, F.size(words)), F.slice(e, 2, F.size(words)), lambda a, b: F.pmod(F.hash(F.lit(seed), a, b), F.lit(BUCKETS))))

    return F.concat(pairs(F.transform(words, lambda w: F.hash(F.substring(w, -ENDING, ENDING))), 1),
                    pairs(F.transform(signs_of(words), lambda w: F.hash(w)), 2))


def bucket_ratios(docs: DataFrame, trusted: Column) -> Column:
    """Log ratio of trusted to corpus frequency for every bucket, as one array of fixed size.

    Every document counts; each bucket has one occurrence added on both sides.
    """
    grams = (docs.select(F.coalesce(trusted, F.lit(False)).cast("long").alias("trusted"), words(F.col("text")).alias("words"))
             .select("trusted", F.explode(hashed_ngrams(F.col("words"))).alias("id")))
    counts = grams.groupBy("id").agg(F.count(F.lit(1)).alias("raw"), F.sum("trusted").alias("target"))
    filled = docs.sparkSession.range(BUCKETS).join(counts, "id", "left").select("id", *[(F.coalesce(c, F.lit(0)) + 1.0).alias(c) for c in ("raw", "target")])
    total = filled.agg(F.sort_array(F.collect_list(F.struct("id", "raw", "target"))).alias("all"), F.sum("raw").alias("raw"), F.sum("target").alias("target"))
    ratios = total.select(F.transform("all", lambda b: F.log(b["target"] / F.col("target")) - F.log(b["raw"] / F.col("raw")))).first()[0]
    # One text literal, which the optimizer turns into an array once.
    return F.split(F.lit(",".join(map(repr, ratios))), ",").cast("array<double>")


def mean_ratio(words: Column, ratios: Column) -> Column:
    """Mean log ratio over a document's n-grams; 0 without words."""
    total = F.aggregate(hashed_ngrams(words), F.lit(0.0), lambda a, g: a + F.get(ratios, g))
    return F.when(F.size(words) > 0, total / (2 * F.size(words))).otherwise(0.0)


def repeated_words(words: Column) -> Column:
    """Words inside windows of ``WINDOW`` words that occur twice or more in the text, the first occurrence included."""
    def positions(grams: Column) -> Column:
        in_order = F.sort_array(F.transform(grams, lambda g, i: F.struct(g.alias("g"), i.alias("i"))))
        same = bind(in_order, lambda s: F.filter(s, lambda x, j: (x["g"] == F.get(s, j - 1)["g"]) | (x["g"] == F.get(s, j + 1)["g"])))
        return F.sort_array(F.transform(same, lambda x: x["i"]))

    def covered(grams: Column) -> Column:
        start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
        total = F.aggregate(positions(grams), start, lambda a, i: F.struct((i + WINDOW).alias("end"), (a["n"] + i + WINDOW - F.greatest(a["end"], i)).alias("n")))["n"]
        return F.when(F.size(F.array_distinct(grams)) < F.size(grams), total).otherwise(0)

    windows = lambda h: F.transform(F.slice(h, 1, F.size(h) - WINDOW + 1), lambda x, i: F.xxhash64(x, *[F.get(h, i + k) for k in range(1, WINDOW)]))
    return F.when(F.size(words) > WINDOW, bind(bind(F.transform(words, lambda w: F.xxhash64(w)), windows), covered)).otherwise(0)


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACES[1:]}"))
    return bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def apply_rules(docs: DataFrame, ratios: Column) -> DataFrame:
    """Add the counts, ``ratio``, ``base_failed`` and ``kept`` to documents; columns of these names are replaced.

    NULL, empty and blank texts have no words and fail the base rules.
    """
    text, w = F.coalesce("text", F.lit("")), F.col("_words")
    return (docs.withColumn("_words", words(F.col("text")))
            .withColumns({
                "n_words": F.size(w).cast("long"),
                "word_chars": F.length(F.array_join(w, "")).cast("long"),
                "n_symbols": F.length(F.regexp_replace(text, "[^#*$%&|<>]+", "")).cast("long"),
                "n_dup_lines": repeated_lines(text).cast("long"),
                "n_repeat_words": repeated_words(w).cast("long"),
                "ratio": mean_ratio(w, ratios)})
            .drop("_words")
            .withColumn("base_failed", (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")))
            .withColumn("kept", ~F.col("base_failed") & (F.col("ratio") >= LEAST_RATIO)))


def trusted_documents(labels: DataFrame) -> DataFrame:
    """Ids of documents labelled as good, at most ``MOST_TRUSTED``, the same in every run."""
    return labels.where("quality = 1 AND doc_id IS NOT NULL").select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_TRUSTED)


def rate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict for every document, with those that ``labels`` calls good as trusted text."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text")
    trusted = trusted_documents(read_table(spark, tables_dir, "labels")).withColumn("_trusted", F.lit(True))
    ratios = bucket_ratios(docs.join(F.broadcast(trusted), "doc_id", "left"), F.col("_trusted"))
    return apply_rules(docs, ratios).drop("text")
