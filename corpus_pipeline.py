"""From raw documents to token ids: five stages, each written as Parquet before the next one reads it."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from echoframe.llm import bpe, exact_copies, language, mixing, near_copies
from echoframe.llm.text import count_words, read_documents
from echoframe.session import work_dir


def identify_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without a known language get the predicted one, and those that can't be read as any go.

    If there is no language to learn from, documents with a letter stay as they are.
    """
    model = language.fit_language_model(docs, docs.select("doc_id", "lang"))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.identify(docs, model, to="_language").where(F.col("_language.lang") != language.UNDETERMINED)
    return found.withColumn("lang", F.coalesce("lang", "_language.lang")).select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of equal texts one stays."""
    return exact_copies.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near-duplicates one document stays."""
    return near_copies.drop_near_copies(docs)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sources take their target share of words; documents taken twice are there twice."""
    own = {c: f"_own_{c}" for c in ("size", "source_size", "target", "copies") if c in docs.columns}
    mixed = mixing.repeat_copies(mixing.mix_sources(docs.withColumnsRenamed(own), count_words(F.col("text"))))
    return mixed.select([F.col(own.get(c, c)).alias(c) for c in docs.columns])


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every text, with the number of tokens and whether decoding gives the text back."""
    vocabulary = bpe.share_vocabulary(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    coded = bpe.round_trip_documents(docs, vocabulary, decoded="_decoded")
    return coded.withColumns({"n_tokens": F.size("token_ids").cast("long"),
                              "exact": F.col("_decoded") == F.coalesce("text", F.lit(""))}).drop("_decoded")


STAGES = [
    ("language ID", identify_languages),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("mixing sources", mix),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder and return what the last one made."""
    docs = read_documents(spark, tables_dir)
    for name, stage in STAGES:
        path = work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
