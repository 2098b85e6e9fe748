"""From raw documents to packed training sequences, one stored stage after the other.

Each stage takes (spark, docs, corpus_dir) and works on all documents that the
one before it kept.  Documents need a unique doc_id and a text; other columns
are passed through unchanged, but for n_chars where texts are shortened.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webtrail.llm.contamination import contamination
from webtrail.llm.language import identify_languages
from webtrail.llm.near_duplicates import near_duplicates
from webtrail.llm.packing import pack_documents
from webtrail.llm.repeated_text import shortened
from webtrail.llm.textbytes import store


def _without(spark: SparkSession, docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose doc_id isn't in ``dropped``; a short list then needs no shuffle of the texts."""
    dropped = store(spark, dropped.select(F.col("doc_id").alias("dropped_id")), "dropped")
    return docs.join(dropped, docs["doc_id"] == dropped["dropped_id"], "left_anti")


def known_language(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Drop documents in no language: null texts and texts without letters.

    Rows without a doc_id go too, as no later stage could name them.
    """
    return _without(spark, docs.where("doc_id is not null"), identify_languages(spark, docs).where("lang_pred = 'und'"))


def one_of_each_family(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    return _without(spark, docs, near_duplicates(spark, docs).where("not kept"))


def without_repeated_passages(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Cut out passages of 250 bytes (some 40 words) or more that occur more than once; documents of nothing else go.

    A character that a cut would split is removed whole.
    """
    found = shortened(spark, docs, length=250)
    changed = store(spark, found.select(F.col("doc_id").alias("changed_id"), F.col("left").alias("shorter"), (F.col("n_removed") == F.col("n_bytes")).alias("gone")), "changed")
    left = changed.where("not gone")
    new = {"text": left["shorter"]}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length(left["shorter"]).cast(docs.schema["n_chars"].dataType)
    shorter = docs.join(left, docs["doc_id"] == left["changed_id"]).select(*(new.get(name, docs[name]).alias(name) for name in docs.columns))
    return _without(spark, docs, changed.select(F.col("changed_id").alias("doc_id"))).union(shorter)


def without_benchmarks(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark table."""
    found = contamination(spark, docs, spark.read.parquet(f"{corpus_dir}/benchmark.parquet"))
    return _without(spark, docs, found.where("contaminated"))


def packed(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Pack the documents into sequences of 4096 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each_family),
    ("repeated_passages", without_repeated_passages),
    ("contamination", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each on the stored result of the one before."""
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = store(spark, stage(spark, docs, corpus_dir), name)
    return docs
