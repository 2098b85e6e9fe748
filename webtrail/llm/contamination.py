"""Benchmark passages in training documents, found with a positional inverted index.

The index stores postings (term, doc_id, position).  A benchmark window can only
occur where its rarest term does, so each window looks up that term alone; the
posting's position minus the term's offset is where the item would start.  An
edited copy may hold no whole window, so postings also carry the phrase that
begins at them, and phrases shared with an item give its further starts.  The
other terms' offset-adjusted postings are then intersected at all those starts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from webtrail.llm.textbytes import Substrings, blocks, byte_class, mixed, store, word_spans

#: Words are runs of ASCII letters, digits and all non-ASCII characters; A-Z count as a-z.
_WORD = byte_class((ord("0"), ord("9")), (ord("A"), ord("Z")), (ord("a"), ord("z")), (0x80, 0xFF))
#: Size of the filter of benchmark word pairs: 2**23 bits, one megabyte whatever the benchmark's size.
_FILTER_BITS = 23
#: Words in a phrase, the shortest run that counts towards an edited passage and is indexed.
_RUN = 3


def _terms(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, first = word_spans(data, bounds, _WORD)
    return Substrings(data, fold_case=True).hashes(starts, ends), first


def _pair_slots(terms: np.ndarray) -> np.ndarray:
    """Filter slots of each term with its next one."""
    return mixed(terms[:-1] * np.uint64(3) + terms[1:]) >> np.uint64(64 - _FILTER_BITS)


def _word_slots(terms: np.ndarray) -> np.ndarray:
    return mixed(~terms) >> np.uint64(64 - _FILTER_BITS)


def _phrases(terms: np.ndarray) -> np.ndarray:
    """Hashes of each term with the ones after it, ``_RUN`` in all; the last terms have none of their own."""
    found = terms.copy()
    for ahead in range(1, _RUN):
        found[:-ahead] = mixed(found[:-ahead] * np.uint64(3) + terms[ahead:])
    return found.view(np.int64)


def benchmark_terms(items: DataFrame) -> DataFrame:
    """(item, item_id, n, offset, term, slot, phrase) of every benchmark word; ``item`` tells repeated ids apart."""

    def split(batches):
        for batch in batches:
            for a, b, data, bounds in blocks(batch.column(2)):
                terms, first = _terms(data, bounds)
                count = np.diff(first)
                row = np.repeat(np.arange(a, b), count)
                offset = np.arange(len(terms)) - np.repeat(first[:-1], count)
                slots = np.append(_pair_slots(terms), np.uint64(0)) if len(terms) else terms
                alone = np.repeat(count, count) == 1
                slots = np.where(alone, _word_slots(terms), slots).astype(np.int64)
                last = (offset == np.repeat(count, count) - 1) & ~alone
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row)), batch.column(1).take(pa.array(row)), pa.array(np.repeat(count, count).astype(np.int32)),
                     pa.array(offset.astype(np.int32)), pa.array(terms.view(np.int64)), pa.array(slots, mask=last),
                     pa.array(_phrases(terms), mask=offset + _RUN > np.repeat(count, count))],
                    ["item", "item_id", "n", "offset", "term", "slot", "phrase"],
                )

    named = items.selectExpr("cast(item_id as string) item_id", "text").distinct().selectExpr("xxhash64(item_id, text) item", "item_id", "text")
    return named.mapInArrow(split, "item long, item_id string, n int, offset int, term long, slot long, phrase long")


def pair_filter(terms: DataFrame) -> tuple[np.ndarray, int]:
    """The bit filter of adjacent benchmark words, and the length of the shortest item up to ``_RUN``."""
    words = terms.where("slot is not null").groupBy(F.shiftright("slot", 5).alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 31 as int))")).alias("bits"))
    bits = np.zeros((1 << _FILTER_BITS) // 32, np.uint32)
    for at, value in words.collect():  # a fixed number of rows at most
        bits[at] = value
    return np.unpackbits(bits.view(np.uint8), bitorder="little").astype(bool), min(terms.agg(F.min("n")).first()[0] or _RUN, _RUN)


def positional_index(spark: SparkSession, docs: DataFrame, terms: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Postings (term, doc_id, position, phrase) of the documents, and (doc_id, n_words).

    Only runs of words whose neighbours are also neighbours in the benchmark are
    posted: no other word can be part of a shared passage.
    """
    known, shortest = pair_filter(terms)
    shared = spark.sparkContext.broadcast(np.packbits(known))

    def post(batches):
        known = np.unpackbits(shared.value).astype(bool)
        for batch in batches:
            ids = batch.column(0)
            for a, b, data, bounds in blocks(batch.column(1)):
                terms, first = _terms(data, bounds)
                count = np.diff(first)
                row = np.repeat(np.arange(a, b), count)
                linked = np.zeros(len(terms) + 1, bool)  # of each word with the one before it
                if len(terms):
                    linked[1:-1] = known[_pair_slots(terms)] & (row[1:] == row[:-1])
                begins = np.flatnonzero(~linked[:-1])
                length = np.diff(np.append(begins, len(terms)))
                keep = np.repeat(length >= max(2, shortest), length)
                if shortest == 1:
                    keep |= known[_word_slots(terms)]
                at = np.flatnonzero(keep)
                left = np.repeat(begins + length, length)[at] - at  # words from each one to the end of its run
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(np.append(row[at], np.arange(a, b)))),
                     pa.array(np.append(terms.view(np.int64)[at], np.zeros(b - a, np.int64))),
                     pa.array(np.append((at - first[:-1][row[at] - a]), count).astype(np.int32)),
                     pa.array(np.append(_phrases(terms)[at], np.zeros(b - a, np.int64)), mask=np.append(left < _RUN, np.ones(b - a, bool))),
                     pa.array(np.append(np.zeros(len(at), bool), np.ones(b - a, bool)))],
                    ["doc_id", "term", "position", "phrase", "total"],
                )

    rows = store(spark, docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(post, "doc_id long, term long, position int, phrase long, total boolean"), "postings")
    return rows.where("not total").drop("total"), rows.where("total").select("doc_id", F.col("position").cast("long").alias("n_words"))


def matched_runs(index: DataFrame, terms: DataFrame, window: int) -> DataFrame:
    """Runs of item words found in a row in a document: (doc_id, item, item_id, need, start, words, shift).

    ``need`` is the length that makes a run an exact occurrence of a window.
    """
    index = index.where("doc_id is not null").distinct()
    sizes = index.groupBy("term").agg(F.count("*").alias("size"))
    need = F.least(F.col("n"), F.lit(window))
    ahead = Window.partitionBy("item").orderBy("offset").rowsBetween(0, window - 1)
    rarest = (
        terms.join(sizes, "term", "left")
        .withColumn("rarest", F.min(F.struct(F.coalesce("size", F.lit(0)).alias("size"), "offset", "term")).over(ahead))
        .where(F.col("offset") + need <= F.col("n"))
        .where("rarest.size > 0")
        .select("item", "rarest.offset", "rarest.term")
        .distinct()
    )
    shift = (F.col("position") - F.col("offset")).alias("shift")
    starts = rarest.join(index, "term").select("doc_id", "item", shift)
    # A run holds at most _RUN words for each of its phrases, so with fewer phrases no runs add up to a window.
    edited = (
        terms.where("phrase is not null").select("item", "offset", "phrase", need.alias("need"))
        .join(index.where("phrase is not null"), "phrase")
        .select("doc_id", "item", "need", shift)
        .groupBy("doc_id", "item", "need")
        .agg(F.count("*").alias("phrases"), F.collect_set("shift").alias("shifts"))
        .where(F.col("phrases") * _RUN >= F.col("need"))
        .select("doc_id", "item", F.explode("shifts").alias("shift"))
    )
    found = (
        starts.union(edited).distinct().join(terms.select("item", "item_id", "n", "offset", "term"), "item")
        .withColumn("position", F.col("shift") + F.col("offset"))
        .join(index, ["doc_id", "position", "term"])
    )
    row = F.row_number().over(Window.partitionBy("doc_id", "item", "shift").orderBy("position"))
    return (
        found.withColumn("run", F.col("position") - row)
        .groupBy("doc_id", "item", "shift", "run")
        .agg(F.first("item_id").alias("item_id"), F.min("position").alias("start"), F.count("*").cast("int").alias("words"), F.first(need).alias("need"))
        .drop("run")
    )


def proximity_matches(runs: DataFrame, slop: int = 5) -> DataFrame:
    """(doc_id, item) where runs up to ``slop`` words apart add up to a window: edited copies of a passage."""
    shifts = Window.partitionBy("doc_id", "item").orderBy("shift")
    order = Window.partitionBy("doc_id", "item", "band").orderBy("start", F.desc("words"), "shift")
    end = F.col("start") + F.col("words")
    reach = F.max(end).over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.col("start") - F.lag(F.col("start") + F.col("words")).over(order)
    near = apart.between(-slop, slop) & (F.abs(F.col("shift") - F.lag("shift").over(order)) <= slop)
    return (
        runs.where(F.col("words") >= _RUN)
        # Runs from quite another place of the item neither join nor part the ones of a passage.
        .withColumn("far", F.when(F.col("shift") - F.lag("shift").over(shifts) <= slop, 0).otherwise(1))
        .withColumn("band", F.sum("far").over(shifts))
        # Document words in several runs count once.
        .withColumn("added", end - F.greatest("start", reach))
        .where("added > 0")
        .withColumn("new", F.when(near, 0).otherwise(1))
        .withColumn("chain", F.sum("new").over(order))
        .groupBy("doc_id", "item", "band", "chain")
        .agg(F.sum("added").alias("words"), F.first("need").alias("need"))
        .where("words >= need")
        .select("doc_id", "item")
        .distinct()
    )


def contamination(spark: SparkSession, docs: DataFrame, items: DataFrame, window: int = 13, percent: int = 5) -> DataFrame:
    """One row per document: doc_id, n_words, n_hit, n_items, items_sha256, contaminated, n_near_items.

    A document word is hit when it lies in an occurrence of ``window`` consecutive
    words of an item, or of a whole shorter item.  A document is contaminated
    when words are hit and they are at least ``percent`` of its words.
    ``n_near_items`` counts the items of which an edited passage occurs.  Null
    texts have no words, and items without words or rows without doc_id match nothing.
    """
    terms = store(spark, benchmark_terms(items), "benchmark")
    index, totals = positional_index(spark, docs, terms)
    runs = store(spark, matched_runs(index, terms, window), "runs")
    exact = runs.where("words >= need")
    hits = exact.select("doc_id", F.explode(F.sequence("start", F.col("start") + F.col("words") - 1)).alias("position")).distinct().groupBy("doc_id").agg(F.count("*").alias("n_hit"))
    names = exact.select("doc_id", "item_id").distinct().groupBy("doc_id").agg(F.count("*").alias("n_items"), F.concat_ws(",", F.array_sort(F.collect_list("item_id"))).alias("items"))
    near = proximity_matches(runs).groupBy("doc_id").agg(F.count("*").alias("n_near_items"))
    zero = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    return (
        totals.join(hits, "doc_id", "left").join(names, "doc_id", "left").join(near, "doc_id", "left")
        .select("doc_id", "n_words", zero("n_hit"), zero("n_items"), F.sha2(F.coalesce("items", F.lit("")), 256).alias("items_sha256"), zero("n_near_items"))
        .select("doc_id", "n_words", "n_hit", "n_items", "items_sha256", F.expr(f"n_hit > 0 and 100 * n_hit >= {percent} * n_words").alias("contaminated"), "n_near_items")
    )


def contamination_job(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Benchmark contamination of the documents table."""
    return contamination(spark, spark.read.parquet(f"{corpus_dir}/documents.parquet"), spark.read.parquet(f"{corpus_dir}/benchmark.parquet"))
