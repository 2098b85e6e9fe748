"""Near-duplicate documents by a signature-coordinate inverted join.

Each document's word shingles are condensed into a MinHash signature.  The
signature is read as a set of (coordinate, value) terms, and documents sharing
terms are found like overlapping sets in an inverted index:

* prefix merging: two signatures that agree in at least ``matches`` of
  ``coordinates`` terms share one of each other's rarest
  ``coordinates - matches + 1`` terms, so only those are posted and joined;
* skipping: the long posting lists outside the prefixes are never merged; the
  remaining agreements of a candidate pair are counted on the two signatures.

Two bits for each of 512 hash ranges say whether a document has shingles there
and what the smallest one is like.  Ranges that differ hold a shingle of only one
document, so these bits rule out most pairs of different texts as soon as they
meet, and never one of similar texts.  Within large families, where texts are much
alike but few similar enough, the shingles that a text shares with no other one
bound what it can have in common with any.

Pairs above the match threshold are confirmed on their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from webtrail.llm.components import connected_components
from webtrail.llm.textbytes import Substrings, blocks, byte_class, list_array, mixed, store, texts_of, word_spans, workspace

#: Words are runs of anything but ASCII white space; letters A-Z count as a-z.
_WORD = ~byte_class((0x20, 0x20), (0x09, 0x0D))

#: Ranges of shingle hashes, a power of two, and the bits that number them.
_RANGE_BITS = 9
_RANGES = 1 << _RANGE_BITS


@cache
def match_threshold(coordinates: int, similarity: float, miss: float = 1e-5) -> int:
    """Signature matches that a pair of this similarity falls short of with probability ``miss`` at most."""
    below = 0.0
    for matches in range(coordinates + 1):
        below += comb(coordinates, matches) * similarity**matches * (1 - similarity) ** (coordinates - matches)
        if below > miss:
            return matches
    return coordinates


def _shingles(data: np.ndarray, bounds: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text, one after the other, and their numbers."""
    starts, ends, first = word_spans(data, bounds, _WORD)
    terms = Substrings(data, fold_case=True).hashes(starts, ends)
    count = np.diff(first)
    stop = np.repeat(first[1:], count)
    place = np.arange(len(terms))
    hashes = terms.copy()
    for ahead in range(1, words):
        inside = place + ahead < stop
        hashes[inside] = hashes[inside] * np.uint64(0x9FB21C651E98DF25) + terms[place[inside] + ahead]
    whole = (place + words <= stop) | (place == np.repeat(first[:-1], count))
    hashes = mixed(hashes)
    sets = [np.unique(hashes[a:b][whole[a:b]]) for a, b in zip(first[:-1], first[1:], strict=True)]
    return np.concatenate(sets) if sets else hashes, np.array([len(s) for s in sets], np.int64)


def sketches(docs: DataFrame, words: int, coordinates: int) -> DataFrame:
    """Per document: shingle count, a 128-bit key of its shingle set, its MinHash signature and the bits of its hash ranges.

    Documents without words have an empty signature.
    """
    seeds = np.random.default_rng(7).integers(1, 1 << 63, (coordinates, 2), dtype=np.uint64)

    def sketch(batches):
        for batch in batches:
            for a, b, data, bounds in blocks(batch.column(1)):
                flat, sizes = _shingles(data, bounds, words)
                full = sizes > 0
                at = (np.cumsum(sizes) - sizes)[full]
                keys = np.zeros((2, len(sizes)), np.uint64)
                signature = np.zeros((len(at), coordinates), np.int32)
                if len(at):
                    for key, salt in zip(keys, (0x1234567, 0x89ABCDEF), strict=True):
                        key[full] = np.add.reduceat(mixed(flat ^ np.uint64(salt)), at)
                    for i, (flip, factor) in enumerate(seeds):
                        signature[:, i] = np.minimum.reduceat(((flat ^ flip) * (factor | np.uint64(1))) >> np.uint64(32), at).astype(np.uint32).view(np.int32)
                # Each set is sorted, so the first hash of a range is its smallest.
                place = np.repeat(np.arange(len(at)), sizes[full]) * _RANGES + (flat >> np.uint64(64 - _RANGE_BITS)).astype(np.int64)
                least = np.flatnonzero(np.diff(place, prepend=-1))
                ranges = np.zeros((len(at) * _RANGES, 2), bool)
                ranges[place[least], 0] = flat[least] & np.uint64(1)
                ranges[place[least], 1] = True
                lists = list_array(signature.ravel(), np.where(full, coordinates, 0), pa.int32())
                bits = list_array(np.packbits(ranges).view(np.int64), np.where(full, 2 * _RANGES // 64, 0), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), pa.array(sizes), *(pa.array(k.view(np.int64)) for k in keys), lists, bits],
                    ["doc_id", "n_shingles", "key_a", "key_b", "signature", "bits"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sketch, "doc_id long, n_shingles long, key_a long, key_b long, signature array<int>, bits array<long>")


def shingle_sets(docs: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """The full shingle set of each ``wanted`` document as sorted 64-bit hashes."""
    docs = texts_of(docs, wanted).join(wanted, "doc_id", "left_semi").dropDuplicates(["doc_id"])

    def sets(batches):
        for batch in batches:
            for a, b, data, bounds in blocks(batch.column(1)):
                flat, sizes = _shingles(data, bounds, words)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), list_array(flat.view(np.int64), sizes, pa.int64())], ["doc_id", "shingles"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sets, "doc_id long, shingles array<long>")


def prefix_postings(signatures: DataFrame, coordinates: int, matches: int) -> DataFrame:
    """(doc_id, term, weight): each document's rarest terms, without those of no other document.

    ``weight`` adds up how common all terms of the document are: within a family
    of copies it is highest for the text that most others stem from.
    """
    postings = signatures.select("doc_id", F.posexplode("signature")).select("doc_id", (F.shiftleft(F.col("pos").cast("long"), 32) + F.col("col").cast("long").bitwiseAND(0xFFFFFFFF)).alias("term"))
    lists = postings.groupBy("term").agg(F.count("*").alias("size")).where("size > 1")
    return (
        postings.join(lists, "term")
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(F.struct("size", "term"))).alias("terms"), F.sum("size").alias("weight"))
        # Terms of no other document are the rarest and fill the prefix first.
        .withColumn("room", F.size("terms") - (matches - 1))
        .where("room > 0")
        .select("doc_id", "weight", F.explode(F.slice("terms", F.lit(1), F.col("room"))).alias("t"))
        .select("doc_id", "weight", "t.term")
    )


def _named(postings: DataFrame, parts: DataFrame) -> DataFrame:
    """The postings with the component that each document belongs to so far."""
    return postings.join(parts, F.col("doc_id") == F.col("node"), "left").select("doc_id", "term", "weight", F.coalesce("component", "doc_id").alias("part"))


def _summary(name: str) -> list[Column]:
    """What ``_plausible`` compares of document ``name``; single columns keep the comparison in compiled code."""
    return [F.col("n_shingles").alias(f"size_{name}"), *(F.col("bits")[i].alias(f"bits_{name}{i}") for i in range(2 * _RANGES // 64))]


def _plausible(percent: int) -> Column:
    """Whether set sizes and hash ranges of two documents a and b allow a similarity of ``percent``."""
    # The smaller set is the most that two sets can share.
    near_size = 100 * F.least("size_a", "size_b") >= percent * F.greatest("size_a", "size_b")
    # One bit is left of the two for each range that differs.
    either = lambda change: F.bit_count(change.bitwiseOR(F.shiftrightunsigned(change, 1)).bitwiseAND(0x5555555555555555))
    differ = sum((either(F.col(f"bits_a{i}").bitwiseXOR(F.col(f"bits_b{i}"))) for i in range(2 * _RANGES // 64)), F.lit(0))
    return near_size & ((100 + percent) * differ <= (100 - percent) * (F.col("size_a") + F.col("size_b")))


def central_pairs(postings: DataFrame, hubs: int) -> DataFrame:
    """Pairs (a, b): each document of a posting list with its ``hubs`` members of the highest weight.

    This joins most of a large family of copies without the square of its size.
    """
    central = Window.partitionBy("term").orderBy(F.desc("weight"), "doc_id")
    hub = postings.withColumn("rank", F.row_number().over(central)).where(F.col("rank") <= hubs).select("term", F.col("doc_id").alias("b"))
    pairs = postings.select("term", F.col("doc_id").alias("a")).join(hub, "term").where("a <> b")
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def shared_counts(sets: DataFrame) -> DataFrame:
    """(doc_id, n_shared): how many shingles of each document at least one other document of ``sets`` has too."""
    each = sets.select("doc_id", F.explode("shingles").alias("shingle"))
    alone = each.groupBy("shingle").agg(F.count("*").alias("times"), F.min("doc_id").alias("doc_id")).where("times = 1")
    alone = alone.groupBy("doc_id").agg(F.count("*").alias("alone"))
    return sets.select("doc_id", F.size("shingles").alias("n")).join(alone, "doc_id", "left").select("doc_id", (F.col("n") - F.coalesce("alone", F.lit(0))).alias("n_shared"))


def remaining_pairs(keep: Callable, docs: DataFrame, postings: DataFrame, signatures: DataFrame, parts: DataFrame, words: int, percent: int, hubs: int) -> DataFrame:
    """The plausible pairs (a, b) of different components that ``central_pairs`` leaves out in lists longer than ``hubs``.

    Most of a long list is one component by then.  Only the documents outside it
    are compared, with the whole list, and lists without any are skipped.  So are
    documents with too many shingles that no other document left here has.
    """
    named = _named(postings, parts)
    largest = (
        named.groupBy("term", "part")
        .agg(F.count("*").alias("size"))
        .groupBy("term")
        .agg(F.sum("size").alias("length"), F.max(F.struct("size", "part")).alias("largest"))
        .where((F.col("length") > hubs) & (F.col("length") > F.col("largest.size")))
        .select("term", F.col("largest.part").alias("main"))
    )
    apart = keep(named.join(largest, "term"), "apart")
    shared = shared_counts(keep(shingle_sets(docs, apart.select("doc_id").distinct(), words), "shingles"))
    able = signatures.select("doc_id", "n_shingles", "bits").join(shared, "doc_id").where(100 * F.col("n_shared") >= percent * F.col("n_shingles"))
    apart = apart.join(keep(able, "able"), "doc_id")
    side = lambda rows, name: rows.select("term", F.col("doc_id").alias(name), F.col("part").alias(f"part_{name}"), F.col("n_shared").alias(f"shared_{name}"), *_summary(name))
    # Two documents have at most as much in common as the one that shares less.
    enough = (100 + percent) * F.least("shared_a", "shared_b") >= percent * (F.col("size_a") + F.col("size_b"))
    pairs = side(apart.where("part <> main"), "a").join(side(apart, "b"), "term").where((F.col("part_a") != F.col("part_b")) & enough & _plausible(percent))
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def matching(pairs: DataFrame, signatures: DataFrame, matches: int, percent: int) -> DataFrame:
    """The pairs whose signatures agree in at least ``matches`` coordinates."""
    side = lambda name: signatures.select(F.col("doc_id").alias(name), F.col("signature").alias(f"of_{name}"), *_summary(name))
    agree = F.size(F.filter(F.zip_with("of_a", "of_b", lambda x, y: x == y), lambda same: same))
    return pairs.join(side("a"), "a").join(side("b"), "b").where(_plausible(percent) & (agree >= matches)).select("a", "b")


def confirmed(keep: Callable, docs: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets have a Jaccard similarity of at least ``percent``."""
    wanted = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    sets = keep(shingle_sets(docs, wanted, words), "shingles")
    side = lambda name: sets.select(F.col("doc_id").alias(name), F.col("shingles").alias(f"of_{name}"))
    common, both = F.size(F.array_intersect("of_a", "of_b")), F.size("of_a") + F.size("of_b")
    return pairs.join(side("a"), "a").join(side("b"), "b").where(100 * common >= percent * (both - common)).select("a", "b")


def near_duplicates(
    spark: SparkSession,
    docs: DataFrame,
    words: int = 5,
    percent: int = 80,
    coordinates: int = 32,
    hubs: int = 2,
) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (smallest linked doc_id) and kept.

    Documents are linked when their sets of ``words``-word shingles have a
    Jaccard similarity of at least ``percent``.  A text of fewer words is one
    shingle; a null or blank text has none and stays alone.  Equal sets are
    joined by key first, so exact copies cost one representative.  Rows without
    doc_id are kept, with a null component.

    Candidates are searched twice.  The first search compares each document with
    the ``hubs`` central members of its posting lists, which joins most of each
    family of copies.  The second one compares what is still apart, so no pair is
    lost in a long list.  A pair of just the wanted similarity is missed with a
    probability of at most 0.00001, when its signatures agree unusually badly.
    """
    found = store(spark, sketches(docs, words, coordinates), "sketches")
    classes = found.where("n_shingles > 0 and doc_id is not null").groupBy("key_a", "key_b").agg(F.min("doc_id").alias("first"))
    member = found.where("n_shingles > 0").select("doc_id", "key_a", "key_b").join(classes, ["key_a", "key_b"]).select("doc_id", "first").distinct()
    matches = max(1, match_threshold(coordinates, percent / 100))
    with workspace(spark) as keep:
        signatures = keep(found.select("doc_id", "n_shingles", "signature", "bits").join(classes.select(F.col("first").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"]), "signatures")
        postings = keep(prefix_postings(signatures, coordinates, matches), "postings")
        linked = lambda pairs: confirmed(keep, docs, keep(matching(pairs, signatures, matches, percent), "pairs"), words, percent)
        parts = connected_components(spark, linked(central_pairs(postings, hubs)))
        parts = connected_components(spark, linked(remaining_pairs(keep, docs, postings, signatures, parts, words, percent, hubs)).union(parts))
    member = member.join(parts, F.col("first") == F.col("node"), "left").select("doc_id", F.coalesce("component", "first").alias("component_id"))
    return (
        found.select("doc_id", "n_shingles")
        .join(member, "doc_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def near_duplicates_job(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents table on four-word shingles."""
    return near_duplicates(spark, spark.read.parquet(f"{corpus_dir}/documents.parquet"), words=4)
