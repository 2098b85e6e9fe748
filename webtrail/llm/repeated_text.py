"""Long byte strings that occur more than once in a corpus, by bucket-pointer refinement.

A suffix array of the corpus would put equal strings next to each other, but
only its buckets of two or more suffixes matter here.  They are found from
coarse to fine, and a bucket of one is dropped as soon as it appears:

1. Sampled q-grams cut the start positions of each text into cells that see the
   same q-grams, and a cell's first bucket is the text its q-grams span.
2. Cells that share a bucket are refined by the text they cover in full; cells
   that agree there are settled together.
3. One cell of each refined bucket is refined to runs of a few positions, by the
   text that all strings of a run have in common, and runs that share it to single
   positions, by the identifier of the whole string that starts there.

A bucket identifier is a 64-bit hash of the bucket's string, computed from the
identifiers of shorter strings through one prefix sum, so refining needs no
global ranks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webtrail.llm.textbytes import Substrings, blocks, passing, store, texts_of, workspace

#: Length of a q-gram, and the mean distance of sampled ones; the second one is for strings without any of the first.
GRAM, SAMPLES = 32, (80, 25)

#: Start positions in a run.
RUN = 16


def _cells(hashes: Substrings, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Cells of start positions: text, first and last position, anchor, first bucket, and refined bucket.

    The anchor is the first sampled q-gram that the cell sees, or its last position if it sees none.
    A q-gram is sampled by its own hash alone, so equal strings hold equal samples.
    """
    every = np.arange(max(int(bounds[-1]) - GRAM + 1, 0))
    grams = hashes.hashes(every, every + GRAM)
    text = np.flatnonzero(np.diff(bounds) >= length)
    cuts, ends = bounds[text], bounds[text + 1] - length
    anchor, bucket = ends.copy(), np.zeros(len(text), np.uint64)
    for sample in SAMPLES:
        picked = np.flatnonzero(grams < np.uint64((1 << 64) // sample))
        picked = picked[picked + GRAM <= bounds[np.searchsorted(bounds, picked, "right")]]
        # A cell ends where a q-gram leaves the string at its start or enters it at its end.
        new = np.unique(np.concatenate([picked + 1, picked + GRAM - length]))
        at = np.searchsorted(cuts, new, "right") - 1
        inside = (at >= 0) & (new > cuts[at]) & (new <= ends[at]) & (bucket[at] == 0) if len(cuts) else np.zeros(len(new), bool)
        new, at = new[inside], at[inside]
        order = np.argsort(np.concatenate([cuts, new]), kind="stable")
        text, ends, anchor, bucket = (np.concatenate([column, column[at]])[order] for column in (text, ends, anchor, bucket))
        cuts = np.concatenate([cuts, new])[order]
        ends = np.minimum(ends, np.append(cuts[1:], np.iinfo(np.int64).max) - 1)
        low, high = np.searchsorted(picked, cuts), np.searchsorted(picked, cuts + length - GRAM, "right")
        spanned = (high > low) & (bucket == 0)
        anchor[bucket == 0] = ends[bucket == 0]
        anchor[spanned] = picked[low[spanned]]
        bucket[spanned] = hashes.hashes(picked[low[spanned]], picked[high[spanned] - 1] + GRAM)
    return text, *(place - bounds[text] for place in (cuts, ends, anchor)), bucket, hashes.hashes(cuts, ends + length)


def start_cells(docs: DataFrame, length: int) -> DataFrame:
    """The cells of every text."""

    def cut(batches):
        for batch in batches:
            for a, b, data, bounds in blocks(batch.column(1)):
                text, start, stop, anchor, bucket, refined = _cells(Substrings(data), bounds, length)
                ids = batch.column(0).slice(a, b - a)
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(text)), *(pa.array(place.astype(np.int32)) for place in (start, stop, anchor)), pa.array(bucket.view(np.int64)), pa.array(refined.view(np.int64))], ["doc_id", "start", "stop", "anchor", "bucket", "refined"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(cut, "doc_id long, start int, stop int, anchor int, bucket long, refined long")


def run_strings(texts: DataFrame, length: int, width: int) -> DataFrame:
    """Runs of up to ``width`` start positions in the listed ``cells`` of each text, and the hash of what their strings have in common.

    Runs are counted from the anchor of their cell, so equal strings lie in runs with the same text in common.
    """

    def cut(batches):
        for batch in batches:
            ids, listed = batch.column(0).to_numpy(), batch.column(2)
            first = np.concatenate([[0], np.cumsum(listed.value_lengths().to_numpy())])
            cells = [column.to_numpy().astype(np.int64) for column in listed.flatten().flatten()]
            for a, b, data, bounds in blocks(batch.column(1)):
                size, start, stop, anchor = (column[first[a] : first[b]] for column in cells)
                text = np.repeat(np.arange(a, b), np.diff(first[a : b + 1]))
                nearest = (anchor - stop) // width
                count = (anchor - start) // width - nearest + 1
                cell = np.repeat(np.arange(len(count)), count)
                run = np.arange(len(cell)) - np.repeat(np.cumsum(count) - count - nearest, count)
                last = anchor[cell] - run * width
                at = bounds[text[cell] - a] + last
                string = Substrings(data).hashes(at, at + length - width + 1)
                places = np.maximum(start[cell], last - width + 1), np.minimum(stop[cell], last), anchor[cell]
                yield pa.RecordBatch.from_arrays([pa.array(string.view(np.int64)), pa.array(ids[text[cell]]), pa.array(size[cell]), *(pa.array(place.astype(np.int32)) for place in places)], ["string", "doc_id", "size", "start", "stop", "anchor"])

    return texts.mapInArrow(cut, "string long, doc_id long, size long, start int, stop int, anchor int")


def repeated_starts(spark: SparkSession, keep: Callable, docs: DataFrame, cells: DataFrame, length: int) -> DataFrame:
    """(doc_id, start, stop): runs of positions at which a string of ``length`` bytes starts that also starts elsewhere.

    ``cells`` are those that share their first bucket with another one, and all of bucket 0.
    ``keep`` stores a table for as long as the result is needed.
    """
    buckets = keep(cells.groupBy("bucket", "refined").agg(F.count("*").alias("size"), F.min(F.struct("doc_id", "start", "stop", "anchor")).alias("one")), "buckets")
    # A bucket that refining leaves whole is settled: its cells are all equal.  Only cells
    # without a sampled q-gram, which are in bucket 0, can repeat within themselves.
    split = buckets.groupBy("bucket").agg(F.count("*").alias("parts")).where("parts > 1 or bucket = 0").select("bucket")
    picked = buckets.join(split, "bucket").select("bucket", "size", "one.*")

    def again(picked: DataFrame, width: int, name: str) -> DataFrame:
        """The runs whose common text occurs more than once, if one of them isn't settled yet."""
        with passing(spark, picked.groupBy("doc_id").agg(F.collect_list(F.struct("size", "start", "stop", "anchor")).alias("cells")), "picked") as listed:
            texts = texts_of(docs, listed).join(listed, "doc_id").select("doc_id", "text", "cells")
            with passing(spark, run_strings(texts, length, width), name) as found:
                several = found.groupBy("string").agg(F.sum("size").alias("times"), F.min("size").alias("least")).where("times > 1 and least = 1")
                return keep(found.join(keep(several.select("string"), "again"), "string").drop("string"), "repeated")

    runs = again(picked.where("bucket <> 0"), RUN, "runs")
    part = again(runs.unionByName(picked.where("bucket = 0").drop("bucket")), 1, "positions").where("size = 1")
    # All cells of a refined bucket of several are repeated in full.
    whole = cells.join(buckets.where("size > 1").select("refined"), "refined", "left_semi").select("doc_id", "start", "stop")
    return whole.union(part.select("doc_id", "start", "stop"))


def _merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The maximal runs that overlapping or touching intervals form."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.append(True, starts[1:] > reach[:-1])
    return starts[new], reach[np.append(new[1:], True)]


def shortened(spark: SparkSession, docs: DataFrame, length: int) -> DataFrame:
    """The documents that ``remove_repeats`` changes: doc_id, n_bytes, n_removed, kept_sha256, left (text) and spans."""
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).where("doc_id is not null")
    with workspace(spark) as keep:
        with passing(spark, start_cells(docs, length), "starts") as found:
            shared = found.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1 or bucket = 0").select("bucket")
            cells = keep(found.join(shared, "bucket"), "cells")
        runs = repeated_starts(spark, keep, docs, cells, length)
        runs = store(spark, runs.groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("runs")), "runs")

    def cut(batches):
        for batch in batches:
            out = []
            for doc, text, listed in zip(*batch.columns, strict=True):
                text, values = text.as_py().encode(), listed.values.flatten()
                starts, stops = _merged(values[0].to_numpy().astype(np.int64), values[1].to_numpy().astype(np.int64) + length)
                kept = [text[a:b] for a, b in zip([0, *stops], [*starts, len(text)], strict=True)]
                left = "".join(part.decode(errors="ignore") for part in kept)
                out.append((doc.as_py(), len(text), int((stops - starts).sum()), hashlib.sha256(b"".join(kept)).hexdigest(), left, [{"start": int(a), "stop": int(b)} for a, b in zip(starts, stops, strict=True)]))
            doc, size, removed, digest, left, spans = zip(*out, strict=True) if out else ([], [], [], [], [], [])
            span = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
            yield pa.RecordBatch.from_arrays([pa.array(doc, pa.int64()), pa.array(size, pa.int64()), pa.array(removed, pa.int64()), pa.array(digest, pa.string()), pa.array(left, pa.string()), pa.array(spans, span)], ["doc_id", "n_bytes", "n_removed", "kept_sha256", "left", "spans"])

    texts = texts_of(docs, runs).join(runs, "doc_id").select("doc_id", "text", "runs")
    return texts.mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, kept_sha256 string, left string, spans array<struct<start: int, stop: int>>")


def remove_repeats(spark: SparkSession, docs: DataFrame, length: int = 400) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans, kept_sha256, spans and text.

    Every byte covered by a string of ``length`` bytes that also starts anywhere
    else, in the same document or another, is removed; ``spans`` holds the removed
    runs as (start, stop) byte offsets and ``text`` what is left, without the rest of
    characters that a run cuts in two.  Matches never cross documents.  Null texts
    count as empty.  doc_id must be unique; rows without one are left out.
    """
    changed = shortened(spark, docs, length).drop("n_bytes")
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).where("doc_id is not null")
    whole = docs.select("doc_id", "text", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("sha256"))
    return whole.join(changed, "doc_id", "left").select(
        "doc_id",
        "n_bytes",
        F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce(F.size("spans"), F.lit(0)).cast("long").alias("n_spans"),
        F.coalesce("kept_sha256", "sha256").alias("kept_sha256"),
        "spans",
        F.coalesce("left", "text").alias("text"),
    )


def remove_repeats_job(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Repeated strings of 400 bytes or more in the documents table."""
    return remove_repeats(spark, spark.read.parquet(f"{corpus_dir}/documents.parquet"))
