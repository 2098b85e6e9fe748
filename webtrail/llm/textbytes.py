"""Byte-level text helpers shared by the corpus operators.

Texts arrive as Arrow columns and are handled as flat UTF-8 byte arrays, so one
numpy call covers the words or substrings of many documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webtrail.session import fresh_dir

#: Bytes handled at once; a longer document forms a block of its own.
BLOCK_BYTES = 1 << 20

#: Bytes that Spark hands to a Python worker at once while a table is stored; a batch exceeds them by one row at most.
BATCH_BYTES = 2 * BLOCK_BYTES

_BASE = 0x9E3779B97F4A7C15
_UNBASE = pow(_BASE, -1, 1 << 64)


def store(spark: SparkSession, table: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write a table to the shared folder and read it back, which ends its lineage.

    The shuffle files of the write go with its end, as nothing reads them again.
    Batches for Python are limited by their bytes, as 10,000 long texts at once
    take much memory in Spark and again in each worker.
    """
    path = path or fresh_dir(spark, name)
    settings = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true", "spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)}
    before = {setting: spark.conf.get(setting) for setting in settings}
    try:
        for setting, value in settings.items():
            spark.conf.set(setting, value)
        table.write.parquet(path)
    finally:
        for setting, value in before.items():
            spark.conf.set(setting, value)
    return spark.read.schema(table.schema).parquet(path)


@contextmanager
def passing(spark: SparkSession, table: DataFrame, name: str) -> Iterator[DataFrame]:
    """A stored table that is removed when the block ends; what was made from it must be stored by then."""
    path = fresh_dir(spark, name)
    yield store(spark, table, name, path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """A function that stores tables, all of which are removed when the block ends."""
    with ExitStack() as tables:
        yield lambda table, name: tables.enter_context(passing(spark, table, name))


def texts_of(docs: DataFrame, wanted: DataFrame, bits: int = 24) -> DataFrame:
    """(doc_id, text) of about the wanted documents, without moving the others' texts.

    Ids are looked up in a bit table of a fixed size of two megabytes; the few
    others that it lets through go in the join that follows.
    """
    slot = F.xxhash64("doc_id").bitwiseAND((1 << bits) - 1)
    rows = wanted.select(slot.alias("slot")).groupBy(F.shiftright("slot", 5).alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 31 as int))")).alias("bits"))
    table = np.zeros((1 << bits) // 32, np.uint32)
    for at, value in rows.toLocalIterator():
        table[at] = value
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def pick(batches):
        for batch in batches:
            slots = batch.column(2).to_numpy()
            keep = (shared.value[slots >> 5] >> (slots & 31).astype(np.uint32)) & 1
            yield pa.RecordBatch.from_arrays(batch.columns[:2], ["doc_id", "text"]).filter(pa.array(keep == 1))

    return docs.select(F.col("doc_id").cast("long"), "text").select("doc_id", "text", slot.alias("slot")).mapInArrow(pick, "doc_id long, text string")


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of texts of about ``limit`` bytes: (first row, end row, bytes, text bounds).

    Null texts count as empty.
    """
    texts = (texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts).fill_null("").cast(pa.large_string())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    every = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        end = int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1
        end = min(max(end, first + 1), len(texts))
        yield first, end, every[bounds[first] : bounds[end]], bounds[first : end + 1] - bounds[first]
        first = end


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def powers(base: int) -> np.ndarray:
        out = np.full(size, base, np.uint64)
        out[0] = 1
        return np.cumprod(out, dtype=np.uint64)

    return powers(_BASE), powers(_UNBASE)


@cache
def _byte_values(fold_case: bool) -> np.ndarray:
    values = np.random.default_rng(20240401).integers(1, 1 << 63, 256, dtype=np.uint64)
    if fold_case:
        values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any part of them can be used alone."""
    hashes = (hashes ^ (hashes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> np.uint64(31))


class Substrings:
    """64-bit hashes of any substrings of a byte array, from one prefix sum."""

    def __init__(self, data: np.ndarray, fold_case: bool = False) -> None:
        size = 1 << max(20, int(len(data)).bit_length())
        powers, self._unpowers = _powers(size)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_byte_values(fold_case)[data] * powers[: len(data)], out=self._sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self._sums[ends] - self._sums[starts]) * self._unpowers[starts] + (ends - starts).astype(np.uint64))


def word_spans(data: np.ndarray, bounds: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of word bytes, and where each text's words begin.

    ``is_word`` says for each of the 256 byte values whether it belongs to words.
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = is_word[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[bounds] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    return starts, ends, np.searchsorted(starts, bounds)


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A 256-entry table that is true for the byte values in the given inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


def list_array(flat: np.ndarray, sizes: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    """A list column from its flattened values and the length of each list."""
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat, kind))
