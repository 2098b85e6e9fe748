"""Phrases whose words occur together far more often than apart, per language.

Phrases are counted by sorting suffix pointers, which are word positions seen as
the words that follow:

1. Words, then pairs and triples of words, are counted first.  A phrase can't be
   frequent if a pair or triple in it isn't, so a suffix ends before its first rare
   one, and most positions drop out without being moved.  The more text there is, the
   more pairs are frequent, but most triples made of them stay rare.
2. The remaining suffixes are routed by their three leading words, so everything
   that starts alike meets in one task and no common word or pair fills one alone.
3. There, multikey three-way quicksort splits them word by word down to the longest
   phrase.  The size of an equal part is the count of its phrase, and parts that
   are too small are abandoned unsorted.

Rare words, pairs and triples are recognised by bit tables of a fixed size.  A table lets a
few of them through, which costs a little work and changes no count.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from webtrail.llm.textbytes import Substrings, blocks, byte_class, mixed, store, word_spans

#: Bytes that end a piece of text, which no phrase crosses, and bytes of words.
_ENDS = byte_class((0x0A, 0x0D), *((ord(mark),) * 2 for mark in ".,;:!?"))
_WORD = ~(_ENDS | byte_class((0x20, 0x20), (0x09, 0x09)))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

#: Suffixes sorted in one go.
_BUCKET_ROWS = 200_000


@dataclass
class _Words:
    """The words of a block of texts, as hashes that differ between languages."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    lang: np.ndarray
    hashes: np.ndarray
    #: Whether the next word belongs to the same piece of text.
    joined: np.ndarray

    def pairs(self, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of pairs of frequent words, and the pairs' hashes."""
        known = _in_table(frequent, self.hashes)
        at = np.flatnonzero(self.joined[:-1] & known[:-1] & known[1:])
        return at, mixed(self.hashes[at] * np.uint64(0x9FB21C651E98DF25) + self.hashes[at + 1])

    def triples(self, frequent: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of triples made of two frequent pairs, and the triples' hashes."""
        at, hashes = self.pairs(frequent)
        known = _in_table(pairs, hashes)
        at, hashes = at[known], hashes[known]
        next_too = np.flatnonzero(at[1:] == at[:-1] + 1)
        at = at[next_too]
        return at, mixed(hashes[next_too] * np.uint64(0x9FB21C651E98DF25) + self.hashes[at + 2])

    def texts(self, first: np.ndarray, last: np.ndarray) -> pa.Array:
        """The words from ``first`` to ``last``, joined by single spaces."""
        raw = self.data.tobytes()
        return pa.array([b" ".join(raw[a:b].split()) for a, b in zip(self.starts[first].tolist(), self.ends[last].tolist(), strict=True)], pa.binary()).cast(pa.string())


def _words(batches) -> Iterator[_Words]:
    """Blocks of words from batches of (lang, text)."""
    for batch in batches:
        langs = np.array(batch.column(0).to_pylist(), object)
        for a, b, data, bounds in blocks(batch.column(1)):
            starts, ends, first = word_spans(data, bounds, _WORD)
            if not len(starts):
                continue
            lang = np.repeat(langs[a:b], np.diff(first))
            salts = np.repeat(np.array([zlib.crc32(name.encode()) for name in langs[a:b]], np.uint64), np.diff(first))
            stops = np.append(0, np.cumsum(_ENDS[data]))
            joined = np.append(stops[starts[1:]] == stops[ends[:-1]], False)
            joined[first[1:][first[1:] > 0] - 1] = False
            yield _Words(_LOWER[data], starts, ends, lang, mixed(Substrings(data, fold_case=True).hashes(starts, ends) + salts), joined)


def _in_table(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slots = (hashes % np.uint64(32 * len(table))).astype(np.int64)
    return (table[slots >> 5] >> (slots & 31).astype(np.uint32)) & 1 == 1


def bit_table(hashes: DataFrame, bits: int = 26) -> np.ndarray:
    """A table of 2**``bits`` bits (8 MB by default) in which those of all ``hash`` values are set."""
    slot = F.col("hash").bitwiseAND((1 << bits) - 1)
    rows = hashes.select(slot.alias("slot")).groupBy(F.shiftright("slot", 5).alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 31 as int))")).alias("set")).toArrow()
    table = np.zeros((1 << bits) // 32, np.uint32)
    table[rows["at"].to_numpy()] = rows["set"].to_numpy().astype(np.uint32)
    return table


def word_counts(texts: DataFrame) -> DataFrame:
    """(lang, phrase, times, hash) of every word."""

    def count(batches):
        for words in _words(batches):
            hashes, first, times = np.unique(words.hashes, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.lang[first], pa.string()), words.texts(first, first), pa.array(times), pa.array(hashes.view(np.int64))], ["lang", "phrase", "times", "hash"])

    return texts.mapInArrow(count, "lang string, phrase string, times long, hash long").groupBy("lang", "phrase").agg(F.sum("times").alias("times"), F.min("hash").alias("hash"))


def _frequent(texts: DataFrame, hashes_of: Callable[[_Words], np.ndarray], least: int) -> DataFrame:
    """Each ``hash`` that ``hashes_of`` gives at least ``least`` times over all texts."""

    def count(batches):
        for words in _words(batches):
            hashes, times = np.unique(hashes_of(words), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(times)], ["hash", "times"])

    return texts.mapInArrow(count, "hash long, times long").groupBy("hash").agg(F.sum("times").alias("times")).where(F.col("times") >= least).select("hash")


def frequent_pairs(texts: DataFrame, frequent_words: np.ndarray, least: int) -> DataFrame:
    """The ``hash`` of every pair of words that occurs at least ``least`` times."""
    known = texts.sparkSession.sparkContext.broadcast(frequent_words)
    return _frequent(texts, lambda words: words.pairs(known.value)[1], least)


def frequent_triples(texts: DataFrame, frequent_words: np.ndarray, pairs: np.ndarray, least: int) -> DataFrame:
    """The ``hash`` of every triple of words that occurs at least ``least`` times."""
    known = texts.sparkSession.sparkContext.broadcast((frequent_words, pairs))
    return _frequent(texts, lambda words: words.triples(*known.value)[1], least)


def suffixes(texts: DataFrame, frequent_words: np.ndarray, pairs: np.ndarray, triples: np.ndarray, longest: int) -> DataFrame:
    """(lang, phrase, times): the words from each position on, up to the first rare pair or triple; equal ones are one row."""
    known = texts.sparkSession.sparkContext.broadcast((frequent_words, pairs, triples))

    def cut(batches):
        for words in _words(batches):
            frequent, pairs, triples = known.value
            at, hashes = words.pairs(frequent)
            first = at[_in_table(pairs, hashes)]
            at, hashes = words.triples(frequent, pairs)
            follows = np.zeros(len(words.starts) + longest, bool)
            follows[at[_in_table(triples, hashes)]] = True
            last, key, going = first + 1, words.hashes[first] * np.uint64(3) + words.hashes[first + 1], np.ones(len(first), bool)
            for ahead in range(longest - 2):
                going &= follows[first + ahead]
                last[going] += 1
                key[going] = mixed(key[going]) + words.hashes[last[going]]
            _, one, times = np.unique(mixed(key) + (last - first).astype(np.uint64), return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.lang[first[one]], pa.string()), words.texts(first[one], last[one]), pa.array(times)], ["lang", "phrase", "times"])

    return texts.mapInArrow(cut, "lang string, phrase string, times long").groupBy("lang", "phrase").agg(F.sum("times").alias("times"))


def multikey_quicksort(keys: np.ndarray, times: np.ndarray, least: int, parts: list[np.ndarray], depth: int) -> Iterator[tuple[int, int, int]]:
    """(row, length, count) of each prefix longer than ``depth`` that occurs at least ``least`` times.

    ``keys`` holds a word number in each column, -1 after the end of a suffix, and
    the rows of each of ``parts`` agree in their first ``depth`` columns.
    """
    todo = [(rows, depth) for rows in parts]
    while todo:
        rows, depth = todo.pop()
        word = keys[rows, depth]
        pivot = word[len(word) // 2]
        for part in (rows[word < pivot], rows[word > pivot]):
            if times[part].sum() >= least:
                todo.append((part, depth))
        equal = rows[word == pivot]
        count = int(times[equal].sum())
        if pivot >= 0 and count >= least:
            yield int(equal[0]), depth + 1, count
            if depth + 1 < keys.shape[1]:
                todo.append((equal, depth + 1))


def phrase_counts(found: DataFrame, least: int, longest: int) -> DataFrame:
    """(lang, phrase, times) of all phrases of two to ``longest`` words that occur at least ``least`` times."""
    buckets = found.count() // _BUCKET_ROWS + 1
    leading = F.slice(F.split("phrase", " "), 1, 3)

    def count(table: pa.Table) -> pa.Table:
        """The frequent phrases of three words or more in one bucket."""
        langs, phrases, times = table["lang"].to_pylist(), [phrase.split(" ") for phrase in table["phrase"].to_pylist()], table["times"].to_numpy()
        numbers: dict[str, int] = {}
        keys = np.full((len(phrases), longest), -1)
        for row, phrase in enumerate(phrases):
            keys[row, : len(phrase)] = [numbers.setdefault(word, len(numbers)) for word in phrase]
        # Suffixes with the same leading pair form the first parts.
        lang = np.unique(langs, return_inverse=True)[1]
        order = np.lexsort((keys[:, 1], keys[:, 0], lang))
        heads = np.column_stack((lang, keys[:, :2]))[order]
        parts = np.split(order, np.flatnonzero((heads[1:] != heads[:-1]).any(axis=1)) + 1)
        rows = list(multikey_quicksort(keys, times, least, [part for part in parts if times[part].sum() >= least], 2))
        counted = [(langs[row], " ".join(phrases[row][:length]), size) for row, length, size in rows]
        return pa.table(list(zip(*counted, strict=True)) or [[], [], []], pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("times", pa.int64())]))

    # A pair can be in several buckets, so pairs are added up on their own.
    pairs = found.select("lang", F.substring_index("phrase", " ", 2).alias("phrase"), "times").groupBy("lang", "phrase").agg(F.sum("times").alias("times")).where(F.col("times") >= least)
    if longest == 2:
        return pairs
    routed = found.where(F.size(F.split("phrase", " ")) > 2).withColumn("bucket", F.pmod(F.xxhash64("lang", leading), F.lit(buckets)))
    return pairs.union(routed.groupBy("bucket").applyInArrow(count, "lang string, phrase string, times long"))


def _parts(first: str, last: str) -> str:
    """SQL for words ``first`` to ``last`` of the array ``words``, joined by spaces."""
    return f"array_join(slice(words, {first}, {last} - {first} + 1), ' ')"


def scored(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Phrases with the lowest score floor(2000000 * a / (l + r)) over all ways to cut them in two."""
    cuts = f"explode(transform(sequence(1, size(words) - 1), k -> struct(k, {_parts('1', 'k')} as first, {_parts('k + 1', 'size(words)')} as rest))) as cut"
    part = lambda side, name: counts.select("lang", F.col("phrase").alias(side), F.col("times").alias(name))
    halves = phrases.selectExpr("lang", "phrase", "times as a", cuts).select("lang", "phrase", "a", "cut.*")
    halves = halves.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"])
    score = F.expr("cast(a as decimal(20, 0)) * 2000000 div cast(l + r as decimal(20, 0))")
    return halves.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def collocations(spark: SparkSession, docs: DataFrame, least: int = 30, longest: int = 4, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n and score.

    Texts are compared with A-Z in lower case.  Words are separated by spaces and
    tabs, and no phrase crosses a line end or one of ``. , ; : ! ?``.  Phrases have
    two to ``longest`` words and occur ``a`` times, at least ``least``.  Cut in two,
    their parts occur ``l`` and ``r`` times; the cut with the lowest
    floor(2000000 * a / (l + r)) gives the score, the first one among equals.  ``n``
    is the number of words of the language.  A phrase inside a longer one that
    occurs at least 80 % as often is left out.  Equal scores are ranked by ``a``,
    then by the phrase.  Null texts are empty and a null language counts as
    ``und``; repeated rows count each time.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    words = store(spark, word_counts(texts), "words")
    frequent = words.where(F.col("times") >= least)
    known = bit_table(frequent)
    pairs = bit_table(frequent_pairs(texts, known, least))
    triples = bit_table(frequent_triples(texts, known, pairs, least))
    found = store(spark, suffixes(texts, known, pairs, triples, longest), "suffixes")
    phrases = store(spark, phrase_counts(found, least, longest), "phrases").withColumn("words", F.split("phrase", " "))
    inner = f"explode(flatten(transform(sequence(2, size(words) - 1), s -> transform(sequence(1, size(words) - s + 1), i -> {_parts('i', 'i + s - 1')})))) as phrase"
    longer = phrases.where("size(words) > 2").selectExpr("lang", "times", inner).groupBy("lang", "phrase").agg(F.max("times").alias("within"))
    own = phrases.join(longer, ["lang", "phrase"], "left").where("within is null or 100 * within < 80 * times")
    ranked = scored(own, frequent.select("lang", "phrase", "times").union(phrases.select("lang", "phrase", "times")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = ranked.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return best.join(words.groupBy("lang").agg(F.sum("times").alias("n")), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def collocations_job(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language of the documents table."""
    return collocations(spark, spark.read.parquet(f"{corpus_dir}/documents.parquet"))
