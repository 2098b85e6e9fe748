"""Language identification by prediction by partial matching.

Each language has a context tree over bytes.  A byte's probability comes from
the longest context of up to three bytes known to the tree; a byte that never
followed it is coded by an escape and the next shorter context, in which the
bytes already ruled out are excluded.  The tree is frozen after training, so
every code length is known in advance and texts are scored by table lookups.
The language with the shortest code wins.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webtrail.llm.samples import fold, training_sample
from webtrail.llm.textbytes import blocks

#: Bytes of context at most.
ORDER = 3
_SPACE = ord(" ")


@dataclass
class ContextTrees:
    """Frozen context trees of several languages over a common set of contexts.

    ``symbols`` maps bytes to symbols, ``contexts`` three preceding symbols to
    the deepest known context, and ``bits`` holds the code length of each symbol
    after each context for every language.
    """

    languages: list[str]
    symbols: np.ndarray
    contexts: np.ndarray
    bits: np.ndarray

    @classmethod
    def learn(cls, sample: list[tuple[str, str]], least: int = 4) -> ContextTrees:
        """Count the sample's contexts; those seen less than ``least`` times are left to shorter ones."""
        languages = sorted({language for _, language in sample})
        data = {name: _folded(np.frombuffer("\n ".join([" ", *(t for t, g in sample if g == name)]).encode(), np.uint8)) for name in languages}
        used = np.flatnonzero(np.bincount(np.concatenate([*data.values(), [_SPACE]]), minlength=256))
        symbols = np.full(256, len(used), np.int64)  # the last symbol stands for all other bytes
        symbols[used] = np.arange(len(used))
        size = len(used) + 1
        known, chance, first = [np.zeros(1, np.int64)], np.full((1, size, len(languages)), 1 / size), 0
        places, tables = np.zeros(1, np.int64), []
        for order in range(ORDER + 1):
            counts = []
            for text in data.values():
                code = np.zeros(max(len(text) - order, 0), np.int64)
                for ahead in range(order + 1):
                    code = code * size + symbols[text[ahead : len(text) - order + ahead]]
                counts.append(np.unique(code, return_counts=True))
            seen, total = np.unique(np.concatenate([code // size for code, _ in counts]), return_inverse=True)
            total = np.bincount(total, np.concatenate([n for _, n in counts]), len(seen))
            contexts = seen[total >= least] if order else np.zeros(1, np.int64)
            n = np.zeros((len(contexts), size, len(languages)))
            for i, (code, times) in enumerate(counts):
                at = np.searchsorted(contexts, code // size).clip(max=len(contexts) - 1)
                hit = contexts[at] == code // size
                n[at[hit], code[hit] % size, i] = times[hit]
            shorter = chance[np.searchsorted(known[-1], contexts % size ** max(order - 1, 0))]
            distinct, whole = (n > 0).sum(1, keepdims=True), n.sum(1, keepdims=True)
            left = np.where(n > 0, 0, shorter)
            escape = distinct / np.maximum(whole + distinct, 1) / np.maximum(left.sum(1, keepdims=True), 1e-300)
            chance = np.where(whole > 0, np.where(n > 0, n / np.maximum(whole + distinct, 1), escape * left), shorter)
            tables.append(-np.log2(np.maximum(chance, 1e-12)).astype(np.float32))
            places = np.tile(places, size) if order else places
            places[contexts] = first + np.arange(len(contexts))
            first += len(contexts)
            known.append(contexts)
        return cls(languages, symbols.astype(np.int32), places.astype(np.int32), np.concatenate(tables))

    def code_lengths(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Bits that each text takes in each language; texts start after spaces."""
        size = self.bits.shape[1]
        symbol = self.symbols[_folded(data)]
        context = np.zeros(len(data), np.int32)
        for back in range(ORDER, 0, -1):
            before = np.empty_like(symbol)
            before[back:] = symbol[:-back]
            for ahead in range(back):
                at = bounds[:-1] + ahead
                before[at[at < bounds[1:]]] = self.symbols[_SPACE]
            context = context * size + before
        bits = self.bits.reshape(-1, len(self.languages))[self.contexts[context] * size + symbol]
        out = np.zeros((len(bounds) - 1, len(self.languages)))
        full = np.diff(bounds) > 0
        if full.any():
            out[full] = np.add.reduceat(bits, bounds[:-1][full], axis=0, dtype=np.float64)
        return out


def _folded(data: np.ndarray) -> np.ndarray:
    return np.where((data >= ord("A")) & (data <= ord("Z")), data + 32, data)


def _has_letter(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    low = _folded(data)
    letters = np.concatenate([[0], np.cumsum((low >= ord("a")) & (low <= ord("z")))])
    found = letters[bounds[1:]] > letters[bounds[:-1]]
    for i in np.flatnonzero(~found & (np.diff(bounds) > 0)):
        found[i] = any(map(str.isalpha, data[bounds[i] : bounds[i + 1]].tobytes().decode(errors="ignore")))
    return found


def identify_languages(spark: SparkSession, docs: DataFrame, rows: int = 400, carry: bool = False) -> DataFrame:
    """One row per document: doc_id, held_out, lang_pred and score; ``carry`` adds the whole row as ``document``.

    Learns from at most ``rows`` documents per value of ``lang`` outside the
    held-out quarter.  ``score`` is the posterior probability of the language.
    Null texts and texts without letters are ``und`` with score 0, as is
    everything when no labelled text exists.
    """
    labels = docs.where(fold(4) != 2).select("doc_id", "lang")
    sample = training_sample(docs, labels, "lang", rows)
    trees = spark.sparkContext.broadcast(ContextTrees.learn(sample) if sample else None)

    def predict(batches):
        model = trees.value
        for batch in batches:
            for a, b, data, bounds in blocks(batch.column(2)):
                score, best = np.zeros(b - a), np.zeros(b - a, int)
                letters = _has_letter(data, bounds) & (model is not None)
                if model:
                    bits = model.code_lengths(data, bounds)
                    best = bits.argmin(1)
                    score = 1 / np.exp2(np.maximum(bits.min(1, keepdims=True) - bits, -1000)).sum(1)
                names = np.where(letters, np.array(model.languages if model else ["und"], object)[best], "und")
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(i).slice(a, b - a) for i in (0, 1)), pa.array(names, pa.string()), pa.array(np.where(letters, score, 0.0)), *(column.slice(a, b - a) for column in batch.columns[3:])],
                    ["doc_id", "held_out", "lang_pred", "score", "document"][: batch.num_columns + 1],
                )

    rows_in = docs.select(F.col("doc_id").cast("long"), (fold(4) == 2).alias("held_out"), "text", *([F.struct("*").alias("document")] if carry else []))
    more = f", document {rows_in.schema['document'].dataType.simpleString()}" if carry else ""
    return rows_in.mapInArrow(predict, f"doc_id long, held_out boolean, lang_pred string, score double{more}")


def identify_languages_job(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Languages of the documents table."""
    return identify_languages(spark, spark.read.parquet(f"{corpus_dir}/documents.parquet"))
