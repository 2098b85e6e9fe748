"""Text quality from a small convolutional network over bytes, in numpy.

Filters slide over the whole text.  Their strongest response is kept in each of
many overlapping chunks, and the chunks' average and maximum give one
probability.  Besides its value, each byte tells the filters whether it repeats
a stretch shortly before it, which no filter of a few bytes could see.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webtrail.llm.samples import fold, training_sample
from webtrail.llm.textbytes import blocks

#: Bytes seen by a filter, number of filters, and half the length of a chunk.
WIDTH, FILTERS, STEP = 5, 8, 128
#: A byte is a repeat if this many bytes up to it equal those up to ``_FARTHEST`` bytes earlier.
_REPEATED, _FARTHEST = 8, 24


def byte_inputs(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The byte values, plus 256 where the text repeats itself."""
    repeats = np.zeros(len(data), bool)
    for lag in range(1, _FARTHEST + 1):
        same = np.zeros(len(data), bool)
        same[lag:] = data[lag:] == data[:-lag]
        reach = 1
        while reach < _REPEATED:  # runs of equal bytes, doubled in length each time
            same[reach:] &= same[:-reach]
            same[:reach] = False
            reach *= 2
        repeats |= same
    for start in bounds[:-1]:  # nothing before the text counts
        repeats[start : start + _REPEATED + _FARTHEST] = False
    return data.astype(np.int32) + 256 * repeats


@dataclass
class ByteNetwork:
    """Filters (width, input, filter), their bias, and the weights of the pooled responses."""

    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    offset: float

    def _pooled(self, inputs: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Strongest response of each filter in each block of ``STEP`` bytes; the blocks' starts and texts."""
        response = self.filters[0][inputs]
        for ahead in range(1, WIDTH):
            seen = self.filters[ahead][inputs[ahead:]]
            # Bytes after the end of a text count as zero, whatever text follows.
            past = (bounds[1:, None] - 1 - np.arange(ahead)).ravel()
            seen[past[(past >= 0) & (past < len(seen))]] = 0
            response[:-ahead] += seen
        blocks_of = np.maximum(-(-np.diff(bounds) // STEP), 0)
        text = np.repeat(np.arange(len(blocks_of)), blocks_of)
        starts = bounds[:-1][text] + STEP * (np.arange(len(text)) - np.repeat(np.cumsum(blocks_of) - blocks_of, blocks_of))
        for end in bounds[1:]:  # a filter that isn't filled can only speak against a text
            response[max(end - WIDTH + 1, 0) : end] = np.minimum(response[max(end - WIDTH + 1, 0) : end], 0)
        return response, starts, text

    def features(self, inputs: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Per text: average and maximum over its chunks of two blocks each."""
        out = np.zeros((len(bounds) - 1, 2 * FILTERS), np.float32)
        if not len(inputs):
            return out
        response, starts, text = self._pooled(inputs, bounds)
        chunk = np.maximum.reduceat(response, starts, axis=0)
        joined = text[1:] == text[:-1]
        chunk[:-1][joined] = np.maximum(chunk[:-1], chunk[1:])[joined]
        chunk = np.tanh(np.maximum(chunk + self.bias, 0))
        first = np.flatnonzero(np.append(True, ~joined))
        out[text[first], :FILTERS] = np.add.reduceat(chunk, first, axis=0) / np.diff(np.append(first, len(text)))[:, None]
        out[text[first], FILTERS:] = np.maximum.reduceat(chunk, first, axis=0)
        return out

    def scores(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.features(byte_inputs(data, bounds), bounds) @ self.weights + self.offset).astype(float)))

    @classmethod
    def learn(cls, sample: list[tuple[str, int]], epochs: int = 12, batch: int = 32, rate: float = 0.02) -> ByteNetwork:
        """Adam on the cross-entropy, both labels weighing the same; the gradient follows the strongest responses."""
        rng = np.random.default_rng(5)
        net = cls(rng.normal(0, 0.1, (WIDTH, 512, FILTERS)).astype(np.float32), np.full(FILTERS, 0.1, np.float32), rng.normal(0, 0.3, 2 * FILTERS).astype(np.float32), 0.0)
        texts = [np.frombuffer(text.encode(), np.uint8) for text, _ in sample]
        inputs = [byte_inputs(text, np.array([0, len(text)])) for text in texts]
        wanted = np.array([label for _, label in sample], np.float32)
        balance = np.where(wanted == 1, 0.5 / max(wanted.mean(), 1e-6), 0.5 / max(1 - wanted.mean(), 1e-6))
        state, turn = None, 0
        for _ in range(epochs):
            order = rng.permutation(len(sample))
            for at in range(0, len(order), batch):
                some = order[at : at + batch]
                bounds = np.concatenate([[0], np.cumsum([len(inputs[i]) for i in some])])
                grads = net._gradient(np.concatenate([inputs[i] for i in some]), bounds, wanted[some], balance[some])
                state = state or [[np.zeros_like(g), np.zeros_like(g)] for g in grads]
                turn += 1
                steps = []
                for (mean, square), grad in zip(state, grads, strict=True):
                    mean += 0.1 * (grad - mean)
                    square += 0.01 * (grad**2 - square)
                    steps.append(rate * (mean / (1 - 0.9**turn)) / (np.sqrt(square / (1 - 0.99**turn)) + 1e-6))
                net.filters -= steps[0]
                net.bias -= steps[1]
                net.weights -= steps[2]
                net.offset -= float(steps[3][0])
        return net

    def _gradient(self, inputs: np.ndarray, bounds: np.ndarray, wanted: np.ndarray, balance: np.ndarray) -> list[np.ndarray]:
        response, starts, text = self._pooled(inputs, bounds)
        ends = np.append(starts[1:], len(inputs))
        best = np.stack([a + response[a:b].argmax(0) for a, b in zip(starts, ends, strict=True)])
        high = np.take_along_axis(response, best, 0)
        joined = np.append(text[1:] == text[:-1], False)
        later = joined[:, None] & (np.roll(high, -1, 0) > high)
        best, high = np.where(later, np.roll(best, -1, 0), best), np.where(later, np.roll(high, -1, 0), high)
        chunk = np.tanh(np.maximum(high + self.bias, 0))
        first = np.flatnonzero(np.append(True, text[1:] != text[:-1]))
        size = np.bincount(text)[:, None]
        top = np.maximum.reduceat(chunk, first, axis=0)
        pooled = np.hstack([np.add.reduceat(chunk, first, axis=0) / size, top])
        error = (1 / (1 + np.exp(-(pooled @ self.weights + self.offset))) - wanted) * balance / len(wanted)
        back = error[text, None] * (self.weights[:FILTERS] / size[text] + self.weights[FILTERS:] * (chunk == top[text]))
        back = back * (1 - chunk**2) * (high + self.bias > 0)
        filters = np.zeros_like(self.filters)
        column = np.broadcast_to(np.arange(FILTERS), best.shape)
        for ahead in range(WIDTH):
            inside = best + ahead < bounds[1:][text][:, None]
            np.add.at(filters[ahead], (inputs[np.minimum(best + ahead, len(inputs) - 1)][inside], column[inside]), back[inside])
        return [filters, back.sum(0), (error[:, None] * pooled).sum(0) + 1e-4 * self.weights, np.array([error.sum()])]


def score_quality(spark: SparkSession, docs: DataFrame, labels: DataFrame, rows: int = 700) -> DataFrame:
    """One row per document: doc_id, held_out, score (near 1: good text) and predicted.

    Learns from at most ``rows`` documents of each label outside the held-out
    third.  A null text counts as empty and gets the score of a text without any
    response; without labelled documents every score is 0.5.
    """
    sample = training_sample(docs, labels.where(fold(3) != 1), "quality", rows)
    shared = spark.sparkContext.broadcast(ByteNetwork.learn(sample) if sample else None)

    def score(batches):
        net = shared.value
        for batch in batches:
            for a, b, data, bounds in blocks(batch.column(2)):
                scores = net.scores(data, bounds) if net else np.full(b - a, 0.5)
                yield pa.RecordBatch.from_arrays([*(batch.column(i).slice(a, b - a) for i in (0, 1)), pa.array(scores)], ["doc_id", "held_out", "score"])

    rows_in = docs.select(F.col("doc_id").cast("long"), (fold(3) == 1).alias("held_out"), "text")
    return rows_in.mapInArrow(score, "doc_id long, held_out boolean, score double").withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def score_quality_job(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Quality of the documents table, learned from the labels table."""
    return score_quality(spark, spark.read.parquet(f"{corpus_dir}/documents.parquet"), spark.read.parquet(f"{corpus_dir}/labels.parquet"))
