"""Toxicity of documents from a lexicon that also catches misspelled terms.

The lexicon is a trie of word stems learned from labelled documents.  It is
intersected with the automaton that accepts everything within one edit, and the
result is one transition table, so all words of many texts are matched at once,
byte by byte.  A context window around each match tells quotation from abuse.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webtrail.llm.samples import fold, training_sample
from webtrail.llm.textbytes import blocks, byte_class, word_spans

#: Words are runs of ASCII letters, digits and all non-ASCII characters.
_WORD = byte_class((ord("0"), ord("9")), (ord("A"), ord("Z")), (ord("a"), ord("z")), (0x80, 0xFF))
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[ord("A") : ord("Z") + 1] += 32
#: Quotation marks are looked for this many bytes around a match.
_CONTEXT = 40
#: Third bytes of typographic quotation marks after the bytes E2 80, and second bytes of those after C2.
_MARKS_3, _MARKS_2 = byte_class((0x98, 0x9F), (0xB9, 0xBA)), byte_class((0xAB, 0xAB), (0xBB, 0xBB))


def plain_quotes(data: np.ndarray) -> np.ndarray:
    """The bytes with all quotation marks as ASCII ones, of the same length; an apostrophe within a word is none."""
    out = data.copy()
    two = np.flatnonzero((data[:-1] == 0xC2) & _MARKS_2[data[1:]])
    three = np.flatnonzero((data[:-2] == 0xE2) & (data[1:-1] == 0x80) & _MARKS_3[data[2:]])
    inside = three[(three > 0) & (three + 3 < len(data)) & (data[np.minimum(three + 2, len(data) - 1)] == 0x99)]
    inside = inside[_WORD[data[inside - 1]] & _WORD[data[inside + 3]]]
    for at, size in ((two, 2), (three, 3)):
        for i in range(size):
            out[at + i] = ord('"')
    for i in range(3):
        out[inside + i] = ord("'")
    return out


def learn_stems(sample: list[tuple[str, int]], shortest: int = 4, least: float = 0.01) -> list[bytes]:
    """Word stems that mark toxic documents, the most frequent first.

    A toxic document counts half for each stem already found in it, so that the
    other words of a few copied documents are not taken for toxic terms.  A clean
    document with the stem counts against it twenty times.  ``least`` is the share
    of toxic documents, and never less than four, that a stem must be left with.
    """
    docs: dict[int, list[set[bytes]]] = {0: [], 1: []}
    for text, toxic in sample:
        data = _FOLD[plain_quotes(np.frombuffer(text.encode(), np.uint8))]
        starts, ends, _ = word_spans(data, np.array([0, len(data)]), _WORD)
        raw = data.tobytes()
        docs[int(toxic == 1)].append({raw[a:b] for a, b in zip(starts, ends, strict=True)})
    least = max(4, least * len(docs[1]))
    clean_words, toxic_words = (Counter(word for words in docs[label] for word in words) for label in (0, 1))
    stems = lambda words: {word[:size] for word in words for size in range(shortest, min(len(word), 16) + 1)}
    suspects = {word for word in toxic_words if toxic_words[word] > 2 * clean_words[word] * len(docs[1]) / max(len(docs[0]), 1)}
    marked: dict[bytes, set[int]] = {}
    for i, words in enumerate(docs[1]):
        for stem in stems(words & suspects):
            marked.setdefault(stem, set()).add(i)
    marked = {stem: found for stem, found in marked.items() if len(found) >= least}
    clean = Counter(stem for words in docs[0] for stem in {w[:n] for w in words for n in range(shortest, min(len(w), 16) + 1)} & marked.keys())
    chosen, weight = [], np.ones(len(docs[1]))
    while marked:
        gain = {stem: weight[list(found)].sum() - 20 * clean[stem] for stem, found in marked.items()}
        best = max(marked, key=lambda stem: (gain[stem], len(stem), stem))
        if gain[best] < least:
            break
        chosen.append(best)
        weight[list(marked[best])] /= 2
        marked = {stem: found for stem, found in marked.items() if gain[stem] >= least and not stem.startswith(best) and not best.startswith(stem)}
    return chosen


@dataclass
class FuzzyLexicon:
    """The trie of ``stems`` intersected with a one-edit Levenshtein automaton, as one table.

    State 0 is dead and state 1 is the start.  ``exact`` and ``near`` give for
    each state the stem just read without and with an edit, or -1.
    """

    stems: list[bytes]
    steps: np.ndarray = field(init=False)
    exact: np.ndarray = field(init=False)
    near: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        children: list[dict[int, int]] = [{}]
        ends: dict[int, int] = {}
        for number, stem in enumerate(self.stems):
            node = 0
            for byte in stem:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                node = children[node][byte]
            ends[node] = number
        letters = sorted({byte for nodes in children for byte in nodes})

        def closed(places: set[tuple[int, int]]) -> frozenset:
            return frozenset(places | {(child, 1) for node, edits in places if not edits for child in children[node].values()})

        start = closed({(0, 0)})
        states, steps, waiting = {frozenset(): 0, start: 1}, [np.zeros(256, np.int32)], [start]
        for places in waiting:
            reached: dict[int, set] = {byte: set() for byte in [*letters, -1]}
            for node, edits in places:
                if not edits:  # one byte too many, or another one than expected
                    for after in reached.values():
                        after |= {(node, 1), *((child, 1) for child in children[node].values())}
                for byte, child in children[node].items():
                    reached[byte].add((child, edits))
            row = {}
            for byte, after in reached.items():
                after = closed(after)
                if after not in states:
                    states[after] = len(states)
                    waiting.append(after)
                row[byte] = states[after]
            steps.append(np.array([row.get(byte, row[-1]) for byte in range(256)], np.int32))
        self.steps = np.stack(steps)
        label = lambda edits: np.array([next((ends[node] for node, used in sorted(places) if used == edits and node in ends), -1) for places in states])
        self.exact, self.near = label(0), label(1)

    def match(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per word the stem it begins with, and the one it begins with but for one edit; -1 for none."""
        exact, near = np.full(len(starts), -1), np.full(len(starts), -1)
        words, state, at = np.arange(len(starts)), np.ones(len(starts), np.int32), 0
        while len(words):
            state = self.steps[state, _FOLD[data[starts[words] + at]]]
            exact[words] = np.maximum(exact[words], self.exact[state])
            near[words] = np.maximum(near[words], self.near[state])
            at += 1
            alive = (state > 0) & (starts[words] + at < ends[words])
            words, state = words[alive], state[alive]
        return exact, np.where(exact < 0, near, -1)


@dataclass
class ToxicityModel:
    """Lexicon, the stems whose misspellings count, and logistic weights of the match counts."""

    lexicon: FuzzyLexicon
    trusted: np.ndarray
    weights: np.ndarray

    def features(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Per text: whether and how often terms are used as abuse, misspelled, and quoted."""
        data = plain_quotes(data)
        starts, ends, first = word_spans(data, bounds, _WORD)
        exact, near = self.lexicon.match(data, starts, ends)
        near = np.where((near >= 0) & self.trusted[near], near, -1)
        text = np.repeat(np.arange(len(bounds) - 1), np.diff(first))
        hit = np.flatnonzero((exact >= 0) | (near >= 0))
        marks = np.concatenate([[0], np.cumsum(data == ord('"'))])
        low, high = bounds[text[hit]], bounds[text[hit] + 1]
        quoted = (marks[starts[hit]] > marks[np.maximum(starts[hit] - _CONTEXT, low)]) & (marks[np.minimum(ends[hit] + _CONTEXT, high)] > marks[ends[hit]])
        kinds = [(exact[hit] >= 0) & ~quoted, (near[hit] >= 0) & ~quoted, quoted]
        counts = np.stack([np.bincount(text[hit], kind, len(bounds) - 1) for kind in kinds], 1)
        return np.hstack([counts > 0, np.log1p(counts), np.ones((len(counts), 1))])

    def scores(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.features(data, bounds) @ self.weights))

    @classmethod
    def learn(cls, sample: list[tuple[str, int]]) -> ToxicityModel:
        lexicon = FuzzyLexicon(learn_stems(sample))
        toxic = np.array([label == 1 for _, label in sample], float)
        texts = [np.frombuffer(text.encode(), np.uint8) for text, _ in sample]
        data, bounds = plain_quotes(np.concatenate(texts)), np.concatenate([[0], np.cumsum([len(t) for t in texts])])
        starts, ends, first = word_spans(data, bounds, _WORD)
        near = lexicon.match(data, starts, ends)[1]
        text = np.repeat(np.arange(len(texts)), np.diff(first))
        clean = np.bincount(near[(near >= 0) & (toxic[text] == 0)], minlength=len(lexicon.stems))
        # Misspellings that clean documents hold are ordinary words.
        model = cls(lexicon, np.append(clean == 0, False), np.zeros(7))
        features = model.features(data, bounds)
        # Terms never seen in quotation or misspelled keep these prior weights.
        prior = np.array([4.0, 3.0, 0.5, 0.5, 0.5, 0.0, -3.0])
        model.weights = prior.copy()
        for _ in range(30):  # Newton steps of a logistic regression drawn to the prior
            chance = 1 / (1 + np.exp(-features @ model.weights))
            slope = features.T @ (chance - toxic) + (model.weights - prior)
            bend = (features * (chance * (1 - chance))[:, None]).T @ features + np.eye(7)
            model.weights -= np.linalg.solve(bend, slope)
        return model


def score_toxicity(spark: SparkSession, docs: DataFrame, labels: DataFrame, rows: int = 2500) -> DataFrame:
    """One row per document: doc_id, held_out, score (near 1: toxic) and predicted.

    Learns from at most ``rows`` documents of each label outside the held-out
    fifth.  Null and empty texts get the score of a text without any match;
    without labelled documents every score is 0.
    """
    sample = training_sample(docs, labels.where(fold(5) != 0), "toxic", rows)
    shared = spark.sparkContext.broadcast(ToxicityModel.learn(sample) if sample else None)

    def score(batches):
        model = shared.value
        for batch in batches:
            for a, b, data, bounds in blocks(batch.column(2)):
                scores = model.scores(data, bounds) if model else np.zeros(b - a)
                yield pa.RecordBatch.from_arrays([*(batch.column(i).slice(a, b - a) for i in (0, 1)), pa.array(scores)], ["doc_id", "held_out", "score"])

    rows_in = docs.select(F.col("doc_id").cast("long"), (fold(5) == 0).alias("held_out"), "text")
    return rows_in.mapInArrow(score, "doc_id long, held_out boolean, score double").withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def score_toxicity_job(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Toxicity of the documents table, learned from the labels table."""
    return score_toxicity(spark, spark.read.parquet(f"{corpus_dir}/documents.parquet"), spark.read.parquet(f"{corpus_dir}/labels.parquet"))
