"""Phrase mining against a direct count.  All texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from webtrail.llm import collocations
from webtrail.llm.collocations import multikey_quicksort

SCHEMA = "doc_id long, text string, lang string, phrase string, hash long, times string"


def direct(docs, least, longest, top):
    counts = defaultdict(Counter)
    for _, text, lang, *_ in docs:
        lowered = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall("[^ \t]+", piece)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, times in counts.items():
        found = {phrase: a for phrase, a in times.items() if len(phrase) > 1 and a >= least}
        inner = {phrase[i : i + size] for phrase, a in found.items() for size in range(2, len(phrase)) for i in range(len(phrase) - size + 1) if 100 * a >= 80 * times[phrase[i : i + size]]}
        ranked = []
        for phrase in found.keys() - inner:
            a = times[phrase]
            score, _, left, right = min((2000000 * a // (times[phrase[:k]] + times[phrase[k:]]), k, times[phrase[:k]], times[phrase[k:]]) for k in range(1, len(phrase)))
            ranked.append((-score, -a, " ".join(phrase).encode(), left, right))
        total = sum(n for phrase, n in times.items() if len(phrase) == 1)
        out += [(lang, i, phrase.decode(), -a, left, right, total, -score) for i, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


def made_up_docs():
    pick = random.Random(5)
    words = ["new", "York", "CITY", "of", "the", "the", "É", "é", "\u00a0", "x" * 300]
    docs = [(i, "".join(pick.choice(words) + pick.choice([" ", " ", " ", "  ", "\t", ". ", "\n", ",", "\r\n"]) for _ in range(pick.randrange(60))), pick.choice(["en", "fr", None, "und"]), "clash", 1, "clash") for i in range(60)]
    return docs + [docs[3], docs[3], (None, None, None, None, None, None), (7, "", "en", None, None, None), (8, " .,\n", "de", None, None, None), (9, "the of " * 3000, "en", None, None, None)]


def test_phrases_equal_a_direct_count(spark, monkeypatch):
    docs = made_up_docs()
    table = spark.createDataFrame(docs, SCHEMA)
    for least, longest, top, rows in ((3, 4, 1000, 200_000), (6, 4, 5, 7), (2, 2, 1000, 50), (5, 5, 1000, 20)):
        monkeypatch.setattr(collocations, "_BUCKET_ROWS", rows)
        got = collocations.collocations(spark, table, least, longest, top)
        assert sorted(map(tuple, got.collect())) == direct(docs, least, longest, top)


def test_a_full_bit_table_changes_nothing(spark, monkeypatch):
    docs = made_up_docs()
    monkeypatch.setattr(collocations, "bit_table", lambda hashes: np.full(1, 0xFFFFFFFF, np.uint32))
    got = collocations.collocations(spark, spark.createDataFrame(docs, SCHEMA), 4)
    assert sorted(map(tuple, got.collect())) == direct(docs, 4, 4, 2000)


def test_suffixes_end_before_a_rare_triple(spark):
    """"a b" and "b c" are frequent and "a b c" isn't, while "d e f g" is frequent as a whole."""
    texts = spark.createDataFrame([("en", "a b. b c. " * 5 + "a b c. " + "d e f g. " * 6)], "lang string, text string")
    known = collocations.bit_table(collocations.word_counts(texts).where("times >= 5"))
    pairs = collocations.bit_table(collocations.frequent_pairs(texts, known, 5))
    triples = collocations.bit_table(collocations.frequent_triples(texts, known, pairs, 5))
    found = collocations.suffixes(texts, known, pairs, triples, 4)
    assert sorted(map(tuple, found.collect())) == [("en", "a b", 6), ("en", "b c", 6), ("en", "d e f g", 6), ("en", "e f g", 6), ("en", "f g", 6)]


def test_no_documents_give_no_phrases(spark):
    assert collocations.collocations(spark, spark.createDataFrame([], SCHEMA)).collect() == []


def test_small_parts_are_abandoned():
    keys = np.array([[1, 2, 3], [1, 2, 4], [1, 2, -1], [1, 5, -1], [2, 2, 3]])
    found = multikey_quicksort(keys, np.array([2, 1, 1, 1, 9]), 3, [np.arange(5)], 0)
    assert {(tuple(keys[row, :length].tolist()), count) for row, length, count in found} == {((1,), 5), ((1, 2), 4), ((2,), 9), ((2, 2), 9), ((2, 2, 3), 9)}
