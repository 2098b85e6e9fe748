"""Large families of texts that are alike, but few of them similar enough to be linked."""

import random

from pyspark.sql import functions as F

from webtrail.llm.near_duplicates import match_threshold, prefix_postings, remaining_pairs, sketches
from webtrail.llm.textbytes import workspace


def test_texts_with_much_of_their_own_are_not_compared(spark):
    # Made-up words: copies of one text, each with seven words replaced by new ones, and two that share theirs.
    rng = random.Random(5)
    base = [f"w{i}" for i in range(200)]
    edits = [{at: f"e{n}x{at}" for at in rng.sample(range(200), 7)} for n in range(60)]
    edits.append({**edits[0], 3: "last"})
    docs = spark.createDataFrame([(n, " ".join(edit.get(i, w) for i, w in enumerate(base))) for n, edit in enumerate(edits)], "doc_id long, text string")
    signatures = sketches(docs, 4, 32)
    postings = prefix_postings(signatures, 32, match_threshold(32, 0.8))
    assert postings.groupBy("term").count().agg(F.max("count")).first()[0] > 20
    with workspace(spark) as keep:
        apart = spark.createDataFrame([], "node long, component long")
        pairs = remaining_pairs(keep, docs, postings, signatures, apart, 4, 80, 2)
        assert [tuple(pair) for pair in pairs.collect()] == [(0, 60)]
