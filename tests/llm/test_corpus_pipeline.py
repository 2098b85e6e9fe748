"""Each stage of the corpus pipeline on odd documents.  All texts are made up for the tests."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from webtrail.llm.textbytes import BATCH_BYTES, store

SCHEMA = "doc_id long, text string, lang string, n_chars int, spans string, gone int, changed_id long, dropped_id long, shorter string"


def prose(words, seed):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefghilmnoprstu", k=pick.randint(2, 8))) for _ in range(words))


PASSAGE = prose(60, 1)
TEXTS = {
    1: prose(120, 2),
    2: prose(120, 2) + " more",
    3: f"{prose(40, 3)} {PASSAGE} {prose(40, 4)}",
    4: f"{prose(40, 5)} {PASSAGE} {prose(40, 6)}",
    5: f"{prose(5, 7)} {prose(40, 8)}",
    6: prose(20_000, 9),
    7: "word",
    8: "",
    9: None,
    10: "12 34 !",
}


@pytest.fixture
def corpus(spark, scratch):
    spark.createDataFrame([("a", prose(40, 8)), ("b", None), (None, "")], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


def table(spark, texts):
    return spark.createDataFrame([(i, text, "en", 0, "clash", 1, 2, 3, "clash") for i, text in texts.items()], SCHEMA)


def test_stages_keep_clean_documents_and_all_columns(spark, corpus):
    docs, kept = table(spark, TEXTS), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, corpus)
        assert result.columns == docs.columns
        kept[name] = {row.doc_id: row.text for row in result.collect()}
    whole = lambda *gone: {i: text for i, text in TEXTS.items() if i not in gone}
    assert kept["language"] == whole(8, 9, 10)
    assert kept["near_duplicates"] == whole(2)
    assert kept["contamination"] == whole(5)
    cut = kept["repeated_passages"]
    assert PASSAGE not in cut[3] and PASSAGE not in cut[4] and len(cut[3]) > 200
    assert {i: cut[i] for i in (5, 6, 7)} == {i: TEXTS[i] for i in (5, 6, 7)}


def test_empty_and_whole_runs(spark, corpus):
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, table(spark, {}), corpus).collect() == [], name
    table(spark, TEXTS).write.parquet(f"{corpus}/documents.parquet")
    packed = corpus_pipeline.run(spark, corpus)
    assert {row.doc_id for row in packed.collect()} == {1, 3, 4, 6, 7}


def test_stored_tables_pass_long_texts_to_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows]), pa.array([batch.nbytes])], ["texts", "bytes"])

    docs = spark.range(0, 400, 1, 1).select(F.repeat(F.lit("word "), 10_000).alias("text"))
    found = store(spark, docs.mapInArrow(sizes, "texts long, bytes long"), "sizes").collect()
    assert sum(row.texts for row in found) == 400
    assert max(row.bytes for row in found) <= BATCH_BYTES + 100_000
