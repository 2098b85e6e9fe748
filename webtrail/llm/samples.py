"""Bounded training samples for the text classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fold(parts: int, key: str = "doc_id") -> Column:
    """A stable fold number of each row, from the key's text."""
    return F.crc32(F.col(key).cast("string")) % parts


def training_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> list[tuple[str, object]]:
    """(text, label) of at most ``rows`` documents for each value of ``label``, on the driver.

    The same documents are picked for the same input: those whose ids hash
    lowest.  The list of them is bounded too, so it is broadcast and no text is
    shuffled.  Null labels and null or empty texts are left out.
    """
    order = lambda *by: F.row_number().over(Window.partitionBy("label", *by).orderBy(F.xxhash64("doc_id"), "doc_id"))
    picked = (
        labels.select("doc_id", F.col(label).alias("label"))
        .where("label is not null and doc_id is not null")
        # The first rows of 64 parts of each label hold the first rows of all.
        .withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(64)))
        .withColumn("place", order("part"))
        .where(F.col("place") <= rows)
        .withColumn("place", order())
        .where(F.col("place") <= rows)
        .select("doc_id", "label")
    )
    texts = docs.select("doc_id", "text").where("text <> ''").join(F.broadcast(picked), "doc_id").select("doc_id", "text", "label")
    return [(row.text, row.label) for row in sorted(texts.collect(), key=lambda row: row.doc_id)]
