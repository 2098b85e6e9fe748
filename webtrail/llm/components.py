"""Connected components of a link table, computed with joins and groupings only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webtrail.llm.textbytes import store


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links ``a``, ``b``; component is its smallest node.

    Alternates two steps until nothing changes: hang each node's larger
    neighbours below its smallest neighbour, then the same for its smaller
    ones.  Every link ends up pointing straight at the smallest node.  The
    rounds grow with the logarithm of the longest chain, and each round's links
    are stored, so a lost executor repeats one round only.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
    links, before = store(spark, links.distinct(), "links"), None
    while True:
        both = links.union(links.select("low", "high")).toDF("node", "near")
        least = both.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("least"))
        down = both.join(least, "node").where("near > node").select(F.col("near").alias("high"), F.col("least").alias("low"))
        least = down.groupBy("high").agg(F.min("low").alias("least"))
        down = (
            down.join(least, "high")
            .select(F.explode(F.array(F.struct("high", F.col("least").alias("low")), F.struct(F.col("low").alias("high"), F.col("least").alias("low")))).alias("link"))
            .select("link.*")
            .where("high <> low")
            .distinct()
        )
        links = store(spark, down, "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(links.select("low", "low").distinct())
