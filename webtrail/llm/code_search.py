"""Exact nearest neighbours of binary codes by incremental multi-index hashing.

A 64-bit code is cut into four 16-bit segments, each indexed by value.  Codes
within Hamming distance ``4 * radius + 3`` of a query equal it in at least one
segment up to ``radius`` flipped bits.  The segment radius grows one bit at a
time, and a query leaves the search as soon as its k-th neighbour lies within
the distance covered so far, so no code can be missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from webtrail.llm.textbytes import store

SEGMENTS, SEGMENT_BITS = 4, 16


def sign_code(vector: str) -> Column:
    """64-bit code of a vector: bit i is set where component i is positive.

    Missing and null components count as 0; a null vector has no code.
    """
    bits = " | ".join(f"if(coalesce(get({vector}, {i}), 0) > 0, shiftleft(1L, {i}), 0L)" for i in range(SEGMENTS * SEGMENT_BITS))
    return F.expr(f"if({vector} is null, null, {bits})")


def _segment(code: Column, number: int) -> Column:
    return F.shiftrightunsigned(code, number * SEGMENT_BITS).bitwiseAND((1 << SEGMENT_BITS) - 1)


def _flips(radius: int) -> Column:
    """All segment values with ``radius`` bits set, as a constant array."""
    values = [str(value) for value in range(1 << SEGMENT_BITS) if value.bit_count() == radius]
    return F.split(F.lit(" ".join(values)), " ").cast("array<long>")


def nearest_codes(spark: SparkSession, codes: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k nearest ids for each query of two tables (id, code): query_id, rank, id, distance.

    Ties go to the smaller id, a query is no neighbour of itself, and rows
    without id or code are left out; repeated rows count once.  Equal codes are
    indexed once with their k + 1 smallest ids, as no other can be a result.
    """
    keep = k + 1
    place = F.row_number().over(Window.partitionBy("code").orderBy("id"))
    members = codes.where("id is not null and code is not null").select("id", "code").distinct().withColumn("place", place).where(F.col("place") <= keep)
    index = members.groupBy("code").agg(F.array_sort(F.collect_list("id")).alias("ids"))
    index = store(spark, index.select("code", "ids", F.posexplode(F.array(*(_segment(F.col("code"), s) for s in range(SEGMENTS)))).alias("segment", "value")), "segments")
    queries = store(spark, queries.where("id is not null and code is not null").select("id", "code").distinct(), "queries")
    active = queries.select(F.col("code").alias("query")).distinct()
    schema = "query long, code long, ids array<long>, distance int"
    best, finished = spark.createDataFrame([], schema), []
    nearest = F.row_number().over(Window.partitionBy("query").orderBy("distance", F.col("ids")[0]))
    for radius in range(SEGMENT_BITS + 1):
        probes = active.select("query", F.posexplode(F.array(*(_segment(F.col("query"), s) for s in range(SEGMENTS)))).alias("segment", "own")).select("query", "segment", "own", F.explode(_flips(radius)).alias("flip"))
        probes = probes.select("query", F.col("segment").alias("in_segment"), F.col("own").bitwiseXOR(F.col("flip")).alias("in_value"))
        # A pair is met in its nearest segment only, the first of equally near ones.
        gaps = [F.bit_count(_segment(F.col("query").bitwiseXOR(F.col("code")), s)) for s in range(SEGMENTS)]
        first = F.least(*(F.when(gap == radius, s).otherwise(SEGMENTS) for s, gap in enumerate(gaps)))
        met = (F.col("segment") == F.col("in_segment")) & (F.col("value") == F.col("in_value")) & (F.least(*gaps) == radius) & (first == F.col("segment"))
        # There are thousands of probes for each query, so they are never sent to one place.
        found = index.join(probes.hint("merge"), met).select("query", "code", "ids", F.bit_count(F.col("query").bitwiseXOR(F.col("code"))).alias("distance"))
        best = found.union(best.join(active, "query", "left_semi").select(*found.columns)).withColumn("place", nearest).where(F.col("place") <= keep).drop("place")
        best = store(spark, best, "nearest")
        covered = SEGMENTS * (radius + 1) - 1
        done = best.where(F.col("distance") <= covered).groupBy("query").agg(F.sum(F.size("ids")).alias("ids")).where(F.col("ids") >= keep)
        # The last radius covers all codes, so queries with fewer neighbours end there too.
        finished.append(best.join(done, "query", "left_semi").select(*found.columns) if radius < SEGMENT_BITS else best)
        active = store(spark, active.join(done, "query", "left_anti"), "active")
        if active.isEmpty():
            break
    near = finished[0]
    for more in finished[1:]:
        near = near.union(more)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "id"))
    return (
        queries.select(F.col("id").alias("query_id"), F.col("code").alias("query"))
        .join(near.select("query", "distance", F.explode("ids").alias("id")), "query")
        .where("id <> query_id")
        .withColumn("rank", rank)
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "id", "distance")
    )


def nearest_codes_job(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """The ten nearest embeddings, by sign code, of every hundredth embedding."""
    codes = spark.read.parquet(f"{corpus_dir}/embeddings.parquet").select(F.col("vec_id").alias("id"), sign_code("embedding").alias("code"))
    return nearest_codes(spark, codes, codes.where("id % 100 = 0"))
