"""How start positions are told apart before their strings are compared one by one."""

import random

from pyspark.sql import functions as F

from webtrail.llm.repeated_text import start_cells


def test_few_positions_of_prose_see_no_sampled_gram(spark):
    rng = random.Random(8)
    prose = "".join(rng.choices("abcdefghij ", k=60_000))
    cells = start_cells(spark.createDataFrame([(1, prose), (2, "x" * 3000)], "doc_id long, text string"), 250)
    size = F.expr("stop - start + 1")
    found = cells.groupBy("doc_id").agg(F.sum(size), F.sum(F.when(F.col("bucket") == 0, size).otherwise(0))).orderBy("doc_id").collect()
    # Each start position is in one cell.
    assert [row[1] for row in found] == [60_000 - 249, 3000 - 249]
    assert found[0][2] < 600
