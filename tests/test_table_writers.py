"""Partitioned writes keep a file open per partition instead of sorting whole rows."""

import pytest

from webtrail.sources import tables

SETTING = "spark.sql.maxConcurrentOutputFileWriters"


@pytest.fixture
def batch(spark):
    return spark.range(0, 60, 1, 3).selectExpr("id", "cast(id % 7 as string) shard")


@pytest.mark.parametrize("write", [lambda df, path: tables.overwrite_partitions(df, path, "shard"), lambda df, path: tables.write_table(df, path, ["shard"])])
def test_files_stay_open_during_the_write_only(spark, scratch, batch, monkeypatch, write):
    before, during = spark.conf.get(SETTING), []
    parquet = type(batch.write).parquet
    monkeypatch.setattr(type(batch.write), "parquet", lambda self, path: (during.append(int(spark.conf.get(SETTING))), parquet(self, path)))
    write(batch, f"{scratch}/table")
    assert during == [tables.OPEN_FILES] and tables.OPEN_FILES > 7
    assert spark.conf.get(SETTING) == before


def test_more_partitions_than_open_files(spark, scratch, batch, monkeypatch):
    monkeypatch.setattr(tables, "OPEN_FILES", 2)
    tables.overwrite_partitions(batch, f"{scratch}/table", "shard")
    stored = tables.read_table(spark, f"{scratch}/table", batch.schema)
    assert sorted(stored.collect()) == sorted(batch.collect())
