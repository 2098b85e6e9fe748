"""Erased clients leave the stored table for good.  All rows are made up for the tests."""

import pytest

from fixtures import ga4_event
from test_plans import plan
from webtrail.plans import erasure
from webtrail.plans.loads import ingest_shards, read_shards
from webtrail.sources.schemas import GA4_EVENTS

ROWS = [
    ga4_event("20240110", 1, "gone", "page_view", "1"),
    ga4_event("20240110", 1, "stays", "page_view", "1"),
    ga4_event("20240110", 1, "stays", "page_view", "1"),
    ga4_event("20240111", 1, "gone", "page_view", "1"),
    ga4_event("20240112", 2, " gone", "page_view", "1"),
    ga4_event("20240113", 2, None, "page_view", "1"),
    ga4_event("20240113", 3, "gone", "page_view", "empty"),
    ga4_event("intraday_20240114", 3, "gone", "page_view", "1"),
]


@pytest.fixture
def target(spark, scratch):
    ingest_shards(spark.createDataFrame(ROWS, GA4_EVENTS), f"{scratch}/events")
    return f"{scratch}/events"


def rows(spark, path):
    return sorted(str(tuple(row)) for row in read_shards(spark, path).collect())


def left(spark):
    return sorted(str(tuple(row)) for row in spark.createDataFrame([row for row in ROWS if row[2] != "gone"], GA4_EVENTS).collect())


def clients(spark, *ids):
    return spark.createDataFrame([(name, 1) for name in ids], "user_pseudo_id string, table_suffix int")


def test_only_shards_with_rows_of_the_clients_are_rewritten(spark, target):
    assert erasure.erase_clients(spark, target, clients(spark, "gone", "gone", "unknown", None)) == ["20240110", "20240111", "20240113", "intraday_20240114"]
    assert rows(spark, target) == left(spark)
    assert erasure.erase_clients(spark, target, clients(spark, "gone")) == []
    assert rows(spark, target) == left(spark)
    assert spark.read.schema(GA4_EVENTS).parquet(f"{target}_erasing").isEmpty()


@pytest.mark.parametrize("replaced", ["false", "table_suffix <= '20240110'", "true"])
def test_a_stopped_erasure_is_completed(spark, target, monkeypatch, replaced):
    write = erasure.overwrite_partitions

    def stop(batch, path, by):
        write(batch.where(replaced), path, by)
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(erasure, "overwrite_partitions", stop)
        with pytest.raises(InterruptedError):
            erasure.erase_clients(spark, target, clients(spark, "gone"))
    # The stop may also have left a shard without its files.
    erasure.empty_partition(read_shards(spark, target), target, table_suffix="20240113")
    erasure.erase_clients(spark, target, clients(spark, "gone"))
    assert rows(spark, target) == left(spark)
    assert not erasure.resume_erasure(spark, target)


def test_events_are_not_shuffled_for_a_short_list(spark, target):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan(read_shards(spark, target).join(erasure.listed(clients(spark, "gone")), "user_pseudo_id", "left_anti"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_the_list_is_found_once(spark, target):
    """Counting, searching and copying use one result, which is given back at the end."""
    found, kept = spark.sparkContext.accumulator(0), set(spark.sparkContext._jsc.getPersistentRDDs())

    def search(batches):
        for batch in batches:
            found.add(batch.num_rows)
            yield batch

    erasure.erase_clients(spark, target, clients(spark, "gone", "unknown").mapInArrow(search, "user_pseudo_id string, table_suffix int"))
    assert found.value == 2
    assert rows(spark, target) == left(spark)
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) == kept


@pytest.mark.parametrize("short", [0, 100])
def test_rows_of_each_shard_are_counted_whole(spark, target, monkeypatch, short):
    monkeypatch.setattr(erasure, "SHORT_LIST", short)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    listed = erasure.listed(clients(spark, "gone", "gone", None))
    try:
        counts = erasure.shard_counts(read_shards(spark, target), listed)
        assert ("BroadcastHashJoin" in plan(counts)) == (short > 0)
        assert sorted(map(tuple, counts.collect())) == [("20240110", 3, 1), ("20240111", 1, 1), ("20240112", 1, 0), ("20240113", 2, 1), ("intraday_20240114", 1, 1)]
    finally:
        listed.unpersist()
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_a_long_list_erases_the_same_rows(spark, target, monkeypatch):
    monkeypatch.setattr(erasure, "SHORT_LIST", 0)
    erasure.erase_clients(spark, target, clients(spark, "gone", "unknown"))
    assert rows(spark, target) == left(spark)
