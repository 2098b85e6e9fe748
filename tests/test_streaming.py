"""Live reports: a run stopped part-way and restarted gives the one-shot result."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from fixtures import _hit, ga3_session, ga4_event
from oracle import assert_same_rows
from webtrail.sources.exports import GA4_INTRADAY, table_path
from webtrail.sources.schemas import GA3_SESSIONS, GA4_EVENTS
from webtrail.streaming import live
from webtrail.streaming.sinks import UpsertLog, start_append_stream, start_upsert_stream


def local(path):
    return path.removeprefix("file:")


@pytest.fixture
def split_source(spark, data_root, scratch):
    """The odd intraday export rewritten as four files, staged two at a time."""
    every = f"{scratch}/all"
    spark.read.parquet(table_path(f"{data_root}/odd", GA4_INTRADAY)).repartition(4).write.parquet(every)
    files = sorted(f for f in os.listdir(local(every)) if f.endswith(".parquet"))
    assert len(files) == 4
    staged = f"{scratch}/arriving"
    os.makedirs(local(staged))

    def arrive(names):
        for name in names:
            shutil.copy(os.path.join(local(every), name), os.path.join(local(staged), name))

    return staged, files, arrive


def run_counts(spark, source, log, checkpoint):
    stream = live.event_counts_stream(live.stream_ga4_events(spark, source, max_files_per_trigger=1))
    start_upsert_stream(stream, log, checkpoint).awaitTermination()


def test_event_counts_restart(spark, data_root, scratch, split_source):
    staged, files, arrive = split_source
    log = UpsertLog(f"{scratch}/counts")
    arrive(files[:2])
    run_counts(spark, staged, log, f"{scratch}/checkpoint")
    arrive(files[2:])
    run_counts(spark, staged, log, f"{scratch}/checkpoint")
    # A batch replayed after a failure rewrites its own folder only.
    sql = live.GA4_STREAM_EVENT_COUNTS_SQL
    assert_same_rows(live.read_event_counts(spark, log), sql, f"{data_root}/odd")


def test_active_users_restart(spark, data_root, scratch, split_source):
    staged, files, arrive = split_source
    log = UpsertLog(f"{scratch}/users")
    for part in (files[:1], files[1:]):
        arrive(part)
        stream = live.hourly_user_stream(live.stream_ga4_events(spark, staged, max_files_per_trigger=1))
        start_upsert_stream(stream, log, f"{scratch}/checkpoint").awaitTermination()
    assert_same_rows(live.read_active_users(spark, log), live.GA4_STREAM_ACTIVE_USERS_SQL, f"{data_root}/odd")


def test_reco_clicks_restart(spark, data_root, scratch, split_source):
    staged, files, arrive = split_source
    log = UpsertLog(f"{scratch}/reco")
    for part in (files[:3], files[3:]):
        arrive(part)
        stream = live.reco_items_stream(live.stream_ga4_events(spark, staged, max_files_per_trigger=1))
        start_upsert_stream(stream, log, f"{scratch}/checkpoint").awaitTermination()
    assert_same_rows(live.read_reco_clicks(spark, log), live.GA4_STREAM_RECO_CLICKS_SQL, f"{data_root}/odd")


def test_order_events_sink_restart(spark, data_root, scratch, split_source):
    staged, files, arrive = split_source
    sink, checkpoint = f"{scratch}/sink", f"{scratch}/checkpoint"
    for part in (files[:2], [], files[2:]):
        arrive(part)
        rows = live.order_events_stream(live.stream_ga4_events(spark, staged, max_files_per_trigger=1))
        start_append_stream(rows, sink, checkpoint).awaitTermination()
    stored = spark.read.schema(rows.schema).parquet(sink)
    assert_same_rows(stored, live.GA4_STREAM_ORDER_EVENTS_SINK_SQL, f"{data_root}/odd")


def test_replayed_batch_is_not_counted_twice(spark, scratch):
    log = UpsertLog(f"{scratch}/log")
    schema = live.EVENT_COUNT_SCHEMA
    import datetime as dt

    t = dt.datetime(2024, 4, 1, 10, 0)
    first = spark.createDataFrame([(t, "a", t, 1)], schema)
    later = spark.createDataFrame([(t, "a", t, 3)], schema)
    log.write_batch(first, 0)
    log.write_batch(later, 1)
    log.write_batch(later, 1)
    rows = log.read_current(spark, live.EVENT_COUNT_KEYS, schema).collect()
    assert [r["events"] for r in rows] == [3]


def test_late_bound_drops_only_rows_after_their_window_closed(spark, scratch):
    # Made-up events; seconds count from 10:00 UTC on 2024-01-10.
    first = [ga4_event("intraday_20240110", 7200, "u1", "page_view", "1")]
    second = [
        ga4_event("intraday_20240110", 14400, "u1", "page_view", "1"),
        ga4_event("intraday_20240110", 3600, "u2", "page_view", "2"),
    ]
    results = {}
    for bound in (None, "30 minutes"):
        root = f"{scratch}/{bound or 'unbounded'}"
        log = UpsertLog(f"{root}/counts")
        for n, rows in enumerate((first, second)):
            spark.createDataFrame(rows, GA4_EVENTS).coalesce(1).write.parquet(f"{root}/arriving/part{n}")
            source = live.stream_ga4_events(spark, f"{root}/arriving/*")
            stream = live.event_counts_stream(source, late_after=bound)
            start_upsert_stream(stream, log, f"{root}/checkpoint").awaitTermination()
        results[bound] = sorted(
            (r["window_start"].hour, r["events"]) for r in live.read_event_counts(spark, log).collect()
        )
    assert results[None] == [(11, 1), (12, 1), (14, 1)]
    assert results["30 minutes"] == [(12, 1), (14, 1)]


def test_compacted_log_reads_the_same(spark, scratch):
    import datetime as dt

    schema = live.EVENT_COUNT_SCHEMA
    keys = live.EVENT_COUNT_KEYS
    t = dt.datetime(2024, 4, 1, 10, 0)
    u = dt.datetime(2024, 4, 1, 10, 5)

    def batch(*rows):
        return spark.createDataFrame([(w, name, w, n) for w, name, n in rows], schema)

    def current(log):
        return sorted(tuple(r) for r in log.read_current(spark, keys, schema).collect())

    log = UpsertLog(f"{scratch}/log")
    assert log.compact(spark, keys, schema) is None
    log.write_batch(batch((t, "a", 1), (t, "b", 2)), 0)
    log.write_batch(batch((t, "a", 4)), 1)
    before = current(log)
    assert log.compact(spark, keys, schema) == 1
    assert log.latest_snapshot(spark) == 1
    assert current(log) == before
    # Later batches override the snapshot; a replayed batch rewrites its own folder.
    log.write_batch(batch((t, "b", 7), (u, "a", 1)), 2)
    log.write_batch(batch((t, "b", 7), (u, "a", 1)), 2)
    expected = [(t, "a", t, 4), (t, "b", t, 7), (u, "a", u, 1)]
    assert current(log) == expected
    # A snapshot written without its mark (a stopped compaction) is ignored.
    batch((t, "a", 99)).withColumn("batch_id", F.lit(9).cast("long")).write.parquet(f"{log.snapshots}/upto=9")
    assert current(log) == expected
    assert log.compact(spark, keys, schema) == 2
    assert current(log) == expected


def test_transaction_stream_late_bound(spark, scratch):
    # Made-up sessions; visitId is the session start in epoch seconds (2024-01-10 12:00 UTC is 1704888000).
    noon = 1704888000

    def sale(visit, visitor, tx):
        return ga3_session("intraday_20240110", visit, visitor, [_hit("/done", None, "", f"{tx} 1000000 0 0")])

    arrivals = [
        [sale(noon, "v1", "X")],
        [sale(noon + 3 * 3600, "v2", "Y"), sale(noon, "v1", "X")],
        [sale(noon - 5 * 3600, "v3", "Z")],
    ]
    results = {}
    for bound in (None, "1 hour"):
        root = f"{scratch}/{bound or 'unbounded'}"
        for n, rows in enumerate(arrivals):
            spark.createDataFrame(rows, GA3_SESSIONS).coalesce(1).write.parquet(f"{root}/arriving/part{n}")
            source = live.stream_ga3_sessions(spark, f"{root}/arriving/*")
            stream = live.transactions_stream(source, late_after=bound)
            start_append_stream(stream, f"{root}/sink", f"{root}/checkpoint").awaitTermination()
        stored = spark.read.schema(stream.schema).parquet(f"{root}/sink")
        results[bound] = sorted(r["ga_transaction_id"] for r in stored.collect())
    assert results[None] == ["X", "Y", "Z"]
    assert results["1 hour"] == ["X", "Y"]
