"""Live daily figures with shards arriving in any order.  All events are made up for the tests."""

import datetime as dt
import itertools

import pytest

from fixtures import _micros
from webtrail.sources.schemas import GA4_EVENTS
from webtrail.streaming import live, shop_days


def event(suffix, second, user, name="page_view", revenue=None):
    return ("20240110", _micros("20240110", second), user, name, None, [], None if revenue is None else (1, revenue), [], suffix)


SHARDS = {
    "intraday_20240110": [event("intraday_20240110", 1, "early"), event("intraday_20240110", 2, "early", "purchase", 9.0)],
    "20240110": [event("20240110", 1, "a"), event("20240110", 1, "a"), event("20240110", 2, "b", "purchase", 5.0), event("20240110", 3, None, None)],
    "intraday_20240111": [event("intraday_20240111", 1, "c", "purchase"), event("intraday_20240111", 1, "c", "Purchase", 1.0)],
    "intraday_x": [event("intraday_x", 1, "c")],
}


@pytest.mark.parametrize("order", list(itertools.permutations(["intraday_20240110", "20240110", "intraday_20240111"]))[::2])
def test_complete_shards_replace_provisional_figures(spark, scratch, order):
    for shard in ("intraday_x", *order):
        spark.createDataFrame(SHARDS[shard], GA4_EVENTS).coalesce(1).write.mode("append").parquet(f"{scratch}/arriving")
        # Each run starts again from the checkpoint of the one before.
        shop_days.start_shop_stream(live.stream_ga4_events(spark, f"{scratch}/arriving"), f"{scratch}/rows", f"{scratch}/checkpoint").awaitTermination()
        got = {row.shard_date: tuple(row)[1:] for row in shop_days.read_shop_days(spark, f"{scratch}/rows").collect()}
        if shard == "intraday_20240110" and "20240110" not in order[: order.index(shard)]:
            assert got[dt.date(2024, 1, 10)] == (False, 2, 1, 1, 9.0)
    assert got == {dt.date(2024, 1, 10): (True, 3, 2, 1, 5.0), dt.date(2024, 1, 11): (False, 2, 1, 1, None)}


def test_nothing_has_arrived(spark, scratch):
    assert shop_days.read_shop_days(spark, f"{scratch}/absent").collect() == []
