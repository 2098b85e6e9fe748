"""Stored sessions, sessions cut at pauses and credited purchases, on small exports made up for the tests."""

import datetime as dt

import pytest

from fixtures import _micros, _param
from webtrail.plans import attribution, sessions
from webtrail.sources.schemas import GA4_EVENTS

FIRST = int(dt.datetime(2024, 1, 10, 10, tzinfo=dt.timezone.utc).timestamp())


def event(suffix, second, user, name="page_view", sid=FIRST, page=None, revenue=None, **texts):
    params = [_param(key, string=value) for key, value in texts.items()]
    if sid is not None:
        params.append(_param("ga_session_id", integer=sid))
    if page is not None:
        params.append(_param("page_location", string=page))
    return ("20240110", _micros("20240110", second), user, name, ("desktop", ("shop.example",)), params, None if revenue is None else (1, revenue), None, suffix)


EVENTS = [
    event("20240110", 5, "u1", page="/b"),
    event("20240110", 5, "u1", page="/b"),
    event("20240110", 9, "u1", "purchase", revenue=3.0),
    event("20240110", 9, "u2", sid=7),
    event("20240110", 9, None),
    # Late events of a stored session, one of them before its start, and an exact copy in another shard.
    event("20240112", 1, "u1", page="/a"),
    event("20240112", 5, "u1", page="/b"),
    event("20240112", 1, "u1", "scroll", page="/c"),
    event("20240111", 2, "u3", sid=FIRST + 86_400),
    event("intraday_20240112", 1, "u4"),
]
EXPECTED = [
    ("u1", str(FIRST), _micros("20240110", 1), _micros("20240110", 9), "/a", 5, 3, 1, 3.0),
    ("u2", "7", _micros("20240110", 9), _micros("20240110", 9), None, 1, 1, 0, None),
    ("u3", str(FIRST + 86_400), _micros("20240110", 2), _micros("20240110", 2), None, 1, 1, 0, None),
]


def stored(spark, target):
    return sorted(map(tuple, sessions.read_sessions(spark, target).collect()))


def test_late_events_update_stored_sessions(spark, scratch):
    events = spark.createDataFrame(EVENTS, GA4_EVENTS)
    daily, once = f"{scratch}/daily", f"{scratch}/once"
    loaded = [sessions.load_sessions(spark, events, daily, dt.date(2024, 1, day)) for day in (11, 11, 12, 13, 14)]
    assert loaded == [["20240110"], [], ["20240111"], ["20240112"], []]
    sessions.load_sessions(spark, events, once, dt.date(2024, 1, 20))
    assert stored(spark, daily) == stored(spark, once) == EXPECTED


def test_events_are_shuffled_once_to_find_equal_rows_and_sessions(spark):
    states = sessions.session_states(spark.createDataFrame(EVENTS, GA4_EVENTS))
    assert states._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    assert {(row.user_pseudo_id, row.table_suffix): row.events for row in states.collect()}["u1", "20240110"] == 2


def test_a_stopped_session_load_can_be_started_again(spark, scratch, monkeypatch):
    events, target = spark.createDataFrame(EVENTS, GA4_EVENTS), f"{scratch}/sessions"
    sessions.load_sessions(spark, events, target, dt.date(2024, 1, 12))
    write = sessions.overwrite_partitions

    def stop(batch, path, by):
        write(batch, path, by)
        if path == target:
            raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(sessions, "overwrite_partitions", stop)
        with pytest.raises(InterruptedError):
            sessions.load_sessions(spark, events, target, dt.date(2024, 1, 13))
    sessions.load_sessions(spark, events, target, dt.date(2024, 1, 14))
    assert stored(spark, target) == EXPECTED


def test_sessions_end_at_pauses(spark):
    pause, midnight = 30 * 60, 14 * 3600
    rows = [
        event("20240110", 0, "u1", sid=1),
        event("20240110", pause, "u1", sid=None),
        event("20240110", 2 * pause + 1, "u1", sid=2),
        event("20240110", midnight - 5, "u2", sid=3),
        event("20240110", midnight + 5, "u2", sid=3),
        event("20240110", midnight + 5, "u2", sid=3),
        event("20240110", midnight + 9000, "u3", sid=4),
        event("20240110", midnight + 19000, "u3", sid=4),
        event("20240110", 1, None, sid=1),
    ]
    at = lambda second: _micros("20240110", second)
    got = sessions.ga4_gap_sessions(spark.createDataFrame(rows, GA4_EVENTS))
    assert sorted(map(tuple, got.collect())) == [
        ("u1", at(0), at(pause), 2, 1, True),
        ("u1", at(2 * pause + 1), at(2 * pause + 1), 1, 0, True),
        ("u2", at(midnight - 5), at(midnight + 5), 2, 0, True),
        ("u3", at(midnight + 9000), at(midnight + 9000), 1, 0, False),
        ("u3", at(midnight + 19000), at(midnight + 19000), 1, 0, False),
    ]


def test_purchases_are_credited_to_the_last_session_with_a_source(spark):
    day = 86_400
    traffic = [
        event("20240110", 0, "u1", sid=1, source="mail", medium="m"),
        event("20240110", 50, "u1", sid=2, source="ads"),
        event("20240110", 50, "u1", sid=3, source="search", campaign="c"),
        event("20240110", 60, "u1", sid=4),
        event("20240110", 0, "u2", sid=5, source="mail", medium="m"),
    ]
    bought = [
        event("20240110", 40, "u1", "purchase", revenue=1.0),
        event("20240110", 50, "u1", "purchase", revenue=2.0),
        event("20240110", 50, "u1", "purchase", revenue=2.0),
        event("20240110", 50 + 30 * day, "u1", "purchase", revenue=4.0),
        event("20240110", 51 + 30 * day, "u1", "purchase", revenue=8.0),
        event("20240110", 3 * day, "u2", "purchase"),
        event("20240110", 3 * day, None, "purchase", revenue=16.0),
    ]
    got = attribution.ga4_last_click_revenue(spark.createDataFrame(bought, GA4_EVENTS), spark.createDataFrame(traffic, GA4_EVENTS))
    assert {tuple(row)[:3]: tuple(row)[3:] for row in got.collect()} == {
        ("mail", "m", None): (2, 2, 1.0),
        ("search", None, "c"): (2, 1, 6.0),
        (None, None, None): (2, 1, 24.0),
    }
