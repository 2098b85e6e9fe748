"""Channels, retention and assisted purchases on small exports made up for the tests."""

import datetime as dt

from fixtures import _micros, _param
from webtrail.plans import clients, ga4_analysis
from webtrail.sources.exports import ga4_daily
from webtrail.sources.schemas import GA4_EVENTS


def _event(day, sec, user, name="page_view", sid=1, revenue=None, item_list=None, suffix=None, **texts):
    params = [_param(key, string=value) for key, value in texts.items()]
    if sid is not None:
        params.append(_param("ga_session_id", integer=sid))
    items = None if item_list is None else [("i", "n", "b", "c", item_list, 1.0)]
    return (day, _micros(day, sec), user, name, ("desktop", ("shop.example",)), params, None if revenue is None else (1, revenue), items, suffix or day)


def test_the_first_event_decides_the_channel(spark):
    rows = [
        _event("20240110", 5, "u1", source="mail", medium="a"),
        _event("20240110", 5, "u1", source="ads"),
        _event("20240110", 9, "u1", source="zzz", campaign="later"),
        _event("20240110", 1, "u2"),
        _event("20240110", 2, "u2", source="later"),
        _event("20240110", 1, None, source="x"),
        _event("20240110", 1, "u3", sid=None, source="x"),
        _event("20240110", 1, "u1", source="x", suffix="intraday_20240110"),
    ]
    got = clients.ga4_channel_attribution(spark.createDataFrame(rows, GA4_EVENTS))
    assert sorted(map(tuple, got.collect())) == [
        ("u1", "1", _micros("20240110", 5), "mail", "a", None),
        ("u2", "1", _micros("20240110", 1), None, None, None),
    ]


def test_clients_return_in_later_weeks(spark):
    # 2024-01-07 is a Sunday.
    rows = [_event("20240107", 0, "u1"), _event("20240108", 0, "u1"), _event("20240108", 0, "u1"), _event("20240101", 0, "u2"), _event("20240121", 0, "u2"), _event("20240108", 0, "u3"), _event("20240108", 0, None)]
    got = clients.ga4_weekly_retention(spark.createDataFrame(rows, GA4_EVENTS))
    first, second = dt.date(2024, 1, 1), dt.date(2024, 1, 8)
    assert sorted(map(tuple, got.collect())) == [(first, 0, 2, 2, 1.0), (first, 1, 2, 1, 0.5), (first, 2, 2, 1, 0.5), (second, 0, 1, 1, 1.0)]


def test_purchases_after_a_recommendation_click_are_assisted(spark):
    click = {"name": "select_item", "item_list": "recommendation"}
    rows = [
        _event("20240110", 5, "u1", **click),
        _event("20240110", 6, "u1", **click),
        _event("20240110", 7, "u1", "purchase", revenue=10.0),
        _event("20240110", 7, "u1", "purchase", revenue=10.0),
        _event("20240110", 4, "u1", "purchase", revenue=1.0),
        _event("20240110", 9, "u1", "purchase", sid=2, revenue=2.0),
        _event("20240110", 1, "u2", "select_item", item_list="search"),
        _event("20240110", 9, "u2", "purchase"),
        _event("20240111", 1, None, **click),
        _event("20240111", 9, None, "purchase", revenue=3.0),
    ]
    got = clients.reco_assisted_revenue(spark.createDataFrame(rows, GA4_EVENTS))
    assert sorted(map(tuple, got.collect())) == [(dt.date(2024, 1, 10), 4, 13.0, 1, 10.0), (dt.date(2024, 1, 11), 1, 3.0, 0, None)]


def test_totals_agree_with_the_plain_reports(spark, data_root):
    sf_dir = f"{data_root}/sf0.001"
    events = ga4_daily(spark, sf_dir)
    total = lambda table: table.selectExpr("sum(purchases)", "round(sum(revenue), 2)").first()
    assert total(clients.reco_assisted_revenue(events)) == total(ga4_analysis.ga4_purchase_revenue_daily(events))
    sizes = clients.ga4_weekly_retention(events).where("week_number = 0").selectExpr("sum(clients)").first()[0]
    assert sizes == events.where("table_suffix rlike '^[0-9]{8}$'").selectExpr("count(distinct user_pseudo_id)").first()[0]
    assert clients.ga4_channel_attribution_job(spark, sf_dir).where("source is not null").count() > 0
