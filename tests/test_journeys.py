"""Landing pages, search terms, the item funnel and the export overlap on small hand-built exports.

All rows are made up for the tests.
"""

import datetime as dt

from fixtures import _micros, _param
from webtrail.plans.journeys import ga4_item_funnel, ga4_search_terms, ga4_session_landing_pages
from webtrail.sources.schemas import GA4_EVENTS

D10 = dt.date(2024, 1, 10)


def _event(suffix, sec, user, name, sid=None, page=None, revenue=None, items=None, term=None, list_name="l"):
    day = suffix.removeprefix("intraday_")
    params = []
    if page is not None:
        params.append(_param("page_location", string=page))
    if term is not None:
        params.append(_param("search_term", string=term))
    if sid is not None:
        params.append(_param("ga_session_id", integer=sid))
    ecommerce = (None, revenue) if revenue is not None else None
    item_rows = None if items is None else [(i, "n", "b", "c", list_name, 1.0) for i in items.split()]
    return (day, _micros(day, sec), user, name, ("desktop", ("shop.example",)), params, ecommerce, item_rows, suffix)


def test_landing_pages(spark):
    rows = [
        # Two page views tie on the earliest time: the smaller page text lands.
        _event("20240110", 5, "u1", "page_view", 1, "/b"),
        _event("20240110", 5, "u1", "page_view", 1, "/a"),
        _event("20240110", 9, "u1", "page_view", 1, "/c"),
        _event("20240110", 10, "u1", "purchase", 1, revenue=20.0),
        _event("intraday_20240110", 11, "u1", "purchase", 1, revenue=99.0),
        # No page view: no landing page.
        _event("20240110", 0, "u1", "session_start", 2),
        _event("20240110", 1, "u2", "page_view", 1, "/a"),
        # Crosses midnight: lands on the day of its first page view.
        _event("20240110", 100, "u2", "page_view", 3, "/late"),
        _event("20240111", 0, "u2", "page_view", 3, "/next"),
        # A page view without a page is counted but cannot land.
        _event("20240110", 0, "u3", "page_view", 4),
        _event("20240110", 3, "u3", "page_view", 4, "/z"),
        _event("20240110", 0, None, "page_view", 5, "/a"),
        _event("20240110", 0, "u4", "page_view", None, "/a"),
    ]
    events = spark.createDataFrame(rows, GA4_EVENTS)
    got = {
        (r["date"], r["landing_page"]): (
            r["sessions"], r["single_page_sessions"], r["converting_sessions"], r["revenue"]
        )
        for r in ga4_session_landing_pages(events).collect()
    }
    assert got == {
        (D10, "/a"): (2, 1, 1, 20.0),
        (D10, "/late"): (1, 0, 0, None),
        (D10, "/z"): (1, 0, 0, None),
    }


def test_item_funnel(spark):
    rows = [
        _event("20240110", 0, "u1", "view_item_list", 1, items="A B A"),
        _event("20240110", 1, "u1", "select_item", 1, items="A"),
        _event("20240110", 2, "u1", "view_item", 1, items="A"),
        _event("20240110", 3, "u2", "view_item", 2, items="A B"),
        _event("20240110", 4, "u1", "add_to_cart", 1, items="A"),
        _event("20240110", 5, "u1", "purchase", 1, items="A"),
        _event("20240110", 6, "u1", "Purchase", 1, items="A"),
        _event("intraday_20240111", 0, "u1", "purchase", 1, items="A B"),
        _event("20240110", 7, "u1", "purchase", 1),
        _event("20240110", 8, "u1", "remove_from_cart", 1, items="C"),
    ]
    events = spark.createDataFrame(rows, GA4_EVENTS)
    got = {r["item_id"]: tuple(r)[1:] for r in ga4_item_funnel(events).collect()}
    assert got == {
        "A": (2, 1, 2, 1, 1, 0.5),
        "B": (1, 0, 1, 0, 0, 0.0),
    }


def test_search_terms(spark):
    search = "view_search_results"
    rows = [
        _event("20240110", 0, "u1", search, 1, term="shoes"),
        _event("20240110", 5, "u1", search, 1, term="shoes"),
        _event("20240110", 6, "u1", search, 1, term="hat"),
        _event("20240110", 9, "u1", "select_item", 1, items="A", list_name="search"),
        _event("20240110", 0, "u2", search, 2, term="shoes"),
        _event("20240110", 3, "u2", "select_item", 2, items="A", list_name="recommendation"),
        _event("20240110", 0, "u3", search, 3, term="Shoes"),
        _event("20240110", 0, None, search, 4, term="shoes"),
        _event("20240110", 0, "u5", search, 5),
        _event("intraday_20240111", 0, "u6", search, 6, term="shoes"),
    ]
    events = spark.createDataFrame(rows, GA4_EVENTS)
    got = {r["search_term"]: tuple(r)[1:] for r in ga4_search_terms(events).collect()}
    assert got == {
        "shoes": (4, 2, 1, 0.5),
        "Shoes": (1, 1, 0, 0.0),
        "hat": (1, 1, 1, 1.0),
    }
