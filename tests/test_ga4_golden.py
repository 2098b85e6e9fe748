"""The GA4 models on the hand-built golden export (run date 2024-01-30)."""

import datetime as dt
from collections import Counter

import pytest

from fixtures import GOLDEN_AS_OF, ga4_golden
from webtrail.operators.aggregate import pivot_params
from webtrail.operators.unnest import unnest_params
from webtrail.plans import ga4_staging as g
from webtrail.functions.values import param_value_string

AS_OF = dt.date(*GOLDEN_AS_OF)
D27, D28, D29 = dt.date(2024, 1, 27), dt.date(2024, 1, 28), dt.date(2024, 1, 29)


@pytest.fixture(scope="module")
def events(spark):
    return ga4_golden(spark).cache()


def names(df):
    return Counter(r["event_name"] for r in df.collect())


def test_event_load_keeps_repeats_and_parameterless_rows(events):
    rows = g.ga4_event_load(events, AS_OF).collect()
    assert len(rows) == 4
    assert sorted(len(r["event_params"]) for r in rows) == [0, 1, 2, 2]


def test_params_long(events):
    assert g.ga4_params_long(events, AS_OF).count() == 5


def test_params_wide(events):
    rows = g.ga4_params_wide(events, AS_OF).collect()
    assert len(rows) == 3
    assert all(r["param_page_referrer"] is None for r in rows)
    assert sorted(str(r["param_ga_session_id"]) for r in rows) == ["101", "101", "None"]


def test_custom_events(events):
    assert names(g.ga4_custom_events(events, AS_OF)) == Counter({"_custom_cart": 1, "xcustom": 1})


def test_order_events_unbracketed_filter(events):
    got = names(g.ga4_order_events(events, AS_OF))
    assert got == Counter({"add_to_cart": 1, "begin_checkout": 1, "purchase": 1, "_custom_cart": 1})


def test_order_events_strict(events):
    got = names(g.ga4_order_events(events, AS_OF, strict_window=True))
    assert got == Counter({"purchase": 1, "_custom_cart": 1})


def test_standard_events(events):
    rows = g.ga4_standard_events(events, AS_OF).collect()
    assert len(rows) == 9
    assert Counter(r["event_name"] for r in rows) == Counter(
        {"session_start": 3, "view_item_list": 2, "select_item": 3, "custom_a": 1}
    )
    g9 = [r for r in rows if r["date"] == D28]
    assert [r["param_ga_session_id"] for r in g9] == ["9"]
    same_id = [r for r in rows if r["event_name"] == "session_start" and r["date"] == D29]
    assert len({r["event_id"] for r in same_id}) == 1 and len(same_id) == 2


def test_items(events):
    rows = g.ga4_items(events, AS_OF).collect()
    assert len(rows) == 7
    g4 = [r for r in rows if r["event_name"] == "view_item_list" and r["date"] == D29]
    assert sorted((r["item_id"], r["item_list_name"]) for r in g4) == [
        ("A", "recommendation"),
        ("B", "recommendation"),
        ("C", "search"),
    ]


def test_inline_pivot_equals_unnest_then_pivot(events):
    """The row-wise pivot agrees with the textbook unnest + pivot on the golden rows."""
    rows = events.where(g.last_n_days(3, AS_OF))
    long = unnest_params(rows.select(*g.base_columns(), "event_params"), g.BASE).select(
        *g.BASE, "key", param_value_string("value").alias("event_value_all_string")
    )
    textbook = pivot_params(long, g.EVENT_KEYS)
    inline = g.ga4_params_pivot_keys(events, g.EVENT_KEYS, AS_OF)
    assert Counter(map(tuple, textbook.collect())) == Counter(map(tuple, inline.collect()))
