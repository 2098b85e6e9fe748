"""Small hand-built GA4 and GA3 exports with the edge cases the models must keep.

All rows are made up for the tests.  Run date for both cases is 2024-01-30.
"""

from __future__ import annotations

from datetime import datetime, timezone

from webtrail.sources.schemas import GA3_SESSIONS, GA4_EVENTS

GOLDEN_AS_OF = (2024, 1, 30)

LISTS = {"r": "recommendation", "s": "search"}


def _micros(day: str, sec: int) -> int:
    base = datetime.strptime(day, "%Y%m%d").replace(hour=10, tzinfo=timezone.utc)
    return int(base.timestamp()) * 1_000_000 + sec * 1_000_000


def _param(key, string=None, integer=None, floating=None, double=None):
    return (key, (string, integer, floating, double))


def _item(spec: str):
    item_id, list_code = spec.split(":")
    return (item_id, f"name {item_id}", "brand", "category", LISTS[list_code], 9.5)


def ga4_event(suffix, sec, user, name, sids="", items=""):
    """One event row: ``sids`` is ``'empty'`` (no parameters) or space-separated ids."""
    day = suffix.removeprefix("intraday_")
    if sids == "empty":
        params = []
    else:
        params = [_param("page_location", string="/p")]
        params += [_param("ga_session_id", integer=int(s)) for s in sids.split()]
    return (
        day,
        _micros(day, sec),
        user,
        name,
        ("mobile", ("shop.example",)),
        params,
        None,
        [_item(s) for s in items.split()],
        suffix,
    )


#: The GA4 golden rows g1..g22.
GA4_GOLDEN = [
    ga4_event("20240129", 0, "u1", "session_start", "101"),
    ga4_event("20240129", 0, "u1", "session_start", "101"),
    ga4_event("20240129", 0, "u2", "session_start", "101"),
    ga4_event("20240129", 1, "u1", "view_item_list", "101", "A:r B:r B:r C:s"),
    ga4_event("20240129", 2, "u1", "select_item", "101", "A:r"),
    ga4_event("20240129", 3, "u2", "select_item", "101", "B:r"),
    ga4_event("20240129", 4, "u3", "select_item", "", "A:r"),
    ga4_event("20240129", 5, "u4", "select_item", "empty", "A:r"),
    ga4_event("20240128", 0, "u1", "session_start", "9 10"),
    ga4_event("20240127", 0, "u1", "view_item_list", "103", "A:r"),
    ga4_event("20240126", 0, "u1", "session_start", "104"),
    ga4_event("20240130", 0, "u1", "session_start", "105"),
    ga4_event("intraday_20240129", 6, "u1", "session_start", "106"),
    ga4_event("20240101", 0, "u1", "add_to_cart", "107"),
    ga4_event("intraday_20240130", 1, "u1", "begin_checkout", "108"),
    ga4_event("20240101", 1, "u1", "purchase", "107"),
    ga4_event("20240129", 7, "u1", "purchase", "101"),
    ga4_event("20240129", 8, "u1", "_custom_cart", "101"),
    ga4_event("20240129", 9, "u1", "xcustom", "101"),
    ga4_event("20240129", 10, "u1", "new_customer", "101"),
    ga4_event("20240129", 11, "u1", "custom_a", "101"),
    ga4_event("20240129", 12, "u1", None, "101"),
]


def ga4_golden(spark):
    return spark.createDataFrame(GA4_GOLDEN, GA4_EVENTS)


def _hit(path, action, products="", transaction=None):
    product_rows = [
        (sku, "name", "category", "brand", "list", i + 1, None) for i, sku in enumerate(products.split())
    ]
    if action == "eec.productClick":
        product_rows = [(p[0], p[1], p[2], p[3], p[4], p[5], True) for p in product_rows]
    if transaction is None:
        tx = (None, None, None, None)
    else:
        tx_id, *amounts = transaction.split()
        tx = (tx_id, *[None if a == "NULL" else int(a) for a in amounts])
    return ((("shop.example", path)), (action,) if action else None, tx, product_rows)


def ga3_session(suffix, visit_id, visitor, hits):
    day = suffix.removeprefix("intraday_")
    return (day, visit_id, visitor, "Direct", ("(not set)",), ("desktop",), hits, suffix)


#: The GA3 golden sessions built from hit lines h1..h10.
GA3_GOLDEN = [
    ga3_session(
        "20240129",
        1,
        "007",
        [
            _hit("/c?x=1?y", "eec.productImpression", "A B"),
            _hit("/c", "eec.productClick", "A"),
            _hit("/done", None, "", "T1 500500 1234567 NULL"),
            _hit("/done", None, "", "T1 500900 1234567 NULL"),
        ],
    ),
    ga3_session("20240129", 2, None, [_hit("?q", "eecXproductClick", "A", "T1 2000000 0 0")]),
    ga3_session("20240128", 3, "008", [_hit("/c", "other", "A", "T2 1000000 0 0")]),
    ga3_session("20231202", 4, "008", [_hit("/c", "other", "A")]),
    ga3_session("20231201", 5, "008", [_hit("/c", "other", "A")]),
    ga3_session("intraday_20240129", 6, "008", [_hit("/c", "other", "A", "T3 1000000 0 0")]),
    ga3_session("20240130", 7, "008", [_hit("/c", "other", "A")]),
]


def ga3_golden(spark, extra_sessions=()):
    return spark.createDataFrame(GA3_GOLDEN + list(extra_sessions), GA3_SESSIONS)
