"""Shared interest, page sequences, carts and purchase chances.  All events are made up for the tests."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from fixtures import _micros, _param
from webtrail.plans import propensity, recommendations
from webtrail.sources.exports import ga4_daily
from webtrail.sources.schemas import GA4_EVENTS


def event(day, second, user, name, items=(), page=None):
    params = [_param("ga_session_id", integer=1)] + ([_param("page_location", string=page)] if page else [])
    return (day, _micros(day, second), user, name, None, params, None, [(item, title, None, None, None, price) for item, title, price in items], day)


@pytest.mark.parametrize("chunk", [2, 64])
def test_candidates_equal_a_direct_count(spark, monkeypatch, chunk):
    monkeypatch.setattr(recommendations, "_CHUNK", chunk)
    pick, names = random.Random(3), [f"i{n}" for n in range(12)] + [" i1"]
    seen = [(f"u{pick.randrange(9)}", pick.choice(names)) for _ in range(60)] + [("all", name) for name in names]
    rows = [event("20240110", i, user, pick.choice(recommendations.INTEREST), [(item, "n", 1.0)]) for i, (user, item) in enumerate(seen)]
    rows += [event("20240110", 1, "u1", "view_item_list", [("i0", "n", 1.0)]), event("20240110", 1, None, "view_item", [("i0", "n", 1.0)]), event("20240110", 1, "u1", "view_item", [(None, "n", 1.0)])]
    clients = defaultdict(set)
    for user, item in seen:
        clients[item].add(user)
    expected = []
    for item in clients:
        shared = [(len(clients[item] & clients[other]), other) for other in clients if other != item]
        ranked = sorted((-n / len(clients[item] | clients[other]), other, n) for n, other in shared if n > 1)
        expected += [(item, rank, other, n, -score) for rank, (score, other, n) in enumerate(ranked[:3], 1)]
    got = recommendations.reco_candidates(spark.createDataFrame(rows, GA4_EVENTS), top=3)
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_paths_equal_a_direct_count(spark):
    pick, rows, views = random.Random(4), [], {}
    for user in range(12):
        pages = [pick.choice("abc") for _ in range(pick.randrange(7))]
        views[user] = pages
        rows += [event("20240110", i, f"u{user}", "page_view", page=f"/{page}?q={i}") for i, page in enumerate(pages)]
        rows += [event("20240110", 20, f"u{user}", "purchase"), event("20240110", 30, f"u{user}", "page_view", page="/after"), event("20240110", 40, f"u{user}", "purchase")]
    rows += [event("20240110", i, "looks", "page_view", page="/a") for i in range(3)]
    times = Counter(path for pages in views.values() for path in {path for size in range(1, 4) for path in combinations(pages, size)})
    total = sum(1 for pages in views.values() if pages)
    for share in (0.001, 0.5):
        got = recommendations.ga4_purchase_paths(spark.createDataFrame(rows, GA4_EVENTS), longest=3, share=share).collect()
        assert {"".join(row.pages).replace("/", ""): (row.sessions, row.share) for row in got} == {"".join(path): (n, n / total) for path, n in times.items() if n >= max(2, share * total)}
        assert len(got) == len({tuple(row.pages) for row in got})


def test_no_purchases_have_no_paths(spark):
    assert recommendations.ga4_purchase_paths(spark.createDataFrame([event("20240110", 1, "u", "page_view", page="/a")], GA4_EVENTS)).collect() == []


def test_carts(spark):
    a, b = ("a", "name", 1.0), ("b", None, None)
    rows = [
        event("20240110", 1, "left", "add_to_cart", [a, b]),
        event("20240110", 5, "left", "add_to_cart", [("a", "new", None), ("a", "newer", 2.0), (None, "x", 1.0)]),
        event("20240110", 6, "left", "remove_from_cart", [b]),
        event("20240110", 1, "bought", "add_to_cart", [a]),
        event("20240110", 2, "bought", "purchase", [b]),
        event("20240110", 3, "bought", "add_to_cart", [b]),
        event("20240110", 3, "same time", "add_to_cart", [b]),
        event("20240110", 3, "same time", "purchase"),
        event("20240110", 1, None, "add_to_cart", [a]),
    ]
    got = recommendations.ga4_abandoned_carts(spark.createDataFrame(rows, GA4_EVENTS))
    assert sorted(map(tuple, got.collect())) == [("bought", "b", _micros("20240110", 3), None, None), ("left", "a", _micros("20240110", 5), "newer", 2.0)]


def test_chances_use_only_the_past(spark, data_root, scratch):
    events, cut = ga4_daily(spark, f"{data_root}/sf0.01"), dt.date(2024, 3, 18)
    results = []
    for name, rows in (("all", events), ("past", events.where("event_date < '20240318'"))):
        propensity.train_propensity(propensity.daily_activity(rows), cut, f"{scratch}/{name}")
        results.append({row.user_pseudo_id: row for row in propensity.ga4_purchase_propensity(rows, f"{scratch}/{name}", cut).collect()})
    known, past = results
    assert known.keys() == past.keys() and not any(row.purchased for row in past.values())
    assert all(math.isclose(known[user].probability, past[user].probability, abs_tol=1e-6) for user in known)
    bought = np.array([row.purchased for row in known.values()])
    chance = np.array([row.probability for row in known.values()])
    loss = lambda chance: -np.log(np.where(bought, chance, 1 - chance)).mean()
    assert loss(chance) <= 1.05 * loss(bought.mean()) and chance[bought].mean() > chance[~bought].mean()
