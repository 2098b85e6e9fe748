"""Approximate datasets checked against exact counts within their stated bounds."""

import math

import pytest

from oracle import duckdb_rows
from webtrail.plans import approx

SCALES = ["sf0.01", "odd"]


def exact(sql, data_dir):
    return {r[0]: r[1] for r in duckdb_rows(sql, data_dir)[1]}


@pytest.mark.parametrize("scale", SCALES)
def test_daily_users(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    want = exact(
        "SELECT CAST(strptime(event_date, '%Y%m%d') AS DATE), count(DISTINCT user_pseudo_id) FROM ga4_events "
        "WHERE regexp_full_match(table_suffix, '[0-9]{8}') GROUP BY 1",
        d,
    )
    got = {r["date"]: r["users_approx"] for r in approx.ga4_daily_users_approx_job(spark, d).collect()}
    assert set(got) == set(want)
    for day, n in want.items():
        assert abs(got[day] - n) <= 0.05 * n


@pytest.mark.parametrize("scale", SCALES)
def test_daily_sessions(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    sid = (
        "list_max(list_transform(list_filter(event_params, lambda p: p.key = 'ga_session_id'), lambda p: "
        "coalesce(p.value.string_value, CAST(p.value.int_value AS VARCHAR), "
        "CAST(p.value.float_value AS VARCHAR), CAST(p.value.double_value AS VARCHAR))))"
    )
    want = exact(
        f"SELECT CAST(strptime(event_date, '%Y%m%d') AS DATE), count(DISTINCT CASE WHEN user_pseudo_id IS NOT NULL "
        f"AND {sid} IS NOT NULL THEN (user_pseudo_id, {sid}) END) FROM ga4_events "
        "WHERE regexp_full_match(table_suffix, '[0-9]{8}') GROUP BY 1",
        d,
    )
    got = {r["date"]: r["sessions_approx"] for r in approx.ga4_daily_sessions_approx_job(spark, d).collect()}
    assert set(got) == set(want)
    for day, n in want.items():
        assert abs(got[day] - n) <= 0.05 * n


@pytest.mark.parametrize("scale", SCALES)
def test_visitors(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    want = exact(
        "SELECT channelGrouping, count(DISTINCT fullVisitorId) FROM ga3_sessions "
        "WHERE regexp_full_match(table_suffix, '[0-9]{8}') GROUP BY 1",
        d,
    )
    got = {r["channelGrouping"]: r["visitors_approx"] for r in approx.ga3_visitors_approx_job(spark, d).collect()}
    assert set(got) == set(want)
    for key, n in want.items():
        assert abs(got[key] - n) <= 0.05 * n


@pytest.mark.parametrize("scale", SCALES)
def test_price_quantiles(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    _, rows = duckdb_rows(
        "SELECT i.item_category, list_sort(list(i.price)) FROM ga4_events e, unnest(e.items) AS u(i) "
        "WHERE regexp_full_match(table_suffix, '[0-9]{8}') AND i.price IS NOT NULL GROUP BY 1",
        d,
    )
    prices = {r[0]: r[1] for r in rows}
    got = {r["item_category"]: r for r in approx.ga4_item_price_quantiles_job(spark, d).collect()}
    assert set(got) == set(prices)
    for category, sorted_prices in prices.items():
        n = len(sorted_prices)
        assert got[category]["prices"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            value = got[category][col]
            target = math.ceil(q * n)
            positions = [i + 1 for i, p in enumerate(sorted_prices) if p == value]
            assert positions, (category, col, value)
            assert min(abs(p - target) for p in positions) <= 0.01 * n + 1e-9


@pytest.mark.parametrize("scale", SCALES)
def test_frequent_pages(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    _, rows = duckdb_rows(
        "SELECT split_part(list_max(list_transform(list_filter(event_params, lambda p: p.key = 'page_location'), "
        "lambda p: coalesce(p.value.string_value, CAST(p.value.int_value AS VARCHAR), "
        "CAST(p.value.float_value AS VARCHAR), CAST(p.value.double_value AS VARCHAR)))), '?', 1) AS page "
        "FROM ga4_events WHERE regexp_full_match(table_suffix, '[0-9]{8}') AND event_name = 'page_view'",
        d,
    )
    pages = [r[0] for r in rows if r[0] is not None]
    total = len(pages)
    counts = {}
    for p in pages:
        counts[p] = counts.get(p, 0) + 1
    got = {r["page"]: r["views_approx"] for r in approx.ga4_frequent_pages_approx_job(spark, d).collect()}
    for page, n in counts.items():
        if n >= 0.01 * total:
            assert page in got
    for page, v in got.items():
        assert counts.get(page, 0) >= 0.005 * total
        assert abs(v - counts[page]) <= 0.005 * total
