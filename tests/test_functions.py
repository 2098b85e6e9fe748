"""Scalar expressions and the event-name families."""

import pytest
from pyspark.sql import functions as F

from webtrail.functions import (
    is_custom_event,
    is_order_event,
    is_standard_event,
    micros_to_units,
    param_value_string,
    parse_ymd,
    session_key,
    strip_query,
    surrogate_key,
    try_parse_ymd,
)


def one(spark, expr, schema, row):
    return spark.createDataFrame([row], schema).select(expr.alias("x")).first()["x"]


def test_parse_ymd(spark):
    import datetime as dt

    assert one(spark, parse_ymd("s"), "s string", ("20240129",)) == dt.date(2024, 1, 29)
    with pytest.raises(Exception):
        one(spark, parse_ymd("s"), "s string", ("intraday_20240101",))
    assert one(spark, try_parse_ymd("s"), "s string", ("20240230",)) is None
    assert one(spark, try_parse_ymd("s"), "s string", ("intraday_20240101",)) is None


@pytest.mark.parametrize(
    "slots, expected",
    [
        (("", 5, None, None), ""),
        ((None, 5, 1.5, None), "5"),
        ((None, None, None, 12.5), "12.5"),
        ((None, None, 7.0, None), "7.0"),
        ((None, None, None, None), None),
    ],
)
def test_param_value_string(spark, slots, expected):
    schema = "v struct<string_value:string,int_value:bigint,float_value:double,double_value:double>"
    assert one(spark, param_value_string("v"), schema, (slots,)) == expected


@pytest.mark.parametrize(
    "ts, sid, name, digest",
    [
        (1706522400000000, "101", "session_start", "ea74c782e91817c1faf15c84ad2f99c3"),
        (1706522400000000, None, "page_view", "db2c88fe3ae01ab1cf675d920affc9a7"),
    ],
)
def test_surrogate_key(spark, ts, sid, name, digest):
    expr = surrogate_key("ts", "sid", "name")
    assert one(spark, expr, "ts bigint, sid string, name string", (ts, sid, name)) == digest


@pytest.mark.parametrize("path, expected", [("/a?b?c", "/a"), ("?x", ""), ("", ""), (None, None), ("/p", "/p")])
def test_strip_query(spark, path, expected):
    assert one(spark, strip_query("p"), "p string", (path,)) == expected


@pytest.mark.parametrize(
    "micros, expected",
    [(500500, 0.501), (-500500, -0.501), (None, None), (1234567, 1.235), (2000000, 2.0), (499, 0.0), (500, 0.001)],
)
def test_micros_to_units(spark, micros, expected):
    assert one(spark, micros_to_units("m"), "m bigint", (micros,)) == expected


def test_micros_to_units_halves_match_integer_rounding(spark):
    # Every half-way amount in a range, checked against exact integer rounding.
    df = spark.range(-100000, 100000).select((F.col("id") * 1000 + 500).alias("m"))
    rows = df.select("m", micros_to_units("m").alias("u")).collect()
    for r in rows:
        m = r["m"]
        sign = -1 if m < 0 else 1
        assert r["u"] == sign * ((abs(m) + 500) // 1000) / 1000


def test_session_key(spark):
    schema = "v bigint, f string"
    assert one(spark, session_key("v", "f"), schema, (1, "007")) == "1_007"
    assert one(spark, session_key("v", "f"), schema, (1, None)) is None


@pytest.mark.parametrize(
    "name, custom, order, standard",
    [
        ("xcustom", True, False, False),
        ("custom_a", False, False, True),
        ("_custom_cart", True, True, False),
        ("new_customer", False, False, False),
        ("my_custom_a", False, False, False),
        ("Purchase", False, False, True),
        ("purchase", False, True, False),
        ("view_cart", False, True, False),
        ("select_item ", False, False, True),
    ],
)
def test_event_families(spark, name, custom, order, standard):
    row = spark.createDataFrame([(name,)], "event_name string").select(
        is_custom_event().alias("c"), is_order_event().alias("o"), is_standard_event().alias("s")
    ).first()
    assert (row["c"], row["o"], row["s"]) == (custom, order, standard)


def test_null_name_is_in_no_family(spark):
    row = spark.createDataFrame([(None,)], "event_name string").select(
        is_custom_event().alias("c"), is_order_event().alias("o"), is_standard_event().alias("s")
    ).first()
    assert not any(row)
