"""Properties on generated events: the two pivot forms agree, and repeats merge."""

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from webtrail.functions.values import param_value_string
from webtrail.operators.aggregate import pivot_params
from webtrail.operators.unnest import unnest_params
from webtrail.plans import ga4_staging as g
from webtrail.sources.schemas import GA4_EVENTS

AS_OF = dt.date(2024, 1, 30)
KEYS = ["page_location", "ga_session_id", "page_referrer", "other"]

values = st.one_of(
    st.tuples(st.sampled_from(["", "9", "10", "/a", "/b?x"]), st.none(), st.none(), st.none()),
    st.tuples(st.none(), st.integers(0, 12), st.none(), st.none()),
    st.tuples(st.none(), st.none(), st.sampled_from([0.0, 1.5, 7.0]), st.none()),
    st.tuples(st.none(), st.none(), st.none(), st.sampled_from([183.48, 2.0])),
    st.just((None, None, None, None)),
)
params = st.one_of(st.none(), st.lists(st.tuples(st.sampled_from(KEYS), values), max_size=4))
events = st.lists(
    st.tuples(
        st.sampled_from(["20240127", "20240128", "20240129", "20240130", "intraday_20240129"]),
        st.integers(0, 2),
        st.sampled_from(["u1", "u2", None]),
        st.sampled_from(["session_start", "select_item", "xcustom", "add_to_cart", None]),
        params,
    ),
    min_size=1,
    max_size=12,
)


def as_rows(generated):
    rows = []
    for suffix, sec, user, name, ps in generated:
        day = suffix.removeprefix("intraday_")
        rows.append((day, sec, user, name, ("mobile", ("h",)), ps, None, [], suffix))
    return rows


def bag(df):
    return Counter(tuple(r) for r in df.collect())


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(generated=events)
def test_inline_pivot_equals_unnest_then_pivot(spark, generated):
    df = spark.createDataFrame(as_rows(generated), GA4_EVENTS)
    rows = df.where(g.last_n_days(3, AS_OF))
    long = unnest_params(rows.select(*g.base_columns(), "event_params"), g.BASE).select(
        *g.BASE, "key", param_value_string("value").alias("event_value_all_string")
    )
    assert bag(pivot_params(long, g.EVENT_KEYS)) == bag(g.ga4_params_pivot_keys(df, g.EVENT_KEYS, AS_OF))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(generated=events)
def test_repeated_input_leaves_pivoted_models_unchanged(spark, generated):
    once = spark.createDataFrame(as_rows(generated), GA4_EVENTS)
    twice = once.unionAll(once)
    for model in (g.ga4_standard_events, g.ga4_custom_events, g.ga4_order_events):
        assert bag(model(once, AS_OF)) == bag(model(twice, AS_OF))
    assert 2 * once.where(g.last_n_days(2, AS_OF)).count() == twice.where(g.last_n_days(2, AS_OF)).count()
