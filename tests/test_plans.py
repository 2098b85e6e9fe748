"""Physical plans: shard filters reach the scan, reads stay narrow, no Python in the plan."""

import contextlib
import datetime as dt
import io

import pytest

from webtrail.plans import ga3_analysis, ga3_staging, ga4_analysis, ga4_staging, journeys
from webtrail.sources.exports import ga3_daily, ga4_all, ga4_daily

AS_OF = dt.date(2024, 4, 1)


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def events(spark, data_root):
    return ga4_daily(spark, f"{data_root}/sf0.001")


@pytest.fixture(scope="module")
def sessions(spark, data_root):
    return ga3_daily(spark, f"{data_root}/sf0.001")


def test_window_reaches_the_scan(events):
    text = plan(ga4_staging.ga4_standard_events(events, AS_OF))
    assert "GreaterThanOrEqual(table_suffix,20240329)" in text
    assert "LessThanOrEqual(table_suffix,20240331)" in text


def test_strict_order_events_prune_but_default_cannot(spark, data_root):
    both = ga4_all(spark, f"{data_root}/sf0.001")
    assert "GreaterThanOrEqual(table_suffix" in plan(ga4_staging.ga4_order_events(both, AS_OF, strict_window=True))
    assert "GreaterThanOrEqual(table_suffix" not in plan(ga4_staging.ga4_order_events(both, AS_OF))


def test_transactions_do_not_read_products(sessions):
    schema = plan(ga3_staging.ga3_transactions(sessions, AS_OF)).split("ReadSchema:")[1].split("\n")[0]
    assert "transaction" in schema and "product" not in schema and "pagePath" not in schema


def test_page_paths_read_only_pages(sessions):
    schema = plan(ga3_analysis.ga3_page_paths(sessions)).split("ReadSchema:")[1].split("\n")[0]
    assert "pagePath" in schema and "product" not in schema and "transaction" not in schema


def test_top_n_limits_before_the_shuffle(sessions, events):
    assert "WindowGroupLimit" in plan(ga3_analysis.ga3_top_pages(ga3_analysis.ga3_page_paths(sessions)))
    assert "TakeOrderedAndProject" in plan(ga4_analysis.ga4_top_users(events))


def test_item_funnel_filters_steps_in_the_scan_and_reads_only_item_ids(events):
    text = plan(journeys.ga4_item_funnel(events))
    assert "PushedFilters: [In(event_name," in text
    schema = text.split("ReadSchema:")[1].split("\n")[0]
    assert "items:array<struct<item_id:string>>" in schema and "event_params" not in schema


def test_landing_pages_reduce_sessions_before_each_shuffle(events):
    text = plan(journeys.ga4_session_landing_pages(events))
    tree = [line.strip(" +-") for line in text.split("\n\n")[0].split("\n")]
    steps = [line.split(" (")[0] for line in tree if "Exchange" in line or "Aggregate" in line]
    # Read top-down: each exchange sits between a final and a partial aggregate.
    assert steps.count("Exchange") == 2
    for i, step in enumerate(steps):
        if step == "Exchange":
            assert steps[i - 1].endswith("Aggregate") and steps[i + 1].endswith("Aggregate")
    schema = text.split("ReadSchema:")[1].split("\n")[0]
    assert "items" not in schema and "device" not in schema


def test_product_funnel_reads_only_actions_transaction_ids_and_products(sessions):
    schema = plan(ga3_analysis.ga3_product_funnel(sessions)).split("ReadSchema:")[1].split("\n")[0]
    assert "eventAction" in schema and "transactionId" in schema and "productSKU" in schema
    assert "pagePath" not in schema and "transactionRevenue" not in schema and "channelGrouping" not in schema


@pytest.mark.parametrize(
    "job, fields",
    [
        (ga3_analysis.ga3_product_funnel_job, "productSKU:string"),
        (ga3_analysis.ga3_product_ctr_job, "productSKU:string"),
        (ga3_analysis.ga3_list_position_ctr_job, "productListName:string,productListPosition:bigint"),
    ],
)
def test_product_analyses_read_only_the_product_fields_they_use(spark, data_root, job, fields):
    schema = plan(job(spark, f"{data_root}/sf0.001")).split("ReadSchema:")[1].split("\n")[0]
    assert f"product:array<struct<{fields}>>" in schema


def test_search_terms_join_reduced_sides_and_read_only_list_names(events):
    text = plan(journeys.ga4_search_terms(events))
    tree = [line.strip(" +-:") for line in text.split("\n\n")[0].split("\n")]
    joins = [i for i, line in enumerate(tree) if "Join" in line]
    assert joins
    below = [line.split(" (")[0] for line in tree[joins[0] + 1 :]]
    assert sum(step.endswith("Aggregate") for step in below) >= 4
    for schema in [line for line in text.split("\n") if line.startswith("ReadSchema:")]:
        assert "item_id" not in schema and "price" not in schema and "device" not in schema
