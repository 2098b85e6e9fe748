"""Journey analyses over the whole GA4 history: landing pages, search terms and the item funnel.

Landing pages
    A session is a (client, ``ga_session_id``) pair.  Its landing page is
    the ``page_location`` of its earliest ``page_view`` (ties go to the
    smallest page text), and the landing day is that event's date.  Every
    session measure is a combinable aggregate (a struct minimum, conditional
    counts, a sum), so Spark reduces each session inside the map tasks
    before the shuffle, and a crawler session holding a large share of the
    events crosses the network as one partial row per task.  The struct
    minimum has a variable-width buffer, so Spark aggregates by sorting
    instead of hashing; the partial step and spilling work the same.  A
    second grouping rolls sessions up to (day, landing page).

Search terms
    Searches are ``view_search_results`` events with a ``search_term``.  A
    searching session counts as clicked when it also has a ``select_item``
    event on the ``search`` item list.  Searches are first reduced to one
    row per (term, client, session id), clicking sessions to distinct
    (client, session id) pairs, and only those meet in the join; adaptive
    execution splits a session with an outsized share of the rows.

Item funnel
    Item rows of the five shopping steps are counted per item id.  The step
    filter is an ``event_name IN (...)`` predicate that reaches the Parquet
    scan, the unnest keeps only the item id, and the counts are partially
    aggregated per task, so a best-selling item is no hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webtrail.functions.dates import is_plain_shard, parse_ymd
from webtrail.functions.names import PURCHASE
from webtrail.functions.values import param_max
from webtrail.plans.ga4_analysis import session_id_of_row
from webtrail.plans.ga4_staging import SQL_PLAIN_SHARD, SQL_TEXT_VALUE
from webtrail.plans.reports import LIST_CLICK, LIST_VIEW
from webtrail.sources.exports import ga4_daily

PAGE_VIEW = "page_view"
SEARCH = "view_search_results"
#: The item list that holds search results.
SEARCH_LIST = "search"

#: The shopping steps of the item funnel: output column and exact event name.
ITEM_FUNNEL_STEPS = {
    "list_views": LIST_VIEW,
    "list_clicks": LIST_CLICK,
    "detail_views": "view_item",
    "add_to_carts": "add_to_cart",
    "purchases": PURCHASE,
}


def ga4_sessions(events: DataFrame) -> DataFrame:
    """One row per (client, session id) with its landing page and session measures.

    Rows without a client or a session id belong to no session.  Sessions
    without a ``page_view`` that carries a ``page_location`` keep a NULL
    landing page and landing day.
    """
    rows = events.where(F.col("user_pseudo_id").isNotNull()).select(
        "user_pseudo_id",
        session_id_of_row().alias("ga_session_id"),
        "event_name",
        "event_timestamp",
        parse_ymd("event_date").alias("date"),
        param_max("event_params", "page_location").alias("page_location"),
        F.col("ecommerce.purchase_revenue").alias("purchase_revenue"),
    )
    rows = rows.where(F.col("ga_session_id").isNotNull())
    is_view = F.col("event_name") == PAGE_VIEW
    is_purchase = F.col("event_name") == PURCHASE
    landing_candidate = F.when(
        is_view & F.col("page_location").isNotNull(),
        F.struct("event_timestamp", "page_location", "date"),
    )
    sessions = rows.groupBy("user_pseudo_id", "ga_session_id").agg(
        F.min(landing_candidate).alias("landing"),
        F.count_if(is_view).alias("page_views"),
        F.count_if(is_purchase).alias("purchases"),
        F.sum(F.when(is_purchase, F.col("purchase_revenue"))).alias("revenue"),
    )
    return sessions.select(
        "user_pseudo_id",
        "ga_session_id",
        F.col("landing.date").alias("date"),
        F.col("landing.page_location").alias("landing_page"),
        "page_views",
        "purchases",
        "revenue",
    )


def ga4_session_landing_pages(events: DataFrame) -> DataFrame:
    """Per landing day and page: sessions, single-page sessions, converting sessions, revenue."""
    sessions = ga4_sessions(events.where(is_plain_shard())).where(F.col("landing_page").isNotNull())
    return sessions.groupBy("date", "landing_page").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("page_views") == 1).alias("single_page_sessions"),
        F.count_if(F.col("purchases") > 0).alias("converting_sessions"),
        F.sum("revenue").alias("revenue"),
    )


def ga4_item_funnel(events: DataFrame) -> DataFrame:
    """Per item id: item rows at each shopping step and the detail-view-to-purchase ratio."""
    steps = events.where(is_plain_shard() & F.col("event_name").isin(*ITEM_FUNNEL_STEPS.values()))
    items = steps.select("event_name", F.explode(F.col("items.item_id")).alias("item_id"))
    counts = items.groupBy("item_id").agg(
        *[F.count_if(F.col("event_name") == name).alias(col) for col, name in ITEM_FUNNEL_STEPS.items()]
    )
    return counts.withColumn(
        "view_to_purchase",
        F.when(F.col("detail_views") > 0, F.col("purchases") / F.col("detail_views")),
    )


def ga4_search_terms(events: DataFrame, list_name: str = SEARCH_LIST) -> DataFrame:
    """Per search term: searches, searching sessions and those that clicked a search result."""
    daily = events.where(is_plain_shard())
    searches = daily.where(F.col("event_name") == SEARCH).select(
        param_max("event_params", "search_term").alias("search_term"),
        "user_pseudo_id",
        session_id_of_row().alias("ga_session_id"),
    )
    per_session = (
        searches.where(F.col("search_term").isNotNull())
        .groupBy("search_term", "user_pseudo_id", "ga_session_id")
        .agg(F.count(F.lit(1)).alias("searches"))
    )
    clicked = (
        daily.where(
            (F.col("event_name") == LIST_CLICK)
            & F.col("user_pseudo_id").isNotNull()
            & F.array_contains(F.col("items.item_list_name"), list_name)
        )
        .select("user_pseudo_id", session_id_of_row().alias("ga_session_id"))
        .where(F.col("ga_session_id").isNotNull())
        .distinct()
        .withColumn("clicked", F.lit(True))
    )
    joined = per_session.join(clicked, ["user_pseudo_id", "ga_session_id"], "left")
    in_session = F.col("user_pseudo_id").isNotNull() & F.col("ga_session_id").isNotNull()
    counts = joined.groupBy("search_term").agg(
        F.sum("searches").alias("searches"),
        F.count_if(in_session).alias("sessions"),
        F.count_if(F.col("clicked")).alias("clicked_sessions"),
    )
    return counts.withColumn(
        "click_rate", F.when(F.col("sessions") > 0, F.col("clicked_sessions") / F.col("sessions"))
    )


# Jobs


def ga4_session_landing_pages_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """Landing pages of every GA4 session and what their sessions brought."""
    return ga4_session_landing_pages(ga4_daily(spark, export_dir))


def ga4_search_terms_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """On-site search terms and how often their sessions clicked a result."""
    return ga4_search_terms(ga4_daily(spark, export_dir))


def ga4_item_funnel_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """The shopping funnel of every item over the whole GA4 history."""
    return ga4_item_funnel(ga4_daily(spark, export_dir))


# Reference SQL (DuckDB dialect).


def _sql_param_max(key: str) -> str:
    return (
        f"list_max(list_transform(list_filter(event_params, lambda p: p.key = '{key}'), "
        f"lambda p: {SQL_TEXT_VALUE}))"
    )


SQL_SESSION_ROWS = (
    "SELECT user_pseudo_id, "
    f"{_sql_param_max('ga_session_id')} AS sid, event_name, event_timestamp, "
    "CAST(strptime(event_date, '%Y%m%d') AS DATE) AS date, "
    f"{_sql_param_max('page_location')} AS page_location, "
    "ecommerce.purchase_revenue AS purchase_revenue "
    f"FROM ga4_events WHERE {SQL_PLAIN_SHARD} AND user_pseudo_id IS NOT NULL"
)

GA4_SESSION_LANDING_PAGES_SQL = (
    "WITH r AS (SELECT * FROM (" + SQL_SESSION_ROWS + ") WHERE sid IS NOT NULL), "
    "landing AS (SELECT user_pseudo_id, sid, date, page_location AS landing_page FROM ("
    "SELECT *, row_number() OVER (PARTITION BY user_pseudo_id, sid "
    "ORDER BY event_timestamp, page_location, date) AS k FROM r "
    "WHERE event_name = 'page_view' AND page_location IS NOT NULL) WHERE k = 1), "
    "s AS (SELECT user_pseudo_id, sid, "
    "count(*) FILTER (WHERE event_name = 'page_view') AS page_views, "
    "count(*) FILTER (WHERE event_name = 'purchase') AS purchases, "
    "sum(purchase_revenue) FILTER (WHERE event_name = 'purchase') AS revenue "
    "FROM r GROUP BY ALL) "
    "SELECT l.date, l.landing_page, CAST(count(*) AS BIGINT) AS sessions, "
    "CAST(count(*) FILTER (WHERE s.page_views = 1) AS BIGINT) AS single_page_sessions, "
    "CAST(count(*) FILTER (WHERE s.purchases > 0) AS BIGINT) AS converting_sessions, "
    "sum(s.revenue) AS revenue "
    "FROM landing l JOIN s USING (user_pseudo_id, sid) GROUP BY l.date, l.landing_page"
)

GA4_ITEM_FUNNEL_SQL = (
    "SELECT item_id, "
    + ", ".join(
        f"CAST(count(*) FILTER (WHERE event_name = '{name}') AS BIGINT) AS {col}"
        for col, name in ITEM_FUNNEL_STEPS.items()
    )
    + ", CASE WHEN count(*) FILTER (WHERE event_name = 'view_item') > 0 THEN "
    "count(*) FILTER (WHERE event_name = 'purchase') / count(*) FILTER (WHERE event_name = 'view_item') "
    "END AS view_to_purchase FROM ("
    "SELECT event_name, i.item_id AS item_id FROM ga4_events e, unnest(e.items) AS w(i) "
    f"WHERE {SQL_PLAIN_SHARD} AND event_name IN ("
    + ", ".join(f"'{name}'" for name in ITEM_FUNNEL_STEPS.values())
    + ")) GROUP BY item_id"
)

GA4_SEARCH_TERMS_SQL = (
    f"WITH d AS (SELECT * FROM ga4_events WHERE {SQL_PLAIN_SHARD}), "
    f"s AS (SELECT {_sql_param_max('search_term')} AS search_term, user_pseudo_id, "
    f"{_sql_param_max('ga_session_id')} AS sid FROM d WHERE event_name = 'view_search_results'), "
    f"c AS (SELECT DISTINCT user_pseudo_id, {_sql_param_max('ga_session_id')} AS sid FROM d "
    "WHERE event_name = 'select_item' AND user_pseudo_id IS NOT NULL "
    "AND len(list_filter(items, lambda i: i.item_list_name = 'search')) > 0) "
    "SELECT search_term, CAST(count(*) AS BIGINT) AS searches, "
    "CAST(count(DISTINCT (s.user_pseudo_id, s.sid)) FILTER (WHERE s.user_pseudo_id IS NOT NULL "
    "AND s.sid IS NOT NULL) AS BIGINT) AS sessions, "
    "CAST(count(DISTINCT (s.user_pseudo_id, s.sid)) FILTER (WHERE c.user_pseudo_id IS NOT NULL) AS BIGINT) "
    "AS clicked_sessions, "
    "CASE WHEN count(DISTINCT (s.user_pseudo_id, s.sid)) FILTER (WHERE s.user_pseudo_id IS NOT NULL "
    "AND s.sid IS NOT NULL) > 0 THEN "
    "count(DISTINCT (s.user_pseudo_id, s.sid)) FILTER (WHERE c.user_pseudo_id IS NOT NULL) / "
    "count(DISTINCT (s.user_pseudo_id, s.sid)) FILTER (WHERE s.user_pseudo_id IS NOT NULL "
    "AND s.sid IS NOT NULL) END AS click_rate "
    "FROM s LEFT JOIN c ON s.user_pseudo_id = c.user_pseudo_id AND s.sid = c.sid "
    "WHERE search_term IS NOT NULL GROUP BY search_term"
)
