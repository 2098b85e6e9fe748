"""Analyses over the whole GA4 history: engagement, funnels, ids and parameter profiles.

These reuse the staging models over every plain daily shard instead of a
three-day window.  Each is one scan plus one or two hash aggregations with
map-side partial aggregation, so a hot key (the crawler client holds about a
tenth of all events) is reduced inside each map task before the shuffle.
Rankings keep ``row_number() <= n``, which Spark limits per map task before
the shuffle, or ``orderBy().limit()`` for a global top-k.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from webtrail.functions.dates import is_plain_shard, parse_ymd, try_parse_ymd
from webtrail.functions.names import (
    CUSTOM_PATTERN,
    event_name_in,
    is_custom_event,
    is_order_event,
    is_standard_event,
)
from webtrail.functions.values import param_max, param_value_string, surrogate_key
from webtrail.operators.aggregate import top_n_per_group
from webtrail.operators.unnest import unnest_items
from webtrail.plans.ga4_staging import (
    SQL_EVENT_ID,
    SQL_IS_ORDER,
    SQL_IS_STANDARD,
    SQL_PLAIN_SHARD,
    SQL_TEXT_VALUE,
    EVENT_KEYS,
    ORDER_KEYS,
    SQL_ECOMMERCE,
    ga4_items,
    ga4_order_events,
    ga4_standard_events,
    sql_items,
    sql_param_pivot,
)
from webtrail.plans.reports import LIST_CLICK, LIST_VIEW
from webtrail.sources.exports import ga4_all, ga4_daily

ALL = is_plain_shard


def _ratio(num: str, den: str):
    return F.when(F.col(den) > 0, F.col(num) / F.col(den))


def ga4_event_name_families(events: DataFrame) -> DataFrame:
    """Every event name with its row count and its three independent family flags."""
    counts = events.groupBy("event_name").agg(F.count(F.lit(1)).alias("events"))
    return counts.select(
        "event_name",
        "events",
        F.coalesce(is_custom_event("event_name"), F.lit(False)).alias("is_custom"),
        F.coalesce(is_order_event("event_name"), F.lit(False)).alias("is_order"),
        F.coalesce(is_standard_event("event_name"), F.lit(False)).alias("is_standard"),
    )


def session_id_of_row() -> F.Column:
    """A row's session id: the greatest text value of its ``ga_session_id`` parameters."""
    return param_max("event_params", "ga_session_id")


def ga4_event_ids(events: DataFrame) -> DataFrame:
    """The hashed event id of every event row; no shuffle, repeats kept."""
    with_sid = events.select(
        "table_suffix",
        "event_timestamp",
        "user_pseudo_id",
        "event_name",
        session_id_of_row().alias("param_ga_session_id"),
    )
    return with_sid.withColumn(
        "event_id", surrogate_key("event_timestamp", "param_ga_session_id", "event_name")
    )


def ga4_items_exploded(events: DataFrame) -> DataFrame:
    """One row per event and item element, with its 0-based position; no grouping."""
    keep = ["table_suffix", "event_timestamp", "user_pseudo_id", "event_name"]
    return unnest_items(events.select(*keep, "items"), keep, with_index=True).select(
        *keep,
        F.col("item_index").cast("int").alias("item_index"),
        "item_id",
        "item_name",
        "item_brand",
        "item_category",
        "item_list_name",
        "price",
    )


def ga4_item_list_ctr(events: DataFrame) -> DataFrame:
    """Views, clicks and click-through rate per item list and item over all daily shards."""
    items = ga4_items(events, shards=ALL())
    rows = items.where(event_name_in("event_name", (LIST_VIEW, LIST_CLICK)))
    counts = rows.groupBy("item_list_name", "item_id").agg(
        F.count_if(F.col("event_name") == LIST_VIEW).alias("views"),
        F.count_if(F.col("event_name") == LIST_CLICK).alias("clicks"),
    )
    return counts.withColumn("ctr", _ratio("clicks", "views"))


def ga4_top_items_daily(events: DataFrame, n: int = 10) -> DataFrame:
    """Per day, the ``n`` most clicked items of item lists (ties by item id)."""
    items = ga4_items(events, shards=ALL())
    clicks = (
        items.where((F.col("event_name") == LIST_CLICK) & F.col("item_id").isNotNull())
        .groupBy("date", "item_id")
        .agg(F.count(F.lit(1)).alias("clicks"))
    )
    ranked = top_n_per_group(clicks, ["date"], [F.desc("clicks"), F.asc("item_id")], n)
    return ranked.select("date", F.col("rank").cast("int").alias("rank"), "item_id", "clicks")


#: Funnel steps counted by the daily funnel, in funnel order.
FUNNEL_STEPS = {
    "add_to_cart": "add_to_cart",
    "begin_checkout": "begin_checkout",
    "add_payment_info": "add_payment_info",
    "purchases": "purchase",
}


def ga4_order_funnel_daily(events: DataFrame) -> DataFrame:
    """Daily counts of the four checkout steps among the (strict) order events."""
    orders = ga4_order_events(events, shards=ALL(), strict_window=True)
    return orders.groupBy("date").agg(
        *[F.count_if(F.col("event_name") == name).alias(col) for col, name in FUNNEL_STEPS.items()]
    )


def ga4_purchase_revenue_daily(events: DataFrame) -> DataFrame:
    """Daily purchases, revenue and item quantity from GA4 purchase events."""
    orders = ga4_order_events(events, shards=ALL(), strict_window=True)
    return (
        orders.where(F.col("event_name") == "purchase")
        .groupBy("date")
        .agg(
            F.count(F.lit(1)).alias("purchases"),
            F.sum("purchase_revenue").alias("revenue"),
            F.sum("total_item_quantity").alias("quantity"),
        )
    )


def ga4_event_id_collisions(events: DataFrame) -> DataFrame:
    """Event ids of standard events shared by two or more distinct users."""
    standard = ga4_standard_events(events, shards=ALL())
    return (
        standard.groupBy("event_id")
        .agg(
            F.count_distinct("user_pseudo_id").alias("users"),
            F.count(F.lit(1)).alias("rows"),
        )
        .where(F.col("users") >= 2)
    )


def has_session_id() -> F.Column:
    """The row has a ``ga_session_id`` parameter with a value in some slot."""
    found = F.exists(
        "event_params",
        lambda p: (p["key"] == "ga_session_id") & param_value_string(p["value"]).isNotNull(),
    )
    return F.coalesce(found, F.lit(False))


def ga4_sessions_without_id(events: DataFrame) -> DataFrame:
    """Per day, events and the share of them that carry no session id."""
    daily = events.where(ALL()).groupBy(parse_ymd("event_date").alias("date")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(~has_session_id()).alias("without_session_id"),
    )
    return daily.withColumn("share", F.col("without_session_id") / F.col("events"))


def ga4_param_key_profile(events: DataFrame) -> DataFrame:
    """Per parameter key: occurrences, events holding it, slot usage and distinct values.

    Each element is flagged when it is the first with its key in its row, so
    the events count needs no row id and no second unnest.
    """
    flagged = events.where(ALL()).select(
        F.explode(
            F.transform(
                "event_params",
                lambda p, i: F.struct(
                    p["key"].alias("key"),
                    p["value"].alias("value"),
                    (~F.exists(F.slice("event_params", 1, i), lambda q: q["key"].eqNullSafe(p["key"]))).alias(
                        "first_in_row"
                    ),
                ),
            )
        ).alias("p")
    )
    value = F.col("p.value")
    return flagged.groupBy(F.col("p.key").alias("key")).agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.count_if("p.first_in_row").alias("events"),
        F.count(value["string_value"]).alias("string_slots"),
        F.count(value["int_value"]).alias("int_slots"),
        F.count(value["float_value"]).alias("float_slots"),
        F.count(value["double_value"]).alias("double_slots"),
        F.count_distinct(param_value_string(value)).alias("distinct_text_values"),
    )


def ga4_user_daily_activity(events: DataFrame) -> DataFrame:
    """Per user and day: events, distinct session ids and page views."""
    rows = events.where(ALL() & F.col("user_pseudo_id").isNotNull()).select(
        parse_ymd("event_date").alias("date"),
        "user_pseudo_id",
        "event_name",
        session_id_of_row().alias("sid"),
    )
    return rows.groupBy("date", "user_pseudo_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("sid").alias("sessions"),
        F.count_if(F.col("event_name") == "page_view").alias("page_views"),
    )


def ga4_top_users(events: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` clients with the most events and their share of all events.

    The global top-k keeps ``n`` rows per map task before merging; the total
    is a scalar subquery planned by Spark, not a value pulled to the driver.
    """
    daily = events.where(ALL())
    total = daily.select(F.count(F.lit(1))).scalar()
    counts = (
        daily.where(F.col("user_pseudo_id").isNotNull())
        .groupBy("user_pseudo_id")
        .agg(F.count(F.lit(1)).alias("events"))
    )
    top = counts.orderBy(F.desc("events"), F.asc("user_pseudo_id")).limit(n)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("events"), F.asc("user_pseudo_id")))
    )
    return ranked.select(
        F.col("rank").cast("int").alias("rank"),
        "user_pseudo_id",
        "events",
        (F.col("events") / total).alias("share"),
    )


ITEM_ATTRIBUTES = {
    "item_name": "item_name",
    "item_brand": "item_brand",
    "item_category": "item_category",
    "price": "price",
}


def ga4_item_catalog_latest(events: DataFrame) -> DataFrame:
    """Latest known name, brand, category and price per item id.

    Each attribute independently takes its value from the latest element
    where it is set; equal timestamps go to the greatest value.
    """
    items = unnest_items(
        events.where(ALL() & (F.size("items") > 0)).select("event_timestamp", "items"),
        ["event_timestamp"],
    ).where(F.col("item_id").isNotNull())
    latest = [
        F.max(F.when(F.col(src).isNotNull(), F.struct(F.col("event_timestamp"), F.col(src).alias("v"))))[
            "v"
        ].alias(out)
        for out, src in ITEM_ATTRIBUTES.items()
    ]
    return items.groupBy("item_id").agg(*latest, F.max("event_timestamp").alias("last_seen"))


def ga4_late_events(events: DataFrame) -> DataFrame:
    """Rows whose daily shard differs from their event date, with the lag in days."""
    late = events.where(ALL() & (F.col("event_date") != F.col("table_suffix")))
    counts = late.groupBy("table_suffix", "event_date").agg(F.count(F.lit(1)).alias("rows"))
    lag = F.datediff(try_parse_ymd("table_suffix"), try_parse_ymd("event_date")).cast("int")
    return counts.select("table_suffix", "event_date", lag.alias("lag_days"), "rows")


# Jobs


def ga4_event_name_families_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """Event-name families over the daily and intraday exports."""
    return ga4_event_name_families(ga4_all(spark, export_dir))


def ga4_event_ids_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """Hashed event id of every daily-export row."""
    return ga4_event_ids(ga4_daily(spark, export_dir))


def ga4_items_exploded_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """Every item element of the daily export."""
    return ga4_items_exploded(ga4_daily(spark, export_dir))


def ga4_item_list_ctr_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """Item-list click-through rates over the whole history."""
    return ga4_item_list_ctr(ga4_daily(spark, export_dir))


def ga4_top_items_daily_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """Ten most clicked list items per day."""
    return ga4_top_items_daily(ga4_daily(spark, export_dir))


def ga4_order_funnel_daily_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """Daily checkout funnel counts."""
    return ga4_order_funnel_daily(ga4_daily(spark, export_dir))


def ga4_purchase_revenue_daily_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """Daily purchases, revenue and quantity."""
    return ga4_purchase_revenue_daily(ga4_daily(spark, export_dir))


def ga4_event_id_collisions_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """Standard-event ids shared by several users."""
    return ga4_event_id_collisions(ga4_daily(spark, export_dir))


def ga4_sessions_without_id_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """Daily share of events without a session id."""
    return ga4_sessions_without_id(ga4_daily(spark, export_dir))


def ga4_param_key_profile_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """Profile of every parameter key."""
    return ga4_param_key_profile(ga4_daily(spark, export_dir))


def ga4_user_daily_activity_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """Per user and day activity."""
    return ga4_user_daily_activity(ga4_daily(spark, export_dir))


def ga4_top_users_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """The twenty busiest clients."""
    return ga4_top_users(ga4_daily(spark, export_dir))


def ga4_item_catalog_latest_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """Latest item attributes per item id."""
    return ga4_item_catalog_latest(ga4_daily(spark, export_dir))


def ga4_late_events_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """Late-landing events per shard and event date."""
    return ga4_late_events(ga4_daily(spark, export_dir))


# Reference SQL (DuckDB dialect).

SQL_DAILY = f"(SELECT * FROM ga4_events WHERE {SQL_PLAIN_SHARD})"
SQL_SESSION_ID_OF_ROW = (
    "list_max(list_transform(list_filter(event_params, lambda p: p.key = 'ga_session_id'), "
    f"lambda p: {SQL_TEXT_VALUE}))"
)

GA4_EVENT_NAME_FAMILIES_SQL = (
    "SELECT event_name, CAST(count(*) AS BIGINT) AS events, "
    f"coalesce(event_name LIKE '{CUSTOM_PATTERN}', false) AS is_custom, "
    f"coalesce({SQL_IS_ORDER}, false) AS is_order, "
    f"coalesce({SQL_IS_STANDARD}, false) AS is_standard "
    "FROM (SELECT * FROM ga4_events UNION ALL SELECT * FROM ga4_events_intraday) GROUP BY event_name"
)

GA4_EVENT_IDS_SQL = (
    "SELECT table_suffix, event_timestamp, user_pseudo_id, event_name, param_ga_session_id, "
    f"{SQL_EVENT_ID} AS event_id FROM (SELECT table_suffix, event_timestamp, user_pseudo_id, "
    f"event_name, {SQL_SESSION_ID_OF_ROW} AS param_ga_session_id FROM ga4_events)"
)

GA4_ITEMS_EXPLODED_SQL = (
    "SELECT table_suffix, event_timestamp, user_pseudo_id, event_name, "
    "CAST(i - 1 AS INTEGER) AS item_index, items[i].item_id AS item_id, items[i].item_name AS item_name, "
    "items[i].item_brand AS item_brand, items[i].item_category AS item_category, "
    "items[i].item_list_name AS item_list_name, items[i].price AS price "
    "FROM ga4_events, range(1, len(items) + 1) AS r(i)"
)

SQL_ALL_ITEMS = sql_items(SQL_PLAIN_SHARD)

GA4_ITEM_LIST_CTR_SQL = (
    "SELECT item_list_name, item_id, views, clicks, "
    "CASE WHEN views > 0 THEN clicks / views END AS ctr FROM ("
    "SELECT item_list_name, item_id, "
    "CAST(count(*) FILTER (WHERE event_name = 'view_item_list') AS BIGINT) AS views, "
    "CAST(count(*) FILTER (WHERE event_name = 'select_item') AS BIGINT) AS clicks "
    f"FROM ({SQL_ALL_ITEMS}) WHERE event_name IN ('view_item_list', 'select_item') GROUP BY ALL)"
)

GA4_TOP_ITEMS_DAILY_SQL = (
    "SELECT date, CAST(rank AS INTEGER) AS rank, item_id, clicks FROM ("
    "SELECT date, item_id, clicks, row_number() OVER (PARTITION BY date ORDER BY clicks DESC, "
    "item_id ASC) AS rank FROM (SELECT date, item_id, CAST(count(*) AS BIGINT) AS clicks "
    f"FROM ({SQL_ALL_ITEMS}) WHERE event_name = 'select_item' AND item_id IS NOT NULL GROUP BY ALL)"
    ") WHERE rank <= 10"
)

SQL_ALL_ORDERS = sql_param_pivot(
    "ga4_events", f"{SQL_PLAIN_SHARD} AND {SQL_IS_ORDER}", ORDER_KEYS, SQL_ECOMMERCE
)

GA4_ORDER_FUNNEL_DAILY_SQL = (
    "SELECT date, "
    + ", ".join(
        f"CAST(count(*) FILTER (WHERE event_name = '{name}') AS BIGINT) AS {col}"
        for col, name in FUNNEL_STEPS.items()
    )
    + f" FROM ({SQL_ALL_ORDERS}) GROUP BY date"
)

GA4_PURCHASE_REVENUE_DAILY_SQL = (
    "SELECT date, CAST(count(*) AS BIGINT) AS purchases, sum(purchase_revenue) AS revenue, "
    "CAST(sum(total_item_quantity) AS BIGINT) AS quantity "
    f"FROM ({SQL_ALL_ORDERS}) WHERE event_name = 'purchase' GROUP BY date"
)

GA4_EVENT_ID_COLLISIONS_SQL = (
    "SELECT event_id, CAST(count(DISTINCT user_pseudo_id) AS BIGINT) AS users, "
    "CAST(count(*) AS BIGINT) AS rows FROM ("
    f"SELECT *, {SQL_EVENT_ID} AS event_id FROM ("
    + sql_param_pivot("ga4_events", f"{SQL_PLAIN_SHARD} AND {SQL_IS_STANDARD}", EVENT_KEYS)
    + ")) GROUP BY event_id HAVING count(DISTINCT user_pseudo_id) >= 2"
)

GA4_SESSIONS_WITHOUT_ID_SQL = (
    "SELECT date, events, without_session_id, without_session_id / events AS share FROM ("
    "SELECT CAST(strptime(event_date, '%Y%m%d') AS DATE) AS date, CAST(count(*) AS BIGINT) AS events, "
    "CAST(count(*) FILTER (WHERE NOT coalesce(len(list_filter(event_params, lambda p: p.key = 'ga_session_id' "
    f"AND {SQL_TEXT_VALUE} IS NOT NULL)) > 0, false)) AS BIGINT) AS without_session_id "
    f"FROM {SQL_DAILY} GROUP BY 1)"
)

GA4_PARAM_KEY_PROFILE_SQL = (
    "SELECT key, CAST(count(*) AS BIGINT) AS occurrences, CAST(count(DISTINCT rid) AS BIGINT) AS events, "
    "CAST(count(p.value.string_value) AS BIGINT) AS string_slots, "
    "CAST(count(p.value.int_value) AS BIGINT) AS int_slots, "
    "CAST(count(p.value.float_value) AS BIGINT) AS float_slots, "
    "CAST(count(p.value.double_value) AS BIGINT) AS double_slots, "
    f"CAST(count(DISTINCT {SQL_TEXT_VALUE}) AS BIGINT) AS distinct_text_values "
    "FROM (SELECT p, p.key AS key, rid FROM (SELECT row_number() OVER () AS rid, event_params "
    f"FROM {SQL_DAILY}) e, unnest(e.event_params) AS u(p)) GROUP BY key"
)

GA4_USER_DAILY_ACTIVITY_SQL = (
    "SELECT date, user_pseudo_id, CAST(count(*) AS BIGINT) AS events, "
    "CAST(count(DISTINCT sid) AS BIGINT) AS sessions, "
    "CAST(count(*) FILTER (WHERE event_name = 'page_view') AS BIGINT) AS page_views FROM ("
    "SELECT CAST(strptime(event_date, '%Y%m%d') AS DATE) AS date, user_pseudo_id, event_name, "
    f"{SQL_SESSION_ID_OF_ROW} AS sid FROM {SQL_DAILY} WHERE user_pseudo_id IS NOT NULL) GROUP BY ALL"
)

GA4_TOP_USERS_SQL = (
    "SELECT CAST(rank AS INTEGER) AS rank, user_pseudo_id, events, "
    f"events / (SELECT count(*) FROM {SQL_DAILY}) AS share FROM ("
    "SELECT user_pseudo_id, events, row_number() OVER (ORDER BY events DESC, user_pseudo_id ASC) AS rank "
    "FROM (SELECT user_pseudo_id, CAST(count(*) AS BIGINT) AS events "
    f"FROM {SQL_DAILY} WHERE user_pseudo_id IS NOT NULL GROUP BY 1)) WHERE rank <= 20"
)

GA4_ITEM_CATALOG_LATEST_SQL = (
    "SELECT i.item_id AS item_id, "
    + ", ".join(
        f"arg_max(i.{src}, (event_timestamp, i.{src})) FILTER (WHERE i.{src} IS NOT NULL) AS {out}"
        for out, src in ITEM_ATTRIBUTES.items()
    )
    + ", max(event_timestamp) AS last_seen "
    f"FROM {SQL_DAILY} e, unnest(e.items) AS u(i) WHERE i.item_id IS NOT NULL GROUP BY 1"
)

GA4_LATE_EVENTS_SQL = (
    "SELECT table_suffix, event_date, CAST(date_diff('day', CAST(try_strptime(event_date, '%Y%m%d') AS DATE), "
    "CAST(try_strptime(table_suffix, '%Y%m%d') AS DATE)) AS INTEGER) AS lag_days, "
    f"CAST(count(*) AS BIGINT) AS rows FROM {SQL_DAILY} WHERE event_date <> table_suffix GROUP BY 1, 2"
)
