"""Analyses over the whole GA3 history: hits, pages, channels, campaigns, CTR, transactions.

All start from one scan of the session export with the declared schema and
unnest hits inside the scan stage.  Distinct counts (sessions, visitors,
transactions) are exact and planned by Spark as a two-level aggregation, so
the shuffle carries (group, value) pairs already de-duplicated per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webtrail.functions.dates import is_plain_shard, parse_ymd
from webtrail.functions.values import session_key, strip_query
from webtrail.operators.aggregate import top_n_per_group
from webtrail.operators.unnest import unnest_hit_products, unnest_hits
from webtrail.plans.ga3_staging import (
    PRODUCT_CLICK,
    PRODUCT_IMPRESSION,
    SQL_GA3_PLAIN,
    SQL_SESSION_KEY,
    GA3_TRANSACTIONS_ALL_DAYS_SQL,
    ga3_transactions_all_days,
    sql_products,
)
from webtrail.sources.exports import ga3_daily, ga3_daily_products


def _ratio(num: str, den: str):
    return F.when(F.col(den) > 0, F.col(num) / F.col(den))


def ga3_hits(sessions: DataFrame) -> DataFrame:
    """One row per session and hit over all shards, with its position and product count."""
    keep = [
        "table_suffix",
        parse_ymd("date").alias("date"),
        session_key("visitId", "fullVisitorId").alias("session_id"),
    ]
    fields = {
        "hostname": "page.hostname",
        "pagePath": "page.pagePath",
        "eventAction": "eventInfo.eventAction",
        "transactionId": "transaction.transactionId",
        "products": "product",
    }
    hits = unnest_hits(sessions, keep, fields, with_index=True)
    return hits.select(
        "table_suffix",
        "date",
        "session_id",
        F.col("hit_index").cast("int").alias("hit_index"),
        "hostname",
        "pagePath",
        "eventAction",
        "transactionId",
        F.coalesce(F.size("products"), F.lit(0)).cast("int").alias("product_count"),
    )


def ga3_page_paths(sessions: DataFrame) -> DataFrame:
    """Hits and distinct sessions per host and page, query strings removed."""
    keep = [session_key("visitId", "fullVisitorId").alias("session_id")]
    hits = unnest_hits(sessions, keep, {"hostname": "page.hostname", "pagePath": "page.pagePath"})
    return hits.groupBy(
        "hostname",
        strip_query("pagePath").alias("page"),
    ).agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_distinct("session_id").alias("sessions"),
    )


def ga3_top_pages(page_paths: DataFrame, n: int = 20) -> DataFrame:
    """Per host, the ``n`` pages with the most hits (ties by page, NULL last)."""
    ranked = top_n_per_group(
        page_paths, ["hostname"], [F.desc("hits"), F.asc_nulls_last("page")], n
    )
    return ranked.select("hostname", F.col("rank").cast("int").alias("rank"), "page", "hits")


def ga3_channel_daily_sessions(sessions: DataFrame) -> DataFrame:
    """Daily session rows, distinct sessions and visitors per channel and device."""
    rows = sessions.where(is_plain_shard())
    return rows.groupBy(
        parse_ymd("date").alias("date"),
        "channelGrouping",
        F.col("device.deviceCategory").alias("deviceCategory"),
    ).agg(
        F.count(F.lit(1)).alias("session_rows"),
        F.count_distinct(session_key("visitId", "fullVisitorId")).alias("sessions"),
        F.count_distinct("fullVisitorId").alias("visitors"),
    )


def ga3_campaign_revenue(sessions: DataFrame) -> DataFrame:
    """Sessions, transactions and revenue per campaign over the whole history.

    Both sides are aggregated to one row per campaign before the join, so
    the join's size is the number of campaigns, not of sessions.
    """
    rows = sessions.where(is_plain_shard())
    per_campaign = rows.groupBy(F.col("trafficSource.campaign").alias("campaign")).agg(
        F.count_distinct(session_key("visitId", "fullVisitorId")).alias("sessions")
    )
    sales = (
        ga3_transactions_all_days(sessions)
        .groupBy(F.col("ga_campaign").alias("campaign"))
        .agg(
            F.count_distinct("ga_transaction_id").alias("transactions"),
            F.sum("ga_transaction_order_value").alias("revenue"),
        )
    )
    c, s = per_campaign.alias("c"), sales.alias("s")
    joined = c.join(s, F.col("c.campaign").eqNullSafe(F.col("s.campaign")), "left")
    return joined.select(
        F.col("c.campaign").alias("campaign"),
        F.col("c.sessions").alias("sessions"),
        F.coalesce(F.col("s.transactions"), F.lit(0)).alias("transactions"),
        F.col("s.revenue").alias("revenue"),
    )


def ga3_transactions_daily_revenue(history: DataFrame) -> DataFrame:
    """Daily transactions and amounts per acquisition channel from the history."""
    return history.groupBy("ga_date", "ga_acquisition_channel").agg(
        F.count_distinct("ga_transaction_id").alias("transactions"),
        F.sum("ga_transaction_order_value").alias("revenue"),
        F.sum("ga_transaction_tax").alias("tax"),
        F.sum("ga_transaction_shipping").alias("shipping"),
    )


def ga3_transaction_conflicts(history: DataFrame) -> DataFrame:
    """Transaction ids with more than one row in the history, with their value range."""
    return (
        history.where(F.col("ga_transaction_id").isNotNull())
        .groupBy("ga_transaction_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("ga_transaction_order_value").alias("min_order_value"),
            F.max("ga_transaction_order_value").alias("max_order_value"),
            F.count_distinct("ga_date").alias("dates"),
        )
        .where(F.col("rows") > 1)
    )


def ga3_list_position_ctr(sessions: DataFrame) -> DataFrame:
    """Impressions, clicks and CTR per product list and position over all daily shards."""
    rows = unnest_hit_products(sessions.where(is_plain_shard()), [], {"eventAction": "eventInfo.eventAction"})
    place = [F.col(f"product.{name}").alias(name) for name in ("productListName", "productListPosition")]
    counts = rows.groupBy(*place).agg(
        F.count_if(F.col("eventAction") == PRODUCT_IMPRESSION).alias("impressions"),
        F.count_if(F.col("eventAction") == PRODUCT_CLICK).alias("clicks"),
    )
    return counts.withColumn("ctr", _ratio("clicks", "impressions"))


def ga3_product_ctr(sessions: DataFrame) -> DataFrame:
    """Impressions, clicks and clicking sessions per product SKU over all daily shards."""
    session = session_key("visitId", "fullVisitorId").alias("session_id")
    rows = unnest_hit_products(sessions.where(is_plain_shard()), [session], {"eventAction": "eventInfo.eventAction"})
    action = F.col("eventAction")
    return rows.groupBy(F.col("product.productSKU").alias("productSKU")).agg(
        F.count_if(action == PRODUCT_IMPRESSION).alias("impressions"),
        F.count_if(action == PRODUCT_CLICK).alias("clicks"),
        F.count_distinct(F.when(action == PRODUCT_CLICK, F.col("session_id"))).alias("sessions_clicked"),
    )


#: Event actions of the GA3 product funnel steps before the purchase.
PRODUCT_DETAIL = "eec.productDetail"
PRODUCT_ADD_TO_CART = "eec.addToCart"


def ga3_product_funnel(sessions: DataFrame) -> DataFrame:
    """Per product SKU over all daily shards: product rows at each shopping step.

    Impressions, list clicks, detail views and cart additions are the
    product rows of hits with those exact event actions; purchases are the
    product rows of hits that carry a transaction id.  Only the event
    action, the transaction id and the products are read from each hit,
    and every count is combined inside the map tasks before the shuffle.
    """
    hit_fields = {"eventAction": "eventInfo.eventAction", "transactionId": "transaction.transactionId"}
    rows = unnest_hit_products(sessions.where(is_plain_shard()), [], hit_fields)
    action = F.col("eventAction")
    counts = rows.groupBy(F.col("product.productSKU").alias("productSKU")).agg(
        F.count_if(action == PRODUCT_IMPRESSION).alias("impressions"),
        F.count_if(action == PRODUCT_CLICK).alias("clicks"),
        F.count_if(action == PRODUCT_DETAIL).alias("detail_views"),
        F.count_if(action == PRODUCT_ADD_TO_CART).alias("add_to_carts"),
        F.count_if(F.col("transactionId").isNotNull()).alias("purchases"),
    )
    return counts.withColumn("detail_to_purchase", _ratio("purchases", "detail_views"))


# Jobs


def ga3_hits_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """Every hit of the daily GA3 export."""
    return ga3_hits(ga3_daily(spark, export_dir))


def ga3_page_paths_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """Hit and session counts per host and page."""
    return ga3_page_paths(ga3_daily(spark, export_dir))


def ga3_top_pages_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """Twenty most-hit pages per host."""
    return ga3_top_pages(ga3_page_paths(ga3_daily(spark, export_dir)))


def ga3_channel_daily_sessions_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """Daily sessions per channel and device."""
    return ga3_channel_daily_sessions(ga3_daily(spark, export_dir))


def ga3_campaign_revenue_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """Sessions and revenue per campaign."""
    return ga3_campaign_revenue(ga3_daily(spark, export_dir))


def ga3_transactions_daily_revenue_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """Daily transactions and revenue per channel."""
    return ga3_transactions_daily_revenue(ga3_transactions_all_days(ga3_daily(spark, export_dir)))


def ga3_transaction_conflicts_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """Transaction ids whose history rows disagree."""
    return ga3_transaction_conflicts(ga3_transactions_all_days(ga3_daily(spark, export_dir)))


def ga3_list_position_ctr_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """CTR per product list and position."""
    return ga3_list_position_ctr(ga3_daily_products(spark, export_dir, ["productListName", "productListPosition"]))


def ga3_product_funnel_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """The shopping funnel of every product SKU over the whole GA3 history."""
    return ga3_product_funnel(ga3_daily_products(spark, export_dir, ["productSKU"]))


def ga3_product_ctr_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """Impressions and clicks per product SKU."""
    return ga3_product_ctr(ga3_daily_products(spark, export_dir, ["productSKU"]))


# Reference SQL (DuckDB dialect).

GA3_HITS_SQL = (
    "SELECT table_suffix, CAST(strptime(date, '%Y%m%d') AS DATE) AS date, "
    f"{SQL_SESSION_KEY} AS session_id, CAST(i - 1 AS INTEGER) AS hit_index, "
    "hits[i].page.hostname AS hostname, hits[i].page.pagePath AS pagePath, "
    "hits[i].eventInfo.eventAction AS eventAction, hits[i].transaction.transactionId AS transactionId, "
    "CAST(coalesce(len(hits[i].product), 0) AS INTEGER) AS product_count "
    "FROM ga3_sessions, range(1, len(hits) + 1) AS r(i)"
)

GA3_PAGE_PATHS_SQL = (
    "SELECT h.page.hostname AS hostname, split_part(h.page.pagePath, '?', 1) AS page, "
    f"CAST(count(*) AS BIGINT) AS hits, CAST(count(DISTINCT {SQL_SESSION_KEY}) AS BIGINT) AS sessions "
    "FROM ga3_sessions s, unnest(s.hits) AS u(h) GROUP BY 1, 2"
)

GA3_TOP_PAGES_SQL = (
    "SELECT hostname, CAST(rank AS INTEGER) AS rank, page, hits FROM (SELECT *, row_number() OVER "
    "(PARTITION BY hostname ORDER BY hits DESC, page ASC NULLS LAST) AS rank "
    f"FROM ({GA3_PAGE_PATHS_SQL})) WHERE rank <= 20"
)

GA3_CHANNEL_DAILY_SESSIONS_SQL = (
    "SELECT CAST(strptime(date, '%Y%m%d') AS DATE) AS date, channelGrouping, "
    "device.deviceCategory AS deviceCategory, CAST(count(*) AS BIGINT) AS session_rows, "
    f"CAST(count(DISTINCT {SQL_SESSION_KEY}) AS BIGINT) AS sessions, "
    "CAST(count(DISTINCT fullVisitorId) AS BIGINT) AS visitors "
    f"FROM ga3_sessions WHERE {SQL_GA3_PLAIN} GROUP BY 1, 2, 3"
)

GA3_CAMPAIGN_REVENUE_SQL = (
    f"WITH c AS (SELECT trafficSource.campaign AS campaign, CAST(count(DISTINCT {SQL_SESSION_KEY}) "
    f"AS BIGINT) AS sessions FROM ga3_sessions WHERE {SQL_GA3_PLAIN} GROUP BY 1), "
    "t AS (SELECT ga_campaign AS campaign, CAST(count(DISTINCT ga_transaction_id) AS BIGINT) AS transactions, "
    f"sum(ga_transaction_order_value) AS revenue FROM ({GA3_TRANSACTIONS_ALL_DAYS_SQL}) GROUP BY 1) "
    "SELECT c.campaign, c.sessions, coalesce(t.transactions, 0) AS transactions, t.revenue "
    "FROM c LEFT JOIN t ON c.campaign IS NOT DISTINCT FROM t.campaign"
)

GA3_TRANSACTIONS_DAILY_REVENUE_SQL = (
    "SELECT ga_date, ga_acquisition_channel, CAST(count(DISTINCT ga_transaction_id) AS BIGINT) AS transactions, "
    "sum(ga_transaction_order_value) AS revenue, sum(ga_transaction_tax) AS tax, "
    f"sum(ga_transaction_shipping) AS shipping FROM ({GA3_TRANSACTIONS_ALL_DAYS_SQL}) GROUP BY 1, 2"
)

GA3_TRANSACTION_CONFLICTS_SQL = (
    "SELECT ga_transaction_id, CAST(count(*) AS BIGINT) AS rows, min(ga_transaction_order_value) AS "
    "min_order_value, max(ga_transaction_order_value) AS max_order_value, "
    f"CAST(count(DISTINCT ga_date) AS BIGINT) AS dates FROM ({GA3_TRANSACTIONS_ALL_DAYS_SQL}) "
    "WHERE ga_transaction_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1"
)

SQL_ALL_PRODUCTS = sql_products(SQL_GA3_PLAIN)

GA3_LIST_POSITION_CTR_SQL = (
    "SELECT productListName, productListPosition, impressions, clicks, "
    "CASE WHEN impressions > 0 THEN clicks / impressions END AS ctr FROM ("
    "SELECT productListName, productListPosition, "
    "CAST(count(*) FILTER (WHERE eventAction = 'eec.productImpression') AS BIGINT) AS impressions, "
    "CAST(count(*) FILTER (WHERE eventAction = 'eec.productClick') AS BIGINT) AS clicks "
    f"FROM ({SQL_ALL_PRODUCTS}) GROUP BY 1, 2)"
)

GA3_PRODUCT_CTR_SQL = (
    "SELECT productSKU, "
    "CAST(count(*) FILTER (WHERE eventAction = 'eec.productImpression') AS BIGINT) AS impressions, "
    "CAST(count(*) FILTER (WHERE eventAction = 'eec.productClick') AS BIGINT) AS clicks, "
    "CAST(count(DISTINCT session_id) FILTER (WHERE eventAction = 'eec.productClick') AS BIGINT) "
    f"AS sessions_clicked FROM ({SQL_ALL_PRODUCTS}) GROUP BY 1"
)

GA3_PRODUCT_FUNNEL_SQL = (
    "SELECT productSKU, "
    "CAST(count(*) FILTER (WHERE eventAction = 'eec.productImpression') AS BIGINT) AS impressions, "
    "CAST(count(*) FILTER (WHERE eventAction = 'eec.productClick') AS BIGINT) AS clicks, "
    "CAST(count(*) FILTER (WHERE eventAction = 'eec.productDetail') AS BIGINT) AS detail_views, "
    "CAST(count(*) FILTER (WHERE eventAction = 'eec.addToCart') AS BIGINT) AS add_to_carts, "
    "CAST(count(*) FILTER (WHERE transactionId IS NOT NULL) AS BIGINT) AS purchases, "
    "CASE WHEN count(*) FILTER (WHERE eventAction = 'eec.productDetail') > 0 THEN "
    "count(*) FILTER (WHERE transactionId IS NOT NULL) / "
    "count(*) FILTER (WHERE eventAction = 'eec.productDetail') END AS detail_to_purchase FROM ("
    "SELECT p.productSKU AS productSKU, h.eventInfo.eventAction AS eventAction, "
    "h.transaction.transactionId AS transactionId "
    f"FROM ga3_sessions s, unnest(s.hits) AS u(h), unnest(h.product) AS w(p) WHERE {SQL_GA3_PLAIN}"
    ") GROUP BY productSKU"
)
