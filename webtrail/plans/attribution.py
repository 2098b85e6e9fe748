"""Which traffic sources bring purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from webtrail.functions.names import PURCHASE
from webtrail.plans.clients import CHANNEL_KEYS, ga4_channel_attribution
from webtrail.plans.ga4_staging import ORDER_KEYS, SQL_ECOMMERCE, SQL_IS_ORDER, SQL_PLAIN_SHARD, all_daily_shards, ga4_order_events, sql_param_pivot
from webtrail.plans.sessions import sql_param_max
from webtrail.sources.exports import ga4_daily, ga4_traffic

_DAY = 86_400_000_000


def all_purchases(events: DataFrame) -> DataFrame:
    """Purchases of every daily shard, repeats merged."""
    return ga4_order_events(events, shards=all_daily_shards(), strict_window=True).where(F.col("event_name") == PURCHASE)


def last_sessions(purchases: DataFrame, sessions: DataFrame, days: int = 30) -> DataFrame:
    """The purchases with the client's latest session of the ``days`` before, as ``touch`` (NULL if there is none).

    Sessions and purchases of a client are put in one order and passed once, so no
    purchase meets all of its client's sessions.  The order is kept by day: what
    earlier days end with is carried over, which keeps very active clients in small parts.
    """
    touch = F.struct("first_timestamp", "param_ga_session_id", *CHANNEL_KEYS)
    touches = sessions.select("user_pseudo_id", F.col("first_timestamp").alias("at"), touch.alias("touch"), F.lit(None).cast("double").alias("revenue"), F.lit(False).alias("bought"))
    bought = purchases.select("user_pseudo_id", F.col("event_timestamp").alias("at"), F.lit(None).cast(touches.schema["touch"].dataType).alias("touch"), F.col("purchase_revenue").alias("revenue"), F.lit(True).alias("bought"))
    known = touches.union(bought.where("user_pseudo_id is not null")).withColumn("day", F.floor(F.col("at") / _DAY))
    # The greatest touch so far is the latest one, and the greatest id among equally late ones.
    so_far = Window.partitionBy("user_pseudo_id", "day").orderBy("at", "bought").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("user_pseudo_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = known.groupBy("user_pseudo_id", "day").agg(F.max("touch").alias("last")).select("user_pseudo_id", "day", F.max("last").over(earlier).alias("carried"))
    latest = known.withColumn("own", F.max("touch").over(so_far)).where("bought").join(carried, ["user_pseudo_id", "day"]).withColumn("latest", F.coalesce("own", "carried"))
    recent = F.when(F.col("at") - F.col("latest.first_timestamp") <= days * _DAY, F.col("latest"))
    columns = ["user_pseudo_id", "at", "revenue"]
    return latest.select(*columns, recent.alias("touch")).union(bought.where("user_pseudo_id is null").select(*columns, "touch"))


def ga4_last_click_revenue(events: DataFrame, traffic: DataFrame, days: int = 30) -> DataFrame:
    """Purchases and revenue per source, medium and campaign of the client's last session that didn't come directly.

    Purchases without such a session in the ``days`` before, or without a client, have no source.
    """
    sessions = ga4_channel_attribution(traffic).where("source is not null")
    credited = last_sessions(all_purchases(events), sessions, days)
    return credited.groupBy(*(F.col(f"touch.{key}").alias(key) for key in CHANNEL_KEYS)).agg(
        F.count("*").alias("purchases"), F.count_distinct("user_pseudo_id").alias("clients"), F.sum("revenue").alias("revenue")
    )


def ga4_last_click_revenue_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """Last-click revenue over the whole history."""
    return ga4_last_click_revenue(ga4_daily(spark, export_dir), ga4_traffic(spark, export_dir))


# Reference SQL (DuckDB dialect).

GA4_CHANNEL_ATTRIBUTION_SQL = f"""
SELECT user_pseudo_id, param_ga_session_id, first_timestamp, max(source) AS source, max(medium) AS medium, max(campaign) AS campaign
FROM (
  SELECT *, min(event_timestamp) OVER (PARTITION BY user_pseudo_id, param_ga_session_id) AS first_timestamp
  FROM (
    SELECT user_pseudo_id, event_timestamp, {sql_param_max('ga_session_id')} AS param_ga_session_id, {sql_param_max('source')} AS source,
      {sql_param_max('medium')} AS medium, {sql_param_max('campaign')} AS campaign
    FROM ga4_events_traffic WHERE {SQL_PLAIN_SHARD}
  ) WHERE user_pseudo_id IS NOT NULL AND param_ga_session_id IS NOT NULL
) WHERE event_timestamp = first_timestamp GROUP BY ALL
"""

GA4_LAST_CLICK_REVENUE_SQL = f"""
WITH sessions AS ({GA4_CHANNEL_ATTRIBUTION_SQL}),
purchases AS (
  SELECT row_number() OVER () AS number, * FROM ({sql_param_pivot('ga4_events', f'{SQL_PLAIN_SHARD} AND {SQL_IS_ORDER}', ORDER_KEYS, SQL_ECOMMERCE)})
  WHERE event_name = 'purchase'
), credited AS (
  SELECT p.*, s.source, s.medium, s.campaign,
    row_number() OVER (PARTITION BY number ORDER BY first_timestamp DESC NULLS LAST, s.param_ga_session_id DESC) AS place
  FROM purchases p LEFT JOIN sessions s ON p.user_pseudo_id = s.user_pseudo_id AND s.source IS NOT NULL
    AND first_timestamp BETWEEN event_timestamp - {30 * _DAY} AND event_timestamp
)
SELECT source, medium, campaign, count(*) AS purchases, count(DISTINCT user_pseudo_id) AS clients, sum(purchase_revenue) AS revenue
FROM credited WHERE place = 1 GROUP BY ALL
"""
