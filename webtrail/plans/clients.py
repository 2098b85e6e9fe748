"""Where clients come from, whether they return, and what recommendations add to their purchases.

Each analysis covers every daily shard and first reduces the events to one small
row per client, session or click, so that a client with an outsized share of the
events reaches the shuffle as partial rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from webtrail.functions.dates import parse_ymd
from webtrail.functions.names import PURCHASE
from webtrail.functions.values import param_max
from webtrail.plans.ga4_staging import all_daily_shards, ga4_items, ga4_order_events
from webtrail.plans.reports import LIST_CLICK
from webtrail.sources.exports import ga4_daily, ga4_traffic

#: The item list that holds recommendations.
RECOMMENDATIONS = "recommendation"

#: Parameters that tell where a session came from.
CHANNEL_KEYS = ("source", "medium", "campaign")


def ga4_channel_attribution(traffic: DataFrame) -> DataFrame:
    """Per session, the source, medium and campaign of its first event (NULL for direct traffic).

    If several events share the first time, each column takes its greatest value among them.
    """
    events = traffic.where(all_daily_shards()).select(
        "user_pseudo_id",
        param_max("event_params", "ga_session_id").alias("param_ga_session_id"),
        "event_timestamp",
        *[param_max("event_params", key).alias(key) for key in CHANNEL_KEYS],
    )
    session = ["user_pseudo_id", "param_ga_session_id"]
    moments = (
        events.where("user_pseudo_id is not null and param_ga_session_id is not null")
        .groupBy(*session, "event_timestamp")
        .agg(*[F.max(key).alias(key) for key in CHANNEL_KEYS])
    )
    return moments.groupBy(*session).agg(
        F.min("event_timestamp").alias("first_timestamp"),
        *[F.min_by(key, "event_timestamp").alias(key) for key in CHANNEL_KEYS],
    )


def ga4_weekly_retention(events: DataFrame) -> DataFrame:
    """Clients by the week of their first event, and how many of them are active in each later week.

    Weeks run from Monday to Sunday.  A client's weeks are gathered as a set,
    which the time span of the export bounds.
    """
    week = F.date_trunc("week", parse_ymd("event_date")).cast("date")
    weeks = events.where(all_daily_shards() & F.col("user_pseudo_id").isNotNull()).groupBy("user_pseudo_id").agg(F.collect_set(week).alias("weeks"))
    active = (
        weeks.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
        .groupBy("cohort_week", F.floor(F.datediff("week", "cohort_week") / 7).cast("int").alias("week_number"))
        .agg(F.count(F.lit(1)).alias("active_clients"))
    )
    # Everybody is active in the first week of the own cohort.
    clients = F.max("active_clients").over(Window.partitionBy("cohort_week"))
    return active.select("cohort_week", "week_number", clients.alias("clients"), "active_clients", (F.col("active_clients") / clients).alias("retention"))


def reco_assisted_revenue(events: DataFrame) -> DataFrame:
    """Daily purchases and revenue, and the part that follows a recommendation click in the same session."""
    session = ["user_pseudo_id", "param_ga_session_id"]
    clicks = (
        ga4_items(events.where(F.col("event_name") == LIST_CLICK), shards=all_daily_shards())
        .where(F.col("item_list_name") == RECOMMENDATIONS)
        .groupBy(*session)
        .agg(F.min("event_timestamp").alias("first_click"))
    )
    purchases = ga4_order_events(events, shards=all_daily_shards(), strict_window=True).where(F.col("event_name") == PURCHASE)
    assisted = F.col("first_click") <= F.col("event_timestamp")
    return (
        purchases.join(clicks, session, "left")
        .groupBy("date")
        .agg(
            F.count(F.lit(1)).alias("purchases"),
            F.sum("purchase_revenue").alias("revenue"),
            F.count_if(assisted).alias("assisted_purchases"),
            F.sum(F.when(assisted, F.col("purchase_revenue"))).alias("assisted_revenue"),
        )
    )


def ga4_channel_attribution_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """The channel of every session."""
    return ga4_channel_attribution(ga4_traffic(spark, export_dir))


def ga4_weekly_retention_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """Weekly cohorts of the daily export."""
    return ga4_weekly_retention(ga4_daily(spark, export_dir))


def reco_assisted_revenue_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """Purchases after recommendation clicks, over the whole history."""
    return reco_assisted_revenue(ga4_daily(spark, export_dir))
