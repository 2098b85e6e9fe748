"""Approximate distinct counts, quantiles and frequent pages over the whole history.

Distinct counts use HyperLogLog++ sketches (``approx_count_distinct`` with a
1% relative standard deviation): each map task builds a fixed-size sketch
per group and only sketches are shuffled, so memory does not grow with the
number of distinct values.  Quantiles use Spark's mergeable percentile
sketch with a rank error of at most 1/10,000 of the group size.
Frequent pages are counted exactly with map-side partial aggregation and
then cut at the support threshold, which satisfies any looser error bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webtrail.functions.dates import is_plain_shard, parse_ymd
from webtrail.functions.values import param_max, strip_query
from webtrail.plans.ga4_analysis import session_id_of_row
from webtrail.sources.exports import ga3_daily, ga4_daily

#: Relative standard deviation of the HyperLogLog++ sketches.
DISTINCT_RSD = 0.01
#: Accuracy of the percentile sketch: rank error at most 1 / accuracy.
PERCENTILE_ACCURACY = 10000
#: Quantiles reported per category.
PRICE_QUANTILES = (0.5, 0.9, 0.99)


def ga4_daily_users_approx(events: DataFrame) -> DataFrame:
    """Approximate distinct users per day."""
    return (
        events.where(is_plain_shard())
        .groupBy(parse_ymd("event_date").alias("date"))
        .agg(F.approx_count_distinct("user_pseudo_id", DISTINCT_RSD).cast("double").alias("users_approx"))
    )


def ga4_daily_sessions_approx(events: DataFrame) -> DataFrame:
    """Approximate distinct (user, session id) pairs per day, both parts non-NULL."""
    rows = events.where(is_plain_shard()).select(
        parse_ymd("event_date").alias("date"),
        F.col("user_pseudo_id").alias("user"),
        session_id_of_row().alias("sid"),
    )
    pair = F.when(F.col("user").isNotNull() & F.col("sid").isNotNull(), F.struct("user", "sid"))
    return rows.groupBy("date").agg(
        F.approx_count_distinct(pair, DISTINCT_RSD).cast("double").alias("sessions_approx")
    )


def ga4_item_price_quantiles(events: DataFrame) -> DataFrame:
    """Exact price count and approximate median, 90th and 99th percentile per category."""
    items = events.where(is_plain_shard() & (F.size("items") > 0)).select(
        F.explode("items").alias("item")
    )
    priced = items.select(F.col("item.item_category").alias("item_category"), F.col("item.price").alias("price"))
    priced = priced.where(F.col("price").isNotNull())
    q = F.percentile_approx("price", list(PRICE_QUANTILES), PERCENTILE_ACCURACY)
    agg = priced.groupBy("item_category").agg(F.count(F.lit(1)).alias("prices"), q.alias("q"))
    return agg.select(
        "item_category",
        "prices",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def ga4_frequent_pages_approx(events: DataFrame, support: float = 0.01) -> DataFrame:
    """Pages viewed in at least ``support`` of all page views, with their view counts."""
    views = events.where(is_plain_shard() & (F.col("event_name") == "page_view")).select(
        strip_query(param_max("event_params", "page_location")).alias("page")
    ).where(F.col("page").isNotNull())
    total = views.select(F.count(F.lit(1))).scalar()
    counts = views.groupBy("page").agg(F.count(F.lit(1)).alias("views_approx"))
    return counts.where(F.col("views_approx") >= F.lit(support) * total)


def ga3_visitors_approx(sessions: DataFrame) -> DataFrame:
    """Approximate distinct visitors per acquisition channel."""
    return (
        sessions.where(is_plain_shard())
        .groupBy("channelGrouping")
        .agg(F.approx_count_distinct("fullVisitorId", DISTINCT_RSD).cast("double").alias("visitors_approx"))
    )


# Jobs


def ga4_daily_users_approx_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """Approximate daily users."""
    return ga4_daily_users_approx(ga4_daily(spark, export_dir))


def ga4_daily_sessions_approx_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """Approximate daily user sessions."""
    return ga4_daily_sessions_approx(ga4_daily(spark, export_dir))


def ga4_item_price_quantiles_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """Approximate item price quantiles per category."""
    return ga4_item_price_quantiles(ga4_daily(spark, export_dir))


def ga4_frequent_pages_approx_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """Most viewed pages."""
    return ga4_frequent_pages_approx(ga4_daily(spark, export_dir))


def ga3_visitors_approx_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """Approximate distinct visitors per channel."""
    return ga3_visitors_approx(ga3_daily(spark, export_dir))
