"""Live daily shop figures from both exports: provisional until a day's complete shard arrives.

The stream keeps no state.  It appends the few fields that the figures need to a
table with one folder per shard, each row exactly once across restarts, and the
figures are taken from the shard that counts when they are read.  Shards can thus
arrive in any order, and no row is too late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from webtrail.functions.dates import try_parse_ymd
from webtrail.functions.names import PURCHASE
from webtrail.plans.ga4_staging import SQL_PLAIN_SHARD
from webtrail.plans.sessions import row_fingerprint
from webtrail.session import fresh_dir
from webtrail.sources.exports import GA4_DAILY, GA4_INTRADAY, table_path
from webtrail.sources.tables import stored_table
from webtrail.streaming.live import exact_glob, stream_ga4_events

INTRADAY = "intraday_"
SHOP_ROWS = "user_pseudo_id string, purchase boolean, revenue double, fingerprint long, table_suffix string"


def shop_rows(events: DataFrame) -> DataFrame:
    """What the daily figures need of each event."""
    purchase = F.coalesce(F.col("event_name") == PURCHASE, F.lit(False))
    return events.select(
        "user_pseudo_id",
        purchase.alias("purchase"),
        F.when(purchase, F.col("ecommerce.purchase_revenue")).alias("revenue"),
        row_fingerprint().alias("fingerprint"),
        "table_suffix",
    )


def start_shop_stream(events: DataFrame, log: str, checkpoint: str) -> StreamingQuery:
    """Appends all events that have arrived to the table at ``log``, then stops."""
    writer = shop_rows(events).writeStream.format("parquet").partitionBy("table_suffix")
    return writer.option("path", log).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def read_shop_days(spark: SparkSession, log: str) -> DataFrame:
    """Per day: whether its figures are complete, events, exact number of clients, purchases and revenue.

    Rows of a shard that are equal in every column count once.
    """
    rows = stored_table(spark, log, SHOP_ROWS)
    if rows is None:
        rows = spark.createDataFrame([], SHOP_ROWS)
    shards = rows.select("table_suffix").distinct()
    complete = ~F.col("table_suffix").startswith(INTRADAY)
    day = try_parse_ymd(F.regexp_replace("table_suffix", f"^{INTRADAY}", ""))
    first = F.row_number().over(Window.partitionBy("shard_date").orderBy(F.desc("complete")))
    counted = shards.select("table_suffix", day.alias("shard_date"), complete.alias("complete")).where("shard_date is not null").withColumn("place", first).where("place = 1").drop("place")
    return (
        rows.join(counted, "table_suffix")
        .distinct()
        .groupBy("shard_date", "complete")
        .agg(
            F.count("*").alias("events"),
            F.count_distinct("user_pseudo_id").alias("clients"),
            F.count_if("purchase").alias("purchases"),
            F.sum("revenue").alias("revenue"),
        )
    )


def ga4_live_shop_days_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """Streams both exports of an export folder and returns the figures of each day."""
    root = fresh_dir(spark, "shop_days")
    daily, intraday = (stream_ga4_events(spark, exact_glob(table_path(export_dir, table))) for table in (GA4_DAILY, GA4_INTRADAY))
    start_shop_stream(daily.unionByName(intraday), f"{root}/rows", f"{root}/checkpoint").awaitTermination()
    return read_shop_days(spark, f"{root}/rows")


# Reference SQL (DuckDB dialect).

GA4_LIVE_SHOP_DAYS_SQL = f"""
WITH events AS (
  SELECT DISTINCT * FROM ga4_events WHERE {SQL_PLAIN_SHARD}
  UNION ALL
  SELECT DISTINCT * FROM ga4_events_intraday WHERE table_suffix[10:] NOT IN (SELECT table_suffix FROM ga4_events)
)
SELECT CAST(strptime(table_suffix[-8:], '%Y%m%d') AS DATE) AS shard_date, length(table_suffix) = 8 AS complete, count(*) AS events,
  count(DISTINCT user_pseudo_id) AS clients, count(*) FILTER (WHERE event_name = 'purchase') AS purchases,
  sum(ecommerce.purchase_revenue) FILTER (WHERE event_name = 'purchase') AS revenue
FROM events GROUP BY ALL
"""
