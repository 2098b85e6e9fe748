"""One row per session: a stored table kept current by daily loads, and sessions cut at pauses.

Stored sessions
    An event can arrive days after its session was stored.  Each load therefore
    first stores what its new shards say about each session, and then rebuilds the
    sessions of the days that these shards touch from everything stored about
    them.  The day of a session comes from its id, which is its start time, so a
    late event never moves a session to another partition.

    Both steps replace whole partitions with rows that don't depend on what was
    there before, and a shard counts as loaded only after both.  A load that was
    stopped can thus be started again, on the same day or later.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from webtrail.functions.dates import is_plain_shard, ymd
from webtrail.functions.names import PURCHASE
from webtrail.functions.values import param_max
from webtrail.plans.ga4_staging import SQL_PLAIN_SHARD, SQL_TEXT_VALUE, all_daily_shards
from webtrail.plans.loads import ingest_shards, read_shards
from webtrail.session import DEFAULT_AS_OF, fresh_dir
from webtrail.sources.exports import ga4_daily
from webtrail.sources.tables import overwrite_partitions, read_table, stored_table

SESSION = ["user_pseudo_id", "param_ga_session_id"]
SESSION_COLUMNS = [*SESSION, "session_start", "session_end", "landing_page", "events", "page_views", "purchases", "revenue"]

#: What is stored about a session, in total or from one shard.
STATE_SCHEMA = (
    "user_pseudo_id string, param_ga_session_id string, session_start long, session_end long, "
    "landing struct<before: long, page: string>, events long, page_views long, purchases long, revenue double"
)

#: Longest pause within a session, in microseconds.
PAUSE = 30 * 60 * 1_000_000


def row_fingerprint() -> Column:
    """64-bit hash of a whole row; unlike a hash of its columns it tells NULL from other empty values."""
    return F.xxhash64(F.to_json(F.struct("*")))


def session_day(session_id: Column) -> Column:
    """Day on which a session started by its id (epoch seconds), or ``other`` for ids of another form."""
    return F.when(session_id.rlike("^[0-9]{10}$"), F.date_format(F.timestamp_seconds(session_id.try_cast("long")), "yyyy-MM-dd")).otherwise("other")


def session_states(events: DataFrame) -> DataFrame:
    """What each shard's events say about each session; rows equal in every column count once.

    The events of a session are brought together first.  Both steps that follow need
    no further shuffle then, and no task looks for equal rows in all that it reads.
    """
    rows = events.select(
        "table_suffix",
        "user_pseudo_id",
        param_max("event_params", "ga_session_id").alias("param_ga_session_id"),
        "event_timestamp",
        "event_name",
        F.when(F.col("event_name") == "page_view", param_max("event_params", "page_location")).alias("page"),
        F.when(F.col("event_name") == PURCHASE, F.col("ecommerce.purchase_revenue")).alias("revenue"),
        row_fingerprint().alias("fingerprint"),
    )
    # The greatest pair is the earliest view and, among equally early ones, the greatest page.
    landing = F.struct((-F.col("event_timestamp")).alias("before"), "page")
    return (
        rows.where("user_pseudo_id is not null and param_ga_session_id is not null")
        .repartition("table_suffix", *SESSION)
        .distinct()
        .groupBy("table_suffix", *SESSION)
        .agg(
            F.min("event_timestamp").alias("session_start"),
            F.max("event_timestamp").alias("session_end"),
            F.max(F.when(F.col("page").isNotNull(), landing)).alias("landing"),
            F.count("*").alias("events"),
            F.count_if(F.col("event_name") == "page_view").alias("page_views"),
            F.count_if(F.col("event_name") == PURCHASE).alias("purchases"),
            F.sum("revenue").alias("revenue"),
        )
        .withColumn("session_day", session_day(F.col("param_ga_session_id")))
    )


def merged_states(states: DataFrame) -> DataFrame:
    """One state per session from those of several shards."""
    totals = [F.sum(name).alias(name) for name in ("events", "page_views", "purchases", "revenue")]
    return states.groupBy("session_day", *SESSION).agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), F.max("landing").alias("landing"), *totals)


def load_sessions(spark: SparkSession, events: DataFrame, target: str, as_of: date) -> list[str]:
    """Adds all shards before ``as_of`` that aren't loaded yet; returns their names.

    The shards' states lie in ``<target>_states`` and the days they touch in
    ``<target>_loaded``, so a load reads only the shards that share a day with it.
    """
    states, marks = f"{target}_states", f"{target}_loaded"
    loaded = stored_table(spark, marks, "table_suffix string, session_day string")
    arrived = events.where(is_plain_shard() & (F.col("table_suffix") < ymd(as_of))).select("table_suffix").distinct()
    if loaded is not None:
        arrived = arrived.join(loaded, "table_suffix", "left_anti")
    names = sorted(row["table_suffix"] for row in arrived.collect())
    if not names:
        return []
    found = session_states(events.where(F.col("table_suffix").isin(names)))
    overwrite_partitions(found.hint("rebalance", "table_suffix"), states, "table_suffix")
    stored = read_table(spark, states, f"{STATE_SCHEMA}, session_day string, table_suffix string")
    touched = stored.where(F.col("table_suffix").isin(names)).select("table_suffix", "session_day").distinct().collect()
    days = {row["session_day"] for row in touched}
    sources = set(names)
    if loaded is not None:
        sources |= {row["table_suffix"] for row in loaded.where(F.col("session_day").isin(*days)).select("table_suffix").distinct().collect()}
    concerned = stored.where(F.col("table_suffix").isin(*sources) & F.col("session_day").isin(*days))
    overwrite_partitions(merged_states(concerned).hint("rebalance", "session_day"), target, "session_day")
    # A shard without any session is loaded too.
    done = [tuple(row) for row in touched] + [(name, None) for name in names]
    spark.createDataFrame(done, "table_suffix string, session_day string").coalesce(1).write.mode("append").parquet(marks)
    return names


def read_sessions(spark: SparkSession, target: str) -> DataFrame:
    """The stored session table."""
    stored = read_table(spark, target, f"{STATE_SCHEMA}, session_day string")
    return stored.withColumn("landing_page", F.col("landing.page")).select(*SESSION_COLUMNS)


def ga4_gap_sessions(events: DataFrame, pause: int = PAUSE) -> DataFrame:
    """Sessions of each client, cut where the client pauses for longer than ``pause``, against the exported ids.

    Events are first joined to runs within a day, then the few runs of a client to
    sessions, so a client with an outsized share of the events isn't sorted in one go.
    """
    day = F.floor(F.col("event_timestamp") / 86_400_000_000)
    rows = (
        events.where(all_daily_shards() & F.col("user_pseudo_id").isNotNull())
        .select("user_pseudo_id", "event_timestamp", param_max("event_params", "ga_session_id").alias("session_id"), row_fingerprint().alias("fingerprint"))
        .distinct()
        .withColumn("day", day)
    )
    in_day = Window.partitionBy("user_pseudo_id", "day").orderBy("event_timestamp")
    since = F.col("event_timestamp") - F.lag("event_timestamp").over(in_day)
    runs = (
        rows.withColumn("starts", F.coalesce(since > pause, F.lit(True)).cast("int"))
        .withColumn("run", F.sum("starts").over(in_day))
        .groupBy("user_pseudo_id", "day", "run", "session_id")
        .agg(F.min("event_timestamp").alias("first"), F.max("event_timestamp").alias("last"), F.count("*").alias("events"))
    )
    whole = runs.groupBy("user_pseudo_id", "day", "run").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    in_order = Window.partitionBy("user_pseudo_id").orderBy("first")
    starts = F.coalesce(F.col("first") - F.lag("last").over(in_order) > pause, F.lit(True))
    whole = whole.withColumn("start", F.when(starts, F.col("first"))).withColumn("session_start", F.max("start").over(in_order))
    by_id = (
        runs.join(whole.select("user_pseudo_id", "day", "run", "session_start"), ["user_pseudo_id", "day", "run"])
        .groupBy("user_pseudo_id", "session_start", "session_id")
        .agg(F.max("last").alias("last"), F.sum("events").alias("events"))
        .withColumn("carriers", F.count("*").over(Window.partitionBy("user_pseudo_id", "session_id")))
    )
    return by_id.groupBy("user_pseudo_id", "session_start").agg(
        F.max("last").alias("session_end"),
        F.sum("events").alias("events"),
        F.sum(F.when(F.col("session_id").isNull(), F.col("events")).otherwise(0)).alias("events_without_id"),
        ((F.count("session_id") == 1) & (F.max(F.when(F.col("session_id").isNotNull(), F.col("carriers"))) == 1)).alias("matches_export"),
    )


# Jobs


def ga4_sessions_job(spark: SparkSession, export_dir: str, first_as_of: date = date(2024, 3, 25), as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """The session table after a first load as of ``first_as_of`` and one load per day up to ``as_of``."""
    root = fresh_dir(spark, "ga4_sessions")
    ingest_shards(ga4_daily(spark, export_dir), f"{root}/ga4_events")
    events, target = read_shards(spark, f"{root}/ga4_events"), f"{root}/ga4_sessions"
    for days in range((as_of - first_as_of).days + 1):
        load_sessions(spark, events, target, first_as_of + timedelta(days=days))
    return read_sessions(spark, target)


def ga4_gap_sessions_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """Sessions of the daily export, cut at pauses of more than 30 minutes."""
    return ga4_gap_sessions(ga4_daily(spark, export_dir))


# Reference SQL (DuckDB dialect).


def sql_param_max(key: str) -> str:
    """Greatest text value of a parameter within a row."""
    return f"(SELECT max({SQL_TEXT_VALUE}) FROM unnest(event_params) AS u(p) WHERE p.key = '{key}')"


GA4_SESSIONS_SQL = f"""
SELECT user_pseudo_id, param_ga_session_id, min(event_timestamp) AS session_start, max(event_timestamp) AS session_end,
  max({{'t': -event_timestamp, 'p': page}}) FILTER (WHERE event_name = 'page_view' AND page IS NOT NULL).p AS landing_page,
  count(*) AS events, count(*) FILTER (WHERE event_name = 'page_view') AS page_views,
  count(*) FILTER (WHERE event_name = 'purchase') AS purchases,
  sum(ecommerce.purchase_revenue) FILTER (WHERE event_name = 'purchase') AS revenue
FROM (
  SELECT *, {sql_param_max('ga_session_id')} AS param_ga_session_id, {sql_param_max('page_location')} AS page
  FROM (SELECT DISTINCT * FROM ga4_events WHERE {SQL_PLAIN_SHARD} AND table_suffix < '20240401')
) WHERE user_pseudo_id IS NOT NULL AND param_ga_session_id IS NOT NULL GROUP BY ALL
"""

GA4_GAP_SESSIONS_SQL = f"""
WITH events AS (
  SELECT user_pseudo_id, event_timestamp, {sql_param_max('ga_session_id')} AS id
  FROM (SELECT DISTINCT * FROM ga4_events WHERE {SQL_PLAIN_SHARD} AND user_pseudo_id IS NOT NULL)
), cut AS (
  SELECT *, coalesce(event_timestamp - lag(event_timestamp) OVER w > {PAUSE}, true) AS starts FROM events
  WINDOW w AS (PARTITION BY user_pseudo_id ORDER BY event_timestamp)
), numbered AS (
  SELECT *, sum(starts::INT) OVER (PARTITION BY user_pseudo_id ORDER BY event_timestamp) AS number FROM cut
), carriers AS (SELECT user_pseudo_id, id, count(DISTINCT number) AS sessions FROM numbered WHERE id IS NOT NULL GROUP BY ALL)
SELECT n.user_pseudo_id, min(event_timestamp) AS session_start, max(event_timestamp) AS session_end, count(*) AS events,
  count(*) FILTER (WHERE n.id IS NULL) AS events_without_id,
  count(DISTINCT n.id) = 1 AND max(sessions) = 1 AS matches_export
FROM numbered n LEFT JOIN carriers c ON n.user_pseudo_id = c.user_pseudo_id AND n.id = c.id
GROUP BY n.user_pseudo_id, number
"""
