"""Live reports over the intraday exports, with Structured Streaming.

Each report is a streaming DataFrame built from ``readStream`` with the
declared export schema, a sink with a checkpoint, and a reader that returns
the report's current result from the sink.  Runs use the ``availableNow``
trigger: everything that has arrived is processed in bounded micro-batches,
then the query stops; the next run resumes from the checkpoint.

By default no watermark is set, because these reports must not drop late
rows: the intraday export re-delivers whole days.  Aggregation state is
therefore kept for every group (windows x names, hours x users, distinct
list rows, distinct transactions).  A deployment that may drop rows later
than a bound passes ``late_after`` (for example ``"2 hours"``) to the
windowed streams or the transaction stream: Spark then expires state older
than the watermark and drops rows that arrive after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from webtrail.functions.dates import parse_ymd
from webtrail.functions.names import is_order_event
from webtrail.functions.values import has_params, param_max, surrogate_key
from webtrail.plans.ga3_staging import TRANSACTION_COLUMNS, ga3_transaction_rows, sql_transactions
from webtrail.plans.ga4_staging import (
    SQL_BASE,
    SQL_ECOMMERCE,
    SQL_EVENT_ID,
    SQL_IS_ORDER,
    SQL_TEXT_VALUE,
    sql_items,
)
from webtrail.plans.reports import LIST_CLICK, LIST_VIEW, RECOMMENDATION
from webtrail.session import ensure_utc, fresh_dir
from webtrail.sources.exports import GA3_INTRADAY, GA4_INTRADAY, table_path
from webtrail.sources.schemas import GA3_SESSIONS, GA4_EVENTS
from webtrail.streaming.sinks import UpsertLog, start_append_stream, start_upsert_stream


def exact_glob(path: str) -> str:
    """A glob matching exactly ``path``.

    The file stream source needs a directory or a glob; turning the last
    character into a one-character class lets it watch a single file too.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def _reader(spark: SparkSession, schema: T.StructType, path: str, max_files_per_trigger: int | None) -> DataFrame:
    """A file stream; shard folders below ``path`` give the ``table_suffix`` column."""
    reader = spark.readStream.schema(schema)
    parent = path.rstrip("/").rpartition("/")[0]
    if parent and not set("*?[{") & set(parent):
        reader = reader.option("basePath", parent)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def stream_ga4_events(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """GA4 event files arriving under ``path`` (a folder or glob) as a stream."""
    return _reader(spark, GA4_EVENTS, path, max_files_per_trigger)


def stream_ga3_sessions(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """GA3 session files arriving under ``path`` (a folder or glob) as a stream."""
    return _reader(spark, GA3_SESSIONS, path, max_files_per_trigger)


def event_time() -> F.Column:
    """Event time from epoch microseconds."""
    return F.timestamp_micros("event_timestamp")


# Event counts per five-minute window and name.

EVENT_COUNT_KEYS = ["window_start", "event_name"]
EVENT_COUNT_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("events", T.LongType()),
    ]
)


def with_event_time(events: DataFrame, late_after: str | None = None) -> DataFrame:
    """Adds ``event_time``; with ``late_after`` it also becomes the watermark column."""
    timed = events.withColumn("event_time", event_time())
    return timed.withWatermark("event_time", late_after) if late_after else timed


def event_counts_stream(events: DataFrame, minutes: int = 5, late_after: str | None = None) -> DataFrame:
    """Running event counts per tumbling window and event name."""
    w = F.window("event_time", f"{minutes} minutes")
    return with_event_time(events, late_after).groupBy(w.alias("w"), "event_name").agg(F.count(F.lit(1)).alias("events")).select(
        F.col("w.start").alias("window_start"),
        "event_name",
        F.col("w.end").alias("window_end"),
        "events",
    )


def read_event_counts(spark: SparkSession, log: UpsertLog) -> DataFrame:
    """Current event counts: window start and end, name, events."""
    current = log.read_current(spark, EVENT_COUNT_KEYS, EVENT_COUNT_SCHEMA)
    return current.select("window_start", "window_end", "event_name", "events")


# Events and distinct users per hour.

HOUR_USER_KEYS = ["window_start", "user_pseudo_id"]
HOUR_USER_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("user_pseudo_id", T.StringType()),
        T.StructField("events", T.LongType()),
    ]
)


def hourly_user_stream(events: DataFrame, late_after: str | None = None) -> DataFrame:
    """Running events per hour and user; the distinct users are the keys themselves."""
    w = F.window("event_time", "1 hour")
    return with_event_time(events, late_after).groupBy(w.alias("w"), "user_pseudo_id").agg(F.count(F.lit(1)).alias("events")).select(
        F.col("w.start").alias("window_start"), "user_pseudo_id", "events"
    )


def read_active_users(spark: SparkSession, log: UpsertLog) -> DataFrame:
    """Current events and exact distinct users per hour."""
    current = log.read_current(spark, HOUR_USER_KEYS, HOUR_USER_SCHEMA)
    return current.groupBy("window_start").agg(
        F.sum("events").cast("long").alias("events"),
        F.count("user_pseudo_id").alias("users"),
    )


# Recommendation-list engagement per day.

RECO_KEYS = [
    "date",
    "item_id",
    "item_name",
    "item_brand",
    "item_category",
    "item_list_name",
    "item_price",
    "event_name",
    "event_timestamp",
    "user_pseudo_id",
    "page_device",
    "page_hostname",
]
RECO_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("item_id", T.StringType()),
        T.StructField("item_name", T.StringType()),
        T.StructField("item_brand", T.StringType()),
        T.StructField("item_category", T.StringType()),
        T.StructField("item_list_name", T.StringType()),
        T.StructField("item_price", T.DoubleType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("event_timestamp", T.LongType()),
        T.StructField("user_pseudo_id", T.StringType()),
        T.StructField("page_device", T.StringType()),
        T.StructField("page_hostname", T.StringType()),
        T.StructField("param_ga_session_id", T.StringType()),
    ]
)


def reco_items_stream(events: DataFrame, list_name: str = RECOMMENDATION) -> DataFrame:
    """Item rows of list views and clicks on one list, merged as the items model merges them.

    Only rows that can count are kept before the stateful grouping: the
    list name and event name are grouping keys, so filtering them first
    gives the same merged rows with far less state.
    """
    rows = events.where(
        has_params() & (F.size("items") > 0) & F.col("event_name").isin(LIST_VIEW, LIST_CLICK)
    ).select(
        parse_ymd("event_date").alias("date"),
        "event_name",
        "event_timestamp",
        "user_pseudo_id",
        F.col("device.category").alias("page_device"),
        F.col("device.web_info.hostname").alias("page_hostname"),
        param_max("event_params", "ga_session_id").alias("param_ga_session_id"),
        F.explode("items").alias("item"),
    )
    items = rows.select(
        "date",
        F.col("item.item_id").alias("item_id"),
        F.col("item.item_name").alias("item_name"),
        F.col("item.item_brand").alias("item_brand"),
        F.col("item.item_category").alias("item_category"),
        F.col("item.item_list_name").alias("item_list_name"),
        F.col("item.price").alias("item_price"),
        "event_name",
        "event_timestamp",
        "user_pseudo_id",
        "page_device",
        "page_hostname",
        "param_ga_session_id",
    ).where(F.col("item_list_name") == list_name)
    return items.groupBy(*RECO_KEYS).agg(F.max("param_ga_session_id").alias("param_ga_session_id"))


def read_reco_clicks(spark: SparkSession, log: UpsertLog) -> DataFrame:
    """Current views, clicks and clicking sessions per day."""
    current = log.read_current(spark, RECO_KEYS, RECO_SCHEMA)
    click = F.col("event_name") == LIST_CLICK
    return current.groupBy("date").agg(
        F.count_if(F.col("event_name") == LIST_VIEW).alias("list_views"),
        F.count_if(click).alias("list_clicks"),
        F.count_distinct(F.when(click, F.col("param_ga_session_id"))).alias("sessions_with_reco_click"),
    )


# Order-funnel events into an append-only table.


def order_events_stream(events: DataFrame) -> DataFrame:
    """Order-funnel event rows, one per source row, with session id and event id."""
    rows = events.where(is_order_event("event_name")).select(
        "table_suffix",
        parse_ymd("event_date").alias("date"),
        "event_timestamp",
        "user_pseudo_id",
        "event_name",
        F.col("device.category").alias("page_device"),
        F.col("device.web_info.hostname").alias("page_hostname"),
        F.col("ecommerce.total_item_quantity").alias("total_item_quantity"),
        F.col("ecommerce.purchase_revenue").alias("purchase_revenue"),
        param_max("event_params", "page_location").alias("param_page_location"),
        param_max("event_params", "ga_session_id").alias("param_ga_session_id"),
    )
    return rows.withColumn(
        "event_id", surrogate_key("event_timestamp", "param_ga_session_id", "event_name")
    )


def transactions_stream(sessions: DataFrame, late_after: str | None = None) -> DataFrame:
    """Distinct transactions of arriving sessions, amounts in currency units.

    Without a bound every transaction ever seen stays in the de-duplication
    state.  With ``late_after`` the session start (``visitId``, epoch
    seconds) is the event time: repeats are removed while their first copy
    is within the bound, and sessions older than the watermark are dropped.
    """
    if late_after is None:
        return ga3_transaction_rows(sessions)
    timed = sessions.withColumn("session_start", F.timestamp_seconds("visitId")).withWatermark(
        "session_start", late_after
    )
    rows = ga3_transaction_rows(timed, distinct=False, carry=["session_start"])
    return rows.dropDuplicatesWithinWatermark(TRANSACTION_COLUMNS).drop("session_start")


# Jobs: each runs its stream over the export's intraday table, then reads the sink.


def _run(query) -> None:
    query.awaitTermination()


def ga4_stream_event_counts_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """Live event counts per five-minute window and event name."""
    ensure_utc(spark)
    root = fresh_dir(spark, "ga4_stream_event_counts")
    log = UpsertLog(f"{root}/counts")
    source = stream_ga4_events(spark, exact_glob(table_path(export_dir, GA4_INTRADAY)))
    _run(start_upsert_stream(event_counts_stream(source), log, f"{root}/checkpoint"))
    return read_event_counts(spark, log)


def ga4_stream_active_users_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """Live events and distinct users per hour."""
    ensure_utc(spark)
    root = fresh_dir(spark, "ga4_stream_active_users")
    log = UpsertLog(f"{root}/hour_users")
    source = stream_ga4_events(spark, exact_glob(table_path(export_dir, GA4_INTRADAY)))
    _run(start_upsert_stream(hourly_user_stream(source), log, f"{root}/checkpoint"))
    return read_active_users(spark, log)


def ga4_stream_reco_clicks_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """Live recommendation-list views, clicks and clicking sessions per day."""
    root = fresh_dir(spark, "ga4_stream_reco_clicks")
    log = UpsertLog(f"{root}/reco_items")
    source = stream_ga4_events(spark, exact_glob(table_path(export_dir, GA4_INTRADAY)))
    _run(start_upsert_stream(reco_items_stream(source), log, f"{root}/checkpoint"))
    return read_reco_clicks(spark, log)


def ga4_stream_order_events_sink_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """Streams intraday order-funnel events into an append-only table and returns it."""
    root = fresh_dir(spark, "ga4_stream_order_events")
    source = stream_ga4_events(spark, exact_glob(table_path(export_dir, GA4_INTRADAY)))
    rows = order_events_stream(source)
    _run(start_append_stream(rows, f"{root}/sink", f"{root}/checkpoint"))
    return spark.read.schema(rows.schema).parquet(f"{root}/sink")


def ga3_stream_transactions_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """Streams distinct intraday transactions into a table and returns it."""
    root = fresh_dir(spark, "ga3_stream_transactions")
    source = stream_ga3_sessions(spark, exact_glob(table_path(export_dir, GA3_INTRADAY)))
    rows = transactions_stream(source)
    _run(start_append_stream(rows, f"{root}/sink", f"{root}/checkpoint"))
    return spark.read.schema(rows.schema).parquet(f"{root}/sink")


# Reference SQL (DuckDB dialect) for the final results after all rows arrived.

GA4_STREAM_EVENT_COUNTS_SQL = (
    "SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, event_name, events FROM ("
    "SELECT time_bucket(INTERVAL 5 MINUTE, make_timestamp(event_timestamp)) AS window_start, event_name, "
    "CAST(count(*) AS BIGINT) AS events FROM ga4_events_intraday GROUP BY 1, 2)"
)

GA4_STREAM_ACTIVE_USERS_SQL = (
    "SELECT time_bucket(INTERVAL 1 HOUR, make_timestamp(event_timestamp)) AS window_start, "
    "CAST(count(*) AS BIGINT) AS events, CAST(count(DISTINCT user_pseudo_id) AS BIGINT) AS users "
    "FROM ga4_events_intraday GROUP BY 1"
)

GA4_STREAM_RECO_CLICKS_SQL = (
    "SELECT date, CAST(count(*) FILTER (WHERE event_name = 'view_item_list') AS BIGINT) AS list_views, "
    "CAST(count(*) FILTER (WHERE event_name = 'select_item') AS BIGINT) AS list_clicks, "
    "CAST(count(DISTINCT param_ga_session_id) FILTER (WHERE event_name = 'select_item') AS BIGINT) "
    "AS sessions_with_reco_click FROM ("
    + sql_items("true").replace("FROM ga4_events e", "FROM ga4_events_intraday e")
    + ") WHERE item_list_name = 'recommendation' GROUP BY date "
    "HAVING count(*) FILTER (WHERE event_name IN ('view_item_list', 'select_item')) > 0"
)

GA4_STREAM_ORDER_EVENTS_SINK_SQL = (
    "SELECT table_suffix, date, event_timestamp, user_pseudo_id, event_name, page_device, page_hostname, "
    f"total_item_quantity, purchase_revenue, param_page_location, param_ga_session_id, {SQL_EVENT_ID} AS event_id "
    f"FROM (SELECT table_suffix, {SQL_BASE}, {SQL_ECOMMERCE}, "
    "list_max(list_transform(list_filter(event_params, lambda p: p.key = 'page_location'), "
    f"lambda p: {SQL_TEXT_VALUE})) AS param_page_location, "
    "list_max(list_transform(list_filter(event_params, lambda p: p.key = 'ga_session_id'), "
    f"lambda p: {SQL_TEXT_VALUE})) AS param_ga_session_id "
    f"FROM ga4_events_intraday WHERE {SQL_IS_ORDER})"
)

GA3_STREAM_TRANSACTIONS_SQL = sql_transactions("true").replace(
    "FROM ga3_sessions s", "FROM ga3_sessions_intraday s"
)
