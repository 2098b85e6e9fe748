"""GA4 staging models: the event load, parameter reshapes, event families and items.

Every model selects the shards it needs first (a literal text range on the
suffix, pruned in the scan), keeps only the columns it outputs, and computes
the pivoted parameters inside each row before any shuffle.  The single
shuffle per model is the grouping that merges equal events (or equal items
of an event), hashed on all output keys, so no single user or day becomes a
hot partition.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from webtrail.functions.dates import is_plain_shard, last_n_days, parse_ymd
from webtrail.functions.names import (
    event_name_in,
    is_custom_event,
    is_order_event,
    is_standard_event,
)
from webtrail.functions.values import has_params, param_max, param_value_string, surrogate_key
from webtrail.operators.aggregate import param_column, pivot_params_inline
from webtrail.operators.unnest import unnest_params
from webtrail.session import DEFAULT_AS_OF, fresh_dir
from webtrail.sources.exports import ga4_all, ga4_daily
from webtrail.sources.tables import replace_table

#: Columns every event model starts with.
BASE = ["date", "event_timestamp", "user_pseudo_id", "event_name", "page_device", "page_hostname"]

#: Parameters pivoted by the event models and the ad-hoc analysis.
EVENT_KEYS = ("page_location", "ga_session_id", "page_referrer")
#: Parameters pivoted by the order-event and item models.
ORDER_KEYS = ("page_location", "ga_session_id")
ITEM_KEYS = ("page_location", "ga_session_id")

ITEM_FIELDS = ["item_id", "item_name", "item_brand", "item_category", "item_list_name"]


def base_columns() -> list[Column]:
    """``date`` parsed from ``event_date``, device category and host flattened."""
    return [
        parse_ymd("event_date").alias("date"),
        F.col("event_timestamp"),
        F.col("user_pseudo_id"),
        F.col("event_name"),
        F.col("device.category").alias("page_device"),
        F.col("device.web_info.hostname").alias("page_hostname"),
    ]


def _shards(as_of: date | None, days: int, shards: Column | None) -> Column:
    if shards is not None:
        return shards
    return last_n_days(days, as_of or DEFAULT_AS_OF)


def all_daily_shards() -> Column:
    """Every plain ``YYYYMMDD`` shard, for models run over the whole history."""
    return is_plain_shard("table_suffix")


def with_event_id(df: DataFrame) -> DataFrame:
    """Adds ``event_id``: MD5 of timestamp, session id and event name (not unique)."""
    return df.withColumn(
        "event_id", surrogate_key("event_timestamp", "param_ga_session_id", "event_name")
    )


def _pivoted_events(filtered: DataFrame, extra: Sequence[Column], keys: Sequence[str]) -> DataFrame:
    group_cols = base_columns() + list(extra)
    return pivot_params_inline(filtered.where(has_params()), group_cols, keys)


def ga4_event_load(
    events: DataFrame,
    as_of: date | None = None,
    days: int = 2,
    names: Sequence[str] = ("select_item",),
) -> DataFrame:
    """Chosen events of the last ``days`` daily shards, parameters still nested.

    Repeated rows stay repeated and events without parameters stay.
    """
    rows = events.where(_shards(as_of, days, None) & event_name_in("event_name", names))
    return rows.select(*base_columns(), "event_params")


def ga4_params_long(
    events: DataFrame,
    as_of: date | None = None,
    days: int = 2,
    names: Sequence[str] = ("select_item",),
) -> DataFrame:
    """One row per parameter of the loaded events, the value unified as text."""
    loaded = ga4_event_load(events, as_of, days, names)
    long = unnest_params(loaded, BASE)
    return long.select(*BASE, "key", param_value_string("value").alias("event_value_all_string"))


def ga4_params_wide(
    events: DataFrame,
    as_of: date | None = None,
    days: int = 2,
    names: Sequence[str] = ("select_item",),
    keys: Sequence[str] = EVENT_KEYS,
) -> DataFrame:
    """The loaded events with the chosen parameters as ``param_<key>`` columns."""
    rows = events.where(_shards(as_of, days, None) & event_name_in("event_name", names))
    return _pivoted_events(rows, [], keys)


def ga4_params_pivot_keys(
    events: DataFrame,
    keys: Sequence[str],
    as_of: date | None = None,
    days: int = 3,
    shards: Column | None = None,
) -> DataFrame:
    """Any chosen parameter keys as columns, over every event name of the window."""
    return _pivoted_events(events.where(_shards(as_of, days, shards)), [], keys)


def ga4_custom_events(
    events: DataFrame,
    as_of: date | None = None,
    days: int = 3,
    keys: Sequence[str] = EVENT_KEYS,
    shards: Column | None = None,
) -> DataFrame:
    """Custom events (``_custom%``) of the window, pivoted and keyed."""
    rows = events.where(_shards(as_of, days, shards) & is_custom_event("event_name"))
    return with_event_id(_pivoted_events(rows, [], keys))


def ga4_standard_events(
    events: DataFrame,
    as_of: date | None = None,
    days: int = 3,
    keys: Sequence[str] = EVENT_KEYS,
    shards: Column | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Events outside the order and custom patterns, pivoted and keyed.

    ``carry`` names extra input columns kept as grouping keys (a run date
    when many run dates are computed at once).
    """
    rows = events.where(_shards(as_of, days, shards) & is_standard_event("event_name"))
    return with_event_id(_pivoted_events(rows, [F.col(c) for c in carry], keys))


def ga4_order_events(
    events: DataFrame,
    as_of: date | None = None,
    days: int = 3,
    strict_window: bool = False,
    keys: Sequence[str] = ORDER_KEYS,
    shards: Column | None = None,
) -> DataFrame:
    """Order-funnel events with quantity and revenue, pivoted and keyed.

    By default the window binds to ``purchase`` alone, so cart, checkout and
    payment events come from every shard, today's and intraday ones included;
    that filter cannot prune shards.  ``strict_window=True`` applies the
    window to all four patterns and prunes like the other models.
    """
    scope = _shards(as_of, days, shards)
    if strict_window:
        cond = scope & is_order_event("event_name")
    else:
        cond = is_order_event("event_name", in_scope=scope)
    extra = [
        F.col("ecommerce.total_item_quantity").alias("total_item_quantity"),
        F.col("ecommerce.purchase_revenue").alias("purchase_revenue"),
    ]
    return with_event_id(_pivoted_events(events.where(cond), extra, keys))


def ga4_items(
    events: DataFrame,
    as_of: date | None = None,
    days: int = 3,
    keys: Sequence[str] = ITEM_KEYS,
    shards: Column | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """One row per event and distinct item of the window, for any event name.

    Events need at least one parameter and one item.  Parameters are
    resolved once per event, before the items are unnested; equal items
    within an event and repeated events then merge in one grouping.
    """
    rows = events.where(_shards(as_of, days, shards) & has_params() & (F.size("items") > 0))
    per_event = rows.select(
        parse_ymd("event_date").alias("date"),
        F.col("event_name"),
        F.col("event_timestamp"),
        F.col("user_pseudo_id"),
        F.col("device.category").alias("page_device"),
        F.col("device.web_info.hostname").alias("page_hostname"),
        *carry,
        *[param_max("event_params", k).alias(param_column(k)) for k in keys],
        F.explode("items").alias("item"),
    )
    group_cols = [
        "date",
        *[F.col(f"item.{f}").alias(f) for f in ITEM_FIELDS],
        F.col("item.price").alias("item_price"),
        "event_name",
        "event_timestamp",
        "user_pseudo_id",
        "page_device",
        "page_hostname",
        *carry,
    ]
    return per_event.groupBy(*group_cols).agg(
        *[F.max(param_column(k)).alias(param_column(k)) for k in keys]
    )


# Jobs: read an export folder, build the dataset, store or return it.


def ga4_event_load_job(spark: SparkSession, export_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Ad-hoc load of recent ``select_item`` events with nested parameters."""
    return ga4_event_load(ga4_daily(spark, export_dir), as_of)


def ga4_params_long_job(spark: SparkSession, export_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Ad-hoc long parameter rows of recent ``select_item`` events."""
    return ga4_params_long(ga4_daily(spark, export_dir), as_of)


def ga4_params_wide_job(spark: SparkSession, export_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Ad-hoc wide parameter rows of recent ``select_item`` events."""
    return ga4_params_wide(ga4_daily(spark, export_dir), as_of)


#: Keys of the wider ad-hoc pivot.
PIVOT_KEYS = (
    "page_location",
    "ga_session_id",
    "page_referrer",
    "search_term",
    "value",
    "engagement_time_msec",
)


def ga4_params_pivot_keys_job(spark: SparkSession, export_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Six parameter keys pivoted over all events of the last three days."""
    return ga4_params_pivot_keys(ga4_daily(spark, export_dir), PIVOT_KEYS, as_of)


def _store(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    return replace_table(df, f"{fresh_dir(spark, name)}/{name}")


def ga4_custom_events_job(spark: SparkSession, export_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Replaces the custom events table and returns it."""
    return _store(spark, ga4_custom_events(ga4_daily(spark, export_dir), as_of), "ga4_custom_events")


def ga4_standard_events_job(spark: SparkSession, export_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Replaces the standard events table and returns it."""
    return _store(spark, ga4_standard_events(ga4_daily(spark, export_dir), as_of), "ga4_standard_events")


def ga4_order_events_job(spark: SparkSession, export_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Replaces the order events table (daily and intraday exports as one)."""
    return _store(spark, ga4_order_events(ga4_all(spark, export_dir), as_of), "ga4_order_events")


def ga4_order_events_strict_job(spark: SparkSession, export_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Order events with the window applied to every order pattern."""
    return ga4_order_events(ga4_daily(spark, export_dir), as_of, strict_window=True)


def ga4_items_job(spark: SparkSession, export_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Replaces the items table and returns it."""
    return _store(spark, ga4_items(ga4_daily(spark, export_dir), as_of), "ga4_items")


# Reference SQL (DuckDB dialect) over views named after the export tables,
# stating what the models above return for the default run date 2024-04-01.
# The tests compare the models with it.

SQL_TEXT_VALUE = (
    "coalesce(p.value.string_value, CAST(p.value.int_value AS VARCHAR), "
    "CAST(p.value.float_value AS VARCHAR), CAST(p.value.double_value AS VARCHAR))"
)
SQL_BASE = (
    "CAST(strptime(event_date, '%Y%m%d') AS DATE) AS date, event_timestamp, user_pseudo_id, "
    "event_name, device.category AS page_device, device.web_info.hostname AS page_hostname"
)
SQL_BASE_NAMES = "date, event_timestamp, user_pseudo_id, event_name, page_device, page_hostname"
SQL_PLAIN_SHARD = (
    "regexp_full_match(table_suffix, '[0-9]{8}') "
    "AND try_strptime(table_suffix, '%Y%m%d') IS NOT NULL"
)
SQL_WINDOW_2 = f"table_suffix BETWEEN '20240330' AND '20240331' AND {SQL_PLAIN_SHARD}"
SQL_WINDOW_3 = f"table_suffix BETWEEN '20240329' AND '20240331' AND {SQL_PLAIN_SHARD}"
SQL_EVENT_ID = (
    "md5(concat_ws('-', coalesce(CAST(event_timestamp AS VARCHAR), ''), "
    "coalesce(param_ga_session_id, ''), coalesce(event_name, '')))"
)
SQL_IS_ORDER = (
    "(event_name LIKE '%cart%' OR event_name LIKE '%checkout%' "
    "OR event_name LIKE '%payment%' OR event_name = 'purchase')"
)
SQL_IS_STANDARD = (
    "event_name NOT LIKE '%cart%' AND event_name NOT LIKE '%checkout%' "
    "AND event_name NOT LIKE '%payment%' AND event_name NOT LIKE 'purchase' "
    "AND event_name NOT LIKE '%_custom%'"
)
SQL_IS_CUSTOM = "event_name LIKE '_custom%'"


def sql_param_pivot(source: str, where: str, keys: Sequence[str], extra: str = "") -> str:
    """Unnest-then-pivot in SQL: one row per group, ``max`` text value per key."""
    extra_cols = f", {extra}" if extra else ""
    extra_names = ", " + ", ".join(e.split(" AS ")[-1] for e in extra.split(", ")) if extra else ""
    pivots = ", ".join(
        f"max(v) FILTER (WHERE key = '{k}') AS param_{k}" for k in keys
    )
    return (
        f"SELECT {SQL_BASE_NAMES}{extra_names}, {pivots} FROM ("
        f"SELECT {SQL_BASE}{extra_cols}, p.key AS key, {SQL_TEXT_VALUE} AS v "
        f"FROM {source} e, unnest(e.event_params) AS u(p) WHERE {where}"
        f") GROUP BY ALL"
    )


GA4_EVENT_LOAD_SQL = (
    f"SELECT {SQL_BASE}, event_params FROM ga4_events "
    f"WHERE {SQL_WINDOW_2} AND event_name IN ('select_item')"
)

GA4_PARAMS_LONG_SQL = (
    f"SELECT {SQL_BASE}, p.key AS key, {SQL_TEXT_VALUE} AS event_value_all_string "
    f"FROM ga4_events e, unnest(e.event_params) AS u(p) "
    f"WHERE {SQL_WINDOW_2} AND event_name IN ('select_item')"
)

GA4_PARAMS_WIDE_SQL = sql_param_pivot(
    "ga4_events", f"{SQL_WINDOW_2} AND event_name IN ('select_item')", EVENT_KEYS
)

GA4_PARAMS_PIVOT_KEYS_SQL = sql_param_pivot("ga4_events", SQL_WINDOW_3, PIVOT_KEYS)

GA4_CUSTOM_EVENTS_SQL = (
    f"SELECT *, {SQL_EVENT_ID} AS event_id FROM ("
    + sql_param_pivot("ga4_events", f"{SQL_WINDOW_3} AND {SQL_IS_CUSTOM}", EVENT_KEYS)
    + ")"
)

GA4_STANDARD_EVENTS_SQL = (
    f"SELECT *, {SQL_EVENT_ID} AS event_id FROM ("
    + sql_param_pivot("ga4_events", f"{SQL_WINDOW_3} AND {SQL_IS_STANDARD}", EVENT_KEYS)
    + ")"
)

SQL_ECOMMERCE = (
    "ecommerce.total_item_quantity AS total_item_quantity, "
    "ecommerce.purchase_revenue AS purchase_revenue"
)

GA4_ORDER_EVENTS_SQL = (
    f"SELECT *, {SQL_EVENT_ID} AS event_id FROM ("
    + sql_param_pivot(
        "(SELECT * FROM ga4_events UNION ALL SELECT * FROM ga4_events_intraday)",
        "(event_name LIKE '%cart%' OR event_name LIKE '%checkout%' OR event_name LIKE '%payment%' "
        f"OR (event_name LIKE 'purchase' AND {SQL_WINDOW_3}))",
        ORDER_KEYS,
        SQL_ECOMMERCE,
    )
    + ")"
)

GA4_ORDER_EVENTS_STRICT_SQL = (
    f"SELECT *, {SQL_EVENT_ID} AS event_id FROM ("
    + sql_param_pivot("ga4_events", f"{SQL_WINDOW_3} AND {SQL_IS_ORDER}", ORDER_KEYS, SQL_ECOMMERCE)
    + ")"
)


def sql_items(where: str) -> str:
    """Items model in SQL: unnest parameters and items, group, pivot two keys."""
    return (
        "SELECT date, item_id, item_name, item_brand, item_category, item_list_name, item_price, "
        "event_name, event_timestamp, user_pseudo_id, page_device, page_hostname, "
        "max(v) FILTER (WHERE key = 'page_location') AS param_page_location, "
        "max(v) FILTER (WHERE key = 'ga_session_id') AS param_ga_session_id FROM ("
        f"SELECT {SQL_BASE}, i.item_id, i.item_name, i.item_brand, i.item_category, "
        f"i.item_list_name, i.price AS item_price, p.key AS key, {SQL_TEXT_VALUE} AS v "
        "FROM ga4_events e, unnest(e.event_params) AS u(p), unnest(e.items) AS w(i) "
        f"WHERE {where}) GROUP BY ALL"
    )


GA4_ITEMS_SQL = sql_items(SQL_WINDOW_3)
