"""GA3 staging models: products per hit, distinct transactions, list interactions.

Each model prunes shards on the suffix, unnests hits (and products) inside
the scan's stage, and shuffles at most once: transactions are made distinct
on all ten output columns, which hashes well even when one visitor owns a
large share of the sessions.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from webtrail.functions.dates import (
    exclude_intraday,
    is_plain_shard,
    last_n_days,
    parse_ymd,
    since_partition,
    suffix_after,
    yesterday_only,
)
from webtrail.functions.values import micros_to_units, session_key, strip_query, value_if
from webtrail.operators.unnest import unnest_hit_products, unnest_hits
from webtrail.session import DEFAULT_AS_OF, fresh_dir
from webtrail.sources.exports import ga3_daily
from webtrail.sources.tables import publish_view, read_table, replace_table, write_day_partitioned, write_table

#: Output columns of the product table, in order.
PRODUCT_COLUMNS = [
    "date",
    "hostname",
    "page",
    "device",
    "productSKU",
    "v2ProductName",
    "v2ProductCategory",
    "productBrand",
    "productListName",
    "productListPosition",
    "isclick",
    "session_id",
    "eventAction",
]

#: Partitions of the stored product table: the day of the row, then the day of
#: its source shard.  A session's ``date`` can differ from its shard's day, so
#: two shards can hold rows of one date; with a ``date=.../shard_date=...`` folder
#: for each, a reload replaces exactly what the shards it re-read had delivered,
#: and a filter on ``date`` still reads that day alone.
SHARD_COLUMN = "shard_date"
PRODUCT_PARTITIONS = ["date", SHARD_COLUMN]

TRANSACTION_COLUMNS = [
    "ga_date",
    "ga_session_id",
    "ga_fullvisitor_id",
    "ga_acquisition_channel",
    "ga_campaign",
    "ga_device_category",
    "ga_transaction_id",
    "ga_transaction_order_value",
    "ga_transaction_tax",
    "ga_transaction_shipping",
]

#: Event actions that mark list impressions and list clicks.
PRODUCT_IMPRESSION = "eec.productImpression"
PRODUCT_CLICK = "eec.productClick"


def product_window(as_of: date, days: int = 60, latest: date | None = None) -> Column:
    """Shards read by a product load.

    A first load reads ``[T-days, T-1]`` and the strict ``> T-days`` bound
    removes its first day, so 60 days cover 59 shards.  An incremental load
    (``latest`` set) reads from the newest stored day to ``T-1`` under the
    same strict bound.
    """
    cond = exclude_intraday() & suffix_after(days, as_of) & is_plain_shard()
    if latest is None:
        return cond & last_n_days(days, as_of)
    return cond & since_partition(latest, as_of)


def ga3_product_rows(sessions: DataFrame, with_shard: bool = False) -> DataFrame:
    """One row per session, hit and product, with the product table's columns.

    Repeated sessions, hits and products stay; hits without products vanish.
    With ``with_shard`` the source shard's day is added as ``shard_date``.
    """
    keep = [
        F.col("date"),
        F.col("visitId"),
        F.col("fullVisitorId"),
        F.col("device.deviceCategory").alias("deviceCategory"),
    ]
    if with_shard:
        keep.append(F.col("table_suffix"))
    hit_fields = {
        "hostname": "page.hostname",
        "pagePath": "page.pagePath",
        "eventAction": "eventInfo.eventAction",
    }
    rows = unnest_hit_products(sessions, keep, hit_fields)
    return rows.select(
        parse_ymd("date").alias("date"),
        F.col("hostname"),
        strip_query("pagePath").alias("page"),
        F.col("deviceCategory").alias("device"),
        F.col("product.productSKU").alias("productSKU"),
        F.col("product.v2ProductName").alias("v2ProductName"),
        F.col("product.v2ProductCategory").alias("v2ProductCategory"),
        F.col("product.productBrand").alias("productBrand"),
        F.col("product.productListName").alias("productListName"),
        F.col("product.productListPosition").alias("productListPosition"),
        F.col("product.isClick").alias("isclick"),
        session_key("visitId", "fullVisitorId").alias("session_id"),
        F.col("eventAction"),
        *([parse_ymd("table_suffix").alias(SHARD_COLUMN)] if with_shard else []),
    )


def ga3_products(
    sessions: DataFrame,
    as_of: date | None = None,
    days: int = 60,
    latest: date | None = None,
    shards: Column | None = None,
    with_shard: bool = False,
) -> DataFrame:
    """Product rows of the load window (or of ``shards`` when given)."""
    cond = shards if shards is not None else product_window(as_of or DEFAULT_AS_OF, days, latest)
    return ga3_product_rows(sessions.where(cond), with_shard)


def ga3_transaction_rows(
    sessions: DataFrame, distinct: bool = True, carry: Sequence[str] = ()
) -> DataFrame:
    """Distinct transactions of the given sessions, amounts in currency units.

    Duplicates are judged on all ten columns after rounding, so an id whose
    repeated hits round differently appears more than once.  With
    ``distinct=False`` repeats are kept, for a caller that removes them its
    own way; ``carry`` names extra session columns kept after the ten.
    """
    keep = [
        F.col("date"),
        F.col("visitId"),
        F.col("fullVisitorId"),
        F.col("channelGrouping"),
        F.col("trafficSource.campaign").alias("campaign"),
        F.col("device.deviceCategory").alias("deviceCategory"),
        *[F.col(c) for c in carry],
    ]
    hits = unnest_hits(sessions, keep, {"transaction": "transaction"})
    sold = hits.where(F.col("transaction.transactionId").isNotNull())
    rows = sold.select(
        parse_ymd("date").alias("ga_date"),
        session_key("visitId", "fullVisitorId").alias("ga_session_id"),
        F.col("fullVisitorId").alias("ga_fullvisitor_id"),
        F.col("channelGrouping").alias("ga_acquisition_channel"),
        F.col("campaign").alias("ga_campaign"),
        F.col("deviceCategory").alias("ga_device_category"),
        F.col("transaction.transactionId").alias("ga_transaction_id"),
        micros_to_units("transaction.transactionRevenue").alias("ga_transaction_order_value"),
        micros_to_units("transaction.transactionTax").alias("ga_transaction_tax"),
        micros_to_units("transaction.transactionShipping").alias("ga_transaction_shipping"),
        *[F.col(c) for c in carry],
    )
    return rows.distinct() if distinct else rows


def ga3_transactions(
    sessions: DataFrame, as_of: date | None = None, shards: Column | None = None
) -> DataFrame:
    """Yesterday's distinct transactions (or those of ``shards`` when given)."""
    cond = shards if shards is not None else (
        exclude_intraday() & yesterday_only(as_of or DEFAULT_AS_OF)
    )
    return ga3_transaction_rows(sessions.where(cond))


def ga3_transactions_all_days(sessions: DataFrame) -> DataFrame:
    """The transaction table over every plain daily shard at once, as a history."""
    return ga3_transactions(sessions, shards=is_plain_shard())


def ga3_list_interactions(products: DataFrame) -> DataFrame:
    """Labels each product row as a list impression, a list click or neither.

    One output row per input row; labels compare the event action exactly.
    """
    action = F.col("eventAction")
    return products.select(
        "date",
        "hostname",
        "page",
        "device",
        "productListName",
        "productListPosition",
        "session_id",
        value_if(action == PRODUCT_IMPRESSION, action).alias("list_impression"),
        value_if(action == PRODUCT_CLICK, action).alias("list_click"),
    )


# Jobs


def ga3_products_full_load_job(
    spark: SparkSession, export_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """First load of the day-partitioned product table; returns the stored table."""
    path = f"{fresh_dir(spark, 'ga3_products')}/ga3_products"
    products = ga3_products(ga3_daily(spark, export_dir), as_of, with_shard=True)
    write_day_partitioned(products, path, PRODUCT_PARTITIONS)
    return read_table(spark, path, products.schema, PRODUCT_COLUMNS)


def ga3_list_interactions_job(
    spark: SparkSession, export_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Publishes the list-interaction view over a freshly stored product table."""
    products = ga3_products_full_load_job(spark, export_dir, as_of)
    return publish_view(ga3_list_interactions(products), "ga3_list_interactions")


def ga3_transactions_job(
    spark: SparkSession, export_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Replaces the transaction table with yesterday's transactions and returns it."""
    path = f"{fresh_dir(spark, 'ga3_transactions')}/ga3_transactions"
    return replace_table(ga3_transactions(ga3_daily(spark, export_dir), as_of), path)


def ga3_transactions_all_days_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """Writes the transaction history partitioned by ``ga_date`` and returns it."""
    path = f"{fresh_dir(spark, 'ga3_transaction_history')}/ga3_transactions_all_days"
    history = ga3_transactions_all_days(ga3_daily(spark, export_dir))
    # Bring each day's rows together first, or every task writes a file for every day.
    write_table(history.hint("rebalance", "ga_date"), path, ["ga_date"])
    return read_table(spark, path, history.schema, TRANSACTION_COLUMNS)


# Reference SQL (DuckDB dialect) for the default run date 2024-04-01.

SQL_SESSION_KEY = "CAST(visitId AS VARCHAR) || '_' || fullVisitorId"
SQL_STRIP_QUERY = "split_part(h.page.pagePath, '?', 1)"
SQL_GA3_PLAIN = (
    "regexp_full_match(table_suffix, '[0-9]{8}') "
    "AND try_strptime(table_suffix, '%Y%m%d') IS NOT NULL"
)


def sql_units(micros: str) -> str:
    """Millionths to units, halves away from zero, in exact integer arithmetic."""
    return f"(sign({micros}) * ((abs({micros}) + 500) // 1000) / 1000.0)"


def sql_products(where: str) -> str:
    """Product rows of the sessions matching ``where``."""
    return (
        "SELECT CAST(strptime(date, '%Y%m%d') AS DATE) AS date, h.page.hostname AS hostname, "
        f"{SQL_STRIP_QUERY} AS page, device.deviceCategory AS device, "
        "p.productSKU, p.v2ProductName, p.v2ProductCategory, p.productBrand, p.productListName, "
        "p.productListPosition, p.isClick AS isclick, "
        f"{SQL_SESSION_KEY} AS session_id, h.eventInfo.eventAction AS eventAction "
        "FROM ga3_sessions s, unnest(s.hits) AS u(h), unnest(h.product) AS w(p) "
        f"WHERE {where}"
    )


def sql_transactions(where: str) -> str:
    """Distinct transactions of the sessions matching ``where``."""
    return (
        "SELECT DISTINCT CAST(strptime(date, '%Y%m%d') AS DATE) AS ga_date, "
        f"{SQL_SESSION_KEY} AS ga_session_id, fullVisitorId AS ga_fullvisitor_id, "
        "channelGrouping AS ga_acquisition_channel, trafficSource.campaign AS ga_campaign, "
        "device.deviceCategory AS ga_device_category, "
        "h.transaction.transactionId AS ga_transaction_id, "
        f"{sql_units('h.transaction.transactionRevenue')} AS ga_transaction_order_value, "
        f"{sql_units('h.transaction.transactionTax')} AS ga_transaction_tax, "
        f"{sql_units('h.transaction.transactionShipping')} AS ga_transaction_shipping "
        "FROM ga3_sessions s, unnest(s.hits) AS u(h) "
        f"WHERE h.transaction.transactionId IS NOT NULL AND {where}"
    )


GA3_PRODUCTS_FULL_LOAD_SQL = sql_products(
    f"table_suffix > '20240201' AND table_suffix BETWEEN '20240201' AND '20240331' AND {SQL_GA3_PLAIN}"
)

GA3_LIST_INTERACTIONS_SQL = (
    "SELECT date, hostname, page, device, productListName, productListPosition, session_id, "
    "CASE WHEN eventAction = 'eec.productImpression' THEN eventAction END AS list_impression, "
    "CASE WHEN eventAction = 'eec.productClick' THEN eventAction END AS list_click "
    f"FROM ({GA3_PRODUCTS_FULL_LOAD_SQL})"
)

GA3_TRANSACTIONS_SQL = sql_transactions("table_suffix = '20240331'")

GA3_TRANSACTIONS_ALL_DAYS_SQL = sql_transactions(SQL_GA3_PLAIN)
