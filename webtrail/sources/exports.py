"""Readers for the GA4 and GA3 exports.

An export is a set of daily shards plus intraday shards.  Each shard's
suffix (``YYYYMMDD`` or ``intraday_YYYYMMDD``) is the ``table_suffix``
column, either stored in the files or given by ``table_suffix=...``
directories; with the declared schema both layouts read the same, and
filters on the suffix prune shards before any row is decoded.

Several paths given together form one export.  Each is read on its own, since
Spark finds the ``table_suffix=...`` directories of one root folder at a time.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from webtrail.sources.schemas import GA3_HIT, GA3_PRODUCT, GA3_SESSIONS, GA4_EVENTS

#: File names of the five export tables inside an export folder.
GA4_DAILY = "ga4_events"
GA4_INTRADAY = "ga4_events_intraday"
GA4_TRAFFIC = "ga4_events_traffic"
GA3_DAILY = "ga3_sessions"
GA3_INTRADAY = "ga3_sessions_intraday"


def table_path(export_dir: str, table: str) -> str:
    """Location of one export table inside an export folder."""
    return f"{export_dir.rstrip('/')}/{table}.parquet"


def _read_all(spark: SparkSession, schema: T.StructType, paths: tuple[str, ...]) -> DataFrame:
    return reduce(DataFrame.unionByName, [spark.read.schema(schema).parquet(path) for path in paths]).select(*schema.names)


def read_ga4_events(spark: SparkSession, *paths: str) -> DataFrame:
    """All GA4 event shards under ``paths`` as one table, with the declared schema."""
    return _read_all(spark, GA4_EVENTS, paths)


def read_ga3_sessions(spark: SparkSession, *paths: str) -> DataFrame:
    """All GA3 session shards under ``paths`` as one table, with the declared schema."""
    return _read_all(spark, GA3_SESSIONS, paths)


def ga4_daily(spark: SparkSession, export_dir: str) -> DataFrame:
    """The daily GA4 export of an export folder."""
    return read_ga4_events(spark, table_path(export_dir, GA4_DAILY))


def ga4_intraday(spark: SparkSession, export_dir: str) -> DataFrame:
    """The intraday GA4 export of an export folder."""
    return read_ga4_events(spark, table_path(export_dir, GA4_INTRADAY))


def ga4_traffic(spark: SparkSession, export_dir: str) -> DataFrame:
    """The traffic fields of the daily GA4 events, without the columns that describe the visit itself."""
    names = ("event_date", "event_timestamp", "user_pseudo_id", "event_name", "event_params", "table_suffix")
    schema = T.StructType([GA4_EVENTS[name] for name in names])
    return _read_all(spark, schema, (table_path(export_dir, GA4_TRAFFIC),))


def ga4_all(spark: SparkSession, export_dir: str) -> DataFrame:
    """Daily and intraday GA4 exports read as one export."""
    return read_ga4_events(
        spark, table_path(export_dir, GA4_DAILY), table_path(export_dir, GA4_INTRADAY)
    )


def ga3_daily(spark: SparkSession, export_dir: str) -> DataFrame:
    """The daily GA3 export of an export folder."""
    return read_ga3_sessions(spark, table_path(export_dir, GA3_DAILY))


def ga3_daily_products(spark: SparkSession, export_dir: str, fields: Sequence[str]) -> DataFrame:
    """The daily GA3 export with only the given ``fields`` of its products.

    Spark can't tell which fields of a list inside a list are used, so it reads
    them all unless the declared schema leaves some out.
    """
    products = T.ArrayType(T.StructType([GA3_PRODUCT[name] for name in fields]))
    hits = T.ArrayType(T.StructType([T.StructField("product", products) if field.name == "product" else field for field in GA3_HIT]))
    schema = T.StructType([T.StructField("hits", hits) if field.name == "hits" else field for field in GA3_SESSIONS])
    return _read_all(spark, schema, (table_path(export_dir, GA3_DAILY),))


def ga3_all(spark: SparkSession, export_dir: str) -> DataFrame:
    """Daily and intraday GA3 exports read as one export."""
    return read_ga3_sessions(
        spark, table_path(export_dir, GA3_DAILY), table_path(export_dir, GA3_INTRADAY)
    )
