"""Stored loads: the incremental product table and the shard-partitioned GA4 table.

Incremental product load
    The table is partitioned by ``date`` and, inside each day, by the day of
    the source shard.  A run rebuilds the shards from the newest loaded one to
    ``T-1`` and replaces what these shards had delivered before; everything else
    is never touched or expired.  A session's date can differ from its shard's,
    so replacing whole days would drop rows of other shards; partitions keyed by
    shard as well keep every source shard's rows exactly once.  Before writing,
    the batch schema is compared with the stored one and the load refuses any
    column change.

    A run journal beside the table makes a stopped load safe.  Only shards that
    were there when a run finished count as loaded, so whichever partitions a
    stopped run had replaced, the next run starts early enough to load the rest,
    whether it has the same run date or a later one.

Shard ingest
    GA4 shards are stored in one table partitioned by ``table_suffix``; a
    delivery replaces each shard it contains as a whole, so re-delivered
    shards are never merged with older copies.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from webtrail.functions.dates import exclude_intraday, is_intraday, is_plain_shard, last_n_days, parse_ymd, since_partition
from webtrail.plans.ga3_staging import (
    PRODUCT_COLUMNS,
    PRODUCT_PARTITIONS,
    SHARD_COLUMN,
    SQL_GA3_PLAIN,
    ga3_products,
    sql_products,
)
from webtrail.session import DEFAULT_AS_OF, fresh_dir
from webtrail.sources.exports import ga3_daily, ga4_all
from webtrail.sources.schemas import GA4_EVENTS
from webtrail.sources.tables import (
    check_schema,
    empty_partition,
    max_partition,
    overwrite_partitions,
    read_table,
    stored_table,
)

JOURNAL_SCHEMA = T.StructType(
    [
        T.StructField("mode", T.StringType()),
        T.StructField("batch_from", T.DateType()),
        T.StructField("state", T.StringType()),
        T.StructField("logged_at", T.TimestampType()),
        T.StructField("as_of", T.DateType()),
    ]
)


def journal_path(target: str) -> str:
    """Run journal of a stored table: a folder beside it, one partition per run date."""
    return f"{target.rstrip('/')}_loads"


def journal_entries(spark: SparkSession, target: str) -> list:
    """All journal entries of a table, oldest first: one or two small rows per run."""
    journal = stored_table(spark, journal_path(target), JOURNAL_SCHEMA)
    return sorted(journal.collect(), key=lambda e: e["logged_at"]) if journal is not None else []


def log_load(spark: SparkSession, target: str, as_of: date, mode: str, batch_from: date, state: str) -> None:
    """Appends one entry to the run journal (a one-row Parquet file)."""
    row = [(mode, batch_from, state, as_of)]
    entry = spark.createDataFrame(row, "mode string, batch_from date, state string, as_of date")
    entry = entry.select("mode", "batch_from", "state", F.current_timestamp().alias("logged_at"), "as_of")
    entry.coalesce(1).write.mode("append").partitionBy("as_of").parquet(journal_path(target))


@dataclass(frozen=True)
class ProductLoad:
    """What one product-load run does: its mode and the first day it rebuilds."""

    as_of: date
    mode: str
    batch_from: date
    resumed: bool


def latest_loaded_day(
    stored: DataFrame | None, as_of: date, days: int = 60, before: date | None = None, likely: date | None = None
) -> date | None:
    """The newest loaded source shard within the load window: where the next batch starts.

    A session dated after its shard must not move the start past shards never
    loaded, so shards count and session dates don't.  ``before`` leaves out shards
    that only a stopped run has stored.  Without a shard in the window the next
    load is a full one, which reads the same shards as an older start would.
    Shards before ``likely`` are only read if no later one is found.
    """
    if stored is None or SHARD_COLUMN not in stored.columns:
        return None
    shard = F.col(SHARD_COLUMN)
    recent = (shard > F.lit(as_of - timedelta(days=days))) & (shard < F.lit(before or as_of))
    newest = lambda shards: stored.where(shards).agg(F.max(SHARD_COLUMN)).first()[0]
    return (likely and newest(recent & (shard >= F.lit(likely)))) or newest(recent)


def plan_product_load(
    spark: SparkSession, target: str, as_of: date, stored: DataFrame | None = None, days: int = 60
) -> ProductLoad:
    """Chooses a full or incremental load from the stored table and the journal.

    A table without products is loaded in full whatever the journal says.
    Otherwise a run date seen before repeats its plan, and any run also covers
    what runs since the last finished one had started on.
    """
    first_day = as_of - timedelta(days=days - 1)
    if stored is None:
        stored = stored_table(spark, target)
    if stored is None or stored.isEmpty():
        return ProductLoad(as_of, "full", first_day, False)
    entries = journal_entries(spark, target)
    finished = {e["as_of"]: e["batch_from"] for e in entries if e["state"] == "finished"}
    same = [e for e in entries if e["as_of"] == as_of]
    if same:
        load = ProductLoad(as_of, same[-1]["mode"], same[-1]["batch_from"], True)
    else:
        before = max(finished, default=None)
        latest = latest_loaded_day(stored, as_of, days, before, finished.get(before))
        load = ProductLoad(as_of, "incremental" if latest else "full", latest or first_day, False)
    last = max((i for i, e in enumerate(entries) if e["state"] == "finished"), default=-1)
    stopped = [e["batch_from"] for e in entries[last + 1 :]]
    return replace(load, batch_from=min([load.batch_from, *stopped]))


def batch_shards(load: ProductLoad) -> Column:
    """The shards that a planned load reads."""
    return exclude_intraday() & is_plain_shard() & since_partition(load.batch_from, load.as_of)


def product_batch(sessions: DataFrame, load: ProductLoad) -> DataFrame:
    """The rows a planned load writes, with their source shard's day."""
    return ga3_products(sessions, shards=batch_shards(load), with_shard=True)


def replace_product_partitions(batch: DataFrame, target: str) -> None:
    """Replaces the stored partitions that ``batch`` has rows for."""
    overwrite_partitions(batch, target, PRODUCT_PARTITIONS)


def held_partitions(stored: DataFrame, load: ProductLoad) -> set[Row]:
    """The stored (date, shard_date) partitions of shards that a planned load may read."""
    return set(stored.where(F.col(SHARD_COLUMN) >= F.lit(load.batch_from)).select(*PRODUCT_PARTITIONS).distinct().collect())


def outdated_partitions(held: set[Row], written: set[Row], sessions: DataFrame, load: ProductLoad) -> list[Row]:
    """The partitions held before a load whose shards were delivered again without rows for them."""
    missing = held - written
    if not missing:
        return []
    delivered = sessions.where(batch_shards(load)).select(parse_ymd("table_suffix").alias(SHARD_COLUMN)).distinct()
    shards = {row[SHARD_COLUMN] for row in delivered.collect()}
    return [partition for partition in missing if partition[SHARD_COLUMN] in shards]


def load_products(
    spark: SparkSession,
    sessions: DataFrame,
    target: str,
    as_of: date,
    days: int = 60,
) -> ProductLoad:
    """One run of the product load; returns what it did.

    An absent or empty target gets a full load of ``[T-59, T-1]``.  Otherwise
    the batch starts at the newest loaded shard, and each shard it reads replaces
    its earlier delivery whole.  A schema change raises ``SchemaChangeError``
    before anything is written.
    """
    stored = stored_table(spark, target)
    load = plan_product_load(spark, target, as_of, stored, days)
    batch = product_batch(sessions, load)
    held = set()
    if stored is not None:
        check_schema(batch, stored.schema)
        if SHARD_COLUMN in stored.columns:
            held = held_partitions(stored, load)
    if load.mode == "full":
        # No finished run says where a load after a stop has to begin.
        log_load(spark, target, as_of, load.mode, load.batch_from, "started")
    # The write itself tells which partitions have rows, so the batch is computed once.
    written = Observation()
    replace_product_partitions(batch.observe(written, F.collect_set(F.struct(*PRODUCT_PARTITIONS)).alias("partitions")), target)
    for partition in outdated_partitions(held, set(written.get["partitions"]), sessions, load):
        empty_partition(batch, target, **partition.asDict())
    log_load(spark, target, as_of, load.mode, load.batch_from, "finished")
    return load


def read_products(spark: SparkSession, target: str) -> DataFrame:
    """The stored product table with its columns in model order."""
    return read_table(spark, target).select(*PRODUCT_COLUMNS)


def products_daily_runs(
    spark: SparkSession,
    sessions: DataFrame,
    target: str,
    first: date,
    last: date,
    days: int = 60,
) -> list[ProductLoad]:
    """One load per run date from ``first`` to ``last``: full first, then incremental."""
    runs = []
    day = first
    while day <= last:
        runs.append(load_products(spark, sessions, target, day, days))
        day += timedelta(days=1)
    return runs


def ingest_shards(delivery: DataFrame, target: str) -> None:
    """Stores a delivery of GA4 shards, replacing each delivered shard whole."""
    overwrite_partitions(delivery, target, "table_suffix")


def read_shards(spark: SparkSession, target: str) -> DataFrame:
    """The shard table with the export's schema and column order."""
    return read_table(spark, target, GA4_EVENTS, GA4_EVENTS.fieldNames())


def redelivery(export: DataFrame, as_of: date, days: int = 3) -> DataFrame:
    """The shards an export re-delivers on run date ``as_of``: the recent days and intraday."""
    return export.where(last_n_days(days, as_of) | is_intraday())


# Jobs


def ga3_products_max_partition_job(
    spark: SparkSession, export_dir: str, as_of: date = date(2024, 3, 25)
) -> DataFrame:
    """Stores the product table as of ``as_of`` and returns its latest day as one row."""
    target = f"{fresh_dir(spark, 'ga3_products')}/ga3_products"
    load_products(spark, ga3_daily(spark, export_dir), target, as_of)
    latest = max_partition(spark, target, "date")
    return spark.createDataFrame([(latest,)], "latest_date date")


def ga3_products_incremental_load_job(
    spark: SparkSession,
    export_dir: str,
    first_as_of: date = date(2024, 3, 25),
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """A full load as of ``first_as_of``, then an incremental load as of ``as_of``."""
    sessions = ga3_daily(spark, export_dir)
    target = f"{fresh_dir(spark, 'ga3_products')}/ga3_products"
    load_products(spark, sessions, target, first_as_of)
    load_products(spark, sessions, target, as_of)
    return read_products(spark, target)


def ga3_products_daily_runs_job(
    spark: SparkSession,
    export_dir: str,
    first: date = date(2024, 2, 15),
    last: date = DEFAULT_AS_OF,
) -> DataFrame:
    """The product table after one load per day from ``first`` to ``last``."""
    sessions = ga3_daily(spark, export_dir)
    target = f"{fresh_dir(spark, 'ga3_products')}/ga3_products"
    products_daily_runs(spark, sessions, target, first, last)
    return read_products(spark, target)


def ga4_shard_ingest_job(spark: SparkSession, export_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Loads every shard, then the re-delivery of ``as_of``; returns the stored table."""
    export = ga4_all(spark, export_dir)
    target = f"{fresh_dir(spark, 'ga4_shards')}/ga4_events"
    ingest_shards(export, target)
    ingest_shards(redelivery(export, as_of), target)
    return read_shards(spark, target)


# Reference SQL (DuckDB dialect).

GA3_PRODUCTS_INCREMENTAL_LOAD_SQL = sql_products(
    f"table_suffix BETWEEN '20240126' AND '20240331' AND {SQL_GA3_PLAIN}"
)
GA3_PRODUCTS_DAILY_RUNS_SQL = sql_products(
    f"table_suffix BETWEEN '20231218' AND '20240331' AND {SQL_GA3_PLAIN}"
)
GA3_PRODUCTS_MAX_PARTITION_SQL = (
    "SELECT max(CAST(strptime(date, '%Y%m%d') AS DATE)) AS latest_date FROM ga3_sessions s, "
    "unnest(s.hits) AS u(h), unnest(h.product) AS w(p) "
    f"WHERE table_suffix > '20240125' AND table_suffix BETWEEN '20240125' AND '20240324' AND {SQL_GA3_PLAIN}"
)
GA4_SHARD_INGEST_SQL = "SELECT * FROM ga4_events UNION ALL SELECT * FROM ga4_events_intraday"
