"""Erasing clients from the stored event table.

The table is partitioned by shard, and only shards that hold rows of the clients
are rewritten.  Their remaining rows are first stored beside the table; from then
on the erasure can be repeated until it is complete, whatever a stop has done to
the shards themselves.  The copy is emptied at the end.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webtrail.plans.loads import ingest_shards, read_shards
from webtrail.session import fresh_dir
from webtrail.sources.exports import ga4_all
from webtrail.sources.schemas import GA4_EVENTS
from webtrail.sources.tables import empty_partition, overwrite_partitions, read_table, stored_table, write_table

#: Clients who ask for deletion are known by this event.
OPT_OUT_EVENT = "newsletter_customer_optin"

SHARD = "table_suffix"

#: A list of up to this many clients is sent to every task, at some 130 bytes each.
SHORT_LIST = 2_000_000


def _log(spark: SparkSession, target: str, state: str, shards: list[str]) -> None:
    entry = spark.createDataFrame([(state, shards)], "state string, shards array<string>").withColumn("logged_at", F.current_timestamp())
    entry.coalesce(1).write.mode("append").parquet(f"{target}_erasures")


def _replace_shards(spark: SparkSession, target: str, shards: list[str], emptied: set[str] | None = None) -> None:
    """Replaces the shards with the copies that hold their remaining rows.

    The copies are searched for the shards without remaining rows if ``emptied`` doesn't name them.
    """
    copies = read_table(spark, f"{target}_erasing", GA4_EVENTS)
    overwrite_partitions(copies, target, SHARD)
    if emptied is None:
        emptied = set(shards) - {row[SHARD] for row in copies.select(SHARD).distinct().collect()}
    for shard in emptied:
        empty_partition(copies, target, **{SHARD: shard})
    _log(spark, target, "finished", shards)
    write_table(copies.limit(0), f"{target}_erasing", [SHARD])


def resume_erasure(spark: SparkSession, target: str) -> bool:
    """Completes an erasure that was stopped while it replaced shards; tells whether there was one."""
    journal = stored_table(spark, f"{target}_erasures", "state string, shards array<string>, logged_at timestamp")
    last = journal.orderBy(F.desc("logged_at")).first() if journal is not None else None
    if last is None or last["state"] == "finished":
        return False
    _replace_shards(spark, target, last["shards"])
    return True


def listed(clients: DataFrame) -> DataFrame:
    """Each client once, ready to be joined to their events.

    A short list goes to the events, so that events are never shuffled for it.
    The list is kept on disk until ``unpersist``, as finding it can take a pass over all events.
    """
    clients = clients.select("user_pseudo_id").where("user_pseudo_id is not null").distinct().persist(StorageLevel.DISK_ONLY)
    return F.broadcast(clients) if clients.count() <= SHORT_LIST else clients


def shard_counts(events: DataFrame, clients: DataFrame) -> DataFrame:
    """For each shard, the rows ``held`` and how many of them are ``erased`` with the clients."""
    marked = events.select("user_pseudo_id", SHARD).join(clients.withColumn("listed", F.lit(True)), "user_pseudo_id", "left")
    return marked.groupBy(SHARD).agg(F.count("*").alias("held"), F.count("listed").alias("erased"))


def erase_clients(spark: SparkSession, target: str, clients: DataFrame) -> list[str]:
    """Deletes all rows of the clients (``user_pseudo_id``) from the table; returns the rewritten shards.

    Rows without a client stay.  Ids are compared as exact text, and ids without
    rows change nothing.  Start a stopped erasure again with the same clients.
    """
    resume_erasure(spark, target)
    events = read_shards(spark, target)
    clients = listed(clients)
    try:
        counts = shard_counts(events, clients).where("erased > 0").collect()
        shards = sorted(row[SHARD] for row in counts)
        if shards:
            remaining = events.where(F.col(SHARD).isin(shards)).join(clients, "user_pseudo_id", "left_anti").select(*GA4_EVENTS.names)
            write_table(remaining, f"{target}_erasing", [SHARD])
            _log(spark, target, "copied", shards)
            _replace_shards(spark, target, shards, {row[SHARD] for row in counts if row["erased"] == row["held"]})
    finally:
        clients.unpersist()
    return shards


def ga4_client_erasure_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """The stored event table without the clients who asked for deletion."""
    export = ga4_all(spark, export_dir)
    target = f"{fresh_dir(spark, 'ga4_erasure')}/ga4_events"
    ingest_shards(export, target)
    erase_clients(spark, target, export.where(F.col("event_name") == OPT_OUT_EVENT))
    return read_shards(spark, target)


# Reference SQL (DuckDB dialect).

GA4_CLIENT_ERASURE_SQL = f"""
WITH rows AS (SELECT * FROM ga4_events UNION ALL SELECT * FROM ga4_events_intraday)
SELECT * FROM rows WHERE user_pseudo_id IS NULL OR user_pseudo_id NOT IN (
  SELECT user_pseudo_id FROM rows WHERE event_name = '{OPT_OUT_EVENT}' AND user_pseudo_id IS NOT NULL)
"""
