"""What clients look at and buy together, leave in their cart, and view before a purchase."""

from __future__ import annotations

from math import ceil

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from webtrail.functions.names import PURCHASE
from webtrail.functions.values import strip_query
from webtrail.operators.aggregate import top_n_per_group
from webtrail.plans.ga4_staging import SQL_PLAIN_SHARD, all_daily_shards, ga4_items, ga4_order_events, ga4_standard_events, sql_items
from webtrail.plans.sessions import SESSION
from webtrail.sources.exports import ga4_daily

#: Events that show a client's interest in an item.
INTEREST = ("view_item", "select_item", "add_to_cart", PURCHASE)

#: Items of a client that are paired in one row.
_CHUNK = 64


def reco_candidates(events: DataFrame, top: int = 10, least: int = 2) -> DataFrame:
    """For each item, the ``top`` items whose clients overlap most with its own.

    Similarity is the number of shared clients over the number of clients of
    either item; pairs that share fewer than ``least`` clients don't count.  The
    items of a client are paired in chunks, so a client with very many of them is
    dealt over many tasks, and pairs are counted before they are shuffled.
    """
    rows = ga4_items(events.where(F.col("event_name").isin(*INTEREST)), shards=all_daily_shards())
    interest = rows.where("item_id is not null and user_pseudo_id is not null").select("user_pseudo_id", "item_id").distinct()
    clients = interest.groupBy("item_id").agg(F.count("*").alias("clients")).where(F.col("clients") >= least)
    known = interest.join(clients.select("item_id"), "item_id", "left_semi")
    place = F.row_number().over(Window.partitionBy("user_pseudo_id").orderBy("item_id"))
    chunks = known.withColumn("chunk", F.floor(place / _CHUNK)).groupBy("user_pseudo_id", "chunk").agg(F.collect_list("item_id").alias("items"))
    other = chunks.select("user_pseudo_id", F.col("chunk").alias("other_chunk"), F.col("items").alias("other_items"))
    pairs = (
        chunks.join(other, "user_pseudo_id")
        .where("chunk <= other_chunk")
        .select(F.explode("items").alias("a"), "other_items")
        .select("a", F.explode("other_items").alias("b"))
        .where("a < b")
        .groupBy("a", "b")
        .agg(F.count("*").alias("clients_together"))
        .where(F.col("clients_together") >= least)
    )
    size = lambda item, name: clients.select(F.col("item_id").alias(item), F.col("clients").alias(name))
    similarity = F.col("clients_together") / (F.col("of_a") + F.col("of_b") - F.col("clients_together"))
    scored = pairs.join(size("a", "of_a"), "a").join(size("b", "of_b"), "b").withColumn("similarity", similarity)
    both = F.explode(F.array(F.struct(F.col("a").alias("item_id"), F.col("b").alias("candidate_id")), F.struct(F.col("b").alias("item_id"), F.col("a").alias("candidate_id"))))
    directed = scored.select(both.alias("pair"), "clients_together", "similarity").select("pair.*", "clients_together", "similarity")
    return top_n_per_group(directed, ["item_id"], [F.desc("similarity"), F.asc("candidate_id")], top).select("item_id", "rank", "candidate_id", "clients_together", "similarity")


def ga4_purchase_paths(events: DataFrame, longest: int = 5, share: float = 0.001) -> DataFrame:
    """Page sequences that many sessions go through before their first purchase.

    A session contains a path if it views the pages in this order, with or without
    others in between.  Paths count from two sessions and ``share`` of all sessions on.
    """
    known = "user_pseudo_id is not null and param_ga_session_id is not null"
    bought = ga4_order_events(events, shards=all_daily_shards(), strict_window=True).where((F.col("event_name") == PURCHASE) & F.expr(known))
    first = bought.groupBy(*SESSION).agg(F.min("event_timestamp").alias("purchased"))
    views = ga4_standard_events(events.where("event_name = 'page_view'"), shards=all_daily_shards()).where(f"{known} and param_page_location is not null")
    views = views.join(first, SESSION).where("event_timestamp < purchased").select(*SESSION, "event_timestamp", strip_query("param_page_location").alias("page"))
    in_order = F.array_sort(F.collect_list(F.struct("event_timestamp", "page")))
    sequences = views.groupBy(*SESSION).agg(F.transform(in_order, lambda view: F.array(view["page"])).alias("sequence")).select("sequence")
    total = sequences.count()
    least = max(2, ceil(total * share - 1e-9))
    # Half a session less keeps rounding from moving the limit.
    found = PrefixSpan(minSupport=min((least - 0.5) / max(total, 1), 1.0), maxPatternLength=longest).findFrequentSequentialPatterns(sequences)
    return found.where(F.col("freq") >= least).select(F.flatten("sequence").alias("pages"), F.col("freq").alias("sessions"), (F.col("freq") / total).alias("share"))


def ga4_abandoned_carts(events: DataFrame) -> DataFrame:
    """Items that clients put into their cart and neither bought nor removed since, with name and price as last added.

    Any purchase empties the cart.
    """
    client = "user_pseudo_id is not null"
    rows = events.where(all_daily_shards() & F.expr(client))
    items = rows.where(F.col("event_name").isin("add_to_cart", "remove_from_cart")).select("user_pseudo_id", "event_name", "event_timestamp", F.explode("items").alias("item")).where("item.item_id is not null")
    moments = items.groupBy("user_pseudo_id", F.col("item.item_id").alias("item_id"), "event_name", "event_timestamp").agg(F.max("item.item_name").alias("item_name"), F.max("item.price").alias("price"))
    added = F.when(F.col("event_name") == "add_to_cart", F.col("event_timestamp"))
    carts = moments.groupBy("user_pseudo_id", "item_id").agg(
        F.max(added).alias("added_timestamp"),
        F.max(F.when(F.col("event_name") == "remove_from_cart", F.col("event_timestamp"))).alias("removed"),
        F.max_by("item_name", added).alias("item_name"),
        F.max_by("price", added).alias("price"),
    )
    emptied = rows.where(F.col("event_name") == PURCHASE).groupBy("user_pseudo_id").agg(F.max("event_timestamp").alias("emptied"))
    still = "added_timestamp is not null and (removed is null or removed < added_timestamp) and (emptied is null or emptied < added_timestamp)"
    return carts.join(emptied, "user_pseudo_id", "left").where(still).select("user_pseudo_id", "item_id", "added_timestamp", "item_name", "price")


# Jobs


def reco_candidates_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """Recommendation candidates from the whole history."""
    return reco_candidates(ga4_daily(spark, export_dir))


def ga4_purchase_paths_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """Frequent page sequences before a purchase, over the whole history."""
    return ga4_purchase_paths(ga4_daily(spark, export_dir))


def ga4_abandoned_carts_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """Items left in carts, over the whole history."""
    return ga4_abandoned_carts(ga4_daily(spark, export_dir))


# Reference SQL (DuckDB dialect).

RECO_CANDIDATES_SQL = f"""
WITH interest AS (
  SELECT DISTINCT user_pseudo_id, item_id FROM ({sql_items(f"{SQL_PLAIN_SHARD} AND event_name IN {INTEREST}")})
  WHERE item_id IS NOT NULL AND user_pseudo_id IS NOT NULL
), sizes AS (SELECT item_id, count(*) AS clients FROM interest GROUP BY ALL),
pairs AS (
  SELECT a.item_id, b.item_id AS candidate_id, count(*) AS clients_together
  FROM interest a JOIN interest b ON a.user_pseudo_id = b.user_pseudo_id AND a.item_id <> b.item_id GROUP BY ALL HAVING count(*) > 1
), scored AS (
  SELECT p.*, clients_together / (a.clients + b.clients - clients_together) AS similarity
  FROM pairs p JOIN sizes a ON a.item_id = p.item_id JOIN sizes b ON b.item_id = p.candidate_id
)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY similarity DESC, candidate_id) AS INT) AS rank, candidate_id, clients_together, similarity
FROM scored QUALIFY rank <= 10
"""

GA4_ABANDONED_CARTS_SQL = f"""
WITH rows AS (SELECT * FROM ga4_events WHERE {SQL_PLAIN_SHARD} AND user_pseudo_id IS NOT NULL),
items AS (SELECT user_pseudo_id, event_name, event_timestamp, i.* FROM rows r, unnest(r.items) AS u(i) WHERE i.item_id IS NOT NULL),
added AS (
  SELECT *, max(event_timestamp) OVER (PARTITION BY user_pseudo_id, item_id) AS added_timestamp FROM items WHERE event_name = 'add_to_cart'
)
SELECT user_pseudo_id, item_id, added_timestamp, max(item_name) AS item_name, max(price) AS price
FROM added a WHERE event_timestamp = added_timestamp
  AND NOT EXISTS (FROM rows r WHERE r.user_pseudo_id = a.user_pseudo_id AND r.event_name = 'purchase' AND r.event_timestamp >= added_timestamp)
  AND NOT EXISTS (FROM items r WHERE r.user_pseudo_id = a.user_pseudo_id AND r.item_id = a.item_id AND r.event_name = 'remove_from_cart' AND r.event_timestamp >= added_timestamp)
GROUP BY ALL
"""
