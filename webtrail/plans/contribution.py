"""What each traffic source contributes to purchases, judged by what would be lost without it.

Clients' sessions and purchases are read as walks from source to source that end in a
purchase or in nothing.  The walks are reduced to how often one step follows another,
and everything after that works on this small table: its size depends on the number
of sources, not on the number of events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from webtrail.plans.attribution import all_purchases
from webtrail.plans.clients import ga4_channel_attribution
from webtrail.session import fresh_dir
from webtrail.sources.exports import ga4_daily, ga4_traffic
from webtrail.sources.tables import replace_table

_DAY = 86_400_000_000


def path_steps(sessions: DataFrame, purchases: DataFrame) -> DataFrame:
    """How often one step follows another in clients' paths: source, next_source, bought, times.

    A path starts with a client's first session, or the first after a purchase; that
    step has no ``source``.  It ends in a purchase (``bought``) or in nothing; neither
    has a ``next_source``.  Purchases that follow no session directly are left out.

    Steps are put in order by client and day, and each day's last step then looks at the
    client's next day, so that very active clients are passed in small parts.
    """
    step = lambda at, bought, session, source: F.struct(F.col(at).alias("at"), F.lit(bought).alias("bought"), session.alias("session"), source.alias("source"))
    none = F.lit(None).cast("string")
    known = sessions.where("source is not null").select("user_pseudo_id", step("first_timestamp", False, F.col("param_ga_session_id"), F.col("source")).alias("step")).union(
        purchases.where("user_pseudo_id is not null").select("user_pseudo_id", step("event_timestamp", True, none, none).alias("step"))
    ).withColumn("day", F.floor(F.col("step.at") / _DAY))
    # Stored, as these few rows are read three times and take a pass over all events to find.
    known = replace_table(known, f"{fresh_dir(known.sparkSession, 'paths')}/steps")
    by_day = Window.partitionBy("user_pseudo_id").orderBy("day")
    days = known.groupBy("user_pseudo_id", "day").agg(F.min("step").alias("first")).select(
        "user_pseudo_id", "day", F.lead("first").over(by_day).alias("later"), F.when(F.row_number().over(by_day) == 1, F.col("first")).alias("very_first")
    )
    within = F.lead("step").over(Window.partitionBy("user_pseudo_id", "day").orderBy("step"))
    followed = known.select("user_pseudo_id", "day", "step", within.alias("next")).join(days.select("user_pseudo_id", "day", "later"), ["user_pseudo_id", "day"])
    steps = followed.select("step.source", F.coalesce("next", "later").alias("next")).union(days.where("very_first is not null").select(none, "very_first"))
    return (
        steps.where("source is not null or next.source is not null")
        .groupBy("source", F.col("next.source").alias("next_source"), F.coalesce("next.bought", F.lit(False)).alias("bought"))
        .agg(F.count("*").alias("times"))
    )


def expected_visits(spark: SparkSession, sources: DataFrame, chances: DataFrame, tolerance: float = 1e-13) -> DataFrame:
    """How often a walk from ``source`` comes to ``target`` on average, its start included: source, target, visits.

    ``chances`` holds the ``chance`` of going from ``source`` to ``target`` in one step.
    Each pass doubles the length of the walks that are counted, until the chance that
    one is still under way is below ``tolerance``.  The work grows with the cube of the
    number of sources.
    """
    folder, passes = fresh_dir(spark, "visits"), 0
    start = sources.select("source", F.col("source").alias("target"), F.lit(1.0).alias("chance"), F.lit(False).alias("ahead"))
    walks = replace_table(start.union(chances.select("source", "target", "chance", F.lit(True))), f"{folder}/{passes}")
    while (walks.where("ahead").groupBy("source").agg(F.sum("chance").alias("left")).agg(F.max("left")).first()[0] or 0.0) > tolerance:
        passes += 1
        ahead = walks.where("ahead").select(F.col("source").alias("target"), F.col("target").alias("then"), F.col("chance").alias("further"))
        longer = walks.join(ahead, "target").select("source", F.col("then").alias("target"), F.col("chance") * F.col("further"), "ahead")
        # Visits counted so far, and those that follow after as many steps again.
        both = walks.where("not ahead").union(longer).groupBy("source", "target", "ahead").agg(F.sum("chance").alias("chance"))
        walks = replace_table(both.select(*walks.columns), f"{folder}/{passes}")
    return walks.where("not ahead").select("source", "target", F.col("chance").alias("visits"))


def source_contribution(spark: SparkSession, steps: DataFrame) -> DataFrame:
    """Per source of ``path_steps``: source, sessions, removal_effect and purchases.

    A walk takes each step with its share among all steps from the same source.
    ``removal_effect`` is the share of walks to a purchase that are lost if the source
    leads nowhere: those that come to it and go on to a purchase.  ``purchases`` are all
    purchases that end a path, shared out in proportion.  Both are NULL if there are none.
    """
    steps = replace_table(steps, f"{fresh_dir(spark, 'steps')}/steps")
    shares = steps.withColumn("chance", F.col("times") / F.sum("times").over(Window.partitionBy("source")))
    sources = steps.where("source is not null").groupBy("source").agg(F.sum("times").alias("sessions"), F.sum(F.when(F.col("bought"), F.col("times"))).alias("bought"))
    begins = shares.where("source is null").select(F.col("next_source").alias("source"), F.col("chance").alias("begins"))
    visits = expected_visits(spark, sources, shares.where("source is not null and next_source is not null").select("source", F.col("next_source").alias("target"), "chance"))

    buys = shares.where("source is not null and bought").select(F.col("source").alias("target"), F.col("chance").alias("buys"))
    onward = visits.join(buys, "target").groupBy("source").agg(F.sum(F.col("visits") * F.col("buys")).alias("onward"))
    reached = visits.join(begins, "source").groupBy(F.col("target").alias("source")).agg(F.sum(F.col("visits") * F.col("begins")).alias("reached"))
    returns = visits.where("source = target").select("source", "visits")
    # Visits divided by those of a walk that starts there give the chance of coming there at all.
    judged = sources.join(returns, "source").join(reached, "source", "left").join(onward, "source", "left").join(begins, "source", "left").select(
        "source", "sessions", "bought", F.coalesce(F.col("reached") * F.col("onward") / F.col("visits"), F.lit(0.0)).alias("lost"), (F.col("begins") * F.col("onward")).alias("won")
    )
    judged = replace_table(judged, f"{fresh_dir(spark, 'contribution')}/sources")
    bought, lost, won = judged.agg(F.sum("bought"), F.sum("lost"), F.sum("won")).first()
    per_purchase = lambda whole, times=1: F.col("lost") / F.lit(whole) * F.lit(times) if won else F.lit(None).cast("double")
    return judged.select("source", "sessions", per_purchase(won).alias("removal_effect"), per_purchase(lost, bought).alias("purchases"))


def ga4_channel_contribution_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """What each source contributes to the purchases of the whole history."""
    sessions = ga4_channel_attribution(ga4_traffic(spark, export_dir))
    return source_contribution(spark, path_steps(sessions, all_purchases(ga4_daily(spark, export_dir))))
