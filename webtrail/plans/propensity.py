"""How likely recently active clients are to purchase soon, learned from their past behaviour."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from webtrail.functions.dates import parse_ymd
from webtrail.functions.names import PURCHASE
from webtrail.plans.ga4_staging import all_daily_shards
from webtrail.session import fresh_dir
from webtrail.sources.exports import ga4_daily

#: Days of behaviour that are looked at, and days ahead that are predicted.
HISTORY, AHEAD = 28, 14

#: Events whose number of active days tells something about a client.
_SIGNALS = ("page_view", "view_item", "add_to_cart", "begin_checkout", PURCHASE)
_FEATURES = ["days", "recent_days", "idle_days", "log_events", *(f"{name}_days" for name in _SIGNALS)]


def _between(first: date, last: date) -> Column:
    return F.col("day").between(F.lit(first), F.lit(last))


def client_features(daily: DataFrame, cut: date) -> DataFrame:
    """One row per client active in the days before ``cut``, from nothing but those days."""
    named = [F.count_distinct(F.when(F.col("event_name") == name, F.col("day"))).cast("double").alias(f"{name}_days") for name in _SIGNALS]
    return (
        daily.where(_between(cut - timedelta(days=HISTORY), cut - timedelta(days=1)))
        .groupBy("user_pseudo_id")
        .agg(
            F.count_distinct("day").cast("double").alias("days"),
            F.count_distinct(F.when(F.col("day") >= F.lit(cut - timedelta(days=7)), F.col("day"))).cast("double").alias("recent_days"),
            F.datediff(F.lit(cut), F.max("day")).cast("double").alias("idle_days"),
            F.log1p(F.sum("events")).alias("log_events"),
            *named,
        )
    )


def with_outcome(features: DataFrame, daily: DataFrame, cut: date) -> DataFrame:
    """Adds whether each client purchased in the days from ``cut`` on."""
    buyers = daily.where(_between(cut, cut + timedelta(days=AHEAD - 1)) & (F.col("event_name") == PURCHASE)).select("user_pseudo_id").distinct()
    return features.join(buyers.withColumn("bought", F.lit(True)), "user_pseudo_id", "left").withColumn("purchased", F.coalesce("bought", F.lit(False))).drop("bought")


def daily_activity(events: DataFrame) -> DataFrame:
    """Events per client, day and event name."""
    rows = events.where(all_daily_shards() & F.col("user_pseudo_id").isNotNull())
    return rows.groupBy("user_pseudo_id", parse_ymd("event_date").alias("day"), "event_name").agg(F.count("*").alias("events"))


def train_propensity(daily: DataFrame, cut: date, path: str) -> None:
    """Fits the model to what was known two and four weeks before ``cut`` and stores it at ``path``.

    Outcomes end the day before ``cut``, so nothing later has any influence.  With
    buyers or non-buyers only, the model gives everybody their share.
    """
    cuts = [cut - timedelta(days=AHEAD * back) for back in (1, 2)]
    examples = [with_outcome(client_features(daily, past), daily, past) for past in cuts]
    rows = examples[0].unionByName(examples[1]).withColumn("label", F.col("purchased").cast("double"))
    stages = [
        VectorAssembler(inputCols=_FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        LogisticRegression(regParam=0.02, standardization=False, maxIter=50),
    ]
    Pipeline(stages=stages).fit(rows).write().save(path)


def ga4_purchase_propensity(events: DataFrame, model_path: str, cut: date) -> DataFrame:
    """Chance that each recently active client purchases within two weeks of ``cut``, and whether they did.

    Uses the model stored at ``model_path``.
    """
    daily = daily_activity(events)
    scored = PipelineModel.load(model_path).transform(client_features(daily, cut))
    chances = scored.select("user_pseudo_id", vector_to_array("probability")[1].alias("probability"))
    return with_outcome(chances, daily, cut)


def ga4_purchase_propensity_job(spark: SparkSession, export_dir: str, cut: date = date(2024, 3, 18)) -> DataFrame:
    """Trains and stores the model, then scores the clients active before ``cut`` with it."""
    events, path = ga4_daily(spark, export_dir), f"{fresh_dir(spark, 'propensity')}/model"
    train_propensity(daily_activity(events), cut, path)
    return ga4_purchase_propensity(events, path, cut)
