"""Exports stored as one folder per shard read like exports in single files."""

from collections import Counter

import pytest

from webtrail.plans import ga4_staging
from webtrail.sources.exports import ga3_all, ga4_all
from webtrail.streaming import live

TABLES = ("ga4_events", "ga4_events_intraday", "ga3_sessions", "ga3_sessions_intraday")


@pytest.fixture(scope="module")
def folders(spark, data_root):
    from webtrail.session import fresh_dir

    path = fresh_dir(spark, "shards")
    for table in TABLES:
        spark.read.parquet(f"{data_root}/sf0.001/{table}.parquet").write.partitionBy("table_suffix").parquet(f"{path}/{table}.parquet")
    return path


def rows(df):
    return Counter(str(tuple(row)) for row in df.collect())


@pytest.mark.parametrize("read", [ga4_all, ga3_all])
def test_both_exports_together(spark, data_root, folders, read):
    assert rows(read(spark, folders)) == rows(read(spark, f"{data_root}/sf0.001"))


@pytest.mark.parametrize(
    "job",
    [
        ga4_staging.ga4_order_events_job,
        live.ga4_stream_event_counts_job,
        live.ga4_stream_order_events_sink_job,
        live.ga3_stream_transactions_job,
    ],
)
def test_jobs(spark, data_root, folders, job):
    assert rows(job(spark, folders)) == rows(job(spark, f"{data_root}/sf0.001"))
