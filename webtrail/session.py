"""Spark session settings and the shared work folder used by writing jobs."""

from __future__ import annotations

import tempfile
import uuid
from datetime import date

from pyspark.sql import SparkSession

#: Default run date of the jobs: the day after the last complete daily shard.
DEFAULT_AS_OF = date(2024, 4, 1)


def build_session(
    app_name: str = "webtrail",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session configured the way the models expect.

    Time zone is UTC (run dates and stream windows are UTC days and hours),
    ANSI mode makes a malformed date an error instead of a silent NULL,
    adaptive execution re-plans joins and coalesces shuffle partitions at run
    time, and the UI server stays off for batch runs.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.ansi.enabled": "true",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_utc(spark: SparkSession) -> None:
    """Run dates and stream windows are UTC; make the session agree."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster this must be set (a machine-local folder would be lost with
    its executor).  In local mode, when nothing is set, a fresh temporary
    folder is created and registered as the checkpoint directory.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, S3, ...) before running jobs that store tables"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="webtrail-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of a writing job, under the shared root."""
    return f"{shared_root(spark)}/webtrail/{name}-{uuid.uuid4().hex[:12]}"
