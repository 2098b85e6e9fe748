"""Exactly-once sinks for the live reports.

Append streams (order events, transactions) use Spark's file sink, whose
commit log makes every micro-batch land exactly once across restarts.

Aggregating streams run in update mode: each micro-batch emits the groups
whose running aggregate changed, with their full current value.  The
``UpsertLog`` writes those rows into a folder named after the batch id,
replacing it if the batch is replayed after a failure (Spark replays a batch
with the same id, input and state), so a restart neither loses nor doubles
anything.  Readers take, per group key, the row of the latest batch, starting
from the newest compacted snapshot when there is one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from webtrail.sources.tables import stored_table
from pyspark.sql.streaming import StreamingQuery

BATCH = "batch_id"
UPTO = "upto"


class UpsertLog:
    """A folder of per-batch changed groups; the latest row per key is current.

    ``compact`` stores the current value of every group as a snapshot beside
    the log and marks it finished afterwards; readers then take the newest
    finished snapshot plus only the batches after it, so reading does not
    grow with the life of the stream.  A compaction that stops before its
    mark is ignored, and batch folders are never removed.
    """

    def __init__(self, path: str):
        self.path = path.rstrip("/")
        self.snapshots = f"{self.path}_snapshots"
        self.snapshot_marks = f"{self.path}_snapshot_marks"

    def write_batch(self, changed: DataFrame, batch_id: int) -> None:
        """Stores one micro-batch's changed groups; idempotent per batch id."""
        changed.write.mode("overwrite").parquet(f"{self.path}/{BATCH}={batch_id}")

    def latest_snapshot(self, spark: SparkSession) -> int | None:
        """Last batch id covered by the newest finished snapshot, if any."""
        marks = stored_table(spark, self.snapshot_marks, f"{UPTO} long")
        return marks.agg(F.max(UPTO)).first()[0] if marks is not None else None

    def _rows(self, spark: SparkSession, schema: T.StructType) -> DataFrame | None:
        with_batch = T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())])
        upto = self.latest_snapshot(spark)
        parts = []
        if upto is not None:
            parts.append(spark.read.schema(with_batch).parquet(f"{self.snapshots}/{UPTO}={upto}"))
        batches = stored_table(spark, self.path, with_batch)
        if batches is not None:
            parts.append(batches.where(F.col(BATCH) > upto) if upto is not None else batches)
        if not parts:
            return None
        rows = parts[0]
        for part in parts[1:]:
            rows = rows.unionByName(part)
        return rows

    def _current(self, spark: SparkSession, keys: Sequence[str], schema: T.StructType) -> DataFrame | None:
        rows = self._rows(spark, schema)
        if rows is None:
            return None
        values = [c for c in schema.fieldNames() if c not in keys and c != BATCH]
        latest = rows.groupBy(*keys).agg(
            F.max_by(F.struct(*values, F.col(BATCH)), F.col(BATCH)).alias("current")
        )
        return latest.select(
            *keys, *[F.col(f"current.{v}").alias(v) for v in values], F.col(f"current.{BATCH}").alias(BATCH)
        )

    def read_current(
        self, spark: SparkSession, keys: Sequence[str], schema: T.StructType
    ) -> DataFrame:
        """The current value of every group: its row from the latest batch."""
        current = self._current(spark, keys, schema)
        if current is None:
            return spark.createDataFrame([], schema)
        return current.drop(BATCH)

    def compact(self, spark: SparkSession, keys: Sequence[str], schema: T.StructType) -> int | None:
        """Stores the current groups as a snapshot; returns the last batch it covers."""
        current = self._current(spark, keys, schema)
        if current is None:
            return None
        upto = current.agg(F.max(BATCH)).first()[0]
        if upto is None or upto == self.latest_snapshot(spark):
            return upto
        current.write.mode("overwrite").parquet(f"{self.snapshots}/{UPTO}={upto}")
        mark = spark.createDataFrame([(upto,)], f"{UPTO} long")
        mark.coalesce(1).write.mode("append").parquet(self.snapshot_marks)
        return upto


def start_upsert_stream(
    aggregated: DataFrame, log: UpsertLog, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Runs a streaming aggregation in update mode into an upsert log."""
    writer = (
        aggregated.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(log.write_batch)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_append_stream(
    rows: DataFrame, sink: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Runs an append stream into a Parquet file sink (exactly once via its commit log)."""
    writer = (
        rows.writeStream.outputMode("append")
        .format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
