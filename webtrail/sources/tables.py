"""Table writers: replace, publish, day-partitioned and incremental writes.

Tables are Parquet folders addressed by path, so they live on whatever
shared file system the cluster uses.  Partitioned writes use Spark's dynamic
partition overwrite: only the partitions present in a batch are replaced,
and an empty batch changes nothing.  A task keeps a file open for each partition
it meets, so wide rows needn't be sorted by partition, which would spill them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


#: Files that a task writes side by side; rows of further partitions are sorted first.
OPEN_FILES = 200


@contextmanager
def _open_files(spark: SparkSession) -> Iterator[None]:
    """Lets partitioned writes keep up to ``OPEN_FILES`` files open in each task."""
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(OPEN_FILES))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] | None = None) -> None:
    """Replaces the whole table at ``path`` with the rows of ``df``."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with _open_files(df.sparkSession):
        writer.parquet(path)


def read_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Reads a stored table back, optionally with a declared schema and column order.

    Partition columns come back last; ``columns`` restores the written order.
    """
    reader = spark.read.schema(schema) if schema is not None else spark.read
    df = reader.parquet(path)
    return df.select(*columns) if columns else df


def replace_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] | None = None,
) -> DataFrame:
    """Writes ``df`` over the table at ``path`` and returns the stored table."""
    write_table(df, path, partition_by)
    return read_table(df.sparkSession, path, df.schema, df.columns)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Names a query without storing rows; readers see the current data."""
    df.createOrReplaceTempView(name)
    return df


def write_day_partitioned(df: DataFrame, path: str, by: Sequence[str] = ("date",)) -> None:
    """First or full load: the table becomes ``df``, one folder per day (and per further column below it)."""
    write_table(df, path, by)


def overwrite_partitions(df: DataFrame, path: str, by: str | Sequence[str] = "date") -> None:
    """Replaces only the partitions present in ``df``; all others stay."""
    cols = [by] if isinstance(by, str) else list(by)
    with _open_files(df.sparkSession):
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*cols)
            .parquet(path)
        )


def empty_partition(table: DataFrame, path: str, **values: object) -> None:
    """Replaces one partition of ``table``, stored at ``path``, with no rows.

    A partition overwrite leaves partitions that a batch has no rows for as they
    are, so a partition that lost its last row is emptied on its own.
    """
    folder = "/".join(f"{name}={value}" for name, value in values.items())
    table.sparkSession.createDataFrame([], table.drop(*values).schema).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{folder}")


#: Conditions under which a path holds no table yet; any other error is a damaged table.
_NO_TABLE = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def stored_table(
    spark: SparkSession, path: str, schema: T.StructType | str | None = None
) -> DataFrame | None:
    """The table at ``path``, or None when there is no table or no file."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in _NO_TABLE:
            raise
        return None


def stored_schema(spark: SparkSession, path: str) -> T.StructType | None:
    """Schema stored in a table's files, or None when there is no table or no file."""
    table = stored_table(spark, path)
    return table.schema if table is not None else None


def max_partition(spark: SparkSession, path: str, by: str = "date") -> date | None:
    """Latest stored value of ``by``; None if the table is absent or empty."""
    table = stored_table(spark, path)
    return table.agg(F.max(by)).first()[0] if table is not None else None


@dataclass(frozen=True)
class ColumnChange:
    """One column whose presence or type differs between a stored table and a batch."""

    column_name: str
    stored_type: str | None
    batch_type: str | None
    change: str


class SchemaChangeError(RuntimeError):
    """An incremental load would change the stored table's columns."""

    def __init__(self, changes: list[ColumnChange]):
        self.changes = changes
        text = ", ".join(f"{c.column_name} {c.change}" for c in changes)
        super().__init__(f"schema of the batch differs from the stored table: {text}")


def schema_differences(stored: T.StructType, batch: T.StructType) -> list[ColumnChange]:
    """Columns added, removed or retyped; names compared case-insensitively.

    Column order and nullability are ignored.  Types are Spark type names.
    """
    old = {f.name.lower(): f.dataType.simpleString() for f in stored.fields}
    new = {f.name.lower(): f.dataType.simpleString() for f in batch.fields}
    changes = []
    for name in sorted(old.keys() | new.keys()):
        if name not in old:
            changes.append(ColumnChange(name, None, new[name], "added"))
        elif name not in new:
            changes.append(ColumnChange(name, old[name], None, "removed"))
        elif old[name] != new[name]:
            changes.append(ColumnChange(name, old[name], new[name], "retyped"))
    return changes


def check_schema(batch: DataFrame, stored: T.StructType) -> None:
    """Fails before any write if the batch would change the stored columns."""
    changes = schema_differences(stored, batch.schema)
    if changes:
        raise SchemaChangeError(changes)


SCHEMA_CHANGE_COLUMNS = T.StructType(
    [
        T.StructField("column_name", T.StringType()),
        T.StructField("stored_type", T.StringType()),
        T.StructField("batch_type", T.StringType()),
        T.StructField("change", T.StringType()),
    ]
)


def changes_frame(spark: SparkSession, changes: list[ColumnChange]) -> DataFrame:
    """Schema changes as a small DataFrame (one row per column)."""
    rows = [(c.column_name, c.stored_type, c.batch_type, c.change) for c in changes]
    return spark.createDataFrame(rows, SCHEMA_CHANGE_COLUMNS)
