"""Grouped reshapes and counts used by the models and reports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from webtrail.functions.values import param_max

ColumnOrName = Column | str


def param_column(key: str) -> str:
    """Name of the pivoted column of a parameter key."""
    return f"param_{key}"


def pivot_params(long: DataFrame, keys: Sequence[str], value: str = "event_value_all_string") -> DataFrame:
    """Long parameter rows (``key``, ``value``) to one ``param_<key>`` column per key.

    Groups by every other column, so equal rows merge and each key takes
    the greatest text value of its group.  Rows whose keys are all unlisted
    still give a row, with NULL parameters.  This is the textbook
    unnest-then-pivot form; ``pivot_params_inline`` computes the same result
    without multiplying rows and is what the models use.
    """
    rest = [c for c in long.columns if c not in ("key", value)]
    pivoted = long.groupBy(*rest).pivot("key", list(keys)).agg(F.max(value))
    return pivoted.select(*rest, *[F.col(f"`{k}`").alias(param_column(k)) for k in keys])


def pivot_params_inline(
    events: DataFrame,
    group_cols: Sequence[ColumnOrName],
    keys: Sequence[str],
    params: str = "event_params",
) -> DataFrame:
    """``pivot_params`` over nested parameters, without unnesting them.

    Per row, each key's greatest text value is taken inside the array
    (``filter`` + ``transform`` + ``array_max``); then rows are grouped on
    ``group_cols`` and each key takes the group maximum.  Callers keep only
    rows with at least one parameter, as the unnest would.
    """
    per_row = events.select(
        *group_cols, *[param_max(params, k).alias(param_column(k)) for k in keys]
    )
    group_names = per_row.columns[: len(group_cols)]
    return per_row.groupBy(*group_names).agg(
        *[F.max(param_column(k)).alias(param_column(k)) for k in keys]
    )


def count_events(df: DataFrame, by: Sequence[str], counts: Mapping[str, Column]) -> DataFrame:
    """Grouped conditional counts (``count_if``); a group with no match shows 0."""
    return df.groupBy(*by).agg(*[F.count_if(cond).alias(name) for name, cond in counts.items()])


def sum_by(df: DataFrame, by: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Sums measures to a coarser grain."""
    return df.groupBy(*by).agg(*[F.sum(m).alias(m) for m in measures])


def count_distinct_if(cond: Column, value: ColumnOrName) -> Column:
    """Exact distinct count of the value over rows where the condition holds, NULL ignored."""
    v = F.col(value) if isinstance(value, str) else value
    return F.count_distinct(F.when(cond, v))


def top_n_per_group(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``n`` rows of each group by ``order_by``, numbered from 1.

    ``row_number() <= n`` lets Spark insert a partial group limit before the
    shuffle, so each map task ships at most ``n`` rows per group; a huge
    group never travels whole to one task.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)
