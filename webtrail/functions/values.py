"""Column expressions over parameter values, keys, paths and amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def param_value_string(value: ColumnOrName) -> Column:
    """First non-NULL slot of a parameter value, as text.

    The slots are tried in the order string, int, float, double.  ``''`` is a
    value and wins; numbers use Spark's text form (``7.0``, ``183.48``).
    """
    v = _col(value)
    return F.coalesce(
        v["string_value"],
        v["int_value"].cast("string"),
        v["float_value"].cast("string"),
        v["double_value"].cast("string"),
    )


def param_max(params: ColumnOrName, key: str) -> Column:
    """Greatest text value among the parameters with ``key``, else NULL.

    Evaluated inside the row (filter, transform, ``array_max``), so no row is
    multiplied by its parameters.  Text order applies: ``'9'`` beats ``'10'``.
    """
    return F.array_max(
        F.transform(
            F.filter(_col(params), lambda p: p["key"] == F.lit(key)),
            lambda p: param_value_string(p["value"]),
        )
    )


def has_params(params: str = "event_params") -> Column:
    """At least one parameter: the inner unnest drops empty and NULL arrays.

    Measured on the array of keys, so a plan that needs no parameter value
    reads only the key column of the nested array.
    """
    return F.size(F.col(f"{params}.key")) > 0


def surrogate_key(*cols: ColumnOrName) -> Column:
    """Lower-case hex MD5 of the fields as text joined by ``-``, NULL taken as ``''``."""
    parts = [F.coalesce(_col(c).cast("string"), F.lit("")) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def strip_query(path: ColumnOrName) -> Column:
    """The path before its first ``?``: ``'/a?b'`` gives ``'/a'``, ``'?x'`` gives ``''``."""
    return F.substring_index(_col(path), "?", 1)


def session_key(visit_id: ColumnOrName, visitor_id: ColumnOrName) -> Column:
    """``<visitId>_<fullVisitorId>``; NULL when either part is NULL."""
    return F.concat(_col(visit_id).cast("string"), F.lit("_"), _col(visitor_id))


def micros_to_units(micros: ColumnOrName, scale: int = 3) -> Column:
    """Millionths to currency units rounded to ``scale`` places, halves away from zero.

    The division and rounding run in exact decimal arithmetic, so the result
    does not depend on how a binary float represents the half-way amount.
    """
    exact = _col(micros).cast("decimal(20,0)") / F.lit(1000000).cast("decimal(7,0)")
    return F.round(exact, scale).cast("double")


def value_if(cond: Column, value: ColumnOrName) -> Column:
    """The value where the condition holds, else NULL."""
    return F.when(cond, _col(value))
