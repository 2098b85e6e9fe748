"""Date expressions and shard-window predicates.

Run dates are Python ``date`` values resolved once per run, so every window
bound is a literal.  Windows compare the shard suffix as text
(``'20240329' <= table_suffix <= '20240331'``): for ``YYYYMMDD`` text the
order is the calendar order, and a plain comparison is pushed into the
Parquet scan (or prunes ``table_suffix=`` directories), where a parsed date
would not be.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

YMD = "yyyyMMdd"

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ymd(day: date) -> str:
    """A Python date as ``YYYYMMDD`` text."""
    return day.strftime("%Y%m%d")


def days_before(n: int, as_of: date) -> date:
    """The run date minus ``n`` days."""
    return as_of - timedelta(days=n)


def parse_ymd(text: ColumnOrName) -> Column:
    """``YYYYMMDD`` text to a date; invalid text fails the query (ANSI mode)."""
    return F.to_date(_col(text), YMD)


def try_parse_ymd(text: ColumnOrName) -> Column:
    """``YYYYMMDD`` text to a date, NULL unless it is eight digits of a real day."""
    c = _col(text)
    return F.when(c.rlike(r"^[0-9]{8}$"), F.try_to_date(c, YMD))


def format_ymd(day: ColumnOrName) -> Column:
    """A date column as ``YYYYMMDD`` text."""
    return F.date_format(_col(day), YMD)


def is_intraday(suffix: ColumnOrName = "table_suffix") -> Column:
    """The shard is an intraday shard."""
    return _col(suffix).contains("intraday")


def is_plain_shard(suffix: ColumnOrName = "table_suffix") -> Column:
    """The suffix is a plain ``YYYYMMDD`` text of a real calendar day."""
    return try_parse_ymd(suffix).isNotNull()


def shard_between(suffix: ColumnOrName, lo: date, hi: date) -> Column:
    """Plain daily shards whose day lies in ``[lo, hi]``.

    The text range prunes shards in the scan; the calendar check then drops
    suffixes such as ``20240230`` that sort inside the range but are no day.
    """
    c = _col(suffix)
    return c.between(ymd(lo), ymd(hi)) & is_plain_shard(c)


def last_n_days(n: int, as_of: date, suffix: ColumnOrName = "table_suffix") -> Column:
    """Plain daily shards of ``[T-n, T-1]``; intraday shards never match."""
    return shard_between(suffix, days_before(n, as_of), days_before(1, as_of))


def yesterday_only(as_of: date, suffix: ColumnOrName = "table_suffix") -> Column:
    """The plain daily shard of ``T-1``."""
    return _col(suffix) == ymd(days_before(1, as_of))


def suffix_after(n: int, as_of: date, suffix: ColumnOrName = "table_suffix") -> Column:
    """Strict text comparison: suffix greater than ``T-n`` as ``YYYYMMDD``."""
    return _col(suffix) > ymd(days_before(n, as_of))


def since_partition(
    latest: date, as_of: date, suffix: ColumnOrName = "table_suffix"
) -> Column:
    """Inclusive text range from a stored day to ``T-1``."""
    return _col(suffix).between(ymd(latest), ymd(days_before(1, as_of)))


def exclude_intraday(suffix: ColumnOrName = "table_suffix") -> Column:
    """Drops shards whose suffix contains ``intraday``."""
    return ~_col(suffix).like("%intraday%")
