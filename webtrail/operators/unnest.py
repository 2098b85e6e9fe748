"""Lateral unnests of the nested export records.

All unnests are inner, as a correlated cross join with ``UNNEST`` is: an
empty or NULL array drops its parent row.  Select only the needed columns
before an unnest so the generator copies as little as possible.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def unnest_params(events: DataFrame, keep: list[ColumnOrName] | None = None) -> DataFrame:
    """One row per event and parameter, with ``key`` and ``value`` columns."""
    cols = keep if keep is not None else [c for c in events.columns if c != "event_params"]
    return events.select(*cols, F.inline("event_params"))


def unnest_items(
    events: DataFrame, keep: list[ColumnOrName] | None = None, with_index: bool = False
) -> DataFrame:
    """One row per event and item; the item's fields become columns.

    With ``with_index`` the 0-based element position is kept as ``item_index``.
    """
    cols = keep if keep is not None else [c for c in events.columns if c != "items"]
    if with_index:
        exploded = events.select(*cols, F.posexplode("items").alias("item_index", "item"))
        return exploded.select(
            *[c for c in exploded.columns if c != "item"],
            "item.*",
        )
    exploded = events.select(*cols, F.explode("items").alias("item"))
    return exploded.select(*[c for c in exploded.columns if c != "item"], "item.*")


def unnest_hits(
    sessions: DataFrame,
    keep: list[ColumnOrName],
    fields: Mapping[str, str],
    with_index: bool = False,
) -> DataFrame:
    """One row per session and hit, with the chosen hit fields as columns.

    ``fields`` maps an output name to a path inside a hit
    (``{"hostname": "page.hostname"}``).  The paths are zipped into one
    array before the unnest, so the scan reads only those nested fields of
    each hit instead of whole hits.  With ``with_index`` the 0-based hit
    position is kept as ``hit_index``.
    """
    zipped = F.arrays_zip(*[F.col(f"hits.{path}").alias(name) for name, path in fields.items()])
    if with_index:
        exploded = sessions.select(*keep, F.posexplode(zipped).alias("hit_index", "hit"))
    else:
        exploded = sessions.select(*keep, F.explode(zipped).alias("hit"))
    return exploded.select(*[c for c in exploded.columns if c != "hit"], "hit.*")


def unnest_hit_products(
    sessions: DataFrame,
    keep: list[ColumnOrName],
    fields: Mapping[str, str],
) -> DataFrame:
    """Two-level unnest: one row per session, hit and product.

    Columns are the kept session columns, the chosen hit fields and the
    product struct ``product``; hits without products give no row.
    """
    hits = unnest_hits(sessions, keep, {**fields, "product": "product"})
    return hits.select(
        *[c for c in hits.columns if c != "product"],
        F.explode("product").alias("product"),
    )
