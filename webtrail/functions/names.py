"""Event-name families of the GA4 staging models.

The three families are independent ``LIKE`` predicates, not one ``CASE``:
``_`` matches any one character and the two custom patterns differ, so a
name can fall into two families (``_custom_cart``) or none
(``new_customer``, ``my_custom_a``, NULL).  Matching is case- and
space-sensitive.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

#: Substrings that make an event part of the order funnel.
ORDER_PATTERNS = ("%cart%", "%checkout%", "%payment%")
#: The purchase event, kept only inside the staging window.
PURCHASE = "purchase"
#: Custom events: one character, then ``custom``.
CUSTOM_PATTERN = "_custom%"
#: What the standard-event model excludes as custom.
NOT_STANDARD_CUSTOM_PATTERN = "%_custom%"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_name_in(name: ColumnOrName, names: Iterable[str]) -> Column:
    """Exact IN-list on the event name."""
    return _col(name).isin(list(names))


def is_custom_event(name: ColumnOrName = "event_name") -> Column:
    """Matches ``_custom%``: ``xcustom`` yes, ``custom_a`` no."""
    return _col(name).like(CUSTOM_PATTERN)


def is_order_event(name: ColumnOrName = "event_name", in_scope: Column | None = None) -> Column:
    """Contains ``cart``, ``checkout`` or ``payment``; or is ``purchase`` and in scope.

    ``in_scope`` binds to ``purchase`` alone, as ``AND`` binds tighter than
    ``OR``; pass ``None`` for no scope on purchases.
    """
    c = _col(name)
    funnel = c.like(ORDER_PATTERNS[0])
    for pattern in ORDER_PATTERNS[1:]:
        funnel = funnel | c.like(pattern)
    purchase = c.like(PURCHASE)
    if in_scope is not None:
        purchase = purchase & in_scope
    return funnel | purchase


def is_standard_event(name: ColumnOrName = "event_name") -> Column:
    """None of the four order patterns and not ``%_custom%``; NULL never matches."""
    c = _col(name)
    cond = ~c.like(PURCHASE) & ~c.like(NOT_STANDARD_CUSTOM_PATTERN)
    for pattern in ORDER_PATTERNS:
        cond = cond & ~c.like(pattern)
    return cond
