"""Column expressions: dates and shard windows, event families, values and keys."""

from webtrail.functions.dates import (
    days_before,
    exclude_intraday,
    format_ymd,
    is_intraday,
    is_plain_shard,
    last_n_days,
    parse_ymd,
    shard_between,
    since_partition,
    suffix_after,
    try_parse_ymd,
    yesterday_only,
    ymd,
)
from webtrail.functions.names import (
    event_name_in,
    is_custom_event,
    is_order_event,
    is_standard_event,
)
from webtrail.functions.values import (
    has_params,
    micros_to_units,
    param_max,
    param_value_string,
    session_key,
    strip_query,
    surrogate_key,
    value_if,
)

__all__ = [
    "days_before",
    "event_name_in",
    "exclude_intraday",
    "format_ymd",
    "has_params",
    "is_custom_event",
    "is_intraday",
    "is_order_event",
    "is_plain_shard",
    "is_standard_event",
    "last_n_days",
    "micros_to_units",
    "param_max",
    "param_value_string",
    "parse_ymd",
    "session_key",
    "shard_between",
    "since_partition",
    "strip_query",
    "suffix_after",
    "surrogate_key",
    "try_parse_ymd",
    "value_if",
    "yesterday_only",
    "ymd",
]
