"""Declared schemas of the two Google Analytics exports.

Only the fields the models read are declared, so a scan never decodes the
rest of a wide export row, and a field added upstream cannot change a model.
"""

from __future__ import annotations

from pyspark.sql import types as T

#: One event parameter value: normally exactly one of the four slots is set.
PARAM_VALUE = T.StructType(
    [
        T.StructField("string_value", T.StringType()),
        T.StructField("int_value", T.LongType()),
        T.StructField("float_value", T.DoubleType()),
        T.StructField("double_value", T.DoubleType()),
    ]
)

EVENT_PARAM = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("value", PARAM_VALUE),
    ]
)

GA4_ITEM = T.StructType(
    [
        T.StructField("item_id", T.StringType()),
        T.StructField("item_name", T.StringType()),
        T.StructField("item_brand", T.StringType()),
        T.StructField("item_category", T.StringType()),
        T.StructField("item_list_name", T.StringType()),
        T.StructField("price", T.DoubleType()),
    ]
)

#: GA4 export: one row per event, sharded by day in ``table_suffix``.
GA4_EVENTS = T.StructType(
    [
        T.StructField("event_date", T.StringType()),
        T.StructField("event_timestamp", T.LongType()),
        T.StructField("user_pseudo_id", T.StringType()),
        T.StructField("event_name", T.StringType()),
        T.StructField(
            "device",
            T.StructType(
                [
                    T.StructField("category", T.StringType()),
                    T.StructField(
                        "web_info",
                        T.StructType([T.StructField("hostname", T.StringType())]),
                    ),
                ]
            ),
        ),
        T.StructField("event_params", T.ArrayType(EVENT_PARAM)),
        T.StructField(
            "ecommerce",
            T.StructType(
                [
                    T.StructField("total_item_quantity", T.LongType()),
                    T.StructField("purchase_revenue", T.DoubleType()),
                ]
            ),
        ),
        T.StructField("items", T.ArrayType(GA4_ITEM)),
        T.StructField("table_suffix", T.StringType()),
    ]
)

GA3_PRODUCT = T.StructType(
    [
        T.StructField("productSKU", T.StringType()),
        T.StructField("v2ProductName", T.StringType()),
        T.StructField("v2ProductCategory", T.StringType()),
        T.StructField("productBrand", T.StringType()),
        T.StructField("productListName", T.StringType()),
        T.StructField("productListPosition", T.LongType()),
        T.StructField("isClick", T.BooleanType()),
    ]
)

GA3_HIT = T.StructType(
    [
        T.StructField(
            "page",
            T.StructType(
                [
                    T.StructField("hostname", T.StringType()),
                    T.StructField("pagePath", T.StringType()),
                ]
            ),
        ),
        T.StructField(
            "eventInfo", T.StructType([T.StructField("eventAction", T.StringType())])
        ),
        T.StructField(
            "transaction",
            T.StructType(
                [
                    T.StructField("transactionId", T.StringType()),
                    T.StructField("transactionRevenue", T.LongType()),
                    T.StructField("transactionTax", T.LongType()),
                    T.StructField("transactionShipping", T.LongType()),
                ]
            ),
        ),
        T.StructField("product", T.ArrayType(GA3_PRODUCT)),
    ]
)

#: GA3 (Universal Analytics) export: one row per session, sharded by day.
GA3_SESSIONS = T.StructType(
    [
        T.StructField("date", T.StringType()),
        T.StructField("visitId", T.LongType()),
        T.StructField("fullVisitorId", T.StringType()),
        T.StructField("channelGrouping", T.StringType()),
        T.StructField(
            "trafficSource", T.StructType([T.StructField("campaign", T.StringType())])
        ),
        T.StructField(
            "device", T.StructType([T.StructField("deviceCategory", T.StringType())])
        ),
        T.StructField("hits", T.ArrayType(GA3_HIT)),
        T.StructField("table_suffix", T.StringType()),
    ]
)
