"""Fixed schemas of the raw layer and of the order-event topic.

Raw order-system exports are all nullable text, typed only by staging; columns
are listed in file order because CSV files bind them by position.
"""

from __future__ import annotations

from pyspark.sql import types as T

RAW_COLUMNS: dict[str, list[str]] = {
    "shop_orders": [
        "order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
        "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date",
    ],
    "shop_customers": [
        "customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state",
    ],
    "order_items": [
        "order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price", "freight_value",
    ],
    "order_payments": [
        "order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value",
    ],
    "order_reviews": [
        "review_id", "order_id", "review_score", "review_comment_title", "review_comment_message",
        "review_creation_date", "review_answer_timestamp",
    ],
    "geolocation": [
        "geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng", "geolocation_city", "geolocation_state",
    ],
    "products": [
        "product_id", "product_category_name", "product_name_lenght", "product_description_lenght",
        "product_photos_qty", "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm",
    ],
    "sellers": ["seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"],
    "category_translation": ["product_category_name", "product_category_name_english"],
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_COLUMNS)


def raw_schema(table: str) -> T.StructType:
    """All-text, nullable schema of a raw table."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS[table]])


# The order-event topic as a broker delivers it.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("msg_partition", T.IntegerType(), False),
    T.StructField("msg_offset", T.LongType(), False),
    T.StructField("msg_timestamp", T.TimestampNTZType(), False),
    T.StructField("msg_value", T.StringType(), False),
])

MESSAGES_TABLE = "order_event_messages"

# The stored event log, one row per event id.
EVENT_LOG_SCHEMA = T.StructType([
    T.StructField("event_id", T.StringType(), False),
    T.StructField("event_type", T.StringType(), True),
    T.StructField("order_id", T.StringType(), True),
    T.StructField("customer_id", T.StringType(), True),
    T.StructField("total_value", T.DecimalType(18, 4), True),
    T.StructField("event_timestamp", T.TimestampNTZType(), True),
    T.StructField("ingested_at", T.TimestampNTZType(), True),
    T.StructField("kafka_offset", T.LongType(), True),
    T.StructField("kafka_partition", T.IntegerType(), True),
])

#: The log's files also hold when the broker got an event; only views that ask what was known when read it.
ARRIVED_EVENT_SCHEMA = T.StructType([*EVENT_LOG_SCHEMA.fields, T.StructField("msg_timestamp", T.TimestampNTZType(), True)])
