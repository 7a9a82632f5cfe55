"""Typed projections of the raw tables.

Each keeps every row and types columns with strict ANSI casts, so a value that
does not parse fails the job instead of turning into NULL. They are lazy, and
a bad value fails only when its column is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MONEY = "decimal(18,4)"
PAYMENT_MONEY = "decimal(10,2)"
DEFAULT_CATEGORY = "produto_sem_nome"


def _ts(name: str):
    return F.col(name).cast("timestamp_ntz").alias(name)


def _prefix(name: str, n: int):
    return F.substring(F.col(name), 1, n).alias(name)


def stg_orders(raw: DataFrame) -> DataFrame:
    return raw.select(
        "order_id", "customer_id", "order_status",
        _ts("order_purchase_timestamp"), _ts("order_approved_at"), _ts("order_delivered_carrier_date"),
        _ts("order_delivered_customer_date"), _ts("order_estimated_delivery_date"),
    )


def stg_customers(raw: DataFrame) -> DataFrame:
    return raw.select(
        "customer_id", "customer_unique_id", _prefix("customer_zip_code_prefix", 5), "customer_city", "customer_state"
    )


def stg_order_items(raw: DataFrame) -> DataFrame:
    return raw.select(
        "order_id", F.col("order_item_id").cast("int").alias("order_item_id"), "product_id", "seller_id",
        _ts("shipping_limit_date"), F.col("price").cast(MONEY).alias("price"),
        F.col("freight_value").cast(MONEY).alias("freight_value"),
    )


def stg_order_payments(raw: DataFrame) -> DataFrame:
    # The decimal cast rounds half away from zero and fails on overflow.
    return raw.select(
        "order_id", F.col("payment_sequential").cast("int").alias("payment_sequential"), "payment_type",
        F.col("payment_installments").cast("int").alias("payment_installments"),
        F.col("payment_value").cast(PAYMENT_MONEY).alias("payment_value"),
    )


def stg_products(raw: DataFrame, default_category: str = DEFAULT_CATEGORY) -> DataFrame:
    ints = ["product_photos_qty", "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm"]
    return raw.select(
        "product_id",
        F.coalesce(F.col("product_category_name"), F.lit(default_category)).alias("product_category_name"),
        F.col("product_name_lenght").cast("int").alias("product_name_length"),
        F.col("product_description_lenght").cast("int").alias("product_description_length"),
        *[F.col(c).cast("int").alias(c) for c in ints],
    )


def stg_reviews(raw: DataFrame) -> DataFrame:
    return raw.select(
        "review_id", "order_id", F.col("review_score").cast("int").alias("review_score"),
        "review_comment_title", "review_comment_message",
        _ts("review_creation_date"), _ts("review_answer_timestamp"),
    )


def stg_sellers(raw: DataFrame) -> DataFrame:
    return raw.select("seller_id", _prefix("seller_zip_code_prefix", 5), "seller_city", _prefix("seller_state", 2))


def stg_geolocations(raw: DataFrame) -> DataFrame:
    return raw.select(
        _prefix("geolocation_zip_code_prefix", 5),
        F.col("geolocation_lat").cast("double").alias("geolocation_lat"),
        F.col("geolocation_lng").cast("double").alias("geolocation_lng"),
        "geolocation_city", "geolocation_state",
    )


def stg_product_category(raw: DataFrame) -> DataFrame:
    return raw.select("product_category_name", "product_category_name_english")


def earliest_per_order(orders: DataFrame) -> DataFrame:
    """Collapse staged order rows sharing an order_id into one, with the earliest value of each time column.

    Partial aggregation combines rows map-side, so repeated rows cost no shuffle volume.
    """
    times = [
        "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
        "order_delivered_customer_date", "order_estimated_delivery_date",
    ]
    return orders.groupBy("order_id").agg(
        F.min("customer_id").alias("customer_id"), F.min("order_status").alias("order_status"),
        *[F.min(c).alias(c) for c in times],
    )
