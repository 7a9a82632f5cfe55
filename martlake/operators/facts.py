"""Fact tables of the star schema.

Person keys are a pure function of the person id, and every person of
``int_orders`` has a row in ``dim_customers`` (both come from the same staged
customers), so ``customer_sk`` is computed from the id instead of joining the
dimension: the facts stay partitioned by ``order_id`` and skip a shuffle.
Product and seller keys do need their dimension, since an unknown id must give
a NULL key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.functions.calendar import DEFAULT_CALENDAR_END, DEFAULT_CALENDAR_START, date_key
from martlake.functions.keys import surrogate_key


def person_key(col: str = "customer_unique_id"):
    """``dim_customers.customer_sk`` of a person id (NULL for a NULL id, which has no dimension match)."""
    return F.when(F.col(col).isNotNull(), surrogate_key(col))


def order_payment_totals(payments: DataFrame) -> DataFrame:
    """Sum of every payment row per order, repeated rows counted each time."""
    return payments.groupBy("order_id").agg(F.sum("payment_value").alias("payment_value"))


def fct_orders(int_orders: DataFrame, metrics: DataFrame, payments: DataFrame,
               calendar_start: str = DEFAULT_CALENDAR_START, calendar_end: str = DEFAULT_CALENDAR_END) -> DataFrame:
    """One row per pair of an ``int_orders`` row and a metrics row of the same order.

    Payments are summed per order before the join, so the grain is kept and an
    unpaid order has NULL, not 0. The date key is that of the purchase date.
    """
    io = int_orders.select("order_id", "customer_unique_id", "order_status", "order_purchase_timestamp")
    m = metrics.select("order_id", "delivery_days")
    joined = io.join(m, "order_id", "inner").join(order_payment_totals(payments), "order_id", "left")
    return joined.select(
        surrogate_key("order_id").alias("order_sk"), person_key().alias("customer_sk"),
        date_key(F.to_date("order_purchase_timestamp"), calendar_start, calendar_end).alias("date_sk"),
        "order_id", "order_status", "payment_value", "delivery_days",
    )


def fct_order_items(items: DataFrame, int_orders: DataFrame, metrics: DataFrame, dim_products: DataFrame,
                    dim_sellers: DataFrame, calendar_start: str = DEFAULT_CALENDAR_START,
                    calendar_end: str = DEFAULT_CALENDAR_END) -> DataFrame:
    """Every staged item with its keys; unmatched dimensions give NULL keys.

    The date key is that of the shipping limit. Items of an order whose
    customer is unknown keep their delivery days.
    """
    io = int_orders.select("order_id", "customer_unique_id")
    m = metrics.select("order_id", "delivery_days")
    products = dim_products.select("product_id", "product_sk")
    sellers = dim_sellers.select("seller_id", "seller_sk")
    joined = (
        items.join(io, "order_id", "left").join(m, "order_id", "left")
        .join(products, "product_id", "left").join(sellers, "seller_id", "left")
    )
    return joined.select(
        surrogate_key("order_id", "order_item_id").alias("order_item_sk"), surrogate_key("order_id").alias("order_sk"),
        person_key().alias("customer_sk"), "product_sk", "seller_sk",
        date_key(F.to_date("shipping_limit_date"), calendar_start, calendar_end).alias("date_sk"),
        "order_id", "order_item_id", "price", "freight_value", "delivery_days",
    )


def fct_order_payments(payments: DataFrame, int_orders: DataFrame) -> DataFrame:
    """Payments of known orders whose person is known; each matching order row multiplies."""
    io = int_orders.where(F.col("customer_unique_id").isNotNull()).select("order_id", "customer_unique_id")
    joined = payments.join(io, "order_id", "inner")
    return joined.select(
        surrogate_key("order_id", "payment_sequential").alias("order_payment_sk"),
        surrogate_key("order_id").alias("order_sk"), person_key().alias("customer_sk"),
        "payment_type", "payment_installments", "payment_value",
    )
