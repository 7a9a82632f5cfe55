"""Intermediate order models shared by the facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.functions.calendar import micros_between

MICROS_PER_DAY = 86_400_000_000


def int_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders with the person id of their customer account; unknown customers are dropped."""
    people = customers.select("customer_id", "customer_unique_id")
    return orders.join(people, "customer_id", "inner").select(
        "order_id", "customer_id", "customer_unique_id", "order_status", "order_purchase_timestamp",
        "order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date",
        "order_estimated_delivery_date",
    )


def delivery_days(approved, delivered):
    """Fractional days from approval to delivery; NULL when approval is later or either is missing."""
    return F.when(approved <= delivered, micros_between(approved, delivered) / F.lit(float(MICROS_PER_DAY)))


def int_orders_metrics(orders: DataFrame) -> DataFrame:
    """Every staged order row plus its delivery time in days."""
    return orders.withColumn(
        "delivery_days", delivery_days(F.col("order_approved_at"), F.col("order_delivered_customer_date"))
    )
